import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from isopleth.llm import decontamination
from isopleth.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    collect_row_counts,
    create_df,
    generate_text,
)

QUESTION = generate_text(70, 25)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"{QUESTION} and more"),
    (10, f"{QUESTION} and more"),
    (3, "Red Fox"),
    (4, "one"),
    (5, None),
    (6, "?!"),
    (None, "nameless item"),
]
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    (1, f"Before. {QUESTION.upper().replace(' ', ', ')}! After."),
    (2, " ".join(QUESTION.split()[3:13])),
    (3, " ".join(QUESTION.split()[3:12])),
    (4, "a RED-fox; tired fox, red"),
    (5, "fox, nameless item"),
]


def reference_overlap(text: str | None) -> tuple:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    ids_by_window = {}
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ids_by_window.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    for size in set(map(len, ids_by_window)):
        for start in range(len(words) - size + 1):
            if item_ids := ids_by_window.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return len(words), len(hit_positions), tuple(sorted(map(str, matched_ids - {None})))


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 200])
def test_contamination_matches_brute_force_regardless_of_shard_size(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    result = decontamination.find_contamination(
        create_df(spark, "documents", DOCUMENTS),
        create_df(spark, "benchmark", BENCHMARK_ITEMS),
    )
    row_counts = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in result.drop("text").collect()
    )
    assert row_counts == Counter(
        (doc_id, *reference_overlap(text)) for doc_id, text in DOCUMENTS
    )
    assert (1, 27, 25, ("10", "2")) in row_counts


def test_removes_contaminated_spans_or_documents(spark):
    docs = create_df(spark, "documents", [(0, None), *DOCUMENTS[-5:]])
    benchmark_df = create_df(spark, "benchmark", BENCHMARK_ITEMS)
    texts = dict(
        decontamination.cut_contaminated_spans(docs, benchmark_df)
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {
        0: None,
        1: "Before. ! After.",
        2: "",
        3: DOCUMENTS[-3][1],
        4: "a ; tired fox, red",
        5: "fox, ",
    }
    clean_df = decontamination.drop_contaminated(docs, benchmark_df)
    assert collect_row_counts(clean_df, "doc_id", "spans") == {
        (0, "theirs"): 1,
        (3, "theirs"): 1,
    }


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words,
        "run_hashes",
        lambda self, starts, lengths: np.zeros(len(starts), np.uint64),
    )
    index = decontamination.WindowIndex(
        pa.array(["x", "y", "z"]), pa.array(["a b c", "d e", "a b"]), 2
    )
    is_hit, item_ids = index.search(Words(pa.array(["d e f", "b a", "a b"])))
    assert is_hit.tolist() == [True, True, False, False, False, True, True]
    assert item_ids.to_pylist() == [["y"], [], ["x", "z"]]
