from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from isopleth.llm import substrings
from isopleth.llm.arrays import lengths_to_offsets
from isopleth.llm.rlz import ReferenceBlock
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_df, generate_text, split_words


def reference_repeated_positions(texts: list[list], window_size: int) -> list[set[int]]:
    """Return the word positions covered by a repeated window in each text, by counting all windows."""
    windows = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    return [
        {
            i + offset
            for i, window in enumerate(text_windows)
            if counts[window] > 1
            for offset in range(window_size)
        }
        for text_windows in windows
    ]


def assert_equals_brute_force(spark, documents: list[tuple], window_size: int) -> list:
    rows = substrings.remove_repeated_passages(
        create_df(spark, "documents", documents), window_size
    ).collect()
    texts = [split_words(text) for _, text in documents]
    expected = Counter(
        (
            doc_id,
            len(words),
            len(removed_positions),
            " ".join(
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ),
        )
        for (doc_id, _), words, removed_positions in zip(
            documents, texts, reference_repeated_positions(texts, window_size)
        )
    )
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
            for row in rows
        )
        == expected
    )
    return rows


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=30), min_size=1, max_size=5
    ),
    st.integers(1, 6),
)
def test_long_factors_and_boundary_checks_find_all_repeated_windows(
    passages, window_size
):
    block = ReferenceBlock(
        np.concatenate(passages),
        lengths_to_offsets(list(map(len, passages))),
        np.zeros(len(passages), bool),
    )
    covered_positions = [set() for _ in passages]
    for passage_index, start, end in zip(*block.repeats(window_size)):
        covered_positions[passage_index].update(range(start, end))
    assert covered_positions == reference_repeated_positions(passages, window_size)


def test_remove_repeated_passages_matches_brute_force(spark):
    window = generate_text(20, 35)
    too_short = generate_text(21, 34)
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"Größe\t{window}\n\nend"),
        (2, window.replace(" ", " \n")),
        (3, f"{too_short} and {too_short}"),
        (4, f"{generate_text(22, 90)} between {generate_text(22, 70)}"),
        (5, "again " * 36),
        (6, "twice " * 35),
        (7, "tick tock " * 100),
        (8, window.upper()),
    ]
    texts = {
        row.doc_id: row.text for row in assert_equals_brute_force(spark, documents, 35)
    }
    assert (texts[1], texts[9001], texts[9002]) == ("Größe\t\n\nend", None, "")


def test_boilerplate_in_many_contexts_matches_brute_force(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(substrings, "MAX_PASSAGES_PER_ANCHOR", 8)
    contexts = [generate_text(seed, 12, "a b") for seed in range(300)]
    assert_equals_brute_force(
        spark,
        [
            (i, f"{contexts[i]} all rights are reserved {contexts[-i]}")
            for i in range(150)
        ],
        7,
    )
