import numpy as np
import pyarrow as pa
import pytest

from isopleth.llm import quality
from isopleth.llm.jobs import quality_scores, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    create_df,
    generate_text,
    write_corpus,
)
from tests.support import get_test_data_dir


def generate_spam(seed: int) -> str:
    """Generate synthetic spam: uppercase text with exclamation marks, or a single repeated word."""
    return (
        generate_text(seed, 60).upper().replace(" ", "!! ")
        if seed % 2
        else f"{generate_text(seed, 1)}{seed} " * 40
    )


DOCUMENTS = [
    (doc_id, generate_spam(doc_id) if doc_id % 3 == 0 else generate_text(doc_id, 60))
    for doc_id in range(120)
]
LABELS = [(doc_id, int(doc_id % 3 != 0)) for doc_id in range(90)]


def test_held_out_accuracy(spark):
    data_dir = get_test_data_dir("sf0.01")
    held_out_df = (
        quality_scores(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .where("held_out")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.98 and positive_rate_by_label[0] < 0.15


def test_scores_edge_case_rows_and_drops_unlabelled_spam(spark, nothing_is_small):
    docs = create_df(spark, "documents", DOCUMENTS + EDGE_CASE_DOCUMENTS)
    edge_case_labels = [
        (None, 0),
        (100, None),
        (101, 7),
        (103, 0),
        (103, 1),
        (1, 1),
        (9001, 1),
        (9008, 1),
        (123456, 0),
    ]
    model = quality.fit_quality_model(
        docs, create_df(spark, "labels", LABELS + edge_case_labels), max_examples=60
    )
    scores = [
        row[0] for row in docs.select(quality.quality_score(spark, model)).collect()
    ]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)
    retained_counts = collect_row_counts(
        quality.drop_low_quality(docs, model).where("doc_id BETWEEN 0 AND 119"),
        "doc_id",
        "score",
    )
    assert retained_counts.keys() == {
        (doc_id, "theirs") for doc_id in range(120) if doc_id % 3
    }


def test_duplicate_rows_do_not_exhaust_training_budget(spark):
    """The max_indicators budget fits all twelve distinct texts, but not all duplicates of any single text."""
    docs = create_df(spark, "documents", DOCUMENTS[:12] * 400)
    model = quality.fit_quality_model(
        docs, create_df(spark, "labels", LABELS), max_indicators=1500
    )
    scores = model.scores(pa.array([text for _, text in DOCUMENTS[:12]]))
    assert (scores >= quality.MIN_SCORE).tolist() == [label for _, label in LABELS[:12]]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    data_dir = write_corpus(
        tmp_path_factory.mktemp("a"), documents=DOCUMENTS, labels=LABELS
    )
    baseline_rows = quality_scores(spark, data_dir).collect()
    held_out_ids = {row.doc_id for row in baseline_rows if row.held_out}
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in LABELS
    ]
    rescored_df = quality_scores(
        spark,
        write_corpus(
            tmp_path_factory.mktemp("b"), documents=DOCUMENTS, labels=flipped_labels
        ),
    )
    assert held_out_ids and sorted(rescored_df.collect()) == sorted(baseline_rows)


def test_coordinate_descent_converges_to_max_margin_solution():
    examples = [(np.array([0]), 1), (np.array([1]), -1), (np.array([0, 2]), 1)]
    weights, bias = quality.dual_coordinate_descent(
        examples, np.array([2.0, -3.0, 0.0]), cost=10
    )
    assert [*weights, bias] == pytest.approx([1, 1, 0, 0], abs=0.03)


def test_features_are_independent_of_other_texts_in_batch():
    text_indices, features = quality.ngram_indicators(
        pa.array(["so so", "", "so Far so good", "good"])
    )
    assert (
        features[text_indices == 2].tolist()
        == quality.ngram_indicators(pa.array(["so Far so good"]))[1].tolist()
    )
