import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from isopleth.llm import kneser_ney
from isopleth.llm.jobs import document_languages, read_corpus_table
from isopleth.llm.languages import fit_language_models, identify_languages
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_df, generate_text
from tests.support import get_test_data_dir

# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ta ne ri so lu me ka di fo wen", "bb": "ра но ви ск ол ту же 語 𐐨"}
TRAINING_DOCUMENTS = [
    (i, generate_text(i, 30, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for i in range(150)
]


@pytest.fixture(scope="module")
def models(spark):
    return fit_language_models(
        create_df(spark, "documents", TRAINING_DOCUMENTS + EDGE_CASE_DOCUMENTS),
        rejection_rate=0.02,
    )


def reference_cross_entropy(text: str, training_texts: list[str]) -> float:
    """Compute cross-entropy with standard interpolated Kneser-Ney. Expects lowercase words separated by single spaces."""

    def extract_ngrams(text: str) -> list[str]:
        return [f"   {text} "[i : i + 4] for i in range(len(text) + 1)]

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        context_counts = {
            other: count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        }
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(context_counts.get(ngram, 0) - 0.75, 0)
            + 0.75 * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts.values())

    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    return np.mean([-math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


def test_cross_entropy_matches_reference_implementation(models):
    texts = {"aa": "a tane xyz wenfo", "bb": "рано 語𐐨 q"}
    predictions = models.identify(
        pa.array([f"12 {text.upper().replace(' ', ', ')}!" for text in texts.values()])
    ).to_pylist()
    for (lang, text), prediction in zip(texts.items(), predictions):
        expected = reference_cross_entropy(
            text,
            [
                doc_text
                for _, doc_text, doc_lang in TRAINING_DOCUMENTS
                if doc_lang == lang
            ],
        )
        assert (prediction["lang_pred"], prediction["cross_entropy"]) == (
            lang,
            pytest.approx(expected),
        )


def test_rejects_unknown_language_with_few_false_rejections(models):
    def compute_rejection_rate(syllables: str) -> float:
        texts = pa.array(
            [generate_text(seed, 30, syllables) for seed in range(1000, 1300)]
        )
        return np.mean(models.identify(texts).field("rejected").to_pylist())

    assert compute_rejection_rate(SYLLABLES["aa"]) <= 0.04
    assert compute_rejection_rate("ant ol ik rem us") == 1


def test_returns_prediction_for_edge_case_rows(spark, models):
    rows = identify_languages(
        create_df(spark, "documents", [*EDGE_CASE_DOCUMENTS, (1, "12 + ½ ́")]), models
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 1
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_sharded_model_bounds_shard_size_and_probabilities_sum_to_one(spark):
    docs = create_df(
        spark, "documents", [*TRAINING_DOCUMENTS[:150], (1, None, "aa"), (2, "", "aa")]
    )
    sharded_models = fit_language_models(docs, max_ngrams=200)
    scorers = [sharded_models.scorer(shard) for shard in sharded_models.shards]
    n_symbols = len(set(SYLLABLES["aa"]))
    assert all(
        0 < len(scorer.models[0].weights.hashes) <= 200 + 4 * n_symbols
        for scorer in scorers
    )
    for ngram in sharded_models.alphabet.ngrams(["tane q"])[0]:
        ngrams, offsets = ngram >> 16 << 16 | np.arange(
            1 << 16, dtype=np.uint64
        ), np.arange((1 << 16) + 1)
        surprisal = sum(
            kneser_ney.text_surprisal(scorer.models, scorer.positions, ngrams, offsets)
            for scorer in scorers
        )
        assert np.exp2(-surprisal).sum() == pytest.approx(1)


def test_sharding_preserves_predictions_with_imbalanced_languages(
    spark, nothing_is_small
):
    training_df = create_df(
        spark,
        "documents",
        TRAINING_DOCUMENTS[:150] * 40
        + TRAINING_DOCUMENTS[150:156]
        + [(1, "xyz zyx", "cc")],
    )
    texts = [
        generate_text(seed, 30, syllables)
        for syllables in SYLLABLES.values()
        for seed in range(1000, 1010)
    ]
    docs = create_df(
        spark,
        "documents",
        enumerate([*texts, "xyz", "ant ol ik", "12", "", None, *[texts[0]] * 8]),
    )
    unsharded_rows, sharded_rows = (
        identify_languages(docs, fit_language_models(training_df, max_ngrams=limit))
        .orderBy("doc_id")
        .collect()
        for limit in (2_000_000, 500)
    )
    assert [row.lang_pred for row in sharded_rows[:21]] == ["aa"] * 10 + ["bb"] * 10 + [
        "cc"
    ]
    for actual, expected in zip(sharded_rows, unsharded_rows, strict=True):
        approx_fields = {
            name: pytest.approx(expected[name], rel=1e-9)
            for name in ("score", "cross_entropy")
            if expected[name]
        }
        assert actual.asDict() == expected.asDict() | approx_fields


def test_held_out_accuracy(spark):
    data_dir = get_test_data_dir("sf0.01")
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out_df = (
        document_languages(spark, data_dir).where("held_out").join(docs, "doc_id")
    )
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.04
