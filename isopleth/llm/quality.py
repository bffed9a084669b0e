"""A text quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

A text is represented as the set of its hashed word and word-shape n-grams. Each indicator feature is scaled by its
log-count ratio between good and bad texts, computed with Spark over all labelled documents. A linear model with hinge
loss is then fitted on a bounded sample of them by dual coordinate descent (Hsieh et al., 2008).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.llm.arrays import distinct, group_into_lists, splitmix64
from isopleth.llm.frames import join_lookup
from isopleth.llm.tasks import map_texts, broadcast_model, text_slices, sanitized_text
from isopleth.llm.words import Words
from isopleth.session import stage_as_parquet

MIN_SCORE = 0.3
_WORD_BUCKETS, _SHAPE_BUCKETS = 1 << 18, 1 << 16
N_FEATURES = _WORD_BUCKETS + _SHAPE_BUCKETS
_WORD_ORDER, _SHAPE_ORDER = 2, 3
# Minimum document frequency. The ratio of a rarer feature would only leak the labels of the training texts.
_MIN_TEXTS_PER_FEATURE = 3
# Maps the hinge points, margins -1 and 1, to scores of about 0.05 and 0.95.
_SCORE_SLOPE = 3.0
_MAX_EPOCHS = 30
_EPOCHS_PER_FULL_PASS = 5
_TOLERANCE = 0.02
# ASCII capitals map to A, digits to 0 and all other letters to a. Punctuation is unchanged.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: a log-count ratio and a weight for each hashed n-gram, plus a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_indices, features = ngram_indicators(texts)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
        margins = np.bincount(
            text_indices, values * self.weights[features], len(texts)
        ) / np.where(norms, norms, 1)
        return (1 + np.tanh(_SCORE_SLOPE * (margins + self.bias) / 2)) / 2


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_indicators: int = 16_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train on the ``docs`` that have a quality of 0 or 1 in ``labels``, joined on doc_id.

    The ratios use all labelled documents. The linear model uses one text per id for at most ``max_examples`` ids,
    sampled by hash, with at most ``max_indicators`` n-grams in total. ``cost`` is the SVM's C parameter, which trades
    off hinge loss against regularisation.

    Null labels and null ids are ignored. Multiple labels for an id are resolved by majority vote, and ties are dropped.
    With no labelled text, the model scores every text 0.5.
    """
    votes = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        F.col("doc_id").alias("key")
    )
    majority = votes.agg(F.avg("quality").alias("share")).where("share != 0.5")
    resolved_labels = stage_as_parquet(
        majority.selectExpr("key", "share > 0.5 AS is_good")
    )
    texts = docs.select("doc_id", "text")
    labelled = join_lookup(
        texts, F.col("doc_id"), resolved_labels, try_broadcast=True
    ).where("is_good IS NOT NULL")
    ratios = log_count_ratios(_count_features(labelled))

    matched_labels = resolved_labels.join(
        texts.select(F.col("doc_id").alias("key")).distinct(), "key", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("key")).limit(max_examples)
    sample = texts.join(F.broadcast(sampled_labels), F.col("doc_id") == F.col("key"))
    return QualityModel(
        ratios,
        *dual_coordinate_descent(
            list(_collect_examples(sample, max_indicators)), ratios, cost
        ),
    )


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Score the ``text`` column from 0 to 1, higher being better. Null or empty texts are scored on the bias alone."""
    model_bc = broadcast_model(spark, model)
    return map_texts(lambda texts: pa.array(model_bc.value.scores(texts)), "double")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` whose text scores at least ``min_score``, unchanged and including duplicates."""
    return docs.where(quality_score(docs.sparkSession, model) >= min_score)


def _count_features(labelled: DataFrame) -> np.ndarray:
    """Return each feature's document frequency in bad texts (row 0) and good texts (row 1)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * N_FEATURES, np.int64)
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                text_indices, features = ngram_indicators(batch["text"][chunk])
                is_good = batch["is_good"][chunk].to_numpy(zero_copy_only=False)
                counts += np.bincount(
                    is_good[text_indices] * N_FEATURES + features, minlength=len(counts)
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})

    partial_counts = labelled.select(sanitized_text(), "is_good").mapInArrow(
        count_partition, "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), 2 * N_FEATURES
    ).reshape(2, N_FEATURES)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's frequency in good texts to its frequency in bad texts.

    Smoothing is proportional to class size, so that rare features aren't biased towards the minority class.
    """
    class_sizes = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_bad, log_good = np.log1p(counts * class_sizes.min() / class_sizes)
    return np.where(
        counts.sum(axis=0) >= _MIN_TEXTS_PER_FEATURE, log_good - log_bad, 0.0
    )


def _collect_examples(
    sample: DataFrame, max_indicators: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the features and label (1 or -1) of sampled documents in hash order, up to the ``max_indicators`` budget.

    Examples are deduplicated by id, so that duplicate rows can't exhaust the budget.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return group_into_lists(*ngram_indicators(texts), len(texts))

    features = map_texts(extract_features, "array<int>").alias("features")
    staged = stage_as_parquet(
        sample.select(F.xxhash64("doc_id").alias("turn"), "is_good", features)
    )
    sizes = sorted(staged.groupBy("turn").agg(F.max(F.size("features") + 1)).collect())
    n_selected = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_indicators, "right"
    )
    if n_selected:
        selected = staged.where(F.col("turn") <= sizes[n_selected - 1].turn)
        table = (
            selected.groupBy("turn", "is_good")
            .agg(F.min("features").alias("features"))
            .toArrow()
        )
        for row in np.argsort(table["turn"].to_numpy()):
            yield table["features"][row].values.to_numpy(), (
                1 if table["is_good"][row].as_py() else -1
            )


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, int]], ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    An example's vector holds the ratios of its features, L2-normalised so that long texts don't dominate.
    Most examples stay outside the margin, so only support vectors are visited between full passes (shrinking).
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    is_full_pass = True
    for epoch in range(1, _MAX_EPOCHS + 1):
        max_step = 0.0
        for i in rng.permutation(
            len(examples) if is_full_pass else np.flatnonzero(duals)
        ):
            features, label = examples[i]
            vector = ratios[features]
            vector /= np.linalg.norm(vector) or 1
            gradient = label * (weights[features] @ vector + bias) - 1
            step = (
                min(max(duals[i] - gradient / (vector @ vector + 1), 0), cost)
                - duals[i]
            )
            if step:
                duals[i] += step
                weights[features] += step * label * vector
                bias += step * label
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE and is_full_pass:
            break
        is_full_pass = max_step < _TOLERANCE or epoch % _EPOCHS_PER_FULL_PASS == 0
    return weights, bias


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs as two parallel arrays, in ascending order."""
    words = Words(texts)
    pairs = []
    for symbols, order, n_buckets, bucket_offset in (
        (words.hashes, _WORD_ORDER, _WORD_BUCKETS, 0),
        (_word_shapes(words), _SHAPE_ORDER, _SHAPE_BUCKETS, _WORD_BUCKETS),
    ):
        ngram_hashes = np.zeros(len(words), np.uint64)
        base = words.owners << 32 | bucket_offset
        for length in range(1, order + 1):
            ngram_hashes = splitmix64(ngram_hashes + np.roll(symbols, 1 - length))
            pairs.append(
                (base + (ngram_hashes & (n_buckets - 1)).view(np.int64))[
                    words.windows(length)
                ]
            )
    unique_pairs = distinct(np.concatenate(pairs))
    return unique_pairs >> 32, unique_pairs.astype(np.int32)


def _word_shapes(words: Words) -> np.ndarray:
    """Encode the classes of each word's first byte and last two bytes, and whether it repeats the previous word."""
    byte_offsets = (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    )
    first, second_last, last = (
        _BYTE_CLASSES[words.data[offsets]] for offsets in byte_offsets
    )
    is_repeat = np.zeros(len(words), np.uint64)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return first << 24 | second_last << 16 | last << 8 | is_repeat
