"""Language identification: the language whose character model gives a text the lowest cross-entropy.

A text is rejected, as in no known language, if even that cross-entropy is unusually high for the language. What is
usual is measured out of sample: the training texts are halved, and each half is scored by models of the other.

The models keep every n-gram. If they outgrow one broadcast they are dealt into shards, by language and then by
context. The texts are scanned once for each shard, and a text's bits in all pieces of a language add up to its whole.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isopleth.llm.frames import join_lookup, expand_struct
from isopleth.llm.kneser_ney import (
    ALL_CONTEXT_POSITIONS,
    Alphabet,
    CharacterModel,
    context_position,
    discounted_weights,
    is_needed_for,
    text_surprisal,
)
from isopleth.llm.tasks import (
    map_texts,
    make_struct_array,
    broadcast_model,
    text_slices,
    sanitized_text,
)
from isopleth.session import stage_as_parquet

UNDETERMINED = "und"
_BOTH_FOLDS = 2
_STEPS_PER_BIT = 100
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


class Shard(NamedTuple):
    """What is broadcast at a time: several whole languages, or a range of the contexts of a large one."""

    languages: list[str]
    positions: range = ALL_CONTEXT_POSITIONS


@dataclass(frozen=True)
class _ShardScorer:
    """The models of one shard, in memory."""

    alphabet: Alphabet
    models: list[CharacterModel]
    positions: range

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of symbols, and its bits under each model. Both are 0 for a text without letters."""
        lengths = np.zeros(len(texts), np.int64)
        bits = np.zeros((len(texts), len(self.models)))
        readable = {
            number: text
            for number, text in enumerate(texts.to_pylist())
            if any(map(str.isalpha, text))
        }
        if readable and self.models:
            rows = list(readable)
            grams, bounds = self.alphabet.ngrams(list(readable.values()))
            lengths[rows], bits[rows] = np.diff(bounds), text_surprisal(
                self.models, self.positions, grams, bounds
            )
        return lengths, bits


@dataclass(frozen=True)
class _LanguageClassifier:
    """Gives verdicts from the measures of all shards. ``columns`` has the language of each column of bits, sorted."""

    columns: list[str]
    thresholds: dict[str, float]

    def verdicts(self, lengths: np.ndarray, bits: np.ndarray) -> pa.StructArray:
        n_texts = len(lengths)
        rows = np.flatnonzero(lengths)
        names = np.full(n_texts, UNDETERMINED, object)
        scores = np.zeros(n_texts)
        entropies = np.full(n_texts, np.nan)
        rejected = np.ones(n_texts, bool)
        if len(rows):
            languages, starts = np.unique(
                np.array(self.columns, object), return_index=True
            )
            by_language = np.add.reduceat(bits[rows], starts, axis=1)
            best = by_language.argmin(axis=1)
            lowest = by_language.min(axis=1)
            names[rows], entropies[rows] = languages[best], lowest / lengths[rows]
            scores[rows] = 1 / np.exp2(lowest[:, None] - by_language).sum(axis=1)
            rejected[rows] = (
                entropies[rows]
                > np.array([self.thresholds.get(name, np.inf) for name in languages])[
                    best
                ]
            )
        entropies = pa.array(entropies, from_pandas=True)
        return make_struct_array(
            lang_pred=pa.array(names, pa.string()),
            score=scores,
            cross_entropy=entropies,
            rejected=rejected,
        )


@dataclass(frozen=True)
class LanguageModels:
    """A character model per language, and the cross-entropy beyond which a text is rejected as not of it.

    The ``weights`` are a stored table of ``(lang, gram, weight)``, which lasts as long as the application.
    """

    alphabet: Alphabet
    weights: DataFrame
    shards: list[Shard]
    thresholds: dict[str, float] = field(default_factory=dict)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """The verdicts on a few texts in memory. ``identify_languages`` gives those on a table."""
        lengths, bits = zip(
            *(self.scorer(shard).measure(texts) for shard in self.shards)
        )
        return self.judge().verdicts(lengths[0], np.hstack(bits))

    def scorer(self, shard: Shard) -> _ShardScorer:
        needed = self.weights.where(
            F.col("lang").isin(shard.languages) & is_needed_for(shard.positions)
        )
        models = {
            lang: CharacterModel.of(
                rows["gram"].to_numpy().view(np.uint64), rows["weight"].to_numpy()
            )
            for lang, rows in needed.toArrow()
            .to_pandas()
            .sort_values("gram")
            .groupby("lang")
        }
        return _ShardScorer(
            self.alphabet, [models[lang] for lang in shard.languages], shard.positions
        )

    def judge(self) -> _LanguageClassifier:
        return _LanguageClassifier(
            [lang for shard in self.shards for lang in shard.languages], self.thresholds
        )


def fit_language_models(
    docs: DataFrame, rejection_rate: float = 0.01, max_ngrams: int = 2_000_000
) -> LanguageModels:
    """Learn from the whole ``text`` of all ``docs`` whose ``lang`` isn't null. Repeated rows count again.

    Each threshold rejects about ``rejection_rate`` of its language's own texts. All n-grams are kept. About
    ``max_ngrams`` of them are in memory at a time, which sets the number of scans and not the results.
    """
    alphabet = Alphabet()
    # Halving by text keeps copies together, so that no text is scored by a model that has seen it.
    half = F.pmod(F.xxhash64("text"), F.lit(2)).alias("half")
    examples = docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), half, sanitized_text()
    )
    counts = stage_as_parquet(_count_ngrams(examples, alphabet))
    pooled = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("half", F.lit(_BOTH_FOLDS))
    )
    weights = stage_as_parquet(
        discounted_weights(counts.unionByName(pooled), ["half", "lang"])
    )
    tables = (
        weights.where(F.col("half") == number).drop("half")
        for number in (0, 1, _BOTH_FOLDS)
    )
    *halves, whole = (
        LanguageModels(alphabet, table, _plan_shards(table, max_ngrams))
        for table in tables
    )
    return replace(
        whole, thresholds=_calibrate_thresholds(examples, halves, rejection_rate)
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add these columns to every row of ``docs``, from its ``text`` alone. They replace any of the same name.

    - lang_pred: the best language, of equally good ones the first by name.
    - score: its share of the likelihood of all languages, from 0 to 1.
    - cross_entropy: its bits per character.
    - rejected: whether that is too many for a text in this language.

    A text that is null or has no letter is ``und``, with score 0 and rejected. So is any text if nothing was learned.
    """
    judge = models.judge()
    if len(models.shards) == 1:
        shared = broadcast_model(docs.sparkSession, models.scorer(models.shards[0]))
        return expand_struct(
            docs,
            map_texts(
                lambda texts: judge.verdicts(*shared.value.measure(texts)),
                _PREDICTION_SCHEMA,
            ),
        )

    def decide(lengths: pa.Array, bits: pa.Array) -> pa.Array:
        return judge.verdicts(
            lengths.to_numpy(),
            bits.flatten().to_numpy().reshape(-1, len(judge.columns)),
        )

    key = F.unhex(F.sha2(sanitized_text(), 256))
    texts = docs.select(key.alias("key"), "text")
    scans = functools.reduce(
        DataFrame.union,
        [_scan(texts, models, number) for number in range(len(models.shards))],
    )
    bits = F.flatten(F.array_sort(F.collect_list(F.struct("shard", "bits")))["bits"])
    measures = scans.groupBy("key").agg(
        F.max("length").alias("length"), bits.alias("bits")
    )
    verdicts = measures.select(
        "key",
        F.arrow_udf(decide, _PREDICTION_SCHEMA)("length", "bits").alias("verdict"),
    )
    spread_by = F.col("doc_id") if "doc_id" in docs.columns else None
    return join_lookup(
        docs,
        key,
        stage_as_parquet(verdicts.select("key", "verdict.*")),
        spread_by,
        try_broadcast=True,
    )


def _scan(texts: DataFrame, models: LanguageModels, number: int) -> DataFrame:
    """``(key, shard, length, bits)`` of every distinct text under one shard, which is released afterwards."""
    shared = broadcast_model(texts.sparkSession, models.scorer(models.shards[number]))

    def measure(part: pa.Array) -> pa.Array:
        lengths, bits = shared.value.measure(part)
        return make_struct_array(
            length=lengths, bits=pa.array(list(bits), pa.list_(pa.float64()))
        )

    measured = texts.select(
        "key", map_texts(measure, "length long, bits array<double>").alias("measures")
    )
    stored = stage_as_parquet(
        measured.select(
            "key", F.lit(number).alias("shard"), "measures.*"
        ).dropDuplicates(["key"])
    )
    shared.destroy()
    return stored


def _count_ngrams(examples: DataFrame, alphabet: Alphabet) -> DataFrame:
    shared = broadcast_model(examples.sparkSession, alphabet)

    def count_in(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        slices = (
            shared.value.ngrams(texts[part].to_pylist())[0]
            for part in text_slices(texts)
        )
        grams, counts = map(
            np.concatenate,
            zip(*(np.unique(grams, return_counts=True) for grams in slices)),
        )
        grams, places = np.unique(grams, return_inverse=True)
        return grams.view(np.int64), np.bincount(places, counts).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                batch.select(["lang", "half"]).to_pandas().groupby(["lang", "half"])
            )
            for (lang, half), rows in groups.indices.items():
                grams, counts = count_in(batch["text"].take(rows))
                labels = {
                    "lang": pa.repeat(lang, len(grams)),
                    "half": pa.repeat(half, len(grams)),
                }
                yield pa.record_batch(labels | {"gram": grams, "n": counts})

    partial = examples.mapInArrow(count, "lang string, half long, gram long, n long")
    return partial.groupBy("lang", "half", "gram").agg(F.sum("n").alias("n"))


def _plan_shards(weights: DataFrame, max_ngrams: int) -> list[Shard]:
    """At least one shard, in the order of the languages' names.

    A context is never cut, so a piece of a language can exceed ``max_ngrams`` by a few times the size of its alphabet.
    """
    shards, room = [], 0
    for lang, size in sorted(weights.groupBy("lang").count().collect()):
        if size <= room:
            shards[-1].languages.append(lang)
            room -= size
        else:
            pieces = _balanced_ranges(
                weights.where(F.col("lang") == lang), math.ceil(size / max_ngrams)
            )
            shards += [Shard([lang], positions) for positions in pieces]
            room = max_ngrams - size
    return shards or [Shard([])]


def _balanced_ranges(weights: DataFrame, n_ranges: int) -> list[range]:
    """Ranges that cover all positions, each with about as many of the ``weights``."""
    if n_ranges == 1:
        return [ALL_CONTEXT_POSITIONS]
    shares = [number / n_ranges for number in range(1, n_ranges)]
    cuts = weights.agg(
        F.percentile_approx(context_position(), shares, max(10_000, 100 * n_ranges))
    ).first()[0]
    return [
        range(*ends)
        for ends in itertools.pairwise(
            sorted({ALL_CONTEXT_POSITIONS.start, *cuts, ALL_CONTEXT_POSITIONS.stop})
        )
    ]


def _calibrate_thresholds(
    examples: DataFrame, halves: list[LanguageModels], rejection_rate: float
) -> dict[str, float]:
    """For each language, the cross-entropy that all but ``rejection_rate`` of its recognised texts stay within."""
    scored = (
        identify_languages(examples.where(F.col("half") == half), models)
        for half, models in zip((1, 0), halves)
    )
    recognised = DataFrame.union(*scored).where(
        "lang = lang_pred AND cross_entropy >= 0"
    )
    step = F.ceil(F.col("cross_entropy") * _STEPS_PER_BIT).alias("step")
    histogram = recognised.groupBy("lang", step).count()
    limits = histogram.groupBy("lang").agg(
        F.percentile("step", 1 - rejection_rate, F.col("count")) / _STEPS_PER_BIT
    )
    return dict(limits.collect())
