"""Exact substring deduplication: remove every long word sequence that occurs more than once in a corpus.

Documents are factorised against indexed reference blocks (see ``rlz``). Comparing every block with every document
would take quadratic time, so blocks are partitioned by content, such that only one of them can give a long factor:

1. The *anchor* of a window is its minimiser, the smallest hash of its n-grams, so equal windows have equal anchors.
   Consecutive windows with the same anchor form a *passage*. Passages overlap, and every window lies in exactly one.
2. Passages whose anchor occurs once cannot match and are filtered out. This step shuffles only hashes.
3. The text of the rest is fetched, once per distinct passage, and partitioned into blocks by anchor.
4. Each block is indexed and parsed, and the repeated spans are joined back to all occurrences of their passages.

Words are compared exactly, except that two passages are treated as equal if both of their 64-bit hashes match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isopleth.llm.arrays import group_into_lists, run_offsets
from isopleth.llm.frames import (
    join_lookup,
    document_key,
    temp_column_name,
    expand_struct,
)
from isopleth.llm.rlz import ReferenceBlock
from isopleth.llm.tasks import map_texts, make_struct_array, rebatch_by_group
from isopleth.llm.words import Words
from isopleth.session import stage_as_parquet

WINDOW_WORDS = 35
# A common phrase can anchor any number of distinct passages. Above this limit, they are grouped by window instead.
MAX_PASSAGES_PER_ANCHOR = 1024
_PASSAGES_PER_BLOCK = 4096


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` every word inside a window of ``window_words`` words that occurs more than once in ``docs``.

    Words are split on ASCII whitespace and compared without normalisation. Repeats are detected on the input, and all
    occurrences are removed, including those within one document. Adds or replaces the columns n_words and n_removed.

    A null text stays null and has no words. A text shorter than a window is unchanged. Every row is a separate document
    regardless of its id, so duplicate rows count as repeats of each other. Empty input gives an empty result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
        words = Words(texts)
        is_repeated = words.covered(*words.ranges_of(spans))
        n_removed = words.count_per_text(is_repeated)
        return make_struct_array(
            text=words.texts_without(is_repeated),
            n_words=words.counts,
            n_removed=n_removed,
        )

    keyed_texts = docs.select(document_key(), "text")
    occurrences = _filter_shared_anchors(
        stage_as_parquet(_extract_passages(keyed_texts, window_words))
    )
    repeats = _find_repeats(
        stage_as_parquet(_fetch_distinct_passages(keyed_texts, occurrences)),
        window_words,
    )
    with_repeats = join_lookup(
        occurrences,
        F.struct("anchor", "digest"),
        repeats,
        spread_by=F.struct("key", "first"),
    )
    span = F.expr("struct(first + start AS start, first + end AS end)")
    spans_col = temp_column_name()
    result_col = temp_column_name()
    spans_by_doc = stage_as_parquet(
        with_repeats.where("start IS NOT NULL")
        .groupBy("key")
        .agg(F.collect_set(span).alias(spans_col))
    )

    df = join_lookup(docs, document_key(), spans_by_doc)
    df = df.withColumn(
        result_col,
        map_texts(remove_spans, "text string, n_words long, n_removed long", spans_col),
    )
    fields = F.col(result_col).withField(
        "text", F.when(F.col("text").isNotNull(), F.col(result_col).text)
    )
    return expand_struct(df, fields).drop(spans_col, result_col)


def _extract_passages(keyed_texts: DataFrame, window_words: int) -> DataFrame:
    """Return the position, anchor and content hash of each passage."""
    anchor_words = max(window_words // 3, 1)
    ngrams_per_window = window_words - anchor_words + 1

    def split_into_passages(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        windows = words.windows(window_words)
        ngram_hashes = words.run_hashes(
            np.arange(len(words) - anchor_words + 1), anchor_words
        )
        anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[windows]
        # A passage also ends when its anchor leaves the window and an equal one replaces it, as in periodic text.
        # This ensures that two equal windows never lie in the same passage.
        is_passage_start = ngram_hashes[windows - 1] == anchors
        is_passage_start[run_offsets(anchors, words.owners[windows])[:-1]] = True
        first_windows = np.flatnonzero(is_passage_start)
        starts = windows[first_windows]
        lengths = np.diff(first_windows, append=len(windows)) + window_words - 1
        passages = make_struct_array(
            first=starts - words.bounds[words.owners[starts]],
            length=lengths,
            anchor=anchors[first_windows].view(np.int64),
            digest=words.run_hashes(starts, lengths).view(np.int64),
        )
        return group_into_lists(words.owners[starts], passages, len(texts))

    passages = map_texts(
        split_into_passages,
        "array<struct<first: long, length: long, anchor: long, digest: long>>",
    )
    return keyed_texts.select("key", passages.alias("passages")).select(
        "key", F.inline("passages")
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _filter_shared_anchors(passages: DataFrame) -> DataFrame:
    shared_anchors = stage_as_parquet(
        passages.groupBy(F.col("anchor").alias("key")).count().where("count > 1")
    )
    with_counts = join_lookup(
        passages, F.col("anchor"), shared_anchors, spread_by=F.struct("key", "first")
    )
    return stage_as_parquet(with_counts.where("count IS NOT NULL").drop("count"))


def _fetch_distinct_passages(
    keyed_texts: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return each distinct passage with its text, read from an arbitrary occurrence."""

    def extract_excerpts(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
        words = Words(texts)
        starts, ends = words.ranges_of(spans)
        return group_into_lists(
            words.owners[starts], words.excerpts(starts, ends - starts), len(texts)
        )

    location_aggs = (
        F.first(name).alias(name) for name in ("doc_id", "text_hash", "first", "length")
    )
    flattened = occurrences.select("key.*", "first", "length", "anchor", "digest")
    distinct_passages = flattened.groupBy("anchor", "digest").agg(
        *location_aggs, (F.count("*") > 1).alias("has_copy")
    )
    span = F.expr(
        "struct(first AS start, first + length AS end, anchor, digest, has_copy)"
    )
    spans_by_doc = distinct_passages.groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    ).agg(F.collect_list(span).alias("wanted"))
    excerpts = keyed_texts.join(stage_as_parquet(spans_by_doc), "key").withColumn(
        "text", map_texts(extract_excerpts, "array<string>", "wanted")
    )
    exploded = excerpts.select(F.inline(F.arrays_zip("wanted", "text")))
    return exploded.select("wanted.anchor", "wanted.digest", "wanted.has_copy", "text")


def _find_repeats(passages: DataFrame, window_words: int) -> DataFrame:
    """Find the repeated words of each passage. All its windows overlap, so those words always form a single span."""
    anchor_counts = passages.groupBy(F.col("anchor").alias("key")).count()
    skewed_anchors = stage_as_parquet(
        anchor_counts.where(F.col("count") > MAX_PASSAGES_PER_ANCHOR)
    )
    with_counts = join_lookup(
        passages,
        F.col("anchor"),
        skewed_anchors,
        spread_by=F.col("digest"),
        try_broadcast=True,
    )
    spans = _parse_in_blocks(
        with_counts.where("count IS NULL").drop("count"), window_words
    )
    if not skewed_anchors.isEmpty():
        spans = spans.unionByName(
            _match_by_window(
                with_counts.where("count IS NOT NULL").drop("count"), window_words
            )
        )
    by_passage = spans.groupBy(F.struct("anchor", "digest").alias("key"))
    return stage_as_parquet(
        by_passage.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _parse_in_blocks(passages: DataFrame, window_words: int) -> DataFrame:
    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["anchor"], _PASSAGES_PER_BLOCK):
            words = Words(batch["text"])
            word_ids = words.values.dictionary_encode().indices.to_numpy()
            block = ReferenceBlock(
                word_ids, words.bounds, batch["has_copy"].to_numpy(zero_copy_only=False)
            )
            passage_ids, starts, ends = block.repeats(window_words)
            keys = {
                name: batch[name].take(passage_ids) for name in ("anchor", "digest")
            }
            yield pa.record_batch(keys | {"start": starts, "end": ends})

    partitioned = passages.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        parse_partition, "anchor long, digest long, start long, end long"
    )


def _match_by_window(passages: DataFrame, window_words: int) -> DataFrame:
    """Find repeated spans by grouping on window text, for anchors with too many passages for one block."""
    with_words = passages.withColumn("words", F.split("text", r"[\x20\x09-\x0D]+"))
    with_starts = with_words.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("words") - window_words))
    )
    window = F.array_join(
        F.slice("words", F.col("start") + 1, window_words), " "
    ).alias("window")
    windows = with_starts.select("anchor", "digest", "has_copy", "start", window)
    repeat_flags = windows.groupBy(F.col("window").alias("key")).agg(
        F.expr("count(*) > 1 OR any(has_copy) AS is_repeat")
    )
    flagged = join_lookup(
        windows,
        F.col("window"),
        repeat_flags.where("is_repeat"),
        spread_by=F.col("digest"),
    )
    return flagged.where("is_repeat").select(
        "anchor", "digest", "start", (F.col("start") + window_words).alias("end")
    )
