"""Detect and remove corpus passages that also appear in a benchmark.

The benchmark's word n-grams are broadcast as a hash set. Tasks slide a window over each document, look up its hash,
and verify every hit word by word, so hash collisions never cause false positives. The corpus isn't shuffled.
"""

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isopleth.llm.arrays import distinct, group_into_lists, concat_ranges, run_offsets
from isopleth.llm.frames import (
    join_lookup,
    document_key,
    temp_column_name,
    expand_struct,
)
from isopleth.llm.tasks import (
    map_texts,
    make_struct_array,
    broadcast_model,
    sanitized_text,
)
from isopleth.llm.words import WORD_SPANS_TYPE, Words
from isopleth.session import stage_as_parquet

WINDOW_WORDS = 10
# Approximate size of the benchmark text per broadcast index. The index uses about ten times as much memory.
# Larger benchmarks are hash-partitioned into shards, and the corpus is scanned once per shard.
SHARD_BYTES = 16 << 20
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_HITS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {WORD_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate each row of ``docs`` with its overlap with the ``(item_id, text)`` items of ``benchmark``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or all of a shorter item. These columns are added or overwritten:

    - n_words: the number of words in the document, or 0 for null text.
    - n_hit: the number of words covered by a matching window.
    - item_ids: the distinct ids of matching items, as sorted strings. Items with a null id match but aren't listed.
    - spans: the maximal runs of matched words.

    Duplicate documents get identical results. Items without words, and an empty benchmark, produce no matches.
    """
    annotated_docs, hits_col = _with_hits(docs, benchmark, window_words)
    return expand_struct(annotated_docs, F.col(hits_col)).drop(hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    annotated_docs, hits_col = _with_hits(docs, benchmark, window_words)
    return annotated_docs.where(F.col(hits_col).n_hit == 0).drop(hits_col)


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from each document's text. All rows and nulls are preserved."""

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
        words = Words(texts, _SEPARATORS)
        return words.texts_without(words.covered(*words.ranges_of(spans)))

    annotated_docs, hits_col = _with_hits(docs, benchmark, window_words)
    cleaned_text = F.when(
        F.col("text").isNotNull(),
        map_texts(remove_spans, "string", F.col(hits_col).spans),
    )
    return annotated_docs.withColumn("text", cleaned_text).drop(hits_col)


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, str]:
    """Return the documents with a temporary struct column of benchmark hits, and the name of that column."""
    items = benchmark.select(F.col("item_id").cast("string"), sanitized_text())
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / SHARD_BYTES)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    *other_shards, last_shard = (items.where(shard_id == i) for i in range(n_shards))
    hits_col = temp_column_name()
    annotated_docs = docs.withColumn(
        hits_col, F.lit(None).cast(f"struct<{_HITS_SCHEMA}>")
    )
    if other_shards:
        scans = (
            annotated_docs.select(
                document_key(), _scan(shard, window_words, hits_col).alias("hits")
            )
            for shard in other_shards
        )
        shard_hits = functools.reduce(
            DataFrame.union,
            [
                stage_as_parquet(scan.where("hits.n_hit > 0").distinct())
                for scan in scans
            ],
        )
        merged_fields = (
            F.flatten(F.collect_list(f"hits.{name}")).alias(name)
            for name in ("item_ids", "spans")
        )
        previous_hits = stage_as_parquet(
            shard_hits.groupBy("key").agg(F.struct(*merged_fields).alias(hits_col))
        )
        annotated_docs = join_lookup(
            docs, document_key(), previous_hits, try_broadcast=True
        )
    return (
        annotated_docs.withColumn(hits_col, _scan(last_shard, window_words, hits_col)),
        hits_col,
    )


def _scan(items: DataFrame, window_words: int, previous_hits_col: str) -> Column:
    """Return each document's hits in one benchmark shard, merged with the hits from previous shards."""
    shard = items.toArrow()
    index = WindowIndex(
        shard["item_id"].combine_chunks(), shard["text"].combine_chunks(), window_words
    )
    broadcast_index = broadcast_model(items.sparkSession, index)

    def scan_batch(
        texts: pa.Array, previous_item_ids: pa.ListArray, previous_spans: pa.ListArray
    ) -> pa.Array:
        words = _normalised_words(texts)
        is_hit, item_ids = broadcast_index.value.search(words)
        is_hit |= words.covered(*words.ranges_of(previous_spans))
        id_list_pairs = zip(item_ids.to_pylist(), previous_item_ids.to_pylist())
        item_ids = pa.array(
            [sorted({*new, *(old or ())} - {None}) for new, old in id_list_pairs],
            pa.list_(pa.string()),
        )
        n_hit = words.count_per_text(is_hit)
        return make_struct_array(
            n_words=words.counts,
            n_hit=n_hit,
            item_ids=item_ids,
            spans=words.spans_of(is_hit),
        )

    return map_texts(
        scan_batch,
        _HITS_SCHEMA,
        F.col(previous_hits_col).item_ids,
        F.col(previous_hits_col).spans,
    )


def _normalised_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), _SEPARATORS)


class WindowIndex:
    """An inverted index from distinct word windows, sorted by hash, to the benchmark items that contain them."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words = _normalised_words(texts)
        is_short = (words.counts > 0) & (words.counts < window_words)
        starts = np.concatenate(
            [words.windows(window_words), words.bounds[:-1][is_short]]
        )
        lengths = np.minimum(words.counts[words.owners[starts]], window_words)
        hashes = words.run_hashes(starts, lengths)
        order = np.argsort(hashes)
        hashes, starts, lengths = (
            hashes[order],
            starts[order].astype(np.int32),
            lengths[order].astype(np.int32),
        )
        self.item_ids = item_ids
        self.words = words.values
        self.items = words.owners[starts].astype(np.int32)

        is_new = np.zeros(len(hashes) + 1, bool)
        is_new[run_offsets(hashes, lengths)] = True
        repeat_indices = np.flatnonzero(~is_new)
        is_new[repeat_indices] = ~self._same_words(
            starts[repeat_indices - 1],
            self.words,
            starts[repeat_indices],
            lengths[repeat_indices],
        )
        self.item_bounds = np.flatnonzero(is_new)
        self.hashes, self.firsts, self.lengths = (
            values[is_new[:-1]] for values in (hashes, starts, lengths)
        )
        self.window_lengths = distinct(lengths).tolist()

        # Prefilter on a bitmap of hash prefixes so that most windows skip the binary search.
        n_bits = len(self.hashes).bit_length() + 3
        self.shift = 64 - n_bits
        self.is_occupied = np.zeros(1 << n_bits, bool)
        self.is_occupied[self.hashes >> self.shift] = True

    def search(self, words: Words) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words covered by a matching window, and the matching item ids for each text."""
        matches = [self._occurrences(words, length) for length in self.window_lengths]
        starts, window_indices = np.concatenate(
            [np.zeros((2, 0), np.int64), *matches], axis=1
        )
        is_hit = words.covered(starts, starts + self.lengths[window_indices])
        text_indices, window_indices = np.divmod(
            distinct(words.owners[starts] << 32 | window_indices), 1 << 32
        )
        n_items = (
            self.item_bounds[window_indices + 1] - self.item_bounds[window_indices]
        )
        item_indices = self.items[
            concat_ranges(self.item_bounds[window_indices], n_items)
        ]
        text_indices, item_indices = np.divmod(
            distinct(np.repeat(text_indices, n_items) << 32 | item_indices), 1 << 32
        )
        return is_hit, group_into_lists(
            text_indices, self.item_ids.take(item_indices), len(words.counts)
        )

    def _occurrences(self, words: Words, length: int) -> np.ndarray:
        starts = words.windows(length)
        hashes = words.run_hashes(starts, length)
        is_candidate = self.is_occupied[hashes >> self.shift]
        low, high = (
            np.searchsorted(self.hashes, hashes[is_candidate], side)
            for side in ("left", "right")
        )
        pairs = np.stack(
            [
                np.repeat(starts[is_candidate], high - low),
                concat_ranges(low, high - low),
            ]
        )
        pairs = pairs[:, self.lengths[pairs[1]] == length]
        starts, window_indices = pairs
        return pairs[
            :,
            self._same_words(
                self.firsts[window_indices],
                words.values,
                starts,
                self.lengths[window_indices],
            ),
        ]

    def _same_words(
        self,
        index_starts: np.ndarray,
        words: pa.Array,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for position in range(lengths.max(initial=0)):
            offsets = np.minimum(position, lengths - 1)
            is_equal &= pc.equal(
                self.words.take(index_starts + offsets), words.take(starts + offsets)
            ).to_numpy(zero_copy_only=False)
        return is_equal
