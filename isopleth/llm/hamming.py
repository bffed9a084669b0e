"""Self-join 64-bit fingerprints on Hamming distance by traversing binary tries.

The bits are split into blocks. Two fingerprints that differ in at most d bits differ in at most d blocks, so one
trie is built for each choice of matching blocks, with those bits as the prefix. Prefixes must match exactly, which
lets Spark partition by the subtrees below them. Each task then traverses pairs of nodes within its subtrees, counts
the bits known to differ, and prunes a pair as soon as that count exceeds d.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isopleth.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from isopleth.llm.frames import join_lookup
from isopleth.llm.tasks import rebatch_by_group
from isopleth.session import stage_as_parquet

# Subtrees with more fingerprints than this are split across several tasks.
SUBTREE_SIZE = 2048
_MAX_TOP_BITS = 40
_FINGERPRINTS_PER_BATCH = 16_384
_PAIRS_PER_STEP = 65_536


def hamming_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all pairs within ``max_distance``.

    ``fingerprints`` must be a materialised table with distinct values in its ``fingerprint`` column. Tasks return
    spanning forests, so the number of edges for a dense cluster is linear in its size rather than quadratic.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            batches, ["subtree", "share"], _FINGERPRINTS_PER_BATCH
        ):
            offsets = run_offsets(
                batch["subtree"].to_numpy(), batch["share"].to_numpy()
            )
            labels = cluster_subtrees(
                batch["path"].to_numpy().view(np.uint64), offsets, max_distance
            )
            non_roots = np.flatnonzero(labels != np.arange(len(batch)))
            values = batch["fingerprint"].to_numpy()
            yield pa.record_batch(
                {"a": values[non_roots], "b": values[labels[non_roots]]}
            )

    entries = _split_skewed_subtrees(_build_trie_entries(fingerprints, max_distance))
    sorted_entries = entries.repartition("subtree", "share").sortWithinPartitions(
        "subtree", "share", "path"
    )
    return sorted_entries.mapInArrow(find_edges, "a long, b long")


def _build_trie_entries(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's path in each trie, using enough blocks to keep the average subtree small."""
    n_fingerprints = fingerprints.count()
    for n_blocks in range(max_distance + 1, max_distance + 5):
        prefix_bits = min(64 // n_blocks * (n_blocks - max_distance), _MAX_TOP_BITS)
        if n_fingerprints >> prefix_bits <= SUBTREE_SIZE // 2:
            break
    block_combinations = itertools.combinations(
        range(n_blocks), n_blocks - max_distance
    )
    paths = F.array(
        *(
            _permute_blocks(F.col("fingerprint"), prefix_blocks, n_blocks)
            for prefix_blocks in block_combinations
        )
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(paths).alias("trie", "path")
    )
    subtree_id = F.shiftleft(
        F.col("trie").cast("long"), prefix_bits
    ) + F.shiftrightunsigned("path", 64 - prefix_bits)
    return entries.select("fingerprint", "path", subtree_id.alias("subtree"))


def _permute_blocks(
    fingerprint: Column, prefix_blocks: tuple[int, ...], n_blocks: int
) -> Column:
    path = F.lit(0).cast("long")
    for block in sorted(range(n_blocks), key=lambda block: block not in prefix_blocks):
        start = 64 * block // n_blocks
        end = 64 * (block + 1) // n_blocks
        bits = F.shiftrightunsigned(F.shiftleft(fingerprint, start), 64 - (end - start))
        path = F.shiftleft(path, end - start).bitwiseOR(bits)
    return path


def _split_skewed_subtrees(entries: DataFrame) -> DataFrame:
    """Split skewed subtrees into buckets, with one ``share`` per bucket pair so any two entries are still compared.

    The number of buckets grows with the square root of the subtree size, which balances task size against replication.
    """
    subtree_sizes = (
        entries.groupBy(F.col("subtree").alias("key"))
        .count()
        .where(F.col("count") > SUBTREE_SIZE)
    )
    skewed_subtrees = stage_as_parquet(
        subtree_sizes.select(
            "key", F.ceil(2 * F.sqrt(F.col("count") / SUBTREE_SIZE)).alias("n_parts")
        )
    )
    joined = join_lookup(
        entries,
        F.col("subtree"),
        skewed_subtrees,
        spread_by=F.col("path"),
        try_broadcast=True,
    )
    bucket = F.pmod(F.xxhash64("path"), F.col("n_parts"))
    other_bucket = (bucket + F.col("step")) % F.col("n_parts")
    bucket_pair_id = F.coalesce(
        F.least(bucket, other_bucket) * F.col("n_parts")
        + F.greatest(bucket, other_bucket),
        F.lit(0),
    )
    replicated = joined.withColumn(
        "step", F.explode_outer(F.sequence(F.lit(1), F.col("n_parts") - 1))
    )
    return replicated.select(
        "subtree", bucket_pair_id.alias("share"), "path", "fingerprint"
    )


class _Trie(NamedTuple):
    """Path-compressed tries over sorted paths.

    Node i covers ``paths[start[i]:end[i]]``, which differ only in the bits set in ``open_bits[i]``. An internal node
    branches on the highest of those bits into the nodes ``child[i]`` and ``child[i] + 1``.
    """

    start: np.ndarray
    end: np.ndarray
    open_bits: np.ndarray
    child: np.ndarray


def _build_trie(paths: np.ndarray, offsets: np.ndarray) -> _Trie:
    start, end, levels, n_nodes = offsets[:-1], offsets[1:], [], 0
    while len(start):
        sizes = end - start
        node_paths = paths[concat_ranges(start, sizes)]
        node_offsets = lengths_to_offsets(sizes)[:-1]
        xor_first = node_paths ^ np.repeat(paths[start], sizes)
        xor_last = node_paths ^ np.repeat(paths[end - 1], sizes)
        varying_bits = np.bitwise_or.reduceat(xor_first, node_offsets)
        split = start + np.add.reduceat(
            xor_first < xor_last, node_offsets, dtype=np.int64
        )
        is_internal = varying_bits != 0
        n_nodes += len(start)
        levels.append(
            (start, end, varying_bits, n_nodes + 2 * (np.cumsum(is_internal) - 1))
        )
        start, end = (
            np.column_stack(pair)[is_internal].ravel()
            for pair in ((start, split), (split, end))
        )
    return _Trie(*map(np.concatenate, zip(*levels)))


def cluster_subtrees(
    paths: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each path with the smallest index in its connected component.

    Two paths are adjacent if they are in the same subtree and differ in at most ``max_distance`` bits.
    """
    trie = _build_trie(paths, offsets)
    labels = np.arange(len(paths))
    run_ids = np.arange(len(paths))
    left_children = trie.child[trie.open_bits != 0]
    stack = [(left_children, left_children + 1)]
    while stack:
        a, b = stack.pop()
        start_a, start_b = trie.start[a], trie.start[b]
        varying_bits = trie.open_bits[a] | trie.open_bits[b]
        is_candidate = (
            np.bitwise_count((paths[start_a] ^ paths[start_b]) & ~varying_bits)
            <= max_distance
        )
        # Prune node pairs whose paths all have the same label, since they are already connected.
        is_uniform = (run_ids[start_a] == run_ids[trie.end[a] - 1]) & (
            run_ids[start_b] == run_ids[trie.end[b] - 1]
        )
        is_candidate &= ~is_uniform | (labels[start_a] != labels[start_b])

        is_match = is_candidate & (varying_bits == 0)
        if is_match.any():
            labels = _merge_labels(labels, start_a[is_match], start_b[is_match])
            run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)

        a = a[is_candidate & ~is_match]
        b = b[is_candidate & ~is_match]
        nodes_to_expand, other_nodes = np.where(
            trie.open_bits[a] >= trie.open_bits[b], (a, b), (b, a)
        )
        a = (trie.child[nodes_to_expand, None] + [0, 1]).ravel()
        b = np.repeat(other_nodes, 2)
        for start in range(0, len(a), _PAIRS_PER_STEP):
            stack.append(
                (a[start : start + _PAIRS_PER_STEP], b[start : start + _PAIRS_PER_STEP])
            )
    return labels


def _merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
