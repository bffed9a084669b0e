"""An approximate nearest-neighbour graph under cosine similarity, built with NN-descent (Dong et al., 2011).

A neighbour of a neighbour is likely to be a neighbour. A node's *neighbourhood* consists of its neighbours and its
nearest reverse neighbours. Each pass joins the neighbourhoods to their members' vectors, finds each member's best
matches within the neighbourhood (the local join), and merges them into its neighbour list. No task holds more than
one block of nodes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isopleth.llm.arrays import run_offsets
from isopleth.llm.vectors import (
    NEIGHBOUR_LIST_SCHEMA,
    top_k_neighbour_lists,
    hash_block_id,
    choose_block_count,
    count_new_neighbours,
    admission_threshold,
    flatten,
    list_lengths,
    merge_neighbour_lists,
    unit_vectors,
    filter_valid_vectors,
)
from isopleth.session import stage_as_parquet

_RANDOM_NEIGHBOURHOODS_PER_NODE = 3
_RANDOM_NEIGHBOURHOOD_SIZE = 256
_MATCHES_PER_NEIGHBOURHOOD = 3


@dataclass(frozen=True)
class NeighbourGraph:
    """The staged tables of an index. Identical vectors are deduplicated into one node, keyed by their smallest id.

    - members: ``(vec_id, embedding)`` of every indexed row.
    - nodes: ``(node, embedding)``.
    - links: ``(node, circle)``, where ``circle`` is the adjacency list that a search follows from the node.
    """

    members: DataFrame
    nodes: DataFrame
    links: DataFrame
    n_nodes: int
    n_dimensions: int


def build_graph(
    vectors: DataFrame, degree: int = 32, tolerance: float = 0.2, max_passes: int = 20
) -> NeighbourGraph:
    """Index the ``(vec_id, embedding)`` rows that pass ``filter_valid_vectors``.

    Each node keeps ``degree`` neighbours. Iteration stops once a pass updates at most ``tolerance`` of the entries.
    Shorter vectors are treated as zero-padded. Other columns are ignored, and the input may be empty.
    """
    members = stage_as_parquet(filter_valid_vectors(vectors))
    nodes = stage_as_parquet(
        members.groupBy("embedding").agg(F.min("vec_id").alias("node"))
    )
    n_nodes, n_dimensions = nodes.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    n_blocks = choose_block_count(nodes, n_nodes)

    initial_nodes = nodes.withColumn("entry_score", F.lit(-2.0))
    candidates = _local_join(
        _random_neighbourhoods(nodes, n_nodes),
        initial_nodes,
        degree,
        degree,
        n_blocks,
        n_dimensions,
    )
    neighbours = stage_as_parquet(merge_neighbour_lists(candidates, degree, n_blocks))
    for _ in range(max_passes):
        nodes_with_threshold = nodes.join(
            neighbours.select(
                F.col("owner").alias("node"), admission_threshold(degree)
            ),
            "node",
        )
        candidates = _local_join(
            _build_neighbourhoods(neighbours, degree),
            nodes_with_threshold,
            _MATCHES_PER_NEIGHBOURHOOD,
            degree,
            n_blocks,
            n_dimensions,
        )
        existing = neighbours.withColumn(
            "is_new", F.array_repeat(F.lit(False), F.size("nodes"))
        )
        neighbours = stage_as_parquet(
            merge_neighbour_lists(existing.unionByName(candidates), degree, n_blocks)
        )
        if count_new_neighbours(neighbours) <= tolerance * degree * n_nodes:
            break
    links = (
        _build_neighbourhoods(neighbours, degree)
        .groupBy("centre")
        .agg(F.collect_set("node"))
        .toDF("node", "circle")
    )
    return NeighbourGraph(
        members, nodes, stage_as_parquet(links), n_nodes, n_dimensions
    )


def _random_neighbourhoods(nodes: DataFrame, n_nodes: int) -> DataFrame:
    n_buckets = max(n_nodes // _RANDOM_NEIGHBOURHOOD_SIZE, 1)
    seeds = range(_RANDOM_NEIGHBOURHOODS_PER_NODE)
    centres = (
        seed * n_buckets + F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(n_buckets))
        for seed in seeds
    )
    return nodes.select(F.explode(F.array(*centres)).alias("centre"), "node")


def _build_neighbourhoods(neighbours: DataFrame, degree: int) -> DataFrame:
    """Return ``(centre, node)`` pairs. Spark applies the rank limit before the shuffle, so hubs cause little skew."""
    edges = neighbours.select("owner", F.inline(F.arrays_zip("nodes", "scores"))).toDF(
        "owner", "listed", "score"
    )
    rank = F.row_number().over(
        Window.partitionBy("listed").orderBy(F.desc("score"), "owner")
    )
    incoming = edges.withColumn("rank", rank).where(F.col("rank") <= 3 * degree // 2)
    return (
        edges.select("owner", "listed")
        .union(incoming.select("listed", "owner"))
        .toDF("centre", "node")
    )


def _local_join(
    neighbourhoods: DataFrame,
    nodes: DataFrame,
    max_matches: int,
    degree: int,
    n_blocks: int,
    n_dimensions: int,
) -> DataFrame:
    """Return neighbour lists of each node's top ``max_matches`` per neighbourhood that exceed its ``entry_score``."""

    def match_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        vectors = unit_vectors(block["embedding"], n_dimensions)
        thresholds = block["entry_score"].to_numpy()
        centres = flatten(block["centres"])
        order = np.argsort(centres, kind="stable")
        members = np.repeat(np.arange(len(block)), list_lengths(block["centres"]))[
            order
        ]
        candidates = []
        for neighbourhood in np.split(members, run_offsets(centres[order])[1:-1]):
            similarities = vectors[neighbourhood] @ vectors[neighbourhood].T
            np.fill_diagonal(similarities, -np.inf)
            k = min(max_matches, len(neighbourhood))
            top_k = np.argpartition(similarities, -k)[:, -k:]
            scores = np.take_along_axis(similarities, top_k, axis=1)
            is_admitted = scores > thresholds[neighbourhood, None]
            candidates.append(
                (
                    neighbourhood[is_admitted.nonzero()[0]],
                    neighbourhood[top_k[is_admitted]],
                    scores[is_admitted],
                )
            )
        sources, targets, scores = map(np.concatenate, zip(*candidates))
        ids = block["node"].to_numpy()
        return top_k_neighbour_lists(
            ids[sources], ids[targets], scores, np.ones(len(scores), bool), degree
        )

    # Shuffle each vector once per block that needs it, even if several of its neighbourhoods are in that block.
    assignments = neighbourhoods.groupBy(hash_block_id("centre", n_blocks), "node").agg(
        F.collect_set("centre").alias("centres")
    )
    return (
        assignments.join(nodes, "node")
        .groupBy("block")
        .applyInArrow(match_block, NEIGHBOUR_LIST_SCHEMA)
    )
