"""Greedy beam search over a neighbour graph, run for all queries in parallel.

Each query keeps a beam of the nearest nodes seen so far. Each iteration joins the frontier to its adjacency lists,
routes the query to the blocks containing those neighbours' vectors, and merges candidates that meet the score
threshold into the beam. The search ends when no beam changes. The graph and queries are never collected or broadcast.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isopleth.llm.arrays import lengths_to_offsets
from isopleth.llm.frames import join_lookup
from isopleth.llm.neighbour_graph import NeighbourGraph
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

_ENTRY_NODES = 8


def nearest_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int = 5, beam_width: int = 160
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each query as ``(query_id, rank, vec_id, score)``.

    ``queries`` is a ``(vec_id, embedding)`` table and is passed through ``filter_valid_vectors``. Indexed rows with
    the query's own id are excluded. The score is the cosine similarity of the original vectors in double precision.
    Ranks start at 1, and ties go to the smaller vec_id. If there are fewer than ``k`` candidates, all are returned.
    A wider beam improves recall.
    """
    beam_width = max(beam_width, k + 1)
    queries = stage_as_parquet(filter_valid_vectors(queries))
    distinct_queries = stage_as_parquet(
        queries.groupBy("embedding").agg(F.min("vec_id").alias("owner"))
    )
    n_blocks = choose_block_count(distinct_queries, 8 * distinct_queries.count())

    # Seed each search with a few fixed entry nodes, plus the query's own vector if it is indexed.
    entry_nodes = [
        row.node
        for row in graph.nodes.select("node")
        .orderBy(F.xxhash64("node"))
        .take(_ENTRY_NODES)
    ]
    seed_nodes = F.array_compact(F.array("node", *map(F.lit, entry_nodes)))
    candidates = distinct_queries.join(graph.nodes, "embedding", "left").select(
        "owner", F.explode(seed_nodes).alias("node")
    )
    scored_candidates = _score_candidates(
        graph,
        candidates,
        distinct_queries.withColumn("entry_score", F.lit(-2.0)),
        beam_width,
    )
    beams = stage_as_parquet(
        merge_neighbour_lists(scored_candidates, beam_width, n_blocks)
    )
    while count_new_neighbours(beams):
        frontier = beams.select(
            "owner", F.inline(F.arrays_zip("nodes", "is_new"))
        ).where("is_new")
        frontier_neighbours = join_lookup(
            frontier,
            F.col("nodes"),
            graph.links.withColumnRenamed("node", "key"),
            spread_by=F.col("owner"),
        )
        candidates = frontier_neighbours.select(
            "owner", F.explode("circle").alias("node")
        )
        thresholds = beams.select("owner", admission_threshold(beam_width))
        scored_candidates = _score_candidates(
            graph, candidates, distinct_queries.join(thresholds, "owner"), beam_width
        )
        expanded_beams = beams.withColumn(
            "is_new", F.array_repeat(F.lit(False), F.size("nodes"))
        )
        beams = stage_as_parquet(
            merge_neighbour_lists(
                expanded_beams.unionByName(scored_candidates), beam_width, n_blocks
            )
        )
    return _rank_rows(graph, queries, distinct_queries.join(beams, "owner"), k)


def _score_candidates(
    graph: NeighbourGraph, candidates: DataFrame, queries: DataFrame, beam_width: int
) -> DataFrame:
    """Return neighbour lists of the ``(owner, node)`` candidates whose cosine meets the query's ``entry_score``."""
    n_blocks = choose_block_count(graph.nodes, graph.n_nodes)
    n_dimensions = graph.n_dimensions

    def score_block(requests: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        vectors = unit_vectors(block["embedding"], n_dimensions)
        candidate_ids = flatten(requests["wanted"])
        row_indices = np.searchsorted(block["node"].to_numpy(), candidate_ids)
        lengths = list_lengths(requests["wanted"])
        scores = np.zeros(len(candidate_ids))
        offsets = lengths_to_offsets(lengths)
        for query, start, end in zip(
            unit_vectors(requests["embedding"], n_dimensions), offsets, offsets[1:]
        ):
            scores[start:end] = (vectors[row_indices[start:end]] * query).sum(axis=1)
        is_admitted = scores >= np.repeat(requests["entry_score"].to_numpy(), lengths)
        query_ids = np.repeat(requests["owner"].to_numpy(), lengths)
        return top_k_neighbour_lists(
            query_ids[is_admitted],
            candidate_ids[is_admitted],
            scores[is_admitted],
            is_admitted[is_admitted],
            beam_width,
        )

    requests = candidates.groupBy("owner", hash_block_id("node", n_blocks)).agg(
        F.collect_set("node").alias("wanted")
    )
    blocks = graph.nodes.select("*", hash_block_id("node", n_blocks)).groupBy("block")
    return (
        requests.join(queries, "owner")
        .groupBy("block")
        .cogroup(blocks)
        .applyInArrow(score_block, NEIGHBOUR_LIST_SCHEMA)
    )


def _rank_rows(
    graph: NeighbourGraph, queries: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Expand the beam of each distinct query vector into ranked result rows for each query.

    Only the top k + 1 nodes and the k + 1 smallest ids of each are needed. The extra one allows for the query's own id.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    top_members = graph.members.withColumn("place", row_number).where(
        F.col("place") <= k + 1
    )
    ids_by_node = top_members.groupBy("embedding").agg(
        F.min("vec_id").alias("key"), F.collect_list("vec_id").alias("ids")
    )
    top_nodes = beams.select(
        "embedding",
        "owner",
        F.inline(F.slice(F.arrays_zip("nodes", "scores"), 1, k + 1)),
    )
    candidates = join_lookup(
        top_nodes,
        F.col("nodes"),
        ids_by_node.drop("embedding"),
        spread_by=F.col("owner"),
    )
    candidates = candidates.select(
        "embedding", (-F.col("scores")).alias("cost"), F.explode("ids").alias("vec_id")
    )
    ranking = F.sort_array(F.collect_list(F.struct("cost", "vec_id"))).alias("ranking")
    rankings = candidates.groupBy(F.col("embedding").alias("key")).agg(ranking)

    query_rankings = join_lookup(
        queries.withColumnRenamed("vec_id", "query_id"),
        F.col("embedding"),
        rankings,
        F.col("query_id"),
    )
    top_k = F.slice(
        F.filter("ranking", lambda row: row.vec_id != F.col("query_id")), 1, k
    )
    ranked = query_rankings.select("query_id", F.posexplode(top_k))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "-col.cost AS score"
    )
