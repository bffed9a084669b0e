"""Approximate nearest-neighbour search across stations, with a guaranteed error bound.

The metric is weighted Manhattan (L1) distance. The feature space is divided into grid cells small enough that any two
days in a cell are within ``tolerance`` of each other. Each cell can then be represented by the days of a few stations,
which caps candidate density regardless of data volume. Each day searches its own cell first. Days with too few
matches are retried on progressively coarser grids until the search radius covers the whole space.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isopleth.operators.dedup import top_n_per_key
from isopleth.schema import OBSERVATION_KEY
from isopleth.session import materialize

GRID_GROWTH = 4


def find_cross_station_neighbours(
    days: DataFrame,
    group_col: str,
    weights: Mapping[str, float],
    k: int,
    tolerance: float,
) -> DataFrame:
    """For each day, find the ``k`` nearest days from other stations with the same ``group_col``, or all if fewer exist.

    The n-th neighbour is at most ``tolerance`` farther away than the true n-th nearest. Returns the observation key,
    rank_no, analogue_station_id, analogue_date and score, the exact distance of the pair.
    """
    axes = list(weights)
    cell_size = tolerance / len(axes)
    points_df = materialize(
        days.dropna(subset=axes).select(
            *OBSERVATION_KEY,
            group_col,
            *[(F.col(axis) * weight).alias(axis) for axis, weight in weights.items()],
            *[
                F.floor(F.col(axis) * weight / cell_size).alias(f"{axis}_cell")
                for axis, weight in weights.items()
            ],
        )
    )
    max_distance = (
        points_df.select(sum(F.max(axis) - F.min(axis) for axis in axes)).first()[0]
        or 0.0
    )
    candidates_df = materialize(
        _cell_representatives(
            points_df, [group_col, *(f"{axis}_cell" for axis in axes)], k
        )
    )

    pending_df, result_dfs, width = points_df, [], 1
    while True:
        radius = width // 2 * cell_size
        matches_df = _join_candidates(
            pending_df, candidates_df, group_col, axes, width
        ).where(F.col("score") <= radius + tolerance)
        ranked_df = materialize(_rank_matches(pending_df, matches_df, k))
        pending_df = ranked_df.where("score IS NULL").select(*points_df.columns)
        is_exhaustive = radius >= max_distance
        result_dfs.append(
            ranked_df.where("score IS NOT NULL" if is_exhaustive else "_complete")
        )
        if is_exhaustive or pending_df.isEmpty():
            neighbours_df = reduce(DataFrame.unionByName, result_dfs)
            return neighbours_df.select(
                *OBSERVATION_KEY,
                "rank_no",
                "analogue_station_id",
                "analogue_date",
                "score",
            )
        width *= GRID_GROWTH


def _cell_representatives(
    points_df: DataFrame, cell_cols: Sequence[str], k: int
) -> DataFrame:
    """Sample the days of up to ``k + 1`` stations per cell, so that ``k`` remain after excluding the query station."""
    window = Window.partitionBy(*cell_cols).orderBy(
        F.xxhash64("station_id", *cell_cols), "station_id"
    )
    return (
        points_df.withColumn("_turn", F.dense_rank().over(window))
        .where(F.col("_turn") <= k + 1)
        .drop("_turn")
    )


def _join_candidates(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    group_col: str,
    axes: Sequence[str],
    width: int,
) -> DataFrame:
    """Join each query day to the candidates in all grid buckets, ``width`` cells wide, within half that width of it."""
    probes_df = queries_df
    for axis in axes:
        low, high = (
            F.floor((F.col(f"{axis}_cell") + shift) / width)
            for shift in (-(width // 2), width // 2)
        )
        probes_df = probes_df.withColumn(
            f"{axis}_box", F.explode(F.sequence(low, high))
        )
    bucketed_df = candidates_df.select(
        group_col,
        F.col("station_id").alias("analogue_station_id"),
        F.col("datetime").alias("analogue_date"),
        *[F.col(axis).alias(f"analogue_{axis}") for axis in axes],
        *[F.floor(F.col(f"{axis}_cell") / width).alias(f"{axis}_box") for axis in axes],
    )
    distance = sum(F.abs(F.col(axis) - F.col(f"analogue_{axis}")) for axis in axes)
    # Force a sort-merge join: Spark's size estimate for a checkpoint is stale and could trigger an unsafe broadcast.
    return (
        probes_df.join(
            bucketed_df.hint("merge"), [group_col, *(f"{axis}_box" for axis in axes)]
        )
        .where("station_id != analogue_station_id")
        .select(
            *OBSERVATION_KEY,
            "analogue_station_id",
            "analogue_date",
            distance.alias("score"),
        )
    )


def _rank_matches(queries_df: DataFrame, matches_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per day. The query row sorts last, so it is kept only if more matches are needed."""
    order = [
        F.asc_nulls_last("score"),
        F.asc("analogue_date"),
        F.asc("analogue_station_id"),
    ]
    top_k_df = top_n_per_key(
        matches_df.unionByName(queries_df, allowMissingColumns=True),
        OBSERVATION_KEY,
        order,
        k,
        "rank_no",
    )
    return top_k_df.withColumn(
        "_complete", F.count("score").over(Window.partitionBy(*OBSERVATION_KEY)) == k
    )
