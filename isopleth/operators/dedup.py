"""Deduplication, top-N selection and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isopleth.schema import OBSERVATION_KEY

# Allows for centuries of daily rows, so a station can exceed it only through many duplicates or corrections.
MAX_ROWS_PER_STATION = 100_000


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based row number in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so even a heavily skewed key shuffles at most
    ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column
) -> DataFrame:
    """Return the first row per key according to ``order``, with all columns unchanged."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def drop_undated(observations: DataFrame) -> DataFrame:
    return observations.where("datetime IS NOT NULL")


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the last ingested row per station and timestamp, dropping rows with a null ``datetime``.

    On the daily archive this yields a station's *days*: at most one row per calendar date. That bound makes it
    safe to window or group by station, regardless of how many raw rows a station has.
    """
    return first_row_per_key(
        drop_undated(observations), OBSERVATION_KEY, F.desc("row_id")
    )


def deduplicate_days_by_station(daily: DataFrame) -> DataFrame:
    """Deduplicate the daily archive and partition it by station for downstream windows and aggregations.

    Both steps share one shuffle, unless a station has too many rows for one task and deduplication must run first.
    """
    if (
        daily.groupBy("station_id")
        .count()
        .where(F.col("count") > MAX_ROWS_PER_STATION)
        .isEmpty()
    ):
        return deduplicate_observations(daily.repartition("station_id"))
    return deduplicate_observations(daily).repartition("station_id")


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest row for each station, ignoring rows with a null ``datetime``."""
    return first_row_per_key(
        drop_undated(observations), ["station_id"], F.desc("datetime"), F.desc("row_id")
    )


def get_last_n_days(days: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` days for each station, ranked in ``recency`` with 1 as the most recent."""
    return top_n_per_key(days, ["station_id"], [F.desc("datetime")], n, "recency")


def drop_duplicate_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the first ingested row."""
    dedup_cols = [name for name in observations.columns if name != "row_id"]
    return (
        observations.groupBy(*dedup_cols)
        .agg(F.min("row_id").alias("row_id"))
        .select(*observations.columns)
    )


def with_origin(rows: DataFrame, origin: str) -> DataFrame:
    """Add an ``origin`` lineage column, unless an earlier merge already added one."""
    return (
        rows if "origin" in rows.columns else rows.withColumn("origin", F.lit(origin))
    )


def merge_updates(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``archive``, returning one row per station and timestamp.

    Updates take precedence over archive rows, and ties go to the last ingested row. Rows are replaced in full:
    columns are matched by name, and any missing from the selected row's source table are null.
    """
    combined_df = (
        with_origin(archive, "archive")
        .withColumn("_is_update", F.lit(False))
        .unionByName(
            with_origin(updates, "update").withColumn("_is_update", F.lit(True)),
            allowMissingColumns=True,
        )
    )
    merged_df = first_row_per_key(
        drop_undated(combined_df),
        OBSERVATION_KEY,
        F.desc("_is_update"),
        F.desc("row_id"),
    ).drop("_is_update")
    leading_cols = [*OBSERVATION_KEY, "origin", "row_id"]
    return merged_df.select(
        *leading_cols, *[name for name in merged_df.columns if name not in leading_cols]
    )
