"""As-of joins for point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    left_df: DataFrame,
    left_on: str,
    right_df: DataFrame,
    right_on: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``value_cols`` from the station's latest right row dated on or before each left row, or null if none exists.

    Uses a union and a per-station window to avoid a range join. Reduce both inputs to a few rows per station and
    date first, so that each window partition is bounded by the number of calendar days.
    """
    lookup_df = right_df.select(
        "station_id",
        F.col(right_on).alias(left_on),
        F.struct(*value_cols).alias("_fact"),
    )
    is_left = F.col("_fact").isNull()
    window = (
        Window.partitionBy("station_id")
        .orderBy(left_on, is_left)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left_df.unionByName(lookup_df, allowMissingColumns=True)
        .withColumn("_known", F.last("_fact", ignorenulls=True).over(window))
        .where(is_left)
        .select(*left_df.columns, "_known.*")
    )
