"""Gaps-and-islands detection of consecutive rows that satisfy a condition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isopleth.operators.series import Series


def find_runs(
    series: Series, condition: Column, min_rows: int, *aggregates: Column
) -> DataFrame:
    """Return one row per maximal run of at least ``min_rows`` consecutive rows that satisfy ``condition``.

    A null condition counts as false. The cumulative count of non-matching rows serves as the run ID, so runs of any
    length reduce with a regular aggregation. The result contains the series keys, ``n_rows`` and ``aggregates``.
    """
    flagged_df = series.rows.withColumn("_meets", F.coalesce(condition, F.lit(False)))
    with_run_ids = Series(
        flagged_df, series.keys, series.order, series.is_split
    ).running_sum("int(NOT _meets)", "_run", "_all")
    return (
        with_run_ids.rows.where("_meets")
        .groupBy(*series.keys, "_run")
        .agg(F.count("*").alias("n_rows"), *aggregates)
        .where(F.col("n_rows") >= min_rows)
        .drop("_run")
    )
