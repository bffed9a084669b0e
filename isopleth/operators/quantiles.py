"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isopleth.operators.series import BLOCK_ROWS, split_series
from isopleth.session import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_exact(
    df: DataFrame,
    key: str,
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and linearly interpolated quantiles of ``value_col`` per key.

    Spark's ``percentile`` holds all distinct values of a group in one task. To avoid that, this counts each distinct
    value first and derives ranks from a cumulative sum over the counts in value order, split into blocks for large groups.
    """
    value_counts = materialize(
        df.groupBy(key, value_col).agg(F.count(value_col).alias("_n"))
    )
    ranked = split_series(
        value_counts.where("_n > 0"), key, [value_col], block_rows=block_rows
    )
    ranked = (
        ranked.running_sum("_n", "_below", "_count")
        .running_sum(f"_n * {value_col}", "_unused", "_total_value")
        .rows
    )

    value = F.col(value_col)
    n = F.col("_n")
    n_below = F.col("_below")
    mean = F.col("_total_value") / F.col("_count")

    def value_at_rank(rank):
        return F.max(F.when((n_below <= rank) & (rank < n_below + n), value))

    def quantile(fraction):
        position = (F.col("_count") - 1) * fraction
        lower = value_at_rank(F.floor(position))
        upper = value_at_rank(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    # Add the zero counts back so that keys with only null values still appear in the output.
    return (
        ranked.unionByName(value_counts.where("_n = 0"), allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.sum(n).alias("n_values"),
            F.max(mean).alias("mean_value"),
            F.sqrt(F.try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)).alias(
                "std_value"
            ),
            F.min(value).alias("min_value"),
            *[quantile(fraction).alias(name) for name, fraction in quantiles.items()],
            F.max(value).alias("max_value"),
        )
    )
