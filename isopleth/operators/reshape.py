"""Helpers for exploding, filtering and unpivoting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isopleth.schema import HORIZONS


def explode_horizons(df: DataFrame) -> DataFrame:
    """Explode each row into one row per forecast ``horizon``."""
    return df.withColumn("horizon", F.explode(F.lit(list(HORIZONS))))


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Avoids ``dropna``, which builds a single predicate over all columns. Spark's constraint propagation doubles that
    predicate for every computed column in it, which stalls query planning for many minutes on a wide feature set.
    """
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def summarize_columns(
    df: DataFrame,
    keys: Sequence[str],
    statistics: Mapping[str, Mapping[str, str]],
    label_col: str,
) -> DataFrame:
    """Return one row of statistics per key and column in ``statistics``, with the column name in ``label_col``.

    Each statistic is a SQL aggregate template with ``{0}`` as the column placeholder. All columns are aggregated in
    a single pass and only the result is unpivoted, so the input is scanned once and never exploded.
    """
    struct_exprs = []
    for name, aggregates in statistics.items():
        fields = ", ".join(
            f"'{statistic}', {sql.format(f'`{name}`')}"
            for statistic, sql in aggregates.items()
        )
        struct_exprs.append(f"named_struct('{label_col}', '{name}', {fields})")
    summary_df = df.groupBy(*keys).agg(
        F.expr(f"array({', '.join(struct_exprs)})").alias("_columns")
    )
    return summary_df.select(*keys, F.inline_outer("_columns"))
