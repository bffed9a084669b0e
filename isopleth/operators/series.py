"""Skew-resistant ordered windows over series of any length.

A window partitioned by station sends all of a station's rows to one task. That is fine for daily data, whose size
is bounded by the calendar, but one station may hold a third of all hourly readings. ``split_series`` range-partitions
such a series into blocks of consecutive rows. Windows then run per block, and cross-block state (row offsets, last
values) is computed on a summary table with one row per block. Results are exact and independent of the split points.

Window expressions are passed as SQL strings: feature sets have hundreds of them, and strings reach the JVM in one call.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from isopleth.operators.dedup import (
    deduplicate_observations,
    drop_undated,
    first_row_per_key,
)

BLOCK_ROWS = 40_000
# Blocks grow beyond BLOCK_ROWS rather than exceed this count, which bounds the data collected or broadcast here.
MAX_BLOCKS = 100_000
PROBES_PER_BLOCK = 32
# Split points are serialized as JSON, whose default format would truncate timestamps to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build ``selectExpr`` arguments from a mapping of column names to SQL expressions."""
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def _over_clause(
    partition_cols: Sequence[str], order: Sequence[str], frame: str, backward: bool
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = ", ".join(f"{name} DESC" if backward else name for name in order)
    return f"OVER ({partition_by} ORDER BY {order_by} {frame})"


@dataclass(frozen=True)
class Series:
    """A DataFrame with one ordered series per key. The ``order`` columns must have no ties or nulls.

    Construct it directly for series of bounded length, and use ``split_series`` otherwise.
    """

    rows: DataFrame
    keys: Sequence[str] = ("station_id",)
    order: Sequence[str] = ("datetime",)
    is_split: Column | None = None

    @property
    def partition(self) -> list[str]:
        """The partition columns that identify a block."""
        return list(self.keys) if self.is_split is None else [*self.keys, "_block"]

    def over(self, frame: str = "", backward: bool = False) -> str:
        """Return the OVER clause for a window over the rows of a block."""
        return _over_clause(self.partition, self.order, frame, backward)

    def over_blocks(self, frame: str = PRECEDING_FRAME, backward: bool = False) -> str:
        """Return the OVER clause for a window over the blocks of a series, for use in ``carry``."""
        return _over_clause(self.keys, ["_block"], frame, backward)

    def add(self, expressions: Mapping[str, str]) -> "Series":
        return replace(
            self, rows=self.rows.selectExpr("*", *alias_expressions(expressions))
        )

    def where(self, condition: str) -> "Series":
        """Filter rows by a condition, which may contain window expressions."""
        return replace(
            self,
            rows=self.add({"_wanted": condition}).rows.where("_wanted").drop("_wanted"),
        )

    def carry(
        self, block_aggs: Mapping[str, str], carry_exprs: Mapping[str, str]
    ) -> "Series":
        """Join values computed across the blocks of a series onto each of its rows.

        ``block_aggs`` aggregate each block. ``carry_exprs`` are computed from those with ``over_blocks``, and may use
        ``_size`` and ``_offset``, the row counts in and before the block. They are null in an unsplit series.
        """
        if self.is_split is None:
            return self.add(dict.fromkeys(carry_exprs, "NULL"))
        block_stats = (
            self.rows.where(self.is_split)
            .groupBy(*self.partition)
            .agg(*map(F.expr, alias_expressions({"_size": "count(*)", **block_aggs})))
            .selectExpr("*", f"coalesce(sum(_size) {self.over_blocks()}, 0) AS _offset")
            .selectExpr(*self.partition, *alias_expressions(carry_exprs))
        )
        return replace(
            self, rows=self.rows.join(F.broadcast(block_stats), self.partition, "left")
        )

    def running_sum(
        self, value_expr: str, prefix_sum_col: str, total_col: str
    ) -> "Series":
        """Add the sum of ``value_expr`` over all preceding rows, and its total over the whole series."""
        with_block_sums = self.carry(
            {"_sum": f"sum({value_expr})"},
            {
                "_before": f"sum(_sum) {self.over_blocks()}",
                "_total": f"sum(_sum) {self.over_blocks(UNBOUNDED_FRAME)}",
            },
        )
        with_sums = with_block_sums.add(
            {
                prefix_sum_col: f"coalesce(_before, 0) + coalesce(sum({value_expr}) {self.over(PRECEDING_FRAME)}, 0)",
                total_col: f"coalesce(_total, sum({value_expr}) {self.over(UNBOUNDED_FRAME)})",
            }
        )
        return replace(self, rows=with_sums.rows.drop("_before", "_total"))

    def numbered(self) -> "Series":
        """Add ``pos``, the zero-based row position, and ``length``, the row count of the series."""
        return self.running_sum("1", "pos", "length")

    def look_back(
        self, lookback: int, transform: Callable[["Series"], "Series"]
    ) -> DataFrame:
        """Add ``pos`` and apply ``transform``, whose windows may read at most ``lookback`` preceding rows."""
        base_df = self.add({"_own": "true", "_skipped": "0L"}).rows
        padded_df = (
            base_df
            if self.is_split is None
            else base_df.unionByName(
                self._lead_ins(lookback or 1), allowMissingColumns=True
            )
        )
        position = f"max(_skipped) {self.over(CUMULATIVE_FRAME)} + count(_own) {self.over(CUMULATIVE_FRAME)} - 1"
        numbered = replace(self, rows=padded_df).add({"pos": position})
        return transform(numbered).rows.where("_own").drop("_own", "_skipped", "_block")

    def _lead_ins(self, lookback: int) -> DataFrame:
        """Return overlap rows: copies of the ``lookback`` rows before each block, assigned to that block.

        They include ``_skipped``, the row count before the block, so one pass computes both overlap and offset.
        """
        value_cols = [
            name
            for name in self.rows.columns
            if name not in (*self.partition, *self.order)
        ]
        long_series = replace(self, rows=self.rows.where(self.is_split))
        ranked = long_series.add(
            {
                "_rank": f"row_number() {self.over()}",
                "_is_last": f"lead(_block, {lookback}) {self.over()} IS NULL",
            }
        )
        block_tails = (
            ranked.rows.where("_is_last")
            .groupBy(*self.partition)
            .agg(
                F.max("_rank").alias("_size"),
                F.collect_list(F.struct(*self.order, *value_cols)).alias("_tail"),
            )
        )
        # Blocks are never empty, so the preceding `lookback` blocks contain all required rows.
        preceding_tails = f"flatten(collect_list(_tail) {self.over_blocks(f'ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING')})"
        overlap_df = block_tails.selectExpr(
            *self.partition,
            f"sum(_size) {self.over_blocks()} AS _skipped",
            f"slice(sort_array({preceding_tails}, false), 1, {lookback}) AS _lead_in",
        )
        # Co-partition the overlap rows with the blocks so the union doesn't cause another shuffle of the blocks.
        return overlap_df.select(
            *self.partition, "_skipped", F.inline("_lead_in")
        ).repartition(*self.partition)


def split_series(
    df: DataFrame,
    key: str | None = "station_id",
    order: Sequence[str] = ("datetime",),
    like: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
) -> Series:
    """Split every series longer than about ``block_rows`` into blocks. Without a key, all rows form one series.

    Split points are sampled from ``like``, which defaults to ``df``. Pass the table that ``df`` was derived from
    when that is cheaper to scan, such as the unfiltered source.
    """
    split_points = _find_split_points(
        df if like is None else like, key, order, block_rows
    )
    return _assign_blocks(split_points, df, key, order)


def split_deduplicated_series(
    observations: DataFrame, block_rows: int = BLOCK_ROWS
) -> Series:
    """Deduplicate observations as in ``deduplicate_observations`` and split them as in ``split_series``.

    All versions of an observation land in the same block, so one shuffle serves both steps. A separate deduplication
    shuffle runs first only if an observation has so many duplicates that several split points coincide.
    """
    key, order = "station_id", ["datetime"]
    split_points = _find_split_points(observations, key, order, block_rows)
    if len(set(split_points)) < len(split_points):
        return _assign_blocks(
            split_points, deduplicate_observations(observations), key, order
        )
    series = _assign_blocks(split_points, drop_undated(observations), key, order)
    partitioned_df = series.rows.repartition(*series.partition)
    return replace(
        series,
        rows=first_row_per_key(
            partitioned_df, [*series.partition, *order], F.desc("row_id")
        ),
    )


def _assign_blocks(
    split_points: Sequence[Row], df: DataFrame, key: str | None, order: Sequence[str]
) -> Series:
    keys = [key] if key else []
    if not split_points:
        return Series(df, keys, order)
    point_type = df.select(*keys, *order).schema.simpleString()
    boundaries = F.from_json(
        F.lit(f"[{','.join(row.point for row in split_points)}]"),
        f"array<{point_type}>",
        _JSON_TIMESTAMP_OPTIONS,
    )
    is_split = (
        F.col(key).isin(sorted({row[key] for row in split_points}))
        if key
        else F.lit(True)
    )
    block_id = _bisect_right(
        F.sort_array(boundaries), len(split_points), F.struct(*keys, *order)
    )
    return Series(
        df.withColumn("_block", F.when(is_split, block_id).otherwise(0)),
        keys,
        order,
        is_split,
    )


def _find_split_points(
    df: DataFrame, key: str | None, order: Sequence[str], block_rows: int
) -> list[Row]:
    """Sample evenly spaced split points as JSON. Short series have too few samples to produce one."""
    keys = [key] if key else []
    points = df.select(*keys, *order)
    n_rows = points.count()
    if n_rows <= block_rows:
        return []
    block_rows = max(block_rows, math.ceil(n_rows / MAX_BLOCKS))
    samples_per_block = min(PROBES_PER_BLOCK, block_rows)
    sample_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        points.sample(samples_per_block / block_rows, seed=0)
        .dropna()
        .withColumn("_is_cut", sample_rank % samples_per_block == 0)
        .where("_is_cut")
        .select(
            *keys,
            F.to_json(F.struct(*keys, *order), _JSON_TIMESTAMP_OPTIONS).alias("point"),
        )
        .collect()
    )


def _bisect_right(sorted_values: Column, size: int, value: Column) -> Column:
    """Count the sorted values less than or equal to ``value`` using binary search."""
    steps = F.lit([2**power for power in reversed(range(size.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_values, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
