"""Lags, differences and rolling statistics of a series. Offsets are measured in rows, not time.

Spark re-aggregates a sliding frame for every row, which makes a wide feature set about three times as expensive as
necessary. Rolling windows are therefore built from plain lags. Each row computes partial statistics over up to seven
preceding rows, and longer windows merge those with the partial statistics from seven, fourteen and more rows back.

All sums are centered on a *pivot*, the latest non-null value. This keeps them numerically stable and gives constant
values a standard deviation of exactly 0.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from isopleth.operators.series import PRECEDING_FRAME, Series

STRIDE = 7

# A measure name and a lag offset or window size in rows.
Term = tuple[str, int]


class _WindowStats(NamedTuple):
    """SQL expressions for a window's non-null count, mean, and sum of squared deviations from the mean."""

    n: str
    mean: str
    squares: str


class _Stretch(NamedTuple):
    """A window over a measure, covering the ``rows`` rows that precede the row at lag ``ago``."""

    measure: str
    rows: int
    ago: int = 0

    @property
    def columns(self) -> _WindowStats:
        """The names of the columns that hold this window's statistics."""
        return _WindowStats(
            *(
                f"_{self.measure}_{self.rows}_{self.ago}_{field}"
                for field in _WindowStats._fields
            )
        )

    @property
    def pivot(self) -> str:
        return f"_{self.measure}_pivot"

    @property
    def as_own(self) -> "_Stretch":
        """The same window at lag 0, relative to the row that directly follows it and computes its statistics."""
        return self._replace(ago=0)

    def parts(self) -> list["_Stretch"]:
        """Split the window into segments of at most ``STRIDE`` rows, most recent first."""
        return [
            _Stretch(self.measure, min(STRIDE, self.rows - lag), lag)
            for lag in range(0, self.rows, STRIDE)
        ]


def lag_names(measure: str, rows: int) -> tuple[str, str]:
    return f"{measure}_lag_{rows}", f"{measure}_d{rows}"


def rolling_names(measure: str, rows: int) -> tuple[str, str]:
    return f"{measure}_rolling_mean_{rows}", f"{measure}_rolling_std_{rows}"


def with_lag_and_rolling_features(
    series: Series,
    lags: Sequence[Term],
    windows: Sequence[Term],
    name_fn: Callable[[str, int], tuple[str, str]] = rolling_names,
) -> Series:
    """Add the lagged value and difference for each lag, and the mean and sample standard deviation for each window.

    A window of size N covers the non-null values in up to N preceding rows; the current row is excluded. The result
    also contains intermediate columns, so callers should select the ones they need.
    """
    unique_windows = list(dict.fromkeys(_Stretch(*window) for window in windows))
    segments = [segment for window in unique_windows for segment in window.parts()]
    base_segments = dict.fromkeys(segment.as_own for segment in segments)
    segment_lags = [
        (segment.measure, lag)
        for segment in base_segments
        for lag in range(1, segment.rows + 1)
    ]

    lag_exprs = {
        f"{m}_lag_{lag}": f"lag({m}, {lag}) {series.over()}"
        for m, lag in [*lags, *segment_lags]
    }
    pivot_exprs = {
        window.pivot: f"last({window.measure}) IGNORE NULLS {series.over(PRECEDING_FRAME)}"
        for window in unique_windows
    }
    base_stats = {
        name: sql
        for segment in base_segments
        for name, sql in zip(segment.columns, _stats_from_lags(segment))
    }
    lagged_stats = {
        name: f"lag({base_col}, {segment.ago}) {series.over()}"
        for segment in segments
        if segment.ago
        for name, base_col in zip(segment.columns, segment.as_own.columns)
    }

    feature_exprs = {f"{m}_d{lag}": f"{m} - {m}_lag_{lag}" for m, lag in lags}
    for window in unique_windows:
        stats = (
            _combine_partial_stats(window) if window.rows > STRIDE else window.columns
        )
        mean_col, std_col = name_fn(window.measure, window.rows)
        feature_exprs[mean_col] = stats.mean
        feature_exprs[std_col] = f"sqrt(try_divide({stats.squares}, {stats.n} - 1))"
    return (
        series.add(lag_exprs | pivot_exprs)
        .add(base_stats)
        .add(lagged_stats)
        .add(feature_exprs)
    )


def _stats_from_lags(segment: _Stretch) -> _WindowStats:
    """Compute the statistics of a segment ending at the previous row from its lag columns."""
    lag_cols = [f"{segment.measure}_lag_{lag}" for lag in range(1, segment.rows + 1)]
    # Skip lag 1: it is either null or the pivot itself, so it contributes no offset.
    offsets = [f"coalesce({lag_col} - {segment.pivot}, 0D)" for lag_col in lag_cols[1:]]
    counts = [f"double({lag_col} IS NOT NULL)" for lag_col in lag_cols]
    return _stats_from_sums(
        segment.pivot, counts, offsets, [f"{offset} * {offset}" for offset in offsets]
    )


def _combine_partial_stats(window: _Stretch) -> _WindowStats:
    """Compute the statistics of a long window by merging the partial statistics of its segments."""
    counts, offsets, squares = [], [], []
    for segment in window.parts():
        n = f"coalesce({segment.columns.n}, 0D)"
        offset = f"coalesce({segment.columns.mean} - {window.pivot}, 0D)"
        counts.append(n)
        offsets.append(f"{n} * {offset}")
        squares.append(
            f"{n} * {offset} * {offset} + coalesce({segment.columns.squares}, 0D)"
        )
    return _stats_from_sums(window.pivot, counts, offsets, squares)


def _stats_from_sums(
    pivot: str, counts: Sequence[str], offsets: Sequence[str], squares: Sequence[str]
) -> _WindowStats:
    """Build window statistics by summing SQL terms for the counts, offsets from the pivot, and squared offsets."""
    n, offset_sum, sum_of_squares = (
        f"({' + '.join(terms) or '0D'})" for terms in (counts, offsets, squares)
    )
    mean_offset = f"try_divide({offset_sum}, {n})"
    return _WindowStats(
        n,
        f"{pivot} + {mean_offset}",
        f"{sum_of_squares} - {offset_sum} * {mean_offset}",
    )
