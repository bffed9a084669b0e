"""Feature engineering on hourly readings and their daily statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.functions.calendar import compact_calendar_features
from isopleth.operators.dedup import deduplicate_observations
from isopleth.operators.gaps import interpolate
from isopleth.operators.reshape import drop_null_rows, explode_horizons
from isopleth.operators.series import BLOCK_ROWS, Series, split_deduplicated_series
from isopleth.operators.windows import (
    lag_names,
    rolling_names,
    with_lag_and_rolling_features,
)
from isopleth.plans.features.daily import MEASURE_LAGS, MEASURE_WINDOWS
from isopleth.plans.history.rollups import (
    DAILY_STATISTICS_BY_MEASURE,
    compute_daily_statistics,
)
from isopleth.schema import OBSERVATION_KEY
from isopleth.sources.tables import read_table, read_tables

FILLED_MEASURES = ("temp", "humidity", "pressure", "windspeed", "cloudcover")
WINDOWED_MEASURES = ("temp", "humidity", "pressure", "cloudcover")

# Daily mean temperature lags used by each horizon's model, and the rolling window sizes shared by all horizons.
LAGS_BY_HORIZON = {1: (1, 24), 2: (1, 2, 7), 3: (1, 3, 7), 4: (1, 4, 7), 5: (1, 5, 7)}
COMPACT_WINDOWS = (7, 30)

_LAG_COLUMNS = {
    lag: f"temp_lag_{lag}d" for lag in sorted(set().union(*LAGS_BY_HORIZON.values()))
}
COMPACT_FEATURES = [
    *[
        f"{measure}_{statistic}"
        for measure, statistics in DAILY_STATISTICS_BY_MEASURE.items()
        for statistic in statistics
    ],
    "month",
    "day_of_year",
    "is_summer",
    "is_rainy",
    "annual_sin",
    "annual_cos",
    *_LAG_COLUMNS.values(),
    *[
        f"temp_{statistic}_{size}d"
        for size in COMPACT_WINDOWS
        for statistic in ("mean", "std")
    ],
    "temp_range",
    "temp_range_lag1",
    "humidity_lag1",
    "apparent_temp",
]


def get_horizon_features(horizon: int) -> list[str]:
    """Return ``COMPACT_FEATURES`` without the lag columns that this horizon does not use."""
    unused_lag_cols = [
        name
        for lag, name in _LAG_COLUMNS.items()
        if lag not in LAGS_BY_HORIZON[horizon]
    ]
    return [name for name in COMPACT_FEATURES if name not in unused_lag_cols]


def _build_hourly_series(
    hourly: DataFrame, measures: Sequence[str], block_rows: int
) -> Series:
    return split_deduplicated_series(
        hourly.select("row_id", *OBSERVATION_KEY, *measures), block_rows
    )


def fill_readings(
    hourly: DataFrame,
    measures: Sequence[str] = FILLED_MEASURES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Deduplicate the readings and interpolate across sensor outages of any length."""
    filled = interpolate(_build_hourly_series(hourly, measures, block_rows), measures)
    return filled.rows.select(*OBSERVATION_KEY, *measures, "n_filled")


def reading_features(hourly: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return each deduplicated reading's position and its lag and rolling features for ``WINDOWED_MEASURES``."""
    lags = [(measure, lag) for measure in WINDOWED_MEASURES for lag in MEASURE_LAGS]
    windows = [
        (measure, size) for measure in WINDOWED_MEASURES for size in MEASURE_WINDOWS
    ]
    feature_cols = [
        name
        for lag, window in zip(lags, windows)
        for name in (*lag_names(*lag), *rolling_names(*window))
    ]
    series = _build_hourly_series(hourly, WINDOWED_MEASURES, block_rows)
    features_df = series.look_back(
        max(*MEASURE_LAGS, *MEASURE_WINDOWS),
        lambda s: with_lag_and_rolling_features(s, lags, windows),
    )
    return features_df.selectExpr(
        *OBSERVATION_KEY,
        "pos AS trend",
        *feature_cols,
        "pressure_rolling_std_3 * cloudcover_rolling_std_3 AS sea_cloud",
    )


def build_compact_features(
    daily_stats: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Build ``COMPACT_FEATURES`` per day and horizon, dropping rows where a feature the horizon uses is null.

    Lags that a horizon doesn't use are null. Windows are partitioned by station and ``partition_cols``, such as the split.
    """
    days = daily_stats.withColumns(
        compact_calendar_features("obs_date")
        | {"temp_range": F.expr("temp_max - temp_min")}
    )
    series = Series(days, ["station_id", *partition_cols], ["obs_date"])
    lag_exprs = {
        name: f"lag(temp_mean, {lag}) {series.over()}"
        for lag, name in _LAG_COLUMNS.items()
    }
    lag_exprs["temp_range_lag1"] = f"lag(temp_range) {series.over()}"
    lag_exprs["humidity_lag1"] = f"lag(humidity_mean) {series.over()}"
    windows = [("temp_mean", size) for size in COMPACT_WINDOWS]
    series = with_lag_and_rolling_features(
        series.add(lag_exprs),
        [],
        windows,
        lambda _, size: (f"temp_mean_{size}d", f"temp_std_{size}d"),
    )
    series = series.add(
        {
            "apparent_temp": "temp_lag_1d + 0.5D * (humidity_lag1 / 100 - 0.1D) * (temp_lag_1d - 14)"
        }
    )
    # The 30-day statistics need no null check: they are non-null wherever the 7-day statistics are.
    required_cols = [
        name
        for name in COMPACT_FEATURES
        if name not in _LAG_COLUMNS.values() and not name.endswith("_30d")
    ]
    features_df = explode_horizons(drop_null_rows(series.rows, required_cols))

    for lag, name in _LAG_COLUMNS.items():
        is_used = F.col("horizon").isin(
            [horizon for horizon, lags in LAGS_BY_HORIZON.items() if lag in lags]
        )
        features_df = features_df.where(~is_used | F.col(name).isNotNull()).withColumn(
            name, F.when(is_used, F.col(name))
        )
    return features_df.selectExpr(
        "station_id", *partition_cols, "obs_date", "horizon", *COMPACT_FEATURES
    )


def join_targets(features_df: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``target_date``, ``horizon`` calendar days after ``obs_date``, and that day's temp as ``daily_temp``.

    Rows with no daily observation for their target date are dropped.
    """
    targets_df = deduplicate_observations(daily).selectExpr(
        "station_id", "datetime AS target_date", "temp AS daily_temp"
    )
    shifted_df = features_df.withColumn(
        "target_date", F.date_add("obs_date", F.col("horizon"))
    )
    return shifted_df.join(targets_df, ["station_id", "target_date"])


def interpolate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the main hourly measures by linear interpolation."""
    return fill_readings(read_table(spark, data_dir, "obs_hourly"))


def hourly_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features of four measures for every reading."""
    return reading_features(read_table(spark, data_dir, "obs_hourly"))


def compact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compact per-horizon feature set for the models trained on hourly readings."""
    return build_compact_features(
        compute_daily_statistics(read_table(spark, data_dir, "obs_hourly"))
    )


def horizon_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's mean readings to the daily temperature observed one to five days later."""
    hourly, daily = read_tables(spark, data_dir, "obs_hourly", "obs_daily")
    return join_targets(
        explode_horizons(compute_daily_statistics(hourly)), daily
    ).selectExpr(
        "station_id",
        "obs_date AS feature_date",
        "horizon",
        "target_date",
        "temp_mean",
        "humidity_mean",
        "pressure_mean",
        "daily_temp",
    )
