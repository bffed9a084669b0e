"""Build the 270 features used to train the daily models."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.functions.calendar import (
    CALENDAR_FEATURES,
    calendar_terms,
    daylight_hours,
)
from isopleth.functions.columns import alias_columns
from isopleth.operators.dedup import drop_undated
from isopleth.operators.gaps import interpolate
from isopleth.operators.reshape import drop_null_rows
from isopleth.operators.series import PRECEDING_FRAME, Series
from isopleth.operators.windows import (
    Term,
    lag_names,
    rolling_names,
    with_lag_and_rolling_features,
)
from isopleth.plans.features.preprocessing import feature_name
from isopleth.schema import HORIZONS, OBSERVATION_KEY
from isopleth.sources.tables import read_current_daily, read_table

# Measures used for lag and rolling features, in addition to temp and daylight hours. Their nulls are imputed.
MODEL_INPUTS = (
    "tempmax tempmin feelslike dew humidity precip precipprob precipcover windgust windspeed windspeedmean "
    "windspeedmin winddir sealevelpressure cloudcover solarradiation solarenergy uvindex"
).split()
SOURCE_COLUMNS = ["temp", *MODEL_INPUTS, "sunrise", "sunset", "conditions", "icon"]

# One-hot features for the common values of conditions and icon.
INDICATORS = (
    "conditions_clear",
    "conditions_partially_cloudy",
    "conditions_rain__overcast",
    "conditions_rain__partially_cloudy",
    "icon_clear_day",
    "icon_partly_cloudy_day",
    "icon_rain",
)

# Lag offsets and window sizes in rows. TEMP_* apply only to temp; MEASURE_* apply to every measure.
TEMP_LAGS = (1, 2, 5, 7)
TEMP_WINDOWS = (3, 7, 14, 30)
MEASURE_LAGS = (1, 3, 5)
MEASURE_WINDOWS = (3, 7, 21)
MAX_LOOKBACK = max(*TEMP_LAGS, *TEMP_WINDOWS, *MEASURE_LAGS, *MEASURE_WINDOWS)

_TRACKED_COLUMNS = (*MODEL_INPUTS, "temp", "daylighthour")
_TEMP_LAG_SPECS = [("temp", lag) for lag in TEMP_LAGS]
_TEMP_WINDOW_SPECS = [("temp", size) for size in TEMP_WINDOWS]
_MEASURE_LAG_SPECS = [
    (measure, lag) for lag in MEASURE_LAGS for measure in _TRACKED_COLUMNS
]
_MEASURE_WINDOW_SPECS = [
    (measure, size) for size in MEASURE_WINDOWS for measure in _TRACKED_COLUMNS
]


def _map_feature_sources(
    name_fn: Callable[[str, int], tuple[str, str]], specs: Sequence[Term]
) -> dict[str, tuple[str]]:
    return {
        feature: (measure,)
        for measure, n_rows in specs
        for feature in name_fn(measure, n_rows)
    }


# Maps each feature, in model input order, to its source columns.
FEATURE_SOURCES: dict[str, tuple[str, ...]] = {
    **{indicator: (indicator.partition("_")[0],) for indicator in INDICATORS},
    **dict.fromkeys(("trend", *CALENDAR_FEATURES), ()),
    **_map_feature_sources(lag_names, _TEMP_LAG_SPECS),
    **_map_feature_sources(rolling_names, _TEMP_WINDOW_SPECS),
    **_map_feature_sources(lag_names, _MEASURE_LAG_SPECS),
    **_map_feature_sources(rolling_names, _MEASURE_WINDOW_SPECS),
    "sea_cloud": ("sealevelpressure", "cloudcover"),
}
FEATURES = list(FEATURE_SOURCES)
TARGETS = [f"target_{horizon}" for horizon in HORIZONS]


def _with_trend(series: Series) -> Series:
    return series.add({"trend": f"count(*) {series.over(PRECEDING_FRAME)}"})


def _with_targets(series: Series) -> Series:
    return series.add(
        {
            target: f"lead(temp, {horizon}) {series.over()}"
            for target, horizon in zip(TARGETS, HORIZONS)
        }
    )


def build_temp_features(daily: DataFrame) -> DataFrame:
    """Compute the temp lags, differences, rolling statistics and five forecast targets for each daily row."""
    with_features = with_lag_and_rolling_features(
        _with_targets(_with_trend(Series(daily))), _TEMP_LAG_SPECS, _TEMP_WINDOW_SPECS
    )
    feature_cols = *_map_feature_sources(
        lag_names, _TEMP_LAG_SPECS
    ), *_map_feature_sources(rolling_names, _TEMP_WINDOW_SPECS)
    return with_features.rows.selectExpr(
        *OBSERVATION_KEY, "trend", "temp", *feature_cols, *TARGETS
    )


def prepare_model_inputs(
    daily: DataFrame,
    group_cols: Sequence[str] = (),
    impute_fn: Callable[[Series, Sequence[str]], Series] = partial(
        interpolate, backward_pass=True
    ),
    passthrough_cols: Sequence[str] = (),
) -> Series:
    """Impute missing values and add the trend index. This first stage is the only one that needs the full series.

    ``group_cols`` are columns such as split or fold. Each group within a station is a separate series, so imputed
    values, lags and targets cannot leak between groups. ``passthrough_cols`` are retained unchanged.
    """
    keys = [*group_cols, "station_id"]
    indicators = {
        name: feature_name(*FEATURE_SOURCES[name]).eqNullSafe(name).cast("int")
        for name in INDICATORS
    }
    inputs = daily.select(
        *keys,
        "datetime",
        *passthrough_cols,
        "temp",
        *MODEL_INPUTS,
        daylight_hours().alias("daylighthour"),
        *alias_columns(indicators),
    )
    return _with_trend(impute_fn(Series(inputs, keys), MODEL_INPUTS))


def add_features_and_targets(inputs: Series) -> DataFrame:
    """Add ``FEATURES`` and ``TARGETS`` to the output of ``prepare_model_inputs``. Unavailable values are null."""
    features_df = with_lag_and_rolling_features(
        _with_targets(inputs),
        _TEMP_LAG_SPECS + _MEASURE_LAG_SPECS,
        _TEMP_WINDOW_SPECS + _MEASURE_WINDOW_SPECS,
    ).rows
    sea_cloud = F.col("sealevelpressure_rolling_std_3") * F.col(
        "cloudcover_rolling_std_3"
    )
    return features_df.select(
        "*", sea_cloud.alias("sea_cloud"), *alias_columns(calendar_terms("datetime"))
    )


def build_training_examples(
    daily: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return rows with no null features, targets or same-day values. Each series loses its first 7 and last 5 rows."""
    # Differences and rolling statistics are non-null whenever the values and their lags are, so they need no check.
    lag_cols = [lag_names(*spec)[0] for spec in _TEMP_LAG_SPECS + _MEASURE_LAG_SPECS]
    complete_df = drop_null_rows(
        add_features_and_targets(prepare_model_inputs(daily, group_cols)),
        [*_TRACKED_COLUMNS, *lag_cols, *TARGETS],
    )
    return complete_df.selectExpr(
        "station_id", *group_cols, "datetime", "temp", *FEATURES, *TARGETS
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar, cyclical, season and daylight features for each daily row with a non-null date."""
    features = calendar_terms("datetime") | {"daylighthour": daylight_hours()}
    return drop_undated(read_table(spark, data_dir, "obs_daily")).select(
        "row_id", *OBSERVATION_KEY, *alias_columns(features)
    )


def interpolate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the daily model inputs by linear interpolation."""
    interpolated = interpolate(
        Series(read_current_daily(spark, data_dir)), MODEL_INPUTS
    )
    return interpolated.rows.select(*OBSERVATION_KEY, *MODEL_INPUTS, "n_filled")


def temp_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's temperature lags, differences, rolling statistics and five targets."""
    return build_temp_features(read_current_daily(spark, data_dir))


def daily_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily models' training examples: 270 features and five targets for every day that has them all."""
    return build_training_examples(read_current_daily(spark, data_dir)).drop("temp")
