"""Chronological train/test splits, feature selection and categorical encoding."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isopleth.functions.numeric import round_float_noise
from isopleth.operators.dedup import drop_undated, deduplicate_days_by_station
from isopleth.operators.gaps import interpolate
from isopleth.operators.joins import join_on_skewed_key
from isopleth.operators.reshape import summarize_columns
from isopleth.operators.series import BLOCK_ROWS, Series, split_series
from isopleth.operators.splits import assign_folds, split_in_time
from isopleth.schema import DAILY_SCHEMA, get_category_columns, get_measure_columns
from isopleth.session import materialize, new_work_dir
from isopleth.sources.store import StoredTable
from isopleth.sources.tables import read_current_daily, read_table

TARGET = "temp"
NUMERIC_CANDIDATES = [
    name for name in get_measure_columns(DAILY_SCHEMA) if name != TARGET
]
CATEGORY_CANDIDATES = get_category_columns(DAILY_SCHEMA)
ENCODED_CATEGORIES = ("conditions", "icon")

_NULL_PCT = "try_divide(100D * (count(*) - count({0})), count(*))"
_NUMERIC_PROFILE = {
    "kind": "'numeric'",
    "null_pct": _NULL_PCT,
    "is_constant": "min(coalesce({0}, 0)) = max(coalesce({0}, 0))",
    "spread": "var_pop(coalesce({0}, 0))",
    "variance": "var_samp({0})",
}
# Comparing hashes instead of strings keeps the aggregation buffer fixed-size, which avoids a sort-based aggregate.
_CATEGORY_PROFILE = {
    "kind": "'category'",
    "null_pct": _NULL_PCT,
    "is_constant": "min(nvl2({0}, xxhash64({0}), NULL)) = max(nvl2({0}, xxhash64({0}), NULL))",
    "spread": "double(NULL)",
    "variance": "double(NULL)",
}
_PROFILES = dict.fromkeys(NUMERIC_CANDIDATES, _NUMERIC_PROFILE) | dict.fromkeys(
    CATEGORY_CANDIDATES, _CATEGORY_PROFILE
)


def split_daily_train_test(daily: DataFrame) -> DataFrame:
    """Deduplicate the days and add ``split``: 'train' for each station's earliest 80% and 'test' for the rest."""
    return split_in_time(Series(deduplicate_days_by_station(daily))).drop("pos")


def split_hourly_train_test(
    hourly: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Assign every timestamped reading, including duplicates, its position in the station's series and its split."""
    readings = hourly.select("row_id", "station_id", "datetime")
    series = split_series(
        drop_undated(readings),
        order=["datetime", "row_id"],
        like=readings,
        block_rows=block_rows,
    )
    return split_in_time(series).select(*readings.columns, "pos", "split")


@dataclass(frozen=True)
class ScreeningThresholds:
    """A column is kept if at most ``max_null_pct`` is null and its variance (nulls as 0) exceeds ``min_variance``."""

    max_null_pct: float = 50
    min_variance: float = 0


def screen_features(
    days: DataFrame,
    keys: Sequence[str],
    thresholds: ScreeningThresholds = ScreeningThresholds(),
) -> DataFrame:
    """Return a ``verdict`` per key and candidate column: 'missing', 'constant', 'same_variance' or 'kept'.

    Numeric columns with the same variance are treated as duplicates, and the first in schema order is kept.
    """
    profiles = {
        name: profile | {"place": str(ordinal)}
        for ordinal, (name, profile) in enumerate(_PROFILES.items())
    }
    is_low_variance = F.col("is_constant") | (
        F.col("spread") <= thresholds.min_variance
    )
    drop_reason = F.when(
        F.coalesce("null_pct", F.lit(100)) > thresholds.max_null_pct, "missing"
    ).when(is_low_variance, "constant")
    variance_window = Window.partitionBy(*keys, "flaw", "variance").orderBy("place")
    is_duplicate = F.col("variance").isNotNull() & (
        F.row_number().over(variance_window) > 1
    )
    return (
        summarize_columns(days, keys, profiles, "column_name")
        .withColumns({"flaw": drop_reason, "variance": round_float_noise("variance")})
        .withColumn(
            "verdict",
            F.coalesce("flaw", F.when(is_duplicate, "same_variance").otherwise("kept")),
        )
        .select(*keys, "column_name", "kind", "null_pct", "verdict")
    )


def feature_name(category: str) -> Column:
    """Return the one-hot feature name for a categorical value, such as 'icon_clear_day', or null for a null value."""
    return F.concat(
        F.lit(f"{category}_"), F.regexp_replace(F.lower(category), "[ ,.-]", "_")
    )


def _feature_names(categories: Sequence[str]) -> Column:
    return F.array(*map(feature_name, categories)).cast("array<string>")


def fit_vocabulary(
    train_df: DataFrame, categories: Sequence[str], table: StoredTable
) -> DataFrame:
    """Store the feature names found in the training data, each with its ``index`` in code point order.

    The vocabulary is a table rather than a list because free-text columns have unbounded cardinality.
    """
    distinct_df = train_df.select(*categories).distinct()
    names_df = (
        distinct_df.select(F.explode(_feature_names(categories)).alias("feature"))
        .dropna()
        .distinct()
    )
    indexed_df = (
        split_series(materialize(names_df), key=None, order=["feature"]).numbered().rows
    )
    return table.replace(indexed_df.selectExpr("feature", "int(pos) AS index")).read()


def encode(
    days: DataFrame, categories: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """One-hot encode into ``indicators``, a 0 or 1 per vocabulary entry, and ``active_features``, the names set to 1."""
    df = days
    for category in categories:
        lookup_df = vocabulary.select(
            F.col("feature").alias("_name"),
            F.struct("index", "feature").alias(f"_{category}"),
        )
        keyed_df = df.withColumn("_name", F.coalesce(feature_name(category), F.lit("")))
        df = join_on_skewed_key(keyed_df, lookup_df, "_name", "left")
    active_entries = F.sort_array(
        F.array_compact(F.array(*[f"_{category}" for category in categories]))
    )
    zeros = F.array_repeat(F.lit(0), vocabulary.count() - F.size("_active"))
    indicators = F.aggregate(
        "_active.index", zeros, lambda acc, index: F.array_insert(acc, index + 1, 1)
    )
    return df.withColumn("_active", active_entries).select(
        *days.columns,
        indicators.alias("indicators"),
        F.col("_active.feature").alias("active_features"),
    )


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing state fitted on the training data: the selected columns and the category vocabulary."""

    numeric: list[str]
    categories: list[str]
    vocabulary: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, path: str) -> "Preprocessor":
        """Select columns and fit the vocabulary across all stations, and save both under ``path``."""
        spark = train_df.sparkSession
        screening_df = (
            StoredTable(spark, f"{path}/verdicts")
            .replace(screen_features(train_df, []))
            .read()
        )
        numeric, categories = _get_selected_columns(screening_df)
        vocabulary = fit_vocabulary(
            train_df, categories, StoredTable(spark, f"{path}/vocabulary")
        )
        return cls(numeric, categories, vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        screening_df, vocabulary = (
            StoredTable(spark, f"{path}/{name}").read()
            for name in ("verdicts", "vocabulary")
        )
        return cls(*_get_selected_columns(screening_df), vocabulary)

    def transform(self, days: DataFrame) -> DataFrame:
        """Return one row per day and feature. Gaps are interpolated per station and split to prevent leakage."""
        key_cols = ["station_id", "datetime", "split"]
        exploded_df = days.select(
            *key_cols, F.explode(_feature_names(self.categories)).alias("feature")
        )
        in_vocabulary_df = join_on_skewed_key(
            exploded_df, self.vocabulary, "feature", "left_semi"
        )
        categorical_df = in_vocabulary_df.select(
            *key_cols, "feature", F.lit(1.0).alias("feature_value")
        )
        if not self.numeric:
            return categorical_df
        filled_df = interpolate(
            Series(days, ["station_id", "split"]), self.numeric
        ).rows
        return filled_df.unpivot(
            key_cols, self.numeric, "feature", "feature_value"
        ).unionByName(categorical_df)


def _get_selected_columns(screening_df: DataFrame) -> tuple[list[str], list[str]]:
    selected = {
        row.column_name for row in screening_df.where("verdict = 'kept'").collect()
    }
    return [name for name in NUMERIC_CANDIDATES if name in selected], [
        name for name in CATEGORY_CANDIDATES if name in selected
    ]


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each station's readings chronologically and split them 80/20 into train and test."""
    return split_hourly_train_test(read_table(spark, data_dir, "obs_hourly"))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station's days to four expanding-window validation folds."""
    folds = assign_folds(Series(read_current_daily(spark, data_dir)))
    return folds.select("station_id", "fold", "datetime", "pos", "fold_role")


def screen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns pass feature screening at each station, and why the others are dropped."""
    return screen_features(read_current_daily(spark, data_dir), ["station_id"])


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each day's conditions and icon with a vocabulary fitted on the training split."""
    days = split_daily_train_test(read_table(spark, data_dir, "obs_daily"))
    table = StoredTable(spark, new_work_dir(spark, "vocabulary"))
    vocabulary = fit_vocabulary(
        days.where("split = 'train'"), ENCODED_CATEGORIES, table
    )
    encoded_df = encode(days, ENCODED_CATEGORIES, vocabulary)
    return encoded_df.select(
        "station_id", "datetime", "split", "indicators", "active_features"
    )


def preprocess_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen, interpolate and encode both splits with a preprocessor fitted on the training split only."""
    days = split_daily_train_test(read_table(spark, data_dir, "obs_daily"))
    return Preprocessor.fit(
        days.where("split = 'train'"), new_work_dir(spark, "preprocessor")
    ).transform(days)
