"""Detect heatwaves in daily observations and hot spells in hourly readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.operators.runs import find_runs
from isopleth.operators.series import BLOCK_ROWS, Series, split_deduplicated_series
from isopleth.sources.tables import read_current_daily, read_table

# A heatwave or hot spell is at least MIN_RUN_LENGTH consecutive rows above HOT_TEMP_THRESHOLD degrees.
# Time gaps between rows do not break a run.
HOT_TEMP_THRESHOLD = 35.0
MIN_RUN_LENGTH = 5


def find_hot_runs(series: Series, measure: str, *aggregates: Column) -> DataFrame:
    return find_runs(
        series, F.col(measure) > HOT_TEMP_THRESHOLD, MIN_RUN_LENGTH, *aggregates
    )


def find_heatwaves(daily_df: DataFrame) -> DataFrame:
    """Return one row per heatwave, flagged as ``ongoing`` if it includes the station's latest observation."""
    heatwaves_df = find_hot_runs(
        Series(daily_df).numbered(),
        "tempmax",
        F.min("datetime").alias("start_date"),
        F.max("datetime").alias("end_date"),
        F.min("pos").alias("start_pos"),
        F.max("pos").alias("end_pos"),
        F.count("*").alias("n_days"),
        F.max("tempmax").alias("peak_tempmax"),
        F.bool_or(F.col("pos") == F.col("length") - 1).alias("ongoing"),
    )
    return heatwaves_df.drop("n_rows")


def find_hot_spells(hourly_df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return one row per hot spell in the deduplicated readings. Handles spells and series of any length."""
    hot_spells_df = find_hot_runs(
        split_deduplicated_series(hourly_df, block_rows),
        "temp",
        F.min("datetime").alias("start_time"),
        F.max("datetime").alias("end_time"),
        F.count("*").alias("n_readings"),
        F.max("temp").alias("peak_temp"),
        F.avg("temp").alias("mean_temp"),
    )
    return hot_spells_df.drop("n_rows")


def heatwave_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's heatwaves with their dates, duration and peak temperature."""
    return find_heatwaves(read_current_daily(spark, data_dir))


def hourly_hot_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hot spells: runs of consecutive hourly readings above 35 degrees."""
    return find_hot_spells(read_table(spark, data_dir, "obs_hourly"))
