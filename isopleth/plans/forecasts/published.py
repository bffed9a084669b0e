"""Display formatting and lookups for published forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isopleth.functions.conditions import outlook_icon, outlook_theme
from isopleth.functions.numeric import bucketize, round_half_up
from isopleth.functions.scales import TAGLINE_SCALE
from isopleth.functions.text import (
    day_name,
    day_to_day_text,
    format_forecast_day,
    temperature_text,
)
from isopleth.operators.asof import join_as_of
from isopleth.operators.dedup import drop_undated, first_row_per_key
from isopleth.operators.joins import HotKeys
from isopleth.sources.tables import read_table, read_tables

ISSUE_KEY = ["station_id", "model", "issued_on"]


def get_latest_versions(forecasts: DataFrame) -> DataFrame:
    """Return the most recently published row for each issue and target date."""
    return first_row_per_key(
        forecasts, [*ISSUE_KEY, "target_date"], F.desc("forecast_id")
    )


def get_next_forecast_days(forecasts: DataFrame) -> DataFrame:
    """Return the first day of each station's latest forecast, regardless of model."""
    return first_row_per_key(
        forecasts,
        ["station_id"],
        F.desc("issued_on"),
        F.asc("target_date"),
        F.desc("forecast_id"),
    )


def compute_daily_changes(
    forecasts: DataFrame, hourly: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compare each forecast day with the previous one, and an issue's first day with the latest reading as of the issue date.

    The forecast columns listed in ``keep`` are passed through.
    """
    readings = drop_undated(hourly).withColumn(
        "obs_date", F.col("datetime").cast("date")
    )
    last_readings = first_row_per_key(
        readings, ["station_id", "obs_date"], F.desc("datetime"), F.desc("row_id")
    )
    last_readings = last_readings.withColumn(
        "temp_now", F.coalesce("temp", "feelslike")
    )

    issue_window = Window.partitionBy(*ISSUE_KEY).orderBy("target_date")
    is_first = F.row_number().over(issue_window) == 1
    delta = round_half_up(F.col("temp_avg") - F.col("compared_with"))
    return (
        join_as_of(
            get_latest_versions(forecasts),
            "issued_on",
            last_readings,
            "obs_date",
            ["temp_now"],
        )
        .select(
            "forecast_id",
            *ISSUE_KEY,
            "target_date",
            "temp_avg",
            *keep,
            F.when(is_first, "now").otherwise("previous").alias("basis"),
            F.when(is_first, F.col("temp_now"))
            .otherwise(F.lag("temp_avg").over(issue_window))
            .alias("compared_with"),
        )
        .withColumns(
            {
                "delta": delta,
                "tone": F.when(delta > 0, "warm")
                .when(delta < 0, "cool")
                .otherwise("neutral"),
            }
        )
    )


def build_forecast_cards(forecasts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Build the card fields for the latest version of each forecast day: date, icon, theme and change indicators."""
    delta = F.col("delta")
    is_first = F.col("basis") == "now"
    first_day_caption = F.when(
        F.col("compared_with").isNull(), "starting point"
    ).otherwise("vs right now")
    caption = F.when(is_first, first_day_caption).otherwise("vs previous day")
    badge = (
        F.when(delta > 0, "Warmer")
        .when(delta < 0, "Cooler")
        .when(delta == 0, "No change")
        .otherwise(caption)
    )
    return compute_daily_changes(forecasts, hourly, keep=["outlook"]).select(
        "forecast_id",
        "station_id",
        F.date_format("target_date", "MMMM d").alias("display_date"),
        outlook_icon("outlook").alias("icon"),
        outlook_theme("outlook").alias("theme"),
        F.when(is_first & delta.isNull(), "Start")
        .otherwise(day_to_day_text(delta))
        .alias("delta_text"),
        caption.alias("caption"),
        badge.alias("badge"),
        F.when(delta > 0, "up")
        .when(delta < 0, "down")
        .otherwise("level")
        .alias("arrow"),
    )


def look_up_forecast_days(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the requested day of the latest forecast for each forecast request, falling back to its first day."""
    day_struct = F.struct("forecast_id", "target_date", "temp_avg", "outlook")
    recency_rank = F.rank().over(
        Window.partitionBy("station_id").orderBy(F.desc("issued_on"))
    )
    latest_days = (
        first_row_per_key(
            forecasts, ["station_id", "issued_on", "target_date"], F.desc("forecast_id")
        )
        .withColumn("issue_age", recency_rank)
        .where("issue_age = 1")
        .select(
            "station_id",
            F.col("target_date").alias("on_date"),
            day_struct.alias("asked"),
        )
    )
    first_days = get_next_forecast_days(forecasts).select(
        "station_id", day_struct.alias("first")
    )
    forecast_requests = requests.where("endpoint = 'forecast'")
    hot_keys = HotKeys.among(forecast_requests, "request_id")
    return (
        hot_keys.join(
            hot_keys.join(
                forecast_requests, latest_days, ["station_id", "on_date"], "left"
            ),
            first_days,
            ["station_id"],
            "left",
        )
        .withColumns(
            {
                "matched": F.col("asked").isNotNull(),
                "pick": F.coalesce("asked", "first"),
            }
        )
        .select("request_id", "station_id", "matched", "pick.*")
    )


def format_day_labels(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(
        "forecast_id",
        temperature_text("temp_avg").alias("temp_text"),
        format_forecast_day("target_date", "temp_avg").alias("long_label"),
        F.date_format("target_date", "EEE, MMM d, yyyy").alias("short_label"),
        day_name("day_label").alias("day_name"),
        bucketize("temp_avg", *TAGLINE_SCALE).alias("tagline"),
    )


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each forecast day is warmer or cooler than the previous day or the latest reading."""
    return compute_daily_changes(
        *read_tables(spark, data_dir, "issued_forecasts", "obs_hourly")
    )


def forecast_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the latest version of each forecast day as a card with an icon, a theme and change text."""
    return build_forecast_cards(
        *read_tables(spark, data_dir, "issued_forecasts", "obs_hourly")
    )


def forecast_day_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each single-day forecast request."""
    return look_up_forecast_days(
        *read_tables(spark, data_dir, "history_requests", "issued_forecasts")
    )


def forecast_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English date, weekday and temperature labels for every published forecast day."""
    return format_day_labels(read_table(spark, data_dir, "issued_forecasts"))
