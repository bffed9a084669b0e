"""Current weather conditions per station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.functions.columns import make_struct
from isopleth.functions.numeric import nearest_whole, round_half_up
from isopleth.operators.dedup import get_latest_observations
from isopleth.plans.forecasts.published import get_next_forecast_days
from isopleth.sources.tables import read_table, read_tables

# Maps observation columns to their names in the current conditions output.
DISPLAY_COLUMN_NAMES = {
    "datetime": "updated_at",
    "temp": "temperature",
    "feelslike": "feels_like",
    "humidity": "humidity",
    "windspeed": "windspeed",
    "conditions": "conditions",
}

# Fallbacks for missing observation or forecast values in the summary.
SUMMARY_DEFAULTS = {
    "temp": 24.0,
    "humidity": 70.0,
    "windspeed": 3.0,
    "conditions": "Overcast",
    "tempmax": 29.0,
    "tempmin": 26.0,
    "precipprob": 40,
    "description": "Cloudy",
}
# Rough estimates of rainfall (mm) and storm risk (points) per percentage point of precipitation probability.
RAIN_PER_CHANCE = 0.05
RISK_PER_CHANCE = 1.2


def latest_conditions(
    stations: DataFrame, hourly: DataFrame, daily: DataFrame
) -> DataFrame:
    """Return each station's latest hourly row, or its latest daily row if it has none. Rows are never merged."""
    display_cols = {
        name: F.col(source) for source, name in DISPLAY_COLUMN_NAMES.items()
    }
    display_cols["updated_at"] = display_cols["updated_at"].cast("timestamp_ntz")
    joined_df = stations.select("station_id", F.col("address").alias("place"))
    for origin, archive in (("hourly", hourly), ("daily", daily)):
        latest_df = get_latest_observations(archive).select(
            "station_id", make_struct(**display_cols).alias(origin)
        )
        joined_df = joined_df.join(latest_df, "station_id", "left")
    origin = (
        F.when(F.col("hourly").isNotNull(), "hourly")
        .when(F.col("daily").isNotNull(), "daily")
        .otherwise("none")
    )
    observed_df = joined_df.withColumns(
        {"origin": origin, "observed": F.coalesce("hourly", "daily")}
    )
    return observed_df.select("station_id", "origin", "place", "observed.*")


def summarize_today(conditions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join ``latest_conditions`` with the first day of the latest forecast, filling all nulls with defaults."""
    first_forecast_days = get_next_forecast_days(forecasts).withColumnsRenamed(
        {
            "temp_max": "tempmax",
            "temp_min": "tempmin",
            "precip_chance": "precipprob",
            "outlook": "description",
        }
    )
    return (
        conditions.withColumnRenamed("temperature", "temp")
        .join(first_forecast_days, "station_id", "left")
        .fillna(SUMMARY_DEFAULTS)
        .select(
            "station_id",
            "temp",
            F.coalesce("feels_like", "temp").alias("feelslike"),
            "humidity",
            "windspeed",
            "conditions",
            "tempmax",
            "tempmin",
            "precipprob",
            "description",
            round_half_up(F.col("precipprob") * RAIN_PER_CHANCE).alias("precip"),
            F.least(nearest_whole(F.col("precipprob") * RISK_PER_CHANCE), F.lit(100))
            .cast("int")
            .alias("severerisk"),
        )
    )


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest observation from the hourly archive, falling back to the daily archive."""
    return latest_conditions(
        *read_tables(spark, data_dir, "stations", "obs_hourly", "obs_daily")
    )


def today_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fully populated record per station with its current conditions and first forecast day."""
    return summarize_today(
        current_conditions(spark, data_dir),
        read_table(spark, data_dir, "issued_forecasts"),
    )
