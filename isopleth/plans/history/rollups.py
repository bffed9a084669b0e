"""Daily, monthly and yearly rollups of hourly readings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isopleth.functions.columns import make_struct
from isopleth.functions.wind import compass_name, compass_point, compass_sector
from isopleth.operators.dedup import drop_undated
from isopleth.sources.tables import read_table

# Daily statistics to compute for each measure. Output columns are named <measure>_<statistic>.
DAILY_STATISTICS_BY_MEASURE = {
    "temp": ("mean", "min", "max", "std"),
    "humidity": ("mean", "std"),
    "pressure": ("mean",),
    "windspeed": ("mean", "max"),
    "cloudcover": ("mean",),
    "feelslike": ("mean",),
    "dew": ("mean",),
    "precip": ("sum",),
    "precipprob": ("mean",),
}
_AGGREGATE_TEMPLATES = {
    "mean": "avg({})",
    "min": "min({})",
    "max": "max({})",
    "std": "stddev_samp({})",
    "sum": "coalesce(sum({}), 0)",
}

# Measures averaged in monthly and yearly rollups, in addition to temperature.
AVERAGED_MEASURES = ("cloudcover", "solarradiation", "humidity", "windspeed")


def compute_daily_statistics(
    hourly_df: DataFrame,
    statistics: Mapping[str, Sequence[str]] = DAILY_STATISTICS_BY_MEASURE,
) -> DataFrame:
    """Aggregate readings by station and ``obs_date``, skipping absent measures. Supports streaming DataFrames."""
    aggregates = [
        F.expr(
            f"{_AGGREGATE_TEMPLATES[statistic].format(measure)} AS {measure}_{statistic}"
        )
        for measure, statistic_names in statistics.items()
        if measure in hourly_df.columns
        for statistic in statistic_names
    ]
    grouped_by_day = drop_undated(hourly_df).groupBy(
        "station_id", F.col("datetime").cast("date").alias("obs_date")
    )
    return grouped_by_day.agg(F.count("*").alias("n_readings"), *aggregates)


def compute_calendar_statistics(hourly_df: DataFrame) -> DataFrame:
    """Compute monthly and yearly statistics per station, averaging daily means so that each day has equal weight."""
    daily_df = compute_daily_statistics(
        hourly_df,
        {"temp": ("mean", "min", "max")} | dict.fromkeys(AVERAGED_MEASURES, ("mean",)),
    )
    periods = F.array(
        make_struct(grain="monthly", period=F.date_format("obs_date", "yyyy-MM")),
        make_struct(grain="yearly", period=F.date_format("obs_date", "yyyy")),
    )
    return (
        daily_df.select("*", F.inline(periods))
        .groupBy("station_id", "grain", "period")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.count("*").alias("n_days"),
            F.avg("temp_mean").alias("temp"),
            F.min("temp_min").alias("tempmin"),
            F.max("temp_max").alias("tempmax"),
            *[F.avg(f"{measure}_mean").alias(measure) for measure in AVERAGED_MEASURES],
        )
    )


def count_wind_sectors(hourly_df: DataFrame) -> DataFrame:
    """Count readings per station and compass sector, with each sector's share of readings and mean wind speed."""
    sectors_df = (
        hourly_df.where("winddir IS NOT NULL")
        .groupBy("station_id", compass_sector("winddir").alias("sector"))
        .agg(
            F.count("*").alias("n_readings"), F.avg("windspeed").alias("mean_windspeed")
        )
    )
    return sectors_df.select(
        "station_id",
        "sector",
        compass_point("sector").alias("compass"),
        compass_name("sector").alias("compass_name"),
        "n_readings",
        (
            F.col("n_readings")
            / F.sum("n_readings").over(Window.partitionBy("station_id"))
        ).alias("reading_share"),
        "mean_windspeed",
    )


def hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly readings to one row per station and day."""
    return compute_daily_statistics(read_table(spark, data_dir, "obs_hourly"))


def hourly_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly readings to months and years via daily aggregates."""
    return compute_calendar_statistics(read_table(spark, data_dir, "obs_hourly"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind frequency and mean speed per station across 16 compass directions."""
    return count_wind_sectors(read_table(spark, data_dir, "obs_hourly"))
