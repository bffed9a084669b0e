"""Station climate statistics: recent weather, monthly temperature ranges and date coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.functions.columns import make_struct
from isopleth.functions.numeric import round_half_up
from isopleth.operators.dedup import drop_undated, get_last_n_days
from isopleth.sources.tables import read_current_daily, read_table, read_tables

RECENT_SPANS = (7, 14, 60)
_RECENT_STATISTICS = {
    "n_days": "count(*)",
    "first_date": "min(datetime)",
    "last_date": "max(datetime)",
    "temp_mean": "avg(temp)",
    "temp_std": "stddev_samp(temp)",
    "humidity_mean": "avg(humidity)",
}

# Sentinel month for the all-months aggregate, used as a fallback when a calendar month has no data.
ALL_MONTHS = 0
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def summarize_recent_weather(daily_df: DataFrame) -> DataFrame:
    """Return each station's ``last_date`` and statistics such as ``temp_mean_7`` for each of ``RECENT_SPANS``."""
    aggregates = [
        F.expr(f"{sql} FILTER (WHERE recency <= {span}) AS {name}_{span}")
        for span in RECENT_SPANS
        for name, sql in _RECENT_STATISTICS.items()
    ]
    recent_df = get_last_n_days(daily_df, max(RECENT_SPANS))
    return recent_df.groupBy("station_id").agg(
        F.max("datetime").alias("last_date"), *aggregates
    )


def summarize_recent_weather_by_span(daily_df: DataFrame) -> DataFrame:
    """Unpivot the output of ``summarize_recent_weather`` to one row per station and span."""
    spans = [
        make_struct(
            last_n=n, **{name: F.col(f"{name}_{n}") for name in _RECENT_STATISTICS}
        )
        for n in RECENT_SPANS
    ]
    return summarize_recent_weather(daily_df).select(
        "station_id", F.inline(F.array(*spans))
    )


def explode_month_pools(daily_df: DataFrame) -> DataFrame:
    """Explode each row into two, with ``pool_month`` set to its calendar month and to ``ALL_MONTHS``."""
    return daily_df.withColumn(
        "pool_month", F.explode(F.array(F.month("datetime"), F.lit(ALL_MONTHS)))
    )


def compute_monthly_temp_ranges(daily_df: DataFrame) -> DataFrame:
    """Compute the min, max, mean and exact quartiles of temp per station for all twelve calendar months.

    Months with no data fall back to the station's statistics across all months.
    """
    quartiles = F.percentile("temp", [0.25, 0.75])
    summary = make_struct(
        n_values=F.count("temp"),
        temp_min=round_half_up(F.min("temp")),
        temp_p25=round_half_up(quartiles[0]),
        temp_avg=round_half_up(F.avg("temp")),
        temp_p75=round_half_up(quartiles[1]),
        temp_max=round_half_up(F.max("temp")),
    )
    summaries_df = (
        explode_month_pools(daily_df)
        .groupBy("station_id", "pool_month")
        .agg(summary.alias("summary"))
        .groupBy("station_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("pool_month", "summary"))).alias(
                "pools"
            )
        )
    )
    monthly = F.try_element_at("pools", F.col("month"))
    fallback = F.try_element_at("pools", F.lit(ALL_MONTHS))
    return (
        summaries_df.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumns(
            {
                "used_fallback": monthly.isNull(),
                "summary": F.coalesce(monthly, fallback),
            }
        )
        .select("station_id", "month", "used_fallback", "summary.*")
    )


def estimate_monthly_temp_ranges(hourly_df: DataFrame) -> DataFrame:
    """Compute the temp range per station and calendar month, approximating quartiles with mergeable sketches."""
    quartiles = F.percentile_approx("temp", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        drop_undated(hourly_df)
        .where("temp IS NOT NULL")
        .groupBy("station_id", F.month("datetime").alias("month"))
        .agg(
            F.count("*").alias("n_values"),
            F.min("temp").alias("temp_min"),
            quartiles[0].alias("temp_p25"),
            quartiles[1].alias("temp_p50"),
            F.avg("temp").alias("temp_avg"),
            quartiles[2].alias("temp_p75"),
            F.max("temp").alias("temp_max"),
        )
    )


def compute_date_coverage(stations_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return each station's first and last date, with counts of the present and missing dates in that range."""
    n_dates = F.count_distinct("datetime")
    date_ranges_df = daily_df.groupBy("station_id").agg(
        F.min("datetime").alias("min_date"),
        F.max("datetime").alias("max_date"),
        F.count("*").alias("n_rows"),
        n_dates.alias("n_dates"),
        (F.datediff(F.max("datetime"), F.min("datetime")) + 1 - n_dates).alias(
            "missing_dates"
        ),
    )
    coverage_df = stations_df.select("station_id").join(
        date_ranges_df, "station_id", "left"
    )
    return coverage_df.fillna(0, ["n_rows", "n_dates", "missing_dates"])


def recent_weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each station's last 7, 14 and 60 days."""
    return summarize_recent_weather_by_span(read_current_daily(spark, data_dir))


def monthly_temp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of daily temperatures per station and calendar month."""
    return compute_monthly_temp_ranges(read_current_daily(spark, data_dir))


def approx_monthly_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of hourly temperatures per station and calendar month, with approximate quartiles."""
    return estimate_monthly_temp_ranges(read_table(spark, data_dir, "obs_hourly"))


def history_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and completeness of each station's daily history."""
    return compute_date_coverage(*read_tables(spark, data_dir, "stations", "obs_daily"))
