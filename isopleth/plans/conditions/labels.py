"""Human-readable labels for observations: bands, comfort levels and advice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.functions import scales
from isopleth.functions.conditions import listed_precipitation
from isopleth.functions.numeric import bucketize, clamp, nearest_whole
from isopleth.operators.dedup import drop_undated
from isopleth.operators.joins import HotKeys
from isopleth.sources.tables import read_table

ROW_KEY = ["row_id", "station_id", "datetime"]

# The fallback score for readings with a missing measure, the minimum score for recommending a walk, and the
# minimum temperature that flags a day for a heat warning.
DEFAULT_COMFORT_SCORE = 55
PLEASANT_SCORE_THRESHOLD = 60
HOT_DAY_THRESHOLD = 32


def bucketize_daily_measures(daily: DataFrame) -> DataFrame:
    return daily.select(
        *ROW_KEY,
        F.coalesce(bucketize("uvindex", *scales.UV_SCALE), F.lit("Unknown")).alias(
            "uv_band"
        ),
        bucketize("humidity", *scales.HUMIDITY_SCALE).alias("humidity_band"),
        bucketize("windspeed", *scales.WIND_SCALE).alias("wind_band"),
        bucketize("cloudcover", *scales.CLOUD_SCALE).alias("cloud_band"),
        bucketize("visibility", *scales.VISIBILITY_SCALE).alias("visibility_band"),
        bucketize("severerisk", *scales.RISK_SCALE).alias("risk_band"),
    )


def describe_rain_and_moon(daily: DataFrame) -> DataFrame:
    return daily.withColumn("precip_types", listed_precipitation("preciptype")).select(
        *ROW_KEY,
        "precip_types",
        scales.rain_label("precipprob", "precip_types").alias("rain_label"),
        nearest_whole(clamp("precipprob", 0, 100)).cast("int").alias("rain_pct"),
        scales.moon_label("moonphase").alias("moon_label"),
    )


def score_comfort(hourly: DataFrame) -> DataFrame:
    """Return each timestamped reading's comfort score and up to two tips: sun protection and activity."""
    readings = drop_undated(hourly).withColumn(
        "obs_date", F.col("datetime").cast("date")
    )
    # Join against the distinct hot days to avoid sorting a skewed station's whole day in one window partition.
    hot_days = (
        readings.where(F.col("temp") >= HOT_DAY_THRESHOLD)
        .select("station_id", "obs_date")
        .distinct()
    )
    score = F.coalesce("measured", F.lit(DEFAULT_COMFORT_SCORE))
    sun_tip = bucketize("uvindex", *scales.SUN_ADVICE_SCALE)
    activity_tip = (
        F.when(score >= PLEASANT_SCORE_THRESHOLD, "evening_walk")
        .when(F.col("is_hot"), "avoid_heat")
        .otherwise("hydrate")
    )
    return (
        HotKeys.among(hourly, "row_id")
        .join(
            readings,
            hot_days.withColumn("is_hot", F.lit(True)),
            ["station_id", "obs_date"],
            "left",
        )
        .withColumn("measured", scales.comfort_score("temp", "humidity"))
        .select(
            *ROW_KEY,
            score.alias("score"),
            scales.comfort_label("measured").alias("comfort"),
            F.when(F.col("uvindex").isNull(), F.array(activity_tip))
            .otherwise(F.array(sun_tip, activity_tip))
            .alias("tips"),
        )
    )


def daily_weather_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize each daily row's UV, humidity, wind, cloud cover, visibility and storm risk into named bands."""
    return bucketize_daily_measures(read_table(spark, data_dir, "obs_daily"))


def rain_and_moon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each daily row's precipitation probability, precipitation types and moon phase."""
    return describe_rain_and_moon(read_table(spark, data_dir, "obs_daily"))


def comfort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the comfort score and advice for each hourly reading."""
    return score_comfort(read_table(spark, data_dir, "obs_hourly"))
