"""Extract structured fields from free-text bulletins.

Rows with the same bulletin_id are duplicates. Deduplication runs after parsing so that only the small parsed
columns are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.functions import conditions, scales, text, wind
from isopleth.functions.columns import alias_columns
from isopleth.functions.numeric import bucketize
from isopleth.operators.dedup import first_row_per_key
from isopleth.sources.tables import read_table


def _select_per_bulletin(bulletins: DataFrame, **columns: Column) -> DataFrame:
    return bulletins.select(
        "bulletin_id", "station_id", *alias_columns(columns)
    ).distinct()


def parse_bulletin_wind(bulletins: DataFrame) -> DataFrame:
    return _select_per_bulletin(
        bulletins,
        wind_speed=wind.speed_in_text("wind"),
        wind_degrees=wind.degrees_in_text("wind"),
    )


def classify_bulletin_conditions(bulletins: DataFrame) -> DataFrame:
    return _select_per_bulletin(
        bulletins,
        icon=conditions.icon_class("conditions"),
        cloud_estimate=conditions.cloud_estimate("conditions"),
        sky_class=conditions.sky_class("conditions"),
        precip_types=conditions.mentioned_precipitation("conditions"),
        is_night=conditions.is_night("updated_at"),
    )


def compute_bulletin_ages(bulletins: DataFrame) -> DataFrame:
    ages = _select_per_bulletin(
        bulletins, age_minutes=text.age_in_minutes("updated_at", "received_at")
    )
    return ages.withColumn("age_label", text.age_text("age_minutes"))


def build_latest_cards(bulletins: DataFrame) -> DataFrame:
    """Build the display card (location, time and weather labels) for each station's last received bulletin."""
    date_label = F.date_format(F.col("updated_at").cast("date"), "EEEE, MMMM d")
    return first_row_per_key(
        bulletins, ["station_id"], F.desc("received_at"), F.desc("bulletin_id")
    ).select(
        "station_id",
        "bulletin_id",
        F.coalesce(text.place_text("place"), F.lit("Unknown location")).alias("place"),
        F.coalesce(date_label, F.lit("Today")).alias("date_label"),
        text.format_timestamp("updated_at").alias("time_label"),
        text.temperature_text("temperature").alias("temp_text"),
        text.temperature_text(F.coalesce("feels_like", "temperature")).alias(
            "feels_like_text"
        ),
        wind.compass_name(wind.compass_sector(wind.degrees_in_text("wind"))).alias(
            "wind_from"
        ),
        bucketize(wind.speed_in_text("wind"), *scales.WIND_SCALE).alias("wind_band"),
        scales.comfort_label(scales.comfort_score("temperature", "humidity")).alias(
            "comfort"
        ),
    )


def parse_wind_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the wind speed and direction from each bulletin's text."""
    return parse_bulletin_wind(read_table(spark, data_dir, "bulletins"))


def classify_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each bulletin's icon, cloud estimate, sky class, precipitation types and night flag."""
    return classify_bulletin_conditions(read_table(spark, data_dir, "bulletins"))


def bulletin_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each bulletin's observation at the time it was received."""
    return compute_bulletin_ages(read_table(spark, data_dir, "bulletins"))


def bulletin_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each station's latest bulletin as a display card with location, time, wind and comfort labels."""
    return build_latest_cards(read_table(spark, data_dir, "bulletins"))
