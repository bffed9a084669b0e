"""Parse raw JSON responses from the provider's API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isopleth.functions.parsing import (
    json_number,
    parse_iso_date,
    parse_json_object,
    combine_date_and_time,
)
from isopleth.schema import API_DAY_SCHEMA, get_measure_columns

HTTP_OK = 200


def _parse_bodies(responses_df: DataFrame, element_type: str) -> DataFrame:
    """Add ``answer`` (the body parsed as a JSON object) and its ``days`` array, each null if missing or malformed."""
    days = F.try_variant_get(
        F.try_element_at("answer", F.lit("days")), "$", f"array<{element_type}>"
    )
    return responses_df.withColumn("answer", parse_json_object("body")).withColumn(
        "days", days
    )


def parse_daily_responses(responses_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one typed row per element of the ``days`` array in each successful, well-formed response.

    A field that is missing or has the wrong type becomes null without affecting the rest of the row.
    """
    # Parse measures as variants first to distinguish JSON numbers from numeric strings.
    measures = get_measure_columns(API_DAY_SCHEMA)
    fields_ddl = ", ".join(
        f"{name}: {'variant' if name in measures else 'string'}"
        for name in API_DAY_SCHEMA.names
    )
    obs_date = parse_iso_date("datetime")
    typed_cols = {name: json_number(F.col(name)) for name in measures}
    typed_cols |= {
        "datetime": obs_date,
        "sunrise": combine_date_and_time(obs_date, "sunrise"),
        "sunset": combine_date_and_time(obs_date, "sunset"),
    }
    return (
        _parse_bodies(
            responses_df.where(F.col("http_status") == HTTP_OK), f"struct<{fields_ddl}>"
        )
        .select(
            "response_id",
            "station_id",
            *extra_cols,
            F.posexplode_outer("days").alias("index", "day"),
        )
        .where("index IS NOT NULL")
        .selectExpr(
            "response_id", "index + 1 AS day_no", "station_id", "day.*", *extra_cols
        )
        .withColumns(typed_cols)
    )


def unusable_responses(responses_df: DataFrame) -> DataFrame:
    """Return the responses that yield no daily records, with the failure reason in ``problem``."""
    failure_reason = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != HTTP_OK, "failed_call")
        .when(F.col("answer").isNull(), "unreadable_body")
        .when(F.coalesce(F.array_size("days"), F.lit(0)) == 0, "no_days")
    )
    # The explode blocks predicate pushdown, which would otherwise parse each body several more times.
    return (
        _parse_bodies(responses_df, "variant")
        .select(
            "response_id",
            "station_id",
            "fetched_at",
            "http_status",
            F.explode(F.array(failure_reason)).alias("problem"),
        )
        .where("problem IS NOT NULL")
    )
