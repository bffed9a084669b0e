"""Daily ingestion: upsert landed CSV files and JSON API responses into one archive with row-level lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.operators.dedup import drop_undated, first_row_per_key
from isopleth.plans.monitoring.drift import MODERATE_ABOVE, check_drift
from isopleth.plans.monitoring.gates import archive_health, judge_health
from isopleth.schema import DAILY_SCHEMA, INGEST_COLUMN_ALIASES, OBSERVATION_KEY
from isopleth.session import run_concurrently_by_key, materialize, new_work_dir
from isopleth.sources import api_json, csv_files
from isopleth.sources.store import MONTH_PARTITION_EXPR, StoredTable
from isopleth.sources.tables import read_table_or_empty

_LEADING_COLUMNS = [*OBSERVATION_KEY, "origin", "source_id", "fetched_at"]
_COLUMNS = [
    *_LEADING_COLUMNS,
    *(name for name in DAILY_SCHEMA.names if name not in _LEADING_COLUMNS),
    "snow",
    "snowdepth",
]


def _union_landed_rows(lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Union the CSV and API records. ``place`` is each record's position in its file or response."""
    csv_df = csv_files.parse_records(lines, DAILY_SCHEMA, "fetched_at").selectExpr(
        "* EXCEPT (drop_id, line_no)",
        "'csv' AS origin",
        "drop_id AS source_id",
        "line_no AS place",
    )
    api_df = api_json.parse_daily_responses(responses, "fetched_at").selectExpr(
        "* EXCEPT (response_id, day_no)",
        "'api' AS origin",
        "response_id AS source_id",
        "day_no AS place",
    )
    return csv_df.unionByName(api_df, allowMissingColumns=True)


def _resolve_conflicts(existing: DataFrame, landed: DataFrame) -> DataFrame:
    candidates = drop_undated(existing.unionByName(landed, allowMissingColumns=True))
    origin = F.col("origin")
    precedence = (
        origin == "archive",
        F.desc("fetched_at"),
        origin == "csv",
        F.desc("source_id"),
        F.desc("place"),
    )
    return first_row_per_key(candidates, OBSERVATION_KEY, *precedence).select(
        *_COLUMNS, "place"
    )


def load_deliveries(
    daily: DataFrame,
    drops: DataFrame,
    responses: DataFrame,
    output_dir: str,
    drift_threshold: float = MODERATE_ABOVE,
) -> DataFrame:
    """Upsert deliveries into ``output_dir``/days, initialized from the ``daily`` archive, and return the full table.

    Conflicts are resolved in this order: landed over archived, later fetch, API over CSV, higher source id, later
    line. The load is therefore idempotent and independent of delivery order. Also writes this run's rejected_lines,
    undated_rows, unusable_responses and drift reports, and each station's fitness for training.
    """
    spark = daily.sparkSession
    lines = csv_files.split_lines(
        csv_files.deduplicate_files(drops, "days"), DAILY_SCHEMA, INGEST_COLUMN_ALIASES
    )
    landed = materialize(_union_landed_rows(lines, responses))
    days_table = StoredTable(spark, f"{output_dir}/days", MONTH_PARTITION_EXPR)
    if days_table.exists():
        days_table.revise(landed, lambda existing: _resolve_conflicts(existing, landed))
    else:
        days_table.replace(
            _resolve_conflicts(
                daily.selectExpr("*", "'archive' AS origin", "row_id AS source_id"),
                landed,
            )
        )

    reports = {
        "rejected_lines": lines.where("is_rejected").select(
            *csv_files.LINE_KEY, "line"
        ),
        "undated_rows": landed.where("datetime IS NULL"),
        "unusable_responses": api_json.unusable_responses(responses),
        "drift": check_drift(daily, landed, drift_threshold),
        "fitness": judge_health(archive_health(days_table.read())),
    }
    run_concurrently_by_key(
        spark,
        lambda name: StoredTable(spark, f"{output_dir}/{name}").replace(reports[name]),
        list(reports),
    )
    return days_table.read().drop("place")


def load_landed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed files and API responses with the daily archive, run quality checks and save the result."""
    tables = (
        read_table_or_empty(spark, data_dir, table_name)
        for table_name in ("obs_daily", "csv_drops", "api_responses")
    )
    return load_deliveries(*tables, new_work_dir(spark, "intake"))
