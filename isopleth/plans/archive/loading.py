"""Ingest landed CSV files and JSON API responses into tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from isopleth.functions.parsing import unquote_csv_field
from isopleth.operators.dedup import first_row_per_key
from isopleth.schema import TABLE_SCHEMAS
from isopleth.session import run_concurrently, materialize, new_work_dir
from isopleth.sources import api_json, csv_files
from isopleth.sources.store import StoredTable
from isopleth.sources.tables import open_writable_table, read_table, read_table_or_empty

ARCHIVE_TABLE_BY_GRAIN = {"days": "obs_daily", "hours": "obs_hourly"}

# Archive metadata columns. A CSV column with one of these names, or an empty name, is stored as "<name> (file)".
_RESERVED_NAMES = ("", "row_id", "origin", *csv_files.LINE_KEY)


def append_drops(
    drops: DataFrame, grain: str, archive: StoredTable, rejects: StoredTable
) -> DataFrame:
    """Append the landed files of one grain to their archive and return per-station load statistics.

    Rows and rejected lines keep their drop_id, and files already loaded into a table are skipped, so the job is
    safe to rerun after a failure at any point. The archive is created if it doesn't exist.
    """
    landed = materialize(csv_files.deduplicate_files(drops, grain))
    max_row_id = _max_row_id(archive)
    lines = csv_files.split_lines(
        _filter_new_drops(rejects, landed), csv_files.SCHEMA_BY_GRAIN[grain]
    )
    rejected = materialize(
        lines.where("is_rejected").select(*csv_files.LINE_KEY, "line")
    )
    rejects.append(rejected)
    archive_schema = archive.read_or_empty(
        TABLE_SCHEMAS[ARCHIVE_TABLE_BY_GRAIN[grain]]
    ).schema
    archive.append(
        _build_archive_rows(
            _filter_new_drops(archive, landed), grain, max_row_id, archive_schema
        )
    )

    return (
        archive.read()
        .withColumn(
            "part", F.when(F.col("row_id") > max_row_id, "appended").otherwise("before")
        )
        .select("station_id", "datetime", "temp", "part")
        .unionByName(
            rejected.select("station_id", F.lit("rejected").alias("part")),
            allowMissingColumns=True,
        )
        .groupBy("station_id", F.lit(grain).alias("grain"))
        .agg(
            *[
                F.count_if(F.col("part") == status).alias(f"rows_{status}")
                for status in ("before", "appended", "rejected")
            ],
            F.count_if(F.col("part") != "rejected").alias("rows_after"),
            F.max("datetime").cast("timestamp_ntz").alias("last_time"),
            F.avg("temp").alias("mean_temp"),
        )
    )


def _max_row_id(archive: StoredTable) -> int:
    return (
        (archive.read().agg(F.max("row_id")).first()[0] or 0) if archive.exists() else 0
    )


def _filter_new_drops(table: StoredTable, landed: DataFrame) -> DataFrame:
    existing = table.read() if table.exists() else None
    if existing is None or "drop_id" not in existing.columns:
        return landed
    return landed.join(
        existing.select("drop_id").dropna().distinct(), "drop_id", "left_anti"
    )


def _build_archive_rows(
    landed: DataFrame, grain: str, max_row_id: int, archive_schema: StructType
) -> DataFrame:
    """Parse landed files into records, assigning row ids above ``max_row_id`` in arrival order.

    Extra columns are preserved. They use their type in ``archive_schema`` if present there, and string otherwise.
    """
    record_schema = csv_files.SCHEMA_BY_GRAIN[grain]
    column_types = {field.name.lower(): field.dataType for field in archive_schema}
    unknown_headers = F.array_except(
        csv_files.parse_header("content"),
        F.lit(csv_files.get_accepted_headers(record_schema)),
    )
    extra_names = sorted(
        name
        for (name,) in landed.select(F.explode(unknown_headers)).distinct().collect()
    )

    def parse_extra_column(name: str) -> Column:
        raw_value = unquote_csv_field(
            F.get("fields", F.array_position("header", name).cast("int") - 1)
        )
        output_col = f"{name} (file)" if name in _RESERVED_NAMES else name
        return csv_files.parse_as(
            raw_value, column_types.get(output_col, StringType())
        ).alias(output_col)

    extras = F.struct("drop_id", "line_no", *map(parse_extra_column, extra_names))
    lines = csv_files.split_lines(
        landed.orderBy("fetched_at", "drop_id"), record_schema
    ).withColumn("extras", extras)
    row_id = (max_row_id + 1 + F.monotonically_increasing_id()).alias("row_id")
    return csv_files.parse_records(lines, record_schema, "extras").select(
        row_id, "station_id", *record_schema.names, "extras.*"
    )


def append_all_drops(
    spark: SparkSession, data_dir: str, output_dir: str, drops: DataFrame | None = None
) -> DataFrame:
    """Append landed files to the archives in ``output_dir``, which are initialized from those in ``data_dir``.

    ``drops`` defaults to the csv_drops table.
    """
    if drops is None:
        drops = read_table_or_empty(spark, data_dir, "csv_drops")

    def load_grain(grain: str) -> DataFrame:
        table_name = ARCHIVE_TABLE_BY_GRAIN[grain]
        archive = open_writable_table(spark, data_dir, table_name, output_dir)
        return append_drops(
            drops,
            grain,
            archive,
            StoredTable(spark, f"{output_dir}/{table_name}_rejects"),
        )

    daily_report, hourly_report = run_concurrently(
        spark, lambda: load_grain("days"), lambda: load_grain("hours")
    )
    return daily_report.unionByName(hourly_report)


def import_station(
    spark: SparkSession, data_dir: str, station_id: int, csv_paths: Mapping[str, str]
) -> DataFrame:
    """Import a station's archives (one CSV file per grain) into ``data_dir`` and add it to the stations table.

    Tables that already contain the station are skipped, so an interrupted import is safe to rerun. Returns the
    station's row in the stations table, whose location comes from its last CSV line.
    """
    station_filter = F.col("station_id") == station_id
    stations_table = open_writable_table(spark, data_dir, "stations", data_dir)
    for grain, path in csv_paths.items():
        table_name = ARCHIVE_TABLE_BY_GRAIN[grain]
        records = csv_files.read_station_archive(
            spark, path, csv_files.SCHEMA_BY_GRAIN[grain], station_id
        )
        archive = open_writable_table(spark, data_dir, table_name, data_dir)
        if (
            archive.read_or_empty(TABLE_SCHEMAS[table_name])
            .where(station_filter)
            .isEmpty()
        ):
            archive.append(
                records.withColumn("row_id", F.col("row_id") + _max_row_id(archive) + 1)
            )
        if (
            stations_table.read_or_empty(TABLE_SCHEMAS["stations"])
            .where(station_filter)
            .isEmpty()
        ):
            stations_table.append(
                first_row_per_key(records, ["station_id"], F.desc("row_id")).select(
                    *TABLE_SCHEMAS["stations"].names
                )
            )
    return stations_table.read_or_empty(TABLE_SCHEMAS["stations"]).where(station_filter)


def load_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write the daily records of valid API responses to ``days``, and the invalid responses to ``problems``."""
    spark = responses.sparkSession
    days_table, _ = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output_dir}/days").replace(
            api_json.parse_daily_responses(responses)
        ),
        lambda: StoredTable(spark, f"{output_dir}/problems").replace(
            api_json.unusable_responses(responses)
        ),
    )
    return days_table.read()


def read_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed daily CSV files into records with a common typed schema."""
    return csv_files.parse_landed_files(
        read_table_or_empty(spark, data_dir, "csv_drops"), "days"
    )


def read_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed hourly CSV files into records with a common typed schema."""
    return csv_files.parse_landed_files(
        read_table_or_empty(spark, data_dir, "csv_drops"), "hours"
    )


def fetch_append_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load, appending landed CSV files to new versions of the daily and hourly archives."""
    return append_all_drops(spark, data_dir, new_work_dir(spark, "archives"))


def ingest_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the provider's JSON responses into a table of typed daily records."""
    return load_responses(
        read_table(spark, data_dir, "api_responses"), new_work_dir(spark, "responses")
    )


def api_response_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API calls that yielded no daily records and need a retry, each with its failure reason."""
    return api_json.unusable_responses(read_table(spark, data_dir, "api_responses"))
