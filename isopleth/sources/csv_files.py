"""Read CSV files whose headers, column names and timestamp formats vary from file to file.

Spark's CSV source assumes one header for all files, so landed files are parsed with column expressions instead:
each file's header is resolved to field positions once, and those positions are used to parse every line.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from isopleth.functions.parsing import (
    csv_fields,
    parse_number,
    parse_time,
    trim_whitespace,
    unquote_csv_field,
)
from isopleth.schema import (
    DAILY_SCHEMA,
    HOURLY_SCHEMA,
    INGEST_COLUMN_ALIASES,
    LEGACY_COLUMN_ALIASES,
    TABLE_SCHEMAS,
    resolve_column_aliases,
)
from isopleth.sources import files
from isopleth.sources.frames import create_empty_df

SCHEMA_BY_GRAIN = {"days": DAILY_SCHEMA, "hours": HOURLY_SCHEMA}
LINE_KEY = ["drop_id", "line_no", "station_id"]

_PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: F.when(text != "", text),
    "double": parse_number,
    "timestamp_ntz": parse_time,
    "date": lambda text: parse_time(text).cast("date"),
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as the given type. Empty or malformed values become null."""
    parser = _PARSERS.get(data_type.simpleString())
    return parser(text) if parser else text.try_cast(data_type)


def deduplicate_files(files_df: DataFrame, grain: str) -> DataFrame:
    """Filter landed files to one grain and drop duplicate deliveries. Also supports streaming DataFrames."""
    return files_df.where(F.col("grain") == grain).dropDuplicates(["drop_id"])


def parse_header(content: Column | str) -> Column:
    """Extract a file's column names, trimmed, lowercased and with any byte order mark removed."""
    header = F.regexp_extract(content, r"\A\x{FEFF}?([^\n]*)", 1)
    return F.transform(
        csv_fields(header),
        lambda name: F.lower(trim_whitespace(unquote_csv_field(trim_whitespace(name)))),
    )


def get_accepted_headers(schema: StructType) -> list[str]:
    """Return all header names that map to a column of ``schema``, including legacy aliases."""
    return [
        name
        for column in schema.names
        for name in (column, *LEGACY_COLUMN_ALIASES.get(column, ()))
    ]


def _header_positions(
    columns: Sequence[str], aliases: Mapping[str, Sequence[str]]
) -> Column:
    """Return each column's zero-based index in ``header``, matching its current name first and then its aliases."""
    candidate_names = F.array(
        *[F.lit([name, *aliases.get(name, ())]) for name in columns]
    )

    def find_position(names: Column) -> Column:
        preferred_name = F.get(F.array_intersect(names, "header"), 0)
        return F.array_position("header", preferred_name).cast("int") - 1

    return F.transform(candidate_names, find_position)


def _group_columns_by_type(schema: StructType) -> dict[str, list[str]]:
    columns_by_type: dict[str, list[str]] = {}
    for field in schema:
        columns_by_type.setdefault(field.dataType.simpleString(), []).append(field.name)
    return columns_by_type


def split_lines(
    files_df: DataFrame,
    schema: StructType,
    aliases: Mapping[str, Sequence[str]] = LEGACY_COLUMN_ALIASES,
) -> DataFrame:
    """Explode files into one row per non-empty ``line`` after the header, numbered from 1, with its ``fields``.

    A line with more fields than its header can't be mapped to columns and is flagged ``is_rejected``.
    """
    positions = {
        f"{dtype}_positions": _header_positions(names, aliases)
        for dtype, names in _group_columns_by_type(schema).items()
    }
    lines = F.array_remove(
        F.split(F.regexp_replace("content", r"\A[^\n]*", ""), r"\r?\n"), ""
    )
    entries = F.transform(
        lines,
        lambda line: F.struct(line.alias("line"), csv_fields(line).alias("fields")),
    )
    return (
        files_df.withColumn("header", parse_header("content"))
        .withColumns(positions)
        .select("*", F.posexplode(entries).alias("index", "entry"))
        .selectExpr(
            "* EXCEPT (content, index, entry)", "index + 1 AS line_no", "entry.*"
        )
        .withColumn("is_rejected", F.size("fields") > F.size("header"))
    )


def parse_records(
    lines_df: DataFrame, schema: StructType, *extra_columns: str
) -> DataFrame:
    """Parse non-rejected lines into the types of ``schema``. Missing fields and malformed values become null."""
    columns_by_type = _group_columns_by_type(schema)

    def extract_fields(dtype: str) -> Column:
        return F.transform(
            f"{dtype}_positions",
            lambda position: unquote_csv_field(F.get("fields", position)),
        )

    value_exprs = {
        name: f"{dtype}_values[{i}]"
        for dtype, names in columns_by_type.items()
        for i, name in enumerate(names)
    }
    return (
        lines_df.where("NOT is_rejected")
        .withColumns(
            {
                f"{dtype}_values": F.transform(extract_fields(dtype), _PARSERS[dtype])
                for dtype in columns_by_type
            }
        )
        .selectExpr(
            *LINE_KEY,
            *[f"{value_exprs[name]} AS {name}" for name in schema.names],
            *extra_columns,
        )
    )


def parse_landed_files(files_df: DataFrame, grain: str) -> DataFrame:
    """Parse all landed files of one grain ('days' or 'hours'). Malformed values and lines never fail the read."""
    schema = SCHEMA_BY_GRAIN[grain]
    return parse_records(
        split_lines(deduplicate_files(files_df, grain), schema), schema
    )


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``folder``/grain=<grain>/station_id=<id>, one row per file, in the csv_drops schema."""
    if not files.exists(spark, folder):
        return create_empty_df(spark, TABLE_SCHEMAS["csv_drops"])
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv").select(
        F.xxhash64(
            "grain", F.col("station_id").cast("long"), "_metadata.file_name"
        ).alias("drop_id"),
        F.col("station_id").cast("long"),
        "grain",
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.col("value").alias("content"),
    )


def read_station_archive(
    spark: SparkSession, path: str, schema: StructType, station_id: int = 1
) -> DataFrame:
    """Read one station's archive from a CSV file of any size, using the same value parsers as for landed files.

    A missing file yields no rows. ``row_id`` increases in file order, so a later line supersedes an earlier one.
    """
    if not files.exists(spark, path):
        return create_empty_df(spark, schema).selectExpr(
            "0L AS row_id", "0L AS station_id", "*"
        )
    raw_df = spark.read.csv(path, header=True, escape='"')
    raw_df = resolve_column_aliases(
        raw_df.toDF(*[name.strip().lower() for name in raw_df.columns]),
        INGEST_COLUMN_ALIASES,
    )

    def get_column_or_null(name: str) -> Column:
        return F.col(name) if name in raw_df.columns else F.lit(None).cast("string")

    return raw_df.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.lit(station_id).cast("long").alias("station_id"),
        *[
            parse_as(get_column_or_null(field.name), field.dataType).alias(field.name)
            for field in schema
        ],
    )
