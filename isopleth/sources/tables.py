"""Batch and streaming access to the tables in a data directory.

A table's source data is a Parquet file or directory named ``<table>.parquet``. Once a job has written a newer version
to the sibling directory ``<table>``, batch jobs read that instead, and streams pick up the rows appended to it.
"""

from pyspark.sql import DataFrame, SparkSession

from isopleth.operators.dedup import deduplicate_days_by_station
from isopleth.schema import TABLE_SCHEMAS, resolve_column_aliases
from isopleth.sources import files
from isopleth.sources.frames import create_empty_df
from isopleth.sources.store import APPEND_DIR, MONTH_PARTITION_EXPR, StoredTable


def _source_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def _open_stored_table(
    spark: SparkSession, folder: str, table_name: str
) -> StoredTable:
    return StoredTable(
        spark,
        f"{folder}/{table_name}",
        MONTH_PARTITION_EXPR if "datetime" in TABLE_SCHEMAS[table_name].names else None,
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    schema = TABLE_SCHEMAS[table_name]
    stored_table = _open_stored_table(spark, data_dir, table_name)
    if stored_table.exists():
        return (
            create_empty_df(spark, schema)
            .unionByName(stored_table.read(), allowMissingColumns=True)
            .select(*schema.names)
        )
    return spark.read.schema(schema).parquet(_source_path(data_dir, table_name))


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_current_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily archive, deduplicated to the latest row per station and date and partitioned by station."""
    return deduplicate_days_by_station(read_table(spark, data_dir, "obs_daily"))


def read_table_or_empty(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table doesn't exist yet."""
    if (
        files.exists(spark, _source_path(data_dir, table_name))
        or _open_stored_table(spark, data_dir, table_name).exists()
    ):
        return read_table(spark, data_dir, table_name)
    return create_empty_df(spark, TABLE_SCHEMAS[table_name])


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table without enforcing its declared schema, so that validation can detect missing columns."""
    stored_table = _open_stored_table(spark, data_dir, table_name)
    return resolve_column_aliases(
        stored_table.read()
        if stored_table.exists()
        else spark.read.parquet(_source_path(data_dir, table_name))
    )


def open_writable_table(
    spark: SparkSession, data_dir: str, table_name: str, folder: str
) -> StoredTable:
    """Open the writable version of a table in ``folder``, initialised from the source data, which is never modified."""
    return _open_stored_table(spark, folder, table_name).start_from(
        _source_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream covering existing files, newly landed files and files appended by jobs."""
    if _open_stored_table(spark, data_dir, table_name).was_rewritten():
        raise ValueError(
            f"Rows of {table_name} in {data_dir} have been replaced, which a stream can't follow"
        )
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(
        f"{data_dir}/{{{table_name}.parquet,{table_name}/{APPEND_DIR}/*}}"
    )
