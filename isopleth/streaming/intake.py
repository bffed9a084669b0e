"""Exactly-once streaming ingestion of landed files and readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.operators.dedup import drop_undated
from isopleth.schema import OBSERVATION_KEY
from isopleth.session import new_work_dir
from isopleth.sources import files
from isopleth.sources.csv_files import LINE_KEY, parse_landed_files
from isopleth.sources.frames import create_empty_df
from isopleth.sources.store import MONTH_PARTITION_EXPR, StoredTable
from isopleth.sources.tables import stream_table
from isopleth.streaming.days import on_dates_of
from isopleth.streaming.job import StreamJob, with_cached_batch

# A micro-batch can be as large as the whole archive, so the shuffle partition count scales with its row count.
READINGS_PER_TASK = 250_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def ingest_drops(drops: DataFrame, folder: str, grain: str = "hours") -> StreamJob:
    """Append the records of landed CSV files to ``folder``/records. Processed files are tracked in the stream state."""
    spark = drops.sparkSession
    records_df = parse_landed_files(drops, grain)
    path = f"{folder}/records"

    def read_output() -> DataFrame:
        output_exists = files.exists(spark, path)
        return (
            spark.read.schema(records_df.schema).parquet(path)
            if output_exists
            else create_empty_df(spark, records_df.schema)
        )

    writer = records_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/checkpoint"
    )
    return StreamJob(writer, read_output)


def pass_on_once(readings: DataFrame, folder: str) -> StreamJob:
    """Append timestamped readings, skipping exact duplicates. Corrections differ in some column, so they are kept.

    Deduplicates with an anti-join against the stored table. ``dropDuplicates`` would keep a second copy of every
    reading in the state store, and would shuffle all duplicates of a reading to one task before dropping any.
    """
    table = StoredTable(
        readings.sparkSession, f"{folder}/readings", MONTH_PARTITION_EXPR
    )
    dated_df = drop_undated(readings).drop("row_id")
    min_partitions = int(readings.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))

    @with_cached_batch
    def append_new_readings(batch_df: DataFrame) -> None:
        new_df = batch_df.distinct()
        n_rows = batch_df.count()
        if table.exists():
            stored_df = on_dates_of(batch_df, table.read(near=batch_df)).alias("stored")
            join_conditions = [
                F.expr(f"new.{c} {'=' if c in OBSERVATION_KEY else '<=>'} stored.{c}")
                for c in batch_df.columns
            ]
            new_df = new_df.alias("new").join(stored_df, join_conditions, "left_anti")
            n_rows = n_rows + stored_df.count()
        # Each streaming query runs in its own session, so this setting doesn't affect other jobs.
        batch_df.sparkSession.conf.set(
            _SHUFFLE_PARTITIONS_KEY, max(min_partitions, n_rows // READINGS_PER_TASK)
        )
        StoredTable(batch_df.sparkSession, table.path, MONTH_PARTITION_EXPR).append(
            new_df
        ).compact()

    return StreamJob.per_batch(
        dated_df, folder, append_new_readings, table, dated_df.schema
    )


def stream_ingest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed hourly CSV files into a table and return the main measures of the stored rows."""
    stored_df = ingest_drops(
        stream_table(spark, data_dir, "csv_drops"), new_work_dir(spark, "ingest")
    ).catch_up()
    return stored_df.select(
        *LINE_KEY, "datetime", "temp", "humidity", "precip", "windspeed", "pressure"
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the hourly stream, emitting each reading once even if the feed redelivers it."""
    return pass_on_once(
        stream_table(spark, data_dir, "obs_hourly"),
        new_work_dir(spark, "first-readings"),
    ).catch_up()
