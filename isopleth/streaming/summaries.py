"""Summary tables maintained by streaming aggregations. Each micro-batch upserts only the groups it changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isopleth.operators.dedup import drop_undated
from isopleth.plans.conditions.current import DISPLAY_COLUMN_NAMES
from isopleth.plans.history.rollups import compute_daily_statistics
from isopleth.plans.monitoring.drift import baselines, drift_report, fetched_means
from isopleth.plans.monitoring.gates import archive_health, judge_health
from isopleth.session import new_work_dir
from isopleth.sources.store import StoredTable
from isopleth.sources.tables import read_table, stream_table
from isopleth.streaming.job import StreamJob


def _build_upsert_job(
    summary_df: DataFrame, keys: Sequence[str], folder: str, table_name: str
) -> StreamJob:
    table = StoredTable(summary_df.sparkSession, f"{folder}/{table_name}")
    return StreamJob.per_batch(
        summary_df,
        folder,
        lambda batch_df: table.upsert(batch_df, keys),
        table,
        summary_df.schema,
    )


def track_daily_statistics(readings: DataFrame, folder: str) -> StreamJob:
    """Maintain statistics per station and day. A late reading updates the statistics for its day."""
    return _build_upsert_job(
        compute_daily_statistics(readings),
        ["station_id", "obs_date"],
        folder,
        "daily_statistics",
    )


def track_conditions(readings: DataFrame, folder: str) -> StreamJob:
    """Maintain each station's latest reading by event time. A late, older reading never overwrites it."""
    display_struct = F.struct(
        "row_id",
        *[F.col(source).alias(name) for source, name in DISPLAY_COLUMN_NAMES.items()],
    )
    latest_df = (
        drop_undated(readings)
        .groupBy("station_id")
        .agg(F.max_by(display_struct, F.struct("datetime", "row_id")).alias("latest"))
    )
    return _build_upsert_job(
        latest_df.select("station_id", "latest.*"), ["station_id"], folder, "conditions"
    )


def track_quality(daily: DataFrame, folder: str) -> StreamJob:
    """Maintain each station's training data quality gate result, computed over all data received."""
    return _build_upsert_job(
        judge_health(archive_health(daily)), ["station_id"], folder, "verdicts"
    )


def track_drift(archive: DataFrame, updates: DataFrame, folder: str) -> StreamJob:
    """Maintain a drift report of all updates received, against archive baselines computed on the job's first run."""
    baseline_table = StoredTable(archive.sparkSession, f"{folder}/baselines")
    if not baseline_table.exists():
        baseline_table.replace(baselines(archive))
    return _build_upsert_job(
        drift_report(baseline_table.read(), fetched_means(updates)),
        ["station_id"],
        folder,
        "drift",
    )


def stream_hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly readings into daily statistics per station."""
    return track_daily_statistics(
        stream_table(spark, data_dir, "obs_hourly"), new_work_dir(spark, "rollup")
    ).catch_up()


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest reading from a stream of out-of-order readings."""
    return track_conditions(
        stream_table(spark, data_dir, "obs_hourly"), new_work_dir(spark, "conditions")
    ).catch_up()


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally evaluate each station's training data quality gate as its daily archive arrives."""
    return track_quality(
        stream_table(spark, data_dir, "obs_daily"), new_work_dir(spark, "quality")
    ).catch_up()


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor incoming daily updates for drift against each station's archive."""
    archive = read_table(spark, data_dir, "obs_daily")
    updates = stream_table(spark, data_dir, "daily_updates")
    return track_drift(archive, updates, new_work_dir(spark, "drift")).catch_up()
