"""Tests that streams converge to the batch result regardless of arrival order, micro-batch boundaries and restarts."""

import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from isopleth.sources.tables import open_writable_table, read_table, stream_table
from isopleth.streaming import intake, summaries
from tests.awkward import make_seasonal_days
from tests.support import make_arrow_table, write_tables


class FileStreamFeeder:
    """Copy a data directory and feed one of its tables one file at a time to simulate a streaming source."""

    def __init__(self, data_dir: str, table: str, folder: Path):
        self.data_dir = str(
            shutil.copytree(
                data_dir, folder, ignore=shutil.ignore_patterns(f"{table}.parquet")
            )
        )
        self.landing = folder / f"{table}.parquet"
        self.landing.mkdir()

    def land(self, arrow_table) -> None:
        file_name = f"part-{len(list(self.landing.iterdir()))}.parquet"
        staging_path = self.landing / "_draft"
        pq.write_table(arrow_table, staging_path)
        staging_path.rename(self.landing / file_name)


def test_current_conditions_ignore_late_readings_and_apply_corrections(
    spark, empty_dir, tmp_path
):
    feeder = FileStreamFeeder(empty_dir, "obs_hourly", tmp_path / "data")

    def ingest_and_get_conditions(row_id, hour, temp):
        feeder.land(
            make_arrow_table(
                "obs_hourly",
                [
                    {
                        "row_id": row_id,
                        "datetime": datetime(2024, 1, 1, hour),
                        "temp": temp,
                    }
                ],
            )
        )
        job = summaries.track_conditions(
            stream_table(spark, feeder.data_dir, "obs_hourly"), str(tmp_path)
        )
        return [(row.row_id, row.temperature) for row in job.catch_up().collect()]

    assert ingest_and_get_conditions(1, 12, 20.0) == [(1, 20.0)]
    assert ingest_and_get_conditions(2, 11, 18.0) == [(1, 20.0)]
    assert ingest_and_get_conditions(3, 12, None) == [(3, None)]


def test_large_micro_batch_uses_more_partitions(
    spark, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(intake, "READINGS_PER_TASK", 30)
    session = spark.newSession()
    feeder = FileStreamFeeder(empty_dir, "obs_hourly", tmp_path / "data")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    feeder.land(
        make_arrow_table(
            "obs_hourly",
            2
            * [{"datetime": datetime(2024, 1, 1), "temp": n / 10} for n in range(300)],
        )
    )
    deduplicated_df = intake.pass_on_once(
        stream_table(session, feeder.data_dir, "obs_hourly"), str(tmp_path)
    ).catch_up()
    assert (deduplicated_df.count(), len(deduplicated_df.inputFiles())) == (300, 20)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"


def test_running_stream_processes_new_files(spark, empty_dir, tmp_path):
    feeder = FileStreamFeeder(empty_dir, "obs_daily", tmp_path / "data")
    job = summaries.track_quality(
        stream_table(spark, feeder.data_dir, "obs_daily"), str(tmp_path)
    )
    query = job.start(every="100 milliseconds")
    reasons = []
    try:
        for offset in (0, 365, 0):
            feeder.land(
                make_arrow_table(
                    "obs_daily", make_seasonal_days(1, 1, 25, start=offset)
                )
            )
            query.processAllAvailable()
            reasons.append(job.read().first().reason)
    finally:
        query.stop()
    assert reasons == ["short_range", "ok", "duplicate_dates"]


def test_stream_reads_appends_and_raises_after_replace(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", obs_daily=make_seasonal_days(1, 3, 25))
    archive = open_writable_table(spark, data_dir, "obs_daily", data_dir)

    def run_quality_stream():
        return (
            summaries.track_quality(
                stream_table(spark, data_dir, "obs_daily"), str(tmp_path)
            )
            .catch_up()
            .first()
        )

    assert run_quality_stream().n_rows == 3
    archive.append(archive.read().limit(2))
    assert (
        run_quality_stream().n_rows
        == read_table(spark, data_dir, "obs_daily").count()
        == 5
    )
    archive.replace(archive.read())
    with pytest.raises(ValueError, match="replaced"):
        run_quality_stream()
