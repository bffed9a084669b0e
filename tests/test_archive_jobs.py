"""Test that the archive write jobs can be safely rerun after an interruption."""

from datetime import datetime

import pytest

from isopleth.plans.archive import loading
from isopleth.schema import TABLE_SCHEMAS
from isopleth.sources.store import StoredTable
from isopleth.sources.tables import read_table
from tests.support import day, collect_rows, table, collect_column, write_tables

# Synthetic files. The one with the higher id was fetched first, and the other has a line with too many fields.
LANDED_FILES = [
    {
        "grain": "days",
        "fetched_at": datetime(2024, 2, 2),
        "content": "temp,datetime,Probe,a b\n2,2024-01-09,p,q\n,,,,",
    },
    {
        "grain": "days",
        "fetched_at": datetime(2024, 2, 1),
        "content": "datetime,temp\n2024-01-09,1\n2024-01-10,1.5",
    },
]


@pytest.fixture
def archive(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "archive"))


@pytest.fixture
def rejects(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "rejects"))


def test_append_creates_archive_in_fetch_order_with_extra_columns_last(
    spark, archive, rejects
):
    loading.append_drops(
        table(spark, "csv_drops", LANDED_FILES), "days", archive, rejects
    )
    archive_df = archive.read()
    assert archive_df.columns == [
        *TABLE_SCHEMAS["obs_daily"].names,
        "drop_id",
        "line_no",
        "a b",
        "probe",
    ]
    assert [
        (row["temp"], row["probe"], row["a b"])
        for row in collect_rows(archive_df, "row_id")
    ] == [
        (1.0, None, None),
        (1.5, None, None),
        (2.0, "p", "q"),
    ]
    assert collect_rows(rejects.read()) == [
        {"drop_id": 1, "line_no": 2, "station_id": 1, "line": ",,,,"}
    ]


def test_append_preserves_each_extra_column_separately(spark, archive, rejects):
    archive.replace(table(spark, "obs_daily", [{}]).selectExpr("*", "1D AS snow"))
    fields = {f"extra{i}": str(i) for i in range(40)} | {
        "wind chill": "a",
        "p.m`2": "b",
    }
    content = f"snow,row_id,{','.join(fields)}\n8,c,{','.join(fields.values())}"
    loading.append_drops(
        table(spark, "csv_drops", [{"grain": "days", "content": content}]),
        "days",
        archive,
        rejects,
    )
    assert (
        collect_rows(archive.read(), "row_id")[1].items()
        >= (fields | {"snow": 8.0, "row_id (file)": "c"}).items()
    )


def test_append_is_idempotent_after_interruption(spark, archive, rejects, monkeypatch):
    def raise_interrupt(df):
        raise KeyboardInterrupt

    landed_df = table(spark, "csv_drops", LANDED_FILES)
    loading.append_drops(landed_df.where("drop_id = 2"), "days", archive, rejects)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(archive, "append", raise_interrupt)
        loading.append_drops(landed_df, "days", archive, rejects)
    reports = [
        loading.append_drops(landed_df, "days", archive, rejects).first()
        for _ in range(2)
    ]
    counts = [
        (report.rows_before, report.rows_appended, report.rows_after)
        for report in reports
    ]
    assert counts == [(2, 1, 3), (3, 0, 3)]
    assert rejects.read().count() == 1


def test_read_table_prefers_stored_archive_over_source_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, obs_daily=[{"datetime": day(0), "temp": 9.0}], csv_drops=LANDED_FILES
    )
    loading.append_all_drops(spark, data_dir, data_dir)
    daily_df = read_table(spark, data_dir, "obs_daily")
    assert daily_df.columns == TABLE_SCHEMAS["obs_daily"].names
    assert collect_column(daily_df, "temp", "row_id") == [9.0, 1.0, 1.5, 2.0]
