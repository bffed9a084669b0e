"""Test ingestion of landed files and API responses. All inputs are synthetic, and some are deliberately malformed."""

import json
from datetime import date, datetime

from isopleth.plans.archive.loading import load_responses, read_daily_csv
from isopleth.schema import DAILY_SCHEMA, TABLE_SCHEMAS, resolve_column_aliases
from isopleth.sources.csv_files import (
    LINE_KEY,
    parse_landed_files,
    read_landed_files,
    read_station_archive,
)
from isopleth.sources.store import StoredTable
from tests.support import collect_rows, table, collect_column

SCHEMA_DRIFT_CSV = (
    "\N{BYTE ORDER MARK} Temp ,wind,datetime,name,wind_speed,mystery\r\n"
    '21.5,1,5/7/2025 9:05,"Pier ""7"", east",2,x\r\n'
    "\r\n"
    "1,2,3,4,5,6,one too many\r\n"
    "N/A,1,2025-02-30\r\n"
)


def test_file_is_parsed_using_its_own_header(spark):
    landed_file = {"drop_id": 1, "grain": "hours", "content": SCHEMA_DRIFT_CSV}
    records_df = parse_landed_files(
        table(spark, "csv_drops", [landed_file, landed_file]), "hours"
    )
    assert [
        tuple(row)
        for row in records_df.select(
            "line_no", "temp", "windspeed", "datetime", "name"
        ).collect()
    ] == [
        (1, 21.5, 2.0, datetime(2025, 5, 7, 9, 5), 'Pier "7", east'),
        (3, None, None, None, None),
    ]


def test_canonical_column_takes_precedence_over_legacy_alias_even_when_null(spark):
    landed_df = table(
        spark,
        "csv_drops",
        [{"grain": "days", "content": "cloud,cloudcover,temp_min\n50,,12"}],
    )
    assert tuple(
        parse_landed_files(landed_df, "days").select("cloudcover", "tempmin").first()
    ) == (None, 12.0)
    renamed_df = resolve_column_aliases(
        spark.createDataFrame([(1.0, 2.0, 3.0)], ["cloud", "cloudcover", "wind"])
    )
    assert tuple(renamed_df.select("cloudcover", "windspeed").first()) == (2.0, 3.0)


def test_missing_input_returns_empty_dataframe_with_full_schema(spark, tmp_path):
    for result_df, expected_columns in (
        (read_daily_csv(spark, str(tmp_path)), LINE_KEY + DAILY_SCHEMA.names),
        (
            read_landed_files(spark, str(tmp_path / "none")),
            TABLE_SCHEMAS["csv_drops"].names,
        ),
        (
            read_station_archive(spark, str(tmp_path / "none.csv"), DAILY_SCHEMA),
            TABLE_SCHEMAS["obs_daily"].names,
        ),
    ):
        assert (result_df.count(), result_df.columns) == (0, expected_columns)


def test_landing_directory_is_read_with_csv_drops_schema(spark, tmp_path):
    for station_id in (4, 5):
        partition_dir = tmp_path / "grain=hours" / f"station_id={station_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "monday.csv").write_bytes(SCHEMA_DRIFT_CSV.encode())
    landed_df = read_landed_files(spark, str(tmp_path))
    assert landed_df.schema.simpleString() == TABLE_SCHEMAS["csv_drops"].simpleString()
    assert collect_column(
        parse_landed_files(landed_df, "hours"), "temp", "station_id", "line_no"
    ) == [21.5, None, 21.5, None]


def test_csv_archive_preserves_line_order(spark, tmp_path):
    path = tmp_path / "station.csv"
    path.write_text('datetime, Temp_Max ,name\n2024-01-02,30,"a ""b"""\n1/2/2024,--,\n')
    archive_df = read_station_archive(spark, str(path), DAILY_SCHEMA).orderBy("row_id")
    assert [
        tuple(row) for row in archive_df.select("datetime", "tempmax", "name").collect()
    ] == [
        (date(2024, 1, 2), 30.0, 'a "b"'),
        (date(2024, 1, 2), None, None),
    ]


def test_load_responses_stores_valid_and_reports_invalid_responses(spark, tmp_path):
    valid_body = json.dumps(
        {
            "days": [
                {
                    "datetime": "2025-05-07",
                    "temp": 28,
                    "humidity": "70",
                    "sunrise": "05:31:00",
                },
                None,
            ]
        }
    )
    invalid_responses = [
        (200, valid_body[:-1]),
        (200, valid_body + " trailing"),
        (503, valid_body),
        (None, None),
        (200, '{"days":[]}'),
    ]
    responses = [(200, valid_body), *invalid_responses]
    responses_df = table(
        spark,
        "api_responses",
        [{"http_status": status, "body": body} for status, body in responses],
    )
    first, second = collect_rows(load_responses(responses_df, str(tmp_path)), "day_no")
    assert (first["temp"], first["humidity"], first["sunrise"]) == (
        28.0,
        None,
        datetime(2025, 5, 7, 5, 31),
    )
    assert (second["day_no"], second["datetime"]) == (2, None)
    problems = collect_column(
        StoredTable(spark, str(tmp_path / "problems")).read(), "problem", "response_id"
    )
    assert problems == [
        "unreadable_body",
        "unreadable_body",
        "failed_call",
        "no_answer",
        "no_days",
    ]
