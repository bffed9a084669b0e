"""Helpers for building small tables and comparing results."""

import itertools
import math
import os
from collections.abc import Iterable
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from isopleth.schema import TABLE_SCHEMAS
from isopleth.session import build_session

FIRST_DAY = date(2024, 1, 1)


def start_test_session(checkpoint_dir: Path) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    # Allow one retry per task to mimic cluster behaviour.
    spark = build_session("local[*,2]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_test_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build the named input table. By default, IDs are sequential from 1, station_id is 1 and other columns are null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    rows_with_defaults = [
        {"station_id": 1, schema.names[0]: row_id} | row
        for row_id, row in zip(itertools.count(1), rows)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in collect_rows(df, *order_by)]


def to_indexed_pandas(df: DataFrame, *index_columns: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(index_columns), verify_integrity=True)
        .sort_index()
    )


def is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and is_close(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(is_close, left, right))
    return left == right


def _to_sorted_rows(arrow_table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in arrow_table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return arrow_table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point error."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _to_sorted_rows(actual.toArrow())
    expected_rows = _to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
