"""Helpers for creating in-memory DataFrames."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    columns = [f"CAST(NULL AS {field.dataType.simpleString()})" for field in schema]
    return spark.range(1).selectExpr(*columns).toDF(*schema.names).where("false")


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a DDL schema and a few driver-side records, such as a job's trials."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)
