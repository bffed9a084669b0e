"""DataFrame helpers for adding columns to tables with arbitrary schemas and skewed join keys."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64
ROWS_PER_SALT = 512
MAX_SALTS = 16_384
# Only the most frequent keys are salted. Any other key accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 16_384


def temp_column_name() -> str:
    """Return a random name for a temporary column, to avoid collisions with existing columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def document_key() -> Column:
    """Return a composite key of id and text hash that distinguishes documents even if ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting columns of the same name."""
    temp_col = temp_column_name()
    with_struct = rows.withColumn(temp_col, struct_col)
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table is small enough to broadcast. This scans the table, so it should be cheap to read."""
    overhead_bytes = table.count() * _ROW_OVERHEAD_BYTES
    if overhead_bytes > MAX_BROADCAST_BYTES:
        return False
    data_bytes = (
        table.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    )
    return overhead_bytes + data_bytes <= MAX_BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    spread_by: Column | None = None,
    try_broadcast: bool = False,
) -> DataFrame:
    """Left join ``rows`` to ``lookup``, matching the ``key`` expression against the lookup's ``key`` column.

    With ``spread_by``, hot keys are salted by a hash of that value, and their lookup rows are replicated once per
    salt. With ``try_broadcast``, the lookup is broadcast if its measured size is small enough, avoiding a shuffle.
    """
    key_col, values_col, salt_col, n_salts_col, hot_key_col = (
        temp_column_name() for _ in range(5)
    )
    left, join_keys = rows.withColumn(key_col, key), [key_col]
    right = lookup.select(
        F.col("key").alias(key_col),
        F.struct(*lookup.drop("key").columns).alias(values_col),
    )
    if try_broadcast and fits_broadcast(lookup):
        right = F.broadcast(right)
    elif spread_by is not None:
        hot_keys = F.broadcast(_find_hot_keys(rows, key).toDF(hot_key_col, n_salts_col))
        left, right = (
            side.join(hot_keys, F.xxhash64(key_col) == F.col(hot_key_col), "left")
            for side in (left, right)
        )
        n_salts = F.coalesce(n_salts_col, F.lit(1))
        left = left.withColumn(salt_col, F.pmod(F.hash(spread_by), n_salts)).drop(
            hot_key_col, n_salts_col
        )
        right = right.select(
            key_col,
            values_col,
            F.explode(F.sequence(F.lit(0), n_salts - 1)).alias(salt_col),
        )
        join_keys.append(salt_col)
    return expand_struct(
        left.join(right, join_keys, "left").drop(*join_keys), F.col(values_col)
    ).drop(values_col)


def _find_hot_keys(rows: DataFrame, key: Column) -> DataFrame:
    key_counts = (
        rows.groupBy(F.xxhash64(key).alias("hash"))
        .count()
        .where(F.col("count") > ROWS_PER_SALT)
    )
    n_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS)).cast(
        "int"
    )
    return (
        key_counts.orderBy(F.desc("count"), "hash")
        .limit(MAX_HOT_KEYS)
        .select("hash", n_salts)
    )
