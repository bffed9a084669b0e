"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def make_struct(**fields: object) -> Column:
    """Build a struct from named fields, each a column or a literal."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    literal_map = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.try_element_at(literal_map, as_column(key))
