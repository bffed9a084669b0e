"""Table schemas for a station network, and helpers for conforming input columns to them."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Cutoff date of the dataset. Jobs take it as a parameter and never read the system clock.
AS_OF_DATE = date(2025, 6, 30)

HORIZONS = (1, 2, 3, 4, 5)
OBSERVATION_KEY = ["station_id", "datetime"]


def _fields(data_type: DataType, names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


def _build_schema(*field_groups: list[StructField]) -> StructType:
    return StructType([field for group in field_groups for field in group])


_ID = LongType()
_INT = IntegerType()
_NUMBER = DoubleType()
_TEXT = StringType()
_DATE, _TIME = DateType(), TimestampNTZType()

_LOCATION_FIELDS = _fields(_TEXT, "name address resolvedaddress") + _fields(
    _NUMBER, "latitude longitude"
)
_DAILY_AIR_FIELDS = _fields(
    _NUMBER,
    "tempmax tempmin temp feelslikemax feelslikemin feelslike dew humidity precip precipprob precipcover",
)
_SKY_FIELDS = _fields(
    _NUMBER, "cloudcover visibility solarradiation solarenergy uvindex"
)

# Schemas of the provider's raw observations, before row_id and station_id are added.
HOURLY_SCHEMA = _build_schema(
    _LOCATION_FIELDS,
    _fields(_TIME, "datetime"),
    _fields(_NUMBER, "temp feelslike dew humidity precip precipprob"),
    _fields(_TEXT, "preciptype"),
    _fields(_NUMBER, "windgust windspeed winddir pressure"),
    _SKY_FIELDS,
    _fields(_NUMBER, "severerisk"),
    _fields(_TEXT, "conditions icon source"),
)
DAILY_SCHEMA = _build_schema(
    _LOCATION_FIELDS,
    _fields(_DATE, "datetime"),
    _DAILY_AIR_FIELDS,
    _fields(_TEXT, "preciptype"),
    _fields(
        _NUMBER,
        "windgust windspeed windspeedmax windspeedmean windspeedmin winddir sealevelpressure",
    ),
    _SKY_FIELDS,
    _fields(_NUMBER, "severerisk"),
    _fields(_TIME, "sunrise sunset"),
    _fields(_NUMBER, "moonphase"),
    _fields(_TEXT, "conditions description icon source"),
)
API_DAY_SCHEMA = _build_schema(
    _fields(_DATE, "datetime"),
    _DAILY_AIR_FIELDS,
    _fields(_NUMBER, "snow snowdepth windgust windspeed winddir sealevelpressure"),
    _SKY_FIELDS,
    _fields(_TEXT, "conditions description icon"),
    _fields(_TIME, "sunrise sunset"),
    _fields(_NUMBER, "moonphase"),
)

TABLE_SCHEMAS = {
    "stations": _build_schema(_fields(_ID, "station_id"), _LOCATION_FIELDS),
    "obs_hourly": _build_schema(
        _fields(_ID, "row_id station_id"), HOURLY_SCHEMA.fields
    ),
    "obs_daily": _build_schema(_fields(_ID, "row_id station_id"), DAILY_SCHEMA.fields),
    "daily_updates": _build_schema(
        _fields(_ID, "row_id station_id"), _LOCATION_FIELDS, API_DAY_SCHEMA.fields
    ),
    "csv_drops": _build_schema(
        _fields(_ID, "drop_id station_id"),
        _fields(_TEXT, "grain"),
        _fields(_TIME, "fetched_at"),
        _fields(_TEXT, "content"),
    ),
    "api_responses": _build_schema(
        _fields(_ID, "response_id station_id"),
        _fields(_TIME, "fetched_at"),
        _fields(_INT, "http_status"),
        _fields(_TEXT, "body"),
    ),
    "issued_forecasts": _build_schema(
        _fields(_ID, "forecast_id station_id"),
        _fields(_TEXT, "model"),
        _fields(_DATE, "issued_on target_date"),
        _fields(_TEXT, "day_label"),
        _fields(_NUMBER, "temp_avg temp_min temp_max"),
        _fields(_TEXT, "outlook"),
        _fields(_INT, "precip_chance"),
    ),
    "history_requests": _build_schema(
        _fields(_ID, "request_id station_id"),
        _fields(_TIME, "requested_at"),
        _fields(_TEXT, "endpoint"),
        _fields(_DATE, "start_date end_date"),
        _fields(_TEXT, "group_by"),
        _fields(_DATE, "on_date"),
    ),
    "bulletins": _build_schema(
        _fields(_ID, "bulletin_id station_id"),
        _fields(_TIME, "received_at updated_at"),
        _fields(_TEXT, "place"),
        _fields(_NUMBER, "temperature feels_like humidity uvindex"),
        _fields(_TEXT, "conditions wind"),
    ),
    "retrain_log": _build_schema(
        _fields(_ID, "run_id station_id"),
        _fields(_TIME, "finished_at"),
        _fields(_TEXT, "status metrics_json"),
    ),
}

DESCRIPTIVE_COLUMNS = (
    "name",
    "address",
    "resolvedaddress",
    "latitude",
    "longitude",
    "description",
    "source",
)

# Legacy names for each column, in order of preference.
LEGACY_COLUMN_ALIASES = {
    "tempmin": ("temp_min",),
    "tempmax": ("temp_max",),
    "windspeed": ("wind_speed", "wind"),
    "solarradiation": ("solar_radiation",),
    "cloudcover": ("cloud",),
}
# Imports and daily ingestion also accept the hourly column name "pressure" in daily files.
INGEST_COLUMN_ALIASES = LEGACY_COLUMN_ALIASES | {"sealevelpressure": ("pressure",)}


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")


def get_measure_columns(schema: StructType) -> list[str]:
    """Return the names of the numeric weather measure columns, in schema order."""
    return [
        field.name
        for field in schema
        if field.dataType == _NUMBER and field.name not in DESCRIPTIVE_COLUMNS
    ]


def get_category_columns(schema: StructType) -> list[str]:
    """Return the names of the categorical weather columns in schema order, excluding descriptive metadata."""
    return [
        field.name
        for field in schema
        if field.dataType == _TEXT and field.name not in DESCRIPTIVE_COLUMNS
    ]


def resolve_column_aliases(
    df: DataFrame, aliases: dict[str, tuple[str, ...]] = LEGACY_COLUMN_ALIASES
) -> DataFrame:
    """Add each missing column by copying the first of its aliases present in ``df``, if any."""
    source_columns = {
        name: next((alias for alias in candidates if alias in df.columns), None)
        for name, candidates in aliases.items()
        if name not in df.columns
    }
    return df.withColumns(
        {name: F.col(alias) for name, alias in source_columns.items() if alias}
    )
