"""Strict parsers for raw input text. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isopleth.functions.columns import as_column

_WHITE_SPACE = " \t\r\n\f\v"
_DECIMAL = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_ISO_DATE = r"\d{4}-\d\d-\d\d"
_MIXED_TIME = rf"\A(?:{_ISO_DATE}|\d\d?/\d\d?/\d{{4}})(?:[T ]\d\d?:\d\d(?::\d\d)?)?\z"
# Matches one field and its trailing comma. Possessive quantifiers prevent a stack overflow on long fields.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def trim_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def _finite_or_null(number: Column) -> Column:
    # Infinity times zero is NaN, so a single nanvl handles both infinity and NaN.
    return F.nanvl(number + number * 0.0, F.lit(None).cast("double"))


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal, ignoring surrounding whitespace. A plain cast would also accept NaN, Infinity and 12f."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL), _finite_or_null(text.try_cast("double")))


def parse_iso_date(text: Column | str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp_ntz from yyyy-MM-dd or M/d/yyyy, optionally followed by T or a space and H:mm or H:mm:ss."""
    text = as_column(text)
    year_first = F.regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    return F.when(text.rlike(_MIXED_TIME), year_first.try_cast("timestamp_ntz"))


def combine_date_and_time(day: Column | str, time_of_day: Column | str) -> Column:
    """Combine a date and an HH:mm:ss string into a timestamp_ntz."""
    time_of_day = as_column(time_of_day)
    timestamp = F.concat(
        as_column(day).cast("string"), F.lit(" "), time_of_day
    ).try_cast("timestamp_ntz")
    return F.when(time_of_day.rlike(r"\A\d\d:\d\d:\d\d\z"), timestamp)


def csv_fields(line: Column | str) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(as_column(line), F.lit(",")), F.lit(_CSV_FIELD), 1
    )


def unquote_csv_field(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def parse_json_object(text: Column | str) -> Column:
    """Parse a well-formed JSON object into a map of variants. Return null for any other input.

    Spark's parser stops after the first value. Wrapping the text in an array, followed by a sentinel element,
    makes it reject trailing content as well.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), as_column(text), F.lit(",{}]")))
    objects = F.try_variant_get(wrapped, "$", "array<map<string, variant>>")
    return F.get(
        F.flatten(F.filter(F.array(objects), lambda parsed: F.size(parsed) == 2)), 0
    )


def json_number(variant: Column) -> Column:
    """Return a JSON number as a double, otherwise null. Strings are serialized with quotes, so they fail the cast."""
    return F.to_json(variant).try_cast("double")
