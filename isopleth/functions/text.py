"""Format temperatures, dates and elapsed times as English display strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isopleth.functions.calendar import seconds_between
from isopleth.functions.columns import as_column, map_lookup
from isopleth.functions.numeric import nearest_whole, round_half_up
from isopleth.functions.parsing import trim_whitespace

NULL_PLACEHOLDER = "—"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Place name abbreviations to expand for display.
PLACE_ABBREVIATIONS = {"HCMC": "Ho Chi Minh City"}


def _format_or_placeholder(pattern: str, value: Column) -> Column:
    return F.when(value.isNull(), NULL_PLACEHOLDER).otherwise(
        F.format_string(pattern, round_half_up(value))
    )


def temperature_text(degrees: Column | str) -> Column:
    """Format a temperature, e.g. '27.0°C'."""
    return _format_or_placeholder("%.1f°C", as_column(degrees))


def signed_percent_text(percent: Column | str) -> Column:
    """Format a signed percentage, e.g. '+2.5%', '-0.3%' or '+0.0%'."""
    return _format_or_placeholder("%+.1f%%", as_column(percent))


def signed_change_text(degrees: Column | str) -> Column:
    """Format a temperature change, e.g. '+1.2°C' or '0°C'. Magnitudes of 10 or more use whole degrees."""
    change = round_half_up(degrees)
    return (
        F.when(change == 0, "0°C")
        .when(F.abs(change) >= 10, F.format_string("%+.0f°C", round_half_up(change, 0)))
        .when(change.isNotNull(), F.format_string("%+.1f°C", change))
    )


def day_to_day_text(degrees: Column | str) -> Column:
    """Format a day-over-day temperature change, e.g. '+1.2°C', '-11.0°C' or '0.0°C'."""
    change = as_column(degrees)
    return F.when(
        round_half_up(change) > 0, _format_or_placeholder("+%.1f°C", change)
    ).otherwise(temperature_text(change))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a local timestamp, e.g. 'Monday, Jan 1, 3:05 PM'.

    The time is formatted manually because ``date_format`` would shift times in a DST gap of the session time zone.
    """
    hour = F.hour(timestamp)
    date_prefix = F.date_format(as_column(timestamp).cast("date"), "EEEE, MMM d, ")
    am_pm = F.when(hour < 12, "AM").otherwise("PM")
    return F.concat(
        date_prefix,
        F.format_string("%d:%02d %s", (hour + 11) % 12 + 1, F.minute(timestamp), am_pm),
    )


def ordinal_date_text(day: Column | str) -> Column:
    """Like 'Monday, Jan 1st'."""
    day_of_month = F.dayofmonth(day)
    suffix = (
        F.when(day_of_month.isin(1, 21, 31), "st")
        .when(day_of_month.isin(2, 22), "nd")
        .when(day_of_month.isin(3, 23), "rd")
    )
    return F.concat(F.date_format(day, "EEEE, MMM d"), suffix.otherwise("th"))


def format_forecast_day(day: Column | str, degrees: Column | str) -> Column:
    """Like 'Monday, Jan 1st (27.3°C)', without the bracket if the temperature is unknown."""
    temp_suffix = F.when(
        as_column(degrees).isNotNull(),
        F.concat(F.lit("("), temperature_text(degrees), F.lit(")")),
    )
    return F.concat_ws(" ", ordinal_date_text(day), temp_suffix)


def day_name(label: Column | str) -> Column:
    """Expand a label with a weekday prefix, such as ' THU. ', to the full weekday name. Title-case any other text."""
    label = trim_whitespace(label)
    weekday = map_lookup(
        F.lower(F.substring(label, 1, 3)), {name[:3].lower(): name for name in WEEKDAYS}
    )
    return F.coalesce(weekday, F.initcap(label))


def place_text(address: Column | str) -> Column:
    """Trim an address and expand ``PLACE_ABBREVIATIONS`` case-insensitively."""
    text = trim_whitespace(address)
    for abbreviation, name in PLACE_ABBREVIATIONS.items():
        text = F.regexp_replace(text, f"(?i){abbreviation}", name)
    return text


def age_in_minutes(observed_at: Column | str, now: Column | str) -> Column:
    return F.floor((seconds_between(observed_at, now) + 30) / 60).cast("long")


def _format_time_ago(count: Column, unit: str) -> Column:
    plural_suffix = F.when(count == 1, "").otherwise("s")
    return F.concat(
        F.lit("Updated "),
        count.cast("string"),
        F.lit(f" {unit}"),
        plural_suffix,
        F.lit(" ago"),
    )


def age_text(minutes: Column | str) -> Column:
    """Format elapsed time, e.g. 'Updated 3 hours ago'. Rounding cascades from minutes to hours to days."""
    minutes = as_column(minutes)
    hours = nearest_whole(minutes / 60)
    return (
        F.when(minutes.isNull(), "Awaiting update")
        .when(minutes <= 1, "Updated just now")
        .when(minutes < 60, _format_time_ago(minutes, "minute"))
        .when(hours < 24, _format_time_ago(hours, "hour"))
        .otherwise(_format_time_ago(nearest_whole(hours / 24), "day"))
    )
