"""Calendar, season and daylight features. All are independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from isopleth.functions.columns import as_column

# The months of each season in a tropical monsoon climate.
SEASON_MONTHS = {
    "season_dry": (12, 1, 2, 3),
    "season_transition1": (4, 5),
    "season_wet": (6, 7, 8, 9, 10),
    "season_transition2": (11,),
}

CALENDAR_FEATURES = (
    "dayofyear",
    "month",
    "weekday",
    "is_weekend",
    "quarter",
    "sin_day",
    "cos_day",
    "sin_month",
    "cos_month",
    *SEASON_MONTHS,
)


def year_angle(day: Column | str, year_length: float = 365.25) -> Column:
    """Convert the day of year to an angle in radians, for cyclical encoding."""
    return 2 * math.pi * F.dayofyear(day) / year_length


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact signed difference in seconds from ``start`` to ``end``, both local timestamps."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)")


def daylight_hours(
    sunrise: Column | str = "sunrise", sunset: Column | str = "sunset"
) -> Column:
    return seconds_between(sunrise, sunset).cast("double") / 3600


def calendar_terms(day: Column | str) -> dict[str, Column]:
    """Build the ``CALENDAR_FEATURES`` for a date. Weekdays start at Monday = 0, and flags are 1 or 0."""
    month = F.month(day)
    month_angle = 2 * math.pi * (month - 1) / 12
    return {
        "dayofyear": F.dayofyear(day),
        "month": month,
        "weekday": F.weekday(day),
        "is_weekend": (F.weekday(day) >= 5).cast("int"),
        "quarter": F.quarter(day),
        "sin_day": F.sin(year_angle(day)),
        "cos_day": F.cos(year_angle(day)),
        "sin_month": F.sin(month_angle),
        "cos_month": F.cos(month_angle),
        **{
            season: month.isin(*months).cast("int")
            for season, months in SEASON_MONTHS.items()
        },
    }


def compact_calendar_features(day: Column | str) -> dict[str, Column]:
    """Build the six calendar features used by the models trained on hourly readings."""
    month = F.month(day)
    return {
        "month": month,
        "day_of_year": F.dayofyear(day),
        "is_summer": month.between(3, 5).cast("int"),
        "is_rainy": month.between(6, 10).cast("int"),
        "annual_sin": F.sin(year_angle(day, 365)),
        "annual_cos": F.cos(year_angle(day, 365)),
    }
