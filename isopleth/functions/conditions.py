"""Classify sky conditions and precipitation from free-text weather descriptions."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from isopleth.functions.columns import as_column
from isopleth.functions.parsing import trim_whitespace

# Each rule is a (keywords, result) pair. Matching is case-insensitive, and earlier rules take precedence.
ICON_RULES = (
    (["thunder"], "thunderstorm"),
    (["rain"], "rain"),
    (["cloud"], "cloudy"),
    (["sun", "clear"], "clear-day"),
)
CLOUD_COVER_RULES = (
    (["clear"], 20),
    (["mostly sunny"], 30),
    (["partly"], 50),
    (["cloud"], 70),
)
SKY_RULES = (
    (["storm", "thunder"], "storm"),
    (["rain", "drizzle", "shower"], "rain"),
    (["cloud", "overcast", "fog"], "cloud"),
    (["sun", "clear", "fair"], "clear"),
)
OUTLOOK_THEME_RULES = (
    (["storm", "thunder"], "storm"),
    (["rain", "drizzle", "shower"], "rain"),
    (["sun", "clear"], "clear"),
)
# Forecast icons depend on the exact outlook wording, so these rules are case-sensitive.
OUTLOOK_ICON_RULES = (
    (["Rain"], "rain"),
    (["Sunny"], "sun"),
    (["Partly Cloudy"], "cloud-sun"),
    (["Drizzle"], "drizzle"),
)
# Maps keywords to precipitation types. All matches are returned, not just the first.
PRECIPITATION_WORDS = {
    "rain": "rain",
    "drizzle": "drizzle",
    "storm": "thunderstorm",
    "hail": "hail",
}


def _first_match(
    text: Column, rules: Sequence[tuple[list[str], object]], default: object
) -> Column:
    matches = [
        F.when(reduce(or_, map(text.contains, keywords)), result)
        for keywords, result in rules
    ]
    return F.coalesce(*matches, F.lit(default))


def _null_if_empty(items: Column) -> Column:
    return F.when(F.size(items) > 0, items)


def icon_class(conditions: Column | str) -> Column:
    return _first_match(F.lower(conditions), ICON_RULES, "cloudy")


def sky_class(conditions: Column | str) -> Column:
    return _first_match(F.lower(conditions), SKY_RULES, "cloud")


def outlook_icon(outlook: Column | str) -> Column:
    return _first_match(as_column(outlook), OUTLOOK_ICON_RULES, "cloud")


def outlook_theme(outlook: Column | str) -> Column:
    """Classify a forecast outlook like ``sky_class``, except that sun takes precedence over cloud."""
    return _first_match(F.lower(outlook), OUTLOOK_THEME_RULES, "cloud")


def cloud_estimate(conditions: Column | str) -> Column:
    """Estimate the cloud cover percentage from keywords. Return null for null or empty text."""
    return F.when(
        as_column(conditions) != "",
        _first_match(F.lower(conditions), CLOUD_COVER_RULES, 80),
    )


def mentioned_precipitation(conditions: Column | str) -> Column:
    """Return the precipitation types mentioned in a description, or null if there are none."""
    text = F.lower(conditions)
    precip_types = F.concat_ws(
        ",",
        *[
            F.when(text.contains(word), label)
            for word, label in PRECIPITATION_WORDS.items()
        ]
    )
    return F.split(F.nullif(precip_types, F.lit("")), ",")


def listed_precipitation(preciptype: Column | str) -> Column:
    """Split a comma-separated list into trimmed, non-empty entries. Return null if there are none."""
    return _null_if_empty(
        F.array_remove(F.split(trim_whitespace(preciptype), r"\s*,\s*"), "")
    )


def is_night(timestamp: Column | str) -> Column:
    """Return whether the local time is from 19:00 (inclusive) to 06:00 (exclusive). Null is treated as daytime."""
    return F.coalesce(~F.hour(timestamp).between(6, 18), F.lit(False))
