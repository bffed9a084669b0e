"""Category scales for weather measures, and the comfort score."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from isopleth.functions.columns import as_column
from isopleth.functions.numeric import bucketize, clamp, round_half_up

# Each scale lists (lower bound, label) pairs in descending order, followed by the default label for lower values.
UV_SCALE = [(11, "Extreme"), (8, "Very High"), (6, "High"), (3, "Moderate")], "Low"
HUMIDITY_SCALE = [
    (80, "Tropical moisture"),
    (60, "Humid air"),
    (40, "Comfortable levels"),
], "Dry air"
WIND_SCALE = [
    (40, "Strong winds"),
    (25, "Breezy conditions"),
    (10, "Light breeze"),
], "Calm winds"
CLOUD_SCALE = [
    (80, "Overcast skies"),
    (60, "Mostly cloudy"),
    (35, "Partly cloudy"),
], "Mostly clear"
VISIBILITY_SCALE = [
    (10, "Clear views"),
    (6, "Light haze"),
    (3, "Limited visibility"),
], "Very low visibility"
RISK_SCALE = [(80, "High"), (60, "Elevated"), (40, "Moderate")], "Low"
COMFORT_SCALE = [
    (75, "Comfortable"),
    (55, "Manageable"),
    (35, "Humid and muggy"),
], "Oppressive"
SUN_ADVICE_SCALE = [
    (8, "sunglasses"),
    (6, "sunscreen"),
    (3, "light_protection"),
], "minimal_protection"
TAGLINE_SCALE = (
    [
        (35, "Heatwave alert"),
        (32, "Sweltering stretch"),
        (29, "Tropical toastiness"),
        (26, "Balmy comfort"),
    ],
    "Cooler break",
)
WARMING_SCALE = [
    (3, "Much warmer"),
    (1.5, "Noticeably warmer"),
    (0.5, "Warmer"),
], "Slightly warmer"
COOLING_SCALE = [
    (3, "Much cooler"),
    (1.5, "Noticeably cooler"),
    (0.5, "Cooler"),
], "Slightly cooler"

# The temperature and humidity that maximize the comfort score.
IDEAL_TEMP = 27
IDEAL_HUMIDITY = 55


def comfort_score(temp: Column | str, humidity: Column | str) -> Column:
    """Return an integer score from 0 to 100, or null if either input is null.

    Humidity above the ideal is penalized twice as heavily as humidity below it.
    """
    humidity_delta = as_column(humidity) - IDEAL_HUMIDITY
    score = (
        90
        - 3.5 * F.abs(as_column(temp) - IDEAL_TEMP)
        - F.greatest(0.8 * humidity_delta, -0.4 * humidity_delta)
    )
    return round_half_up(clamp(score, 0, 100), 0).cast("int")


def comfort_label(score: Column | str) -> Column:
    return F.coalesce(bucketize(score, *COMFORT_SCALE), F.lit("Pending"))


def change_label(degrees: Column | str) -> Column:
    """Return the label for a temperature change."""
    change = as_column(degrees)
    return (
        F.when(change > 0, bucketize(change, *WARMING_SCALE))
        .when(change < 0, bucketize(-change, *COOLING_SCALE))
        .when(change == 0, "No change")
    )


def rain_label(precip_prob: Column | str, precip_types: Column | str) -> Column:
    """Return the label for a precipitation probability, including the precipitation types if known."""
    types_text = F.array_join(precip_types, " & ")
    likely_label = F.coalesce(
        F.concat(F.lit("Likely "), types_text), F.lit("Likely showers")
    )
    possible_label = F.coalesce(
        F.concat(F.lit("Possible "), types_text), F.lit("Scattered showers")
    )
    return bucketize(
        precip_prob, [(70, likely_label), (40, possible_label)], "Low chance of rain"
    )


def moon_label(phase: Column | str) -> Column:
    """Return the name of a moon phase given as a fraction of the lunar cycle."""
    phase = as_column(phase)
    return (
        F.when((phase <= 0.1) | (phase >= 0.9), "New Moon")
        .when(phase.between(0.2, 0.3), "First Quarter")
        .when(phase.between(0.45, 0.55), "Full Moon")
        .when(phase.between(0.7, 0.8), "Last Quarter")
        .when(phase < 0.5, "Waxing Gibbous")
        .when(phase >= 0.5, "Waning Gibbous")
    )
