"""Test column expressions on boundary values and edge cases."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest

from isopleth.functions import conditions, numeric, parsing, scales, text, wind
from tests.support import collect_column

CASES = {
    numeric.nearest_whole: {0.5: 1, -0.5: 0, -0.51: -1},
    parsing.parse_number: {
        " 1.5 ": 1.5,
        "-.5": -0.5,
        "2e3": 2000.0,
        "NaN": None,
        "1e999": None,
        "1d": None,
        "": None,
    },
    parsing.parse_iso_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024": None,
    },
    text.temperature_text: {27.0: "27.0°C", 27.25: "27.3°C", -0.04: "0.0°C", None: "—"},
    text.signed_percent_text: {2.45: "+2.5%", -0.3: "-0.3%", -0.01: "+0.0%", None: "—"},
    text.signed_change_text: {
        0.0: "0°C",
        1.2: "+1.2°C",
        -9.9: "-9.9°C",
        -10.5: "-11°C",
        12.4: "+12°C",
        None: None,
    },
    text.day_to_day_text: {
        0.0: "0.0°C",
        0.04: "0.0°C",
        12.35: "+12.4°C",
        -0.3: "-0.3°C",
        None: "—",
    },
    text.ordinal_date_text: {
        date(2024, 1, 1): "Monday, Jan 1st",
        date(2024, 1, 11): "Thursday, Jan 11th",
        date(2024, 1, 22): "Monday, Jan 22nd",
        date(2024, 9, 8): "Sunday, Sep 8th",
    },
    text.day_name: {
        " THU. ": "Thursday",
        "NEXT market DAY": "Next Market Day",
        "mo": "Mo",
        "": "",
        None: None,
    },
    text.place_text: {
        " District 1, hcmc ": "District 1, Ho Chi Minh City",
        "Hill": "Hill",
        None: None,
    },
    text.age_text: {
        -5: "Updated just now",
        59: "Updated 59 minutes ago",
        89: "Updated 1 hour ago",
        1409: "Updated 23 hours ago",
        1410: "Updated 1 day ago",
        2130: "Updated 2 days ago",
        None: "Awaiting update",
    },
    wind.compass_sector: {
        11.24: 0,
        11.25: 1,
        348.75: 0,
        -11.25: 0,
        -11.26: 15,
        720.0: 0,
        None: None,
    },
    wind.speed_in_text: {
        "12,5 km/h": 12.5,
        "-3 m/s": 3.0,
        "SE, 9.5": None,
        "1.2.3 or 4": None,
        "calm": None,
    },
    wind.degrees_in_text: {
        "9 km/h ne": 45,
        "NNE": None,
        "NNE then S": 180,
        "5SW": 225,
        "West": None,
        None: None,
    },
    conditions.icon_class: {
        "Rain, THUNDER": "thunderstorm",
        "sun and cloud": "cloudy",
        "Sunny": "clear-day",
        None: "cloudy",
    },
    conditions.outlook_icon: {
        "Sunny, Rain": "rain",
        "rain": "cloud",
        "Partly Cloudy": "cloud-sun",
        None: "cloud",
    },
    conditions.outlook_theme: {
        "Sun and cloud": "clear",
        "Scattered Showers": "rain",
        "fair": "cloud",
        None: "cloud",
    },
    conditions.cloud_estimate: {
        "Mostly sunny": 30,
        "mostly  sunny": 80,
        "Partly cloudy": 50,
        "": None,
    },
    conditions.mentioned_precipitation: {
        "Hail storm, rain": ["rain", "thunderstorm", "hail"],
        "Fog": None,
        None: None,
    },
    conditions.listed_precipitation: {
        " rain ,,Snow": ["rain", "Snow"],
        " , ": None,
        None: None,
    },
    scales.moon_label: {
        0.1: "New Moon",
        0.15: "Waxing Gibbous",
        0.55: "Full Moon",
        0.85: "Waning Gibbous",
        None: None,
    },
    scales.change_label: {
        0.0: "No change",
        0.4: "Slightly warmer",
        -0.5: "Cooler",
        3.0: "Much warmer",
        None: None,
    },
}


def apply_column_function(spark, function, inputs):
    df = spark.createDataFrame(
        pa.table({"place": range(len(inputs)), "given": list(inputs)})
    )
    return collect_column(df.withColumn("result", function("given")), "result", "place")


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert apply_column_function(spark, function, CASES[function]) == list(
        CASES[function].values()
    )


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_round_half_up_matches_decimal_arithmetic(spark, decimals):
    perturbations = (-1e-9, 0, -2e-6)
    values = [
        base + n / 1000 + noise
        for base in (0, 1e6)
        for n in range(-3000, 3000, 5)
        for noise in perturbations
    ]
    precisions = Decimal("1e-6"), Decimal(10) ** -decimals
    expected = [
        float(
            Decimal(v)
            .quantize(precisions[0], ROUND_HALF_UP)
            .quantize(precisions[1], ROUND_HALF_UP)
        )
        for v in values
    ]
    actual = apply_column_function(
        spark, lambda value: numeric.round_half_up(value, decimals), values
    )
    assert actual == expected
    assert "-0.0" not in map(str, actual)


def test_format_timestamp_preserves_time_in_session_dst_gap(spark):
    dst_gap_df = spark.sql("SELECT TIMESTAMP_NTZ'2024-09-08 00:05:00' AS moment")
    assert (
        dst_gap_df.select(text.format_timestamp("moment")).first()[0]
        == "Sunday, Sep 8, 12:05 AM"
    )


def test_csv_fields_does_not_truncate_long_quoted_field(spark):
    field = '"' + 'a,""b' * 50_000 + '"'
    assert apply_column_function(spark, parsing.csv_fields, [f"1,{field},"]) == [
        ["1", field, ""]
    ]
