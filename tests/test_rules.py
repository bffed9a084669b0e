"""Test thresholds and tie-breaking rules with exact boundary values."""

from datetime import date

import pytest

from isopleth.operators.dedup import deduplicate_observations
from isopleth.plans.forecasts.explanation import (
    compute_contributions,
    forecast_deep_dive,
    seasonal_deep_dive,
    find_similar_past_days,
)
from isopleth.plans.history.heat import find_heatwaves
from isopleth.plans.history.requests import summarize_ranges
from tests.awkward import make_edge_case_dataset
from tests.support import day, collect_rows, table, collect_column

DEFAULT_MEASURES = {"temp": 1.0, "tempmax": 2.0, "tempmin": 0.0, "humidity": 50.0}


def make_station_days(station_id, offsets, n_without_temp=0):
    rows = [
        DEFAULT_MEASURES | {"station_id": station_id, "datetime": day(offset)}
        for offset in offsets
    ]
    return [row | {"temp": None} for row in rows[:n_without_temp]] + rows[
        n_without_temp:
    ]


def test_heatwave_thresholds_and_truncation_by_date_range(spark):
    max_temps = [36.0] * 4 + [35.0] + [36.0] * 5 + [None] + [36.0] * 6
    daily_df = table(
        spark,
        "obs_daily",
        [
            {"datetime": day(9 * n), "tempmax": max_temp}
            for n, max_temp in enumerate(max_temps)
        ],
    )
    heatwaves = collect_rows(
        find_heatwaves(deduplicate_observations(daily_df)), "start_date"
    )
    assert [(row["start_pos"], row["n_days"], row["ongoing"]) for row in heatwaves] == [
        (5, 5, False),
        (11, 6, True),
    ]
    requests = [
        {"endpoint": "stats", "start_date": day(9 * start_pos)}
        for start_pos in (5, 6, 12, 13)
    ]
    stats_df = summarize_ranges(table(spark, "history_requests", requests), daily_df)
    assert collect_column(stats_df, "heatwaves", "request_id") == [2, 1, 1, 0]


def test_explanations_ignore_observations_after_issue_date(spark):
    temps = {
        day(0): 29.0,
        day(1): 31.0,
        day(2): 29.0,
        day(3): 30.0,
        date(2024, 2, 1): 30.0,
    }
    daily_df = table(
        spark,
        "obs_daily",
        [{"datetime": obs_date, "temp": temp} for obs_date, temp in temps.items()],
    )
    forecast = {
        "model": "daily",
        "issued_on": day(2),
        "target_date": date(2024, 2, 2),
        "temp_avg": 30.0,
    }
    forecasts_df = table(spark, "issued_forecasts", [forecast])
    analogues = collect_rows(find_similar_past_days(forecasts_df, daily_df), "rank_no")
    assert [
        (row["analogue_date"], row["similarity"], row["verdict"]) for row in analogues
    ] == [
        (day(0), 94, "cooler"),
        (day(1), 94, "warmer"),
    ]
    contributions = collect_rows(compute_contributions(forecasts_df, daily_df), "pos")
    assert [
        (row["feature"], row["average"], row["impact"]) for row in contributions
    ] == [
        ("temp_lag1", 29.7, -0.4),
        ("forecast_delta", 29.7, 0.1),
    ]
