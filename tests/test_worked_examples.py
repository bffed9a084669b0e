"""Tests that compare job output with hand-calculated results. All data is synthetic."""

import json
from datetime import datetime

import pytest

from isopleth.plans.archive.deliveries import load_deliveries
from isopleth.plans.conditions.current import today_summary
from isopleth.plans.conditions.labels import score_comfort
from isopleth.plans.forecasts import explanation
from isopleth.plans.forecasts.published import (
    compute_daily_changes,
    look_up_forecast_days,
)
from isopleth.plans.forecasts.verification import compare_models
from isopleth.plans.history.relations import fit_pairwise_regressions
from isopleth.plans.history.requests import explain_days
from isopleth.plans.monitoring.stored_metrics import extract_horizon_metrics
from isopleth.sources.store import StoredTable
from tests.support import assert_tables_equal, day, collect_rows, table, write_tables


def collect_tuples(df, *columns):
    return [
        tuple(row.values()) for row in collect_rows(df.select(*columns), *columns[:2])
    ]


def forecast_and_history(spark):
    """Return a forecast and two days of observations with known feature contributions.

    The baseline temperature is 21 and the last day is 22, so the lag feature contributes +0.6.
    Humidity is 10 above its mean and contributes -0.3.
    """
    daily_rows = [
        {"datetime": day(n), "temp": 20.0 + 2 * n, "humidity": 60.0 + 20 * n}
        for n in (0, 1)
    ]
    forecast = {"issued_on": day(1), "target_date": day(2), "temp_avg": 21.8}
    return table(spark, "issued_forecasts", [forecast]), table(
        spark, "obs_daily", daily_rows
    )


def test_builds_feature_and_analogue_captions(spark):
    (row,) = explanation.build_captions(*forecast_and_history(spark)).collect()
    assert [tuple(feature) for feature in row.features] == [
        (
            "temp_lag1",
            "Yesterday's Temp",
            "°C",
            "Current: 22.0 °C (+4.8%)",
            "Typical: 21.0 °C",
        ),
        ("humidity", "Humidity", "%", "Current: 80.0 % (+14.3%)", "Typical: 70.0 %"),
        (
            "forecast_delta",
            "Model Adjustment",
            "°C",
            "Current: 21.8 °C (+3.8%)",
            "Typical: 21.0 °C",
        ),
    ]
    assert [tuple(analogue) for analogue in row.analogues] == [
        (day(1), "January 02, 2024", "Nearly identical to current forecast"),
        (day(0), "January 01, 2024", "1.8°C cooler than forecast"),
    ]


def test_builds_top_effects_waterfall_and_takeaway(spark):
    inputs = forecast_and_history(spark)
    top_effects = collect_tuples(
        explanation.select_top_effects(*inputs, n=1), "rank_no", "feature", "impact"
    )
    assert top_effects == [(1, "temp_lag1", 0.6), (2, "humidity", -0.3)]
    steps = collect_tuples(
        explanation.build_waterfall_steps(*inputs),
        "pos",
        "kind",
        "label",
        "contribution_sum",
    )
    assert steps == [
        (1, "warming", "+0.6°C", 0.3),
        (2, "cooling", "-0.3°C", 0.3),
        (6, "final", "+0.8°C", 0.3),
    ]
    takeaway = explanation.build_takeaways(*inputs).first()
    assert (takeaway.base_value, takeaway.delta, round(takeaway.range_position, 6)) == (
        21.0,
        0.8,
        90.0,
    )


def test_explain_days_uses_requested_day_or_falls_back_to_last_week(spark):
    request_rows = [{"on_date": day(0)}, {"on_date": day(9)}, {"station_id": 2}]
    requests_df = table(
        spark,
        "history_requests",
        [row | {"endpoint": "explain"} for row in request_rows],
    )
    actual = collect_tuples(
        explain_days(requests_df, forecast_and_history(spark)[1]),
        "request_id",
        "basis",
        "base_value",
    )
    assert actual == [(1, "day", 18.0), (2, "recent", 19.0), (3, "no_data", None)]


def test_day_lookup_uses_only_latest_forecast(spark):
    forecast_rows = [
        {"issued_on": day(issued), "target_date": day(target)}
        for issued, target in [(0, 1), (1, 2), (1, 3), (1, 3)]
    ]
    requests_df = table(
        spark,
        "history_requests",
        [{"endpoint": "forecast", "on_date": day(n)} for n in (3, 1)],
    )
    result_df = look_up_forecast_days(
        requests_df, table(spark, "issued_forecasts", forecast_rows)
    )
    assert collect_tuples(result_df, "request_id", "matched", "forecast_id") == [
        (1, True, 4),
        (2, False, 2),
    ]


def test_extracts_metrics_per_horizon(spark):
    target_metrics = {
        "temp_t+1": {"train": {}, "test": 3},
        "temp_t+2": {"test": {"mae": 1, "r2": "1"}},
    }
    metrics_json = json.dumps({"per_target": target_metrics})
    station_metrics = [(1, metrics_json), (1, metrics_json + "}"), (2, metrics_json)]
    runs = [
        {"station_id": station_id, "metrics_json": metrics}
        for station_id, metrics in station_metrics
    ]
    success_fields = {"status": "success", "finished_at": datetime(2025, 1, 1)}
    metrics_df = extract_horizon_metrics(
        table(spark, "retrain_log", [run | success_fields for run in runs])
    )
    assert collect_tuples(
        metrics_df, "run_id", "horizon", "is_latest", "split", "mae", "r2"
    ) == [
        (1, 1, False, "train", None, None),
        (1, 2, False, "test", 1.0, None),
        (3, 1, True, "train", None, None),
        (3, 2, True, "test", 1.0, None),
    ]


def test_load_deliveries_merges_by_precedence_and_is_idempotent(spark, tmp_path):
    early = datetime(2024, 2, 1)
    late = datetime(2024, 2, 2)
    daily_df = table(
        spark, "obs_daily", [{"datetime": day(n), "temp": 1.0 + n} for n in (0, 1)]
    )
    csv_by_fetch_time = {
        late: f"datetime,temp,sealevelpressure,pressure\n{day(3)},4,,990",
        early: f"datetime,temp, Pressure\n{day(1)},4,1000\n{day(1)},5,1001\n{day(2)},4,\nnever,4,\n,,,",
    }
    drops_df = table(
        spark,
        "csv_drops",
        [
            {"grain": "days", "fetched_at": ts, "content": c}
            for ts, c in csv_by_fetch_time.items()
        ],
    )
    body = json.dumps({"days": [{"datetime": str(day(n)), "temp": 6} for n in (2, 3)]})
    responses_df = table(
        spark,
        "api_responses",
        [{"fetched_at": early, "http_status": 200, "body": body}, {}],
    )

    def run_load(drift_threshold):
        merged_df = load_deliveries(
            daily_df, drops_df, responses_df, str(tmp_path), drift_threshold
        )
        return (
            merged_df,
            StoredTable(spark, f"{tmp_path}/drift")
            .read()
            .where("measure = 'temp'")
            .first()
            .drift,
        )

    (first_run_df, strict_drift), (second_run_df, lenient_drift) = run_load(
        2
    ), run_load(10)
    assert collect_tuples(
        first_run_df, "datetime", "origin", "source_id", "temp", "sealevelpressure"
    ) == [
        (day(0), "archive", 1, 1.0, None),
        (day(1), "csv", 2, 5.0, 1001.0),
        (day(2), "api", 1, 6.0, None),
        (day(3), "csv", 1, 4.0, None),
    ]
    assert_tables_equal(second_run_df, first_run_df)
    assert (strict_drift, lenient_drift) == ("HIGH", "NONE")
    for table_name in (
        "rejected_lines",
        "undated_rows",
        "unusable_responses",
        "fitness",
    ):
        assert StoredTable(spark, f"{tmp_path}/{table_name}").read().count() == 1


def test_daily_changes_compare_with_last_reading_then_previous_forecast_day(spark):
    readings = [
        {"datetime": datetime(2024, 1, 1, 9), "temp": 5.0},
        {"datetime": datetime(2024, 1, 1, 23), "feelslike": 20.0},
        {"datetime": datetime(2024, 1, 2), "temp": 9.0},
    ]
    temps = [(1, 30.0), (1, 21.25), (2, 20.0), (3, None), (4, 20.0)]
    forecast_rows = [
        {"model": "daily", "issued_on": day(0), "target_date": day(n), "temp_avg": temp}
        for n, temp in temps
    ]
    changes_df = compute_daily_changes(
        table(spark, "issued_forecasts", forecast_rows),
        table(spark, "obs_hourly", readings),
    )
    assert collect_tuples(
        changes_df, "forecast_id", "basis", "compared_with", "delta", "tone"
    ) == [
        (2, "now", 20.0, 1.3, "warm"),
        (3, "previous", 21.25, -1.3, "cool"),
        (4, "previous", 20.0, None, "neutral"),
        (5, "previous", None, None, "neutral"),
    ]


def test_today_summary_applies_defaults_per_field(spark, tmp_path):
    reading = {"datetime": datetime(2024, 1, 1), "temp": 30.0, "conditions": ""}
    precip_chances = [(0, 1, 10), (1, 2, 89), (1, 3, 20)]
    forecast_rows = [
        {"issued_on": day(issued), "target_date": day(target), "precip_chance": chance}
        for issued, target, chance in precip_chances
    ]
    data_dir = write_tables(
        tmp_path,
        stations=[{}, {}],
        obs_hourly=[reading],
        issued_forecasts=forecast_rows,
    )
    summary_df = today_summary(spark, data_dir)
    assert collect_tuples(summary_df, *summary_df.columns) == [
        (1, 30.0, 30.0, 70.0, 3.0, "", 29.0, 26.0, 89, "Cloudy", 4.5, 100),
        (2, 24.0, 24.0, 70.0, 3.0, "Overcast", 29.0, 26.0, 40, "Cloudy", 2.0, 48),
    ]


def test_comfort_tips_depend_on_daily_max_temperature(spark):
    values = [
        (1, 27.0, 55.0, 8.0),
        (1, 34.0, 80.0, None),
        (1, 19.0, 45.0, 3.0),
        (2, None, 55.0, 2.0),
    ]
    readings = [
        {"datetime": datetime(2024, 1, n), "temp": t, "humidity": h, "uvindex": uv}
        for n, t, h, uv in values
    ]
    assert collect_tuples(
        score_comfort(table(spark, "obs_hourly", readings)),
        "row_id",
        "score",
        "comfort",
        "tips",
    ) == [
        (1, 90, "Comfortable", ["sunglasses", "evening_walk"]),
        (2, 46, "Humid and muggy", ["avoid_heat"]),
        (3, 58, "Manageable", ["light_protection", "avoid_heat"]),
        (4, 55, "Pending", ["minimal_protection", "hydrate"]),
    ]


def test_compare_models_uses_only_days_forecast_by_both(spark):
    """Absolute errors are 1 and 1 for the hourly model, 0 and 2 for the daily model. Observed variance is 1."""
    daily_df = table(
        spark,
        "obs_daily",
        [{"datetime": day(1), "temp": 20.0}, {"datetime": day(2), "temp": 22.0}],
    )
    forecasts_by_model = {
        "hourly": [(0, 1, 21.0), (1, 2, 21.0), (0, 2, 50.0)],
        "daily": [(0, 1, 20.0), (1, 2, 24.0)],
    }
    forecast_rows = [
        {
            "model": model,
            "issued_on": day(issued),
            "target_date": day(target),
            "temp_avg": temp,
        }
        for model, forecasts in forecasts_by_model.items()
        for issued, target, temp in forecasts
    ]
    comparison_df = compare_models(
        table(spark, "issued_forecasts", forecast_rows), daily_df
    )
    expected_scores = 2, 1.0, 1.0, 1.0, pytest.approx(2**0.5), 0.0, -1.0, "hourly"
    assert collect_tuples(comparison_df, *comparison_df.columns) == [
        (0, *expected_scores),
        (1, *expected_scores),
    ]


def test_regression_requires_two_distinct_x_values(spark):
    daily_rows = [
        {
            "datetime": day(n),
            "temp": 20.0 + 2 * n,
            "humidity": 60.0 + 10 * n,
            "windspeed": 5.0,
        }
        for n in (0, 1)
    ]
    regressions_df = fit_pairwise_regressions(table(spark, "obs_daily", daily_rows))
    fits = {
        (x, y): fit
        for _, x, y, *fit in collect_tuples(regressions_df, *regressions_df.columns)
    }
    assert len(fits) == 20
    assert fits["temp", "humidity"] == pytest.approx([2, 5, -40, 60, 150])
    assert fits["temp", "windspeed"] == pytest.approx([2, 0, 5, 5, 5])
    assert fits["windspeed", "temp"] == [2, None, None, None, None]
    assert fits["temp", "cloudcover"] == [0, None, None, None, None]
