"""Test that approximate jobs stay within their documented error bounds of a brute-force result."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from isopleth.operators.dedup import deduplicate_observations
from isopleth.plans.history.climate import approx_monthly_range
from isopleth.plans.history.relations import (
    SIMILARITY_WEIGHTS,
    find_cross_station_similar_days,
)
from isopleth.sources.tables import read_table
from tests.support import get_test_data_dir, day, collect_rows, table


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return get_test_data_dir("sf0.01") if request.param == "sample" else awkward_dir


def assert_quartiles_within_a_percent(estimates, values):
    values, n = np.sort(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, q in zip(estimates, (0.25, 0.5, 0.75)):
        lower_idx = max(math.floor((q - 0.01) * n) - 1, 0)
        upper_idx = min(math.ceil((q + 0.01) * n), n - 1)
        assert values[lower_idx] <= estimate <= values[upper_idx]


def test_approx_monthly_range_within_tolerance(spark, data_dir):
    readings = pd.read_parquet(f"{data_dir}/obs_hourly.parquet").dropna(
        subset=["datetime", "temp"]
    )
    groups = readings.groupby(["station_id", readings["datetime"].dt.month])["temp"]
    ranges = collect_rows(approx_monthly_range(spark, data_dir))
    assert len(ranges) == groups.ngroups
    for row in ranges:
        temps = groups.get_group((row["station_id"], row["month"]))
        exact_stats = [
            row[name] for name in ("n_values", "temp_min", "temp_avg", "temp_max")
        ]
        assert exact_stats == pytest.approx(
            [len(temps), temps.min(), temps.mean(), temps.max()]
        )
        assert_quartiles_within_a_percent(
            [row["temp_p25"], row["temp_p50"], row["temp_p75"]], temps
        )


def assert_similar_days_within_tolerance(daily_df):
    points = (
        daily_df.dropna(subset=list(SIMILARITY_WEIGHTS))
        .toArrow()
        .to_pandas(date_as_object=True)
    )
    scaled = (points[list(SIMILARITY_WEIGHTS)] * SIMILARITY_WEIGHTS).to_numpy()
    station_ids = points["station_id"].to_numpy()
    months = np.array([obs_date.month for obs_date in points["datetime"]])
    index_by_key = {
        key: idx for idx, key in enumerate(zip(station_ids, points["datetime"]))
    }
    matches_by_index = {}
    for row in collect_rows(find_cross_station_similar_days(daily_df), "rank_no"):
        match = (
            index_by_key[row["analogue_station_id"], row["analogue_date"]],
            row["rank_no"],
            row["score"],
        )
        matches_by_index.setdefault(
            index_by_key[row["station_id"], row["datetime"]], []
        ).append(match)

    for idx in range(len(points)):
        is_candidate = (station_ids != station_ids[idx]) & (months == months[idx])
        distances = np.abs(scaled - scaled[idx]).sum(axis=1)
        nearest_distances, matches = np.sort(distances[is_candidate])[
            :2
        ], matches_by_index.get(idx, [])
        assert [rank for _, rank, _ in matches] == [1, 2][: len(nearest_distances)]
        assert len({neighbor_idx for neighbor_idx, _, _ in matches}) == len(
            nearest_distances
        )
        for (neighbor_idx, _, score), best_distance in zip(matches, nearest_distances):
            assert is_candidate[neighbor_idx] and math.isclose(
                score, distances[neighbor_idx], abs_tol=1e-9
            )
            assert score <= best_distance + 1 + 1e-9


def test_cross_station_similar_days_within_tolerance(spark, data_dir):
    assert_similar_days_within_tolerance(
        deduplicate_observations(read_table(spark, data_dir, "obs_daily"))
    )


def test_cross_station_similar_days_with_dense_cluster_outliers_and_sparse_months(
    spark,
):
    rng = random.Random(5)
    base_measures = {"temp": 28.0, "humidity": 70.0, "cloudcover": 50.0}
    rows = [
        base_measures | {"station_id": n, "datetime": day(d)}
        for n in range(1, 11)
        for d in range(30)
    ]
    rows += [
        {name: value + rng.gauss(0, 0.2) for name, value in base_measures.items()}
        | {"station_id": n, "datetime": day(d)}
        for n in range(11, 31)
        for d in range(30)
    ]
    rows += [
        base_measures | {"station_id": 40, "datetime": day(d), "temp": -60.0 - d}
        for d in (0, 1, 35, 36, 70)
    ]
    rows += [base_measures | {"station_id": 41, "datetime": day(35)}]
    assert_similar_days_within_tolerance(table(spark, "obs_daily", rows))
