"""Test that windows over block-partitioned series match pandas, regardless of the block boundaries."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from isopleth.operators.dedup import deduplicate_observations
from isopleth.operators.gaps import fill_forward, interpolate
from isopleth.operators.quantiles import describe_exact
from isopleth.operators.series import Series, split_series
from isopleth.operators.splits import assign_folds, split_in_time
from isopleth.operators.windows import with_lag_and_rolling_features
from isopleth.plans.features.hourly import fill_readings, reading_features
from isopleth.plans.features.preprocessing import split_hourly_train_test
from isopleth.plans.history.heat import find_hot_spells
from tests.support import day, collect_rows, table, collect_column

KEY = ["station_id", "datetime"]
START = datetime(2024, 1, 1)
# Covers single-row blocks, blocks shorter and longer than the 21-row feature lookback, blocks longer than the run
# of duplicates, and no splitting at all.
BLOCK_SIZES = [1, 7, 90, 450, 10_000]


@pytest.fixture(scope="module")
def hourly(spark):
    """Return two long series with null gaps and hot spells longer than a block, plus two short series."""
    rng, rows = random.Random(1), []
    for station_id, length in {1: 900, 2: 300, 3: 4, 4: 1}.items():
        for step in range(length):
            row = {
                "station_id": station_id,
                "datetime": START + timedelta(microseconds=300 * step),
            }
            row["temp"] = (
                36 + rng.random()
                if 200 <= step < 480
                else rng.choice([None, 35.0, 36.0, 37.0, 38.0, 39.0])
            )
            row["humidity"] = (
                None
                if step < 150 or 300 < step < 700 or step > 800
                else rng.uniform(40, 90)
            )
            row["pressure"] = None if station_id == 2 else 1013.2
            rows.append(row | {"cloudcover": rng.uniform(0, 100)})
    rows += [rows[501] | {"temp": float(version)} for version in range(400)] + [
        {"temp": 1.0}
    ] * 5
    rng.shuffle(rows)
    return table(spark, "obs_hourly", rows).repartition(5)


@pytest.fixture(scope="module")
def readings(hourly):
    timestamped_pdf = hourly.toArrow().to_pandas().dropna(subset="datetime")
    return (
        timestamped_pdf.sort_values([*KEY, "row_id"])
        .drop_duplicates(KEY, keep="last")
        .reset_index(drop=True)
    )


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values(KEY).reset_index(drop=True)


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_interpolation_across_block_boundaries(hourly, readings, block_rows):
    filled = to_sorted_pandas(fill_readings(hourly, block_rows=block_rows))
    measures = ["temp", "humidity", "pressure", "windspeed", "cloudcover"]
    expected = readings.groupby("station_id")[measures].transform(
        lambda s: s.interpolate(limit_direction="both")
    )
    np.testing.assert_allclose(filled[measures], expected)
    assert (
        filled["n_filled"].tolist()
        == (readings[measures].isna() & expected.notna()).sum(axis=1).tolist()
    )


@pytest.mark.parametrize("block_rows", [90, 10_000])
def test_interpolation_is_identical_with_backward_pass(hourly, block_rows):
    series = split_series(deduplicate_observations(hourly), block_rows=block_rows)
    measures = ["temp", "humidity", "pressure"]
    expected, actual = (
        to_sorted_pandas(interpolate(series, measures, backward_pass).rows)
        for backward_pass in (False, True)
    )
    pd.testing.assert_frame_equal(actual, expected, check_exact=True)


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_forward_fill_across_block_boundaries(hourly, readings, block_rows):
    filled = to_sorted_pandas(
        fill_forward(
            split_series(deduplicate_observations(hourly), block_rows=block_rows),
            ["humidity"],
        ).rows
    )
    np.testing.assert_array_equal(
        filled["humidity"], readings.groupby("station_id")["humidity"].ffill()
    )


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_rolling_features_across_block_boundaries(hourly, readings, block_rows):
    features = to_sorted_pandas(reading_features(hourly, block_rows))
    by_station = readings.groupby("station_id")
    assert features["trend"].tolist() == by_station.cumcount().tolist()
    for measure in ("temp", "humidity", "cloudcover"):
        np.testing.assert_allclose(
            features[f"{measure}_d5"], by_station[measure].diff(5)
        )
        for size in (3, 7, 21):
            window = pd.concat(
                [by_station[measure].shift(lag) for lag in range(1, size + 1)], axis=1
            )
            np.testing.assert_allclose(
                features[f"{measure}_rolling_mean_{size}"], window.mean(axis=1)
            )
            np.testing.assert_allclose(
                features[f"{measure}_rolling_std_{size}"],
                window.std(axis=1),
                atol=1e-12,
            )
    assert set(features["pressure_rolling_std_21"].dropna()) == {0.0}


def test_rolling_features_support_arbitrary_window_sizes(hourly, readings):
    sizes = (1, 2, 7, 8, 14, 30)
    series = with_lag_and_rolling_features(
        Series(deduplicate_observations(hourly)), [], [("temp", size) for size in sizes]
    )
    features = to_sorted_pandas(series.rows)
    temps = readings.groupby("station_id")["temp"]
    for size in sizes:
        window = pd.concat([temps.shift(lag) for lag in range(1, size + 1)], axis=1)
        np.testing.assert_allclose(
            features[f"temp_rolling_mean_{size}"], window.mean(axis=1)
        )
        np.testing.assert_allclose(
            features[f"temp_rolling_std_{size}"], window.std(axis=1), atol=1e-12
        )


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_hot_spells_merge_across_block_boundaries(hourly, readings, block_rows):
    is_hot = readings["temp"] > 35
    runs = (
        readings[is_hot]
        .groupby(["station_id", (~is_hot).cumsum()])["datetime"]
        .agg(["min", "size"])
    )
    expected = [
        (station_id, start, size)
        for (station_id, _), start, size in runs.itertuples()
        if size >= 5
    ]
    spells = collect_rows(
        find_hot_spells(hourly, block_rows), "station_id", "start_time"
    )
    assert [
        (spell["station_id"], spell["start_time"], spell["n_readings"])
        for spell in spells
    ] == expected
    assert max(spell["n_readings"] for spell in spells) >= 280


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_row_positions_include_duplicates(hourly, block_rows):
    numbered_pdf = (
        split_hourly_train_test(hourly, block_rows)
        .toArrow()
        .to_pandas()
        .sort_values([*KEY, "row_id"])
    )
    by_station = numbered_pdf.groupby("station_id")
    assert numbered_pdf["pos"].tolist() == by_station.cumcount().tolist()
    assert by_station["split"].agg(lambda split: (split == "train").sum()).tolist() == [
        1040,
        240,
        3,
        0,
    ]


def test_block_size_is_bounded_for_long_series_and_duplicate_keys(hourly):
    blocks_df = split_series(
        hourly.dropna(subset="datetime"), order=["datetime", "row_id"], block_rows=90
    ).rows
    assert (
        max(collect_column(blocks_df.groupBy("station_id", "_block").count(), "count"))
        < 2 * 90
    )


def test_rows_without_partition_key_form_one_series(spark):
    df = spark.range(1000).selectExpr("id * 7919 % 1000 AS place")
    numbered_df = (
        split_series(df, key=None, order=["place"], block_rows=64).numbered().rows
    )
    assert numbered_df.where("pos != place OR length != 1000").isEmpty()
    assert numbered_df.select("_block").distinct().count() > 5


@pytest.mark.parametrize("block_rows", [16, 10_000])
def test_exact_quantiles_match_numpy(spark, block_rows):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.normal(1e6, 1, 500),
        "ties": rng.integers(0, 3, 200) * 1.0,
        "lone": np.array([4.0]),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("void", None)]
    stats_df = describe_exact(
        spark.createDataFrame(rows, "k string, v double"),
        "k",
        "v",
        block_rows=block_rows,
    )
    stats_by_key = {row["k"]: row for row in collect_rows(stats_df)}
    for name, values in groups.items():
        quartiles = [stats_by_key[name][quartile] for quartile in ("p25", "p50", "p75")]
        assert quartiles == pytest.approx(np.percentile(values, [25, 50, 75]), 1e-12)
    assert stats_by_key["spread"]["std_value"] == pytest.approx(
        groups["spread"].std(ddof=1)
    )
    assert stats_by_key["lone"]["std_value"] is None
    assert (
        stats_by_key["void"]["n_values"],
        stats_by_key["void"]["p50"],
        stats_by_key["void"]["std_value"],
    ) == (0, None, None)


def test_train_test_split_and_fold_assignment_on_short_series(spark):
    daily_df = table(
        spark,
        "obs_daily",
        [
            {"station_id": n, "datetime": day(d)}
            for n in (1, 4, 5, 11)
            for d in range(n)
        ],
    )
    train_counts_df = (
        split_in_time(Series(daily_df))
        .groupBy("station_id")
        .agg(F.count_if(F.col("split") == "train").alias("n"))
    )
    assert collect_column(train_counts_df, "n", "station_id") == [0, 3, 4, 8]
    validation_df = assign_folds(Series(daily_df)).where("fold_role = 'validate'")
    assert collect_column(validation_df, "pos", "station_id", "fold", "pos") == [
        1,
        2,
        3,
        4,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
    ]
