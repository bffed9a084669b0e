"""Test the daily model jobs against a reference implementation and check their accuracy on held-out days."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from isopleth.models import stations
from isopleth.operators.dedup import deduplicate_observations
from isopleth.plans.features.daily import daily_feature_matrix
from isopleth.plans.features.preprocessing import ScreeningThresholds, screen_features
from isopleth.schema import HORIZONS
from isopleth.sources.store import StoredTable
from isopleth.sources.tables import read_table
from tests import by_hand
from tests.support import (
    assert_tables_equal,
    get_test_data_dir,
    to_indexed_pandas,
    table,
)


@pytest.fixture(scope="module")
def daily(spark, learnable_dir):
    return read_table(spark, learnable_dir, "obs_daily")


@pytest.fixture(scope="module")
def days(learnable_dir):
    return by_hand.read_current_daily(learnable_dir)


@pytest.fixture(scope="module")
def splits(days):
    selectors = {"train": by_hand.training_part, "test": by_hand.held_out_part}
    return {
        split: by_hand.build_reference_examples(days, selector)
        for split, selector in selectors.items()
    }


def test_sample_data_examples_match_reference(spark):
    key_cols = ["station_id", "datetime"]
    data_dir = get_test_data_dir("sf0.01")
    matrix = to_indexed_pandas(daily_feature_matrix(spark, data_dir), *key_cols)
    expected = by_hand.build_reference_examples(
        by_hand.read_current_daily(data_dir)
    ).set_index(key_cols)
    assert matrix["target_5"].to_dict() == expected["target_5"].to_dict()
    assert matrix.notna().all(axis=None)


def test_screening_thresholds_are_configurable(spark):
    df = table(spark, "obs_daily", [{"dew": 1.0, "precip": 5.0}, {"dew": 3.0}])

    def get_verdicts(thresholds):
        return (
            to_indexed_pandas(screen_features(df, [], thresholds), "column_name")
            .verdict[["dew", "precip"]]
            .tolist()
        )

    assert get_verdicts(ScreeningThresholds()) == ["kept", "kept"]
    assert get_verdicts(ScreeningThresholds(max_null_pct=49, min_variance=1)) == [
        "constant",
        "missing",
    ]


def test_per_station_training_is_independent_and_isolates_failures(
    spark, daily, splits, tmp_path
):
    all_models = StoredTable(spark, str(tmp_path / "all"))
    overflow_df = daily.withColumn(
        "temp", F.expr("if(station_id = 4, temp * 1e153, temp)")
    )
    metrics = to_indexed_pandas(
        stations.train_per_station(deduplicate_observations(overflow_df), all_models),
        "station_id",
        "horizon",
    )
    assert metrics.index.tolist() == [
        (station_id, horizon) for station_id in (1, 2, 3) for horizon in HORIZONS
    ]
    assert [
        row.station_id
        for row in all_models.read().where("failure IS NOT NULL").collect()
    ] == [4]
    for (station_id, horizon), row in metrics.iterrows():
        y_train, y_test = (
            examples[examples.station_id == station_id][f"target_{horizon}"]
            for examples in splits.values()
        )
        assert (row.n_train, row.n_test) == (len(y_train), len(y_test))
        assert row.baseline_test_rmse == pytest.approx(
            by_hand.rmse(y_test - y_train.mean())
        )
        assert (
            row.train_rmse < row.baseline_train_rmse and row.test_mae <= row.test_rmse
        )
    assert metrics.test_rmse.mean() < metrics.baseline_test_rmse.mean()

    isolated_models = StoredTable(spark, str(tmp_path / "alone"))
    stations.train_per_station(
        deduplicate_observations(daily.where("station_id = 2")), isolated_models
    )
    station_df = deduplicate_observations(daily.where("station_id = 2"))
    batch_scores_df, isolated_scores_df = (
        stations.score_per_station(station_df, models)
        for models in (all_models, isolated_models)
    )
    assert_tables_equal(batch_scores_df, isolated_scores_df)
    labels = splits["train"].query("station_id == 2").set_index("datetime").target_5
    residuals = (
        to_indexed_pandas(
            isolated_scores_df.where("horizon = 5"), "datetime"
        ).predicted[labels.index]
        - labels
    )
    assert by_hand.rmse(residuals) == pytest.approx(metrics.train_rmse[2, 5])
