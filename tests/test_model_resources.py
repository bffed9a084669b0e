"""Test the disk, memory and compute usage of training and scoring. The daily observations are synthetic."""

import time
from contextlib import ExitStack
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from isopleth.models import stations
from isopleth.session import releasing_shuffles
from tests.awkward import make_seasonal_days
from tests.support import table


@pytest.fixture(scope="module")
def days(spark):
    return table(
        spark,
        "obs_daily",
        [
            row
            for n in range(1, 7)
            for row in make_seasonal_days(n, 30 + 10 * n, 20 + n)
        ],
    )


def test_overlapping_contexts_restore_shuffle_cleanup_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(releasing_shuffles(spark))
        second.enter_context(releasing_shuffles(spark))
        first.close()
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_stumps_match_exhaustive_search_with_fewer_gain_evaluations():
    rng = np.random.default_rng(3)
    x = np.tile(rng.normal(size=(300, 50)).round(1), 2)
    labels = 3 * x[:, 7] + np.sin(2 * x[:, 20]) + rng.normal(size=300)
    learner = stations.StumpLearner(x)
    evaluation_counts = []
    compute_gains = learner._gains
    learner._gains = lambda centred, features: evaluation_counts.append(
        len(features)
    ) or compute_gains(centred, features)
    stumps = learner.boost(labels)
    assert len(stumps) == stations.N_TREES and sum(evaluation_counts) < 0.4 * x.shape[
        1
    ] * len(stumps)
    for feature, threshold, left_value, right_value in stumps:
        gains = compute_gains(labels - labels.mean(), np.arange(x.shape[1]))
        best_feature, split_idx = np.unravel_index(gains.argmax(), gains.shape)
        assert (feature, threshold) == (
            best_feature,
            np.sort(x[:, best_feature])[split_idx],
        )
        labels = labels - np.where(x[:, feature] <= threshold, left_value, right_value)
