"""Test the daily feature matrix against a row-by-row reference, and check preprocessing for data leakage."""

import re
import statistics

import numpy as np
import pandas as pd
from isopleth.operators.dedup import deduplicate_observations
from isopleth.plans.features.daily import (
    FEATURES,
    INDICATORS,
    MODEL_INPUTS,
    TARGETS,
    build_training_examples,
)
from isopleth.plans.features.preprocessing import Preprocessor, split_daily_train_test
from tests.awkward import make_seasonal_days
from tests.support import assert_tables_equal, day, table, collect_column


def compute_expected_feature(daily_pdf: pd.DataFrame, row_idx: int, name: str) -> float:
    """Compute the lag, difference, rolling statistic or target that the column name describes."""

    def get_value(measure, idx):
        return daily_pdf[measure][idx] if 0 <= idx < len(daily_pdf) else np.nan

    if name in TARGETS:
        return get_value("temp", row_idx + int(name[-1]))
    measure, kind, periods = re.fullmatch(
        r"([a-z]+)_(lag_|d|rolling_mean_|rolling_std_)(\d+)", name
    ).groups()
    if kind in ("lag_", "d"):
        lagged = get_value(measure, row_idx - int(periods))
        return lagged if kind == "lag_" else get_value(measure, row_idx) - lagged
    window = (
        daily_pdf[measure][max(0, row_idx - int(periods)) : row_idx].dropna().tolist()
    )
    if kind == "rolling_mean_":
        return statistics.fmean(window) if window else np.nan
    return statistics.stdev(window) if len(window) > 1 else np.nan


def test_feature_matrix_matches_reference(spark):
    rows = make_seasonal_days(1, 80, level=25)
    del rows[20:24]
    for name, null_indices in {
        "humidity": [0, 1, 30, 31, 32, 75],
        "temp": [40],
        "sunrise": [60],
        "conditions": [9],
    }.items():
        for idx in null_indices:
            rows[idx][name] = None
    null_dew_rows = [row | {"dew": None} for row in make_seasonal_days(2, 30, level=5)]
    superseded_rows = [rows[12] | {"temp": 99.0}, {"temp": 99.0}]
    daily_df = deduplicate_observations(
        table(
            spark,
            "obs_daily",
            superseded_rows + rows + null_dew_rows + make_seasonal_days(3, 12, level=5),
        )
    )
    matrix = (
        build_training_examples(daily_df)
        .toArrow()
        .to_pandas()
        .set_index("trend")
        .sort_index()
    )

    filled = pd.DataFrame(rows)
    filled[MODEL_INPUTS] = filled[MODEL_INPUTS].interpolate(limit_direction="both")
    filled["daylighthour"] = (filled["sunset"] - filled["sunrise"]) / pd.Timedelta(
        hours=1
    )
    names = [name for name in FEATURES if re.search(r"_d?\d+$", name)] + TARGETS
    expected = pd.DataFrame(
        [
            {name: compute_expected_feature(filled, row_idx, name) for name in names}
            for row_idx in filled.index
        ]
    ).dropna()

    assert (len(FEATURES), len(names)) == (270, 253)
    assert set(matrix["station_id"]) == {1}
    assert matrix.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(matrix[names], expected, atol=1e-9)
    sea_cloud = (
        expected["sealevelpressure_rolling_std_3"]
        * expected["cloudcover_rolling_std_3"]
    )
    np.testing.assert_allclose(matrix["sea_cloud"], sea_cloud)
    assert (
        matrix["conditions_clear"].tolist()
        == filled["conditions"][matrix.index].isin(["Clear", "CLEAR"]).tolist()
    )
    assert (
        matrix[[name for name in INDICATORS if name.startswith("icon")]]
        .sum(axis=1)
        .eq(1)
        .all()
    )


def test_feature_windows_do_not_cross_splits(spark):
    matrix = build_training_examples(
        split_daily_train_test(
            table(spark, "obs_daily", make_seasonal_days(1, 100, level=25))
        ),
        ["split"],
    )
    assert collect_column(matrix.select("datetime"), "datetime", "datetime") == [
        *map(day, [*range(7, 75), *range(87, 95)])
    ]


def test_preprocessor_does_not_leak_test_data(spark, tmp_path):
    train_rows = [
        {"humidity": float(n), "dew": 5.0, "icon": "ab"[n % 2]} for n in range(7)
    ] + [{"dew": 5.0}]
    test_rows = [{"dew": 1.0, "icon": "new"}, {"humidity": 100.0, "icon": "A"}]
    rows = [row | {"datetime": day(n)} for n, row in enumerate(train_rows + test_rows)]
    daily_df = split_daily_train_test(table(spark, "obs_daily", rows))
    preprocessor = Preprocessor.fit(daily_df.where("split = 'train'"), str(tmp_path))
    assert (preprocessor.numeric, preprocessor.categories) == (["humidity"], ["icon"])

    features_df = preprocessor.transform(daily_df)
    last_days_df = features_df.where(features_df.datetime >= day(7)).orderBy(
        "datetime", "feature"
    )
    assert [(row.feature, row.feature_value) for row in last_days_df.collect()] == [
        ("humidity", 6.0),
        ("humidity", 100.0),
        ("humidity", 100.0),
        ("icon_a", 1.0),
    ]
    assert_tables_equal(
        Preprocessor.load(spark, str(tmp_path)).transform(daily_df), features_df
    )
