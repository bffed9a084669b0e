"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from isopleth.catalog import JOBS
from isopleth.operators import dedup
from isopleth.plans.features.hourly import fill_readings, reading_features
from isopleth.sources.tables import read_table
from tests.support import get_test_data_dir

REPORT_JOBS = [
    name for name, job in JOBS.items() if job.__module__.startswith("isopleth.plans.")
]
EXPECTED_SHUFFLE_COUNTS = {
    "daily_feature_matrix": 1,
    "heatwave_events": 1,
    "monthly_temp_range": 1,
    "screen_columns": 1,
    "hourly_window_features": 1,
    "compact_features": 2,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def build_and_count_jobs(spark, job_group, build_fn):
    """Call ``build_fn`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = build_fn()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_python_udfs_non_equi_joins_and_unpartitioned_windows(
    spark, plan_of, name
):
    plan = plan_of(JOBS[name](spark, get_test_data_dir("sf0.001")))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(
        r"windowspecdefinition\(\w+#\w+ (ASC|DESC)", plan
    ), "a window has no partition"


def test_partial_dedup_precedes_shuffle_and_unused_columns_are_pruned(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(dedup, "MAX_ROWS_PER_STATION", 100)
    plan = plan_of(JOBS["heatwave_events"](spark, get_test_data_dir("sf0.001")))
    assert re.search(r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", plan)
    assert (
        "ReadSchema: struct<row_id:bigint,station_id:bigint,datetime:date,tempmax:double>"
        in plan
    )


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_shuffle_count_matches_expected(spark, plan_of, name):
    plan = plan_of(JOBS[name](spark, get_test_data_dir("sf0.001")))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.M))
        == EXPECTED_SHUFFLE_COUNTS[name]
    )


@pytest.mark.parametrize(
    "name", ["history_stats", "analogue_days", "deep_dive_captions"]
)
def test_skew_detection_runs_once_and_daily_table_is_scanned_twice(
    spark, plan_of, name
):
    """Each of the two tables is checked for skewed stations once, and each check triggers two Spark jobs."""
    result_df, n_jobs = build_and_count_jobs(
        spark, name, lambda: JOBS[name](spark, get_test_data_dir("sf0.001"))
    )
    assert len(re.findall(r"Location: .*obs_daily", plan_of(result_df))) == 2
    assert 0 < n_jobs <= 4


@pytest.mark.parametrize("name", ["analogue_days", "deep_dive_captions"])
def test_candidate_pools_are_not_shuffled_with_forecasts(spark, plan_of, name):
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput .*",
        plan_of(JOBS[name](spark, get_test_data_dir("sf0.001"))),
        re.M,
    )
    (pool_exchange,) = [exchange for exchange in exchanges if " pool#" in exchange]
    assert "issued_on" not in pool_exchange


@pytest.mark.parametrize("name", ["daily_feature_matrix", "compact_features"])
def test_no_predicate_spans_all_features(spark, plan_of, name):
    """With such a predicate, constraint propagation for a checkpoint or join would take Spark minutes."""
    assert "atleastnnonnulls" not in plan_of(
        JOBS[name](spark, get_test_data_dir("sf0.001"))
    )


def test_reading_features_codegen_stays_within_jit_method_size_limit(spark, plan_of):
    non_aqe_session = spark.newSession()
    non_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    features_df = reading_features(
        read_table(non_aqe_session, get_test_data_dir("sf0.001"), "obs_hourly"),
        block_rows=100,
    )
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", plan_of(features_df, "codegen")),
            )
        )
        <= 8000
    )


@pytest.mark.parametrize("job", [fill_readings, reading_features])
def test_windows_over_long_series_are_partitioned_by_block(spark, plan_of, job):
    plan = plan_of(
        job(
            read_table(spark, get_test_data_dir("sf0.01"), "obs_hourly"), block_rows=500
        )
    )
    assert re.search(
        r"windowspecdefinition\(station_id#\w+, _block#\w+, datetime", plan
    )
    assert not re.search(
        r"windowspecdefinition\(station_id#\w+, datetime#\w+ ASC", plan
    )


def test_split_series_gets_lookback_rows_and_positions_from_one_extra_scan(
    spark, plan_of
):
    """The extra scan reads only long series. A count and a sample (two jobs each) first set the block boundaries."""
    hourly_df = read_table(spark, get_test_data_dir("sf0.01"), "obs_hourly")
    result_df, n_jobs = build_and_count_jobs(
        spark, "cut series", lambda: reading_features(hourly_df, block_rows=500)
    )
    plan = plan_of(result_df)
    assert len(re.findall(r"Location: .*obs_hourly", plan)) == 2
    assert len(re.findall(r"PushedFilters:.*(In|EqualTo)\(station_id", plan)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 4
    assert "Join" not in plan
    assert 0 < n_jobs <= 4
