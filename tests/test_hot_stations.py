"""Test that salting distributes a skewed station's rows across tasks without changing the results."""

import re

import pytest
from pyspark.sql import functions as F

from isopleth.catalog import JOBS
from isopleth.operators import dedup, joins
from isopleth.operators.joins import HotKeys, join_to_stations
from isopleth.specs import load_sql_spec
from tests.support import assert_tables_equal, run_sql, collect_column

SALTED_LOOKUPS = [
    "comfort_scores",
    "explain_day",
    "forecast_day_lookup",
    "encode_categories",
    "preprocess_train_test",
]


@pytest.fixture(autouse=True)
def small_limits(monkeypatch):
    monkeypatch.setattr(dedup, "MAX_ROWS_PER_STATION", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_STATIONS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)


@pytest.fixture
def unaided(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("name", SALTED_LOOKUPS)
def test_lookups_salt_hot_keys_without_aqe_or_auto_broadcast(
    unaided, awkward_dir, capsys, name
):
    result_df = JOBS[name](unaided, awkward_dir)
    result_df.explain()
    assert re.search(r"Exchange hashpartitioning\(.*_salt", capsys.readouterr().out)
    assert_tables_equal(result_df, run_sql(load_sql_spec(JOBS[name]), awkward_dir))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_distributes_hot_key_across_partitions(unaided, how):
    skewed_df = unaided.range(3000).selectExpr(
        "id AS row_id", "5000000000 + if(id < 2000, 0, id) AS station_id"
    )
    assert list(HotKeys.among(skewed_df, "row_id").n_salts) == [5_000_000_000]

    joined_df = join_to_stations(
        skewed_df, skewed_df.select("station_id").distinct(), how
    )
    partition_sizes = collect_column(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 600
