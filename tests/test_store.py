"""Tests that StoredTable writes are atomic and do not lose existing data."""

import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isopleth.session import materialize, get_shared_dir, new_work_dir
from isopleth.sources import files
from isopleth.sources.store import STATION_PARTITION_EXPR, MAX_CHANGE_SETS, StoredTable
from tests.support import collect_column


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_reader_keeps_its_snapshot_after_replace(spark, stored):
    snapshot_df = stored.replace(spark.range(3)).read()
    stored.replace(stored.read().where("id > 1"))
    assert (snapshot_df.count(), stored.read().count()) == (3, 1)


def test_failed_write_leaves_table_unchanged(spark, stored):
    stored.replace(spark.range(3))
    failing_df = spark.range(0, 8, numPartitions=4).select(
        F.expr("if(id = 7, raise_error('disk full'), id) AS id")
    )
    for write_fn in (
        stored.replace,
        stored.append,
        lambda df: stored.upsert(df, ["id"]),
    ):
        with pytest.raises(PySparkException):
            write_fn(failing_df)
    assert collect_column(stored.read(), "id", "id") == [0, 1, 2]


def test_append_matches_columns_by_name_and_adds_new_columns_last(spark, stored):
    stored.append(spark.createDataFrame([(1, "a")], "id long, kind string"))
    stored.append(spark.createDataFrame([(0.5, 2)], "extra double, id long"))
    assert [tuple(row) for row in stored.read().orderBy("id").collect()] == [
        (1, "a", None),
        (2, None, 0.5),
    ]


def test_interrupted_append_keeps_rows_already_visible_to_streams(
    spark, stored, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(stored, "_list_appended", lambda: None)
        stored.append(spark.range(2))
    assert stored.read().count() == 2
    assert collect_column(stored.append(spark.range(2, 3)).read(), "id", "id") == [
        0,
        1,
        2,
    ]


def test_compacts_appends_at_change_set_limit(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path), STATION_PARTITION_EXPR)
    for _ in range(MAX_CHANGE_SETS):
        stored.append(spark.range(1).toDF("station_id")).compact()
    assert (stored.read().count(), len(stored.read().inputFiles())) == (
        MAX_CHANGE_SETS,
        1,
    )


def test_start_from_leaves_source_files_unmodified(spark, stored, tmp_path):
    source_dir = tmp_path / "delivered"
    spark.range(2).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    stored.start_from(str(source_dir)).append(spark.range(2, 3)).start_from(
        str(source_dir)
    )
    assert stored.replace(stored.read()).read().count() == 3
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


@pytest.mark.parametrize(
    "n_keys", [12, 60_000], ids=["bulk rewritten", "changes combined"]
)
def test_upserts_match_dict_update_semantics(spark, stored, n_keys):
    rng, expected = random.Random(3), {key: [key] for key in range(12)}
    stored.replace(spark.range(n_keys).selectExpr("id AS key", "id AS value"))
    for version in range(MAX_CHANGE_SETS + 2):
        updates = {
            key: [version] * rng.randrange(3) for key in rng.sample(range(-2, 12), 4)
        }
        df = spark.createDataFrame(
            [(k, v) for k, values in updates.items() for v in values],
            "key long, value long",
        )
        stored.upsert(
            df,
            ["key"],
            scope=spark.createDataFrame([(key,) for key in updates], "key long"),
        )
        expected |= updates
    actual = sorted(map(tuple, stored.read().where("key < 12").collect()))
    assert actual == sorted(
        (key, value) for key, values in expected.items() for value in values
    )
    assert stored.read().where("key >= 12").count() == n_keys - 12


def test_create_file_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "note")
    files.create_file(spark, path, b"first")
    with pytest.raises(FileExistsError):
        files.create_file(spark, path, b"second")
    assert files.read_bytes(spark, path) == b"first"


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert new_work_dir(spark, "x").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster)
