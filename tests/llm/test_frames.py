import pyarrow as pa
from pyspark.sql import functions as F

from isopleth.llm import frames
from isopleth.llm.tasks import text_slices, rebatch_by_group, sanitized_text


def test_join_lookup_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS topic"
    )
    lookup_df = session.range(-1, 100).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = frames.join_lookup(
        skewed_df, F.col("topic"), lookup_df, spread_by=F.col("id")
    )
    count_exprs = F.count("*").alias("n"), F.count("twice").alias("found")
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(*count_exprs).collect()
    )
    assert sum(row.n for row in partition_counts) == 30_000
    assert sum(row.found for row in partition_counts) == 10_066
    assert max(row.n for row in partition_counts) < 6_000


def test_fits_broadcast_accounts_for_row_width(spark):
    assert frames.fits_broadcast(spark.range(40))
    assert not frames.fits_broadcast(spark.range(40).selectExpr("repeat('x', 1000000)"))


def test_text_slices_do_not_split_texts():
    texts = pa.array(["aa", "", "b" * 20, "c", "dd"])
    assert [texts[text_slice].to_pylist() for text_slice in text_slices(texts, 4)] == [
        ["aa", "", "b" * 20],
        ["c", "dd"],
    ]


def test_rebatch_does_not_split_groups_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2, 2, 2], [3, 4, 4])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"], 2)
    ]
    assert rebatched_keys == [[1, 1], [2, 2, 2, 2, 2, 3], [4, 4]]


def test_sanitized_text_replaces_invalid_utf8(spark):
    # Synthetic input with a deliberately invalid UTF-8 byte.
    assert (
        spark.sql("SELECT string(unhex('61FF62')) AS text")
        .select(sanitized_text())
        .first()
        .text
        == "a�b"
    )
