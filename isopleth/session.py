"""Spark session setup and shared storage for intermediate results."""

import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Hashable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from isopleth.sources import files

# Exceptions raised by a failed Spark job. PySpark wraps only some JVM exceptions in its own classes.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Cluster and caller settings take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods larger than this, so wide feature stages should skip whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streams accept arbitrarily late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_CONCURRENT_STEPS = 10
# Minimum interval between forced GCs for shuffle file cleanup, and the maximum fraction of time spent on them.
SWEEP_SECONDS, MAX_SWEEP_SHARE = 5, 0.03
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of that setting's previous values. The last concurrent step to finish restores the original.
_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_cleanup_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. Leave ``master`` to spark-submit on a cluster."""
    builder = SparkSession.builder.appName("isopleth").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a session in local mode may go without the setting; it gets a temporary folder that goes when it ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="isopleth-")
        files.delete_on_exit(spark, shared_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for the output of one run."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it finishes instead of waiting for the next JVM garbage collection."""
    with _cleanup_lock:
        previous_values = _cleanup_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_values.pop())


@contextmanager
def sweeping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Trigger JVM garbage collection periodically, since Spark only deletes RDD shuffle files after a GC.

    Spark ML uses RDD shuffles, which ``releasing_shuffles`` does not cover.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        interval = SWEEP_SECONDS
        while not stop_event.wait(interval):
            start_time = time.monotonic()
            spark._jvm.System.gc()
            interval = max(
                SWEEP_SECONDS, (time.monotonic() - start_time) / MAX_SWEEP_SHARE
            )

    gc_thread = threading.Thread(
        target=run_periodic_gc, name="shuffle-sweeper", daemon=True
    )
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


def stage_as_parquet(
    df: DataFrame,
    partition_by: Sequence[str] | None = None,
    compression: str | None = None,
    base_dir: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet in the shared directory and read it back. The files are deleted on application exit.

    Unlike a checkpoint, the table has accurate size statistics and supports column pruning, which suits iterative jobs
    and large intermediate results. Upstream shuffle files are released immediately, since they are not read again.
    To delete the table earlier, pass a temporary directory as ``base_dir``.
    """
    spark = df.sparkSession
    path = f"{base_dir or get_shared_dir(spark)}/stage-{uuid.uuid4().hex}"
    with releasing_shuffles(spark):
        df.write.parquet(path, partitionBy=partition_by, compression=compression)
    files.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession,
    *steps: Callable[[], object],
    at_once: int = MAX_CONCURRENT_STEPS,
) -> list:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster, and return their results.

    The threads inherit the caller's job group and tags, so cancelling the caller's jobs also cancels theirs.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently_by_key(
    spark: SparkSession,
    step: Callable,
    keys: Sequence[Hashable],
    at_once: int = MAX_CONCURRENT_STEPS,
) -> dict:
    """Call ``step(key)`` for each key using ``run_concurrently`` and return the results by key."""
    return dict(
        zip(
            keys,
            run_concurrently(
                spark, *(partial(step, key) for key in keys), at_once=at_once
            ),
        )
    )
