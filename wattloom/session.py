"""Spark session setup, and helpers for running several Spark actions as one job."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RUNTIME_DEFAULTS = {
    # A reading takes about six bytes in Parquet, so Spark's minimum task sizes would leave most cores idle on all
    # but the largest inputs.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let AQE switch to a shuffled hash join, avoiding the sorts, when every partition on one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of cached plans by data volume, as it does for uncached plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Most aggregations have a key per day, far too many for Spark's small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # The steps of a job share much of their query plans, so let them reuse cached generated code.
    "spark.sql.codegen.useIdInClassName": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session, applying ``RUNTIME_DEFAULTS`` for options not set by ``config`` or the cluster.

    If ``master`` is omitted, it is taken from ``spark-submit``. Jobs never modify a session's configuration.
    """
    builder = SparkSession.builder.appName("wattloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            **(config or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "on a cluster, pass an output folder or set spark.checkpoint.dir"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
    return sc.getCheckpointDir()


def session_for_writes(spark: SparkSession) -> SparkSession:
    """Clone the session and enable shuffle file cleanup after each action, unless ``spark`` explicitly disables it.

    Spark otherwise keeps shuffle files until the next driver GC, so a job with many writes needs disk for all of them.
    """
    write_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    write_session.conf.set(
        _SHUFFLE_CLEANUP_KEY, spark.conf.get(_SHUFFLE_CLEANUP_KEY, "true")
    )
    return write_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Future]:
    """Run independent actions concurrently, and return their futures once all have completed."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def gather_results(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Return the results of ``run_concurrently``. If any action fails, raise once all have completed."""
    return [future.result() for future in run_concurrently(spark, *actions)]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
