"""Helpers that tune a physical plan without changing its result."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TINY_TABLE_BYTES = 2**20


def task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return the configured shuffle partition count, raised if needed to give each core ``tasks_per_core`` tasks."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, tasks_per_core * spark.sparkContext.defaultParallelism
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For a plain scan, this is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is estimated to be tiny, regardless of the session's broadcast threshold."""
    return (
        rows.hint("broadcast") if estimated_bytes(rows) <= _TINY_TABLE_BYTES else rows
    )


def hint_hash_join(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with one row per series, to avoid sorting the daily side of the join."""
    return rows.hint("shuffle_hash")


def repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Repartition ``documents`` to parse them on all cores when there are fewer input files than cores."""
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    # Count in the JVM, because fetching a large table's file names takes one Py4J call per file.
    num_files = len(documents._jdf.inputFiles())
    return documents.repartition(num_cores) if 0 < num_files < num_cores else documents


def with_columns_computed_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns through a one-row generator, so that Spark does not inline them into downstream filters."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def retain_freed_memory() -> None:
    """Stop a task's allocator from returning medium-sized arrays to the OS, which causes repeated page faults.

    glibc retains freed blocks up to the size of the largest block freed so far, as long as that is below 32 MiB.
    """
    np.empty(31 * 2**20, np.uint8)
