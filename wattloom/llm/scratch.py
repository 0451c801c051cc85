"""Intermediate tables in the shared checkpoint directory. They truncate lineage and survive executor loss."""

import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wattloom.session import get_checkpoint_dir

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last thread exits the context. An explicit session setting is preserved."""
    with _cleanup_lock:
        if (
            is_managed := _cleanup_ref_counts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _cleanup_lock:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


class ScratchDir:
    """A unique directory under ``spark.checkpoint.dir``. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
        )

    def save(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as Parquet, clean up its upstream shuffle files, and return a DataFrame that reads it back.

        The ``partition_by`` columns come last in the result, and filters on them benefit from partition pruning.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with _shuffle_cleanup_enabled(self._spark):
            df.write.parquet(path, partitionBy=partition_by or None)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def save(df: DataFrame) -> DataFrame:
    """Materialize a table that backs a returned DataFrame. It persists until the checkpoint directory is cleaned up."""
    return ScratchDir(df.sparkSession).save(df)
