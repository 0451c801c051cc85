"""Helpers for adding annotation columns to a DataFrame of documents."""

import uuid
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.llm.text import CHUNK_BYTES, iter_chunks
from wattloom.tuning import retain_freed_memory

Annotations = Mapping[str, np.ndarray | pa.Array]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of a string or binary column."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def annotate(
    docs: DataFrame,
    annotator: Callable[[pa.Array], Annotations],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``ddl`` without a shuffle, calling ``annotator`` on text chunks of about ``chunk_bytes``."""
    schema = arrow_schema(ddl)

    @F.arrow_udf(ddl)
    def compute_annotations(texts: pa.Array) -> pa.Array:
        retain_freed_memory()
        batches = [
            pa.record_batch(annotator(texts[rows]), schema)
            for rows in iter_chunks(texts, chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Wrap the UDF in a generator so it runs once. In a projection, Spark would copy it into every downstream filter.
    return docs.drop(*schema.names).select(
        "*", F.inline(F.array(compute_annotations(F.make_valid_utf8(text_or_empty()))))
    )


def allow_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Hide an aggregate's partitioning by ``key``, which would otherwise stop Spark splitting hot keys in a join."""
    return aggregated_df.withColumn(key, F.explode(F.array(key)))


def join_annotations(
    docs: DataFrame, key: Column, annotations_df: DataFrame, on: str
) -> DataFrame:
    """Left join ``annotations_df`` to the documents, matching its ``on`` column to ``key``.

    ``annotations_df`` should be materialized or wrapped in ``allow_skew_join``, since many documents may share a key.
    """
    join_key = temp_column_name()
    annotations_df = annotations_df.withColumnRenamed(on, join_key)
    keyed_df = docs.withColumn(join_key, key).drop(
        *(column for column in annotations_df.columns if column != join_key)
    )
    return keyed_df.join(annotations_df, join_key, "left").drop(join_key)


def join_annotations_by_text(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left join annotations that have one row per distinct text, using the text's ``digest`` as the join key."""
    return join_annotations(docs, digest(text_or_empty()), annotations_df, "digest")


def filter_by_annotations(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Keep rows whose annotations satisfy ``condition``, preserving all input columns even if their names collide."""
    wrapped_df = docs.select("text", F.struct("*").alias("document"))
    return operator(wrapped_df).where(condition).select("document.*")
