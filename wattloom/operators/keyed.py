"""Skew-resistant deduplication, ranking and upserts by key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of interleaved sequences used to generate IDs, so that no single task processes all rows.
_ID_BUCKETS = 4096


def keep_latest(rows: DataFrame, key_cols: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest ``order``, including its null values.

    Partial aggregation means each task shuffles at most one row per key, even for hot keys. Rows
    that tie on ``order`` must be exact duplicates.
    """
    order_expr = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    value_cols = [name for name in rows.columns if name not in key_cols]
    return rows.groupBy(*key_cols).agg(
        *(F.expr(f"max_by({name}, {order_expr}) AS {name}") for name in value_cols)
    )


def keep_latest_by_sorting(
    rows: DataFrame, group: Sequence[str], step: str, order: str
) -> DataFrame:
    """Like ``keep_latest``, keyed on ``group`` and a non-null ``step``, for rows already partitioned by ``group``.

    On such input an aggregate would hold every row in two hash maps. This needs one sort, which can be reused downstream.
    """
    is_last = (
        ~F.lead(step)
        .over(Window.partitionBy(*group).orderBy(step, order))
        .eqNullSafe(F.col(step))
    )
    key_cols = [*group, step]
    value_exprs = {
        name: F.when(F.isnotnull(order), F.col(name))
        for name in rows.columns
        if name not in key_cols
    }
    return (
        rows.withColumn("is_last", is_last)
        .filter("is_last")
        .drop("is_last")
        .withColumns(value_exprs)
    )


def top_n_per_key(
    rows: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1 in ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Upsert entire rows into ``existing`` and record the outcome in ``merge_action``. Both inputs need unique keys."""
    old_row = F.col("old_row")
    new_row = F.col("new_row")
    action = (
        F.when(new_row.isNull(), "kept")
        .when(old_row.isNull(), "inserted")
        .when(old_row.eqNullSafe(new_row), "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select(*key_cols, F.struct(*value_cols).alias("old_row"))
        .join(
            updates.select(*key_cols, F.struct(*value_cols).alias("new_row")),
            list(key_cols),
            "full",
        )
        .select(
            *key_cols,
            F.coalesce(new_row, old_row).alias("merged"),
            action.alias("merge_action"),
        )
        .select(*key_cols, "merged.*", "merge_action")
    )


def number_rows(
    rows: DataFrame,
    key_cols: Sequence[str],
    block_col: str,
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Number each key's rows from 1 by ``block_col`` and then ``order``, without shuffling a whole key to one task.

    Rows are numbered within each block, then offset by the cumulative row count of the preceding blocks.
    """
    block_window = Window.partitionBy(*key_cols).orderBy(block_col)
    sizes = rows.groupBy(*key_cols, block_col).count()
    offsets = sizes.select(
        *key_cols,
        block_col,
        (F.sum("count").over(block_window) - F.col("count")).alias("rows_before"),
    )
    return (
        rows.withColumn(
            name,
            F.row_number().over(
                Window.partitionBy(*key_cols, block_col).orderBy(*order)
            ),
        )
        .join(offsets, [*key_cols, block_col])
        .withColumn(name, F.col("rows_before") + F.col(name))
        .drop("rows_before")
    )


def with_new_ids(
    rows: DataFrame,
    key_cols: Sequence[str],
    name: str,
    existing_ids: DataFrame | None = None,
) -> DataFrame:
    """Add unique IDs in column ``name``, greater than all ``existing_ids``. Rows must be unique on ``key_cols``."""
    max_id = (
        F.lit(0)
        if existing_ids is None
        else existing_ids.selectExpr(f"coalesce(max({name}), 0)").scalar()
    )
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy("lane").orderBy(*key_cols))
        .cast("bigint")
        - 1
    )
    bucketed = rows.withColumn("lane", F.pmod(F.hash(*key_cols), _ID_BUCKETS))
    return bucketed.withColumn(
        name, max_id + 1 + F.col("lane") + index_in_bucket * _ID_BUCKETS
    ).drop("lane")


def with_negative_ids(
    rows: DataFrame, key_cols: Sequence[str], name: str, existing_ids: DataFrame
) -> DataFrame:
    """Like ``with_new_ids``, but assign negative IDs below all values in the single-column ``existing_ids``."""
    negated_ids = (
        existing_ids.toDF(name).filter(f"{name} < 0").selectExpr(f"-{name} AS {name}")
    )
    return with_new_ids(rows, key_cols, name, negated_ids).withColumn(
        name, -F.col(name)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
