"""Salted joins that keep partitions balanced when the join key is skewed.

Each key's rows are distributed over as many salt values as there are tasks. The other side is replicated only for the
salts that actually occur for that key, so rare keys add no overhead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.frames import temp_column_name
from wattloom.tuning import task_count


def _salted(df: DataFrame, salt_by: Column | str) -> tuple[DataFrame, str]:
    salt = temp_column_name()
    return (
        df.withColumn(
            salt, F.pmod(F.hash(salt_by), F.lit(task_count(df.sparkSession)))
        ),
        salt,
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join with ``lookup_df``, which must be unique on ``key``. Reads ``df`` twice."""
    salted_df, salt = _salted(df, salt_by)
    lookup_with_salts_df = lookup_df.join(
        salted_df.groupBy(key).agg(F.collect_set(salt).alias(salt)), key
    )
    return salted_df.join(
        lookup_with_salts_df.withColumn(salt, F.explode(salt)), [key, salt], how
    ).drop(salt)


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: Column | str,
    *agg_exprs: str,
    having: str = "true"
) -> DataFrame:
    """Add ``agg_exprs`` computed per ``key`` to each row, keeping groups that meet ``having``. Reads ``df`` twice."""
    salted_df, salt = _salted(df, salt_by)
    aggregated_df = (
        salted_df.groupBy(key)
        .agg(*map(F.expr, agg_exprs), F.collect_set(salt).alias(salt))
        .filter(having)
    )
    return salted_df.join(
        aggregated_df.withColumn(salt, F.explode(salt)), [key, salt]
    ).drop(salt)
