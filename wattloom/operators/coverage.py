"""Date coverage and gap detection per key, using bitmasks.

A set of days is stored as one 64-bit mask per 64-day block. Masks are partially aggregated with ``bit_or`` before
the shuffle, so seven years of data reduce to forty rows per key, regardless of the number of zones, revisions and
duplicates. Masks are exact, and smaller than a distinct-count sketch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_DAYS = 64
DAY_BLOCK = "shiftright(unix_date(obs_date), 6)"
DAY_BIT = "shiftleft(1L, unix_date(obs_date) & 63)"


def all_rows_mask_expr(condition: str) -> str:
    """Return a SQL aggregate for the mask of days in a block on which every row satisfies ``condition``."""
    return f"bit_or(if({condition}, {DAY_BIT}, 0L)) & ~bit_or(if({condition}, 0L, {DAY_BIT}))"


def build_day_masks(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the ``mask`` of ``obs_date`` values, date range, row count and ``aggregates`` per key and block."""
    return df.groupBy(*key, F.expr(DAY_BLOCK).alias("block")).agg(
        F.expr(f"bit_or({DAY_BIT}) AS mask"),
        F.expr("min(obs_date) AS first_date"),
        F.expr("max(obs_date) AS last_date"),
        F.expr("count(*) AS row_count"),
        *aggregates,
    )


def _extent_aggregates() -> list[Column]:
    return [
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
        F.expr("sum(row_count) AS row_count"),
    ]


def merge_masks(masks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge masks per ``key`` and block, e.g. to combine a grid's zones, or stored masks with new ones."""
    return masks.groupBy(*key, "block").agg(
        F.expr("bit_or(mask) AS mask"), *_extent_aggregates()
    )


def with_presence(
    days: DataFrame, masks: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name``, true if the row's ``obs_date`` is set in the merged ``masks`` for its key."""
    join_key = [*key, "block"]
    joined = days.withColumn("block", F.expr(DAY_BLOCK)).join(
        masks.select(*join_key, "mask"), join_key, "left"
    )
    return joined.selectExpr(
        "* EXCEPT (block, mask)", f"(coalesce(mask, 0L) & {DAY_BIT}) != 0 AS {name}"
    )


def summarize_coverage(masks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key with ``first_date``, ``last_date``, ``row_count``, ``day_count`` and a ``masks`` map."""
    return (
        merge_masks(masks.filter("block IS NOT NULL"), key)
        .groupBy(*key)
        .agg(
            *_extent_aggregates(),
            F.expr("sum(bit_count(mask)) AS day_count"),
            F.expr("map_from_entries(collect_list(struct(block, mask))) AS masks"),
        )
    )


def explode_date_range(
    df: DataFrame, start_date: Column | str, end_date: Column | str
) -> DataFrame:
    """Explode each row into one per ``obs_date`` from ``start_date`` through ``end_date``, dropping empty ranges."""
    start = F.unix_date(start_date)
    end = F.unix_date(end_date)
    exploded = df.withColumn(
        "obs_date", F.explode(F.when(start <= end, F.sequence(start, end)))
    )
    return exploded.withColumn("obs_date", F.date_from_unix_date("obs_date"))


def find_missing_days(
    coverage: DataFrame, start_date: Column | str, end_date: Column | str
) -> DataFrame:
    """Explode ``summarize_coverage`` rows into one per missing ``obs_date`` from ``start_date`` through ``end_date``.

    If ``masks`` is null, e.g. after an outer join, every day is missing. Fully covered blocks are never exploded.
    """
    return (
        coverage.withColumns(
            {"from_day": F.unix_date(start_date), "to_day": F.unix_date(end_date)}
        )
        .filter("from_day <= to_day")
        .selectExpr(
            "*",
            "explode(sequence(shiftright(from_day, 6), shiftright(to_day, 6))) AS block",
        )
        .selectExpr(
            "* EXCEPT (masks)", "coalesce(try_element_at(masks, block), 0L) AS mask"
        )
        .filter("bit_count(mask) < 64")
        .selectExpr(
            "*",
            "explode(sequence(greatest(from_day, block * 64), least(to_day, block * 64 + 63))) AS day",
        )
        .filter("bit_get(mask, day & 63) = 0")
        .selectExpr(
            "* EXCEPT (from_day, to_day, block, mask, day)",
            "date_from_unix_date(day) AS obs_date",
        )
    )


def with_run_id(days: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a ``run`` id shared by a key's consecutive days (gaps and islands). Days must be unique per key."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy("obs_date"))
    return days.withColumn("run", F.unix_date("obs_date") - row_number)


def collapse_date_runs(days: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collapse each key's consecutive days into ranges with ``start_date``, ``end_date`` and ``day_count``."""
    return (
        with_run_id(days, key)
        .groupBy(*key, "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
        )
        .drop("run")
    )


def get_date_extent(
    df: DataFrame, key: Sequence[str], date_column: str = "obs_date"
) -> DataFrame:
    """Return each key's ``row_count`` and the ``first_date`` and ``last_date`` of ``date_column``."""
    return df.groupBy(*key).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"min({date_column}) AS first_date"),
        F.expr(f"max({date_column}) AS last_date"),
    )
