"""Clean and deduplicate raw reports to one row per day for each zone or grid."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.columns import (
    GRID_KEY,
    GRID_DAY_KEY,
    MEASURES,
    SERIES_KEY,
    SERIES_DAY_KEY,
    WEATHER_FEATURES,
)
from wattloom.functions.text import finite_or_null, strip
from wattloom.operators.coverage import DAY_BLOCK, get_date_extent, all_rows_mask_expr
from wattloom.operators.keyed import keep_latest, keep_latest_by_sorting
from wattloom.operators.salting import GridSalts, Reduction
from wattloom.tuning import hint_hash_join


def with_stripped_names(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``zone_name`` and strip whitespace from the remaining names."""
    # coalesce marks the column non-nullable. Otherwise Spark would re-evaluate strip for every join's null check.
    return df.filter("zone_name IS NOT NULL").withColumn(
        "zone_name", F.coalesce(strip(F.col("zone_name")), F.lit(""))
    )


def normalize_reports(raw_reports: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Strip zone names, drop rows with a null name or date, and set non-finite measures to null. Duplicates are kept."""
    return with_stripped_names(raw_reports.filter("obs_date IS NOT NULL")).select(
        *SERIES_DAY_KEY,
        "reading_id",
        *passthrough_cols,
        *(finite_or_null(F.col(name)).alias(name) for name in MEASURES),
    )


def filter_known_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep rows whose grid and zone name exactly match a configured zone."""
    return df.join(zones.select(*SERIES_KEY), SERIES_KEY)


def get_latest_reports(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the report with the highest ``reading_id`` per known zone and day, even if its measures are null."""
    return filter_known_zones(keep_latest(reports, SERIES_DAY_KEY, "reading_id"), zones)


def get_latest_reports_by_series(
    reports: DataFrame, zones: DataFrame, **leading_sort_cols: Column
) -> DataFrame:
    """Like ``get_latest_reports``, but partitioned by series and sorted by series and date within each partition.

    Duplicates are rare, so deduplication reuses the shuffle that the downstream step needs instead of adding one.
    ``leading_sort_cols`` must be derived from series and date. They are added as columns and come first in the sort order.
    """
    partitioned = reports.repartition(*SERIES_KEY).withColumns(leading_sort_cols)
    latest_reports = keep_latest_by_sorting(
        partitioned, [*leading_sort_cols, *SERIES_KEY], "obs_date", "reading_id"
    )
    return filter_known_zones(latest_reports, hint_hash_join(zones))


def get_latest_reports_with_weather(
    reports: DataFrame, zones: DataFrame, weather: DataFrame, salts: GridSalts
) -> DataFrame:
    """Like ``get_latest_reports``, joined to each day's latest ``weather`` report. Each table is shuffled once."""
    deduplicate = partial(keep_latest_by_sorting, step="zone_name", order="reading_id")
    return filter_known_zones(
        join_latest_weather(reports, deduplicate, weather, salts), hint_hash_join(zones)
    )


def _normalize_weather_reports(weather: DataFrame) -> DataFrame:
    return weather.filter("obs_date IS NOT NULL").select(
        *GRID_DAY_KEY,
        "weather_id",
        *(finite_or_null(F.col(name)).alias(name) for name in WEATHER_FEATURES),
    )


def get_latest_weather(weather: DataFrame) -> DataFrame:
    """Return the report with the highest ``weather_id`` per grid and day, with non-finite values set to null."""
    return keep_latest(_normalize_weather_reports(weather), GRID_DAY_KEY, "weather_id")


def join_latest_weather(
    zone_rows: DataFrame, reduce_fn: Reduction, weather: DataFrame, salts: GridSalts
) -> DataFrame:
    """Reduce ``zone_rows`` to one row per series and day, and left join the latest weather report for that day."""

    def deduplicate(reports: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return keep_latest_by_sorting(
            reports, group_cols, "obs_date", "weather_id"
        ).drop("weather_id")

    return salts.join_reduced(
        zone_rows,
        reduce_fn,
        _normalize_weather_reports(weather),
        deduplicate,
        GRID_DAY_KEY,
        "left",
    )


def sure_weather(weather: DataFrame) -> DataFrame:
    """Build a bitmask per grid and ``block`` of the days on which every report has all weather values."""
    cleaned = weather.filter("obs_date IS NOT NULL").withColumns(
        {name: finite_or_null(F.col(name)) for name in WEATHER_FEATURES}
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in WEATHER_FEATURES)
    return cleaned.groupBy(*GRID_KEY, F.expr(DAY_BLOCK).alias("block")).agg(
        F.expr(all_rows_mask_expr(is_complete)).alias("mask")
    )


def count_expected_zones(zones: DataFrame) -> DataFrame:
    """Count the zones that each grid must report, as ``zones_expected``."""
    return zones.groupBy(*GRID_KEY).agg(F.count("*").alias("zones_expected"))


def get_grid_spans(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each grid's ``first_date`` and ``last_date`` with a report from any known zone."""
    return (
        filter_known_zones(get_date_extent(reports, SERIES_KEY), zones)
        .groupBy(*GRID_KEY)
        .agg(
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
        )
    )


def get_zone_spans(reports: DataFrame, zones: DataFrame, salts: GridSalts) -> DataFrame:
    """Replicate ``get_grid_spans`` for every zone, so daily rows can join on the series key and avoid grid key skew."""
    return salts.join(
        zones.select(*SERIES_KEY), get_grid_spans(reports, zones), GRID_KEY
    )
