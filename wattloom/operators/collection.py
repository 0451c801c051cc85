"""Incremental demand ingestion: plan the days to fetch, validate the responses and track the remaining gaps."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.columns import (
    GRID_KEY,
    GRID_DAY_KEY,
    MEASURES,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from wattloom.functions.dates import format_day_first
from wattloom.operators.coverage import (
    get_date_extent,
    build_day_masks,
    explode_date_range,
    merge_masks,
    find_missing_days,
    with_presence,
)
from wattloom.operators.keyed import keep_latest, union_by_name
from wattloom.operators.readings import filter_known_zones, count_expected_zones
from wattloom.operators.salting import GridSalts

LEDGER_KEY = ["grid_id", "gap_date"]


class CollectionDays(NamedTuple):
    """State of a collection run: previously observed day masks, days probed, complete days found and remaining gaps."""

    stored: DataFrame
    probed: DataFrame
    found: DataFrame
    ledger: DataFrame


def build_observed_masks(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Build masks of observed days. A day is observed if a known zone reported a non-null demand."""
    return filter_known_zones(
        build_day_masks(reports.filter("demand_mw IS NOT NULL"), SERIES_KEY), zones
    ).drop("zone_name")


def get_open_days(spans: DataFrame, grids: DataFrame) -> DataFrame:
    """Return each grid's days after its ``last_date`` through its ``today``. Older gaps are not requested again."""
    ranges = spans.select(*GRID_KEY, "last_date").join(
        grids.select(*GRID_KEY, "today"), GRID_KEY
    )
    return explode_date_range(ranges, F.date_add("last_date", 1), "today").drop("today")


def filter_after_last_dates(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep rows dated after their grid's ``last_date`` watermark. Grids without a watermark keep all rows."""
    watermarks = spans.selectExpr("grid_id AS span_grid", "last_date AS span_end")
    return rows.join(
        watermarks, F.expr("grid_id = span_grid AND obs_date <= span_end"), "left_anti"
    )


def build_probe_plan(days: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build a request for each day from ``get_open_days``, flagging days that an earlier run found unpublished."""
    days_with_status = days.join(
        ledger.withColumnRenamed("gap_date", "obs_date"), GRID_DAY_KEY, "left"
    )
    return days_with_status.select(
        *GRID_KEY,
        F.col("obs_date").alias("probe_date"),
        F.col("last_date").alias("latest_date"),
        format_day_first(F.col("obs_date")).alias("request_text"),
        F.col("gap_status").eqNullSafe("not_yet_available").alias("was_pending"),
    )


def _flag_placeholders(page_rows: DataFrame, floor_mw: float) -> DataFrame:
    """Flag all rows of pages whose maximum demand is below ``floor_mw``. One plausible row validates the whole page."""
    return page_rows.withColumn(
        "is_placeholder",
        F.max("demand_mw").over(Window.partitionBy("page_id")) < floor_mw,
    )


def get_published_readings(page_rows: DataFrame, floor_mw: float) -> DataFrame:
    """Return the row from the latest non-placeholder page for each zone and day."""
    valid_rows = _flag_placeholders(page_rows, floor_mw).filter("NOT is_placeholder")
    return keep_latest(
        valid_rows.select(*SERIES_DAY_KEY, "page_id", *MEASURES),
        SERIES_DAY_KEY,
        "page_id",
    )


def count_zones_per_day(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Count ``zones_found`` and ``zones_expected`` per grid and day. ``readings`` must be unique per zone and day."""
    return (
        readings.groupBy(*GRID_DAY_KEY)
        .agg(F.count("*").alias("zones_found"))
        .join(count_expected_zones(zones), GRID_KEY)
    )


def find_complete_days(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the days on which every zone of the grid has a reading."""
    return count_zones_per_day(readings, zones).filter("zones_found = zones_expected")


def filter_to_complete_days(
    readings: DataFrame, zones: DataFrame, salts: GridSalts
) -> DataFrame:
    """Keep the readings for the days returned by ``find_complete_days``."""
    return salts.join(
        readings, find_complete_days(readings, zones), GRID_DAY_KEY
    ).select(*SERIES_DAY_KEY, *MEASURES)


def filter_to_recovered_days(
    recovered: DataFrame, zones: DataFrame, salts: GridSalts, floor_mw: float
) -> DataFrame:
    """Keep rows from retried pages for days that have demand for every zone and are not just placeholders."""
    valid_rows = filter_known_zones(recovered.filter("demand_mw IS NOT NULL"), zones)
    days = (
        summarize_day_completeness(valid_rows, zones, floor_mw)
        .filter("verdict = 'complete'")
        .select(*GRID_DAY_KEY)
    )
    return salts.join(valid_rows, days, GRID_DAY_KEY).select(*SERIES_DAY_KEY, *MEASURES)


def superseding(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return the rows of ``updates`` to upsert into ``target``, resolving conflicts by source (``taken_from``).

    Between landed reports (source ``stored``), the highest id takes precedence. A report always replaces a row from
    a daily page, but replaces a backfilled row only if it landed later. An export never replaces a row from a page.
    No-op updates are dropped.
    """
    compare_columns = [*MEASURES, "taken_from"]
    has_changed = (
        "("
        + " OR ".join(
            f"{name} IS DISTINCT FROM held.{name}" for name in compare_columns
        )
        + ")"
    )
    if "reading_id" in updates.columns:
        update_condition = f"""CASE held.taken_from
            WHEN 'stored' THEN reading_id > held.reading_id OR reading_id = held.reading_id AND {has_changed}
            WHEN 'page' THEN true
            ELSE landed_at > held.landed_at END"""
    else:
        update_condition = f"{has_changed} AND (taken_from != 'export' OR held.taken_from IN ('stored', 'export'))"
    existing = target.select(
        *SERIES_DAY_KEY,
        F.struct("reading_id", "landed_at", *compare_columns).alias("held"),
    )
    return (
        updates.join(existing, SERIES_DAY_KEY, "left")
        .filter(f"held IS NULL OR {update_condition}")
        .drop("held")
    )


def classify_fetched_days(
    pages: DataFrame, page_rows: DataFrame, zones: DataFrame, floor_mw: float
) -> DataFrame:
    """Assign each fetched day a ``verdict`` based on its pages: accepted, incomplete, placeholder or no_table."""
    page_counts = pages.groupBy(*GRID_DAY_KEY).agg(
        F.count_distinct("page_id").alias("page_count")
    )
    parsed_counts = (
        _flag_placeholders(page_rows, floor_mw)
        .groupBy(*GRID_DAY_KEY)
        .agg(
            F.expr(
                "count(DISTINCT page_id) FILTER (WHERE is_placeholder) AS placeholder_pages"
            ),
            F.expr(
                "count(DISTINCT zone_name) FILTER (WHERE NOT is_placeholder) AS zones_found"
            ),
        )
    )
    verdict = (
        F.when(F.expr("zones_found > 0 AND zones_found = zones_expected"), "accepted")
        .when(F.expr("zones_found > 0"), "incomplete")
        .when(F.expr("placeholder_pages > 0"), "placeholder")
        .otherwise("no_table")
    )
    return (
        page_counts.join(parsed_counts, GRID_DAY_KEY, "left")
        .join(count_expected_zones(zones), GRID_KEY, "left")
        .fillna(0, ["placeholder_pages", "zones_found", "zones_expected"])
        .withColumn("verdict", verdict)
    )


def summarize_day_completeness(
    readings: DataFrame, zones: DataFrame, floor_mw: float
) -> DataFrame:
    """Sum current readings per grid and day, and assign a ``verdict`` of complete, incomplete or placeholder."""
    daily_totals = readings.groupBy(*GRID_DAY_KEY).agg(
        F.count("demand_mw").alias("zones_reported"),
        F.max("demand_mw").alias("highest_mw"),
        *(F.sum(name).alias(name) for name in MEASURES),
    )
    verdict = (
        F.when(F.expr("zones_reported < zones_expected"), "incomplete")
        .when(F.col("highest_mw") < floor_mw, "placeholder")
        .otherwise("complete")
    )
    return daily_totals.join(count_expected_zones(zones), GRID_KEY).select(
        *GRID_DAY_KEY,
        "zones_reported",
        "zones_expected",
        *MEASURES,
        verdict.alias("verdict"),
    )


def _gap_status(day: str) -> str:
    return f"if({day} < last_date, 'historical_missing', 'not_yet_available')"


def gap_ledger(
    coverage: DataFrame, grids: DataFrame, tracked: DataFrame | None = None
) -> DataFrame:
    """List each grid's unobserved days, from its first observed day through the later of ``today`` and its last.

    ``coverage`` is the per-grid output of ``summarize_coverage``. Days in the previous ledger, ``tracked``, are
    retained even outside that range. Gaps before the last observed day are ``historical_missing``; later ones are
    ``not_yet_available``.
    """
    ranges = coverage.join(grids.select(*GRID_KEY, "today"), GRID_KEY).withColumn(
        "end_date", F.greatest("last_date", "today")
    )
    columns = [*LEDGER_KEY, "last_date"]
    gaps = (
        find_missing_days(ranges, "first_date", "end_date")
        .withColumnRenamed("obs_date", "gap_date")
        .select(*columns)
    )
    if tracked is not None:
        out_of_range = tracked.join(ranges.drop("masks"), GRID_KEY).filter(
            "gap_date NOT BETWEEN first_date AND end_date"
        )
        gaps = gaps.union(out_of_range.select(*columns))
    return gaps.selectExpr(*LEDGER_KEY, f"{_gap_status('gap_date')} AS gap_status")


def day_inventory(
    demand: DataFrame, observed_before: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Return daily totals for each grid's observed date range and for any ``tracked`` days outside it.

    ``gap_status`` is null for observed days. ``was_closed`` is true for an observed day that has no landed reading
    and is absent from the ``observed_before`` day masks.
    """
    daily_totals = demand.groupBy(*GRID_DAY_KEY).agg(
        F.expr("count(demand_mw) AS zone_rows"),
        F.expr("count_if(taken_from = 'retry') AS recovered_rows"),
        F.expr(
            "count_if(taken_from = 'stored' AND demand_mw IS NOT NULL) AS landed_rows"
        ),
        *(F.sum(name).alias(name) for name in MEASURES),
    )
    spans = get_date_extent(demand.filter("demand_mw IS NOT NULL"), GRID_KEY).drop(
        "row_count"
    )
    out_of_range = tracked.selectExpr(*GRID_KEY, "gap_date AS obs_date").join(
        spans, GRID_KEY
    )
    out_of_range = out_of_range.filter("obs_date NOT BETWEEN first_date AND last_date")
    days = union_by_name(
        explode_date_range(spans, "first_date", "last_date"), out_of_range
    )
    return (
        with_presence(
            days, merge_masks(observed_before, GRID_KEY), GRID_KEY, "was_observed"
        )
        .join(daily_totals, GRID_DAY_KEY, "left")
        .fillna(0, ["zone_rows", "recovered_rows"])
        .selectExpr(
            *(*GRID_DAY_KEY, "zone_rows", "recovered_rows", *MEASURES),
            f"if(zone_rows > 0, NULL, {_gap_status('obs_date')}) AS gap_status",
            "zone_rows > 0 AND landed_rows = 0 AND NOT was_observed AS was_closed",
        )
    )


def summarize_retry_outcomes(ledger: DataFrame, recovered: DataFrame) -> DataFrame:
    """Mark each ledger day as ``recovered`` or ``still_failed``, with the count and totals of any recovered rows."""
    recovered_totals = recovered.groupBy(
        *GRID_KEY, F.col("obs_date").alias("gap_date")
    ).agg(
        F.count("*").alias("zone_rows"), *(F.sum(name).alias(name) for name in MEASURES)
    )
    return ledger.join(recovered_totals, LEDGER_KEY, "left").selectExpr(
        *LEDGER_KEY,
        "if(zone_rows > 0, 'recovered', 'still_failed') AS outcome",
        "coalesce(zone_rows, 0) AS zone_rows",
        *MEASURES,
    )


def summarize_collection(days: CollectionDays) -> DataFrame:
    """Summarize a run per grid: days probed and found, the merged table's size and latest date, and gaps by status."""
    stored, probed, found, ledger = days
    partial_metrics = [
        probed.selectExpr(*GRID_KEY, "1 AS dates_probed"),
        found.selectExpr(
            *GRID_KEY,
            "1 AS dates_found",
            "zones_found AS raw_rows",
            "1 AS real_dates",
            "obs_date AS day",
        ),
        stored.selectExpr(*GRID_KEY, "bit_count(mask) AS raw_rows"),
        merge_masks(stored, GRID_KEY).selectExpr(
            *GRID_KEY, "bit_count(mask) AS real_dates", "last_date AS day"
        ),
        ledger.select(*GRID_KEY, "gap_status"),
    ]
    count_columns = ("dates_probed", "dates_found", "raw_rows", "real_dates")
    return (
        union_by_name(*partial_metrics)
        .groupBy(*GRID_KEY)
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
            F.expr("max(day) AS latest_date"),
            F.expr("count_if(gap_status = 'historical_missing') AS historical_missing"),
            F.expr("count_if(gap_status = 'not_yet_available') AS not_yet_available"),
            F.expr("count(gap_status) AS tracked_missing"),
        )
    )
