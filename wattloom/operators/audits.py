"""Data quality audits of demand completeness and imputation, per grid and per zone."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.columns import GRID_KEY, GRID_DAY_KEY, SERIES_KEY, SERIES_DAY_KEY
from wattloom.functions.dates import format_day_first
from wattloom.functions.text import strip
from wattloom.operators.coverage import (
    summarize_coverage,
    collapse_date_runs,
    build_day_masks,
    merge_masks,
    find_missing_days,
)
from wattloom.operators.features import HAS_HISTORY, HAS_WEATHER, with_next_day
from wattloom.operators.readings import (
    with_stripped_names,
    count_expected_zones,
    get_zone_spans,
)
from wattloom.operators.salting import GridSalts


def audit_raw_demand(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each grid's null-date rows, unknown-zone rows, duplicate rows and incomplete days."""
    key_counts = (
        raw.withColumn("zone_name", strip(F.col("zone_name")))
        .groupBy(*SERIES_DAY_KEY)
        .count()
    )
    daily_counts = (
        key_counts.join(
            zones.selectExpr(*SERIES_KEY, "true AS is_known"), SERIES_KEY, "left"
        )
        .groupBy(*GRID_DAY_KEY)
        .agg(
            F.expr("sum(count) AS all_rows"),
            F.expr("sum(if(is_known, count, 0)) AS known_rows"),
            F.expr("count(is_known) AS zones_found"),
        )
    )
    violation_exprs = {
        "null_date_rows": "sum(all_rows) FILTER (WHERE obs_date IS NULL)",
        "unknown_zone_rows": "sum(all_rows - known_rows) FILTER (WHERE obs_date IS NOT NULL)",
        "duplicate_rows": "sum(known_rows - zones_found) FILTER (WHERE obs_date IS NOT NULL)",
        "incomplete_dates": "count(obs_date) FILTER (WHERE zones_found BETWEEN 1 AND zones_expected - 1)",
    }
    return (
        daily_counts.join(count_expected_zones(zones), GRID_KEY, "left")
        .groupBy(*GRID_KEY)
        .agg(
            F.expr("sum(all_rows) AS raw_rows"),
            *(
                F.expr(f"coalesce({count_expr}, 0) AS {name}")
                for name, count_expr in violation_exprs.items()
            ),
        )
        .withColumn("passed", F.greatest(*violation_exprs) == 0)
    )


def find_missing_dates(
    raw: DataFrame, grids: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the dates from ``start`` through ``end`` on which a grid has no rows, with per-grid date counts."""
    coverage = grids.select(*GRID_KEY).join(
        summarize_coverage(build_day_masks(raw, GRID_KEY), GRID_KEY), GRID_KEY, "left"
    )
    return find_missing_days(coverage, F.lit(start), F.lit(end)).select(
        *GRID_KEY,
        "obs_date",
        format_day_first(F.col("obs_date")).alias("missing_date"),
        F.lit((end - start).days + 1).cast("bigint").alias("expected_dates"),
        F.coalesce("day_count", F.lit(0)).alias("available_dates"),
        F.count("*").over(Window.partitionBy(*GRID_KEY)).alias("missing_dates"),
    )


def find_zone_outages(
    reports: DataFrame, zones: DataFrame, salts: GridSalts
) -> DataFrame:
    """Find each zone's runs of unreported days within its grid's date range and classify them by position."""
    masks = summarize_coverage(build_day_masks(reports, SERIES_KEY), SERIES_KEY).select(
        *SERIES_KEY, "masks"
    )
    missing = find_missing_days(
        get_zone_spans(reports, zones, salts).join(masks, SERIES_KEY, "left"),
        "first_date",
        "last_date",
    )
    is_leading = F.expr("start_date = first_date")
    is_trailing = F.expr("end_date = last_date")
    gap_kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    runs = collapse_date_runs(missing, [*SERIES_KEY, "first_date", "last_date"])
    return runs.select(
        *SERIES_KEY, "start_date", "end_date", "day_count", gap_kind.alias("gap_kind")
    )


def summarize_landing_coverage(raw: DataFrame) -> DataFrame:
    """Return each grid's row count, date range, and distinct day and zone-day counts, without deduplicating rows."""
    masks = merge_masks(
        with_stripped_names(
            build_day_masks(raw.filter("obs_date IS NOT NULL"), SERIES_KEY)
        ),
        SERIES_KEY,
    )
    zone_days = masks.groupBy(*GRID_KEY).agg(
        F.expr("sum(bit_count(mask)) AS zone_day_count")
    )
    return summarize_coverage(masks, GRID_KEY).drop("masks").join(zone_days, GRID_KEY)


def summarize_imputation(panel: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each grid's panel size and its counts of real, imputed, interpolated and corrected rows."""
    daily_counts = panel.groupBy(*GRID_DAY_KEY).agg(
        F.expr("count(*) AS zones"),
        F.expr("sum(is_imputed) AS imputed"),
        F.expr("sum(is_interpolated) AS interpolated"),
        F.expr("sum(is_anomaly) AS corrected"),
    )
    grid_stats = daily_counts.groupBy(*GRID_KEY).agg(
        F.expr("min(obs_date) AS first_date"),
        F.expr("max(obs_date) AS last_date"),
        F.expr("count(*) AS date_count"),
        F.expr("max(zones) AS zone_count"),
        F.expr("sum(zones) AS total_rows"),
        F.expr("sum(zones - imputed) AS real_rows"),
        F.expr("sum(imputed) AS imputed_rows"),
        F.expr("count_if(imputed > 0) AS imputed_dates"),
        F.expr("count_if(imputed = zones) AS fully_imputed_dates"),
        F.expr("sum(interpolated) AS interpolated_rows"),
        F.expr("sum(corrected) AS corrected_rows"),
    )
    return grid_stats.join(count_expected_zones(zones), GRID_KEY).selectExpr(
        "* EXCEPT (zones_expected)", "zones_expected - zone_count AS zones_left_out"
    )


def summarize_training_funnel(
    days_with_weather: DataFrame, train_end: date, validation_end: date
) -> DataFrame:
    """Count, per series, the rows dropped by each successive filter and the rows remaining in each split."""
    obs_date = F.col("obs_date")
    outcomes = {
        "dropped_imputed": F.expr("NOT is_real"),
        "dropped_label": F.expr("next_day_is_real IS NOT TRUE"),
        "dropped_history": ~F.expr(HAS_HISTORY),
        "dropped_weather": ~F.expr(HAS_WEATHER),
        "training_rows": obs_date <= train_end,
        "validation_rows": obs_date <= validation_end,
        "test_rows": obs_date > validation_end,
    }
    first_match = F.coalesce(
        *(F.when(condition, name) for name, condition in outcomes.items())
    )
    return (
        with_next_day(days_with_weather, "is_real")
        .select(*SERIES_KEY, first_match.alias("fate"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("panel_rows"),
            *(F.expr(f"count_if(fate = '{name}') AS {name}") for name in outcomes),
        )
    )
