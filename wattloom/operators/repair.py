"""Correct errors and fill gaps in readings to build a complete daily panel."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.columns import (
    GRID_KEY,
    GRID_DAY_KEY,
    LOOKBACK_DAYS,
    MEASURES,
    OVER_SERIES,
    PANEL_FLAGS,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from wattloom.functions.text import finite_or_null
from wattloom.operators.coverage import BLOCK_DAYS, DAY_BLOCK, all_rows_mask_expr
from wattloom.operators.keyed import union_by_name
from wattloom.operators.readings import filter_known_zones
from wattloom.operators.salting import GridSalts
from wattloom.tuning import hint_hash_join

# Measures that differ by no more than this many MW count as unchanged.
CHANGE_TOLERANCE_MW = 1e-6


def _correct_demand(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply demand fixes and set ``mends_load_shed`` on rows that have a load shed fix.

    Fixes are joined as one date-keyed map per series, so the readings are shuffled only by series, which is the
    partitioning the window functions need.
    """
    daily_fixes = (
        fixes.filter("obs_date IS NOT NULL")
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.max(
                finite_or_null(F.expr("if(fix_kind = 'demand', demand_mw, NULL)"))
            ).alias("right_mw"),
            F.expr("bool_or(fix_kind = 'load_shed') AS mends_load_shed"),
        )
    )
    fix_map_expr = "map_from_entries(collect_list(struct(obs_date, struct(right_mw, mends_load_shed)))) AS fixes"
    return (
        readings.join(
            hint_hash_join(daily_fixes.groupBy(*SERIES_KEY).agg(F.expr(fix_map_expr))),
            SERIES_KEY,
            "left",
        )
        .selectExpr("* EXCEPT (fixes)", "try_element_at(fixes, obs_date) AS fix")
        .selectExpr(
            "* EXCEPT (demand_mw, fix)",
            "fix.mends_load_shed",
            "coalesce(fix.right_mw, demand_mw) AS demand_mw",
            "int(fix.right_mw IS NOT NULL) AS is_anomaly",
        )
    )


def _interpolate_load_shed() -> Column:
    """Return the mean load shed of the two adjacent calendar days for flagged rows, or null if either is missing."""
    return F.expr(
        f"""CASE WHEN mends_load_shed AND datediff(lead(obs_date) {OVER_SERIES}, lag(obs_date) {OVER_SERIES}) = 2
            THEN (lag(load_shed_mw) {OVER_SERIES} + lead(load_shed_mw) {OVER_SERIES}) / 2 END"""
    )


def _with_neighbours(corrected: DataFrame) -> DataFrame:
    """Apply load shed fixes, and add the next reading's date and the nearest non-null demand on either side."""
    return corrected.selectExpr(
        "*", "if(demand_mw IS NULL, NULL, unix_date(obs_date)) AS known_day"
    ).withColumns(
        {
            "load_shed_mw": F.coalesce(_interpolate_load_shed(), "load_shed_mw"),
            "is_first": F.expr(f"lag(obs_date) {OVER_SERIES} IS NULL"),
            "next_date": F.expr(f"lead(obs_date) {OVER_SERIES}"),
            "left_day": F.expr(
                f"coalesce(known_day, lag(known_day) IGNORE NULLS {OVER_SERIES})"
            ),
            "left_mw": F.expr(
                f"coalesce(demand_mw, lag(demand_mw) IGNORE NULLS {OVER_SERIES})"
            ),
            "right_day": F.expr(f"lead(known_day) IGNORE NULLS {OVER_SERIES}"),
            "right_mw": F.expr(f"lead(demand_mw) IGNORE NULLS {OVER_SERIES}"),
        }
    )


def build_panel(
    readings: DataFrame,
    spans: DataFrame | None,
    fixes: DataFrame,
    covariates: DataFrame | None = None,
    salts: GridSalts = GridSalts(),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Build a panel with one row per zone and day in its span, with fixes applied and no null measures.

    Missing or null demand is linearly interpolated, or filled with the nearest known value at either end
    (``is_interpolated``). Missing load shed defaults to 0. ``is_imputed`` flags days without a reading, ``is_anomaly``
    flags corrected demand, and ``trend_days`` counts from the start of the span. Zones with no known demand are
    dropped. A span is a series' ``first_date`` and ``last_date``, plus an optional ``from_date`` that excludes earlier
    days. If ``spans`` is None, these columns are taken from the readings.

    Instead of joining a calendar, each reading is exploded into the missing days up to the next one, so the panel
    takes one window pass and stays partitioned by series. ``covariates``, keyed by grid and day, is joined to the
    observed days before that pass to avoid a second shuffle by series downstream. The ``carried`` columns of the
    readings are likewise passed through on observed days only.
    """
    passthrough_cols = list(carried)
    if spans is not None:
        readings = readings.select(*SERIES_DAY_KEY, *MEASURES, *carried)
    if covariates is not None:
        passthrough_cols += [
            name for name in covariates.columns if name not in GRID_DAY_KEY
        ]
        readings = salts.join(readings, covariates, GRID_DAY_KEY, "left")
    windowed = _with_neighbours(_correct_demand(readings, fixes)).filter(
        "left_mw IS NOT NULL OR right_mw IS NOT NULL"
    )
    if spans is not None:
        # Every series has a span. The left join only prevents a bad size estimate from broadcasting the readings.
        windowed = windowed.join(spans, SERIES_KEY, "left")
    start = "unix_date(if(is_first, first_date, obs_date))"
    end = "coalesce(unix_date(next_date) - 1, unix_date(last_date))"
    if "from_date" in windowed.columns:
        start = f"greatest({start}, unix_date(from_date))"
    daily_df = windowed.selectExpr(
        "*", f"explode(if({start} <= {end}, sequence({start}, {end}), NULL)) AS day"
    )
    daily_df = daily_df.selectExpr("*", "day = unix_date(obs_date) AS is_real")
    return daily_df.selectExpr(
        *SERIES_KEY,
        "date_from_unix_date(day) AS obs_date",
        """CASE WHEN day > left_day AND day < right_day
                THEN left_mw + (right_mw - left_mw) * (day - left_day) / (right_day - left_day)
                ELSE coalesce(left_mw, right_mw) END AS demand_mw""",
        "if(is_real, coalesce(load_shed_mw, 0D), 0D) AS load_shed_mw",
        "if(is_real, is_anomaly, 0) AS is_anomaly",
        "if(is_real, 0, 1) AS is_imputed",
        "if(day = known_day, 0, 1) AS is_interpolated",
        "day - unix_date(first_date) AS trend_days",
        *(f"if(is_real, {name}, NULL) AS {name}" for name in passthrough_cols),
    )


def _build_guaranteed_day_masks(
    reports: DataFrame, fixes: DataFrame, floor_mw: float
) -> DataFrame:
    """Build ``known`` and ``plausible`` day bitmasks per series and block that hold for any deduplication outcome."""
    # Treat a fix as a report with null demand, so its day is never guaranteed.
    fixed_days = fixes.filter("fix_kind = 'demand'").select(*SERIES_DAY_KEY)
    return (
        union_by_name(
            reports.selectExpr(*SERIES_DAY_KEY, "demand_mw", "obs_date AS reported"),
            fixed_days,
        )
        .groupBy(*SERIES_KEY, F.expr(DAY_BLOCK).alias("block"))
        .agg(
            F.expr(f"{all_rows_mask_expr('demand_mw IS NOT NULL')} AS known"),
            F.expr(f"{all_rows_mask_expr(f'demand_mw >= {floor_mw}')} AS plausible"),
            F.expr("floor(min(demand_mw)) + 0D AS lowest_mw"),
            F.expr("min(reported) AS first_date"),
            F.expr("max(reported) AS last_date"),
        )
    )


def _find_guaranteed_total_blocks(zone_blocks: DataFrame, floor_mw: float) -> DataFrame:
    """Return each grid's span and the last of its zones' ``blocks`` guaranteed to contain a plausible daily total."""
    is_guaranteed = (
        f"bit_and(own.known & own.eligible) != 0 AND sum(own.lowest_mw) >= {floor_mw}"
    )
    return (
        zone_blocks.selectExpr(*GRID_KEY, "posexplode_outer(blocks) AS (place, own)")
        .groupBy(*GRID_KEY, "own.block")
        .agg(
            F.expr(f"if({is_guaranteed}, count(*), 0) AS sure_zones"),
            F.expr("count_if(place = 0) AS zones"),
            F.expr("min(own.first_date) AS first_date"),
            F.expr("max(own.last_date) AS last_date"),
        )
        .groupBy(*GRID_KEY)
        .agg(
            F.expr(
                "if(max(sure_zones) = sum(zones), max(struct(sure_zones, block)).block, NULL) AS total_block"
            ),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
        )
    )


def compute_lookback_spans(
    reports: DataFrame,
    zones: DataFrame,
    fixes: DataFrame,
    salts: GridSalts,
    zone_floor: float,
    total_floor: float,
    eligible_masks: DataFrame | None = None,
) -> DataFrame:
    """Compute each zone's span, with a ``from_date`` early enough to repair the days zone and total forecasts need.

    The bound is derived from bitmasks over the raw reports. A forecast origin never precedes the last day guaranteed
    to be plausible, and interpolation never looks back past a day guaranteed to be known. If no such days exist,
    ``from_date`` is null and the full history is repaired. The grids' ``eligible_masks``, if given, restrict which
    days can be origins.
    """
    masks = _build_guaranteed_day_masks(reports, fixes, zone_floor).selectExpr(
        "*", "-1L AS eligible"
    )
    if eligible_masks is not None:
        masks = salts.join(
            masks,
            eligible_masks.select(*GRID_KEY, "block", "mask"),
            [*GRID_KEY, "block"],
            "left",
        )
        masks = masks.withColumn("eligible", F.expr("coalesce(mask, 0L)"))
    blocks_expr = "collect_list(struct(block, known, plausible, eligible, lowest_mw, first_date, last_date)) AS blocks"
    zone_blocks = filter_known_zones(
        masks.groupBy(*SERIES_KEY).agg(F.expr(blocks_expr)), zones
    )
    zone_block_expr = "array_max(filter(blocks, own -> (own.plausible & own.eligible) != 0).block) AS zone_block"
    bounds = salts.join(
        zone_blocks, _find_guaranteed_total_blocks(zone_blocks, total_floor), GRID_KEY
    ).selectExpr("*", zone_block_expr)
    lookback_blocks = math.ceil(LOOKBACK_DAYS / BLOCK_DAYS)
    is_start = f"own.known != 0 AND own.block < zone_block - {lookback_blocks} AND own.block < total_block - {lookback_blocks}"
    from_date_expr = f"date_from_unix_date({BLOCK_DAYS} * array_max(filter(blocks, own -> {is_start}).block)) AS from_date"
    return bounds.selectExpr(*SERIES_KEY, "first_date", "last_date", from_date_expr)


def _filter_readings_near_fixes(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Keep the readings needed to apply each fix: those on its date and the two adjacent days."""
    required_dates = fixes.selectExpr(
        *SERIES_KEY,
        "explode(array(date_sub(obs_date, 1), obs_date, date_add(obs_date, 1))) obs_date",
    )
    return readings.join(required_dates, SERIES_DAY_KEY, "left_semi")


def summarize_fix_outcomes(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return each fix's old value, new value and outcome: ``applied``, ``no_reading`` or ``no_value``."""
    corrected = _correct_demand(
        _filter_readings_near_fixes(readings, fixes).withColumn(
            "reported_mw", F.col("demand_mw")
        ),
        fixes,
    )
    fix_results = corrected.withColumn(
        "mended_mw", _interpolate_load_shed()
    ).selectExpr(
        *SERIES_DAY_KEY,
        "true AS has_reading",
        """stack(2, 'demand', reported_mw, if(is_anomaly = 1, demand_mw, NULL),
                    'load_shed', load_shed_mw, mended_mw) AS (fix_kind, old_mw, fixed_mw)""",
    )
    outcome = (
        F.when(F.isnull("has_reading"), "no_reading")
        .when(F.isnull("fixed_mw"), "no_value")
        .otherwise("applied")
    )
    return fixes.join(fix_results, [*SERIES_DAY_KEY, "fix_kind"], "left").select(
        *SERIES_DAY_KEY,
        "fix_kind",
        outcome.alias("outcome"),
        "old_mw",
        F.coalesce("fixed_mw", "old_mw").alias("new_mw"),
    )


def diff_panels(old_panel: DataFrame, new_panel: DataFrame) -> DataFrame:
    """Return the rows ``added``, ``removed`` or ``changed`` between two panels, with their new values."""
    value_cols = [*MEASURES, *PANEL_FLAGS]
    is_changed = " OR ".join(
        [f"abs({name} - old_{name}) > {CHANGE_TOLERANCE_MW}" for name in MEASURES]
        + [f"{name} != old_{name}" for name in PANEL_FLAGS]
    )
    change_kind = (
        F.when(F.isnull("old_demand_mw"), "added")
        .when(F.isnull("demand_mw"), "removed")
        .when(F.expr(is_changed), "changed")
    )
    return (
        old_panel.selectExpr(
            *SERIES_DAY_KEY, *(f"{name} AS old_{name}" for name in value_cols)
        )
        .join(new_panel, SERIES_DAY_KEY, "full")
        .select(
            *SERIES_DAY_KEY,
            change_kind.alias("change_kind"),
            "old_demand_mw",
            *value_cols,
        )
        .filter("change_kind IS NOT NULL")
    )
