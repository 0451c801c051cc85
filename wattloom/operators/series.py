"""A common schema for zones and grid totals, so that downstream operators handle both.

A *daily table* has one row per series and calendar day, with no gaps, and at least the columns
``grid_id, zone_name, obs_date, demand_mw, load_shed_mw, trend_days, is_real``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.columns import (
    GRID_KEY,
    GRID_DAY_KEY,
    MEASURES,
    SERIES_KEY,
    SERIES_DAY_KEY,
    TOTAL_ZONE,
    WEATHER_FEATURES,
)
from wattloom.tuning import broadcast_if_small


def zone_days(panel: DataFrame) -> DataFrame:
    """Convert a panel to a daily table of zones. ``is_real`` flags days that had a reading."""
    return panel.selectExpr("*", "is_imputed = 0 AS is_real")


def _total_aggregates() -> list[Column]:
    return [
        *(F.expr(f"sum({name}) AS {name}") for name in MEASURES),
        F.expr("count(*) AS zone_count"),
        F.expr("sum(is_imputed) AS imputed_rows"),
        F.expr("max(trend_days) AS trend_days"),
    ]


def total_days(panel: DataFrame) -> DataFrame:
    """Sum each grid's zones into a daily table of totals. ``is_real`` is true only if every zone had a reading."""
    totals = panel.groupBy(*GRID_DAY_KEY).agg(*_total_aggregates())
    return totals.selectExpr(
        "*", f"'{TOTAL_ZONE}' AS zone_name", "imputed_rows = 0 AS is_real"
    )


def expand_daily_contributions(panel: DataFrame, zone_day_filter: Column) -> DataFrame:
    """Emit each panel row once for its grid total, and again for its own zone if it matches ``zone_day_filter``."""
    zone_names = F.when(
        zone_day_filter, F.array("zone_name", F.lit(TOTAL_ZONE))
    ).otherwise(F.array(F.lit(TOTAL_ZONE)))
    return panel.withColumn("zone_name", F.explode(zone_names))


def aggregate_daily_contributions(
    contributions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of ``expand_daily_contributions`` into a daily table.

    ``group_cols`` lists extra columns to keep, which must be functionally dependent on series and day.
    """
    weather_aggs = (
        F.expr(f"max({name}) AS {name}")
        for name in WEATHER_FEATURES
        if name in contributions.columns
    )
    daily_df = contributions.groupBy(
        *dict.fromkeys([*SERIES_DAY_KEY, *group_cols])
    ).agg(*_total_aggregates(), *weather_aggs)
    return daily_df.selectExpr("*", "imputed_rows = 0 AS is_real")


def build_total_and_zone_days(panel: DataFrame, zone_day_filter: Column) -> DataFrame:
    """Build ``total_days`` and the zone rows matching ``zone_day_filter``, with one schema and in a single pass.

    If the panel has weather columns, a total gets their values on days when any of its zones had a reading.
    """
    return aggregate_daily_contributions(
        expand_daily_contributions(panel, zone_day_filter)
    )


def get_configured_series(zones: DataFrame, grids: DataFrame) -> DataFrame:
    """Return one row per zone and per grid total, with its strategy and grid columns. Totals always use ridge."""
    totals = grids.selectExpr(
        "grid_id", f"'{TOTAL_ZONE}' AS zone_name", "'ridge' AS strategy"
    )
    return (
        zones.select(*SERIES_KEY, "strategy").unionByName(totals).join(grids, GRID_KEY)
    )


@dataclass(frozen=True)
class Calendars:
    """Non-working days per series: the ``holiday_dates`` of its ``calendar_id`` and the weekend days (Monday = 0)."""

    series: DataFrame
    holiday_dates: DataFrame
    weekend: Sequence[int]

    def flag_holidays(self, daily_df: DataFrame, target_date: Column) -> DataFrame:
        """Add ``is_holiday`` for ``target_date``. Calendars are joined by series to preserve the input partitioning."""
        holidays = self.holiday_dates.selectExpr(
            "calendar_id", "holiday_date", "true AS is_listed"
        ).distinct()
        return (
            daily_df.join(
                self.series.select(*SERIES_KEY, "calendar_id"), SERIES_KEY, "left"
            )
            .withColumn("holiday_date", target_date)
            .join(broadcast_if_small(holidays), ["calendar_id", "holiday_date"], "left")
            .selectExpr(
                "* EXCEPT (calendar_id, holiday_date, is_listed)",
                "if(is_listed, 1, 0) AS is_holiday",
            )
        )

    def list_holidays(self, series: DataFrame) -> DataFrame:
        """Add a ``holidays`` array to configured series, for forecasting dates that have no row yet."""
        holidays_by_calendar = self.holiday_dates.groupBy("calendar_id").agg(
            F.collect_set("holiday_date").alias("holidays")
        )
        return series.join(
            broadcast_if_small(holidays_by_calendar), "calendar_id", "left"
        )
