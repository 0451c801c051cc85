"""Batch inference jobs for the deployed models. No models are trained, and series that cannot be forecast are reported."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.columns import (
    ANCHOR_FEATURES,
    GRID_KEY,
    SERIES_KEY,
    TOTAL_ZONE,
    WEATHER_FEATURES,
)
from wattloom.operators import checks, forecast
from wattloom.operators.features import get_latest_anchor_rows, add_next_day_features
from wattloom.operators.keyed import union_by_name
from wattloom.operators.ridge import score
from wattloom.operators.series import build_total_and_zone_days, zone_days
from wattloom.operators.serving import resolve_deployments, round_float_columns
from wattloom.plans.datasets import ANCHOR_INPUTS, Datasets
from wattloom.session import cached, gather_results
from wattloom.settings import DEFAULTS, Settings

__all__ = [
    "forecast_origins",
    "forecast_readiness",
    "predict_next_day",
    "forecast_zones_extended",
    "forecast_total_extended",
    "recursive_bridge_forecast",
]

LEVELS = {
    "zone": f"zone_name != '{TOTAL_ZONE}'",
    "total": f"zone_name = '{TOTAL_ZONE}'",
}


def is_valid_origin(settings: Settings) -> Column:
    """Return a predicate that matches observed days whose demand is not a placeholder value."""
    return forecast.is_plausible(settings.zone_floor_mw, settings.total_floor_mw)


def _lookback_window(data: Datasets, *levels: str) -> DataFrame:
    """Return each series' origin and the lookback days its forecast needs, repairing the panel once for all ``levels``."""
    flag_lookback = partial(
        forecast.flag_lookback_rows, can_be_origin=is_valid_origin(data.settings)
    )
    days = flag_lookback(zone_days(data.panel_near_origins().drop(*WEATHER_FEATURES)))
    if "total" in levels:
        days = flag_lookback(
            build_total_and_zone_days(
                days, F.col("is_needed") & F.lit("zone" in levels)
            )
        )
    return days.filter("is_needed")


def forecast_origins(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the forecast origin of every zone and total: its latest observed day with plausible demand."""
    data = Datasets(spark, input_dir, output_dir, settings)
    level_days = (data.zone_days(), data.total_days())
    latest_origins = union_by_name(
        *(
            forecast.get_latest_origins(days, is_valid_origin(settings))
            for days in level_days
        )
    )
    origins = data.store.write(
        "forecast_origins", latest_origins.filter("origin_date IS NOT NULL")
    )
    configured_series = data.zones.selectExpr(
        *GRID_KEY, f"explode(array(zone_name, '{TOTAL_ZONE}')) AS zone_name"
    ).distinct()
    data.store.report(
        "series_without_origin",
        configured_series.join(origins, SERIES_KEY, "left_anti"),
    )
    return origins


def predict_next_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each grid's next total from its latest feature row, with no demand floor, and publish ``next_day_totals``."""
    data = Datasets(spark, input_dir, output_dir, settings)
    latest_features = get_latest_anchor_rows(
        data.total_days(with_weather=True), F.col("is_real"), 1, data.calendars
    )
    with cached(
        resolve_deployments(data.series.filter(LEVELS["total"]), data.aliases).join(
            latest_features, SERIES_KEY, "left"
        )
    ) as grids:
        is_ready = "obs_date IS NOT NULL AND anchor IS NOT NULL"
        predictions = score(
            grids.filter(is_ready), "anchor", ANCHOR_FEATURES, "predicted_demand_mw"
        ).selectExpr(
            *GRID_KEY,
            "obs_date",
            "forecast_date",
            "demand_mw AS current_demand_mw",
            "predicted_demand_mw",
        )
        skip_reason = (
            "if(obs_date IS NULL, 'no_feature_row', 'no_anchor_model') AS reason"
        )
        skipped_grids = grids.filter(f"NOT ({is_ready})").selectExpr(
            *GRID_KEY, skip_reason
        )
        return gather_results(
            spark,
            partial(data.store.write, "next_day_totals", predictions),
            partial(data.store.report, "grids_without_prediction", skipped_grids),
        )[0]


def plan_from_states(
    data: Datasets, states: DataFrame, *levels: str, aliases: DataFrame | None = None
) -> DataFrame:
    """Plan forecasts for the given ``LEVELS`` with the deployed strategies. ``aliases`` defaults to the deployed models."""
    series = data.calendars.list_holidays(data.series).filter(
        " OR ".join(LEVELS[level] for level in levels)
    )
    return forecast.plan_forecasts(
        series, states, aliases or data.aliases, data.settings.horizon_days
    )


def forecast_plans(
    data: Datasets, *levels: str, aliases: DataFrame | None = None
) -> DataFrame:
    """Build the origin states from the input tables and pass them to ``plan_from_states``."""
    data.inputs.open(*ANCHOR_INPUTS, "model_versions")
    states = forecast.build_origin_states(
        add_next_day_features(_lookback_window(data, *levels), data.calendars)
    )
    weather = data.weather.withColumnRenamed("obs_date", "origin_date")
    states = data.salts.join(states, weather, [*GRID_KEY, "origin_date"], "left")
    return plan_from_states(data, states, *levels, aliases=aliases)


def forecast_readiness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the origin and forecast horizon of every zone and total, or the reason it cannot be forecast."""
    return forecast_plans(
        Datasets(spark, input_dir, output_dir, settings), *LEVELS
    ).selectExpr(
        *SERIES_KEY,
        "strategy AS anchor_strategy",
        "origin_date",
        "if(obstacle IS NULL, horizon_days, 0) AS forecast_days",
        "obstacle IS NULL AND date_add(origin_date, horizon_days) > today AS reaches_tomorrow",
        "obstacle",
    )


def publish_forecasts(
    data: Datasets, plans: DataFrame, level: str, prefix: str = ""
) -> DataFrame:
    """Generate, validate and publish ``<prefix><level>_forecast`` with a rounded CSV copy, and report skipped series."""
    store = data.store

    def write_forecasts() -> DataFrame:
        forecasts = forecast.issue_forecasts(plans, data.settings.weekend)
        published = store.write(
            f"{prefix}{level}_forecast", forecasts, checks.forecast_table_rules
        )
        store.write_csv(
            f"{prefix}{level}_forecast_csv",
            round_float_columns(published),
            [*SERIES_KEY, "horizon_day"],
        )
        return published

    report_builders = {
        f"{prefix}{level}s_without_forecast": forecast.get_skipped_series
    }
    if level == "total":
        report_builders[f"{prefix}totals_ending_before_tomorrow"] = (
            forecast.find_stale_totals
        )
    with cached(plans):
        report_tasks = (
            partial(store.report, name, build_report(plans))
            for name, build_report in report_builders.items()
        )
        return gather_results(data.spark, write_forecasts, *report_tasks)[0]


def forecast_zones_extended(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast every zone over the full horizon, using its strategy for the first day and the bridge model afterwards."""
    data = Datasets(spark, input_dir, output_dir, settings)
    return publish_forecasts(data, forecast_plans(data, "zone"), "zone").drop(
        "model_version"
    )


def forecast_total_extended(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each grid's total from its latest observed day through tomorrow in local time, capped at the horizon."""
    data = Datasets(spark, input_dir, output_dir, settings)
    return publish_forecasts(data, forecast_plans(data, "total"), "total").drop(
        "zone_name", "model_version"
    )


def recursive_bridge_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``bridge_forecast``: an autoregressive forecast of every series that needs no weather or anchor model."""
    data = Datasets(spark, input_dir, output_dir, settings)
    series = data.calendars.list_holidays(data.series)
    states = forecast.build_origin_states(_lookback_window(data, *LEVELS))
    with cached(
        forecast.plan_bridge_forecasts(
            series, states, data.aliases, settings.horizon_days
        )
    ) as plans:
        forecasts = forecast.roll_forward(
            plans.filter("obstacle IS NULL"), settings.weekend
        )
        output_rows = forecasts.select(
            *SERIES_KEY,
            "horizon_day",
            "origin_date",
            "forecast_date",
            "predicted_demand_mw",
        )
        return gather_results(
            spark,
            partial(data.store.write, "bridge_forecast", output_rows),
            partial(
                data.store.report,
                "series_without_bridge_forecast",
                forecast.get_skipped_series(plans),
            ),
        )[0]
