"""Responses for the forecast service and its dashboard, computed in batch for all series."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.columns import ANCHOR_FEATURES, ANCHOR_LABEL, SERIES_KEY
from wattloom.functions import display
from wattloom.functions.accuracy import absolute_error, percent_of
from wattloom.operators.coverage import get_date_extent
from wattloom.operators.keyed import union_by_name
from wattloom.operators.registry import get_champions_for_role
from wattloom.operators.ridge import score

_REQUEST_KEY = [*SERIES_KEY, "forecast_date"]
_CAN_PREDICT = "anchor_strategy = 'baseline' OR anchor IS NOT NULL"


def resolve_deployments(series: DataFrame, champions: DataFrame) -> DataFrame:
    """Return each configured series' ``anchor_strategy`` and ``anchor`` champion. Baseline series have no anchor."""
    return series.join(
        get_champions_for_role(champions, "anchor"), SERIES_KEY, "left"
    ).selectExpr(
        *SERIES_KEY,
        "strategy AS anchor_strategy",
        "if(strategy = 'ridge', anchor, NULL) AS anchor",
    )


def predict_deployed(df: DataFrame, deployments: DataFrame) -> DataFrame:
    """Add ``predicted_demand_mw`` using each series' strategy. Ridge series without a champion are dropped."""
    scored = score(
        df.join(deployments.filter(_CAN_PREDICT), SERIES_KEY),
        "anchor",
        ANCHOR_FEATURES,
        "predicted_demand_mw",
    )
    return scored.withColumn(
        "predicted_demand_mw", F.coalesce("predicted_demand_mw", "demand_mw")
    )


def _safe_percentage(numerator: Column, denominator: str) -> Column:
    """Compute a percentage for display, returning 0 when the denominator is zero."""
    return F.when(F.col(denominator) == 0, 0.0).otherwise(
        percent_of(numerator, denominator)
    )


def _change_columns() -> list[Column]:
    change = F.expr("predicted_demand_mw - demand_mw")
    return [
        change.alias("change_mw"),
        _safe_percentage(change, "demand_mw").alias("change_percent"),
    ]


def _error_columns() -> list[Column]:
    error = absolute_error("predicted_demand_mw", ANCHOR_LABEL)
    return [
        error.alias("absolute_error_mw"),
        _safe_percentage(error, ANCHOR_LABEL).alias("percentage_error"),
    ]


def build_live_forecasts(latest_rows: DataFrame, deployments: DataFrame) -> DataFrame:
    """Forecast the next day from each series' latest inference row, with the change in demand and the model used."""
    return predict_deployed(latest_rows, deployments).select(
        *SERIES_KEY,
        "obs_date",
        "forecast_date",
        F.expr("demand_mw AS current_demand_mw"),
        "predicted_demand_mw",
        *_change_columns(),
        F.expr("'live_forecast' AS evaluation_scope"),
        "anchor_strategy",
        "anchor.model_name",
        "anchor.model_alias",
    )


def union_live_and_extended(
    live_forecasts: DataFrame, extended_forecasts: DataFrame
) -> DataFrame:
    """Union ``build_live_forecasts`` output with issued multi-day forecasts, distinguished by ``prediction_type``."""
    next_day = live_forecasts.selectExpr(
        *SERIES_KEY,
        "'live_inference' AS prediction_type",
        "1 AS horizon_day",
        "obs_date AS origin_date",
        *(
            "forecast_date",
            "current_demand_mw",
            "predicted_demand_mw",
            "change_mw",
            "change_percent",
            "model_name",
        ),
    )
    multi_day = extended_forecasts.select(
        *(
            *SERIES_KEY,
            "horizon_day",
            "origin_date",
            "forecast_date",
            "predicted_demand_mw",
            "model_name",
        ),
        F.expr("'extended_forecast' AS prediction_type"),
        F.expr("origin_demand_mw AS current_demand_mw"),
        display.display_label(F.col("forecast_mode")).alias("display_label"),
        display.confidence_note(F.col("forecast_mode")).alias("confidence_note"),
    )
    return union_by_name(next_day, multi_day)


def build_historical_forecasts(
    labelled_df: DataFrame, deployments: DataFrame, development_end: date
) -> DataFrame:
    """Score labelled rows with the deployed strategy and return the predictions alongside the actuals."""
    return predict_deployed(labelled_df, deployments).select(
        *_REQUEST_KEY,
        F.col(ANCHOR_LABEL).alias("actual_demand_mw"),
        "predicted_demand_mw",
        *_error_columns(),
        display.evaluation_scope(F.col("forecast_date"), development_end).alias(
            "evaluation_scope"
        ),
    )


def summarize_errors(historical_forecasts: DataFrame) -> DataFrame:
    """Compute the mean and maximum error per series from ``build_historical_forecasts`` output."""
    return historical_forecasts.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("scored_rows"),
        F.avg("absolute_error_mw").alias("mean_absolute_error_mw"),
        F.avg("percentage_error").alias("mean_percentage_error"),
        F.max("absolute_error_mw").alias("max_absolute_error_mw"),
    )


def precompute_answers(labelled_df: DataFrame, deployments: DataFrame) -> DataFrame:
    """Score labelled rows and keep the columns a response needs. Ridge predictions are null without a champion."""
    scored = score(
        labelled_df.join(deployments, SERIES_KEY),
        "anchor",
        ANCHOR_FEATURES,
        "anchor_mw",
    )
    prediction_expr = (
        "if(anchor_strategy = 'baseline', demand_mw, anchor_mw) AS predicted_demand_mw"
    )
    return scored.selectExpr(*_REQUEST_KEY, "demand_mw", ANCHOR_LABEL, prediction_expr)


def answer_requests(
    requests: DataFrame,
    answers: DataFrame,
    series: DataFrame,
    development_end: date,
    num_salts: int,
) -> DataFrame:
    """Look up each distinct request in ``precompute_answers`` output; ``outcome`` is ``ok`` or the failure reason.

    Requests are skewed towards a few hot keys, so each key is salted into ``num_salts`` buckets. Each distinct
    salted key (``ticket``) is looked up once and the results are joined back on it. The salt is also part of the
    join by series, so a frequently requested series does not end up in a single partition.
    """
    salted_key = F.struct(
        *_REQUEST_KEY, F.pmod(F.hash("request_id"), num_salts).alias("salt")
    )
    salted_requests = (
        requests.select("request_id", *_REQUEST_KEY)
        .distinct()
        .select("request_id", salted_key.alias("ticket"))
    )
    known_series = (
        salted_requests.select(*(f"ticket.{name}" for name in (*SERIES_KEY, "salt")))
        .distinct()
        .join(series.selectExpr(*SERIES_KEY, "true AS is_known"), SERIES_KEY)
        .join(get_date_extent(answers, SERIES_KEY, "forecast_date"), SERIES_KEY, "left")
    )
    outcome = (
        F.when(F.isnull("is_known"), "unknown_zone")
        .when(F.isnull("demand_mw"), "no_data")
        .when(F.isnull("predicted_demand_mw"), "no_model")
        .otherwise("ok")
    )
    lookup_results = (
        salted_requests.select("ticket")
        .distinct()
        .select("ticket", "ticket.*")
        .join(answers, _REQUEST_KEY, "left")
        .join(known_series, [*SERIES_KEY, "salt"], "left")
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: F.expr(f"if(outcome = 'ok', {name}, NULL)")
                for name in ("demand_mw", ANCHOR_LABEL)
            }
            | {
                name: F.expr(f"if(outcome = 'no_data', {name}, NULL)")
                for name in ("first_date", "last_date")
            }
        )
    )
    scope = display.evaluation_scope(F.col("forecast_date"), development_end)
    return salted_requests.join(lookup_results, "ticket").select(
        "request_id",
        "outcome",
        F.expr("first_date AS available_start"),
        F.expr("last_date AS available_end"),
        F.expr("demand_mw AS current_demand_mw"),
        F.expr(f"{ANCHOR_LABEL} AS actual_demand_mw"),
        "predicted_demand_mw",
        *_change_columns(),
        F.expr(f"predicted_demand_mw - {ANCHOR_LABEL} AS forecast_error_mw"),
        *_error_columns(),
        F.when(F.expr("outcome = 'ok'"), scope).alias("evaluation_scope"),
    )


def build_forecast_documents(forecasts: DataFrame, horizon_days: int) -> DataFrame:
    """Collect each series' full forecast into one nested record, with entries sorted by horizon day."""
    daily_forecast = F.struct(
        *("horizon_day", "forecast_date", "forecast_mode", "forecast_status"),
        F.bround("predicted_demand_mw", display.DECIMALS).alias("predicted_demand_mw"),
        *(
            "actual_demand_mw",
            "actual_available",
            "validated_horizon",
            "model_name",
            "model_alias",
        ),
        display.horizon_label(F.col("horizon_day")).alias("horizon_label"),
        display.display_label(F.col("forecast_mode")).alias("display_label"),
    )
    policy = {
        "day_1": "anchor",
        f"day_2_to_day_{horizon_days}": "bridge",
        f"beyond_day_{horizon_days}": "not_served",
    }
    return forecasts.groupBy(*SERIES_KEY, "origin_date").agg(
        F.min("forecast_date").alias("forecast_start"),
        F.max("forecast_date").alias("forecast_end"),
        F.count("*").cast("int").alias("forecast_count"),
        F.bool_or("actual_available").alias("actual_values_available"),
        F.lit(horizon_days).alias("validated_max_horizon_days"),
        F.struct(
            *(F.lit(mode).alias(day_range) for day_range, mode in policy.items())
        ).alias("forecast_policy"),
        F.sort_array(F.collect_list(daily_forecast)).alias("forecasts"),
    )


def build_catalog(
    series: DataFrame, champions: DataFrame, horizon_days: int
) -> DataFrame:
    """List each configured series' strategy and deployed models, with the metrics recorded for those versions."""

    def build_model_exprs(role: str) -> list[str]:
        fields = {
            "model_name": "model_name",
            "model_version": "version",
            "alpha": "alpha",
            "model_alias": "alias",
        }
        return [
            f"{role}.{field} AS {role}_{suffix}" for field, suffix in fields.items()
        ]

    return (
        resolve_deployments(series, champions)
        .join(get_champions_for_role(champions, "bridge"), SERIES_KEY, "left")
        .selectExpr(
            *SERIES_KEY,
            "anchor_strategy",
            *build_model_exprs("anchor"),
            "anchor.recorded.cv_mape",
            "anchor.recorded.holdout_mape",
            *build_model_exprs("bridge"),
            "bridge.recorded.backtest_mape",
            f"{horizon_days} AS validated_max_horizon_days",
        )
    )


def build_display_cards(series: DataFrame, live_forecasts: DataFrame) -> DataFrame:
    """Format each configured series' live forecast as display text, with ``N/A`` in every field if it has none."""
    return series.join(live_forecasts, SERIES_KEY, "left").select(
        *SERIES_KEY,
        display.format_mw("current_demand_mw").alias("current_text"),
        display.format_mw("predicted_demand_mw").alias("predicted_text"),
        display.format_mw("change_mw").alias("change_text"),
        display.format_percent("change_percent").alias("change_percent_text"),
        display.change_direction(F.col("change_mw")).alias("direction"),
    )


def round_float_columns(df: DataFrame) -> DataFrame:
    """Round every double column to the published number of decimal places."""
    return df.withColumns(
        {
            name: F.bround(name, display.DECIMALS)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )
