"""Multi-day forecasting: a direct forecast for day 1, then recursive forecasts from the bridge model.

A window function cannot read its own output, so each series is reduced to one *state* row that holds recent demand
as an array, newest first. The recursion is vectorized over batches of states, avoiding a job or join per day.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.columns import (
    ANCHOR_FEATURES,
    BRIDGE_FEATURES,
    BRIDGE_LAGS,
    CALENDAR_FEATURES,
    GRID_KEY,
    LOOKBACK_DAYS,
    ROLLING_MEANS,
    SERIES_KEY,
    SERIES_WINDOW_SPEC,
    TOTAL_ZONE,
)
from wattloom.functions.accuracy import absolute_error, percentage_error
from wattloom.functions.dates import calendar_arrays
from wattloom.functions.display import forecast_mode, forecast_status
from wattloom.functions.linear import predict_with_null_check
from wattloom.operators.features import HAS_WEATHER
from wattloom.operators.registry import get_champions_for_role

PERSISTENCE_MODEL_NAME = "persistence_baseline"


def is_plausible(zone_floor_mw: float, total_floor_mw: float) -> Column:
    """Return a predicate for ``is_real`` rows whose demand meets the minimum for their series type (zone or total)."""
    return F.expr(
        f"is_real AND demand_mw >= if(zone_name = '{TOTAL_ZONE}', {total_floor_mw}D, {zone_floor_mw}D)"
    )


def get_latest_origins(days: DataFrame, can_be_origin: Column) -> DataFrame:
    """Return each series' latest valid forecast origin and its days behind the series end, or nulls if there is none."""
    candidate_date = F.when(can_be_origin, F.col("obs_date"))
    return days.groupBy(*SERIES_KEY).agg(
        F.max(candidate_date).alias("origin_date"),
        F.max_by("demand_mw", candidate_date).alias("origin_demand_mw"),
        F.datediff(F.max("obs_date"), F.max(candidate_date)).alias("days_behind"),
    )


def flag_lookback_rows(days: DataFrame, can_be_origin: Column) -> DataFrame:
    """Add each series' ``origin_date`` and flag the origin and its lookback window as ``is_needed``."""
    origin_date = F.max(F.when(can_be_origin, F.col("obs_date"))).over(
        Window.partitionBy(*SERIES_KEY)
    )
    in_lookback = F.datediff("origin_date", "obs_date").between(0, LOOKBACK_DAYS)
    return days.withColumn("origin_date", origin_date).withColumn(
        "is_needed", in_lookback
    )


def build_origin_states(lookback_rows: DataFrame) -> DataFrame:
    """Reduce the rows flagged by ``flag_lookback_rows`` to one origin row per series, with ``history`` through that day."""
    window_spec = (
        f"{SERIES_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    states = lookback_rows.selectExpr(
        "*", f"reverse(collect_list(demand_mw) OVER ({window_spec})) AS history"
    )
    return states.filter("obs_date = origin_date").drop(
        "obs_date", "forecast_date", "is_needed"
    )


def _lists_to_padded_matrix(
    lists: pa.ListArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one column per list, truncated or NaN-padded to ``length``, and its missing-value mask."""
    offsets = lists.offsets.to_numpy()
    values = pa.concat_arrays([lists.values, pa.nulls(1, pa.float64())])
    indices = offsets[:-1] + np.arange(length)[:, None]
    indices = np.where(indices < offsets[1:], indices, -1)
    return values.to_numpy(False)[indices], values.is_null().to_numpy(False)[indices]


def _compute_lag_coefficients(weights: Mapping[str, np.ndarray]) -> list[np.ndarray]:
    """Combine the bridge's lag and rolling-mean terms, both linear, into one coefficient per lag, newest first."""

    def lag_coefficient(lag: int) -> np.ndarray:
        lag_weights = [
            weights[name] for name, lag_days in BRIDGE_LAGS.items() if lag_days == lag
        ]
        return sum(
            lag_weights
            + [
                weights[name] / window
                for name, window in ROLLING_MEANS.items()
                if window >= lag
            ]
        )

    return [lag_coefficient(lag) for lag in range(1, LOOKBACK_DAYS + 1)]


def _build_future_calendar(
    state: Mapping[str, pa.Array], steps: int, weekend: Sequence[int]
) -> dict[str, np.ndarray]:
    """Build the ``CALENDAR_FEATURES`` arrays, with one row per forecast step and one column per origin."""
    origins = state["origin_date"].to_numpy(False)
    day_offsets = np.arange(1, steps + 1)[:, None]
    state_idx = np.arange(len(origins)).repeat(
        pc.list_value_length(state["holidays"]).fill_null(0).to_numpy()
    )
    holiday_step = (
        state["holidays"].flatten().to_numpy(False) - origins[state_idx]
    ).astype(int)
    is_holiday = np.zeros((steps, len(origins)))
    in_horizon = (holiday_step >= 1) & (holiday_step <= steps)
    is_holiday[holiday_step[in_horizon] - 1, state_idx[in_horizon]] = 1
    trend = state["trend_days"].to_numpy(False) + day_offsets
    return {
        **calendar_arrays(origins + day_offsets, weekend),
        "is_holiday": is_holiday,
        "trend_days": trend,
    }


def _predict_recursively(
    states: pa.StructArray, weekend: Sequence[int]
) -> pa.ListArray:
    """Return each state's predictions in horizon order. Predictions that depend on a null input are null."""
    state = {field.name: values for field, values in zip(states.type, states.flatten())}
    if pc.any(
        pc.less(pc.list_value_length(state["weights"]), len(BRIDGE_FEATURES))
    ).as_py():
        raise ValueError(f"a bridge model needs {len(BRIDGE_FEATURES)} weights")
    weights, weight_nulls = _lists_to_padded_matrix(
        state["weights"], len(BRIDGE_FEATURES)
    )
    history, history_nulls = _lists_to_padded_matrix(state["history"], LOOKBACK_DAYS)
    horizon = state["horizon_days"].fill_null(0).to_numpy()
    feature_weights = dict(zip(BRIDGE_FEATURES, weights))
    steps = horizon.max(initial=1)
    lag_coefs = _compute_lag_coefficients(feature_weights)
    lag_values = list(history)
    calendar = _build_future_calendar(state, steps, weekend)
    base_terms = sum(
        (feature_weights[name] * calendar[name] for name in CALENDAR_FEATURES),
        state["intercept"].to_numpy(False),
    )
    for step, base_term in enumerate(base_terms):
        predicted = sum(
            (coef * lag_value for coef, lag_value in zip(lag_coefs, lag_values)),
            base_term,
        )
        lag_values.insert(
            0,
            (
                predicted
                if step
                else pc.coalesce(state["first_day_mw"], pa.array(predicted)).to_numpy()
            ),
        )

    predictions = np.array(lag_values[steps - 1 :: -1]).T
    in_horizon = np.arange(steps) < horizon[:, None]
    scalar_nulls = [
        state[name].is_null().to_numpy(False) for name in ("intercept", "trend_days")
    ]
    is_null = (
        np.isnan(predictions)
        & np.vstack([weight_nulls, history_nulls, *scalar_nulls]).any(axis=0)[:, None]
    )
    values = pa.array(predictions[in_horizon], mask=is_null[in_horizon])
    return pa.ListArray.from_arrays(
        np.append(0, in_horizon.sum(axis=1).cumsum()), values
    )


def roll_forward(
    states: DataFrame, weekend: Sequence[int], first_day_mw: Column | None = None
) -> DataFrame:
    """Expand states to one row per ``horizon_day``, with ``forecast_date`` and ``predicted_demand_mw``.

    Each state needs ``origin_date``, ``trend_days``, ``history``, ``holidays``, ``horizon_days`` and a ``bridge``
    model. ``first_day_mw``, if given, overrides the day 1 prediction. Predictions are not rounded or clipped.
    """
    state = F.struct(
        *(
            "origin_date",
            "trend_days",
            "holidays",
            "horizon_days",
            "bridge.weights",
            "bridge.intercept",
        ),
        F.expr("cast(history AS array<double>) AS history"),
        (F.lit(None) if first_day_mw is None else first_day_mw)
        .cast("double")
        .alias("first_day_mw"),
    )
    # Use an Arrow UDF: Spark interprets array aggregates element by element, and backtests have a state per series and week.
    predict_udf = F.arrow_udf(
        lambda batch: _predict_recursively(batch, weekend), "array<double>"
    )
    forecasts = states.select(
        "*", F.posexplode(predict_udf(state)).alias("step", "predicted_demand_mw")
    )
    return forecasts.selectExpr(
        "* EXCEPT (step)",
        "step + 1 horizon_day",
        "date_add(origin_date, step + 1) forecast_date",
    )


def _first_skip_reason(skip_conditions: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(F.expr(condition), reason)
            for reason, condition in skip_conditions.items()
        )
    )


def plan_bridge_forecasts(
    series: DataFrame, states: DataFrame, aliases: DataFrame, horizon_days: int
) -> DataFrame:
    """Join each configured series to its state and champion bridge model, with any skip reason in ``obstacle``."""
    skip_conditions = {
        "no_origin": "origin_date IS NULL",
        "no_bridge_model": "bridge IS NULL",
        "short_history": f"size(history) < {LOOKBACK_DAYS}",
    }
    return (
        series.join(states, SERIES_KEY, "left")
        .join(get_champions_for_role(aliases, "bridge"), SERIES_KEY, "left")
        .withColumns(
            {
                "horizon_days": F.lit(horizon_days),
                "obstacle": _first_skip_reason(skip_conditions),
            }
        )
    )


def plan_forecasts(
    series: DataFrame, states: DataFrame, aliases: DataFrame, horizon_days: int
) -> DataFrame:
    """Like ``plan_bridge_forecasts``, for states with anchor features. Totals are capped at the grid's ``today`` + 1."""
    skip_conditions = {
        "no_origin": "origin_date IS NULL",
        "no_anchor_model": "strategy = 'ridge' AND anchor IS NULL",
        "no_bridge_model": "bridge IS NULL",
        # The anchor's lookback ends the day before the origin, while the bridge's ends the day after it.
        "short_history": f"size(history) < {LOOKBACK_DAYS} + if(strategy = 'ridge', 1, -1)",
        "no_weather_at_origin": f"strategy = 'ridge' AND NOT ({HAS_WEATHER})",
    }
    capped_horizon = (
        f"greatest(1, least({horizon_days}, datediff(today, origin_date) + 1))"
    )
    return (
        plan_bridge_forecasts(series, states, aliases, horizon_days)
        .join(get_champions_for_role(aliases, "anchor"), SERIES_KEY, "left")
        .withColumns(
            {
                "horizon_days": F.expr(
                    f"if(zone_name = '{TOTAL_ZONE}', {capped_horizon}, horizon_days)"
                ),
                "obstacle": _first_skip_reason(skip_conditions),
            }
        )
    )


def get_skipped_series(plans: DataFrame) -> DataFrame:
    """Return the series that cannot be forecast, with the skip ``reason``."""
    return plans.filter("obstacle IS NOT NULL").selectExpr(
        *SERIES_KEY, "obstacle AS reason"
    )


def find_stale_totals(plans: DataFrame) -> DataFrame:
    """Return the grid totals whose origin is too old for the forecast to reach tomorrow."""
    return (
        plans.filter(f"obstacle IS NULL AND zone_name = '{TOTAL_ZONE}'")
        .selectExpr(
            *GRID_KEY,
            "origin_date",
            "date_add(origin_date, horizon_days) AS forecast_end",
            "today",
        )
        .filter("forecast_end <= today")
    )


def issue_forecasts(plans: DataFrame, weekend: Sequence[int]) -> DataFrame:
    """Forecast from ``plan_forecasts`` output, using the champion anchor or persistence for day 1, then the bridge."""
    anchor_pred = F.when(
        F.expr("strategy = 'ridge'"), predict_with_null_check("anchor", ANCHOR_FEATURES)
    )
    mode = forecast_mode(F.col("horizon_day"))

    def get_model_field(field: str) -> Column:
        return F.expr(
            f"CASE WHEN horizon_day > 1 THEN bridge.{field} WHEN strategy = 'ridge' THEN anchor.{field} END"
        )

    return roll_forward(
        plans.filter("obstacle IS NULL"),
        weekend,
        anchor_pred.otherwise(F.col("demand_mw")),
    ).select(
        *SERIES_KEY,
        "horizon_day",
        "origin_date",
        F.expr("demand_mw AS origin_demand_mw"),
        "forecast_date",
        mode.alias("forecast_mode"),
        F.expr("strategy AS anchor_strategy"),
        "predicted_demand_mw",
        F.expr("double(NULL) AS actual_demand_mw"),
        F.expr("false AS actual_available"),
        forecast_status(mode).alias("forecast_status"),
        F.coalesce(get_model_field("model_name"), F.lit(PERSISTENCE_MODEL_NAME)).alias(
            "model_name"
        ),
        get_model_field("model_alias").alias("model_alias"),
        F.expr("true AS validated_horizon"),
        get_model_field("model_version").alias("model_version"),
    )


def score_forecasts(forecasts: DataFrame, daily_actuals: DataFrame) -> DataFrame:
    """Join forecasts to actuals and compute model and persistence errors. Errors are null where there is no actual."""
    actuals = daily_actuals.selectExpr(
        *SERIES_KEY, "obs_date AS forecast_date", "demand_mw AS actual_demand_mw"
    )
    errors = [
        error_fn(prediction_col, "actual_demand_mw").alias(prefix + name)
        for prefix, prediction_col in (
            ("", "predicted_demand_mw"),
            ("baseline_", "origin_demand_mw"),
        )
        for name, error_fn in (
            ("absolute_error_mw", absolute_error),
            ("percentage_error", percentage_error),
        )
    ]
    joined = forecasts.drop("actual_demand_mw").join(
        actuals, [*SERIES_KEY, "forecast_date"], "left"
    )
    return joined.select(
        *(
            *SERIES_KEY,
            "horizon_day",
            "origin_date",
            "forecast_date",
            "forecast_mode",
            "predicted_demand_mw",
        ),
        F.isnotnull("actual_demand_mw").alias("actual_available"),
        "actual_demand_mw",
        *errors,
    )
