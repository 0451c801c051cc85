"""Feature engineering and labels for daily time series (see ``operators.series``).

The series have no date gaps, so a lag in rows equals a lag in calendar days. All windows share the same
partitioning and ordering, so Spark evaluates them in a single pass. Rows are filtered only afterwards: imputed
days are never used as observations or labels, but they do contribute to lags and rolling means.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.columns import (
    ANCHOR_FEATURES,
    ANCHOR_LABEL,
    ANCHOR_LAGS,
    BRIDGE_FEATURES,
    BRIDGE_LABEL,
    BRIDGE_LAGS,
    GRID_KEY,
    LOOKBACK_DAYS,
    OVER_SERIES,
    ROLLING_MEANS,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SERIES_WINDOW_SPEC,
    WEATHER_FEATURES,
)
from wattloom.functions.dates import calendar_features
from wattloom.operators.coverage import DAY_BIT, DAY_BLOCK
from wattloom.operators.salting import GridSalts
from wattloom.operators.series import Calendars

HAS_HISTORY = f"trend_days >= {LOOKBACK_DAYS}"
HAS_WEATHER = " AND ".join(f"{name} IS NOT NULL" for name in WEATHER_FEATURES)

INFERENCE_COLUMNS = [*SERIES_DAY_KEY, "forecast_date", *ANCHOR_FEATURES]
TRAINING_COLUMNS = [*INFERENCE_COLUMNS, ANCHOR_LABEL]


def _add_time_series_features(
    days: DataFrame, target_date: Column, lags: Mapping[str, int], calendars: Calendars
) -> DataFrame:
    """Add lags, rolling means that exclude the current day, and calendar features for ``target_date``."""
    return (
        calendars.flag_holidays(days, target_date)
        .selectExpr(
            "*",
            *(
                f"lag(demand_mw, {lag}) {OVER_SERIES} AS {name}"
                for name, lag in lags.items()
            ),
            *(f"""if(trend_days < {window_size}, NULL,
                   sum(demand_mw) OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING) / {window_size})
                AS {name}""" for name, window_size in ROLLING_MEANS.items()),
        )
        .withColumns(calendar_features(target_date, calendars.weekend))
    )


def add_next_day_features(days: DataFrame, calendars: Calendars) -> DataFrame:
    """Add the next-day model's non-weather features.

    Measures and lags refer to the observation date; calendar features refer to ``forecast_date``.
    """
    return _add_time_series_features(
        days, F.date_add("obs_date", 1), ANCHOR_LAGS, calendars
    ).selectExpr(
        "*",
        "date_add(obs_date, 1) AS forecast_date",
        f"lag(load_shed_mw) {OVER_SERIES} AS load_shed_lag_1_day",
    )


def add_anchor_features(days: DataFrame, calendars: Calendars) -> DataFrame:
    """Apply ``add_next_day_features`` to rows joined with weather, and flag rows with no null feature ``is_complete``."""
    return add_next_day_features(days, calendars).selectExpr(
        "*", f"{HAS_HISTORY} AND {HAS_WEATHER} AS is_complete"
    )


def flag_guaranteed_weather(
    days: DataFrame, masks: DataFrame, zones: DataFrame, salts: GridSalts
) -> DataFrame:
    """Add ``has_weather`` from the ``sure_weather`` bitmasks, joining on the series key to preserve partitioning."""
    grid_masks = masks.groupBy(*GRID_KEY).agg(
        F.expr("map_from_entries(collect_list(struct(block, mask))) AS masks")
    )
    series_masks = salts.join(zones.select(*SERIES_KEY), grid_masks, GRID_KEY)
    has_weather = f"coalesce((try_element_at(masks, {DAY_BLOCK}) & {DAY_BIT}) != 0, false) AS has_weather"
    return days.join(series_masks, SERIES_KEY, "left").selectExpr(
        "* EXCEPT (masks)", has_weather
    )


def flag_latest_rows(
    days: DataFrame, is_eligible: Column, n: int, has_weather: str = HAS_WEATHER
) -> DataFrame:
    """Flag the last ``n`` complete, eligible rows per series as ``is_picked`` and their lookback as ``is_needed``."""

    def count_eligible_after(days_ahead: int) -> str:
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {days_ahead} FOLLOWING"
        full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return f"count(wanted) OVER ({SERIES_WINDOW_SPEC} {full_frame}) - count(wanted) OVER ({SERIES_WINDOW_SPEC} {frame})"

    return days.withColumn(
        "wanted", F.when(is_eligible & F.expr(f"{HAS_HISTORY} AND {has_weather}"), True)
    ).selectExpr(
        "* EXCEPT (wanted)",
        f"wanted AND {count_eligible_after(0)} < {n} AS is_picked",
        f"{count_eligible_after(LOOKBACK_DAYS)} < {n} AS is_needed",
    )


def get_latest_anchor_rows(
    days: DataFrame, is_eligible: Column, n: int, calendars: Calendars
) -> DataFrame:
    """Return the last ``n`` complete, eligible rows per series with anchor features, regardless of their date span.

    Rows are selected first, so the feature windows only process the required lookback.
    """
    lookback_rows = flag_latest_rows(days, is_eligible, n).filter("is_needed")
    return (
        add_anchor_features(lookback_rows, calendars)
        .filter("is_picked")
        .drop("is_picked", "is_needed")
    )


def with_next_day(days: DataFrame, *cols: str) -> DataFrame:
    """Add ``next_day_<name>`` for each column in ``cols``. Values are null on the last day of a series."""
    return days.selectExpr(
        "*", *(f"lead({name}) {OVER_SERIES} AS next_day_{name}" for name in cols)
    )


def build_zone_targets(days: DataFrame) -> DataFrame:
    """Label zone rows with next-day demand, keeping those where neither day is imputed."""
    return with_next_day(days, "demand_mw", "is_imputed").filter(
        "is_imputed = 0 AND next_day_is_imputed = 0"
    )


def build_total_targets(days: DataFrame) -> DataFrame:
    """Label daily totals with next-day demand, keeping those where both days have at least one non-imputed zone."""
    labelled = with_next_day(days, "demand_mw", "imputed_rows")
    return labelled.filter(
        "imputed_rows < zone_count AND next_day_imputed_rows < zone_count"
    )


def reset_trend(df: DataFrame) -> DataFrame:
    """Rebase ``trend_days`` to start at zero on the first remaining row of each series."""
    return df.withColumn(
        "trend_days",
        F.col("trend_days") - F.min("trend_days").over(Window.partitionBy(*SERIES_KEY)),
    )


def training_rows(labelled: DataFrame) -> DataFrame:
    """Select the rows with no missing features from labelled ``add_anchor_features`` output."""
    return labelled.filter("is_complete").selectExpr(*TRAINING_COLUMNS)


def select_inference_rows(features_df: DataFrame) -> DataFrame:
    """Select ``is_real`` rows with all anchor features. No label is required, so the last day is included."""
    return features_df.filter("is_real AND is_complete").selectExpr(*INFERENCE_COLUMNS)


def select_partly_labelled_rows(features_df: DataFrame) -> DataFrame:
    """Like ``select_inference_rows``, with a label that is null unless the next day ``is_real``."""
    return (
        with_next_day(features_df, "demand_mw", "is_real")
        .filter("is_real AND is_complete")
        .selectExpr(
            *INFERENCE_COLUMNS,
            f"if(next_day_is_real, {ANCHOR_LABEL}, NULL) AS {ANCHOR_LABEL}",
        )
    )


def build_bridge_training_rows(days: DataFrame, calendars: Calendars) -> DataFrame:
    """Build the autoregressive training set: ``is_real`` days with enough history, labelled with same-day demand."""
    return (
        _add_time_series_features(days, F.col("obs_date"), BRIDGE_LAGS, calendars)
        .filter(f"is_real AND {HAS_HISTORY}")
        .selectExpr(*SERIES_DAY_KEY, *BRIDGE_FEATURES, f"demand_mw AS {BRIDGE_LABEL}")
    )


def build_sparse_lag_features(readings: DataFrame) -> DataFrame:
    """Compute anchor lags and rolling means on readings with gaps; null if a required date or value is missing."""
    window_spec = "PARTITION BY grid_id, zone_name ORDER BY day"

    def over_lag_range(max_lag: int, min_lag: int) -> str:
        return f"OVER ({window_spec} RANGE BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING)"

    def rolling_mean(window_size: int) -> str:
        # sum skips nulls but propagates NaN, so mapping null to NaN detects missing values within the same frame.
        total = f"nanvl(sum(coalesce(demand_mw, double('NaN'))) {over_lag_range(window_size, 1)}, NULL)"
        return f"if(lag(day, {window_size}) OVER ({window_spec}) = day - {window_size}, {total} / {window_size}, NULL)"

    return readings.selectExpr("*", "unix_date(obs_date) AS day").selectExpr(
        *SERIES_DAY_KEY,
        "demand_mw",
        *(
            f"max(demand_mw) {over_lag_range(lag, lag)} AS {name}"
            for name, lag in ANCHOR_LAGS.items()
        ),
        f"max(load_shed_mw) {over_lag_range(1, 1)} AS load_shed_lag_1_day",
        *(
            f"{rolling_mean(window_size)} AS {name}"
            for name, window_size in ROLLING_MEANS.items()
        ),
    )
