"""Labels and display text for published forecasts."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"
DECIMALS = 2


def _format_with_unit(number: Column | str, unit: str) -> Column:
    return F.coalesce(
        F.concat(F.format_number(number, DECIMALS), F.lit(unit)), F.lit(NOT_AVAILABLE)
    )


def format_mw(number: Column | str) -> Column:
    """Format megawatts independently of locale, e.g. ``1,234.50 MW``. Null becomes ``N/A``."""
    return _format_with_unit(number, " MW")


def format_percent(number: Column | str) -> Column:
    """Format a percentage independently of locale, e.g. ``-0.75%``. Null becomes ``N/A``."""
    return _format_with_unit(number, "%")


def change_direction(change: Column) -> Column:
    """Return ``Increase`` for a non-negative change, ``Decrease`` for a negative change and ``N/A`` for null."""
    return (
        F.when(change >= 0, "Increase")
        .when(change < 0, "Decrease")
        .otherwise(NOT_AVAILABLE)
    )


def horizon_label(horizon_day: Column) -> Column:
    """Format a horizon day as a label, e.g. ``Day +3``."""
    return F.concat(F.lit("Day +"), horizon_day.cast("string"))


def forecast_mode(horizon_day: Column) -> Column:
    """Return ``anchor`` for the direct first-day forecast and ``bridge`` for later, recursive forecasts."""
    return F.when(horizon_day == 1, "anchor").otherwise("bridge")


def forecast_status(mode: Column) -> Column:
    """Return a status indicating whether a forecast uses only observations or also earlier predictions."""
    return F.when(mode == "anchor", "real_data_anchored").otherwise(
        "recursive_estimate"
    )


def display_label(mode: Column) -> Column:
    """Return the display heading for a forecast mode."""
    return F.when(mode == "anchor", "Anchored Forecast").otherwise(
        "Extended Bridge Forecast"
    )


def confidence_note(mode: Column) -> Column:
    """Return a user-facing note explaining what a forecast in this mode is based on."""
    anchor_note = "Direct next-day forecast based on the latest real observation."
    return F.when(mode == "anchor", anchor_note).otherwise(
        "Recursive estimate beyond the latest published observation."
    )


def evaluation_scope(forecast_date: Column, development_end: date) -> Column:
    """Label a forecast date as belonging to the holdout period or the model's training period."""
    return F.when(forecast_date > development_end, "holdout").otherwise(
        "retrospective_training_period"
    )
