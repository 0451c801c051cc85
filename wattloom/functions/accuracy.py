"""Row-level forecast errors and aggregate accuracy metrics."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ["mae", "rmse", "mape"]


def percent_of(numerator: Column, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator * 100, denominator)


def absolute_error(predicted: str, actual: str) -> Column:
    """Return the absolute difference between the predicted and actual values."""
    return F.expr(f"abs({predicted} - {actual})")


def percentage_error(predicted: str, actual: str) -> Column:
    """Return the absolute percentage error, or null if the actual value is 0."""
    return percent_of(absolute_error(predicted, actual), actual)


def _metric_expressions(
    predicted: str, actual: str, build_mean_sql: Callable[[str], str]
) -> dict[str, Column]:
    """Build the ``METRICS`` expressions using a mean that ignores nulls. Only ``mape`` excludes zero actuals."""
    error = f"({predicted} - {actual})"
    return {
        "mae": F.expr(build_mean_sql(f"abs({error})")),
        "rmse": F.expr(f"sqrt({build_mean_sql(f'{error} * {error}')})"),
        "mape": F.expr(
            f"100 * {build_mean_sql(f'abs(try_divide({error}, {actual}))')}"
        ),
    }


def metrics(predicted: str, actual: str, prefix: str = "") -> list[Column]:
    """Return aggregate expressions for MAE, RMSE and MAPE. Each is null for empty input."""
    return [
        expr.alias(prefix + name)
        for name, expr in _metric_expressions(
            predicted, actual, "avg({})".format
        ).items()
    ]


def mape(predicted: str, actual: str) -> Column:
    """Return the aggregate expression for mean absolute percentage error."""
    return _metric_expressions(predicted, actual, "avg({})".format)["mape"]


def array_metrics(array_col: str, predicted: str, actual: str) -> dict[str, Column]:
    """Compute ``metrics`` over each row's array of structs, comparing the ``predicted`` and ``actual`` fields."""

    def build_mean_sql(term: str) -> str:
        terms = f"array_compact(transform({array_col}, item -> {term}))"
        return f"try_divide(aggregate({terms}, 0D, (total, term) -> total + term), size({terms}))"

    return _metric_expressions(f"item.{predicted}", f"item.{actual}", build_mean_sql)
