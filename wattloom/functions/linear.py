"""Scoring for linear models stored in a struct column with ``weights`` and ``intercept`` fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def predict_with_null_check(model: str, features: Sequence[str]) -> Column:
    """Return the intercept plus the dot product of the weights and feature columns, matched by position.

    A row with null features fails the job with an error that lists them. The sum is unrolled because Spark
    generates code for arithmetic but interprets array lambdas.
    """
    terms = " + ".join(
        f"{model}.weights[{index}] * {name}" for index, name in enumerate(features)
    )
    null_names = ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in features)
    error_expr = f"raise_error(concat('cannot score a row with null features: ', concat_ws(', ', {null_names})))"
    return F.expr(f"coalesce({model}.intercept + {terms}, {error_expr})")
