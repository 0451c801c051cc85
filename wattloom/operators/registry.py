"""Append-only model registry table with one row per version of a series' model.

``anchor`` and ``bridge`` models are linear, so their weights are stored inline. The ``selected`` model of a grid total
can be any ``model_kind``, such as a tree ensemble, so its row references the table and version that store the model.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.columns import ROLE_FEATURES, SERIES_KEY, TOTAL_ZONE
from wattloom.functions.accuracy import METRICS
from wattloom.functions.text import slugify
from wattloom.operators.keyed import union_by_name, top_n_per_key, with_new_ids

MODEL_KEY = [*SERIES_KEY, "model_role"]
CHAMPION = "champion"
SELECTED = "selected"

_NAME_SUFFIXES = {"anchor": "ridge", "bridge": "bridge", SELECTED: "selected"}


def model_name(role: str) -> Column:
    """Build a name like ``north_grid-old_town-ridge`` from ``grid_name`` and ``zone_name``; totals omit the zone."""
    zone_slug = F.when(F.col("zone_name") != TOTAL_ZONE, slugify("zone_name"))
    return F.concat_ws(
        "-", slugify("grid_name"), zone_slug, F.lit(_NAME_SUFFIXES[role])
    )


def select_champions(registry: DataFrame) -> DataFrame:
    """Return each model's numerically highest version, regardless of its metrics, with the alias ``champion``."""
    versions = registry.selectExpr(
        "*", "int(version_text) AS model_version", f"'{CHAMPION}' AS model_alias"
    )
    return top_n_per_key(
        versions, MODEL_KEY, [F.desc("model_version"), F.desc("version_id")], 1
    ).drop("place")


def find_model(champions: DataFrame, name: str, alias: str = CHAMPION) -> DataFrame:
    """Return the ``select_champions`` row with the given model name and alias, including its features and weights."""
    return champions.filter(
        (F.col("model_name") == name) & (F.col("model_alias") == alias)
    )


def get_champions_for_role(champions: DataFrame, role: str) -> DataFrame:
    """Return each series' champion for ``role`` as a struct of that name, with weights in the role's feature order."""
    feature_literals = ", ".join(f"'{name}'" for name in ROLE_FEATURES[role])
    weights_expr = f"transform(array({feature_literals}), name -> get(weights, int(array_position(features, name)) - 1))"
    model_expr = f"struct(model_name, model_version, model_alias, alpha, recorded, intercept, {weights_expr} AS weights)"
    return champions.filter(F.col("model_role") == role).selectExpr(
        *SERIES_KEY, f"{model_expr} AS {role}"
    )


def build_registry_entries(
    models: DataFrame, grids: DataFrame, role: str, validated_horizon_days: int
) -> DataFrame:
    """Convert fitted ridge models to entries for ``assign_next_versions``, keeping any holdout size and metrics."""
    if "holdout_rows" not in models.columns:
        models = models.selectExpr(
            "*", "0L AS holdout_rows", *(f"double(NULL) AS {name}" for name in METRICS)
        )
    named_models = models.join(
        grids.select("grid_id", "grid_name"), "grid_id"
    ).withColumns(
        {"model_name": model_name(role), "features": F.lit(ROLE_FEATURES[role])}
    )
    return named_models.selectExpr(
        *SERIES_KEY,
        f"'{role}' AS model_role",
        *("model_name", "alpha", "features", "weights", "intercept"),
        *(
            "training_rows",
            "training_start",
            "training_end",
            "training_rmse",
            "holdout_rows",
        ),
        *(f"{name} AS holdout_{name}" for name in METRICS),
        f"{validated_horizon_days} AS validated_horizon_days",
        "struct(double(NULL) AS cv_mape, mape AS holdout_mape, double(NULL) AS backtest_mape) AS recorded",
    )


def build_selection_entries(
    best_models: DataFrame, grids: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Build each grid's selected-model entry for ``assign_next_versions``. Expects ``cv_mape`` and holdout metrics."""
    totals = best_models.join(
        grids.select("grid_id", "grid_name"), "grid_id"
    ).withColumn("zone_name", F.lit(TOTAL_ZONE))
    named_models = totals.withColumns(
        {"model_name": model_name(SELECTED), "features": F.lit(list(features))}
    )
    return named_models.selectExpr(
        *SERIES_KEY,
        f"'{SELECTED}' AS model_role",
        *(
            "model_name",
            "model_kind",
            "parameters",
            "alpha",
            "features",
            "model_table",
            "model_table_version",
        ),
        *("training_rows", "training_start", "training_end", "holdout_rows"),
        *(f"{name} AS holdout_{name}" for name in METRICS),
        "struct(cv_mape, mape AS holdout_mape, double(NULL) AS backtest_mape) AS recorded",
    )


def assign_next_versions(
    registry: DataFrame, entries: DataFrame, registered_at: datetime
) -> DataFrame:
    """Assign each entry its model's next version and return the rows to append, with all registry columns.

    An entry is skipped if the model's latest version already has the same ``release_id``.
    """
    if "release_id" not in registry.columns:
        registry = registry.selectExpr("*", "string(NULL) AS release_id")
    latest = select_champions(registry).selectExpr(
        *MODEL_KEY, "model_version AS last_version", "release_id AS last_release"
    )
    new_versions = (
        entries.join(latest, MODEL_KEY, "left")
        .filter("release_id IS DISTINCT FROM last_release")
        .withColumn("version_text", F.expr("string(coalesce(last_version, 0) + 1)"))
        .withColumn("registered_at", F.lit(registered_at))
        .drop("last_version", "last_release")
    )
    return union_by_name(
        registry.limit(0), with_new_ids(new_versions, MODEL_KEY, "version_id", registry)
    )
