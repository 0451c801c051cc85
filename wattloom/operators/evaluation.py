"""Holdout evaluation, expanding-window cross-validation and model selection. Data is split by observation date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.columns import (
    ANCHOR_FEATURES,
    ANCHOR_LABEL,
    GRID_KEY,
    OVER_SERIES,
    SERIES_KEY,
)
from wattloom.functions.accuracy import (
    METRICS,
    absolute_error,
    array_metrics,
    metrics,
    percentage_error,
)
from wattloom.operators.ridge import fit_ridge, get_out_of_sample_predictions
from wattloom.operators.salting import GridSalts

# Placeholder zone name for summary rows that cover all zones of a grid.
ALL_ZONES = "*"


def fit_holdout_models(
    df: DataFrame,
    key_cols: Sequence[str],
    cutoff: date,
    alpha: float,
    features: Sequence[str] = ANCHOR_FEATURES,
) -> DataFrame:
    """Fit an anchor model per key on rows up to and including ``cutoff``, returning later rows in ``scored``."""
    is_holdout = F.col("obs_date") > cutoff
    passthrough_cols = ["obs_date", "demand_mw", ANCHOR_LABEL]
    return fit_ridge(
        df, key_cols, features, ANCHOR_LABEL, [alpha], is_holdout, passthrough_cols
    ).filter("period = 0")


def with_holdout_metrics(models: DataFrame) -> DataFrame:
    """Replace ``scored`` with the ``holdout_rows`` count and error metrics. Metrics are null for an empty holdout."""
    return models.withColumns(
        {
            "holdout_rows": F.size("scored").cast("bigint"),
            **array_metrics("scored", "ridge_pred", ANCHOR_LABEL),
        }
    ).drop("scored", "period", "next_period")


def compute_holdout_metrics(
    predictions: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compute the ``holdout_rows`` count and the error metrics of the ``prediction`` column per key."""
    return predictions.groupBy(*key_cols).agg(
        F.count("*").alias("holdout_rows"), *metrics("prediction", ANCHOR_LABEL)
    )


def with_grid_means(zone_metrics: DataFrame, salts: GridSalts) -> DataFrame:
    """Add each metric's unweighted mean over the grid's zones."""
    means = zone_metrics.groupBy(*GRID_KEY).agg(
        *(F.avg(name).alias(f"grid_mean_{name}") for name in METRICS)
    )
    return salts.join(zone_metrics, means, GRID_KEY)


def _fold_name(year: Column, fold_years: Sequence[int]) -> Column:
    return F.concat(
        F.lit("fold_"), F.array_position(F.lit(sorted(fold_years)), year).cast("string")
    )


def validate_ridge(
    df: DataFrame,
    key_cols: Sequence[str],
    fold_years: Sequence[int],
    alphas: Sequence[float],
) -> DataFrame:
    """Compute ridge and persistence metrics per key, fold and alpha, without replicating rows per fold or alpha.

    Each fold validates on one of ``fold_years`` and trains on all earlier rows. It is skipped if either set is empty.
    """
    year = F.year("obs_date")
    period = F.greatest(year, F.lit(min(fold_years) - 1))
    passthrough_cols = ["demand_mw", ANCHOR_LABEL]
    models = (
        fit_ridge(
            df.filter(year <= max(fold_years)),
            key_cols,
            ANCHOR_FEATURES,
            ANCHOR_LABEL,
            alphas,
            period,
            passthrough_cols,
        )
        .filter(F.col("next_period").isin(list(fold_years)))
        .withColumn("fold", _fold_name(F.col("next_period"), fold_years))
    )
    group_cols = [*key_cols, "fold", "alpha", "training_rows"]
    return (
        get_out_of_sample_predictions(models, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("validation_rows"),
            *metrics("demand_mw", ANCHOR_LABEL, "baseline_"),
            *metrics("ridge_pred", ANCHOR_LABEL, "ridge_"),
        )
    )


def build_expanding_folds(
    df: DataFrame, fold_years: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation rows of each ``fold``, for models that must be refitted on row-level data."""
    fold_year = F.col("fold_year")
    fold_rows = df.withColumn("fold_year", F.explode(F.lit(sorted(fold_years))))
    fold_rows = fold_rows.withColumn("fold", _fold_name(fold_year, fold_years))
    return fold_rows.filter(F.year("obs_date") < fold_year), fold_rows.filter(
        F.year("obs_date") == fold_year
    )


def unpivot_by_model_kind(
    results: DataFrame, kinds: Sequence[str], suffixes: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot ``<kind>_<suffix>`` columns into one row per ``model_kind`` with ``<suffix>`` columns."""
    wide_cols = [f"{kind}_{suffix}" for kind in kinds for suffix in suffixes]
    stack_args = ", ".join(
        f"'{kind}', " + ", ".join(f"{kind}_{suffix}" for suffix in suffixes)
        for kind in kinds
    )
    return results.selectExpr(
        "*", f"stack({len(kinds)}, {stack_args}) AS (model_kind, {', '.join(suffixes)})"
    ).drop(*wide_cols)


def _fold_aggregates() -> list[Column]:
    return [
        F.count("*").alias("result_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in METRICS),
        F.stddev_samp("mape").alias("std_mape"),
    ]


def summarize_folds(results: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean of each fold metric and the sample standard deviation of ``mape`` per key."""
    return results.groupBy(*key_cols).agg(*_fold_aggregates())


def summarize_zone_folds(results: DataFrame) -> DataFrame:
    """Like ``summarize_folds``, per zone and model kind, with a grid-level rollup labelled ``ALL_ZONES``."""
    zone_cols = [*SERIES_KEY, "model_kind"]
    grid_cols = [*GRID_KEY, "model_kind"]
    return (
        results.groupingSets([zone_cols, grid_cols], *zone_cols)
        .agg(*_fold_aggregates())
        .fillna(ALL_ZONES, ["zone_name"])
    )


def flag_best_alphas(results: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Summarize fold results per alpha and flag each key's lowest ``mean_mape``. Ties go to the smaller alpha."""
    rank_window = Window.partitionBy(*key_cols).orderBy(
        F.asc_nulls_last("mean_mape"), "alpha"
    )
    return summarize_folds(results, [*key_cols, "alpha"]).select(
        *key_cols,
        "alpha",
        F.expr("int(result_count) AS fold_count"),
        *("mean_mae", "mean_mape", "std_mape"),
        (F.row_number().over(rank_window) == 1).alias("is_best"),
    )


def recommend_strategies(fold_results: DataFrame, zones: DataFrame) -> DataFrame:
    """Recommend ridge only where it beat persistence in ``validate_ridge``. Zones without results keep their strategy."""
    means = fold_results.groupBy(*SERIES_KEY).agg(
        *(F.avg(name).alias(name) for name in ("baseline_mape", "ridge_mape"))
    )
    comparison = zones.join(means, SERIES_KEY, "left").selectExpr(
        *SERIES_KEY,
        "strategy AS configured_strategy",
        "baseline_mape",
        "ridge_mape",
        "baseline_mape - ridge_mape AS improvement_points",
        """CASE ridge_mape < baseline_mape WHEN true THEN 'ridge' WHEN false THEN 'baseline' ELSE strategy END
           AS recommended_strategy""",
    )
    return comparison.selectExpr(
        "*", "recommended_strategy != configured_strategy AS differs"
    )


def compare_model_kinds(
    predictions: DataFrame,
    key_cols: Sequence[str],
    kinds: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Compute the row count and the metrics of each ``<kind>_pred`` column per key, in wide format."""
    all_metrics = [
        metric
        for kind in kinds
        for metric in metrics(f"{kind}_pred", ANCHOR_LABEL, f"{kind}_")
    ]
    return predictions.groupBy(*key_cols).agg(
        F.count("*").alias(count_col), *all_metrics
    )


def rank_model_kinds(
    fold_results: DataFrame, key_cols: Sequence[str], kinds: Sequence[str]
) -> DataFrame:
    """Average per-fold ``compare_model_kinds`` metrics by key and ``model_kind``, and add ``model_rank`` by ``mape``.

    A kind with a null ``mape`` ranks last, and ties are broken by the order of ``kinds``.
    """
    # Average before unpivoting so that every kind sums its folds in the same order and ties stay exact.
    means = (
        F.avg(f"{kind}_{name}").alias(f"{kind}_{name}")
        for kind in kinds
        for name in METRICS
    )
    averaged = unpivot_by_model_kind(
        fold_results.groupBy(*key_cols).agg(
            F.expr("int(count(*)) AS fold_count"), *means
        ),
        kinds,
    )
    kind_position = F.array_position(F.lit(list(kinds)), F.col("model_kind"))
    rank_window = Window.partitionBy(*key_cols).orderBy(
        F.asc_nulls_last("mape"), kind_position
    )
    return averaged.withColumn("model_rank", F.row_number().over(rank_window))


def error_columns(kind: str) -> list[Column]:
    """Return the prediction, absolute error and percentage error columns for a model kind."""
    return [
        F.col(f"{kind}_pred"),
        absolute_error(f"{kind}_pred", ANCHOR_LABEL).alias(f"{kind}_abs_error"),
        percentage_error(f"{kind}_pred", ANCHOR_LABEL).alias(f"{kind}_pct_error"),
    ]


def compute_persistence_metrics(days: DataFrame, horizon_days: int) -> DataFrame:
    """Compute persistence baseline metrics per series and horizon, using only ``is_real`` origins and actuals."""
    horizons = range(1, horizon_days + 1)
    with_actuals = (
        days.selectExpr(
            *SERIES_KEY, "obs_date", "if(is_real, demand_mw, NULL) AS real_mw"
        )
        .selectExpr(
            "*",
            *(
                f"lead(real_mw, {horizon}) {OVER_SERIES} AS actual_{horizon}"
                for horizon in horizons
            ),
        )
        .filter("real_mw IS NOT NULL")
    )
    horizon_metrics = [
        F.struct(
            F.expr(f"{horizon} AS horizon_day"),
            F.expr(f"count(actual_{horizon}) AS samples"),
            *metrics("real_mw", f"actual_{horizon}"),
        )
        for horizon in horizons
    ]
    aggregated = with_actuals.groupBy(*SERIES_KEY).agg(
        F.array(*horizon_metrics).alias("horizons")
    )
    return aggregated.select(*SERIES_KEY, F.inline("horizons")).filter("samples > 0")
