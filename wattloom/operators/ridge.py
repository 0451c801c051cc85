"""Walk-forward ridge regression for many series in parallel.

MLlib fits one model per job, but this pipeline needs one per series, fold, penalty and backtest origin. Instead,
Spark groups the rows by series and tags each with its period. A task then needs only cumulative cross-product
sums, from which each model of the series is fitted with one small linear solve. A series has at most one row per
day, so group size is bounded by its date range.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.errors import require_columns
from wattloom.functions.linear import predict_with_null_check
from wattloom.operators.grouped import (
    sort_by_date,
    schema_ddl,
    to_list_column,
    to_matrix,
    prepend_key_columns,
)

# A standard deviation of at most this fraction of a feature's mean is treated as floating-point noise.
_NOISE_TOLERANCE = 1e-12

_EXTENT_SCHEMA = "training_rows bigint, training_start date, training_end date"
_MODEL_SCHEMA = f"""alpha double, {_EXTENT_SCHEMA}, training_rmse double, means array<double>, scales array<double>,
    weights array<double>, intercept double"""


def _cumulative_moments(
    values: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cumulative count, means and centred cross-products through each period, skipping rows with NaN."""
    is_valid = ~np.isnan(values).any(axis=1)
    # Shift by the first valid row to keep the sums small and limit cancellation when subtracting the means.
    offset = values[is_valid.argmax()]
    shifted = np.column_stack([np.ones(len(values)), values - offset])
    shifted[~is_valid] = 0
    sums = np.cumsum(
        [period.T @ period for period in np.split(shifted, starts[1:])], axis=0
    )
    count, totals = sums[:, 0, 0], sums[:, 0, 1:]
    mean = totals / np.maximum(count, 1)[:, None]
    return count, mean + offset, sums[:, 1:, 1:] - totals[:, :, None] * mean[:, None, :]


def _solve(
    count: np.ndarray, mean: np.ndarray, scatter: np.ndarray, alpha: float
) -> dict[str, np.ndarray]:
    """Solve the ridge normal equations for each set of moments. The last variable is the label."""
    n_samples = np.maximum(count, 1)
    means = mean[:, :-1]
    stddev = np.sqrt(
        np.maximum(np.einsum("pii->pi", scatter)[:, :-1], 0) / n_samples[:, None]
    )
    has_variance = stddev > _NOISE_TOLERANCE * np.abs(means)
    scales = np.where(has_variance, stddev, 1.0)
    inv_scales = has_variance / scales
    gram = scatter[:, :-1, :-1] * inv_scales[:, :, None] * inv_scales[:, None, :]
    xty = scatter[:, :-1, -1] * inv_scales
    scaled_weights = np.linalg.solve(
        gram + alpha * np.eye(means.shape[1]), xty[:, :, None]
    )[:, :, 0]
    squared_error = scatter[:, -1, -1] - (
        scaled_weights * (xty + alpha * scaled_weights)
    ).sum(axis=1)
    weights = np.where(has_variance, scaled_weights / scales, 0.0)
    return {
        "training_rmse": np.sqrt(np.maximum(squared_error, 0) / n_samples),
        "means": means,
        "scales": scales,
        "weights": weights,
        "intercept": mean[:, -1] - (weights * means).sum(axis=1),
    }


def _fit_series(
    rows: pa.Table,
    features: Sequence[str],
    label: str,
    alphas: Sequence[float],
    carry: Sequence[str],
) -> pa.Table:
    rows = sort_by_date(rows)
    values = to_matrix(rows, [*features, label])
    periods, starts, period_idx = np.unique(
        rows["period"].to_numpy(), return_index=True, return_inverse=True
    )
    count, mean, scatter = _cumulative_moments(values, starts)
    valid_first_idx = np.argsort(np.isnan(values).any(axis=1), kind="stable")
    ends = np.append(starts[1:], len(rows))
    test_slice = slice(ends[0], None)
    model_idx = period_idx[ends[0] :] - 1

    tables = []
    for alpha in alphas:
        model = _solve(count, mean, scatter, alpha)
        columns = {
            "period": periods,
            "next_period": pa.array([*periods[1:], None], pa.int32()),
            "alpha": np.full(len(periods), float(alpha)),
            "training_rows": count.astype(np.int64),
            "training_start": rows["obs_date"].take(
                np.full(len(periods), valid_first_idx[0])
            ),
            "training_end": rows["obs_date"].take(
                valid_first_idx[count.astype(int) - 1]
            ),
            **{
                name: to_list_column(array) if array.ndim == 2 else array
                for name, array in model.items()
            },
        }
        if carry:
            predictions = (values[test_slice, :-1] * model["weights"][model_idx]).sum(
                axis=1
            )
            fields = [rows[name].combine_chunks()[test_slice] for name in carry]
            fields.append(pa.array(predictions + model["intercept"][model_idx]))
            scored = pa.StructArray.from_arrays(fields, [*carry, "ridge_pred"])
            columns["scored"] = pa.ListArray.from_arrays(
                np.append(ends, len(rows)) - ends[0], scored
            )
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def fit_ridge(
    rows: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str],
    label: str,
    alphas: Sequence[float],
    period: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fit one model per key, alpha and ``period`` on an expanding window: that period and all earlier ones.

    Each model minimises the sum of squared errors plus alpha times the squared weights, with features standardized
    by their mean and population standard deviation. The intercept is not penalized and constant features get weight 0.
    ``weights`` and ``intercept`` are returned for the unscaled features. Rows with nulls are excluded from training.

    ``period`` is an integer that must be non-decreasing in ``obs_date``; by default all rows share one period. If
    ``carry`` lists passthrough columns, each model also predicts the rows of the ``next_period``; see
    ``get_out_of_sample_predictions``.
    """
    required_cols = list(
        dict.fromkeys([*key_cols, "obs_date", *features, label, *carry])
    )
    require_columns(rows, required_cols, "the training table")
    schema = (
        f"{schema_ddl(rows, key_cols)}, period int, next_period int, {_MODEL_SCHEMA}"
    )
    if carry:
        schema += (
            f", scored array<struct<{schema_ddl(rows, carry)}, ridge_pred double>>"
        )
    fit_group = partial(
        _fit_series,
        features=list(features),
        label=label,
        alphas=list(alphas),
        carry=list(carry),
    )
    return (
        rows.withColumn("period", F.lit(0) if period is None else period.cast("int"))
        .selectExpr(*required_cols, "period")
        .groupBy(*key_cols)
        .applyInArrow(
            lambda group: prepend_key_columns(group, key_cols, fit_group(group)), schema
        )
        .filter("training_rows > 0")
    )


def compute_sufficient_stats(
    rows: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str],
    label: str,
    period: Column,
) -> DataFrame:
    """Compute the ridge sufficient statistics per key and date ``period``. The rows must not contain nulls.

    The statistics are the row count, date range, ``means`` of the features and label, and upper triangle of the centred
    cross-product matrix (``products``). ``period`` must be non-decreasing in ``obs_date``.
    """
    upper_idx = np.triu_indices(len(features) + 1)

    def summarize_group(group: pa.Table) -> pa.Table:
        group = sort_by_date(group)
        _, starts, counts = np.unique(
            group["period"].to_numpy(), return_index=True, return_counts=True
        )
        periods = np.split(to_matrix(group, [*features, label]), starts[1:])
        _, means, scatters = map(
            np.concatenate,
            zip(*(_cumulative_moments(values, starts[:1]) for values in periods)),
        )
        stats = {
            "period": group["period"].take(starts),
            "training_rows": counts,
            "training_start": group["obs_date"].take(starts),
            "training_end": group["obs_date"].take(starts + counts - 1),
            "means": to_list_column(means),
            "products": to_list_column([scatter[upper_idx] for scatter in scatters]),
        }
        return prepend_key_columns(group, key_cols, pa.table(stats))

    schema = f"{schema_ddl(rows, key_cols)}, period date, {_EXTENT_SCHEMA}, means array<double>, products array<double>"
    grouped = rows.select(
        *key_cols, "obs_date", *features, label, period.alias("period")
    ).groupBy(*key_cols)
    return grouped.applyInArrow(summarize_group, schema)


def fit_from_sufficient_stats(
    stats: DataFrame, key_cols: Sequence[str], alpha: float
) -> DataFrame:
    """Fit one model per key from ``compute_sufficient_stats`` output, equivalent to ``fit_ridge`` on all its rows."""

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("training_start")
        counts = group["training_rows"].to_numpy()
        means, products = (
            np.stack(group[name].to_numpy()) for name in ("means", "products")
        )
        # Shift by the first period's means so that a constant feature has exactly zero variance.
        shifts = means - means[0]
        mean = counts @ shifts / counts.sum()
        within_scatter = np.zeros((len(mean), len(mean)))
        within_scatter[np.triu_indices(len(mean))] = products.sum(axis=0)
        scatter = (
            within_scatter
            + np.triu(within_scatter, 1).T
            + (shifts - mean).T * counts @ (shifts - mean)
        )
        model = _solve(
            counts.sum(keepdims=True), (means[0] + mean)[None], scatter[None], alpha
        )
        columns = {
            "alpha": [float(alpha)],
            "training_rows": counts.sum(keepdims=True),
            "training_start": group["training_start"][:1],
            "training_end": group["training_end"][-1:],
            **{
                name: to_list_column(array) if array.ndim == 2 else array
                for name, array in model.items()
            },
        }
        return prepend_key_columns(group, key_cols, pa.table(columns))

    return stats.groupBy(*key_cols).applyInArrow(
        fit_group, f"{schema_ddl(stats, key_cols)}, {_MODEL_SCHEMA}"
    )


def get_out_of_sample_predictions(
    models: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Return one row per out-of-sample prediction, with ``model_cols``, the passthrough columns and ``ridge_pred``."""
    return models.select(*model_cols, F.inline("scored"))


def score(rows: DataFrame, model: str, features: Sequence[str], name: str) -> DataFrame:
    """Add the prediction of struct column ``model`` as ``name``. Missing or null features raise an error naming them."""
    require_columns(rows, features, "the table to score")
    return rows.withColumn(
        name, F.when(F.isnotnull(model), predict_with_null_check(model, features))
    )


def explode_weights(
    models: DataFrame, key_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return one row per model and feature, with the feature's mean, scale, and scaled and raw weights."""
    return models.select(
        "*", F.posexplode(F.lit(list(features))).alias("position", "feature")
    ).selectExpr(
        *key_cols,
        "feature",
        "means[position] AS feature_mean",
        "scales[position] AS feature_scale",
        "weights[position] * scales[position] AS scaled_weight",
        "weights[position] AS raw_weight",
        "intercept",
    )
