"""Reference ridge regression: row-level least squares, refitted from scratch per series, fold and forecast origin."""

import statistics
from functools import cache
from operator import itemgetter

import numpy as np

from tests.support.compare import group_by_key, select_fields
from wattloom.columns import ANCHOR_FEATURES, ANCHOR_LABEL, SERIES_KEY, TOTAL_ZONE


def columns(rows, names):
    return np.array([[row[name] for name in names] for row in rows], float).reshape(
        len(rows), len(names)
    )


class Ridge:
    """Solves ridge regression as ordinary least squares, augmented with one penalty row per feature."""

    def __init__(self, design, label, alpha=0.01):
        has_variance = np.ptp(design, axis=0) > 1e-9
        self.means = design.mean(axis=0)
        self.scales = np.where(has_variance, design.std(axis=0), 1)
        augmented = np.vstack(
            [
                (design - self.means) / self.scales * has_variance,
                np.sqrt(alpha) * np.eye(design.shape[1]),
            ]
        )
        self.scaled = np.linalg.lstsq(
            augmented, np.append(label - label.mean(), np.zeros(design.shape[1]))
        )[0]
        self.weights = self.scaled / self.scales
        self.intercept = label.mean() - self.weights @ self.means

    def predict(self, design):
        return design @ self.weights + self.intercept


def fit(rows, features=ANCHOR_FEATURES, label=ANCHOR_LABEL, alpha=0.01):
    return Ridge(columns(rows, features), columns(rows, [label])[:, 0], alpha)


def fit_predict(
    training_rows,
    scoring_rows,
    features=ANCHOR_FEATURES,
    label=ANCHOR_LABEL,
    alpha=0.01,
):
    return (
        fit(training_rows, features, label, alpha)
        .predict(columns(scoring_rows, features))
        .tolist()
    )


def mean(values):
    non_null = [value for value in values if value is not None]
    return statistics.fmean(non_null) if non_null else None


def sample_stddev(values):
    non_null = [value for value in values if value is not None]
    return statistics.stdev(non_null) if len(non_null) > 1 else None


def metrics(predictions, rows, label=ANCHOR_LABEL, prefix=""):
    pairs = [
        (abs(prediction - row[label]), row[label])
        for prediction, row in zip(predictions, rows, strict=True)
    ]
    return {
        f"{prefix}mae": mean(error for error, _ in pairs),
        f"{prefix}rmse": mean(error**2 for error, _ in pairs) ** 0.5 if pairs else None,
        f"{prefix}mape": mean(
            100 * error / abs(actual) for error, actual in pairs if actual
        ),
    }


def persistence_forecast(rows):
    return [row["demand_mw"] for row in rows]


def filter_by_years(rows, start_year, end_year):
    return [row for row in rows if start_year <= row["obs_date"].year <= end_year]


@cache
def group_by_series(inputs, name):
    """Return the rows of the named SQL definition, grouped by series and sorted by date."""
    rows = sorted(inputs.rows(name), key=itemgetter("obs_date"))
    return dict(
        group_by_key(({"zone_name": TOTAL_ZONE} | row for row in rows), *SERIES_KEY)
    )


def folds(rows):
    """Return (name, training rows, validation rows) for each fold where both sets are non-empty."""
    validation_years = {"fold_1": 2023, "fold_2": 2024, "fold_3": 2025}
    splits = [
        (name, filter_by_years(rows, 0, year - 1), filter_by_years(rows, year, year))
        for name, year in validation_years.items()
    ]
    return [split for split in splits if all(split)]


@cache
def zone_folds(inputs):
    results = []
    for rows in group_by_series(inputs, "build_zone_features").values():
        for fold, training_rows, validation_rows in folds(rows):
            row_counts = {
                "training_rows": len(training_rows),
                "validation_rows": len(validation_rows),
            }
            common_fields = (
                select_fields(rows[0], *SERIES_KEY) | {"fold": fold} | row_counts
            )
            for kind, predictions in (
                "baseline",
                persistence_forecast(validation_rows),
            ), ("ridge", fit_predict(training_rows, validation_rows)):
                results.append(
                    common_fields
                    | {"model_kind": kind}
                    | metrics(predictions, validation_rows)
                )
    return results


def zone_strategies(inputs):
    fold_metrics = group_by_key(zone_folds(inputs), *SERIES_KEY, "model_kind")
    recommendations = []
    for zone in inputs.rows("grid_zones"):
        baseline_mape, ridge_mape = (
            mean(
                row["mape"]
                for row in fold_metrics[zone["grid_id"], zone["zone_name"], kind]
            )
            for kind in ("baseline", "ridge")
        )
        recommended = (
            zone["strategy"]
            if ridge_mape is None
            else "ridge" if ridge_mape < baseline_mape else "baseline"
        )
        recommendations.append(
            select_fields(zone, *SERIES_KEY)
            | {
                "configured_strategy": zone["strategy"],
                "baseline_mape": baseline_mape,
                "ridge_mape": ridge_mape,
            }
            | {
                "improvement_points": (
                    None if ridge_mape is None else baseline_mape - ridge_mape
                )
            }
            | {
                "recommended_strategy": recommended,
                "differs": recommended != zone["strategy"],
            }
        )
    return recommendations


def _build_bridge_features(history, day, holidays):
    lags = [history[-lag] for lag in (1, 2, 3, 7, 14, 21, 30)]
    rolling_means = [
        sum(history[-window_size:]) / window_size for window_size in (7, 14, 30)
    ]
    calendar = [
        day.weekday(),
        day.month,
        day.day,
        day.timetuple().tm_yday,
        day.weekday() in (4, 5),
        day in holidays,
    ]
    return np.array([*lags, *rolling_means, *calendar, len(history)], float)


class _Refitter:
    """Refits a ridge model on a series' rows up to and including a cutoff date."""

    def __init__(self, rows, features, label):
        self.days = [row["obs_date"] for row in rows]
        self.design = columns(rows, features)
        self._label = columns(rows, [label])[:, 0]

    def through(self, cutoff_date):
        row_count = sum(obs_date <= cutoff_date for obs_date in self.days)
        return (
            Ridge(self.design[:row_count], self._label[:row_count])
            if row_count
            else None
        )
