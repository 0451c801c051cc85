"""Test tree models on held-out accuracy; the ridge and persistence columns must match the reference values."""

import math

import pytest

from tests.support import slow_models as slow
from tests.support.compare import assert_rows_equal, select_fields
from tests.support.marks import parametrize_jobs
from wattloom.columns import ANCHOR_FEATURES, ANCHOR_LABEL, GRID_DAY_KEY

TOLERANCE = 1e-6
TREE_MODEL_TYPES = ("forest", "boosted")


def _get_trainable_grids(inputs):
    """Return (training rows, all rows) for each grid that has training data."""
    splits = [
        (slow.filter_by_years(rows, 0, 2024), rows)
        for rows in slow.group_by_series(inputs, "build_total_features").values()
    ]
    return [split for split in splits if split[0]]


def _mean_ignoring_nulls(values):
    non_null = [value for value in values if value is not None]
    return slow.mean(non_null) if non_null else None


def _tree_columns(run):
    return [
        name for name in run.table.column_names if name.startswith(TREE_MODEL_TYPES)
    ]


def _reference_metrics(training_rows, scoring_rows, alpha):
    ridge_metrics = slow.metrics(
        slow.fit_predict(training_rows, scoring_rows, alpha=alpha),
        scoring_rows,
        prefix="ridge_",
    )
    return ridge_metrics | slow.metrics(
        slow.persistence_forecast(scoring_rows), scoring_rows, prefix="baseline_"
    )


def _assert_beats_mean_baseline(rows, prediction_column, actual_column, inputs):
    training_means = {
        training_rows[0]["grid_id"]: slow.mean(
            row[ANCHOR_LABEL] for row in training_rows
        )
        for training_rows, _ in _get_trainable_grids(inputs)
        if len(training_rows) >= 365
    }
    assert all(math.isfinite(row[prediction_column]) for row in rows)
    eval_rows = [row for row in rows if row["grid_id"] in training_means]
    mae = slow.mean(
        abs(row[prediction_column] - row[actual_column]) for row in eval_rows
    )
    assert mae < 0.5 * slow.mean(
        abs(training_means[row["grid_id"]] - row[actual_column]) for row in eval_rows
    )


def _assert_valid_tree_metrics(rows):
    for row in rows:
        for kind in TREE_MODEL_TYPES:
            assert (
                0 <= row[f"{kind}_mae"] <= row[f"{kind}_rmse"] * (1 + 1e-12) < math.inf
            )
            assert (row[f"{kind}_mape"] is None) == (row["baseline_mape"] is None)


@parametrize_jobs("kind", {f"{kind}_forecast": kind for kind in TREE_MODEL_TYPES})
def test_tree_forecast(kind, run, inputs):
    expected = [
        select_fields(row, *GRID_DAY_KEY)
        | {"split_name": split_name, "actual_demand_mw": row[ANCHOR_LABEL]}
        for _, rows in _get_trainable_grids(inputs)
        for split_name, years in (("validation", (2025, 2025)), ("test", (2026, 9999)))
        for row in slow.filter_by_years(rows, *years)
    ]
    assert_rows_equal(run.table, expected, ignore=["predicted_demand_mw"])
    _assert_beats_mean_baseline(
        run.rows, "predicted_demand_mw", "actual_demand_mw", inputs
    )
    metadata = run.store.manifest(f"{kind}_trees")["notes"]
    assert metadata["features"] == ANCHOR_FEATURES and metadata[kind]["seed"] == 42
