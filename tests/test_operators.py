"""Unit tests for operators, using small inputs that can be verified by hand."""

from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import tuples
from wattloom.columns import BRIDGE_FEATURES, GRID_KEY, PANEL_COLUMNS
from wattloom.errors import MissingColumnsError
from wattloom.operators import checks, coverage
from wattloom.operators.forecast import roll_forward
from wattloom.operators.keyed import keep_latest, number_rows, upsert
from wattloom.operators.repair import build_panel
from wattloom.operators.ridge import fit_ridge, get_out_of_sample_predictions, score
from wattloom.settings import BoostingSettings, ForestSettings

SMALL_TREES = {
    "forest": ForestSettings(trees=120, max_depth=4),
    "boosted": BoostingSettings(trees=60, learning_rate=0.2),
}


def day(offset):
    return date(1970, 1, 1) + timedelta(offset)


def create_regression_df(spark, rows):
    dated_rows = [(1, day(index), *map(float, row)) for index, row in enumerate(rows)]
    return spark.createDataFrame(
        dated_rows, "grid_id long, obs_date date, x double, other double, y double"
    )


def test_deduplication_keeps_entire_latest_row_and_upsert_is_idempotent(spark):
    rows = [("a", 2, None), ("a", 1, 5.0), ("a", 2, None), ("b", 3, 7.0)]
    reports_df = spark.createDataFrame(rows, "k string, id int, v double")
    updates_df = keep_latest(reports_df, ["k"], "id")
    target_df = spark.createDataFrame([("a", 1.0), ("c", 2.0)], "k string, v double")
    merged_df = upsert(target_df, updates_df, ["k"], ["v"])
    assert tuples(merged_df, *merged_df.columns) == [
        ("a", None, "updated"),
        ("b", 7.0, "inserted"),
        ("c", 2.0, "kept"),
    ]
    rerun_df = upsert(merged_df, updates_df, ["k"], ["v"])
    assert tuples(rerun_df, *rerun_df.columns) == [
        ("a", None, "unchanged"),
        ("b", 7.0, "unchanged"),
        ("c", 2.0, "kept"),
    ]


def test_rows_are_numbered_across_blocks(spark):
    df = (
        spark.range(40)
        .selectExpr("id", "id % 2 AS side", "id div 7 AS block")
        .repartition(3)
    )
    assert tuples(number_rows(df, ["side"], "block", ["id"], "n"), "id", "n") == [
        (i, i // 2 + 1) for i in range(40)
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.sets(st.integers(-130, 130)), st.integers(-140, 0), st.integers(-5, 140))
def test_day_masks_find_exactly_the_missing_days(spark, absent, first, last):
    present = set(range(-130, 131)) - absent
    rows = [(1, None), *((1, day(offset)) for offset in present)]
    df = spark.createDataFrame(rows * 2, "grid_id long, obs_date date")
    coverage_df = coverage.summarize_coverage(
        coverage.build_day_masks(df, GRID_KEY), GRID_KEY
    )
    missing_df = coverage.find_missing_days(
        coverage_df, F.lit(day(first)), F.lit(day(last))
    )
    assert tuples(missing_df, "obs_date") == [
        (day(offset),) for offset in range(first, last + 1) if offset not in present
    ]


def test_consecutive_dates_collapse_into_runs(spark):
    dates_df = spark.createDataFrame(
        [(1, day(offset)) for offset in (1, 2, 3, 7, 9, 10)],
        "grid_id long, obs_date date",
    )
    assert tuples(
        coverage.collapse_date_runs(dates_df, GRID_KEY), "start_date", "day_count"
    ) == [(day(1), 3), (day(7), 1), (day(9), 2)]


def test_gaps_are_interpolated_and_edges_are_filled_with_nearest_value(spark):
    measures = {1: (1000.0, 10.0), 2: (None, 999.0), 3: (None, 30.0), 5: (180.0, None)}
    readings = [(1, "A", day(offset), *values) for offset, values in measures.items()]
    fixes = [
        (1, "A", day(1), "demand", 100.0),
        (1, "A", day(2), "load_shed", None),
        (1, "A", day(4), "demand", 1.0),
    ]
    key_schema = "grid_id long, zone_name string"
    panel_df = build_panel(
        spark.createDataFrame(
            readings,
            f"{key_schema}, obs_date date, demand_mw double, load_shed_mw double",
        ),
        spark.createDataFrame(
            [(1, "A", day(0), day(6))], f"{key_schema}, first_date date, last_date date"
        ),
        spark.createDataFrame(
            fixes, f"{key_schema}, obs_date date, fix_kind string, demand_mw double"
        ),
    )
    assert tuples(panel_df, "trend_days", *PANEL_COLUMNS[3:]) == [
        (0, 100, 0, 0, 1, 1),
        (1, 100, 10, 1, 0, 0),
        (2, 120, 20, 0, 0, 1),
        (3, 140, 30, 0, 0, 1),
        (4, 160, 0, 0, 1, 1),
        (5, 180, 0, 0, 0, 0),
        (6, 180, 0, 0, 1, 1),
    ]


def test_panel_check_counts_violations_per_rule(spark):
    rows = [(1, "A", day(0), 1.0, 0.0, 0, 0, 0)] * 3
    rows += [(1, "A", day(1), None, 0.0, 2, 0, 0), (1, "B", day(1), 1.0, 0.0, 0, 0, 0)]
    violations_df = checks.panel_table_rules(
        spark.createDataFrame(rows, PANEL_COLUMNS)
    ).filter("violations > 0")
    assert dict(violations_df.collect()) == {
        "repeated_key": 2,
        "null_demand_mw": 1,
        "bad_is_anomaly": 1,
        "incomplete_grid": 1,
    }


def test_empty_table_is_a_violation_when_disallowed(spark):
    violations_df = checks.keyed_table_rules(["id"], may_be_empty=False)(
        spark.range(0)
    ).filter("violations > 0")
    assert dict(violations_df.collect()) == {"empty_table": 1}


def test_ridge_shrinks_slope_and_ignores_constant_feature(spark):
    df = create_regression_df(spark, [(3, 0.1 + 0.2, 6), (1, 0.3, 2), (2, 0.3, 4)])
    model = fit_ridge(df, GRID_KEY, ["x", "other"], "y", [1.0]).first()
    assert (model.weights, model.scales[1], model.intercept) == (
        [pytest.approx(1.5), 0],
        1,
        pytest.approx(1),
    )


def test_ridge_splits_weight_between_identical_features_with_large_offset(spark):
    df = create_regression_df(spark, [(1e9 + x, 1e9 + x, 4 * x) for x in range(200)])
    assert fit_ridge(
        df, GRID_KEY, ["x", "other"], "y", [0.01]
    ).first().weights == pytest.approx([2 * 400 / 400.01] * 2)


def test_future_rows_do_not_leak_into_earlier_models(spark):
    def get_predictions(last_fold_label):
        df = create_regression_df(
            spark, [(x, x % 3, 2 * x if x < 20 else last_fold_label) for x in range(30)]
        ).repartition(3)
        models_df = fit_ridge(
            df, GRID_KEY, ["x", "other"], "y", [0.01], F.expr("floor(x / 10)"), ["x"]
        )
        return tuples(
            get_out_of_sample_predictions(models_df, GRID_KEY), "x", "ridge_pred"
        )

    baseline = get_predictions(0)
    assert baseline == get_predictions(1e6)
    assert baseline == [(x, pytest.approx(2 * x, rel=0.01)) for x in range(10, 30)]


def test_scoring_errors_name_missing_or_null_features(spark):
    model_expr = "struct(array(1D, 1D) AS weights, 0D AS intercept) AS model"
    df = spark.range(1).selectExpr(model_expr, "id AS x", "nullif(id, 0) AS z")
    with pytest.raises(MissingColumnsError, match="rain_mm"):
        score(df, "model", ["x", "rain_mm"], "predicted")
    with pytest.raises(PySparkException, match="null features: z"):
        score(df, "model", ["x", "z"], "predicted").collect()


def test_bridge_model_uses_previous_predictions_as_lags(spark):
    weights = [
        {"lag_1_day": 0.5, "lag_2_day": 0.25}.get(name, 0.0) for name in BRIDGE_FEATURES
    ]
    states_df = spark.createDataFrame(
        [(day(40), 40, [110.0, 100.0] + [0.0] * 28, None, 3, (weights, 10.0))],
        """origin_date date, trend_days int, history array<double>, holidays array<date>, horizon_days int,
           bridge struct<weights array<double>, intercept double>""",
    )
    columns = ("horizon_day", "predicted_demand_mw")
    assert tuples(roll_forward(states_df, (4, 5)), *columns) == [
        (1, 90),
        (2, 82.5),
        (3, 73.75),
    ]
    assert tuples(roll_forward(states_df, (4, 5), F.lit(0.0)), *columns) == [
        (1, 0),
        (2, 37.5),
        (3, 28.75),
    ]


def _exhaustive_tree(features, label, depth, min_leaf_size):
    """Return the fitted values of a regression tree built by searching every threshold of every feature."""
    splits = [
        features[:, column] <= value
        for column in range(features.shape[1])
        for value in np.unique(features[:, column])
    ]
    valid_splits = [
        left
        for left in splits
        if min_leaf_size <= left.sum() <= len(label) - min_leaf_size
    ]
    fitted = np.full(len(label), label.mean())
    if depth and valid_splits:
        left = min(
            valid_splits,
            key=lambda mask: label[mask].var() * mask.sum()
            + label[~mask].var() * (~mask).sum(),
        )
        for mask in (left, ~left):
            fitted[mask] = _exhaustive_tree(
                features[mask], label[mask], depth - 1, min_leaf_size
            )
    return fitted
