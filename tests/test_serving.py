"""Tests that published responses and documents match the forecast tables, rounded to two decimals."""

import json

import pytest
from tests.support.compare import assert_rows_equal, index_by_key, select_fields
from tests.support.marks import parametrize_jobs
from wattloom.columns import SERIES_KEY
from wattloom.plans.forecasting import recursive_bridge_forecast
from wattloom.settings import Settings


def _round_floats(row):
    return {
        name: round(value, 2) if isinstance(value, float) else value
        for name, value in row.items()
    }


@parametrize_jobs(
    "table",
    {
        "forecast_zones_extended": "zone_forecast_csv",
    },
)
def test_exports_are_rounded_to_two_decimals(table, run):
    published = run.store.read(table).select(*run.table.column_names).toArrow()
    assert_rows_equal(published, run.table, tolerance=0.00501)
    assert all(row == _round_floats(row) for row in published.to_pylist())


@pytest.mark.job("forecast_total_extended")
def test_totals_without_a_current_forecast_are_reported(run, inputs):
    totals = [
        row
        for row in inputs.rows("forecast_readiness")
        if row["zone_name"] == "National"
    ]
    blocked = [
        select_fields(row, *SERIES_KEY) | {"reason": row["obstacle"]}
        for row in totals
        if row["obstacle"]
    ]
    assert_rows_equal(run.store.read("reports/totals_without_forecast"), blocked)
    stale_grid_ids = {
        row["grid_id"]
        for row in totals
        if row["forecast_days"] and not row["reaches_tomorrow"]
    }
    assert (
        stale_grid_ids
        and index_by_key(
            run.published("reports/totals_ending_before_tomorrow"), "grid_id"
        ).keys()
        == stale_grid_ids
    )


@pytest.mark.job("recursive_bridge_forecast")
def test_extending_horizon_preserves_earlier_predictions(spark, run, inputs):
    extended_df = recursive_bridge_forecast(
        spark, inputs.folder, settings=Settings(horizon_days=40)
    )
    assert_rows_equal(extended_df.filter("horizon_day <= 8"), run.table)
    assert extended_df.dropna().count() == 5 * len(run.table)
