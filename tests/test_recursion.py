"""Tests for recursive forecasting on batches of states with different horizons, holidays and missing values."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from tests.support.compare import tuples
from wattloom.columns import BRIDGE_FEATURES
from wattloom.functions.dates import calendar_arrays, calendar_features
from wattloom.operators.forecast import roll_forward

ORIGIN = date(2024, 2, 27)
SCHEMA = """name string, origin_date date, trend_days int, history array<double>, holidays array<date>,
    horizon_days int, bridge struct<weights array<double>, intercept double>"""


def test_batched_forecast_handles_horizons_holidays_and_nulls_per_state(spark):
    weights = [
        {"lag_1_day": 1.0, "is_holiday": -5.0}.get(name, 0.0)
        for name in BRIDGE_FEATURES
    ]
    rows = [
        (
            "holiday",
            ORIGIN,
            40,
            [100.0] * 31,
            [ORIGIN, ORIGIN + timedelta(2)],
            3,
            (weights, 1.0),
        ),
        ("plain", ORIGIN, 40, [10.0] * 30, None, 2, (weights, 1.0)),
        ("unfitted", ORIGIN, 40, [10.0] * 30, [], 1, (None, 1.0)),
    ]
    forecast_df = roll_forward(spark.createDataFrame(rows, SCHEMA).coalesce(1), (4, 5))
    assert (
        "lambdafunction"
        not in forecast_df._jdf.queryExecution().executedPlan().toString()
    )
    assert tuples(forecast_df, "name", "horizon_day", "predicted_demand_mw") == [
        *(("holiday", 1, 101), ("holiday", 2, 97), ("holiday", 3, 98)),
        *(("plain", 1, 11), ("plain", 2, 12), ("unfitted", 1, None)),
    ]


def test_numpy_and_spark_calendar_features_match(spark):
    columns = calendar_features(F.expr("date_from_unix_date(int(id))"), (4, 5))
    expected = (
        spark.range(-800, 1200).withColumns(columns).drop("id").toArrow().to_pydict()
    )
    actual = calendar_arrays(np.arange(-800, 1200).astype("datetime64[D]"), (4, 5))
    assert {name: values.tolist() for name, values in actual.items()} == expected
