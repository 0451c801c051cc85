"""Tests that salted joins spread a skewed grid across partitions without changing results, with broadcasts disabled."""

import re
from collections import defaultdict

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.inputs import Inputs, write_tables
from tests.support.odd_rows import GridBuilder
from wattloom.cli import JOBS
from wattloom.columns import ANCHOR_LABEL, GRID_DAY_KEY, SERIES_KEY
from wattloom.functions.accuracy import METRICS
from wattloom.operators import collection, evaluation, profiles, serving
from wattloom.operators.salting import GridSalts
from wattloom.plans.datasets import Datasets
from wattloom.settings import DEFAULTS


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return a session with auto-broadcast and AQE disabled, and an input directory where grid 1 has most zones."""
    session = spark.newSession()
    tables = defaultdict(list)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    GridBuilder(
        tables, 1, {f"Zone {number}": "ridge" for number in range(200)}
    ).complete(range(-33, 1))
    GridBuilder(tables, 2, {"Only": "ridge"}).complete(range(-33, 1))
    return session, write_tables(tmp_path_factory.mktemp("skewed"), tables)


def _extract_join_keys(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"(?:SortMerge|ShuffledHash)Join \[(.*?)\]", plan)
    ]


def test_skewed_grid_is_distributed_across_partitions(skewed):
    datasets = Datasets(*skewed)
    assert list(datasets.salts.counts) == [1]
    joined_df = datasets.salts.join(
        datasets.readings, datasets.weather, GRID_DAY_KEY, "left"
    )
    assert_rows_equal(
        joined_df,
        GridSalts().join(datasets.readings, datasets.weather, GRID_DAY_KEY, "left"),
    )
    partition_counts_df = (
        joined_df.selectExpr(*GRID_DAY_KEY, "spark_partition_id() AS task")
        .groupBy(*GRID_DAY_KEY, "task")
        .count()
    )
    assert (
        partition_counts_df.filter("grid_id = 1").agg({"count": "avg"}).first()[0] < 100
    )


@pytest.mark.parametrize(
    "name, keys",
    [
        ("demand_gap_runs", "grid_id, salt"),
        ("training_row_funnel", "grid_id, obs_date, salt"),
        ("forecast_readiness", "grid_id, origin_date, salt"),
    ],
)
def test_jobs_use_salted_join_keys_without_changing_results(skewed, name, keys):
    result_df = JOBS[name](*skewed)
    assert keys in _extract_join_keys(result_df)
    assert_rows_equal(result_df, Inputs(skewed[1]).table(name))


def test_operator_joins_by_grid_are_salted(skewed):
    datasets = Datasets(*skewed)
    df = datasets.readings.selectExpr(
        "*", "0 AS is_imputed", *(f"demand_mw AS {name}" for name in METRICS)
    )
    joins = [
        lambda salts: collection.filter_to_complete_days(df, datasets.zones, salts),
        lambda salts: evaluation.with_grid_means(df, salts),
        lambda salts: profiles.drill_down(df, df.filter("demand_mw > 800"), 2, salts),
    ]
    for join in joins:
        assert _extract_join_keys(join(datasets.salts))[0].endswith(", salt")
        assert_rows_equal(join(datasets.salts), join(GridSalts()))


def test_request_join_by_series_is_salted(skewed):
    datasets = Datasets(*skewed)
    value_exprs = (
        f"demand_mw AS {name}"
        for name in ("demand_mw", ANCHOR_LABEL, "predicted_demand_mw")
    )
    forecasts_df = datasets.readings.selectExpr(
        *SERIES_KEY, "obs_date AS forecast_date", *value_exprs
    )
    responses_df = serving.answer_requests(
        datasets.inputs["forecast_requests"],
        forecasts_df,
        datasets.series,
        DEFAULTS.train_end,
        4,
    )
    assert "grid_id, zone_name, salt" in _extract_join_keys(responses_df)
