"""Tests for source mixing, comparing sampled word counts with hand-computed targets."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_in_input_order,
    split_words,
)
from wattloom.llm.jobs import assign_source_weights
from wattloom.llm.mixing import _sampling_priority, plan_mix


def _create_weights_df(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double")


def _sum_sampled_words(rows):
    words_by_source = Counter()
    for row in rows:
        words_by_source[row["source"]] += row["copies"] * row["size"]
    return words_by_source


def test_capped_targets_are_redistributed_and_samples_are_nested(spark):
    rows = [(i, "w " * (1 + i % 3), None, "big") for i in range(9000)]
    rows += [
        (-i, "w " * 10, None, source) for source in ("small", None) for i in range(100)
    ]
    docs = documents(spark, rows)
    weights = _create_weights_df(
        spark,
        [("big", 1.0), ("small", 4.0), ("small", 1.0), (None, 2.0), ("absent", 9.0)],
    )
    targets = {
        0.1: {"big": 250, "small": 1250, None: 500},
        0.22: {"big": 800, "small": 2000, None: 1600},
        1.5: {"big": 26_000, "small": 2000, None: 2000},
        9.0: {"big": 36_000, "small": 2000, None: 2000},
    }
    plan, previous_copies = plan_mix(docs, weights, list(targets)), [0] * len(rows)
    for budget, expected in targets.items():
        actual = collect_in_input_order(plan.allot(docs, budget))
        assert {row["source"]: row["target"] for row in actual} == pytest.approx(
            expected
        )
        assert _sum_sampled_words(actual) == pytest.approx(expected, abs=1.5)
        assert all(
            previous <= row["copies"] <= 2
            for previous, row in zip(previous_copies, actual)
        )
        previous_copies = [row["copies"] for row in actual]
    assert (
        "Python"
        not in plan.draw(docs, 1.5)._jdf.queryExecution().executedPlan().toString()
    )
    with pytest.raises(ValueError, match="budgets"):
        plan.allot(docs, 0.5)


def test_edge_case_sampling_is_independent_of_partitioning(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "long " * 20_000, None, "unweighted"),
        (2, "", None, "blank"),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["key", "copies", "budget"], F.lit("own"))
    )
    weights = _create_weights_df(
        spark, [(None, 1.0), ("blank", 1.0), ("unweighted", None)]
    )
    allocations = collect_in_input_order(
        plan_mix(docs, weights, [0.002]).allot(docs, 0.002)
    )
    assert [row["size"] for row in allocations] == [
        len(split_words(row[1])) for row in rows
    ]
    assert _sum_sampled_words(allocations) == pytest.approx(
        {None: 40, "unweighted": 0, "blank": 0}, abs=4
    )
    sampled_df = plan_mix(docs.repartition(3), weights, [0.002]).draw(
        docs.repartition(2), 0.002
    )
    assert collect_in_input_order(sampled_df) == [
        row
        for row, allocation in zip(collect_in_input_order(docs), allocations)
        for _ in range(allocation["copies"])
    ]


def test_default_weights_follow_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", None, source) for source in (None, "é", "a10", "a2", "Z", "Z")]
    )
    assert dict(assign_source_weights(docs).collect()) == {
        "Z": 5,
        "a10": 2,
        "a2": 1,
        "é": 5,
        None: 2,
    }


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        collect_in_input_order(
            plan_mix(docs, assign_source_weights(docs), [1.5]).draw(docs, 1.5)
        )
        == []
    )


def test_samples_priority_prefix_with_cumulative_size_closest_to_target(spark):
    docs = documents(
        spark, [(i, "w " * (1 + 2 * (i % 9)), None, "only") for i in range(5000)]
    )
    plan = plan_mix(docs, _create_weights_df(spark, [("only", 1.0)]), [0.37])
    rows = sorted(
        collect_in_input_order(
            plan.allot(docs, 0.37).withColumn("rank", _sampling_priority(0))
        ),
        key=lambda row: row["rank"],
    )
    prefix_sums = list(accumulate((row["size"] for row in rows), initial=0))
    sample_size = min(
        range(len(prefix_sums)),
        key=lambda count: abs(prefix_sums[count] - round(0.37 * prefix_sums[-1])),
    )
    assert [row["copies"] for row in rows] == [1] * sample_size + [0] * (
        len(rows) - sample_size
    )
