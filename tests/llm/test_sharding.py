"""Tests that shards are balanced, ordered and complete."""

from collections import defaultdict
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_in_input_order
from wattloom.llm.sharding import (
    assign_shards,
    shard_with_scattered_repeats,
    write_shards,
)


def group_by_shard(rows):
    """Group rows by shard in slot order, asserting that slots are contiguous and start at 0."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["shard"], row["slot"])):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def test_skewed_keys_produce_balanced_ordered_shards(spark):
    rows = [(i**5 * (-1) ** i, "é" * (i % 7)) for i in range(6000)]
    actual = collect_in_input_order(
        assign_shards(
            documents(spark, rows),
            3,
            F.col("doc_id"),
            tolerance=0.002,
            range_bytes=15_000,
        )
    )
    shards = group_by_shard(actual).values()
    assert [row["doc_id"] for shard in shards for row in shard] == sorted(
        doc_id for doc_id, _ in rows
    )
    target_bytes = sum(16 + len(text.encode()) for _, text in rows) / 3
    assert [sum(row["size"] for row in shard) for shard in shards] == pytest.approx(
        [target_bytes] * 3, rel=0.004
    )


def test_zero_tolerance_boundaries_match_global_sort(spark):
    rows = [(i * 7919 % 1009, "x" * (i * 31 % 200)) for i in range(1000)]
    shards = group_by_shard(
        collect_in_input_order(
            assign_shards(documents(spark, rows), 7, F.col("doc_id"), tolerance=0)
        )
    ).values()
    prefix_sums = list(
        accumulate((16 + len(text) for _, text in sorted(rows)), initial=0)
    )
    boundaries = [
        min(
            range(len(prefix_sums)),
            key=lambda count: abs(prefix_sums[count] - i * prefix_sums[-1] / 7),
        )
        for i in range(1, 8)
    ]
    assert list(accumulate(map(len, shards))) == boundaries


def test_assigns_shards_across_full_int64_key_range(spark):
    keys = [-(2**63), -(2**63) + 1, -1, 0, 1, 2**62, 2**63 - 2, 2**63 - 1]
    actual = collect_in_input_order(
        assign_shards(
            documents(spark, [(key, "text") for key in keys]), 8, F.col("doc_id")
        )
    )
    assert [(row["shard"], row["slot"]) for row in actual] == [
        (shard, 0) for shard in range(8)
    ]


def test_plan_has_one_exchange_and_one_python_udf(spark):
    docs = spark.range(500).selectExpr("id div 2 AS doc_id", "string(id div 2) AS text")
    plan = (
        shard_with_scattered_repeats(docs, 4)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("Exchange"), plan.count("EvalPython"), plan.count("split(")) == (
        1,
        1,
        0,
    )


def test_large_duplicate_group_is_split_deterministically(spark):
    docs = documents(spark, [(i, f"text {i * (i % 2):05}") for i in range(3000)])
    actual = collect_in_input_order(assign_shards(docs, 5))
    assert [len(shard) for shard in group_by_shard(actual).values()] == pytest.approx(
        [600] * 5, rel=0.01
    )
    assert collect_in_input_order(assign_shards(docs.repartition(3), 5)) == actual


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    rows = [(i, f"text {i:05}") for i in range(3000)] + [(7, "text 00007")] * 1000
    actual = collect_in_input_order(assign_shards(documents(spark, rows), 40))
    assert [len(shard) for shard in group_by_shard(actual).values()] == [100] * 40
    assert [(row["doc_id"], row["text"]) for row in actual] == rows


def test_upsampled_copies_are_rarely_adjacent(spark):
    rows = [(i, f"text {i:05}") for i in range(2000) for _ in range(1 + i % 2)]
    actual = collect_in_input_order(
        shard_with_scattered_repeats(documents(spark, rows).coalesce(1), 10)
    )
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    shards = group_by_shard(actual).values()
    assert [len(shard) for shard in shards] == pytest.approx([300] * 10, rel=0.011)
    assert (
        sum(
            row["doc_id"] == next_row["doc_id"]
            for shard in shards
            for row, next_row in pairwise(shard)
        )
        < 5
    )


def test_duplicates_spanning_batches_are_spread_across_all_shards(spark):
    rows = [(i, f"text {i:05}") for i in range(5000)] + [(-1, "many times")] * 25_000
    shards = group_by_shard(
        collect_in_input_order(
            shard_with_scattered_repeats(documents(spark, rows).coalesce(1), 5)
        )
    ).values()
    assert [
        sum(row["doc_id"] < 0 for row in shard) for shard in shards
    ] == pytest.approx([5000] * 5, rel=0.05)


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, "long " * 100_000)]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["shard", "slot", "size", "key"], F.lit("own"))
    )
    write_shards(assign_shards(docs, 20), str(tmp_path / "shards"))
    actual = pq.read_table(tmp_path / "shards").sort_by("row").to_pylist()
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    assert all(
        row["size"] == 16 + len((row["text"] or "").encode()) and row["key"] == "own"
        for row in actual
    )
    assert group_by_shard(actual).keys() <= set(range(20))


def test_empty_input(spark):
    assert collect_in_input_order(assign_shards(documents(spark, []), 4)) == []
    with pytest.raises(ValueError, match="shards"):
        assign_shards(documents(spark, []), 0)
