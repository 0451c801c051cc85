"""Tests that direct and relayed lookups return the same results and that the message count per task is bounded."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    collect_in_input_order,
    generate_text,
)
from tests.llm.test_language_model import reference_baseline
from tests.llm.test_near_dedup import reference_cluster_ids
from tests.llm.test_substring_dedup import reference_substring_dedup
from wattloom.llm import exchange
from wattloom.llm.exchange import (
    Blocks,
    Request,
    buckets_per_relay,
    read_messages,
    sum_by_key,
)
from wattloom.llm.language_model import fit_language_model, score_texts
from wattloom.llm.near_dedup import find_near_duplicates
from wattloom.llm.substring_dedup import SortSizes, remove_repeated_passages

BLOCKS = 9
# Key 0 is in every block except the last, whose only key is negative and is never sent.
KEYS = [
    (block, key * block % 41) for block in range(BLOCKS - 1) for key in range(60)
] + [(BLOCKS - 1, -1)]
TEXTS = [
    *(
        (
            doc_id,
            replace_random_words(generate_text(doc_id % 6, 150), doc_id, doc_id % 3),
        )
        for doc_id in range(18)
    ),
    *EDGE_CASE_ROWS,
]


def _create_blocks_and_request_fn(spark):
    def build_request(block):
        keys = block["key"].to_numpy()
        keys, counts = np.unique(keys[keys >= 0], return_counts=True)
        return Request(
            keys % BLOCKS, [keys, counts], lambda totals: {"key": keys, "total": totals}
        )

    return (
        Blocks(
            spark.createDataFrame(KEYS, "block long, key long").repartition(
                BLOCKS, "block"
            ),
            BLOCKS,
        ),
        build_request,
    )


@pytest.fixture
def relayed(monkeypatch):
    """Force one level of relays by using four blocks with a maximum fan-out of two."""
    monkeypatch.setattr(exchange, "_FAN_OUT", 2)
    for module in ("exchange", "substring_dedup"):
        monkeypatch.setattr(f"wattloom.llm.{module}.block_count", lambda *sizes: 4)


@pytest.mark.parametrize(
    "buckets, reach",
    [(1, 1), (8192, 1), (8193, 91), (2**24, 4096), (2**26 + 1, 407**2)],
)
def test_fan_out_is_balanced_across_hops(buckets, reach):
    assert buckets_per_relay(buckets) == reach


@pytest.mark.parametrize("fan_out, summed", [(BLOCKS, True), (3, False), (2, True)])
def test_each_block_receives_global_totals_for_its_keys(
    spark, monkeypatch, fan_out, summed
):
    monkeypatch.setattr(exchange, "_FAN_OUT", fan_out)
    blocks, build_request = _create_blocks_and_request_fn(spark)
    actual = blocks.consult(
        build_request, sum_by_key, "key long, total long", summed=summed
    ).collect()
    totals = Counter(key for _, key in KEYS)
    assert sorted(actual) == sorted(
        (key, totals[key]) for _, key in set(KEYS) if key >= 0
    )


def test_bucket_receives_hot_key_once_per_relay(spark, monkeypatch):
    def measure_load(messages):
        keys = read_messages(messages)[0][0]
        return pa.table(
            {"messages": [len(messages)], "repeats": [np.bincount(keys).max()]}
        )

    monkeypatch.setattr(exchange, "_FAN_OUT", 3)
    blocks, build_request = _create_blocks_and_request_fn(spark)
    loads = (
        blocks.send(build_request, summed=True)
        .applyInArrow(measure_load, "messages long, repeats long")
        .collect()
    )
    assert loads == [(3, 3)] * BLOCKS


def test_near_dedup_with_relays(spark, relayed):
    actual = collect_in_input_order(find_near_duplicates(documents(spark, TEXTS)))
    assert [row["class_id"] for row in actual] == reference_cluster_ids(TEXTS)


def test_substring_dedup_with_relays(spark, relayed):
    actual = collect_in_input_order(
        remove_repeated_passages(
            documents(spark, TEXTS), sizes=SortSizes(frequent_windows=40)
        )
    )
    assert [(row["removed_spans"], row["kept_bytes"]) for row in actual] == list(
        reference_substring_dedup(TEXTS, 50)
    )


def test_language_model_with_relays(spark, relayed):
    docs = documents(spark, TEXTS)
    model = fit_language_model(docs, block_bytes=6000)
    assert model.segment_count > 1
    assert (
        model.smoothing.tokens == reference_baseline([text for _, text in TEXTS], [])[0]
    )
    shuffled, broadcast = (
        collect_in_input_order(score_texts(docs, model, limit))
        for limit in (0, model.size)
    )
    assert [row["score"] for row in shuffled] == pytest.approx(
        [row["score"] for row in broadcast]
    )
