"""Tests that compare benchmark contamination detection with a brute-force sliding-window search."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    collect_in_input_order,
    generate_text,
)
from wattloom.llm.decontamination import (
    _Benchmark,
    _search_shard,
    drop_contaminated,
    find_contamination,
)

SEQUENTIAL_TEXT = " ".join(f"n{i}" for i in range(30))
BENCHMARK_ITEMS = [
    (2, SEQUENTIAL_TEXT),
    (2, SEQUENTIAL_TEXT),
    (10, "n5 n6 n7 n8 n9 n10 n11 n12 n13 n14 and then something else"),
    (3, "Short Item"),
    (4, "la " * 40),
    (5, ""),
    (6, None),
    (7, "?!"),
    (None, "without an id"),
    (8, generate_text(8, 60, "south")),
]
ROWS = [
    (1, f"Before: {SEQUENTIAL_TEXT.upper().replace(' ', ', ')}; after"),
    (2, "n0 n1 n2 n3 n4 n5 n6 n7 n8"),
    (
        3,
        "n9 n10 n11 n12 n13 n14 n15 n16 n17 n18 gap n20 n21 n22 n23 n24 n25 n26 n27 n28 n29",
    ),
    (4, "a short item, a shorter item, short"),
    (5, "item " + "la " * 3000),
    (6, f"{generate_text(6, 30_000)} {generate_text(8, 60, 'south')}"),
    (7, generate_text(8, 60, "south").upper()),
    *EDGE_CASE_ROWS,
]


def _tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(rows, items):
    """Yield each row's word count, matched word count, and the sorted ids of the matching benchmark items."""
    ids_by_ngram = {}
    for item_id, text in items:
        words = _tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for _, text, *_ in rows:
        words = _tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def _create_benchmark_df(spark, items):
    return documents(spark, items).selectExpr("doc_id AS item_id", "text")


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 100, "block_bytes": 300}], ids=["whole", "in blocks"]
)
def test_reports_hit_counts_item_ids_and_match_positions(spark, sizes):
    docs = documents(spark, ROWS).withColumns(
        dict.fromkeys(["matches", "digest"], F.lit("own"))
    )
    actual = collect_in_input_order(
        find_contamination(docs, _create_benchmark_df(spark, BENCHMARK_ITEMS), **sizes)
    )
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in actual] == list(
        reference_contamination(ROWS, BENCHMARK_ITEMS)
    )
    assert all(
        row["contaminated"] == (row["n_hit"] > 0) and row["digest"] == "own"
        for row in actual
    )
    assert [row["longest_match"] for row in actual[:6]] == [30, 0, 10, 2, 40, 60]
    assert tuple(actual[0]["matches"][0].values()) == (1, 30, "2", 0)
    assert [tuple(match.values()) for match in actual[2]["matches"]] == [
        (0, 10, "2", 9),
        (11, 10, "2", 20),
    ]


def _run_shard_search(texts, items, window=10):
    benchmark = _Benchmark.of(
        pa.table({"item_id": list(map(str, range(len(items)))), "text": items}), window
    )
    return pa.table(_search_shard(pa.array(texts), benchmark, lists_items=True))


def test_returns_exactly_the_maximal_matches():
    rng = random.Random(4)
    for _ in range(60):
        texts, items = (
            [rng.choices("abc", k=rng.randrange(size)) for _ in range(6)]
            for size in (30, 12)
        )
        actual = _run_shard_search(
            list(map(" ".join, texts)), list(map(" ".join, items)), window=4
        )
        for words, matches in zip(map("".join, texts), actual["matches"].to_pylist()):
            spans = {
                (start, end)
                for start, end in combinations(range(len(words) + 1), 2)
                for item in map("".join, items)
                if words[start:end] in item and end - start >= min(4, len(item))
            }
            maximal = [
                (a, b)
                for a, b in sorted(spans)
                if sum(start <= a and b <= end for start, end in spans) == 1
            ]
            assert [
                (match["start"], match["start"] + match["length"]) for match in matches
            ] == maximal
            for (start, end), match in zip(maximal, matches):
                assert "".join(items[int(match["item_id"])]).startswith(
                    words[start:end], match["item_start"]
                )


def test_prefix_shared_by_all_items_yields_single_match():
    actual = _run_shard_search(
        [f"text{i} {SEQUENTIAL_TEXT}" for i in range(200)],
        [f"{SEQUENTIAL_TEXT} q{j}" for j in range(400)],
    )
    assert set(map(len, actual["matches"].to_pylist())) == {1}
    assert set(map(len, actual["item_ids"].to_pylist())) == {400}


def test_drop_contaminated_leaves_clean_rows_unchanged(spark):
    docs = documents(spark, ROWS).withColumn("contaminated", F.lit("own"))
    clean_df = drop_contaminated(docs, _create_benchmark_df(spark, BENCHMARK_ITEMS))
    expected = [
        row
        for row, (_, n_hit, _) in zip(
            collect_in_input_order(docs), reference_contamination(ROWS, BENCHMARK_ITEMS)
        )
        if not n_hit
    ]
    assert collect_in_input_order(clean_df) == expected


def test_handles_empty_inputs(spark):
    assert (
        collect_in_input_order(
            find_contamination(
                documents(spark, []), _create_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    actual = collect_in_input_order(
        find_contamination(
            documents(spark, EDGE_CASE_ROWS), _create_benchmark_df(spark, [])
        )
    )
    assert [row["n_hit"] for row in actual] == [0] * len(EDGE_CASE_ROWS)
