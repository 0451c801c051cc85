"""Tests for substring deduplication against a lookup of each byte window's minimum document ID."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    collect_in_input_order,
    generate_text,
)
from wattloom.llm.substring_dedup import SortSizes, remove_repeated_passages


def reference_substring_dedup(rows, window_size):
    """Yield the removed spans and remaining bytes for each row."""
    docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    min_id_by_window = {}
    for doc_id, content in sorted(docs):
        for start in range(len(content) - window_size + 1):
            min_id_by_window.setdefault(content[start : start + window_size], doc_id)
    for doc_id, content in docs:
        starts = (
            start
            for start in range(len(content) - window_size + 1)
            if min_id_by_window[content[start : start + window_size]] < doc_id
        )
        removed_offsets = {
            offset for start in starts for offset in range(start, start + window_size)
        }
        runs = (
            list(run)
            for is_removed, run in groupby(
                range(len(content)), removed_offsets.__contains__
            )
            if is_removed
        )
        kept_bytes = bytes(
            byte for offset, byte in enumerate(content) if offset not in removed_offsets
        )
        yield [{"start": run[0], "end": run[-1] + 1} for run in runs], kept_bytes


def _collect_removals(result_df):
    return [
        (row["removed_spans"], row["kept_bytes"])
        for row in collect_in_input_order(result_df)
    ]


@pytest.mark.parametrize(
    "frequent_windows", [0, 10**9], ids=["across the cluster", "by anchor"]
)
@pytest.mark.scenario
def test_repeated_passages_duplicates_and_edge_cases_match_reference(
    spark, frequent_windows
):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 12_000, "east")
    unique_chars = "".join(map(chr, range(33, 127)))
    rows = [
        (5, long_text),
        (3, replace_random_words(long_text, 0, 40)),
        (7, long_text),
        *(
            (
                seed,
                f"{generate_text(seed, 9)} {passage} {generate_text(-seed, seed % 3, 'south')}",
            )
            for seed in range(100, 160)
        ),
        (20, unique_chars),
        (21, f"中{unique_chars[3:52]}中"),
        (22, f"é{unique_chars[3:53]}é"),
        (23, unique_chars[44:] + unique_chars[:50]),
        (30, "ab" * 300),
        (31, "ba" * 26),
        (40, "é" + "z" * 60),
        (41, "©" + "z" * 60),
        (50, "same id " * 9),
        (50, "same id " * 8),
        (None, passage),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["digest", "first_id", "removed_spans"], F.lit("own"))
    )
    result_df = remove_repeated_passages(
        docs, sizes=SortSizes(2**20, 2**20, frequent_windows)
    )
    actual = _collect_removals(result_df)
    assert actual == list(reference_substring_dedup(rows, 50))
    spans_by_id = {row[0]: spans for row, (spans, _) in zip(rows, actual)}
    assert (
        spans_by_id[21] == []
        and spans_by_id[22] == [{"start": 2, "end": 52}]
        and spans_by_id[23] == [{"start": 0, "end": 100}]
    )
    assert spans_by_id[41] == [{"start": 1, "end": 62}]
    assert {"digest", "first_id"} < set(result_df.columns)


@pytest.mark.parametrize("size, section_bytes", [(7, 300), (150, 2**30)])
@pytest.mark.scenario
def test_custom_window_sizes_with_both_sort_strategies_and_multiple_sections(
    spark, size, section_bytes
):
    rng = random.Random(size)
    fragments = ["".join(rng.choices("ab\0", k=rng.randint(1, size))) for _ in range(6)]
    rows = [
        (rng.randrange(-50, 50), "".join(rng.choices(fragments, k=4)))
        for _ in range(30)
    ]
    sort_sizes = SortSizes(
        frequent_windows=4 * size, section_bytes=section_bytes, sections_at_once=2
    )
    result_df = remove_repeated_passages(documents(spark, rows), size, sort_sizes)
    expected = list(reference_substring_dedup(rows, size))
    assert _collect_removals(result_df) == expected and any(
        spans for spans, _ in expected
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]],
    ids=["empty", "no repeats"],
)
@pytest.mark.scenario
def test_input_without_repeats_is_unchanged(spark, rows):
    assert _collect_removals(remove_repeated_passages(documents(spark, rows))) == [
        ([], text.encode()) for _, text in rows
    ]
