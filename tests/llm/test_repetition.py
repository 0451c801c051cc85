"""Tests for repetition metrics against brute-force n-gram counts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_in_input_order,
    generate_text,
    split_words,
)
from wattloom.llm.repetition import evaluate_repetition

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def _repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def reference_base_metrics(text):
    """Return the expected values of ``BASE_COLUMNS`` for ``text``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words, n_symbols = len(_repeated_ngram_positions(words, 3)), sum(
        map((text or "").count, "#*$%&|<>")
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def _numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_metrics_and_spans_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a b a b a b ", "é#\n", "\n", " \n", "é#\r\n"]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(120)]
    rows += [(1, generate_text(1, 100_000)), (2, "again " * 50_000), *EDGE_CASE_ROWS]
    actual = collect_in_input_order(
        evaluate_repetition(documents(spark, rows).withColumn("kept", F.lit("own")))
    )
    assert [[row[name] for name in BASE_COLUMNS] for row in actual] == [
        reference_base_metrics(text) for _, text in rows
    ]
    for row in actual[:120]:
        words = split_words(row["text"])
        longest_repeat = row["longest_repeat"]
        span_positions = [
            span["start"] + offset
            for span in row["repeated_spans"]
            for offset in range(span["length"])
        ]
        assert span_positions == sorted(_repeated_ngram_positions(words, 10))
        assert (
            not longest_repeat or _repeated_ngram_positions(words, longest_repeat)
        ) and not _repeated_ngram_positions(words, longest_repeat + 1)
    assert actual[121]["longest_repeat"] == 49_999


def test_each_threshold_rejects_independently(spark):
    expected_flags = {
        _numbered_words(0, 49): (True, False),
        _numbered_words(0, 50): (False, True),
        f"{_numbered_words(0, 85)} {_numbered_words(0, 15)}": (False, True),
        f"{_numbered_words(0, 84)} {_numbered_words(0, 16)}": (False, False),
        f"{_numbered_words(0, 74)} {_numbered_words(0, 26)}": (True, False),
        f"{_numbered_words(0, 3000)} {_numbered_words(0, 200)}": (False, True),
        f"{_numbered_words(0, 3000)} {_numbered_words(0, 201)}": (False, False),
    }
    actual = collect_in_input_order(
        evaluate_repetition(documents(spark, list(enumerate(expected_flags))))
    )
    assert [(row["base_failed"], row["kept"]) for row in actual] == list(
        expected_flags.values()
    )


def test_empty_input_and_null_text(spark):
    assert collect_in_input_order(evaluate_repetition(documents(spark, []))) == []
    assert [
        row["kept"]
        for row in collect_in_input_order(
            evaluate_repetition(documents(spark, [(1, None)]))
        )
    ] == [False]
