"""Tests for spelling variant grouping against an all-pairs comparison. All test words are synthetic."""

import itertools
import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, documents, generate_text
from wattloom.llm.pivotal_grams import select_min_cost_disjoint_grams
from wattloom.llm.spelling import (
    LATIN_WORD_PATTERN,
    SpellingSettings,
    group_spelling_variants,
    extract_word_occurrences,
)
from wattloom.session import gather_results


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(first, second)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(shorter) + 1 == len(longer) and shorter in deletions


def reference_variants(occurrences, settings=SpellingSettings()):
    counts = Counter(
        word for word in occurrences if word and len(word) >= settings.min_length
    )
    counts = {word: n for word, n in counts.items() if n >= settings.min_count}
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= settings.dominance * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return {
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    }


def _collect_variant_groups(spark, occurrences, settings):
    words_df = spark.createDataFrame(
        [(word, 7) for word in occurrences], "word string, n int"
    ).coalesce(2)
    rows = group_spelling_variants(words_df, settings).collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def test_selects_min_cost_disjoint_bigrams():
    rng = np.random.default_rng(1)
    positions = np.sort([rng.choice(12, 7, replace=False) for _ in range(200)])
    costs = rng.integers(0, 9, positions.shape)
    for n_pivots in (2, 3):
        for row_positions, row_costs, selected in zip(
            positions, costs, select_min_cost_disjoint_grams(positions, costs, n_pivots)
        ):
            cost_by_position = dict(zip(row_positions, row_costs))
            disjoint_choices = [
                choice
                for choice in itertools.combinations(row_positions, n_pivots)
                if min(np.diff(choice)) >= 2
            ]
            assert tuple(selected) in disjoint_choices
            assert sum(map(cost_by_position.get, selected)) == min(
                sum(map(cost_by_position.get, choice)) for choice in disjoint_choices
            )


@pytest.mark.scenario
def test_counts_each_pair_once_regardless_of_posting_list_splits(spark):
    # A three-character alphabet produces many duplicate bigrams and runs where the edit position is ambiguous.
    rng = random.Random(2)
    words = {"".join(rng.choices("aab😀", k=rng.randint(3, 8))) for _ in range(1500)}
    edit_chain = [
        "chain" + "x" * step + "y" * (6 - step)
        for step in range(7)
        for _ in range(2**step)
    ]
    long_words = ["z" * 3000, "z" * 3001, "z" * 1500 + "é" + "z" * 1499]
    occurrences = (
        [word for word in sorted(words) for _ in range(rng.randint(1, 5))]
        + edit_chain
        + long_words
        + [None, ""]
    )
    base_settings = SpellingSettings(min_length=4, min_count=1)
    split_settings = SpellingSettings(
        min_length=4, min_count=1, list_size=1, block_entries=200
    )
    expected = reference_variants(occurrences, base_settings)
    assert ("chainyyyyyy", "chainxyyyyy", "chainxxxxxx", 1, 1, 2) in expected
    cases = [
        (occurrences, base_settings),
        (occurrences, split_settings),
        ([], base_settings),
    ]
    assert gather_results(
        spark, *(partial(_collect_variant_groups, spark, *case) for case in cases)
    ) == [expected, expected, set()]


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ÉCOLE École don't A×B año2000"),
        (2, generate_text(3, 20_000, "south")),
    ]
    docs = documents(spark, rows).selectExpr("*", "1 AS word")
    expected = [
        (doc_id, ascii_lower(word))
        for doc_id, text in rows
        for word in re.findall(LATIN_WORD_PATTERN, text or "")
    ]
    assert Counter(
        map(tuple, extract_word_occurrences(docs).select("doc_id", "word").collect())
    ) == Counter(expected)
    assert (1, "École") in expected


def test_rejects_invalid_settings():
    for overrides in ({"min_length": 3}, {"dominance": 1}):
        with pytest.raises(ValueError):
            SpellingSettings(**overrides)
