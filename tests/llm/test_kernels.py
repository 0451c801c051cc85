"""The array routines that run inside tasks, against their definitions."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from wattloom.llm.additive_model import fit_additive
from wattloom.llm.arrays import offsets, mix64
from wattloom.llm.bloom import LogFrequencyFilter, build_segment, expected_counts
from wattloom.llm.components import min_component_labels
from wattloom.llm.difference_cover import Strings, rank_suffixes
from wattloom.llm.packing import pack, unpack
from wattloom.llm.suffixes import build_lcp_array, build_suffix_array
from wattloom.llm.text import Texts, iter_chunks
from wattloom.llm.weighted_minhash import (
    ConsistentSampler,
    compute_weighted_intersections,
)

no_deadline = settings(deadline=None)
texts = st.lists(st.none() | st.text("ab \n\té\0", max_size=40))
repetitive_bytes = st.lists(
    st.sampled_from([b"\0" * 9, b"\0\xff", b"\1"]), max_size=20
).map(b"".join)


@no_deadline
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted_and_their_common_prefixes_measured(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    order = build_suffix_array(np.array(symbols, np.int64))
    assert order.tolist() == expected
    shared = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip([len(symbols), *expected], expected)
    ]
    assert build_lcp_array(np.array(symbols, np.int64), order).tolist() == shared


@no_deadline
@given(st.lists(repetitive_bytes), st.integers(1, 60))
def test_the_difference_cover_ranks_suffixes_like_their_prefixes(strings, depth):
    lengths = np.array([len(string) for string in strings], np.int64)
    ranks = rank_suffixes(
        Strings(np.frombuffer(b"".join(strings), np.uint8), lengths), depth
    ).tolist()
    prefixes = [
        string[start : start + depth]
        for string in strings
        for start in range(len(string) - depth + 1)
    ]
    assert sorted(set(zip(prefixes, ranks))) == list(
        zip(sorted(set(prefixes)), sorted(set(ranks)), strict=True)
    )


@no_deadline
@given(texts)
def test_words_stay_in_their_text_and_hash_alike_only_if_equal(column):
    words = Texts.of(pa.array(["sliced off", *column], pa.string())[1:]).tokens()
    expected = [word.encode() for text in column for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in column]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@no_deadline
@given(texts, st.integers(1, 50))
def test_chunks_cover_every_row_once(column, size):
    assert [
        text
        for rows in iter_chunks(pa.array(column, pa.string()), size)
        for text in column[rows]
    ] == column


@no_deadline
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300), st.just(0))
    )
)
def test_packed_columns_come_back_unchanged(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert np.array_equal(unpack(pack(*columns)), columns)


def test_the_filter_never_undercounts_and_rarely_overcounts():
    keys = mix64(np.arange(40_000))
    counts = np.random.default_rng(0).zipf(1.8, 20_000)
    levels = LogFrequencyFilter.of(
        [(0, build_segment(keys[:20_000], counts, 10).tobytes())]
    ).levels(keys)
    exact = np.array([int(count).bit_length() for count in counts] + [0] * 20_000)
    assert (levels >= exact).all() and (levels > exact).mean() < 0.03
    assert expected_counts(np.arange(4)).tolist() == [0, 1, 2.5, 5.5]


@pytest.mark.parametrize("size, spread", [(5, 1.0), (300, 0.2), (3000, 0.6)])
def test_samples_agree_as_often_as_the_weighted_jaccard_similarity(size, spread):
    random = np.random.default_rng(size)
    sampler = ConsistentSampler(600)
    features = mix64(np.arange(size))
    one = random.gamma(2, 3, size)
    other = one * random.lognormal(0, spread, size)
    agreement = (
        sampler.sample(features, one)
        == sampler.sample(features[::-1].copy(), other[::-1])
    ).mean()
    assert agreement == pytest.approx(
        np.minimum(one, other).sum() / np.maximum(one, other).sum(), abs=0.06
    )


def test_overlaps_are_sums_of_minima():
    dense = np.random.default_rng(1).poisson(0.7, (9, 2500)) * np.linspace(1, 3, 2500)
    (_, features), left, right = np.nonzero(dense), np.array([0, 3, 4]), np.arange(2, 9)
    found = compute_weighted_intersections(
        features, dense[dense > 0], offsets((dense > 0).sum(axis=1)), left, right
    )
    assert found == pytest.approx(
        np.minimum(dense[left, None], dense[right]).sum(axis=2)
    )


def test_nodes_learn_the_smallest_of_their_component():
    assert min_component_labels(
        np.array([5, 3, 4, 6]), np.array([3, 4, 1, 2]), 7
    ).tolist() == [0, 1, 2, 1, 1, 1, 2]


def test_the_additive_model_finds_an_interaction_that_no_single_feature_shows():
    features = np.random.default_rng(2).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)) | (features[:, 0] > 1.5)
    model = fit_additive(features[:3000], labels[:3000])
    assert (
        (model.probabilities(features[3000:]) >= 0.5) == labels[3000:]
    ).mean() > 0.95
    assert np.ptp(model.tables[(1, 3)]) > 4 and np.ptp(model.tables[(2,)]) < 1
