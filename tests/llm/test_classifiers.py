"""Tests for the toxicity and quality classifiers on held-out texts. Toxic words and low-quality text are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_in_input_order,
    generate_text,
)
from wattloom.llm.additive_model import BoostingParams, _fit_interval_tree
from wattloom.llm.quality import fit_quality, score_quality
from wattloom.llm.toxicity import _extract_ngram_buckets, fit_toxicity, score_toxicity
from wattloom.llm.training import sample_labelled_docs

TOXIC_WORDS = ["blorfwit", "Gnashjaw!", "SWYDDLEHEAD"]
CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: f"{text[:30]}\n" * 20,
]
TRAINING_ROWS = 400


def _add_toxic_words(number, text):
    return f"{text} {' '.join(random.Random(number).sample(TOXIC_WORDS, 2))}"


def _corrupt_text(number, text):
    return CORRUPTIONS[number % 3](text)


def _create_labels_df(spark, name, rows):
    return spark.createDataFrame(rows, f"doc_id long, {name} int")


CLASSIFIERS = pytest.mark.parametrize(
    "name, fit, score, alter, altered_label",
    [
        ("toxic", fit_toxicity, score_toxicity, _add_toxic_words, 1),
        ("quality", fit_quality, score_quality, _corrupt_text, 0),
    ],
    ids=["toxicity", "quality"],
)


@CLASSIFIERS
def test_classifies_held_out_texts_despite_label_noise(
    spark, name, fit, score, alter, altered_label
):
    texts = [
        generate_text(doc_id, 30 + doc_id % 200 if doc_id < 496 else 100_000)
        for doc_id in range(500)
    ]
    rows = [
        (doc_id, text if doc_id % 4 else alter(doc_id, text))
        for doc_id, text in enumerate(texts)
    ]
    true_labels = [
        1 - altered_label if doc_id % 4 else altered_label for doc_id in range(500)
    ]
    noisy_labels = [
        (doc_id, label ^ (doc_id % 41 == 0))
        for doc_id, label in enumerate(true_labels[:TRAINING_ROWS])
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(["label", "score"], F.lit("own"))
    )
    model = fit(
        docs,
        _create_labels_df(
            spark, name, [*noisy_labels, (9001, 0), (9005, 0), (9006, None), (None, 1)]
        ),
    )
    actual = collect_in_input_order(score(docs, model))
    assert [row["predicted"] for row in actual[TRAINING_ROWS:500]] == true_labels[
        TRAINING_ROWS:
    ]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in actual
    )
    assert (
        len(actual) == len(rows + EDGE_CASE_ROWS)
        and actual[500]["score"] == actual[501]["score"]
    )


@CLASSIFIERS
def test_handles_empty_and_single_class_training_data(
    spark, name, fit, score, alter, altered_label
):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    empty_model = fit(empty_df, _create_labels_df(spark, name, []))
    assert np.allclose(
        [row["score"] for row in collect_in_input_order(score(docs, empty_model))],
        1 / 3 if name == "toxic" else 0.5,
    )
    single_class_model = fit(
        docs, _create_labels_df(spark, name, [(9004, 0), (9005, 0)])
    )
    assert {
        row["predicted"]
        for row in collect_in_input_order(score(docs, single_class_model))
    } == {0}
    assert collect_in_input_order(score(empty_df, single_class_model)) == []


def test_duplicate_rows_do_not_change_toxicity_model(spark):
    texts = [generate_text(doc_id, 30) for doc_id in range(80)]
    rows = [
        (doc_id, text if doc_id % 4 else _add_toxic_words(doc_id, text))
        for doc_id, text in enumerate(texts)
    ]
    labels_df = _create_labels_df(
        spark, "toxic", [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(80)]
    )
    baseline, with_duplicates = (
        fit_toxicity(documents(spark, rows + rows[:1] * copies), labels_df)
        for copies in (0, 20)
    )
    assert len(baseline.buckets) and np.array_equal(
        baseline.buckets, with_duplicates.buckets
    )
    assert np.allclose(baseline.weights, with_duplicates.weights)


def test_sample_is_bounded_and_has_one_text_and_label_per_id(spark):
    docs = documents(spark, [(i % 50, f"text {i}") for i in range(100)])
    labels_df = _create_labels_df(
        spark,
        "toxic",
        [(doc_id, label) for doc_id in range(500) for label in (0, 1, 1, None)],
    )
    sample = sample_labelled_docs(docs, labels_df, "toxic", 20).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 20 and {
        row.label for row in sample
    } == {1}


def test_hashed_ngram_document_frequencies_match_exact_counts():
    texts = [
        _add_toxic_words(seed, generate_text(seed, 3, "south")) for seed in range(6)
    ]
    doc_freqs = Counter()
    for text in texts:
        words = [f" {word} " for word in re.findall(r"\w+", text.lower())]
        word_size_pairs = ((word, size) for word in words for size in range(3, 9))
        doc_freqs.update(
            {
                word[i : i + size]
                for word, size in word_size_pairs
                for i in range(len(word) - size + 1)
            }
        )
    assert sorted(
        Counter(_extract_ngram_buckets(pa.array(texts))[1]).values()
    ) == sorted(doc_freqs.values())


def test_feature_splits_match_exhaustive_search():
    def reference_leaf_sizes(bins, depth):
        def leaf_score(leaf):
            return sum(residual for residual, _ in leaf) ** 2 / (
                sum(weight for _, weight in leaf) + BoostingParams.l2
            )

        split = max(
            range(1, len(bins)),
            key=lambda i: leaf_score(bins[:i]) + leaf_score(bins[i:]),
            default=0,
        )
        if (
            not depth
            or not split
            or leaf_score(bins[:split]) + leaf_score(bins[split:]) - leaf_score(bins)
            < BoostingParams.min_gain
        ):
            return [len(bins)]
        return reference_leaf_sizes(bins[:split], depth - 1) + reference_leaf_sizes(
            bins[split:], depth - 1
        )

    rng = np.random.default_rng(0)
    for _ in range(50):
        histogram = np.array([rng.normal(0, 9, 12), rng.uniform(1, 5, 12)])
        leaf_ends = (
            np.flatnonzero(
                np.diff(_fit_interval_tree(histogram, BoostingParams()), append=np.inf)
            )
            + 1
        )
        assert (
            leaf_ends.tolist()
            == np.cumsum(reference_leaf_sizes(histogram.T.tolist(), 2)).tolist()
        )
