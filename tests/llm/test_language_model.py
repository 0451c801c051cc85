"""Tests that compare the language model with a reference implementation of the same formulas on exact counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    collect_in_input_order,
    generate_text,
    split_words,
)
from wattloom.llm.frames import join_annotations_by_text
from wattloom.llm.language_model import (
    fit_language_model,
    perplexity_by_prior,
    score_texts,
    unigram_baseline,
)

COMMON_PHRASE = "the early bird catches the worm"
TRAINING_ROWS = [
    *(
        (doc_id, f"{generate_text(doc_id % 25, 80)} {COMMON_PHRASE}")
        for doc_id in range(40)
    ),
    *EDGE_CASE_ROWS,
]
UNSEEN_ROWS = [
    (100, COMMON_PHRASE.upper()),
    (101, " ".join(COMMON_PHRASE.split()[::-1])),
    (102, generate_text(102, 20_000)),
    (103, None),
]


def _tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def reference_baseline(training_texts, texts):
    """Return the training token count and, per text, the token count, known token count and add-one smoothed score."""
    counts = Counter(token for text in training_texts for token in _tokenize(text))
    denominator = counts.total() + len(counts) + 1
    freqs_per_text = ([counts[token] for token in _tokenize(text)] for text in texts)
    return counts.total(), [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 1) / denominator) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def _reference_scores(training_texts, texts, prior, order=3):
    def extract_ngrams(text):
        padded = [None, None, *_tokenize(text)]
        sizes = range(1, order + 1)
        return [
            [tuple(padded[end - size : end]) for size in sizes]
            for end in range(3, len(padded) + 1)
        ]

    exact_counts = Counter(
        ngram
        for text in training_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    quantised_counts = Counter(
        {
            ngram: 0.75 * 2 ** count.bit_length() - 0.5
            for ngram, count in exact_counts.items()
        }
    )
    denominator = (
        sum(count + 1 for ngram, count in exact_counts.items() if len(ngram) == 1) + 1
    )
    for text in texts:
        score = 0
        for unigram, *higher_order_ngrams in extract_ngrams(text):
            probability = (quantised_counts[unigram] + 1) / denominator
            for ngram in higher_order_ngrams:
                context_count = quantised_counts[ngram[:-1] if ngram[-2] else (None,)]
                probability = (quantised_counts[ngram] + prior * probability) / (
                    context_count + prior
                )
            score += math.log10(probability)
        yield score


def test_broadcast_and_shuffle_scores_match_quantised_reference(spark):
    docs = documents(spark, TRAINING_ROWS + UNSEEN_ROWS).withColumns(
        dict.fromkeys(["score", "digest"], F.lit("own"))
    )
    model = fit_language_model(
        documents(spark, TRAINING_ROWS),
        3,
        prior_weight=10,
        bits_per_entry=4000,
        block_bytes=2**14,
    )
    assert model.segment_count > 1
    scores = [row["score"] for row in collect_in_input_order(score_texts(docs, model))]
    texts = [text for _, text in TRAINING_ROWS + UNSEEN_ROWS]
    assert scores == pytest.approx(
        list(_reference_scores(texts[: len(TRAINING_ROWS)], texts, 10))
    )
    assert [
        row["score"]
        for row in collect_in_input_order(score_texts(docs, model, broadcast_bytes=0))
    ] == pytest.approx(scores)
    assert scores[len(TRAINING_ROWS)] > scores[len(TRAINING_ROWS) + 1] + 5


@pytest.mark.scenario
def test_default_bloom_filter_approximates_reference_scores_and_preserves_prior_ranking(
    spark,
):
    texts = [f"{generate_text(seed, 80)} {COMMON_PHRASE}" for seed in range(240)]
    training_texts = texts[:200]
    held_out_texts = texts[200:]
    model = fit_language_model(documents(spark, list(enumerate(training_texts))))
    held_out_df = documents(spark, list(enumerate(held_out_texts)))
    scores = [
        row["score"] for row in collect_in_input_order(score_texts(held_out_df, model))
    ]
    expected = list(
        _reference_scores(
            training_texts, held_out_texts, model.smoothing.prior_weight, 2
        )
    )
    # The Bloom filter has a false positive rate of about 2%.
    assert scores == pytest.approx(expected, rel=0.02) and sum(scores) == pytest.approx(
        sum(expected), rel=0.01
    )

    num_tokens = sum(len(_tokenize(text)) for text in held_out_texts)
    expected_perplexity = {
        prior: 10
        ** (
            -sum(_reference_scores(training_texts, held_out_texts, prior, 2))
            / num_tokens
        )
        for prior in (1, 300, 10**6)
    }
    perplexity = perplexity_by_prior(held_out_df, model, list(expected_perplexity))
    assert sorted(perplexity, key=perplexity.get) == sorted(
        expected_perplexity, key=expected_perplexity.get
    )
    assert perplexity[300] == pytest.approx(expected_perplexity[300], rel=0.1)


def test_unigram_baseline_matches_reference(spark):
    docs = documents(spark, TRAINING_ROWS + UNSEEN_ROWS)
    is_training = F.col("row") < len(TRAINING_ROWS)
    model = fit_language_model(docs.filter(is_training))
    actual = collect_in_input_order(
        join_annotations_by_text(
            docs, unigram_baseline(docs, model, is_training, block_bytes=2**19)
        )
    )
    num_tokens, expected = reference_baseline(
        [text for _, text in TRAINING_ROWS],
        [text for _, text in TRAINING_ROWS + UNSEEN_ROWS],
    )
    assert model.smoothing.tokens == num_tokens
    assert [(row["n_tokens"], row["n_known"], row["base_score"]) for row in actual] == [
        *map(pytest.approx, expected)
    ]


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    assert {
        row["score"]
        for row in collect_in_input_order(
            score_texts(documents(spark, EDGE_CASE_ROWS), model)
        )
    } == {0}
    assert (
        collect_in_input_order(
            join_annotations_by_text(
                score_texts(empty_df, model),
                unigram_baseline(empty_df, model, F.lit(True)),
            )
        )
        == []
    )
