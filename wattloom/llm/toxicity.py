"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattloom.llm.arrays import run_starts, sigmoid, segment_sums
from wattloom.llm.frames import Annotations, annotate
from wattloom.llm.text import ALPHANUMERIC, STARTS_CHARACTER, Texts
from wattloom.llm.training import count_by_label, sample_labelled_docs

_GRAM_SIZES = range(3, 9)
_BUCKET_BITS = 22
# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. Fitting holds a matrix of up to ``max_rows`` x ``max_features`` bits in memory.

    An n-gram is eligible as a feature if its G-statistic against the label is at least ``min_evidence``. The default
    corresponds to p = 0.001.
    """

    max_rows: int = 100_000
    max_features: int = 4096
    min_evidence: float = 10.8
    l2: float = 2.0
    steps: int = 2000
    batch_rows: int = 256
    learning_rate: float = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the hash buckets of the selected n-grams and the log odds each adds when present."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def _extract_ngram_buckets(
    column: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash bucket) pairs, optionally filtered by ``bucket_mask``."""
    texts = Texts.of(pc.utf8_lower(column))
    normalized = (
        np.where(ALPHANUMERIC, np.arange(256), ord(" "))
        .astype(np.uint8)
        .take(texts.data)
    )
    characters = np.frombuffer(
        f" {normalized.tobytes().decode()}".encode("utf-32-le"), np.uint32
    )
    text_idx = np.repeat(
        np.arange(len(column)),
        segment_sums(STARTS_CHARACTER.take(texts.data), texts.bounds),
    )
    # An n-gram may start or end with a space, but never crosses a word boundary.
    starts = np.flatnonzero(characters[1:] != ord(" "))
    pairs = []
    hashes = (characters[starts] * _HASH_FACTOR + characters[1:][starts]) * _HASH_FACTOR
    for size in _GRAM_SIZES:
        last_chars = characters[size - 1 :].take(starts)
        hashes = (hashes + last_chars) * _HASH_FACTOR
        buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
        selected = (
            slice(None)
            if bucket_mask is None
            else np.flatnonzero(bucket_mask.take(buckets))
        )
        pairs.append(text_idx[starts[selected]] << _BUCKET_BITS | buckets[selected])
        extendable = np.flatnonzero(last_chars != ord(" "))
        starts = starts.take(extendable)
        hashes = hashes.take(extendable)
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_starts(pairs)]
    return pairs >> _BUCKET_BITS, pairs & (2**_BUCKET_BITS - 1)


def _extract_features(
    column: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bucket_mask = np.zeros(2**_BUCKET_BITS, bool)
    bucket_mask[buckets] = True
    text_idx, matched_buckets = _extract_ngram_buckets(column, bucket_mask)
    return text_idx, np.searchsorted(buckets, matched_buckets)


def _pack_feature_bits(column: pa.Array, buckets: np.ndarray) -> Annotations:
    feature_matrix = np.zeros((len(column), len(buckets)), bool)
    feature_matrix[_extract_features(column, buckets)] = True
    return {"bits": [row.tobytes() for row in np.packbits(feature_matrix, axis=1)]}


def _select_discriminative_ngrams(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by G-statistic of their per-label document counts, and their log-count ratios."""
    observed_buckets = np.flatnonzero(clean_counts + toxic_counts)
    counts = np.array([clean_counts[observed_buckets], toxic_counts[observed_buckets]])
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (class_shares * counts.sum(axis=0)))
    ).sum(axis=0)
    top_idx = np.argsort(-g_statistic, kind="stable")[: settings.max_features]
    top_idx = np.sort(top_idx[g_statistic[top_idx] >= settings.min_evidence])
    rates = counts[:, top_idx] / class_shares + 1
    return observed_buckets[top_idx], np.log(rates[1] / rates[0])


def _fit_logistic(
    feature_bits: np.ndarray,
    ratios: np.ndarray,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit the scaled features' weights and an intercept by mini-batch SGD with an adaptive, decaying learning rate."""
    rng = np.random.default_rng(0)
    params = np.append(
        np.zeros(len(ratios)),
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)),
    )
    grad_sq_sum = np.full(len(params), 1e-12)
    for step in range(settings.steps if len(labels) else 0):
        batch_idx = rng.integers(len(labels), size=settings.batch_rows)
        features = np.unpackbits(
            feature_bits[batch_idx], axis=1, count=len(ratios)
        ).astype(np.float32)
        errors = (
            sigmoid(features @ (ratios * params[:-1]).astype(np.float32) + params[-1])
            - labels[batch_idx]
        )
        weight_grad = (
            ratios * (errors.astype(np.float32) @ features) / len(batch_idx)
            + settings.l2 / len(labels) * params[:-1]
        )
        gradient = np.append(weight_grad, errors.mean())
        grad_sq_sum += gradient**2
        params -= (
            settings.learning_rate
            * (1 - step / settings.steps)
            * gradient
            / np.sqrt(grad_sq_sum / (step + 1))
        )
    return params[:-1], float(params[-1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train the classifier on at most ``max_rows`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored, conflicting labels are resolved by majority vote, and documents are deduplicated. With
    no training examples, the model scores every text 1/3.
    """
    examples = sample_labelled_docs(docs, labels, "toxic", settings.max_rows)
    num_buckets = 2**_BUCKET_BITS
    counts = count_by_label(
        examples.distinct(), lambda texts: _extract_ngram_buckets(texts)[1], num_buckets
    )
    buckets, ratios = _select_discriminative_ngrams(
        *(counts.get(label, np.zeros(num_buckets, np.int64)) for label in "01"),
        settings,
    )
    rows = annotate(
        examples, partial(_pack_feature_bits, buckets=buckets), "bits binary"
    )
    rows = rows.select("doc_id", "label", "bits").distinct().toArrow().sort_by("doc_id")
    feature_bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(
        len(rows), (len(buckets) + 7) // 8
    )
    weights, intercept = _fit_logistic(
        feature_bits, ratios, rows["label"].to_numpy(), settings
    )
    return ToxicityModel(buckets, ratios * weights, intercept)


def _score_batch(column: pa.Array, model: ToxicityModel) -> Annotations:
    text_idx, feature_idx = _extract_features(column, model.buckets)
    score = sigmoid(
        model.intercept + np.bincount(text_idx, model.weights[feature_idx], len(column))
    )
    return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic) and ``predicted`` (1 if ``score`` >= 0.5).

    Features are the character 3- to 8-grams of each lower-cased word, padded with a space on both sides. A null or
    empty text has no features and is scored by the intercept. Scores depend only on the row's text, so there is
    no shuffle.
    """
    return annotate(
        docs, partial(_score_batch, model=model), "score double, predicted int"
    )
