"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended per text. Tokens are identified
by 64-bit hashes.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import extend_hashes, distinct, offsets, segment_sums
from wattloom.llm.bloom import LogFrequencyFilter, build_segment, expected_counts
from wattloom.llm.exchange import (
    BLOCK_BYTES,
    Request,
    partition_distinct_texts,
    hash_buckets,
    read_messages,
    sum_by_key,
)
from wattloom.llm.frames import (
    Annotations,
    annotate,
    join_annotations_by_text,
    text_or_empty,
)
from wattloom.llm.scratch import save
from wattloom.llm.text import Texts

_END_TOKEN = np.uint64(0)
_SEGMENTS_SCHEMA = "bucket long, words binary, size long, tokens long, vocabulary long"


@dataclass(frozen=True)
class Smoothing:
    """Parameters for Dirichlet smoothing.

    Each order adds ``prior_weight`` pseudo-counts distributed as the next lower order. Unigrams use add-one smoothing.
    """

    order: int
    prior_weight: float
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class NgramModel:
    """A materialised table of Bloom filter segments, totalling ``size`` bytes, and the smoothing parameters."""

    segments: DataFrame
    segment_count: int
    size: int
    smoothing: Smoothing


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each token (one row per order) and the token offsets of the texts."""
    words = Texts.of(pc.ascii_lower(texts)).tokens()
    bounds = offsets(words.counts + 1)
    ngrams = [np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)]
    for _ in range(1, order):
        ngrams.append(
            extend_hashes(
                _lag_within_text(ngrams[-1], bounds, _END_TOKEN)
                + np.uint64(len(ngrams)),
                ngrams[0],
            )
        )
    return np.array(ngrams), bounds


def _lag_within_text(
    values: np.ndarray, bounds: np.ndarray, fill_value: np.generic
) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
    shifted = np.roll(values, 1)
    shifted[bounds[:-1]] = fill_value
    return shifted


def _count_ngrams(block: pa.Table, order: int, segments: int) -> Request:
    ngrams, bounds = _hash_ngrams(block["text"], order)
    first_idx, inverse_idx = distinct(ngrams.ravel())
    counts = np.bincount(
        inverse_idx, np.tile(np.repeat(block["copies"], np.diff(bounds)), order)
    )
    keys = ngrams.ravel()[first_idx]
    return Request(hash_buckets(keys, segments), [keys, counts, first_idx < bounds[-1]])


def fit_language_model(
    docs: DataFrame,
    order: int = 2,
    prior_weight: float = 1000,
    bits_per_entry: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> NgramModel:
    """Count every n-gram of up to ``order`` tokens in ``docs``. Nothing is pruned, so the filter grows with the corpus.

    Each task builds the segment for its hash range. At 10 ``bits_per_entry``, the false positive rate is about 2%.
    A null text counts as a single end token, and duplicate rows are all counted.
    """
    blocks, _, size = partition_distinct_texts(docs, block_bytes // order)
    segment_count = max(1, math.ceil(size * order / (2 * block_bytes)))

    def build_segment_row(messages: pa.Table) -> pa.Table:
        (keys, counts, unigram_flags), _ = read_messages(messages)
        (first_idx, inverse_idx), is_unigram = distinct(keys), unigram_flags > 0
        bitset = build_segment(
            keys[first_idx], np.bincount(inverse_idx, counts), bits_per_entry
        ).tobytes()
        totals = {
            "size": len(bitset),
            "tokens": counts @ is_unigram,
            "vocabulary": is_unigram[first_idx].sum(),
        }
        return pa.Table.from_pylist(
            [{"bucket": messages["bucket"][0].as_py(), "words": bitset, **totals}]
        )

    ngram_counts = blocks.send(
        partial(_count_ngrams, order=order, segments=segment_count), summed=True
    )
    segments = save(ngram_counts.applyInArrow(build_segment_row, _SEGMENTS_SCHEMA))
    size, tokens, vocabulary = (
        total or 0
        for total in segments.groupBy().sum("size", "tokens", "vocabulary").first()
    )
    smoothing = Smoothing(order, prior_weight, tokens, vocabulary)
    return NgramModel(
        segments.select("bucket", "words"), segment_count, size, smoothing
    )


def _prepare_scoring(
    texts: pa.Array, smoothing: Smoothing
) -> tuple[np.ndarray, Callable[[np.ndarray], Annotations]]:
    """Return the distinct n-gram hashes of ``texts`` and a callback that scores the texts from their filter levels."""
    ngrams, bounds = _hash_ngrams(texts, smoothing.order)
    first_idx, inverse_idx = distinct(ngrams.ravel())

    def score(levels: np.ndarray) -> Annotations:
        counts = np.minimum(expected_counts(levels), smoothing.tokens)[
            inverse_idx
        ].reshape(ngrams.shape)
        # The start-of-text count equals the count of the end token, which is always last in the batch.
        clipped_counts = counts[0]
        start_count = counts[0, -1]
        probability = (clipped_counts + 1) / (
            smoothing.tokens + smoothing.vocabulary + 1
        )
        for raw_counts in counts[1:]:
            context_counts = _lag_within_text(clipped_counts, bounds, start_count)
            # An n-gram is no more frequent than its prefix or suffix, so clipping removes many Bloom filter errors.
            clipped_counts = np.minimum(
                raw_counts, np.minimum(clipped_counts, context_counts)
            )
            probability = (clipped_counts + smoothing.prior_weight * probability) / (
                context_counts + smoothing.prior_weight
            )
        log_prob = segment_sums(np.log10(probability), bounds)
        return {"score": log_prob, "perplexity": 10 ** (-log_prob / np.diff(bounds))}

    return ngrams.ravel()[first_idx], score


def _score_with_broadcast(docs: DataFrame, model: NgramModel) -> DataFrame:
    bloom_filter = LogFrequencyFilter.of(
        model.segments.toLocalIterator(prefetchPartitions=True), model.segment_count
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(vars(bloom_filter))
    smoothing = model.smoothing

    def score_batch(texts: pa.Array) -> Annotations:
        keys, score = _prepare_scoring(texts, smoothing)
        return score(LogFrequencyFilter(**broadcast_filter.value).levels(keys))

    return annotate(docs, score_batch, "score double, perplexity double")


def _score_with_shuffle(
    docs: DataFrame, model: NgramModel, block_bytes: int
) -> DataFrame:
    smoothing = model.smoothing
    segment_count = model.segment_count

    def build_request(block: pa.Table) -> Request:
        keys, score = _prepare_scoring(block["text"], smoothing)
        buckets = hash_buckets(keys, segment_count)
        return Request(
            buckets, [keys], lambda levels: {"digest": block["digest"], **score(levels)}
        )

    def probe_segment(columns: Sequence[np.ndarray], segment: pa.Table) -> np.ndarray:
        return LogFrequencyFilter.of(enumerate(segment["words"].to_pylist())).levels(
            columns[0]
        )

    blocks, _, _ = partition_distinct_texts(docs, block_bytes // smoothing.order)
    scores = blocks.consult(
        build_request,
        probe_segment,
        "digest binary, score double, perplexity double",
        model.segments,
        summed=True,
    )
    return join_annotations_by_text(docs, save(scores))


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    broadcast_bytes: int = 2**27,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``score``, the model's log10 probability of the text, and ``perplexity`` per token.

    A filter of up to ``broadcast_bytes`` is broadcast, which avoids a shuffle. A larger one stays partitioned and the
    lookups are shuffled to its segments, which gives the same scores. A null text counts as a single end token, and a
    model fitted on an empty corpus scores every text 0.
    """
    if model.size <= broadcast_bytes:
        return _score_with_broadcast(docs, model)
    return _score_with_shuffle(docs, model, block_bytes)


def perplexity_by_prior(
    held_out: DataFrame, model: NgramModel, prior_weights: Sequence[float]
) -> dict[float, float]:
    """Return the corpus-level perplexity of ``held_out`` for each prior weight, for tuning. Lower is better.

    The counts are not refitted. Duplicate rows are all counted, and an empty table has a perplexity of 1.
    """
    token_count = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")) + 1
    perplexity = F.pow(
        10.0, F.coalesce(-F.sum("score") / F.sum(token_count), F.lit(0.0))
    )

    def compute_perplexity(weight: float) -> float:
        smoothed_model = replace(
            model, smoothing=replace(model.smoothing, prior_weight=weight)
        )
        return score_texts(held_out, smoothed_model).agg(perplexity).first()[0]

    return {weight: compute_perplexity(weight) for weight in prior_weights}


def _build_token_count_request(block: pa.Table, buckets: int) -> Request:
    (tokens,), bounds = _hash_ngrams(block["text"], 1)
    first_idx, inverse_idx = distinct(tokens)
    train_counts = np.bincount(inverse_idx, np.repeat(block["copies"], np.diff(bounds)))

    def build_annotations(counts: np.ndarray) -> Annotations:
        return {
            "digest": block["digest"],
            "n_tokens": np.diff(bounds),
            "n_known": segment_sums((counts > 0)[inverse_idx], bounds),
            "base_score": segment_sums(np.log10(counts + 1)[inverse_idx], bounds),
        }

    return Request(
        hash_buckets(tokens[first_idx], buckets),
        [tokens[first_idx], train_counts],
        build_annotations,
    )


def unigram_baseline(
    docs: DataFrame,
    model: NgramModel,
    in_training: Column,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each text with exact unigram counts, as a baseline for a model fitted on the ``in_training`` rows.

    Returns a materialised table with one row per distinct text ``digest``, for use with ``join_annotations_by_text``.
    ``n_tokens`` counts the text's tokens and ``n_known`` those seen in training. ``base_score`` is its log10
    probability with add-one smoothing, using one extra vocabulary entry for all out-of-vocabulary tokens.
    """
    blocks, _, _ = partition_distinct_texts(docs, block_bytes, in_training)
    schema = "digest binary, n_tokens long, n_known long, base_score double"
    scores = blocks.consult(
        partial(_build_token_count_request, buckets=blocks.count),
        sum_by_key,
        schema,
        summed=True,
    )
    log_denominator = math.log10(
        model.smoothing.tokens + model.smoothing.vocabulary + 1
    )
    return save(
        scores.withColumn(
            "base_score", F.col("base_score") - F.col("n_tokens") * log_denominator
        )
    )
