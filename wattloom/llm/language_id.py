"""Language identification that treats each document as a mixture of languages.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014), with
expectation-maximisation in place of sampling, and with all n-grams of a word drawn from the same language.
"""

from dataclasses import dataclass
from functools import partial
from string import digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    offsets,
    segment_reduce,
    build_struct_lists,
    segment_sums,
)
from wattloom.llm.frames import Annotations, annotate, filter_by_annotations
from wattloom.llm.text import ALPHANUMERIC, CHUNK_BYTES, Texts, byte_set
from wattloom.llm.training import count_by_label

UNDETERMINED = "und"

_LETTERS = ALPHANUMERIC & ~byte_set(digits)
# Trigram hash buckets are capped at 2**17 per language and 2**25 in total (128 MiB).
_BUCKET_BITS = 17
_MODEL_BITS = 25
# Intermediate arrays have one row per language, so text chunks shrink once there are this many languages.
_LANGUAGES_PER_CHUNK = 32
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SMOOTHING = 0.05
# Lower bound on a word's likelihood ratio, which limits how much one word can penalise a language.
_LIKELIHOOD_FLOOR = 1e-6


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities of hashed byte trigrams: one row per language, then a uniform row for unknown languages."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class MixtureSettings:
    """Settings for fitting language mixtures.

    Each additional language must improve the log likelihood by ``penalty`` plus half the log of the word count.
    """

    max_languages: int = 3
    penalty: float = 4.0
    iterations: int = 10


def _hash_trigrams(texts: Texts, buckets: int) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each byte of each word. All separators map to one symbol."""
    letters = np.pad(
        np.where(_LETTERS, np.arange(256, dtype=np.uint32), 0).take(texts.data), 1
    )
    codes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[letters[1:-1] > 0]
    return (codes * _HASH_FACTOR >> np.uint32(33 - buckets.bit_length())).astype(
        np.intp
    )


def fit_languages(examples: DataFrame) -> LanguageProfiles:
    """Fit trigram profiles on all ``examples`` with a non-null ``text`` and ``lang``.

    Every language tag gets a profile. The model uses 512 KiB per language, capped at 128 MiB, so hash collisions
    increase beyond 256 languages.
    """
    examples = examples.select(F.col("lang").alias("label"), "text").dropna(
        subset="label"
    )
    num_languages = examples.select("label").distinct().count()
    buckets = 2 ** min(_BUCKET_BITS, _MODEL_BITS - (num_languages - 1).bit_length())
    counts = count_by_label(
        examples.dropna(),
        lambda texts: _hash_trigrams(Texts.of(pc.utf8_lower(texts)), buckets),
        buckets,
    )
    smoothed = np.array([*counts.values(), np.zeros(buckets)], np.float32) + _SMOOTHING
    return LanguageProfiles(
        tuple(counts), np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    )


def _fit_mixtures(
    likelihoods: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the shares of the ``allowed`` languages (rows) in each text (columns), and each text's log likelihood."""
    counts = np.diff(bounds)
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(iterations):
        posteriors = likelihoods * np.repeat(shares, counts, axis=1)
        posteriors /= posteriors.sum(axis=0)
        shares = segment_reduce(np.add, posteriors, bounds, np.float32) / np.maximum(
            counts, 1
        ).astype(np.float32)
    return shares, segment_sums(
        np.log((likelihoods * np.repeat(shares, counts, axis=1)).sum(axis=0)), bounds
    )


def _select_languages(
    likelihoods: np.ndarray, bounds: np.ndarray, settings: MixtureSettings
) -> np.ndarray:
    """Greedily select languages in descending order of their share in the full mixture, and return their shares."""
    counts = np.diff(bounds)
    fit = partial(_fit_mixtures, bounds=bounds, iterations=settings.iterations)
    full_shares, _ = fit(
        likelihoods, allowed=np.ones((len(likelihoods), len(counts)), bool)
    )
    candidates = np.argsort(-full_shares, axis=0, kind="stable")[
        : settings.max_languages
    ]
    likelihoods = np.take_along_axis(
        likelihoods, np.repeat(candidates, counts, axis=1), axis=0
    )
    rank = np.arange(len(candidates))[:, None]
    shares = np.where(rank == 0, np.ones(len(counts)), 0)
    best_loglik = segment_sums(np.log(likelihoods[0]), bounds)
    for candidate_rank in range(1, len(candidates)):
        new_shares, new_loglik = fit(
            likelihoods, allowed=(shares > 0) | (rank == candidate_rank)
        )
        improved = new_loglik - best_loglik > settings.penalty + 0.5 * np.log1p(counts)
        shares = np.where(improved, new_shares, shares)
        best_loglik = np.where(improved, new_loglik, best_loglik)
    selected = np.zeros(full_shares.shape)
    np.put_along_axis(selected, candidates, shares / shares.sum(axis=0), axis=0)
    return selected


def _identify_batch(
    column: pa.Array, profiles: LanguageProfiles, settings: MixtureSettings
) -> Annotations:
    texts = Texts.of(pc.utf8_lower(column))
    words = texts.tokens(_LETTERS)
    trigrams = _hash_trigrams(texts, profiles.log_probabilities.shape[1])
    word_starts = offsets(words.lengths)[:-1]
    # Each byte is part of three trigrams, so divide by 3 to avoid triple counting.
    word_loglik = (
        np.array(
            [
                np.add.reduceat(row.take(trigrams), word_starts)
                for row in profiles.log_probabilities
            ]
        )
        / 3
    )
    word_loglik = np.maximum(
        word_loglik - word_loglik.max(axis=0), np.float32(np.log(_LIKELIHOOD_FLOOR))
    )
    shares = _select_languages(np.exp(word_loglik), words.bounds, settings)

    labels = pa.array([*profiles.languages, UNDETERMINED])
    batch_idx = np.arange(len(column))
    unknown_idx = len(profiles.languages)
    text_loglik = segment_sums(word_loglik, words.bounds)
    has_letter = pc.match_substring_regex(column, r"\pL").to_numpy(zero_copy_only=False)
    primary_idx = (
        np.lexsort((-text_loglik[:-1], -shares[:-1]), axis=0)[0]
        if profiles.languages
        else unknown_idx
    )
    primary_idx = np.where(has_letter, primary_idx, unknown_idx)
    unselected_loglik = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, text_loglik), axis=0
    )
    confidence = np.exp(
        -np.logaddexp(0, unselected_loglik - text_loglik[primary_idx, batch_idx])
    )
    text_idx, lang_idx = np.nonzero((shares * has_letter).T)
    return {
        "lang_pred": labels.take(primary_idx),
        "score": np.where(
            primary_idx == unknown_idx, 0.0, shares[primary_idx, batch_idx] * confidence
        ),
        "mixture": build_struct_lists(
            text_idx,
            len(column),
            lang=labels.take(lang_idx),
            share=shares[lang_idx, text_idx],
        ),
    }


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    settings: MixtureSettings = MixtureSettings(),
) -> DataFrame:
    """Detect the languages of each document from its text alone, without a shuffle. Adds:

    - ``mixture``: the selected languages with their share of the words, where ``und`` is text matching no profile;
    - ``lang_pred``: the known language with the largest share, with ties broken by likelihood and then by name;
    - ``score``, from 0 to 1: that share, times the language's probability relative to the unselected languages.

    A text that is null or has no letters gets ``und`` and score 0, as does every text if ``profiles`` has no languages.
    """
    schema = "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
    chunk_bytes = CHUNK_BYTES // (len(profiles.languages) // _LANGUAGES_PER_CHUNK + 1)
    return annotate(
        docs,
        partial(_identify_batch, profiles=profiles, settings=settings),
        schema,
        chunk_bytes,
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose primary language is known and scores at least ``min_score``."""
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= min_score
    )
    return filter_by_annotations(
        docs, partial(identify_languages, profiles=profiles), is_known_language
    )
