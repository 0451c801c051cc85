"""Text quality classifier: an additive model over language-agnostic surface features."""

from functools import partial
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.additive_model import AdditiveModel, BoostingParams, fit_additive
from wattloom.llm.arrays import distinct, segment_ids, segment_reduce, segment_sums
from wattloom.llm.frames import Annotations, annotate
from wattloom.llm.repetition import SYMBOLS, count_duplicate_lines
from wattloom.llm.text import ALPHANUMERIC, Texts, byte_set
from wattloom.llm.training import sample_labelled_docs

_BYTE_CLASSES = {
    "capital_share": byte_set(ascii_uppercase),
    "digit_share": byte_set(digits),
    "symbol_share": SYMBOLS,
    "punctuation_share": byte_set(punctuation),
    "exclamation_share": byte_set("!?"),
    "non_ascii_share": np.arange(256) >= 0x80,
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_bytes",
    "log_longest_word",
    "short_word_share",
    "sentence_end_share",
    "odd_start_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
    "log_words_per_line",
    "duplicate_line_share",
)
# Words up to this many bytes are mostly function words.
_SHORT_WORD_BYTES = 3


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Null or empty texts yield all zeros."""
    texts = Texts.of(column)
    words = texts.tokens()
    text_ids, (token_ids, vocabulary) = segment_ids(words.bounds), words.encode()
    word_ids = distinct(text_ids * len(vocabulary) + token_ids)[1]
    term_freqs = np.bincount(word_ids)[word_ids]
    next_word_ids = np.where(
        np.diff(text_ids, append=-1) == 0, np.roll(word_ids, -1), len(word_ids)
    )
    bigram_ids = distinct(word_ids * (len(word_ids) + 1) + next_word_ids)[1]
    line_counts = segment_sums(texts.data == ord("\n"), texts.bounds)
    byte_counts = np.bincount(
        segment_ids(texts.bounds) << 8 | texts.data, minlength=256 * len(column)
    ).reshape(-1, 256)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / np.maximum(words.counts, 1)

    features = {
        **{
            name: byte_counts[:, mask].sum(axis=1) / np.diff(texts.bounds)
            for name, mask in _BYTE_CLASSES.items()
        },
        "log_words": np.log1p(words.counts),
        "mean_word_bytes": mean_over_words(words.lengths),
        "log_longest_word": np.log1p(
            segment_reduce(np.maximum, words.lengths, words.bounds)
        ),
        "short_word_share": mean_over_words(words.lengths <= _SHORT_WORD_BYTES),
        "sentence_end_share": mean_over_words(
            byte_set(".!?")[texts.data[words.starts + words.lengths - 1]]
        ),
        "odd_start_share": mean_over_words(~ALPHANUMERIC[texts.data[words.starts]]),
        "distinct_word_share": mean_over_words(1 / term_freqs),
        "top_word_share": segment_reduce(np.maximum, term_freqs, words.bounds)
        / np.maximum(words.counts, 1),
        "repeated_pair_share": mean_over_words(np.bincount(bigram_ids)[bigram_ids] > 1),
        "log_words_per_line": np.log1p(words.counts / line_counts),
        "duplicate_line_share": count_duplicate_lines(texts, words) / line_counts,
    }
    return np.column_stack([features[name] for name in FEATURES])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train on at most ``max_rows`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Null labels are ignored, conflicts are resolved by majority vote, and documents are deduplicated. With no training
    examples, the model scores every text 0.5. Model terms are indexed in ``FEATURES`` order.
    """
    examples = sample_labelled_docs(docs, labels, "quality", max_rows)
    schema = ", ".join(f"{name} double" for name in FEATURES)
    train_data = annotate(
        examples,
        lambda texts: dict(zip(FEATURES, extract_text_features(texts).T)),
        schema,
    )
    train_data = train_data.drop("text").distinct().toArrow().sort_by("doc_id")
    return fit_additive(
        np.column_stack([train_data[name] for name in FEATURES]),
        train_data["label"].to_numpy(),
        boosting,
    )


def _score_batch(column: pa.Array, model: AdditiveModel) -> Annotations:
    score = model.probabilities(extract_text_features(column))
    return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, and ``predicted``, 1 if the score is at least 0.5.

    Each row is scored on its text alone, without a shuffle. Null text is treated as empty.
    """
    return annotate(
        docs, partial(_score_batch, model=model), "score double, predicted int"
    )
