"""Quality filters for repetitive text, computed from a suffix array over each document's words."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    span_mask,
    segment_ids,
    segment_reduce,
    run_starts,
    build_struct_lists,
    segment_sums,
)
from wattloom.llm.frames import Annotations, annotate
from wattloom.llm.suffixes import build_lcp_array, build_suffix_array
from wattloom.llm.text import NOT_SPACE, STARTS_CHARACTER, Texts, Tokens, byte_set

SYMBOLS = byte_set("#*$%&|<>")
_SHORT_REPEAT_WORDS = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long, "
    "covered_fraction double, repeated_spans array<struct<start: long, length: long>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a document must satisfy to be kept. Lengths are in words."""

    min_words: int = 50
    max_repeat_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def count_duplicate_lines(texts: Texts, words: Tokens) -> np.ndarray:
    """Count the lines in each text that contain a word and duplicate an earlier line."""
    lines = texts.tokens(~byte_set("\n"))
    has_words = np.searchsorted(
        words.starts, lines.starts + lines.lengths
    ) > np.searchsorted(words.starts, lines.starts)
    text_ids = segment_ids(lines.bounds)[has_words]
    line_ids = lines.encode()[0][has_words]
    order = np.lexsort((line_ids, text_ids))
    return np.bincount(
        text_ids[~run_starts(text_ids, line_ids[order])], minlength=len(words.counts)
    )


def _find_maximal_repeats(words: Tokens) -> np.ndarray:
    """Return the length of the maximal repeat starting at each word, or 0 if there is none or another contains it."""
    token_ids, vocabulary = words.encode()
    text_ids = segment_ids(words.bounds)
    # Give each text a disjoint alphabet, so one suffix array covers the batch and no match crosses a text boundary.
    symbols = text_ids * len(vocabulary) + token_ids
    suffix_array = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, suffix_array), 0)
    # The innermost LCP interval around a suffix gives its longest repeat, which is right-maximal.
    lengths = np.zeros(len(suffix_array), np.int64)
    lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    extends_left = np.append(0, lengths)[:-1] > lengths
    return np.where(extends_left, 0, lengths)


def _measure_repetition(column: pa.Array, passage_words: int) -> Annotations:
    texts = Texts.of(column)
    words = texts.tokens()
    repeat_lengths = _find_maximal_repeats(words)
    text_ids = segment_ids(words.bounds)

    def build_repeat_mask(min_length: int) -> np.ndarray:
        starts = np.flatnonzero(repeat_lengths >= min_length)
        return span_mask(starts, starts + repeat_lengths[starts], len(repeat_lengths))

    in_passage = build_repeat_mask(passage_words)
    run_offsets = np.flatnonzero(run_starts(in_passage, text_ids))
    starts = run_offsets[in_passage[run_offsets]]
    lengths = np.diff(run_offsets, append=len(text_ids))[in_passage[run_offsets]]
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            (NOT_SPACE & STARTS_CHARACTER).take(texts.data), texts.bounds
        ),
        "n_symbols": segment_sums(SYMBOLS.take(texts.data), texts.bounds),
        "n_dup_lines": count_duplicate_lines(texts, words),
        "n_repeat_words": segment_sums(
            build_repeat_mask(_SHORT_REPEAT_WORDS), words.bounds
        ),
        "longest_repeat": segment_reduce(np.maximum, repeat_lengths, words.bounds),
        "covered_fraction": segment_sums(in_passage, words.bounds)
        / np.maximum(words.counts, 1),
        "repeated_spans": build_struct_lists(
            text_ids[starts],
            len(column),
            start=starts - words.bounds[text_ids[starts]],
            length=lengths,
        ),
    }


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute repetition metrics for each text and flag whether to keep it. Does not shuffle.

    Words are delimited by ASCII whitespace. A repeat is a word sequence that starts at two or more positions in the
    same text; occurrences may overlap, and the first one counts too. Adds:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters among ``#*$%&|<>``) and
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line);
    - ``n_repeat_words``, the number of words in repeats of at least three words, and ``longest_repeat``;
    - ``repeated_spans``, the union of repeats of at least ``passage_words`` words, as zero-based word positions, and
      ``covered_fraction``, the fraction of words in those spans;
    - ``base_failed``: the text is too short or has too many ``n_repeat_words``;
    - ``kept``: the text passes the base check, and neither ``covered_fraction`` nor ``longest_repeat`` exceeds its limit.

    Null or empty text gets 0 for every metric and is too short. Rows are evaluated independently, including duplicates.
    """
    metrics_df = annotate(
        docs,
        partial(_measure_repetition, passage_words=limits.passage_words),
        _METRICS_SCHEMA,
    )
    num_words = F.col("n_words")
    base_failed = (num_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * num_words
    )
    coverage_ok = F.col("covered_fraction") <= limits.max_covered_fraction
    repeat_length_ok = F.col("longest_repeat") <= limits.max_longest_repeat
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & coverage_ok & repeat_length_ok,
        }
    )
