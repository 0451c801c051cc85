"""Find benchmark passages in a training corpus by searching suffix arrays of its shards."""

import math
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    span_mask,
    offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    build_struct_lists,
)
from wattloom.llm.frames import (
    Annotations,
    annotate,
    join_annotations_by_text,
    digest,
    filter_by_annotations,
    temp_column_name,
    allow_skew_join,
    text_or_empty,
)
from wattloom.llm.scratch import save
from wattloom.llm.suffixes import build_lcp_array, build_suffix_array
from wattloom.llm.text import ALPHANUMERIC, Texts

_MATCHES_SCHEMA = """n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>,
    item_ids array<string>"""


@dataclass(frozen=True)
class _Words:
    """Texts encoded as token ids. Each text ends with a separator whose id is ``len(vocabulary)``."""

    symbols: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        words = Texts.of(pc.ascii_lower(texts)).tokens(ALPHANUMERIC)
        token_ids, vocabulary = words.encode()
        return cls(
            np.insert(token_ids, words.bounds[1:], len(vocabulary)),
            offsets(words.counts + 1),
            vocabulary,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def in_terms_of(self, other: "_Words") -> np.ndarray:
        """Re-encode the tokens with the vocabulary of ``other``, mapping unknown words and separators to -1."""
        return np.append(
            pc.index_in(self.vocabulary, other.vocabulary).fill_null(-1), -1
        )[self.symbols]


@dataclass(frozen=True)
class _Benchmark:
    """Benchmark items with an inverted index of their distinct n-grams.

    The indices of the items containing n-gram ``i`` are ``holders[bounds[i]:bounds[i + 1]]``.
    """

    ids: pa.Array
    words: _Words
    window: int
    starts: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Benchmark":
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = _Words.of(items["text"])
        lengths = np.minimum(words.counts, window)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_idx = segment_ids(offsets(ngram_counts))
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        # Pad items shorter than the window with their trailing separator.
        token_columns = [
            np.int32(words.symbols[starts + np.minimum(i, lengths[item_idx])])
            for i in range(window)
        ]
        order = np.lexsort(token_columns)
        first_idx = np.flatnonzero(
            run_starts(*(column[order] for column in token_columns))
        )
        ngram_index = (
            starts[order[first_idx]],
            lengths[item_idx[order[first_idx]]],
            item_idx[order],
            np.append(first_idx, len(item_idx)),
        )
        return cls(items["item_id"].combine_chunks(), words, window, *ngram_index)

    def holding(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the items containing any of the given n-grams, ordered by item id."""
        return np.unique(
            self.holders[
                concat_ranges(
                    self.bounds[ngram_ids],
                    self.bounds[ngram_ids + 1] - self.bounds[ngram_ids],
                )
            ]
        )


def _lower_bounds(
    symbols: np.ndarray,
    order: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary search each range of the suffix array ``order`` for the first suffix whose symbol is >= its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = symbols[order[middle]] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        active = active[low[active] < high[active]]
    return low


def _find_occurrences(shard: _Words, benchmark: _Benchmark) -> np.ndarray:
    """Find all occurrences of benchmark n-grams in the shard.

    Returns two rows, shard positions and n-gram ids, sorted by position and then by n-gram length. All distinct
    n-grams are searched together, each narrowing its range of the shard's suffix array by one word per step.
    """
    suffix_array = build_suffix_array(shard.symbols)
    item_symbols = benchmark.words.in_terms_of(shard)
    ngram_ids = np.arange(len(benchmark.starts))
    low = np.zeros_like(ngram_ids)
    high = np.full_like(ngram_ids, len(suffix_array))
    occurrences = []
    for depth in range(benchmark.window):
        targets = item_symbols[benchmark.starts[ngram_ids] + depth]
        low = _lower_bounds(shard.symbols[depth:], suffix_array, low, high, targets)
        high = _lower_bounds(
            shard.symbols[depth:], suffix_array, low, high, targets + 1
        )
        is_complete = benchmark.lengths[ngram_ids] == depth + 1
        match_counts = (high - low) * is_complete
        occurrences.append(
            [
                suffix_array[concat_ranges(low, match_counts)],
                np.repeat(ngram_ids, match_counts),
            ]
        )
        ngram_ids, low, high = np.array([ngram_ids, low, high])[
            :, (low < high) & ~is_complete
        ]
    occurrences = np.concatenate(occurrences, axis=1)
    return occurrences[:, np.argsort(occurrences[0], kind="stable")]


def _longest_common_prefixes(text: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """For each suffix of ``text``, find its longest prefix that occurs in ``reference``.

    Returns two rows: prefix lengths and their start positions in ``reference``. In the combined suffix array, the
    longest prefix is shared with the nearest preceding or following suffix of ``reference``.
    """
    combined = np.concatenate([text, reference])
    suffix_array = build_suffix_array(combined)
    lcp = build_lcp_array(combined, suffix_array)
    best = np.zeros((2, len(combined)), np.int64)
    for suffixes, lcp_with_prev in (
        (suffix_array, lcp),
        (suffix_array[::-1], np.roll(lcp[::-1], 1)),
    ):
        is_reference = suffixes >= len(text)
        nearest = np.maximum.accumulate(
            np.where(is_reference, np.arange(len(combined)), 0)
        )
        # Shift each segment's values below all earlier ones so the running minimum resets at segment boundaries.
        shift = nearest * (len(combined) + 1)
        lengths = (
            np.minimum.accumulate(
                np.where(is_reference, len(combined), lcp_with_prev) - shift
            )
            + shift
        )
        is_longer = lengths > best[0, suffixes]
        best[:, suffixes[is_longer]] = lengths[is_longer], suffixes[
            nearest[is_longer]
        ] - len(text)
    return best[:, : len(text)]


def _maximal_matches(
    shard: _Words, benchmark: _Benchmark, positions: np.ndarray, window: np.ndarray
) -> np.ndarray:
    """Extend each n-gram occurrence to its full match length and drop matches contained in another.

    ``window`` holds the n-gram id of each occurrence. Returns three rows: shard positions, match lengths and
    benchmark positions.
    """
    items = benchmark.words
    lengths = benchmark.lengths[window]
    matched_items = benchmark.holding(np.unique(window))
    # Compare only the matched spans, each with one trailing symbol, against the items that matched them.
    shard_indices = np.flatnonzero(
        span_mask(positions, positions + lengths + 1, len(shard.symbols))
    )
    benchmark_indices = concat_ranges(
        items.bounds[matched_items], items.counts[matched_items] + 1
    )
    prefixes = _longest_common_prefixes(
        np.append(shard.symbols[shard_indices] + 2, 0),
        items.in_terms_of(shard)[benchmark_indices] + 2,
    )
    lcp_lengths, lcp_starts = prefixes[:, np.searchsorted(shard_indices, positions)]
    lengths, benchmark_starts = np.where(
        lengths == benchmark.window,
        [lcp_lengths, benchmark_indices[lcp_starts]],
        [lengths, benchmark.starts[window]],
    )
    matches = np.array([positions, lengths, benchmark_starts])[
        :, run_starts(positions[::-1])[::-1]
    ]
    return matches[:, run_starts(np.maximum.accumulate(matches[0] + matches[1]))]


def _search_shard(
    texts: pa.Array, benchmark: _Benchmark, lists_items: bool
) -> Annotations:
    shard = _Words.of(texts)
    positions, ngram_ids = _find_occurrences(shard, benchmark)
    shard_starts, lengths, benchmark_starts = _maximal_matches(
        shard, benchmark, positions, ngram_ids
    )
    text_idx = np.searchsorted(shard.bounds, shard_starts, "right") - 1
    item_idx = np.searchsorted(benchmark.words.bounds, benchmark_starts, "right") - 1
    matches = build_struct_lists(
        text_idx,
        len(texts),
        start=shard_starts - shard.bounds[text_idx],
        length=lengths,
        item_id=benchmark.ids.take(item_idx),
        item_start=benchmark_starts - benchmark.words.bounds[item_idx],
    )

    @cache
    def get_item_ids(matched_ngrams: frozenset[int]) -> pa.Array:
        return (
            benchmark.ids.take(benchmark.holding(np.fromiter(matched_ngrams, np.int64)))
            .drop_null()
            .unique()
        )

    ngrams_by_text = np.split(ngram_ids, np.searchsorted(positions, shard.bounds[1:-1]))
    ids_by_text = [
        get_item_ids(frozenset(ngrams.tolist() if lists_items else ()))
        for ngrams in ngrams_by_text
    ]
    item_ids = pa.ListArray.from_arrays(
        offsets(list(map(len, ids_by_text))), pa.concat_arrays(ids_by_text)
    )
    return {"n_words": shard.counts, "matches": matches, "item_ids": item_ids}


def _count_covered_words(sorted_matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(end.alias("end"), word_count.alias("words"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        sorted_matches, F.struct(zero.alias("end"), zero.alias("words")), merge_match
    )["words"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**21,
    block_bytes: int = 2**23,
    lists_items: bool = True,
) -> DataFrame:
    """Locate the passages of ``benchmark`` (``item_id``, ``text``) that each document repeats verbatim.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. A match requires
    ``window`` consecutive words of an item, or the entire item if it is shorter. Adds these columns:

    - ``matches``: every match not contained in a longer match from the same benchmark block, with its zero-based
      ``start`` and its ``length`` in words, and the ``item_id`` and ``item_start`` of one item that contains it;
    - ``n_words``, ``n_hit`` (number of words covered by a match), ``longest_match`` and ``contaminated``;
    - ``item_ids``: the distinct ids of all matched items, as sorted strings; empty if ``lists_items`` is false.

    Documents and items whose text is null or has no words never match. Items with a null id still produce matches
    but are omitted from ``item_ids``. Items are deduplicated, and each document is evaluated independently.

    The corpus is not shuffled: tasks index it in shards of ``shard_bytes``. The benchmark is sent to the tasks in
    blocks of about ``block_bytes``, and each block requires one pass over the corpus. A passage shared by many items
    is searched for and located only once.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("string"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def search_block(df: DataFrame, block_id: int) -> DataFrame:
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        annotator = partial(
            _search_shard,
            benchmark=_Benchmark.of(block_items, window),
            lists_items=lists_items,
        )
        return annotate(df, annotator, _MATCHES_SCHEMA, shard_bytes)

    annotated_df = search_block(docs, 0)
    if num_blocks > 1:
        texts_df = docs.select(digest(text_or_empty()).alias("digest"), "text")
        temp_cols = {name: temp_column_name() for name in ("matches", "item_ids")}
        block_dfs = [
            save(
                search_block(texts_df, block_id)
                .filter("size(matches) > 0")
                .select("digest", *temp_cols)
                .distinct()
            )
            for block_id in range(1, num_blocks)
        ]
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(temp_name)
            for name, temp_name in temp_cols.items()
        )
        matches_df = (
            reduce(DataFrame.union, block_dfs).groupBy("digest").agg(*agg_exprs)
        )
        merged_cols = {
            name: F.coalesce(F.array_union(name, temp_name), name)
            for name, temp_name in temp_cols.items()
        }
        annotated_df = (
            join_annotations_by_text(
                annotated_df, allow_skew_join(matches_df, "digest")
            )
            .withColumns(merged_cols)
            .drop(*temp_cols.values())
        )
    matches = F.col("matches")
    return annotated_df.withColumn("matches", F.sort_array(matches)).withColumns(
        {
            "n_hit": _count_covered_words(matches),
            "longest_match": F.coalesce(F.array_max(matches["length"]), F.lit(0)),
            "item_ids": F.sort_array("item_ids"),
            "contaminated": F.size(matches) > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    annotator = partial(
        find_contamination, benchmark=benchmark, window=window, lists_items=False
    )
    return filter_by_annotations(docs, annotator, ~F.col("contaminated"))
