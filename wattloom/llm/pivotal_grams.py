"""Find word pairs at edit distance 1 using pivotal prefix filtering.

Based on Deng, Li and Feng, "A Pivotal Prefix Based Filtering Algorithm for String Similarity Search" (2014). Bigrams
are ordered globally, rarest first. A word's *prefix* is its first three bigrams in that order, and its *pivots* are two
non-overlapping prefix bigrams. A single edit cannot change both pivots, so in any matching pair the word whose prefix
ends earlier in the order has a pivot in the other word's prefix.

The edit falls after the left pivot or before the right one. That pivot therefore keeps its offset from its end of the
word, and the characters up to that end match. Posting lists are keyed by this position constraint and these characters.
Because there are few distinct bigrams, some lists still grow with the vocabulary. These are split by word length, then
by which half of the unconstrained characters contains the edit: first across the cluster until a list fits in a task,
then within the task until it is short enough to verify.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    extend_hashes,
    distinct,
    offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    mix64,
)
from wattloom.llm.exchange import block_count
from wattloom.llm.frames import arrow_schema
from wattloom.llm.scratch import ScratchDir
from wattloom.tuning import retain_freed_memory

GRAM_SIZE = 2
NUM_PIVOTS = 2
PREFIX_SIZE = 3

# An edit creates up to two new bigrams, which can shift a pivot back by as many positions among tied bigrams.
_PREFIX_SIZE_WITH_TIES = PREFIX_SIZE + GRAM_SIZE
_CODE_POINT_BITS = 21
# Only this many bigrams are ranked by frequency; rarer ones are ordered by code point. Any order finds all pairs.
_MAX_RANKED_GRAMS = 2**16
_VERIFY_BATCH_CHARS = 2**19

# An index entry matches candidates of ``length`` characters (any length if 0) that share its word's first ``head`` and
# last ``tail`` characters. As a pivot, it covers edit positions from ``head`` up to but excluding ``edit_limit``.
_ENTRY_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("row", "list", "length", "head", "tail", "edit_limit", "is_probe")
    ]
)
_WORD_COLUMNS = ["word", "n", "last_gram"]
_ENTRY_SCHEMA = "word string, n long, last_gram long, " + ", ".join(
    f"{name} long" for name in _ENTRY_DTYPE.names[1:]
)
_PAIR_SCHEMA = "word string, n long, other string, other_n long"


@dataclass(frozen=True)
class _Words:
    """A batch of words stored as a flat array of code points. Word ``i`` starts at ``bounds[i]``."""

    letters: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array | pa.ChunkedArray) -> "_Words":
        words = words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        return cls(code_points, offsets(pc.utf8_length(words).to_numpy()))

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of integer-encoded bigrams and each word's offset into it."""
        starts = concat_ranges(self.bounds[:-1], self.lengths - 1)
        return self.letters[starts] << _CODE_POINT_BITS | self.letters[
            starts + 1
        ], offsets(self.lengths - 1)

    @cached_property
    def _running_hashes(self) -> list[np.ndarray]:
        """Cumulative sums of (position, character) hashes, with positions relative to the word's start and end."""
        positions = (concat_ranges(start, self.lengths) for start in (0, -self.lengths))
        return [
            offsets(mix64(position << _CODE_POINT_BITS | self.letters).view(np.int64))
            for position in positions
        ]

    def listed(self, entries: np.ndarray) -> np.ndarray:
        """Hash each entry's length and fixed characters into its ``list`` key in place, and return the entries."""
        (forward, backward), row = self._running_hashes, entries["row"]
        start = self.bounds[row]
        end = self.bounds[row + 1]
        affix_hash = (
            forward[start + entries["head"]]
            - forward[start]
            + backward[end]
            - backward[end - entries["tail"]]
        )
        entries["list"] = extend_hashes(
            extend_hashes(entries["list"].astype(np.uint64), entries["length"]),
            affix_hash,
        ).view(np.int64)
        return entries

    def edit_positions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the first mismatch position of each word pair, or -1 if its edit distance is not exactly 1."""
        length_diff = self.lengths[first] - self.lengths[second]
        min_length = np.minimum(self.lengths[first], self.lengths[second])
        position = concat_ranges(0, min_length)
        starts = offsets(min_length)[:-1]

        def find_mismatches(
            first_start: np.ndarray, second_start: np.ndarray
        ) -> np.ndarray:
            return np.not_equal(
                *(
                    self.letters[np.repeat(start, min_length) + position]
                    for start in (first_start, second_start)
                )
            )

        left_aligned_diff = find_mismatches(self.bounds[first], self.bounds[second])
        right_aligned_diff = find_mismatches(
            self.bounds[first + 1] - min_length, self.bounds[second + 1] - min_length
        )
        first_diff = np.minimum(
            np.minimum.reduceat(
                np.where(left_aligned_diff, position, len(position)), starts
            ),
            min_length,
        )
        last_diff = np.maximum.reduceat(
            np.where(right_aligned_diff, position, -1), starts
        )
        is_match = np.where(
            length_diff == 0,
            last_diff == first_diff,
            (np.abs(length_diff) == 1) & (last_diff < first_diff),
        )
        return np.where(is_match, first_diff, -1)


def _find_frequent_grams(words: DataFrame) -> pa.Table:
    """Return the vocabulary's most frequent bigrams, sorted by ascending ``count``."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_counts = np.unique(
                _Words.of(batch["word"]).grams()[0], return_counts=True
            )
            yield pa.record_batch(list(batch_counts), ["gram", "count"])

    gram_counts = words.select("word").mapInArrow(count_grams, "gram long, count long")
    gram_counts = gram_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    return (
        gram_counts.orderBy(F.desc("count"), "gram")
        .limit(_MAX_RANKED_GRAMS)
        .toArrow()
        .sort_by("count")
    )


def select_min_cost_disjoint_grams(
    positions: np.ndarray, costs: np.ndarray, num_grams: int = NUM_PIVOTS
) -> np.ndarray:
    """Select the cheapest ``num_grams`` non-overlapping bigrams from each row of ascending ``positions``.

    Uses dynamic programming: ``min_cost[:, i]`` is the minimum cost of a selection ending with bigram ``i``, and each
    iteration extends every selection by one bigram.
    """
    may_precede = positions[:, None, :] + GRAM_SIZE <= positions[:, :, None]
    min_cost = costs.astype(np.float64)
    predecessors = []
    for _ in range(num_grams - 1):
        candidate_costs = np.where(may_precede, min_cost[:, None, :], np.inf)
        predecessors.append(candidate_costs.argmin(axis=2))
        min_cost = candidate_costs.min(axis=2) + costs
    selected = [min_cost.argmin(axis=1, keepdims=True)]
    for predecessor in reversed(predecessors):
        selected.insert(0, np.take_along_axis(predecessor, selected[0], axis=1))
    return np.take_along_axis(positions, np.hstack(selected), axis=1)


def _entries_to_batch(words: pa.RecordBatch, entries: np.ndarray) -> pa.RecordBatch:
    columns = [
        *words.select(_WORD_COLUMNS).take(entries["row"]).columns,
        *(entries[name] for name in _ENTRY_DTYPE.names[1:]),
    ]
    return pa.record_batch(columns, [*_WORD_COLUMNS, *_ENTRY_DTYPE.names[1:]])


def _entries_from_batch(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.rec.fromarrays(
        [
            np.arange(len(batch)),
            *(batch[name].to_numpy() for name in _ENTRY_DTYPE.names[1:]),
        ],
        _ENTRY_DTYPE,
    )


def _build_index_entries(
    batches: Iterator[pa.RecordBatch], frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Emit two entries per prefix bigram, keyed by the word's head and by its tail, each including the bigram."""
    ranked_grams = frequent["gram"].combine_chunks()
    counts = np.append(0, frequent["count"])
    for batch in batches:
        words = _Words.of(batch["word"])
        grams, bounds = words.grams()
        rank = (
            pc.index_in(grams, ranked_grams).fill_null(-1).to_numpy().astype(np.int64)
            + 1
        )
        sort_keys = rank << 2 * _CODE_POINT_BITS | grams
        starts = bounds[:-1, None]
        ends = bounds[1:, None]
        slots = starts + np.arange(_PREFIX_SIZE_WITH_TIES)
        rarest = np.lexsort([sort_keys, segment_ids(bounds)])[
            np.minimum(slots, ends - 1)
        ]
        last_gram = sort_keys[rarest[:, PREFIX_SIZE - 1]]
        candidates = np.sort(rarest[:, :PREFIX_SIZE])
        row, slot = np.nonzero(
            (slots < ends) & (sort_keys[rarest] <= last_gram[:, None])
        )
        position = (rarest - starts)[row, slot]
        left_pivot, right_pivot = select_min_cost_disjoint_grams(
            candidates - starts, counts[rank[candidates]]
        )[row].T

        heads, tails = entries = np.zeros((2, len(row)), _ENTRY_DTYPE)
        entries["row"], entries["is_probe"] = row, True
        heads["head"], heads["edit_limit"] = position + GRAM_SIZE, (
            position == left_pivot
        ) * (words.lengths[row] + 1)
        tails["tail"] = words.lengths[row] - position
        tails["edit_limit"] = (position == right_pivot) * (left_pivot + GRAM_SIZE)
        yield _entries_to_batch(
            batch.append_column("last_gram", pa.array(last_gram)),
            words.listed(entries.ravel()),
        )


def _can_split(entries: np.ndarray | DataFrame) -> np.ndarray | Column:
    """Flag splittable entries. A list with one unconstrained character cannot split, but the alphabet size bounds it."""
    return (entries["length"] == 0) | (
        entries["length"] - entries["head"] - entries["tail"] > 1
    )


def _split_entries(entries: np.ndarray, words: _Words) -> np.ndarray:
    """Split entries into shorter posting lists that yield the same pairs, each pair still from exactly one list."""
    is_any_length = entries["length"] == 0
    probes = entries[is_any_length]
    probes["length"] = words.lengths[probes["row"]]
    pivots = np.repeat(probes[probes["edit_limit"] > 0], 3)
    pivots["length"] += np.arange(len(pivots)) % 3 - 1
    pivots["is_probe"], probes["edit_limit"] = False, 0

    left_half = entries[~is_any_length]
    right_half = entries[~is_any_length]
    middle = (left_half["head"] + left_half["length"] - left_half["tail"]) // 2
    left_half["tail"], left_half["edit_limit"] = left_half[
        "length"
    ] - middle, np.minimum(left_half["edit_limit"], middle)
    right_half["head"] = middle
    right_half = right_half[
        (right_half["is_probe"] > 0) | (right_half["edit_limit"] > middle)
    ]
    return words.listed(np.concatenate([probes, pivots, left_half, right_half]))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _entries_to_batch(
            batch, _split_entries(_entries_from_batch(batch), _Words.of(batch["word"]))
        )


def _search_block(block: pa.Table, max_list_size: int) -> Iterator[np.ndarray]:
    """Yield the row indices of pairs at edit distance 1 within a block of complete posting lists."""
    words = _Words.of(block["word"])
    entries = _entries_from_batch(block)
    last_gram = block["last_gram"].to_numpy()
    word_rank = pc.rank(block["word"], tiebreaker="min").to_numpy()
    while len(entries):
        first_indices, list_ids = distinct(np.ascontiguousarray(entries["list"]))
        is_pivot, is_probe = entries["edit_limit"] > 0, entries["is_probe"] > 0
        pivot_counts, probe_counts = (
            np.bincount(list_ids[mask], minlength=len(first_indices))
            for mask in (is_pivot, is_probe)
        )
        needs_split = (np.minimum(pivot_counts, probe_counts) > max_list_size)[
            list_ids
        ] & _can_split(entries)
        probes = entries["row"][is_probe][np.argsort(list_ids[is_probe])]
        probe_starts = offsets(probe_counts)

        pivots = np.flatnonzero(is_pivot & ~needs_split)
        char_offsets = offsets(
            probe_counts[list_ids[pivots]] * words.lengths[entries["row"][pivots]]
        )[:-1]
        for start, end in pairwise(
            [
                *np.flatnonzero(run_starts(char_offsets // _VERIFY_BATCH_CHARS)),
                len(pivots),
            ]
        ):
            batch_lists = list_ids[pivots[start:end]]
            pivot = np.repeat(pivots[start:end], probe_counts[batch_lists])
            first = entries["row"][pivot]
            second = probes[
                concat_ranges(probe_starts[batch_lists], probe_counts[batch_lists])
            ]
            is_tied = last_gram[first] == last_gram[second]
            is_ordered = np.where(
                is_tied,
                word_rank[first] < word_rank[second],
                last_gram[first] < last_gram[second],
            )
            pairs = np.array([first[is_ordered], second[is_ordered]])
            edit_position = words.edit_positions(*pairs)
            yield pairs[
                :,
                (edit_position >= 0)
                & (edit_position < entries["edit_limit"][pivot[is_ordered]]),
            ]
        entries = _split_entries(entries[needs_split], words)


def find_near_pairs(
    words: DataFrame, scratch: ScratchDir, max_list_size: int, entries_per_block: int
) -> DataFrame:
    """Return each pair (``word``, ``n``, ``other``, ``other_n``) one code point insertion or substitution apart, once.

    In ``words``, each ``word`` must be unique and have at least four code points; ``n`` is passed through. Posting
    lists are hash-partitioned into blocks of about ``entries_per_block``. If a block exceeds twice that size, its lists
    are split and repartitioned. A list is verified once it has at most ``max_list_size`` pivots or probes, so the
    number of comparisons is linear in the number of entries.
    """
    schema = arrow_schema(_PAIR_SCHEMA)

    def verify_block(block: pa.Table) -> pa.Table:
        retain_freed_memory()
        pairs = np.concatenate(
            [np.zeros((2, 0), np.int64), *_search_block(block, max_list_size)], axis=1
        )
        return pa.table(
            [block[name].take(side) for side in pairs for name in ("word", "n")], schema
        )

    entries = words.mapInArrow(
        partial(_build_index_entries, frequent=_find_frequent_grams(words)),
        _ENTRY_SCHEMA,
    )
    estimated_entries = 2 * PREFIX_SIZE * words.count()
    pair_dfs = []
    while True:
        num_blocks = block_count(
            words.sparkSession, estimated_entries, entries_per_block
        )
        bucketed = entries.withColumns(
            {
                "block": F.pmod("list", F.lit(num_blocks)),
                "can_split": _can_split(entries),
            }
        )
        block_sizes = bucketed.filter("can_split").groupBy("block").count()
        oversized_blocks = dict(
            block_sizes.filter(F.col("count") > 2 * entries_per_block).collect()
        )
        needs_split = F.col("can_split") & F.col("block").isin(list(oversized_blocks))
        pair_dfs.append(
            bucketed.filter(~needs_split)
            .repartition(num_blocks, "block")
            .groupBy("block")
            .applyInArrow(verify_block, _PAIR_SCHEMA)
        )
        if not oversized_blocks:
            return reduce(DataFrame.union, pair_dfs)
        entries = scratch.save(
            bucketed.filter(needs_split).mapInArrow(_split_batches, _ENTRY_SCHEMA)
        )
        estimated_entries = 2 * sum(oversized_blocks.values())
