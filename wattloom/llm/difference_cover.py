"""Sort suffixes with the difference cover {1, 2} modulo 3 (DC3), within one task or across a cluster.

Based on Kaerkkaeinen and Sanders, "Simple Linear Work Suffix Array Construction" (2003), and the parallel version by
Kulla and Sanders (2007):

1. Sort the triples at the sampled positions, 1 and 2 modulo 3, and use each triple's rank as its lexicographic name.
2. Recurse on the strings of names to rank the sampled suffixes.
3. Merge in the remaining suffixes. For any two suffixes, a shift of at most two symbols puts both at sampled
   positions, so they can be compared by those symbols and one rank.

Suffixes are sorted by their first ``depth`` symbols only, and shorter suffixes are excluded. This limits the recursion
to log3(depth) levels and allows adjacent suffixes in the sort order to be compared without reading their text.

In the distributed version, every step is a sample sort: blocks send their distinct keys to range partitions, and a rank
combines the partition id with the position within that partition.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.arrays import distinct, offsets, segment_ids, concat_ranges
from wattloom.llm.exchange import Blocks, Request
from wattloom.llm.frames import Annotations, arrow_schema
from wattloom.llm.packing import pack, unpack
from wattloom.llm.scratch import ScratchDir

_STRINGS_SCHEMA = "block long, symbols binary, lengths binary"
_RANKS_SCHEMA = "block long, ranks binary"
_SHIFTS = range(3)
_DIRECT_DEPTH = 4
_SAMPLES_PER_RANGE = 32
_MAX_SAMPLES = 2**19
_POSITION_BITS = 28


@dataclass(frozen=True)
class Strings:
    """The concatenated strings of one block."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table | pa.RecordBatch) -> "Strings":
        """Deserialize the strings from a single-row block."""
        return cls(
            *(unpack(block[name][0].as_py())[0] for name in ("symbols", "lengths"))
        )

    def suffix_counts(self, depth: int) -> np.ndarray:
        """Count the suffixes with at least ``depth`` symbols in each string."""
        return np.maximum(self.lengths - depth + 1, 0)

    def suffixes(self, depth: int) -> np.ndarray:
        """Return the start positions of the suffixes with at least ``depth`` symbols."""
        return concat_ranges(offsets(self.lengths)[:-1], self.suffix_counts(depth))

    def tuples(self, starts: np.ndarray, width: int) -> list[np.ndarray]:
        """Return the ``width`` symbols beginning at each position in ``starts``, as columns."""
        return [self.symbols[step:][starts] for step in range(width)]

    def sample(self) -> "Strings":
        """Return the start positions of complete triples, as two strings per input: from offset 1 and from offset 2."""
        starts = (offsets(self.lengths)[:-1, None] + [1, 2]).ravel()
        lengths = (np.maximum(self.lengths[:, None] - [1, 2], 0) // 3).ravel()
        return Strings(
            np.repeat(starts, lengths) + 3 * concat_ranges(0, lengths), lengths
        )


@dataclass(frozen=True)
class RecursionLevel:
    """A materialized DataFrame with one row of packed ``symbols`` and ``lengths`` per block, and its sort depth."""

    rows: DataFrame
    blocks: int
    depth: int


def _sort_key(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row of non-negative integers as a single integer that preserves lexicographic order."""
    key = np.zeros(len(columns[0]), np.int64)
    key_bits = 0
    for column in columns:
        column_bits = int(column.max(initial=0)).bit_length()
        if key_bits + column_bits > 63:
            key, key_bits = distinct(key)[1], len(key).bit_length()
        if key_bits + column_bits > 63:
            column = distinct(column)[1]
            column_bits = len(key).bit_length()
        key = key << column_bits | column
        key_bits = key_bits + column_bits
    return key


def _sort_columns_at_shift(
    shift: int, record: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the sort columns for suffixes that reach a sampled position after ``shift`` symbols.

    A record holds a suffix's first two symbols, the ranks at shifts 0, 1 and 2 (0 where not sampled), and the
    trailing symbols that the first rank does not cover.
    """
    return [*record[:shift], record[2 + shift], *record[5 + shift :]]


def _compute_merged_ranks(record: Sequence[np.ndarray]) -> np.ndarray:
    """Rank each suffix by the number of smaller suffixes. Suffixes with equal prefixes get the same rank."""
    ranks = np.zeros(len(record[0]), np.int64)
    for shift in _SHIFTS:
        # Each shift compares two of the three residue classes. Each class also counts itself at one of its two shifts.
        members = np.flatnonzero(record[2 + shift])
        first_indices, key_ids = distinct(
            _sort_key(
                [column[members] for column in _sort_columns_at_shift(shift, record)]
            )
        )
        counts_own_class = record[2 + (shift + 1) % 3][members] > 0
        smaller_in_both, smaller_in_one = (
            offsets(np.bincount(ids, minlength=len(first_indices)))
            for ids in (key_ids, key_ids[counts_own_class])
        )
        ranks[members] += np.where(
            counts_own_class, smaller_in_both[key_ids], smaller_in_one[key_ids]
        )
    return ranks


def _rank_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    return distinct(_sort_key(columns))[1]


def _inner_depth(depth: int) -> int:
    """Return the number of triples that fit in a prefix after a shift of two."""
    return (depth - 2) // 3


def _record_fields(
    strings: Strings, sample: Strings, sample_ranks: np.ndarray, depth: int
) -> list[np.ndarray]:
    """Return the merge record columns, each indexed by suffix position."""
    symbols = strings.symbols
    ranks = np.zeros(len(strings.symbols), np.int64)
    ranks[sample.symbols[sample.suffixes(_inner_depth(depth))]] = sample_ranks
    tails = [symbols[step:] for step in range(3 * _inner_depth(depth), depth)]
    return [symbols, symbols[1:], *(ranks[shift:] for shift in _SHIFTS), *tails]


def rank_suffixes(strings: Strings, depth: int) -> np.ndarray:
    """Rank ``strings.suffixes(depth)`` within one task. Ranks start at 1, and equal prefixes get equal ranks."""
    suffixes = strings.suffixes(depth)
    if depth <= _DIRECT_DEPTH:
        return _rank_rows(strings.tuples(suffixes, depth)) + 1
    sample = strings.sample()
    names = Strings(_rank_rows(strings.tuples(sample.symbols, 3)), sample.lengths)
    fields = _record_fields(
        strings, sample, rank_suffixes(names, _inner_depth(depth)), depth
    )
    return _compute_merged_ranks([field[suffixes] for field in fields]) + 1


def _min_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    min_values = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, groups, values)
    return min_values


def has_earlier_duplicate(labels: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes for which another suffix has the same rank and a smaller label."""
    return labels > _min_by_group(labels, ranks)[ranks]


def _sample_splitters(level: RecursionLevel, depth: int) -> np.ndarray:
    """Sample prefixes of ``depth`` symbols that split the suffixes into one balanced range partition per block.

    The sample has at most ``_MAX_SAMPLES`` prefixes, or one per block if the block count exceeds that limit.
    """
    samples_per_range = max(1, min(_SAMPLES_PER_RANGE, _MAX_SAMPLES // level.blocks))

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            strings = Strings.of(block)
            if len(suffixes := strings.suffixes(depth)):
                starts = np.random.default_rng(block["block"][0].as_py()).choice(
                    suffixes, samples_per_range
                )
                yield pa.record_batch(
                    {
                        "prefixes": [
                            pack(
                                strings.symbols[
                                    starts[:, None] + np.arange(depth)
                                ].ravel()
                            )
                        ]
                    }
                )

    sampled_rows = (
        level.rows.select("block", "symbols", "lengths")
        .mapInArrow(sample_prefixes, "prefixes binary")
        .collect()
    )
    sample = np.array(
        [unpack(row.prefixes)[0] for row in sampled_rows], np.int64
    ).reshape(-1, depth)
    return sample[np.lexsort(sample.T[::-1])][samples_per_range::samples_per_range]


def _assign_range_partitions(
    symbols: np.ndarray, sorted_suffixes: np.ndarray, splitters: np.ndarray
) -> np.ndarray:
    """Return the range partition of each suffix in ``sorted_suffixes``, using one binary search per splitter."""
    low = np.zeros(len(splitters), np.int64)
    high = np.full(len(splitters), len(sorted_suffixes))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        difference = (
            symbols[sorted_suffixes[middle, None] + np.arange(splitters.shape[1])]
            - splitters[active]
        )
        is_below = (
            difference[np.arange(len(active)), (difference != 0).argmax(axis=1)] < 0
        )
        low[active[is_below]], high[active[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
    return segment_ids(np.concatenate([[0], low, [len(sorted_suffixes)]]))


def _build_tuple_request(
    block: pa.Table, splitters: np.ndarray, naming: bool
) -> Request:
    """Build a request to rank symbol tuples: the sampled triples if ``naming``, otherwise the last level's suffixes."""
    strings = Strings.of(block)
    depth = splitters.shape[1]
    sample = strings.sample()
    starts = sample.symbols if naming else strings.suffixes(depth)
    first_indices, inverse = distinct(_sort_key(strings.tuples(starts, depth)))
    distinct_starts = starts[first_indices]
    buckets = _assign_range_partitions(strings.symbols, distinct_starts, splitters)

    def finalize(local_ranks: np.ndarray) -> Annotations:
        ranks = [pack(((buckets << _POSITION_BITS) + local_ranks + 1)[inverse])]
        result = (
            {"symbols": ranks, "lengths": [pack(sample.lengths)]}
            if naming
            else {"ranks": ranks}
        )
        return {"block": block["block"], **result}

    return Request(buckets, strings.tuples(distinct_starts, depth), finalize)


def _sort_tuples(level: RecursionLevel, naming: bool) -> DataFrame:
    build_request = partial(
        _build_tuple_request,
        splitters=_sample_splitters(level, 3 if naming else level.depth),
        naming=naming,
    )
    blocks = Blocks(level.rows.repartition(level.blocks, "block"), level.blocks)
    return blocks.consult(
        build_request, _rank_rows, _STRINGS_SCHEMA if naming else _RANKS_SCHEMA
    )


def _name_byte_triples(level: RecursionLevel) -> DataFrame:
    """Name each sampled byte triple by its 24-bit value, which preserves sort order and needs no shuffle."""
    schema = arrow_schema(_STRINGS_SCHEMA)

    def encode_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            strings = Strings.of(block)
            sample = strings.sample()
            names = sum(
                strings.symbols[sample.symbols + step] << 8 * (2 - step)
                for step in range(3)
            )
            yield pa.record_batch(
                [block["block"], [pack(names)], [pack(sample.lengths)]], schema
            )

    return level.rows.select("block", "symbols", "lengths").mapInArrow(
        encode_triples, _STRINGS_SCHEMA
    )


def _with_sample_ranks(
    level: RecursionLevel, names_df: DataFrame, scratch: ScratchDir
) -> Blocks:
    """Recurse on the triple names in ``names_df``, and join the ``ranks`` of the sampled suffixes to each block."""
    with ScratchDir(names_df.sparkSession) as inner_scratch:
        inner = RecursionLevel(
            inner_scratch.save(names_df), level.blocks, _inner_depth(level.depth)
        )
        if inner.depth <= _DIRECT_DEPTH:
            ranks_df = _sort_tuples(inner, naming=False)
        else:
            blocks = _with_sample_ranks(
                inner, _sort_tuples(inner, naming=True), inner_scratch
            )
            ranks_df = blocks.consult(
                partial(
                    _build_rank_request, splitters=_sample_splitters(inner, inner.depth)
                ),
                _compute_merged_ranks,
                _RANKS_SCHEMA,
            )
        ranks_df = scratch.save(ranks_df).repartition(level.blocks, "block")
    return Blocks(
        level.rows.repartition(level.blocks, "block").join(
            ranks_df.hint("merge"), "block"
        ),
        level.blocks,
    )


def _build_merge_records(
    block: pa.Table, splitters: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the range partitions and records of a block's distinct suffixes, and the record index of every suffix."""
    strings = Strings.of(block)
    depth = splitters.shape[1]
    fields = _record_fields(
        strings, strings.sample(), unpack(block["ranks"][0].as_py())[0], depth
    )
    suffixes = strings.suffixes(depth)
    is_sampled = fields[2][suffixes] > 0

    distinct_starts, record_indices = [], np.zeros(len(suffixes), np.int64)
    for shift, mask in enumerate([is_sampled, ~is_sampled]):
        starts = suffixes[mask]
        first_indices, inverse = distinct(
            _sort_key(
                [field[starts] for field in _sort_columns_at_shift(shift, fields)]
            )
        )
        record_indices[mask] = inverse + sum(map(len, distinct_starts))
        distinct_starts.append(starts[first_indices])
    buckets = np.concatenate(
        [
            _assign_range_partitions(strings.symbols, sorted_suffixes, splitters)
            for sorted_suffixes in distinct_starts
        ]
    )
    distinct_starts = np.concatenate(distinct_starts)
    return buckets, [field[distinct_starts] for field in fields], record_indices


def _build_rank_request(block: pa.Table, splitters: np.ndarray) -> Request:
    buckets, record, record_indices = _build_merge_records(block, splitters)

    def finalize(local_ranks: np.ndarray) -> Annotations:
        return {
            "block": block["block"],
            "ranks": [
                pack(((buckets << _POSITION_BITS) + local_ranks + 1)[record_indices])
            ],
        }

    return Request(buckets, record, finalize)


def find_duplicate_suffixes(
    level: RecursionLevel,
    build_result: Callable[[pa.Table, np.ndarray], Annotations],
    ddl: str,
    scratch: ScratchDir,
) -> DataFrame:
    """Find, across the cluster, the suffixes whose first ``depth`` bytes also occur in a string with a smaller label.

    The blocks hold byte strings and their packed ``labels``. ``build_result`` receives each block with the positions
    of its duplicate suffixes, and returns rows with the schema ``ddl``.
    """
    splitters = _sample_splitters(level, level.depth)
    depth = level.depth

    def build_request(block: pa.Table) -> Request:
        strings = Strings.of(block)
        buckets, record, record_indices = _build_merge_records(block, splitters)
        labels = np.repeat(
            unpack(block["labels"][0].as_py())[0], strings.suffix_counts(depth)
        )
        min_labels = _min_by_group(labels, record_indices)

        def finalize(is_duplicate: np.ndarray) -> Annotations:
            return build_result(
                block,
                strings.suffixes(depth)[
                    (is_duplicate[record_indices] > 0)
                    | (labels > min_labels[record_indices])
                ],
            )

        return Request(buckets, [min_labels, *record], finalize)

    blocks = _with_sample_ranks(level, _name_byte_triples(level), scratch)
    return blocks.consult(
        build_request,
        lambda columns: has_earlier_duplicate(
            columns[0], _compute_merged_ranks(columns[1:])
        ),
        ddl,
    )
