"""Partition a corpus into shards of equal byte size using histogram sort.

Based on Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993): splitters are computed from exact
histograms over keys and sizes alone, so the documents are shuffled only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.arrays import extend_hashes, offsets, concat_ranges, run_starts
from wattloom.llm.frames import temp_column_name, text_or_empty
from wattloom.llm.scratch import ScratchDir, save
from wattloom.operators.keyed import number_rows

ROW_OVERHEAD_BYTES = 16
MAX_RANGES = 2**17

_PROBES_PER_SPLITTER = 16
_ID_BITS = 22
_ALL_COPIES = 2**63 - 1


@dataclass(frozen=True)
class _Splitters:
    """Ascending range boundaries: the last key before each, that key's rows before it (``copies``), and all rows before it."""

    keys: np.ndarray
    copies: np.ndarray
    rows: np.ndarray


def shuffle_key(seed: int = 0) -> Column:
    """Return a deterministic pseudorandom sort key that keeps duplicate texts adjacent."""
    text_hash = F.xxhash64(F.lit(seed), text_or_empty())
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    return F.shiftleft(text_hash, _ID_BITS).bitwiseOR(
        F.shiftrightunsigned(id_hash, 64 - _ID_BITS)
    )


def _compute_histogram(keyed_df: DataFrame, probes: np.ndarray) -> pa.Table:
    """Return exact bytes, row count, and min and max key per non-empty interval between ``probes``, in key order."""

    @F.arrow_udf("long")
    def interval(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(probes, keys.to_numpy()))

    histogram = keyed_df.groupBy(interval("key")).agg(
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    return histogram.toArrow().sort_by("low")


def _find_splitters(
    keyed_df: DataFrame, initial_histogram: pa.Table, num_ranges: int, tolerance: float
) -> _Splitters:
    """Refine the interval containing each target offset until an endpoint is within tolerance or it has a single key."""
    total_bytes = initial_histogram["size"][0].as_py()
    targets = np.arange(1, num_ranges) * (total_bytes / num_ranges)
    max_error = tolerance * total_bytes / num_ranges
    histogram = initial_histogram
    while True:
        size, rows, low, high = (
            histogram[name].to_numpy() for name in ("size", "rows", "low", "high")
        )
        byte_offsets = offsets(size)
        bin_ids = np.searchsorted(byte_offsets, targets, "right") - 1
        nearest_edges = np.maximum(
            bin_ids + (targets - byte_offsets[bin_ids] > size[bin_ids] / 2), 1
        )
        exceeds_tolerance = np.abs(byte_offsets[nearest_edges] - targets) > max_error
        bins_to_refine = bin_ids[exceeds_tolerance & (low[bin_ids] < high[bin_ids])]
        if not len(bins_to_refine):
            copies = np.rint(
                (targets - byte_offsets[bin_ids]) / size[bin_ids] * rows[bin_ids]
            ).astype(np.int64)
            within_key = [high[bin_ids], copies, offsets(rows)[bin_ids] + copies]
            between_keys = [
                high[nearest_edges - 1],
                np.full(len(targets), _ALL_COPIES),
                offsets(rows)[nearest_edges],
            ]
            return _Splitters(
                *np.where(
                    exceeds_tolerance & (0 < copies) & (copies < rows[bin_ids]),
                    within_key,
                    between_keys,
                )
            )
        probes = [high[bin_ids], high[np.maximum(bin_ids - 1, 0)]]
        for bin_id, num_splitters in zip(
            *np.unique(bins_to_refine, return_counts=True)
        ):
            min_key, max_key, num_steps = (
                int(low[bin_id]),
                int(high[bin_id]),
                int(num_splitters) * _PROBES_PER_SPLITTER,
            )
            probes.append(
                np.array(
                    [
                        min_key + (max_key - min_key) * step // num_steps
                        for step in range(1, num_steps)
                    ]
                )
            )
        histogram = _compute_histogram(keyed_df, np.unique(np.concatenate(probes)))


def _with_copy_numbers(
    keyed_df: DataFrame, key_col: str, split_keys: list[int], name: str
) -> DataFrame:
    """Number the rows of each of ``split_keys`` from 0, without shuffling a key to a single task. Other rows get 0."""
    is_split_key = F.col(key_col).isin(split_keys)
    unsplit_df = keyed_df.filter(~is_split_key).withColumn(name, F.lit(0).cast("long"))
    if not split_keys:
        return unsplit_df
    position_cols = (
        F.spark_partition_id().alias("task"),
        F.monotonically_increasing_id().alias("line"),
    )
    split_df = save(
        keyed_df.filter(is_split_key).select(
            key_col, F.struct("*").alias("row"), *position_cols
        )
    )
    return unsplit_df.union(
        number_rows(split_df, [key_col], "task", ["line"], name).select(
            "row.*", F.col(name) - 1
        )
    )


def _long_array_literal(values: np.ndarray) -> Column:
    """Build an ``array<long>`` literal. It is sent as one string because a list costs one JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").try_cast("array<long>")


def _range_number(splitters: _Splitters, key: Column, copy_number: Column) -> Column:
    """Count the splitters before a row. The binary search runs in the JVM to avoid waiting on a Python worker."""
    keys = _long_array_literal(splitters.keys)
    copies = _long_array_literal(splitters.copies)

    def advance(acc: Column, step: Column) -> Column:
        split_key, split_copies = (
            F.get(values, acc + step - 1) for values in (keys, copies)
        )
        return F.when(
            (split_key < key) | (split_key == key) & (split_copies <= copy_number),
            acc + step,
        ).otherwise(acc)

    steps = [2**bit for bit in range(len(splitters.keys).bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.005,
    range_bytes: int = 2**28,
) -> DataFrame:
    """Sort ``docs`` by the integer ``key`` (default ``shuffle_key``) and partition them into shards of equal byte size.

    Adds ``size`` (UTF-8 bytes of the text plus 16), ``shard`` and ``slot``, the row's zero-based position in its shard.
    Each boundary is within ``tolerance`` (a fraction of a shard) of its target, or at the nearest row boundary. A shard
    above ``range_bytes`` is sorted in several ranges, up to ``MAX_RANGES`` in total, which also bounds the probe count.

    Null text has zero bytes, and a null key counts as 0. If a boundary must fall among rows with the same key, such as
    duplicates, they are treated as equal in size and split in input order. Within a shard they are ordered by doc_id
    and text. With too few rows, some shards are empty.
    """
    if not 0 < num_shards <= MAX_RANGES:
        raise ValueError(f"shards must be from 1 to {MAX_RANGES}")
    key_col = temp_column_name()
    copy_col = temp_column_name()
    range_col = temp_column_name()
    key = F.coalesce((shuffle_key() if key is None else key).cast("long"), F.lit(0))
    size = F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    sized_df = docs.withColumns({key_col: key, "size": size}).drop("shard", "slot")

    with ScratchDir(docs.sparkSession) as scratch:
        keyed_df = scratch.save(sized_df.select(F.col(key_col).alias("key"), "size"))
        empty = np.zeros(0, np.int64)
        histogram = _compute_histogram(keyed_df, empty)
        total_bytes = sum(histogram["size"].to_pylist())
        ranges_per_shard = max(
            1,
            min(
                math.ceil(total_bytes / num_shards / range_bytes),
                MAX_RANGES // num_shards,
            ),
        )
        splitters = (
            _find_splitters(
                keyed_df, histogram, num_shards * ranges_per_shard, tolerance
            )
            if total_bytes
            else _Splitters(empty, empty, empty)
        )
    sized_df = _with_copy_numbers(
        sized_df,
        key_col,
        splitters.keys[splitters.copies < _ALL_COPIES].tolist(),
        copy_col,
    )
    partitioned_df = sized_df.withColumn(
        range_col, _range_number(splitters, F.col(key_col), F.col(copy_col))
    ).drop(copy_col)
    partitioned_df = partitioned_df.repartitionById(
        num_shards * ranges_per_shard, range_col
    )

    row_offsets = np.append(0, splitters.rows)
    first_slots = _long_array_literal(
        row_offsets
        - row_offsets[
            np.arange(len(row_offsets)) // ranges_per_shard * ranges_per_shard
        ]
    )
    row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(key_col, "doc_id", "text")
    )
    shard = F.expr(f"int({range_col} div {ranges_per_shard})")
    slot = F.get(first_slots, range_col) + row_number - 1
    return partitioned_df.withColumns({"shard": shard, "slot": slot}).drop(
        key_col, range_col
    )


def _rehash_repeated_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Keep the first key in each run of equal keys, and rehash the rest salted with their position in the run."""
    last_key, last_position = 0, -1
    for batch in batches:
        keys = np.append(last_key, batch.to_numpy())
        run_lengths = np.diff(np.flatnonzero(run_starts(keys)), append=len(keys))
        positions = concat_ranges(0, run_lengths)
        positions[: run_lengths[0]] += last_position
        last_key, last_position = keys[-1], positions[-1]
        yield pa.array(
            np.where(
                positions > 0,
                extend_hashes(keys.view(np.uint64), positions).view(np.int64),
                keys,
            )[1:]
        )


def shard_with_scattered_repeats(
    docs: DataFrame, num_shards: int, seed: int = 0
) -> DataFrame:
    """Like ``assign_shards``, but give each consecutive duplicate row its own pseudorandom position.

    Upsampling in a data mix produces such rows, and a trainer should not read them back to back. Salting them needs no
    shuffle, but ``docs`` must have the same row order on every read, as a stored table does.
    """
    key_col = temp_column_name()
    rehash_udf = F.arrow_udf(_rehash_repeated_keys, "long")
    # The explode blocks predicate pushdown, which could remove rows from a run before they are numbered.
    keyed_df = docs.withColumn(
        key_col, F.explode(F.array(rehash_udf(shuffle_key(seed))))
    )
    return assign_shards(keyed_df, num_shards, F.col(key_col)).drop(key_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to the new directory ``path``, partitioned by shard, each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
