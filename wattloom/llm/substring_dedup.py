"""Exact substring deduplication: remove passages found in an earlier document, using a distributed suffix array.

Each window of ``min_bytes`` is assigned an anchor, the minimum hash of its fixed-length substrings (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Equal windows have equal anchors, so the suffix array is partitioned by anchor:

- Windows whose anchor occurs in only one text cannot be duplicates and skip the sort.
- Windows with the same rare anchor are shuffled to one task, which sorts them with the difference cover algorithm.
- Windows with frequent anchors would overload a single task, so the same algorithm sorts them across the cluster.

Anchors only affect partitioning. Duplicates are identified from the sorted bytes, so the result is exact.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.arrays import (
    distinct,
    offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    mix64,
)
from wattloom.llm.difference_cover import (
    RecursionLevel,
    Strings,
    find_duplicate_suffixes,
    has_earlier_duplicate,
    rank_suffixes,
)
from wattloom.llm.exchange import (
    BLOCK_BYTES,
    Blocks,
    Request,
    block_count,
    partition_distinct_texts,
    hash_buckets,
)
from wattloom.llm.frames import (
    Annotations,
    arrow_schema,
    join_annotations_by_text,
    digest,
    text_or_empty,
)
from wattloom.llm.packing import pack, unpack
from wattloom.llm.scratch import ScratchDir, save
from wattloom.llm.text import Texts, Tokens, iter_chunks, sliding_uint64
from wattloom.session import gather_results

_NO_ID = 2**63 - 1
_RARE = -1
# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ANCHOR_BITS_PER_BUCKET = 30
_ANCHOR_CHUNK_BYTES = 2**16
_PASSAGES_PER_BLOCK = 32
_SORTS_PER_BUCKET = 64
_PASSAGE_SCHEMA = (
    "section long, digest binary, first_id long, start long, content binary"
)
_BLOCK_SCHEMA = "block long, symbols binary, lengths binary, labels binary, starts binary, digests array<binary>"
_SPAN_SCHEMA = "digest binary, start long, end long"


@dataclass(frozen=True)
class SortSizes:
    """Partitioning settings. None of them affect the result.

    Each task processes ``block_bytes`` of text, or the suffixes of ``sort_bytes`` of passages. An anchor is frequent
    if it has more than ``frequent_windows`` windows. For a corpus larger than ``section_bytes``, frequent anchors are
    split into sections. At most ``sections_at_once`` are sorted concurrently, which bounds disk usage and the number
    of splitters.
    """

    block_bytes: int = BLOCK_BYTES
    sort_bytes: int = 3 * 2**19
    frequent_windows: int = 2048
    section_bytes: int = 2**36
    sections_at_once: int = 8


def _anchor_bytes(window: int) -> int:
    return 2 * window // 3 - 1


def _find_anchor_runs(column: pa.Array, window: int) -> np.ndarray:
    """Find runs of windows with the same anchor. The four output rows are text index, start, window count and anchor."""
    texts = Texts.of(column)
    anchor_bytes = _anchor_bytes(window)
    packed_bytes = sliding_uint64(np.pad(texts.data, (0, window))) << np.uint64(
        8 * max(8 - anchor_bytes, 0)
    )
    hashes = np.zeros(len(texts.data) + window - anchor_bytes, np.uint64)
    for step in [*range(0, anchor_bytes - 8, 8), max(anchor_bytes - 8, 0)]:
        hashes += packed_bytes[step : step + len(hashes)]
        hashes *= _HASH_FACTOR
    width = 1
    while step := min(width, len(hashes) - len(texts.data)):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    # Force anchors to be odd so that 0 can mark positions too close to the end of a text to start a window.
    hashes |= np.uint64(1)
    tail_lengths = np.minimum(np.diff(texts.bounds), window)
    hashes[concat_ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = 0

    starts = np.flatnonzero(run_starts(hashes))
    text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    runs = [
        text_idx,
        starts - texts.bounds[text_idx],
        np.diff(starts, append=len(hashes)),
        hashes[starts].view(np.int64),
    ]
    return np.array(runs)[:, hashes[starts] > 0]


def _find_anchor_runs_chunked(column: pa.ChunkedArray, window: int) -> np.ndarray:
    chunks = iter_chunks(column, _ANCHOR_CHUNK_BYTES)
    return np.hstack(
        [
            _find_anchor_runs(column[rows], window) + [[rows.start], [0], [0], [0]]
            for rows in chunks
        ]
    )


def _request_shared_anchors(
    block: pa.Table, window: int, buckets: int, sections: int, sizes: SortSizes
) -> Request:
    """Build a request that looks up anchors shared by multiple texts and extracts their windows as passages."""
    runs = _find_anchor_runs_chunked(block["text"], window)
    # Truncated hashes are safe because a collision only sends a few extra windows to the sort.
    dropped_bits = np.uint64(64 - _ANCHOR_BITS_PER_BUCKET - buckets.bit_length())
    anchors = mix64(runs[3]) >> dropped_bits
    first_idx, anchor_idx = distinct(anchors.view(np.int64))
    in_multiple_texts = (
        np.bincount(anchor_idx, runs[0] != runs[0][first_idx][anchor_idx]) > 0
    )
    keys = anchors[first_idx] << dropped_bits

    def extract_passages(shared_window_counts: np.ndarray) -> Annotations:
        is_shared = shared_window_counts[anchor_idx] > 0
        split_bytes = max(window, sizes.sort_bytes // _PASSAGES_PER_BLOCK)
        text_idx, start, n_windows, _ = runs[:, is_shared]
        is_frequent = (
            shared_window_counts[anchor_idx[is_shared]] > sizes.frequent_windows
        )
        section = np.where(
            is_frequent, anchors[is_shared].view(np.int64) % sections, _RARE
        )
        # Merge adjacent runs. With no window between them, they have the same cumulative count of skipped windows.
        n_skipped = start - offsets(n_windows)[:-1]
        first_runs = np.flatnonzero(
            run_starts(text_idx, n_skipped, section, start // split_bytes)
        )
        text_idx = text_idx[first_runs]
        start = start[first_runs]
        texts = Texts.of(block["text"])
        content = Tokens(
            texts.data,
            texts.bounds[text_idx] + start,
            np.add.reduceat(n_windows, first_runs) + window - 1,
            first_runs,
        )
        id_columns = {
            "digest": block["digest"].take(text_idx),
            "first_id": block["first_id"].take(text_idx),
        }
        return {
            "section": section[first_runs],
            "start": start,
            "content": content.strings(),
            **id_columns,
        }

    columns = [keys, 1 + in_multiple_texts, np.bincount(anchor_idx, runs[2])]
    return Request(hash_buckets(keys, buckets), columns, extract_passages)


def _count_shared_windows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the total window count of each requested anchor, or 0 if it occurs in only one text."""
    anchor_idx = distinct(columns[0])[1]
    n_texts, n_windows = (np.bincount(anchor_idx, counts) for counts in columns[1:])
    return np.where(n_texts > 1, n_windows, 0)[anchor_idx]


def _positions_to_spans(
    positions: np.ndarray,
    bounds: np.ndarray,
    passage_starts: np.ndarray,
    digests: pa.Array,
    window: int,
) -> Annotations:
    """Convert ascending window ``positions`` in the concatenated passages to spans in the source texts."""
    first_idx = np.flatnonzero(run_starts(positions - np.arange(len(positions))))
    passage_idx = np.searchsorted(bounds, positions[first_idx], "right") - 1
    start = passage_starts[passage_idx] + positions[first_idx] - bounds[passage_idx]
    end = start + np.diff(first_idx, append=len(positions)) + window - 1
    return {"digest": digests.take(passage_idx), "start": start, "end": end}


def _request_piece_matches(block: pa.Table, window: int, buckets: int) -> Request:
    """Build a request that sends each run of windows to its anchor's bucket, as text pieces packed in uint64 columns."""
    block = block.sort_by([("digest", "ascending"), ("start", "ascending")])
    texts = Texts.of(block["content"])
    max_windows = min(window - _anchor_bytes(window) + 1, 63)
    passage_idx, start, n_windows, anchors = _find_anchor_runs_chunked(
        block["content"], window
    )
    n_pieces = -(-n_windows // max_windows)
    run = segment_ids(offsets(n_pieces))
    offset = max_windows * concat_ranges(0, n_pieces)
    piece_starts, n_windows = texts.bounds[passage_idx[run]] + start[
        run
    ] + offset, np.minimum(n_windows[run] - offset, max_windows)
    packed_bytes = sliding_uint64(np.pad(texts.data, (0, max_windows)))
    content = [
        packed_bytes[piece_starts + step]
        for step in range(0, max_windows + window - 1, 8)
    ]
    bucket, sort_ids = np.divmod(
        hash_buckets(mix64(anchors[run]), buckets * _SORTS_PER_BUCKET),
        _SORTS_PER_BUCKET,
    )
    labels = block["first_id"].fill_null(_NO_ID).to_numpy()[passage_idx[run]]

    def masks_to_spans(masks: np.ndarray) -> Annotations:
        is_duplicate = np.repeat(masks, n_windows) >> concat_ranges(0, n_windows) & 1
        positions = concat_ranges(piece_starts, n_windows)[is_duplicate > 0]
        return _positions_to_spans(
            positions, texts.bounds, block["start"].to_numpy(), block["digest"], window
        )

    return Request(bucket, [sort_ids, labels, n_windows, *content], masks_to_spans)


def _flag_duplicate_windows(columns: Sequence[np.ndarray], window: int) -> np.ndarray:
    """Return a bitmask per piece that flags the windows also found in a piece with a smaller label."""
    sort_ids, labels, n_windows, *content = columns
    masks = np.zeros(len(sort_ids), np.int64)
    # Run many small sorts instead of one large sort so that each fits in the CPU cache.
    for sort_id in np.unique(sort_ids):
        rows = np.flatnonzero(sort_ids == sort_id)
        padded = np.column_stack([column[rows] for column in content]).view(np.uint8)
        lengths = n_windows[rows] + window - 1
        strings = Strings(
            padded[np.arange(padded.shape[1]) < lengths[:, None]], lengths
        )
        is_duplicate = has_earlier_duplicate(
            np.repeat(labels[rows], n_windows[rows]), rank_suffixes(strings, window)
        )
        masks[rows] = np.add.reduceat(
            is_duplicate << concat_ranges(0, n_windows[rows]),
            offsets(n_windows[rows])[:-1],
        )
    return masks


def _partition_passages(
    passages: DataFrame, total_bytes: int, sort_bytes: int
) -> Blocks:
    n_blocks = block_count(passages.sparkSession, total_bytes, sort_bytes)
    with_block = passages.withColumn(
        "block", F.pmod(F.xxhash64("digest", "start"), F.lit(n_blocks))
    )
    return Blocks(with_block.repartition(n_blocks, "block"), n_blocks)


def _find_spans_by_anchor(
    passages: Blocks, window: int, scratch: ScratchDir
) -> DataFrame:
    """Materialize and return the spans that also occur in a passage with a smaller id. Spans may overlap."""
    build_request = partial(
        _request_piece_matches, window=window, buckets=passages.count
    )
    return scratch.save(
        passages.consult(
            build_request, partial(_flag_duplicate_windows, window=window), _SPAN_SCHEMA
        )
    )


def _find_spans_by_distributed_sort(
    passages: Blocks, window: int, scratch: ScratchDir
) -> DataFrame:
    """Find duplicate spans like ``_find_spans_by_anchor``, but handle skewed anchors with any number of windows."""
    schema = arrow_schema(_BLOCK_SCHEMA)

    def pack_block(rows: pa.Table) -> pa.Table:
        symbols = np.frombuffer(b"".join(rows["content"].to_pylist()), np.uint8)
        columns = (
            symbols,
            pc.binary_length(rows["content"]),
            rows["first_id"].fill_null(_NO_ID),
            rows["start"],
        )
        packed = ([pack(column)] for column in columns)
        return pa.table(
            [rows["block"][:1], *packed, [rows["digest"].to_pylist()]], schema
        )

    def to_spans(block: pa.Table, positions: np.ndarray) -> Annotations:
        lengths, starts = (
            unpack(block[name][0].as_py())[0] for name in ("lengths", "starts")
        )
        return _positions_to_spans(
            positions, offsets(lengths), starts, block["digests"][0].values, window
        )

    with ScratchDir(passages.rows.sparkSession) as sort_scratch:
        blocks = sort_scratch.save(
            passages.rows.groupBy("block").applyInArrow(pack_block, _BLOCK_SCHEMA)
        )
        return scratch.save(
            find_duplicate_suffixes(
                RecursionLevel(blocks, passages.count, window),
                to_spans,
                _SPAN_SCHEMA,
                sort_scratch,
            )
        )


def _find_repeated_spans(
    docs: DataFrame, window: int, sizes: SortSizes, scratch: ScratchDir
) -> DataFrame:
    """Return the spans of each distinct text, keyed by ``digest``, that also occur in a text with a smaller first id."""
    blocks, _, total_bytes = partition_distinct_texts(docs, sizes.block_bytes)
    sections = max(1, math.ceil(total_bytes / sizes.section_bytes))
    build_request = partial(
        _request_shared_anchors,
        window=window,
        buckets=blocks.count,
        sections=sections,
        sizes=sizes,
    )
    passages = scratch.save(
        blocks.consult(
            build_request, _count_shared_windows, _PASSAGE_SCHEMA, summed=True
        ),
        "section",
    )
    section_sizes = dict(
        passages.groupBy("section").agg(F.sum(F.octet_length("content"))).collect()
    )

    def sort_section(section: int) -> DataFrame:
        find_spans = (
            _find_spans_by_anchor
            if section == _RARE
            else _find_spans_by_distributed_sort
        )
        partitioned = _partition_passages(
            passages.filter(F.col("section") == section),
            section_sizes[section],
            sizes.sort_bytes,
        )
        return find_spans(partitioned, window, scratch)

    spans = [
        docs.sparkSession.createDataFrame(arrow_schema(_SPAN_SCHEMA).empty_table())
    ]
    sort_jobs = [partial(sort_section, section) for section in sorted(section_sizes)]
    for start in range(0, len(sort_jobs), sizes.sections_at_once):
        section_spans = gather_results(
            docs.sparkSession, *sort_jobs[start : start + sizes.sections_at_once]
        )
        spans.append(reduce(DataFrame.union, section_spans))
    return reduce(DataFrame.union, spans)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted list per text."""
    window_spec = Window.partitionBy("digest").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
    )
    runs = flagged.withColumn("run", F.sum("opens").over(window_spec)).groupBy(
        "digest", "run"
    )
    runs = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return runs.groupBy("digest").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(content).cast("long"))
    pieces = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(pieces, "").cast("binary")


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, sizes: SortSizes = SortSizes()
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller doc_id.

    Substrings are matched against the original input, may overlap and never cross document boundaries. Adds
    ``removed_spans``, the merged removed spans as half-open byte ranges, and ``kept_bytes``, the remaining UTF-8 text.
    ``kept_bytes`` is binary because a span boundary may split a multi-byte character.

    Null texts are treated as empty. Rows with the same doc_id are not deduplicated against each other, nor is a text
    deduplicated against itself. A null doc_id sorts last.
    """
    if min_bytes < 5:
        raise ValueError("min_bytes must be at least 5")
    text_digest = digest(text_or_empty())
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    with ScratchDir(docs.sparkSession) as scratch:
        texts = docs.groupBy(text_digest.alias("digest")).agg(
            F.min(doc_id).alias("first_id")
        )
        texts = texts.join(
            _merge_spans(_find_repeated_spans(docs, min_bytes, sizes, scratch)),
            "digest",
            "left",
        )
        texts = save(
            texts.select("digest", F.struct("first_id", "spans").alias("removed_spans"))
        )

    # Only the first copy of each text was sorted. In later copies, every window is a duplicate of one in the first.
    content = text_or_empty().cast("binary")
    annotation = F.col("removed_spans")
    length = F.octet_length(content).cast("long")
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), length.alias("end"))
    )
    copy_spans = F.when(
        (doc_id > annotation["first_id"]) & (length >= min_bytes), full_span
    )
    with_spans = join_annotations_by_text(docs, texts).withColumn(
        "removed_spans", F.coalesce(copy_spans, annotation["spans"], F.array())
    )
    return with_spans.withColumn(
        "kept_bytes", _remove_spans(content, F.col("removed_spans"))
    )
