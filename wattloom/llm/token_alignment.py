"""Align the output of two tokenizers on the same texts, and derive a token id mapping from corpus counts.

1. Each text is encoded with both tokenizers and split into groups at shared token boundaries. A *link* is a pair of
   an A token and a B token whose byte ranges overlap.
2. The same pass builds an inverted index of the links. Each task numbers its documents within *segments* of bounded
   size and ORs their bitmaps together, so even a pair found in every document takes only one short row per segment.
   Set bits are counted per segment, and only the counts are shuffled by pair.
3. The corpus-wide counts are joined back to the segments and summed per document using the postings.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.arrays import offsets, segment_ids
from wattloom.llm.bitmaps import DOCUMENT_BITS, PLANE_BITS, WORD_BITS, Bitmaps
from wattloom.llm.frames import Annotations, annotate, arrow_schema, text_or_empty
from wattloom.llm.hot_keys import join_salted
from wattloom.llm.scratch import save
from wattloom.llm.text import iter_chunks
from wattloom.llm.tokenization import SplitTexts, Tokenizer

SEGMENT_BYTES = 2**24

_ALIGNMENT_SCHEMA = "a_ids array<int>, b_ids array<int>, a_group_sizes array<int>, b_group_sizes array<int>, notation string"
_POSTINGS_SCHEMA = "a_id int, b_id int, n_docs long, n_links long, cells array<long>"
_INVERTED_INDEX_SCHEMA = (
    f"segment long, {_POSTINGS_SCHEMA}, place long, doc_id long, {_ALIGNMENT_SCHEMA}"
)
_SCORE_COLUMNS = ["n_links", "n_best", "count_sum"]
_ID_BITS = 23
_CHUNK_BYTES = 2**20
_A_ENDS, _B_ENDS = 1, 2


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a list array."""
    return pc.list_flatten(lists).to_numpy(), offsets(
        pc.list_value_length(lists).to_numpy()
    )


@dataclass(frozen=True)
class _Alignment:
    """Token ids for a batch of texts, plus each link's A and B token indices and whether it ``closes`` a group."""

    a_ids: pa.ListArray
    b_ids: pa.ListArray
    a_token: np.ndarray
    b_token: np.ndarray
    closes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, tokenizers: Sequence[Tokenizer]) -> "_Alignment":
        split_texts = SplitTexts.of(texts)
        prefixed = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
        encoded = [tokenizer.encode_all(split_texts) for tokenizer in tokenizers]
        is_lossless = pc.and_(
            *(
                pc.equal(tokenizer.spell(ids), prefixed)
                for tokenizer, ids in zip(tokenizers, encoded)
            )
        )
        encoded = [
            pc.if_else(is_lossless, ids, pa.scalar([], ids.type)) for ids in encoded
        ]
        a_ends, b_ends = (
            np.cumsum(tokenizer.token_lengths[_flatten_lists(ids)[0]])
            for tokenizer, ids in zip(tokenizers, encoded)
        )
        end_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        end_flags[a_ends] = _A_ENDS
        end_flags[b_ends] += _B_ENDS
        end_flags = end_flags[end_flags > 0]
        token_indices = (
            np.cumsum(is_end, dtype=np.int32) - is_end
            for is_end in (end_flags != _B_ENDS, end_flags != _A_ENDS)
        )
        return cls(*encoded, *token_indices, end_flags == _A_ENDS + _B_ENDS)

    @cached_property
    def _group_sizes(self) -> list[np.ndarray]:
        return [
            np.int32(np.diff(token_idx[self.closes], prepend=-1))
            for token_idx in (self.a_token, self.b_token)
        ]

    def _notation(self) -> pa.Array:
        (a_ids, a_bounds), (b_ids, b_bounds) = _flatten_lists(
            self.a_ids
        ), _flatten_lists(self.b_ids)
        run_lengths = np.column_stack(self._group_sizes).ravel()
        bounds = a_bounds + b_bounds
        is_b = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        ids = np.empty(len(is_b), np.int32)
        sep_idx = np.zeros(len(is_b), np.int32)
        ids[~is_b], ids[is_b] = a_ids, b_ids
        separators = [",", "|", ";", ""]
        run_ends = np.cumsum(run_lengths) - 1
        (
            sep_idx[run_ends[::2]],
            sep_idx[run_ends[1::2]],
            sep_idx[bounds[bounds > 0] - 1],
        ) = map(separators.index, ("|", ";", ""))
        entries = pa.array(ids * len(separators) + sep_idx).dictionary_encode()
        token_id, sep_idx = np.divmod(entries.dictionary.to_numpy(), len(separators))
        formatted = pc.binary_join_element_wise(
            pa.array(token_id).cast(pa.string()), pa.array(separators).take(sep_idx), ""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, formatted.take(entries.indices)), ""
        )

    def findings(self) -> Annotations:
        to_lists = partial(
            pa.ListArray.from_arrays,
            np.searchsorted(self.a_token[self.closes], _flatten_lists(self.a_ids)[1]),
        )
        group_sizes = dict(
            zip(["a_group_sizes", "b_group_sizes"], map(to_lists, self._group_sizes))
        )
        return {
            "a_ids": self.a_ids,
            "b_ids": self.b_ids,
            **group_sizes,
            "notation": self._notation(),
        }

    def bitmaps(self, doc_offset: int) -> Bitmaps:
        (a_ids, a_bounds), (b_ids, _) = _flatten_lists(self.a_ids), _flatten_lists(
            self.b_ids
        )
        pair_keys = (
            a_ids[self.a_token].astype(np.int64) << _ID_BITS | b_ids[self.b_token]
        )
        return Bitmaps.of(
            pair_keys, doc_offset + segment_ids(np.searchsorted(self.a_token, a_bounds))
        )


def align_tokens(
    docs: DataFrame, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer
) -> DataFrame:
    """Encode each text, prefixed with a space, with both tokenizers and group the tokens at shared boundaries. Adds:

    - ``a_ids`` and ``b_ids``;
    - ``a_group_sizes`` and ``b_group_sizes``: each tokenizer's token count per group;
    - ``notation``: the alignment as a string, such as ``5,6|7;8|9,10`` for two groups.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its exact bytes. Invalid
    UTF-8 is replaced with U+FFFD. Each row is aligned independently, even if long or duplicated, with no shuffle.
    """
    tokenizers = docs.sparkSession.sparkContext.broadcast((tokenizer_a, tokenizer_b))
    return annotate(
        docs,
        lambda texts: _Alignment.of(texts, tokenizers.value).findings(),
        _ALIGNMENT_SCHEMA,
        _CHUNK_BYTES,
    )


def _score_segment(postings: pa.Table, counts: pa.Table) -> pa.Table:
    postings = postings.sort_by("pair")
    counts = counts.sort_by("pair")
    weights = np.array(
        [np.ones(len(counts), np.int64), counts["is_best"], counts["n_docs"]], np.int64
    )
    totals = Bitmaps(
        postings["pair"].to_numpy(), *_flatten_lists(postings["cells"])
    ).document_sums(weights, 2**DOCUMENT_BITS)
    doc_positions = np.flatnonzero(totals[0])
    segments = pa.repeat(postings["segment"][0], len(doc_positions))
    return pa.table(
        [segments, doc_positions, *totals[:, doc_positions]],
        ["segment", "place", *_SCORE_COLUMNS],
    )


@dataclass(frozen=True)
class LinkIndex:
    """An inverted index from linked token id pairs to the documents that contain them.

    - ``pairs``: the corpus-wide ``n_docs`` and ``n_links`` per ``a_id`` and ``b_id``. ``is_best`` marks the pairs with
      the highest document frequency for their A id; these form a mapping from A to B.
    - ``postings``: the bitmap ``cells`` per pair and ``segment`` (see ``bitmaps``).
    - ``documents``: each indexed row's ``segment``, position within it (``place``), ``doc_id`` and retained columns.
    """

    pairs: DataFrame
    postings: DataFrame
    documents: DataFrame

    def documents_with(self, a_id: int, b_id: int) -> DataFrame:
        """Return the ``doc_id`` and occurrence count ``n_links`` for each document that contains the linked pair."""
        set_bits = (
            self.postings.filter((F.col("a_id") == a_id) & (F.col("b_id") == b_id))
            .selectExpr("segment", "explode(cells) AS cell")
            .selectExpr(
                "*",
                f"explode(filter(sequence(0, {WORD_BITS - 1}), bit -> bit_get(cell, bit) = 1)) AS bit",
            )
        )
        doc_position = F.expr(
            f"shiftright(cell, {WORD_BITS + PLANE_BITS}) * {WORD_BITS} + bit AS place"
        )
        n_links = F.expr(
            f"sum(shiftleft(1L, int(shiftright(cell, {WORD_BITS}) % {2**PLANE_BITS}))) AS n_links"
        )
        link_counts = set_bits.groupBy("segment", doc_position).agg(n_links)
        return link_counts.join(self.documents, ["segment", "place"]).select(
            "doc_id", "n_links"
        )

    def scores(self) -> DataFrame:
        """Score the ``documents`` by how common their links are in the corpus.

        Adds ``n_links``; ``n_best``, the number of links whose pair ``is_best``, including ties; and ``count_sum``,
        the sum of ``n_docs`` over the links. All are 0 for a text without tokens.
        """
        pair_key = F.expr(f"shiftleft(bigint(a_id), {_ID_BITS}) | b_id AS pair")
        segment_pairs = self.postings.select(F.col("segment").alias("asker"), pair_key)
        counts = join_salted(
            segment_pairs,
            self.pairs.select(pair_key, "n_docs", "is_best"),
            "pair",
            "asker",
        )
        cogrouped = (
            self.postings.select("segment", pair_key, "cells")
            .groupBy("segment")
            .cogroup(counts.groupBy("asker"))
        )
        totals = cogrouped.applyInArrow(
            _score_segment,
            ", ".join(f"{name} long" for name in ["segment", "place", *_SCORE_COLUMNS]),
        )
        return (
            self.documents.join(totals, ["segment", "place"], "left")
            .fillna(0, _SCORE_COLUMNS)
            .drop("segment", "place")
        )


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch],
    tokenizers: Sequence[Tokenizer],
    segment_bytes: int,
) -> Iterator[Annotations]:
    """Yield a partition's document rows in chunks, and the postings at the end of each segment."""
    segment, chunk_bitmaps, n_rows, n_bytes = (
        TaskContext.get().partitionId() << 32,
        [],
        0,
        0,
    )

    def build_postings() -> Annotations:
        merged = Bitmaps.union(chunk_bitmaps)
        a_id, b_id = np.int32(np.divmod(merged.keys, 2**_ID_BITS))
        counts = {
            "n_docs": merged.document_counts(),
            "n_links": merged.occurrence_counts(),
        }
        cells = pa.ListArray.from_arrays(merged.bounds, merged.cells)
        return {
            "segment": np.full(len(a_id), segment),
            "a_id": a_id,
            "b_id": b_id,
            **counts,
            "cells": cells,
        }

    max_rows = 2**DOCUMENT_BITS
    sliced = (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )
    for chunk in (
        batch[rows]
        for batch in sliced
        for rows in iter_chunks(batch["text"], _CHUNK_BYTES)
    ):
        if chunk_bitmaps and (
            n_bytes >= segment_bytes or n_rows + len(chunk) > max_rows
        ):
            yield build_postings()
            segment, chunk_bitmaps, n_rows, n_bytes = segment + 1, [], 0, 0
        alignment = _Alignment.of(chunk["text"], tokenizers)
        doc_positions = n_rows + np.arange(len(chunk))
        chunk_bitmaps.append(alignment.bitmaps(n_rows))
        n_rows = n_rows + len(chunk)
        n_bytes = n_bytes + chunk.nbytes
        id_columns = {
            "segment": np.full(len(chunk), segment),
            "place": doc_positions,
            "doc_id": chunk["doc_id"],
        }
        yield {**id_columns, **alignment.findings()}
    if chunk_bitmaps:
        yield build_postings()


def index_links(
    docs: DataFrame,
    tokenizer_a: Tokenizer,
    tokenizer_b: Tokenizer,
    keep: Sequence[Column | str] = (),
    segment_bytes: int = SEGMENT_BYTES,
) -> LinkIndex:
    """Align all texts as ``align_tokens`` does and index their links in a single pass.

    The alignment is several times larger than the text, so only the alignment columns or expressions in ``keep`` are
    stored. Every row is indexed as a document, including duplicates and rows with a null id; other input columns are
    ignored. Rows without tokens contribute no pairs, and empty input gives an empty index. ``segment_bytes`` bounds
    task memory and does not affect any count.
    """
    # Broadcast values are cached for the lifetime of a worker, so each worker loads the tokenizers only once.
    tokenizers = docs.sparkSession.sparkContext.broadcast((tokenizer_a, tokenizer_b))
    schema = arrow_schema(_INVERTED_INDEX_SCHEMA)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output in _build_inverted_index(batches, tokenizers.value, segment_bytes):
            columns = [
                output.get(field.name, pa.nulls(len(output["segment"]), field.type))
                for field in schema
            ]
            yield pa.record_batch(columns, schema)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    posting_columns = ["segment", *arrow_schema(_POSTINGS_SCHEMA).names]
    doc_struct = F.struct("place", "doc_id", *keep).alias("kept")
    # Documents and postings are written by the same task, so their numbering stays consistent if the task is retried.
    index_rows = save(
        texts.mapInArrow(index_partition, _INVERTED_INDEX_SCHEMA).select(
            *posting_columns, doc_struct
        )
    )
    postings = index_rows.filter("a_id IS NOT NULL").select(*posting_columns)
    pairs = postings.groupBy("a_id", "b_id").agg(
        *(F.sum(name).alias(name) for name in ("n_docs", "n_links"))
    )
    # Each window partition is bounded by the vocabulary size of tokenizer B.
    pairs = pairs.withColumn(
        "is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    )
    return LinkIndex(
        save(pairs),
        postings,
        index_rows.filter("a_id IS NULL").select("segment", "kept.*"),
    )
