"""Corpus-wide lookups of words, shingles or suffixes without creating a Spark row for each one.

Documents are partitioned into blocks of bounded size. A block sends each of its distinct keys once to the bucket that
owns the key, using one packed row per bucket. A bucket therefore receives even a hot key at most once per block.
Responses are returned the same way and cogrouped with the requesting block.

With very many blocks, each row would hold only a few keys. The keys are then routed through relays, which batch the
entries from many blocks for one range of buckets. A relay is itself a block whose rows are the messages it received.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.arrays import distinct, offsets, run_starts
from wattloom.llm.frames import Annotations, arrow_schema, digest, text_or_empty
from wattloom.llm.packing import pack, unpack

BLOCK_BYTES = 6 * 2**20
_MIN_BLOCK_FRACTION = 1 / 16
_BLOCKS_PER_CORE = 8
# Above this many messages per block, packing them costs more than an extra shuffle.
_FAN_OUT = 8192
_MESSAGES_SCHEMA = "block long, bucket long, entries binary"


@dataclass(frozen=True)
class Request:
    """A block's entries and their target buckets. ``conclude`` builds its result from one response per entry."""

    buckets: np.ndarray
    columns: Sequence[np.ndarray]
    conclude: Callable[[np.ndarray], Annotations] | None = None


def block_count(spark: SparkSession, total: int, per_block: int) -> int:
    """Return the number of blocks for an average size of ``per_block``, increased if that would use idle cores."""
    max_useful_blocks = int(total / (per_block * _MIN_BLOCK_FRACTION))
    target_parallelism = _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(
        1, math.ceil(total / per_block), min(max_useful_blocks, target_parallelism)
    )


def hash_buckets(hashes: np.ndarray, count: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``count`` equal-width buckets."""
    return (
        (hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
    ).view(np.int64)


def sum_by_key(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return, for each (key, count) entry, the total count for its key."""
    keys, counts = columns
    key_ids = distinct(keys)[1]
    return np.bincount(key_ids, counts).astype(np.int64)[key_ids]


def read_messages(messages: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Unpack the messages and return their concatenated columns and the offset of each message."""
    parts = [unpack(entries) for entries in messages["entries"].to_pylist()]
    bounds = offsets([len(part[0]) for part in parts])
    return [
        np.concatenate([part.pop(0) for part in parts]) for _ in range(len(parts[0]))
    ], bounds


def _pack_responses(responses: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [pack(responses[start:end]) for start, end in pairwise(bounds)], pa.binary()
    )


def buckets_per_relay(buckets: int) -> int:
    """Return the number of buckets per relay that balances fan-out across hops, or 1 if no relay is needed."""
    hops = 1
    while _FAN_OUT**hops < buckets:
        hops += 1
    return min(math.ceil(buckets ** (1 / hops)), _FAN_OUT) ** (hops - 1)


def _route_to_relays(
    block: pa.Table, ask: Callable[[pa.Table], Request], reach: int
) -> Request:
    """Route a request to relays. Each range of ``reach`` buckets has ``reach`` relays, and the block id selects one."""
    request = ask(block)
    bucket_offsets = request.buckets % reach
    relays = request.buckets - bucket_offsets + block["block"][0].as_py() % reach
    return Request(relays, [bucket_offsets, *request.columns], request.conclude)


def _forward_requests(messages: pa.Table, reach: int, summed: bool) -> Request:
    """Merge a relay's incoming messages into one request whose callback routes the responses back to each sender."""
    messages = messages.sort_by("sender")
    (bucket_offsets, *columns), bounds = read_messages(messages)
    inverse = slice(None)
    if summed:
        keys, *counts = columns
        first_indices, inverse = distinct(keys)
        bucket_offsets = bucket_offsets[first_indices]
        columns = [
            keys[first_indices],
            *(np.bincount(inverse, column) for column in counts),
        ]

    def route_responses(responses: np.ndarray) -> Annotations:
        entries = _pack_responses(responses[inverse], bounds)
        return {
            "block": messages["sender"],
            "bucket": messages["block"],
            "entries": entries,
        }

    return Request(
        messages["block"][0].as_py() // reach * reach + bucket_offsets,
        columns,
        route_responses,
    )


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with a ``block`` column, partitioned across ``count`` tasks.

    A block can send to any of the ``count`` buckets, whereas a relay can send to only ``reach`` of them.
    """

    rows: DataFrame
    count: int
    reach: int | None = None

    def _messages(self, ask: Callable[[pa.Table], Request]) -> DataFrame:
        schema = arrow_schema(_MESSAGES_SCHEMA)

        def write_messages(block: pa.Table) -> pa.Table:
            request = ask(block)
            order = np.argsort(request.buckets, kind="stable")
            bucket_starts = np.flatnonzero(run_starts(request.buckets[order]))
            parts = (
                order[start:end]
                for start, end in pairwise([*bucket_starts, len(order)])
            )
            entries = [
                pack(*(column[part] for column in request.columns)) for part in parts
            ]
            return pa.table(
                [
                    pa.repeat(block["block"][0], len(bucket_starts)),
                    request.buckets[order[bucket_starts]],
                    entries,
                ],
                schema,
            )

        messages_df = self.rows.groupBy("block").applyInArrow(
            write_messages, _MESSAGES_SCHEMA
        )
        return messages_df.repartition(self.count, "bucket")

    def _relays(
        self, build_relay_request: Callable[[pa.Table], Request], reach: int
    ) -> "Blocks":
        return Blocks(
            self._messages(build_relay_request).toDF("sender", "block", "entries"),
            self.count,
            reach,
        )

    def send(
        self, ask: Callable[[pa.Table], Request], summed: bool = False
    ) -> GroupedData:
        """Build each block's request with ``ask`` and return the messages grouped by bucket.

        If ``summed`` is set, each entry is a key followed by counts, and relays pre-aggregate the counts by key.
        """
        if (reach := buckets_per_relay(self.reach or self.count)) > 1:
            relays = self._relays(
                partial(_route_to_relays, ask=ask, reach=reach), reach
            )
            return relays.send(
                partial(_forward_requests, reach=reach, summed=summed), summed
            )
        return self._messages(ask).groupBy("bucket")

    def consult(
        self,
        ask: Callable[[pa.Table], Request],
        handler: Callable[..., np.ndarray],
        ddl: str,
        lookup_df: DataFrame | None = None,
        summed: bool = False,
    ) -> DataFrame:
        """Run ``handler`` on each bucket's columns, then convert each block's responses to rows with schema ``ddl``.

        ``ask`` builds a block's request. It runs once to send and once to process the responses, which is cheaper than
        storing its intermediate arrays, so its entries must not depend on the block's row order. If ``lookup_df`` is
        given, it needs a ``bucket`` column, and ``handler`` also receives its rows for that bucket. For ``summed``,
        see ``send``.
        """
        schema = arrow_schema(ddl)
        reach = buckets_per_relay(self.reach or self.count)
        if reach > 1:
            ask = partial(_route_to_relays, ask=ask, reach=reach)

        def handle_messages(messages: pa.Table, *lookup_rows: pa.Table) -> pa.Table:
            if not len(messages):
                return messages
            columns, bounds = read_messages(messages)
            entries = _pack_responses(handler(columns, *lookup_rows), bounds)
            return messages.drop_columns("entries").append_column("entries", entries)

        def finalize(block: pa.Table, messages: pa.Table) -> pa.Table:
            request = ask(block)
            responses = np.zeros(len(request.buckets), np.int64)
            if len(messages):
                responses[np.argsort(request.buckets, kind="stable")] = read_messages(
                    messages.sort_by("bucket")
                )[0][0]
            return pa.table(request.conclude(responses), schema)

        if reach > 1:
            forward = partial(_forward_requests, reach=reach, summed=summed)
            responses_df = self._relays(ask, reach).consult(
                forward, handler, _MESSAGES_SCHEMA, lookup_df, summed
            )
        elif lookup_df is None:
            responses_df = self.send(ask).applyInArrow(
                lambda messages: handle_messages(messages), _MESSAGES_SCHEMA
            )
        else:
            cogrouped = self.send(ask).cogroup(lookup_df.groupBy("bucket"))
            responses_df = cogrouped.applyInArrow(
                lambda messages, lookup_rows: handle_messages(messages, lookup_rows),
                _MESSAGES_SCHEMA,
            )
        responses_df = responses_df.repartition(self.count, "block")
        return (
            self.rows.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(finalize, ddl)
        )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.Table.from_batches([batch]).append_column(
            "row", [np.arange(len(batch))]
        )
        deduped = indexed.group_by("digest", use_threads=False).aggregate(
            [("row", "min"), ("first_id", "min"), ("copies", "sum")]
        )
        texts = indexed["text"].take(deduped["row_min"])
        columns = [
            deduped["digest"],
            texts,
            deduped["first_id_min"],
            deduped["copies_sum"],
        ]
        yield from pa.table(columns, batch.schema).to_batches()


def partition_distinct_texts(
    docs: DataFrame, block_bytes: int, count_condition: Column | None = None
) -> tuple[Blocks, int, int]:
    """Hash-partition the distinct texts into blocks. Return the blocks, the text count and the total size in bytes.

    Each row has the ``text``, its ``digest``, its smallest doc_id as ``first_id``, and ``copies``: the number of
    documents with that text, counting only those that satisfy ``count_condition`` if it is given.
    """
    copies = (
        F.lit(1) if count_condition is None else F.when(count_condition, 1).otherwise(0)
    )
    texts_df = docs.select(
        digest(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
        F.col("doc_id").cast("long").alias("first_id"),
        copies.cast("long").alias("copies"),
    )
    sizes_df = texts_df.select(
        "digest", (F.octet_length("text") + 1).alias("size")
    ).distinct()
    num_texts, total_bytes = sizes_df.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    num_blocks = block_count(docs.sparkSession, total_bytes, block_bytes)
    # Deduplicate within each batch first, so that a single shuffle both groups duplicates and produces balanced blocks.
    partitioned_df = (
        texts_df.mapInArrow(
            _deduplicate_batches,
            "digest binary, text string, first_id long, copies long",
        )
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(num_blocks)))
        .repartition(num_blocks, "block")
        .groupBy("block", "digest")
        .agg(
            F.first("text").alias("text"),
            F.min("first_id").alias("first_id"),
            F.sum("copies").alias("copies"),
        )
    )
    return Blocks(partitioned_df, num_blocks), num_texts, total_bytes
