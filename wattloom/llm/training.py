"""Sample and aggregate classifier training data, with output size bounded regardless of corpus size."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.frames import arrow_schema, text_or_empty
from wattloom.llm.packing import pack, unpack
from wattloom.llm.scratch import save
from wattloom.llm.text import iter_chunks

_NUM_PARTS = 64
_COUNTS_SCHEMA = "label string, part long, counts binary"


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled ids by hash and return their ``doc_id``, ``text`` and 0/1 ``label``.

    Null ids and labels are ignored. Conflicting labels are resolved by majority vote, with ties going to 1. If
    several rows share an id, those with the smallest text hash are kept.
    """
    votes = labels.filter(F.col(label).isNotNull()).groupBy("doc_id")
    votes = votes.agg(
        (F.avg(F.col(label).cast("double")) >= 0.5).cast("int").alias("label")
    )
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.xxhash64(text_or_empty()).alias("version"),
    )
    candidates = (
        texts.groupBy("doc_id")
        .agg(F.min("version").alias("version"))
        .join(votes, "doc_id")
    )
    # Downsample to about 2 * max_rows first, so that the final limit does not sort every label in a single task.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    candidates = save(candidates)
    sampled = (
        candidates.filter(sample_key * candidates.count() < 2 * max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    return texts.join(F.broadcast(sampled), ["doc_id", "version"]).drop("version")


def count_by_label(
    examples: DataFrame, features: Callable[[pa.Array], np.ndarray], num_features: int
) -> dict[str, np.ndarray]:
    """Count, per ``label``, how often ``features`` returns each index below ``num_features`` for the label's texts.

    Each task emits one count vector per label, split into parts that are summed independently.
    """
    schema = arrow_schema(_COUNTS_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(num_features, np.int64))
        for batch in batches:
            for label in pc.unique(batch["label"]):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for chunk in iter_chunks(texts):
                    np.add.at(totals[label.as_py()], features(texts[chunk]), 1)
        for label, counts in totals.items():
            parts = [pack(part) for part in np.array_split(counts, _NUM_PARTS)]
            yield pa.record_batch(
                [[label] * _NUM_PARTS, range(_NUM_PARTS), parts], schema
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            unpack(counts)[0]
            for batch in batches
            for counts in batch["counts"].to_pylist()
        )
        yield pa.record_batch(
            [[key[0].as_py()], [key[1].as_py()], [pack(total)]], schema
        )

    texts = examples.select(
        F.col("label").cast("string"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    merged = (
        texts.mapInArrow(count_partition, _COUNTS_SCHEMA)
        .groupBy("label", "part")
        .applyInArrow(merge_counts, _COUNTS_SCHEMA)
    )
    parts = defaultdict(list)
    for label, _, counts in sorted(merged.collect()):
        parts[label] += unpack(counts)
    return {label: np.concatenate(counts) for label, counts in parts.items()}
