"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts and compute each shingle's document frequency over the distinct texts.
2. Sketch each text's weighted shingles. Texts that match on a band of the sketch share an LSH bucket.
3. Pick the most representative text of each bucket as its hub. Buckets with the same hub form a neighbourhood.
4. Verify neighbourhoods with exact weighted Jaccard similarity, in tiles of bounded size. A tile emits only enough
   edges to connect its matches, rather than every matching pair.
5. In neighbourhoods too large for one tile, compare the members not connected to their hub only with the candidates
   that pass an exact prefix filter on their rarest shingles.
6. Compute the duplicate clusters as the connected components of all edges.
"""

from dataclasses import dataclass
from functools import partial, reduce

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
    build_struct_lists,
    segment_sums,
)
from wattloom.llm.components import connected_components, min_component_labels
from wattloom.llm.exchange import (
    BLOCK_BYTES,
    Blocks,
    Request,
    partition_distinct_texts,
    hash_buckets,
    sum_by_key,
)
from wattloom.llm.frames import (
    Annotations,
    join_annotations_by_text,
    digest,
    temp_column_name,
    allow_skew_join,
    text_or_empty,
)
from wattloom.llm.hot_keys import with_group_totals
from wattloom.llm.packing import pack, unpack
from wattloom.llm.prefix_filter import build_candidate_groups, compute_prefix
from wattloom.llm.scratch import ScratchDir, save
from wattloom.llm.text import ALPHANUMERIC, Texts
from wattloom.llm.weighted_minhash import (
    ConsistentSampler,
    compute_weighted_intersections,
)

_SKETCH_SCHEMA = "digest binary, first_id long, node binary, weight double, vector binary, bands array<long>"
_ROUNDING_TOLERANCE = 1e-9
_RATIO_SCALE = 2**24
# Every shingle has a weight of at least 1, so this also bounds the number of shingles per tile slot.
_WEIGHT_PER_SLOT = 8192


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for near-duplicate detection.

    With 25 bands of 5 samples, the LSH false negative rate at similarity 0.8 is 1 in 20,000. A tile has about
    ``tile_texts`` slots on each side. A typical text uses one slot, and a long text uses several.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    samples_per_band: int = 5
    tile_texts: int = 256
    block_bytes: int = BLOCK_BYTES
    seed: int = 0


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each shingle. A text of 1 to ``size - 1`` words is padded to one shingle."""
    words = Texts.of(pc.utf8_lower(texts)).tokens(ALPHANUMERIC)
    padding = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(words.counts + padding - size + 1, 0)
    starts = concat_ranges(offsets(words.counts + padding)[:-1], counts)
    return reduce(
        extend_hashes, (padded[starts + offset] for offset in range(size))
    ), segment_ids(offsets(counts))


def _tf_idf(term_freqs: np.ndarray, doc_freqs: np.ndarray, texts: int) -> np.ndarray:
    """Compute TF-IDF weights, with the IDF scaled to between 1 and 2.

    Without scaling, the shingles shared by a large cluster would get too little weight.
    """
    return term_freqs * (2 - np.log1p(doc_freqs) / np.log1p(texts))


def _encode_node_id(
    unique_weight: float, shared_weight: float, text_digest: bytes
) -> bytes:
    """Encode a text's node id. Ids sort by unique-to-shared weight ratio, so the smallest is the most representative."""
    return (
        min(int(unique_weight / shared_weight * _RATIO_SCALE), 2**32 - 1).to_bytes(4)
        + text_digest
    )


def _decode_weight_ratio(node: str) -> Column:
    """Extract the weight ratio encoded by ``_encode_node_id``, rounded down."""
    return F.conv(F.hex(F.substring(node, 1, 4)), 16, 10).cast("long") / _RATIO_SCALE


def _request_frequencies(
    block: pa.Table, buckets: int, texts: int, settings: NearDedupSettings
) -> Request:
    hashes, text_idx = _hash_shingles(block["text"], settings.shingle_words)
    first_idx, inverse_idx = distinct(hashes)
    keys = hashes[first_idx]
    entries, term_freqs = np.unique(text_idx << 32 | inverse_idx, return_counts=True)
    bounds = np.searchsorted(entries >> 32, np.arange(len(block) + 1))
    shingle_idx = entries & 0xFFFFFFFF

    def build_sketches(key_freqs: np.ndarray) -> Annotations:
        doc_freqs = key_freqs[shingle_idx]
        weights = _tf_idf(term_freqs, doc_freqs, texts)
        totals = segment_sums(weights, bounds)
        unique_weights = segment_sums(weights * (doc_freqs == 1), bounds)
        sampler = ConsistentSampler(
            settings.bands * settings.samples_per_band, settings.seed
        )
        nodes, vectors, bands = ([None] * len(block) for _ in range(3))
        # Skip texts with too much weight in unique shingles to reach the threshold with any other text.
        for row in np.flatnonzero(
            totals - unique_weights
            > (settings.threshold - _ROUNDING_TOLERANCE) * totals
        ):
            shared_idx = bounds[row] + np.flatnonzero(
                doc_freqs[bounds[row] : bounds[row + 1]] > 1
            )
            text_digest = block["digest"][row].as_py()
            # Unique shingles never match, so collapse them into one feature with their total weight.
            features = np.append(
                keys[shingle_idx[shared_idx]], np.frombuffer(text_digest, np.uint64, 1)
            )
            samples = sampler.sample(
                features,
                np.append(
                    weights[shared_idx], unique_weights[row] + _ROUNDING_TOLERANCE
                ),
            )
            bands[row] = reduce(
                extend_hashes,
                samples.reshape(-1, settings.bands),
                np.arange(settings.bands, dtype=np.uint64),
            )
            bands[row] = bands[row].view(np.int64)
            vectors[row] = pack(
                features[:-1], term_freqs[shared_idx], doc_freqs[shared_idx]
            )
            nodes[row] = _encode_node_id(
                unique_weights[row], totals[row] - unique_weights[row], text_digest
            )
        sketch_columns = {
            "node": nodes,
            "weight": totals,
            "vector": vectors,
            "bands": bands,
        }
        return {
            "digest": block["digest"],
            "first_id": block["first_id"],
            **sketch_columns,
        }

    return Request(
        hash_buckets(keys, buckets), [keys, np.bincount(shingle_idx)], build_sketches
    )


def _verify(
    tiles: DataFrame, sketches: DataFrame, texts: int, threshold: float
) -> DataFrame:
    """Compare the ``left`` and ``right`` nodes of each ``tile``, and link each node to the smallest in its component."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        vectors = [unpack(vector) for vector in tile["vector"].to_pylist()]
        features, term_freqs, doc_freqs = map(np.concatenate, zip(*vectors))
        left = np.flatnonzero(tile["left"])
        right = np.flatnonzero(tile["right"])
        totals = tile["weight"].to_numpy()
        bounds = offsets([len(vector[0]) for vector in vectors])
        overlap = compute_weighted_intersections(
            features, _tf_idf(term_freqs, doc_freqs, texts), bounds, left, right
        )
        rows, columns = np.nonzero(
            overlap
            >= (threshold - _ROUNDING_TOLERANCE)
            * (totals[left, None] + totals[right] - overlap)
        )
        roots = min_component_labels(left[rows], right[columns], len(tile))
        return pa.table({"node": tile["node"], "other": tile["node"].take(roots)})

    with_vectors = tiles.join(sketches.select("node", "weight", "vector"), "node")
    return (
        with_vectors.groupBy("tile")
        .applyInArrow(find_edges, "node binary, other binary")
        .filter("node != other")
    )


def _build_neighbourhoods(
    sketches: DataFrame, threshold: float, tile_texts: int
) -> DataFrame:
    """Pair each ``hub`` with every ``node`` in its buckets.

    ``places`` is the node's slot count, and ``members`` is the total slot count of the neighbourhood's members.

    The similarity of two texts is at most ``1 / (1 + r1 + r2)``, with the ratios from ``_decode_weight_ratio``. The
    hub has the smallest ratio, so a node whose bound with the hub is below the threshold cannot match anything in the
    bucket, and is pruned.
    """
    slots = F.least(F.ceil(F.col("weight") / _WEIGHT_PER_SLOT), F.lit(tile_texts))
    node_bands = sketches.select(
        "node", slots.alias("places"), F.explode("bands").alias("band")
    )
    hubs = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("hub"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    hub_pairs = node_bands.join(allow_skew_join(hubs, "band"), "band").filter(
        "node != hub"
    )
    members = hub_pairs.select("hub", "node", "places").distinct()
    members = members.filter(
        (1 + _decode_weight_ratio("hub") + _decode_weight_ratio("node"))
        * (threshold - _ROUNDING_TOLERANCE)
        <= 1
    )
    return members.join(
        allow_skew_join(
            members.groupBy("hub").agg(F.sum("places").alias("members")), "hub"
        ),
        "hub",
    )


def _slice_count(places: str, tile_texts: int) -> Column:
    return F.ceil(F.col(places) / tile_texts)


def _tile_columns(
    group: str, row: Column, column: Column, left: bool, right: bool
) -> list[Column]:
    key = F.xxhash64(group, row, column).alias("tile")
    return [key, F.col("node"), F.lit(left).alias("left"), F.lit(right).alias("right")]


def _build_hub_tiles(members: DataFrame, tile_texts: int) -> DataFrame:
    """Build a tile from each neighbourhood slice and its hub. Most neighbourhoods fit in one and need no second pass."""
    sliced = members.select(
        "hub",
        "node",
        F.pmod(F.xxhash64("node"), _slice_count("members", tile_texts)).alias("slice"),
    )
    hubs = sliced.select("hub", F.col("hub").alias("node"), "slice").distinct()
    return sliced.union(hubs).select(
        _tile_columns("hub", F.col("slice"), F.col("slice"), left=True, right=True)
    )


def _find_unresolved_nodes(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` of the neighbourhoods with a member not yet connected to its hub (flagged ``stray``).

    Only an edge to such a member can merge components. ``party`` is the smallest node that a node is linked to.
    """
    anchors = allow_skew_join(
        edges.groupBy("node").agg(F.min("other").alias("anchor")), "node"
    )
    with_anchors = members.join(anchors, "node", "left").join(
        anchors.toDF("hub", "hub_anchor"), "hub", "left"
    )
    flagged = with_anchors.withColumn("party", F.coalesce("anchor", "node"))
    flagged = flagged.withColumn(
        "stray", F.col("party") != F.coalesce("hub_anchor", "hub")
    )
    unresolved = flagged.join(
        allow_skew_join(flagged.filter("stray").select("hub").distinct(), "hub"), "hub"
    )
    return unresolved.groupBy("node", "places", "party").agg(
        F.max("stray").alias("stray")
    )


def _compute_prefixes(
    nodes: DataFrame, sketches: DataFrame, texts: int, threshold: float
) -> DataFrame:
    """Add ``weight`` to ``nodes`` and explode each node's prefix into rows of ``feature`` and ``reach``."""

    @F.arrow_udf("array<struct<feature long, reach double>>")
    def extract_prefixes(vectors: pa.Array, totals: pa.Array) -> pa.Array:
        prefixes = [
            compute_prefix(
                features,
                _tf_idf(term_freqs, doc_freqs, texts),
                doc_freqs,
                total,
                threshold - 2 * _ROUNDING_TOLERANCE,
            )
            for (features, term_freqs, doc_freqs), total in zip(
                map(unpack, vectors.to_pylist()), totals.to_pylist()
            )
        ]
        feature, reach = map(np.concatenate, zip(*prefixes))
        text_idx = segment_ids(offsets([len(features) for features, _ in prefixes]))
        return build_struct_lists(text_idx, len(vectors), feature=feature, reach=reach)

    with_vectors = nodes.join(sketches.select("node", "weight", "vector"), "node")
    return with_vectors.select(
        *nodes.columns, "weight", F.inline(extract_prefixes("vector", "weight"))
    )


def _build_candidate_tiles(candidates: DataFrame, tile_texts: int) -> DataFrame:
    """Build a tile for every pair of a left and a right slice in each candidate group (``meeting``)."""
    sizes = (
        f"sum(if(`{side}`, places, 0)) AS {side}_places" for side in ("left", "right")
    )
    has_pair = "max(`left`) AND max(`right`) AND count(*) > 1 AS has_pair"
    candidates = with_group_totals(
        candidates, "meeting", "node", *sizes, has_pair, having="has_pair"
    )
    rows = _slice_count("left_places", tile_texts)
    columns = _slice_count("right_places", tile_texts)
    node_hash = F.xxhash64("node")
    left = candidates.filter(F.col("left")).withColumn(
        "each", F.explode(F.sequence(F.lit(0), columns - 1))
    )
    right = candidates.filter(F.col("right")).withColumn(
        "each", F.explode(F.sequence(F.lit(0), rows - 1))
    )
    left = left.select(
        _tile_columns(
            "meeting", F.pmod(node_hash, rows), F.col("each"), left=True, right=False
        )
    )
    return left.union(
        right.select(
            _tile_columns(
                "meeting",
                F.col("each"),
                F.pmod(node_hash, columns),
                left=False,
                right=True,
            )
        )
    )


def _cluster_texts(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Materialise each distinct text's ``digest``, ``class_id`` and whether it represents its cluster (``leads``)."""
    blocks, num_texts, _ = partition_distinct_texts(docs, settings.block_bytes)
    blocks = Blocks(
        blocks.rows.withColumn("text", F.make_valid_utf8("text")), blocks.count
    )
    build_request = partial(
        _request_frequencies, buckets=blocks.count, texts=num_texts, settings=settings
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sketches = scratch.save(
            blocks.consult(build_request, sum_by_key, _SKETCH_SCHEMA, summed=True)
        )
        verify = partial(
            _verify, sketches=sketches, texts=num_texts, threshold=settings.threshold
        )
        members = scratch.save(
            _build_neighbourhoods(sketches, settings.threshold, settings.tile_texts)
        )
        edges = scratch.save(verify(_build_hub_tiles(members, settings.tile_texts)))
        oversized = members.filter(F.col("members") > settings.tile_texts)
        if (
            not oversized.isEmpty()
            and not (
                unresolved := scratch.save(_find_unresolved_nodes(oversized, edges))
            ).isEmpty()
        ):
            candidates = scratch.save(
                build_candidate_groups(
                    scratch.save(
                        _compute_prefixes(
                            unresolved, sketches, num_texts, settings.threshold
                        )
                    )
                )
            )
            edges = edges.union(
                scratch.save(
                    verify(_build_candidate_tiles(candidates, settings.tile_texts))
                )
            )

        components = connected_components(edges, scratch)
        clustered = scratch.save(
            components.join(sketches.select("node", "digest", "first_id"), "node")
        )
        sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
        leaders = clustered.groupBy("component").agg(F.min(sort_key).alias("leader"))
        leader_by_digest = clustered.join(
            allow_skew_join(leaders, "component"), "component"
        ).select("digest", "leader")
        leader = F.coalesce("leader", sort_key)
        clusters = sketches.join(leader_by_digest, "digest", "left").select(
            "digest",
            leader["first_id"].alias("class_id"),
            (leader["digest"] == F.col("digest")).alias("leads"),
        )
        return save(clusters)


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Add ``class_id``, the smallest doc_id in the document's cluster of transitively linked duplicates.

    Two texts are linked if they are identical, or if the weighted Jaccard similarity of their shingles reaches the
    threshold. Words are lower-cased runs of digits, letters and non-ASCII characters. A shingle's weight is its term
    frequency times ``1 + ln((1 + n) / (1 + df)) / ln(1 + n)``, computed over the ``n`` distinct texts of the whole
    corpus. A rare shingle thus has up to twice the weight of boilerplate, and texts whose unweighted similarity is
    8/9 or more reach 0.8 regardless of how many near duplicates they have.

    Null and empty texts are treated as identical, and any other text without words matches only its exact duplicates.
    Rows are clustered by text regardless of id, and ``class_id`` is null only if every doc_id in the cluster is null.
    """
    return join_annotations_by_text(docs, _cluster_texts(docs, settings).drop("leads"))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Deduplicate ``docs`` to one unchanged row per ``find_near_duplicates`` cluster, keeping the smallest doc_id."""

    def build_join_key(text_digest: Column, id_col: str) -> Column:
        return F.concat_ws(":", F.hex(text_digest), F.col(id_col).cast("long"))

    key_col = temp_column_name()
    leaders = (
        _cluster_texts(docs, settings)
        .filter("leads")
        .select(build_join_key(F.col("digest"), "class_id").alias(key_col))
    )
    keyed_docs = docs.withColumn(
        key_col, build_join_key(digest(text_or_empty()), "doc_id")
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(leaders, key_col, "left_semi")
        .drop(key_col)
    )
