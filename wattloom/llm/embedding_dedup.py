"""Near-duplicate detection for embeddings using spherical-cap filters.

1. Identical vectors are deduplicated into one *node*, and each node is list-decoded to all filters that it passes.
2. Nodes are joined on their filters using ids only. Single-node filters are dropped before any vectors are shuffled.
3. Filters are ranked by size. A pair is counted only in its first shared filter. A node's first filter is its *home*.
4. The nodes within half the threshold angle of a large home filter's centroid form its *core*. A core is a clique, so
   its links are counted without pairwise comparisons.
5. All other pairs in a filter are verified in tiles of bounded size. Instead of emitting every matching pair, a tile
   returns a link count per node and enough links to preserve its connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.arrays import offsets
from wattloom.llm.components import connected_components, min_component_labels
from wattloom.llm.frames import digest, temp_column_name
from wattloom.llm.hot_keys import join_salted, with_group_totals
from wattloom.llm.product_code import ProductCodes, normalize_rows
from wattloom.llm.scratch import ScratchDir, save
from wattloom.operators.keyed import union_by_name
from wattloom.tuning import with_columns_computed_once, retain_freed_memory

_LINKS_SCHEMA = "node long, other long, n_links long"
_DECODE_BATCH_SIZE = 1024
# Safety margin on the core boundary, so that rounding errors cannot link a pair below the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Deduplication settings. ``miss_rate`` roughly bounds the chance that a pair at ``threshold`` shares no filter.

    Closer pairs are missed far less often. Each of the ``codes`` has ``directions_per_vector`` filters per vector in
    the largest label group, so collisions between unrelated vectors stay rare as the table grows. A tile has about
    ``tile_vectors`` vectors on each side.
    """

    threshold: float = 0.98
    miss_rate: float = 0.005
    codes: int = 64
    directions_per_vector: float = 16
    tile_vectors: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")


def _node_key(label: Column) -> Column:
    """Return a digest of the label and the vector, or null if the row is not valid for linking."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        label.isNotNull() & is_finite & F.exists("embedding", lambda value: value != 0)
    )
    return F.when(
        is_valid, digest(F.to_json(F.struct(label.alias("label"), "embedding")))
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix with unit-norm rows."""
    return normalize_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _assign_filters(nodes_df: DataFrame, settings: EmbeddingDedupSettings) -> DataFrame:
    """Return one row per ``node`` and ``filter`` it passes. Each label and vector dimension has its own filters."""
    sizes_df = (
        nodes_df.groupBy("label", F.size("embedding").alias("length"))
        .count()
        .filter("count > 1")
    )
    caps_by_dim = {}
    for dim, max_count in sizes_df.groupBy("length").max("count").collect():
        num_directions = max_count * settings.directions_per_vector
        codes = ProductCodes.sized(
            dim, num_directions, settings.threshold, settings.codes, settings.seed
        )
        caps_by_dim[dim] = codes, codes.cap_height(
            settings.threshold, settings.miss_rate
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retain_freed_memory()
        for batch in batches:
            for dim, (codes, height) in caps_by_dim.items():
                dim_batch = batch.filter(
                    pc.equal(pc.list_value_length(batch["embedding"]), dim)
                )
                for start in range(0, len(dim_batch), _DECODE_BATCH_SIZE):
                    chunk = dim_batch.slice(start, _DECODE_BATCH_SIZE)
                    rows, directions = codes.decode(
                        _normalize_vectors(chunk["embedding"]), height
                    )
                    yield chunk.select(["node", "space"]).take(rows).append_column(
                        "direction", pa.array(directions)
                    )

    namespaced_df = nodes_df.selectExpr(
        "node", "xxhash64(label, size(embedding)) AS space", "embedding"
    )
    assignments_df = namespaced_df.mapInArrow(
        decode, "node long, space long, direction long"
    )
    return assignments_df.selectExpr("node", "xxhash64(space, direction) AS filter")


def _rank_filters(assignments_df: DataFrame) -> DataFrame:
    """For each node with shared ``filters``, return them largest first, plus the first (``home``) and its size."""
    ranked_filters = F.sort_array(
        F.collect_list(F.struct("size", "filter")), asc=False
    ).alias("ranked")
    return (
        with_group_totals(
            assignments_df, "filter", "node", "count(*) AS size", having="size > 1"
        )
        .groupBy("node")
        .agg(ranked_filters)
        .selectExpr(
            "node",
            "ranked.filter AS filters",
            "ranked[0].filter AS home",
            "ranked[0].size AS home_size",
        )
    )


def _find_core_nodes(
    ranked_df: DataFrame, nodes_df: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Return (``node``, ``copies``, ``home``) for nodes within half the threshold angle of a large home's centroid."""
    candidates_df = ranked_df.filter(F.col("home_size") > settings.tile_vectors).join(
        nodes_df, "node"
    )
    candidates_df = with_columns_computed_once(
        candidates_df, norm=F.aggregate("embedding", F.lit(0.0), F.hypot)
    )
    centroids_df = (
        candidates_df.selectExpr("home", "norm", "posexplode(embedding)")
        .groupBy("home", "pos")
        .agg(F.expr("avg(col / norm) AS mean"))
        .groupBy("home")
        .agg(
            F.expr("sort_array(collect_list(struct(pos, mean))).mean AS centre"),
            F.expr("sum(mean * mean) AS square"),
        )
    )
    inner_product = F.expr(
        "aggregate(zip_with(embedding, centre, (x, y) -> x / norm * y), 0D, (sum, z) -> sum + z)"
    )
    min_cosine = math.cos(math.acos(settings.threshold) / 2) + _ROUNDING_TOLERANCE
    cores_df = join_salted(candidates_df, centroids_df, "home", "node").filter(
        inner_product > min_cosine * F.sqrt("square")
    )
    return cores_df.select("node", "copies", "home")


def _assign_tiles(
    ranked_df: DataFrame, cores_df: DataFrame, tile_vectors: int
) -> DataFrame:
    """Return one row per ``node`` and ``tile``, with the node's sides of the tile and its ``earlier`` filters.

    A ``party`` is a group of nodes that need no comparison with each other in a filter: they were already compared in
    their shared home, or form its core. The largest party (``settled``) and the remaining nodes are sliced separately.
    Each slice of the remaining nodes is paired with itself, every later slice and every slice of the largest party. A
    filter that contains only one party has no tiles.
    """
    members_df = (
        ranked_df.join(cores_df.selectExpr("node", "true AS in_core"), "node", "left")
        .selectExpr("*", "posexplode(filters) AS (place, filter)")
        .selectExpr(
            "node",
            "filter",
            "slice(filters, 1, place) earlier",
            "if(place > 0 OR in_core, home, NULL) party",
        )
    )
    tile_plans_df = (
        members_df.groupBy("filter", "party")
        .count()
        .groupBy("filter")
        .agg(
            F.expr(
                "max(struct(if(party IS NULL, 0, count) AS size, party)) AS settled"
            ),
            F.expr("sum(count) AS size"),
        )
        .filter("size > settled.size")
        .selectExpr(
            "filter",
            "settled.party AS settled_party",
            f"ceil(settled.size / {tile_vectors}) AS settled_slices",
            f"ceil((size - settled.size) / {tile_vectors}) AS open_slices",
        )
    )
    hash_expr = "xxhash64(filter, node)"
    slice_expr = f"if(party = settled_party, open_slices + pmod({hash_expr}, settled_slices), pmod({hash_expr}, open_slices))"
    return (
        join_salted(members_df, tile_plans_df, "filter", "node")
        .selectExpr("*", f"{slice_expr} AS own")
        .selectExpr(
            "*",
            "explode(sequence(0, open_slices - 1 + if(own < open_slices, settled_slices, 0))) AS met",
        )
        .selectExpr(
            "struct(filter, least(own, met) AS low, greatest(own, met) AS high) AS tile",
            *(
                "node",
                "party",
                "earlier",
                "own <= met AS is_left",
                "own >= met AS is_right",
            ),
        )
    )


def _pairwise_overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return a boolean matrix indicating whether each list in ``left`` shares a value with each list in ``right``."""
    common = pa.array(np.intersect1d(left.flatten(), right.flatten()))

    def build_incidence_matrix(lists: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(lists), len(common) + 1), np.float32)
        matrix[
            pc.list_parent_indices(lists),
            pc.index_in(lists.flatten(), common).fill_null(len(common)),
        ] = 1
        return matrix[:, :-1]

    return build_incidence_matrix(left) @ build_incidence_matrix(right).T > 0


def _verify_tile(tile: pa.RecordBatch, threshold: float) -> np.ndarray | None:
    """Return the ``_LINKS_SCHEMA`` columns for nodes with links counted in this tile, or None if no pair matches."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy(False)) for side in ("is_left", "is_right")
    )
    unit_vectors = _normalize_vectors(tile["embedding"])
    is_linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
    if len(left) + len(right) > len(tile):
        is_linked = np.triu(is_linked, 1)
    if not is_linked.any():
        return None
    rows, columns = np.nonzero(
        is_linked
        & ~_pairwise_overlap(tile["earlier"].take(left), tile["earlier"].take(right))
    )
    src, dst = left[rows], right[columns]
    is_cross_party = (
        pc.not_equal(tile["party"].take(src), tile["party"].take(dst))
        .fill_null(True)
        .to_numpy(False)
    )
    src = src[is_cross_party]
    dst = dst[is_cross_party]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    return np.array(
        [nodes, nodes[min_component_labels(src, dst, len(tile))], link_counts]
    )[:, link_counts > 0]


def _verify(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        tiles = (
            members[start:end]
            for start, end in pairwise(offsets(pc.list_value_length(batch["members"])))
        )
        if tile_links := [
            links
            for tile in tiles
            if (links := _verify_tile(tile, threshold)) is not None
        ]:
            yield pa.record_batch(
                list(np.concatenate(tile_links, axis=1)), ["node", "other", "n_links"]
            )


def _find_links(
    nodes_df: DataFrame, settings: EmbeddingDedupSettings, scratch: ScratchDir
) -> DataFrame:
    """Return edges from ``node`` to ``other``. Summing ``n_links`` per node gives the number of rows linked to it."""
    ranked_df = scratch.save(
        _rank_filters(scratch.save(_assign_filters(nodes_df, settings)))
    )
    cores_df = scratch.save(_find_core_nodes(ranked_df, nodes_df, settings))
    core_links_df = with_group_totals(
        cores_df, "home", "node", "min(node) AS other", "sum(copies) AS rows"
    )
    core_links_df = core_links_df.selectExpr(
        "node", "other", "rows - copies AS n_links"
    )

    member = F.struct(
        "node", "copies", "embedding", "party", "earlier", "is_left", "is_right"
    )
    tile_members_df = scratch.save(
        _assign_tiles(ranked_df, cores_df, settings.tile_vectors)
    ).join(nodes_df, "node")
    # Filter ids are hashes, so also group by label and dimension to prevent false links from hash collisions.
    tiles_df = tile_members_df.groupBy(
        "tile.filter", "tile.low", "tile.high", "label", F.size("embedding")
    )
    tiles_df = tiles_df.agg(
        F.sort_array(F.collect_list(member)).alias("members")
    ).select("members")
    return scratch.save(
        core_links_df.union(
            tiles_df.mapInArrow(
                partial(_verify, threshold=settings.threshold), _LINKS_SCHEMA
            )
        )
    )


def find_similar_embeddings(
    vectors_df: DataFrame,
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
    within: str | None = "label",
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity, in double precision, is at least the threshold.

    Only rows with the same value in the ``within`` column are compared, or all rows if it is None. Pairs below the
    threshold are never linked, and the number of links per row is not capped. Adds these columns:

    - ``n_links``: the number of other rows directly linked to the row;
    - ``component_id``: the smallest vec_id in the row's connected component, including its own;
    - ``kept``: whether ``component_id`` is the row's own vec_id.

    A row has no links if its label is null, or if its vector is null, empty, zero, or contains a null or non-finite
    element. Vectors of different dimensions are never linked. Each input row produces one output row; duplicate rows
    link to each other and get the same result. A row with a null id is linked as usual, but is kept only if every id
    in its component is null. Other columns are preserved, unless an output column has the same name.
    """
    label = F.lit(0) if within is None else F.col(within)
    key = temp_column_name()
    is_float = vectors_df.select("embedding").dtypes[0][1] == "array<float>"
    embedding = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    keyed_df = vectors_df.withColumn(key, F.explode(F.array(_node_key(label))))
    valid_df = keyed_df.filter(F.isnotnull(key)).select(
        F.col(key).alias("key"), label.alias("label"), embedding, "vec_id"
    )
    deduped_df = valid_df.groupBy("key", "label", "embedding").agg(
        F.expr("count(*) AS copies"), F.expr("min(vec_id) AS id")
    )
    with ScratchDir(vectors_df.sparkSession) as scratch:
        nodes_df = scratch.save(
            deduped_df.withColumn("node", F.monotonically_increasing_id())
        )
        links_df = _find_links(nodes_df, settings, scratch)
        components_df = connected_components(
            links_df.filter("node != other").select("node", "other"), scratch
        )
        duplicate_counts_df = nodes_df.selectExpr(
            "node", "key", "id", "copies - 1 AS n_links"
        )
        agg_exprs = (
            "max(key) AS key",
            "max(id) AS id",
            "sum(n_links) AS n_links",
            "nvl(max(component), node) component",
        )
        annotations_df = scratch.save(
            union_by_name(duplicate_counts_df, links_df, components_df)
            .groupBy("node")
            .agg(*map(F.expr, agg_exprs))
        )
        annotations_df = with_group_totals(
            annotations_df, "component", "node", "min(id) AS component_id"
        )
        annotations_df = save(
            annotations_df.select(F.col("key").alias(key), "n_links", "component_id")
        )
    result_df = join_salted(
        keyed_df.drop("n_links", "component_id", "kept"),
        annotations_df,
        key,
        "vec_id",
        "left",
    ).drop(key)
    result_df = result_df.fillna(0, "n_links").withColumn(
        "component_id", F.coalesce("component_id", "vec_id")
    )
    return result_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
