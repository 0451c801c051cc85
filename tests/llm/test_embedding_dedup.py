"""Tests that compare embedding near-duplicate detection with brute-force pairwise cosine similarity."""

import itertools
import math
from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from wattloom.llm.embedding_dedup import (
    EmbeddingDedupSettings,
    _assign_tiles,
    find_similar_embeddings,
)
from wattloom.llm.product_code import ProductCodes, normalize_rows
from wattloom.session import gather_results

DEFAULT_SETTINGS = EmbeddingDedupSettings()


def reference_components(rows, threshold=0.98):
    """Return the neighbour count, connected component id and kept flag for each (vec_id, embedding, label) row."""
    groups = defaultdict(list)
    neighbours = [[] for _ in rows]
    for i, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            groups[label, len(vector)].append(i)
    for members in groups.values():
        unit_vectors = np.array(
            [np.divide(rows[i][1], math.hypot(*rows[i][1])) for i in members]
        )
        for left, right in zip(*np.nonzero(unit_vectors @ unit_vectors.T >= threshold)):
            if left != right:
                neighbours[members[left]].append(members[right])
    component_ids = {}
    for start in range(len(rows)):
        visited = frontier = {start} - component_ids.keys()
        while (
            frontier := {neighbour for i in frontier for neighbour in neighbours[i]}
            - visited
        ):
            visited = visited | frontier
        component_ids |= dict.fromkeys(
            visited, min({rows[i][0] for i in visited} - {None}, default=None)
        )
    return [
        (len(neighbours[i]), component_ids[i], component_ids[i] == row[0])
        for i, row in enumerate(rows)
    ]


def _rotate_vectors(rng, unit_vectors, cosine):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _collect_components(spark, rows, settings, **options):
    embeddings_df = spark.createDataFrame(
        [(*row, i, "mine") for i, row in enumerate(rows)],
        "vec_id long, embedding array<double>, label int, node int, kept string",
    )
    result_rows = find_similar_embeddings(
        embeddings_df.coalesce(2), settings, **options
    ).collect()
    return [
        (row.n_links, row.component_id, row.kept)
        for row in sorted(result_rows, key=lambda row: row.node)
    ]


def test_decode_returns_exactly_the_directions_within_spherical_cap():
    codes = ProductCodes(12, 2, 3, 6)
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((40, 12)))
    rotated = codes.rotate(unit_vectors)
    expected = set()
    np.testing.assert_allclose(
        rotated @ rotated.T, unit_vectors @ unit_vectors.T, atol=1e-6
    )
    for code in range(codes.codes):
        codewords = [
            block.T for block in codes.block_scores(np.eye(12, dtype=np.float32), code)
        ]
        for direction_id, direction in enumerate(
            map(sum, itertools.product(*codewords)), code * 6**3
        ):
            assert np.linalg.norm(direction) == pytest.approx(1)
            expected |= {
                (row, direction_id)
                for row in np.flatnonzero(rotated @ direction >= 0.55)
            }
    assert len(expected) > 200 and sorted(
        zip(*codes.decode(unit_vectors, 0.55))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("dimensions", "vectors"), [(64, 10**3), (64, 10**9), (384, 10**6), (3, 10**6)]
)
def test_pairs_at_threshold_share_a_filter_at_any_table_size(dimensions, vectors):
    codes = ProductCodes.sized(
        dimensions,
        vectors * DEFAULT_SETTINGS.directions_per_vector,
        DEFAULT_SETTINGS.threshold,
        DEFAULT_SETTINGS.codes,
    )
    cap_height = codes.cap_height(
        DEFAULT_SETTINGS.threshold, DEFAULT_SETTINGS.miss_rate
    )
    rng = np.random.default_rng(1)
    # Real embeddings are anisotropic: their variance differs across dimensions.
    embeddings = normalize_rows(
        rng.standard_normal((1000, dimensions)) / np.arange(1, dimensions + 1) ** 0.5
    )
    filter_hits = [
        set(zip(*codes.decode(batch, cap_height)))
        for batch in (
            embeddings,
            _rotate_vectors(rng, embeddings, DEFAULT_SETTINGS.threshold),
        )
    ]
    assert len({row for row, _ in filter_hits[0] & filter_hits[1]}) >= 985
    assert len(filter_hits[0]) < 100 * len(embeddings)


@pytest.mark.scenario
def test_links_and_components_match_brute_force_on_clusters_chains_and_edge_cases(
    spark,
):
    rng = np.random.default_rng(2)
    centres = normalize_rows(rng.standard_normal((100, 64)))
    dense_cluster = _rotate_vectors(rng, np.repeat(centres[:1], 90, axis=0), 0.999)
    loose_clusters = _rotate_vectors(rng, np.repeat(centres[:2], 30, axis=0), 0.989)
    chain = list(
        itertools.accumulate(
            range(12),
            lambda prev, _: _rotate_vectors(rng, prev, 0.987),
            initial=centres[2:3],
        )
    )
    vectors = np.vstack([centres, dense_cluster, loose_clusters, *chain]) * 3
    rows = [
        (int(vec_id), vector.tolist(), 1)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    centre = centres[0].tolist()
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [None, *centre[1:]],
        [math.nan, *centre[1:]],
        [math.inf, *centre[1:]],
    ]
    rows += [(1000 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (2000, centre, 2),
        (2001, centre, None),
        (2002, centre, None),
        (None, centre, 1),
        (None, centre, 3),
        rows[5],
        rows[5],
    ]
    rows += [
        (2003, [1e300, 2e300], 1),
        (2004, [1e-300, 2e-300], 1),
        (2005, [1.0], 1),
        (2006, [4.0], 1),
        (7, [-1.0], 1),
    ]
    expected = reference_components(rows)
    assert max(n_links for n_links, *_ in expected) > 100
    small_tile_settings = EmbeddingDedupSettings(miss_rate=0.0005, tile_vectors=16)
    collect_across_labels = partial(
        _collect_components,
        spark,
        rows,
        EmbeddingDedupSettings(miss_rate=0.0005),
        within=None,
    )
    actual = gather_results(
        spark,
        partial(_collect_components, spark, rows, small_tile_settings),
        collect_across_labels,
        partial(_collect_components, spark, [], DEFAULT_SETTINGS),
    )
    assert actual == [
        expected,
        reference_components([(*row[:2], 0) for row in rows]),
        [],
    ]


def test_tile_assignments_scale_linearly_with_dense_cluster_size(spark):
    cluster_df = spark.range(20_000).selectExpr(
        "id AS node", "array(1L, 2L, 3L) AS filters", "1L AS home"
    )
    outlier_df = spark.sql("SELECT -1L AS node, array(2L) AS filters, 2L AS home")
    assert (
        _assign_tiles(cluster_df.union(outlier_df), cluster_df, 100).count()
        == 20_000 + 201
    )
