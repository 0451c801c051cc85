"""Tests for near-duplicate clustering against exact all-pairs similarity."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    collect_in_input_order,
    generate_text,
)
from wattloom.llm import near_dedup
from wattloom.llm.components import connected_components
from wattloom.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from wattloom.llm.scratch import ScratchDir


def _shingles(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1) if words else 0)
    )


def reference_clusters(rows):
    """Return the set of texts in each row's cluster, using IDF-weighted Jaccard similarity."""
    vectors = {text or "": _shingles(text or "") for _, text, *_ in rows}
    doc_frequencies = Counter(
        shingle for vector in vectors.values() for shingle in vector
    )
    smoothed_doc_count = 1 + len(vectors)
    idf = {
        shingle: 1 + math.log(smoothed_doc_count / (1 + count), smoothed_doc_count)
        for shingle, count in doc_frequencies.items()
    }
    weights = {
        text: sum(tf * idf[shingle] for shingle, tf in vector.items())
        for text, vector in vectors.items()
    }

    clusters = {text: frozenset([text]) for text in vectors}
    for (text_a, shingles_a), (text_b, shingles_b) in combinations(
        ((text, set(vector)) for text, vector in vectors.items()), 2
    ):
        overlap = sum(
            min(vectors[text_a][shingle], vectors[text_b][shingle]) * idf[shingle]
            for shingle in shingles_a & shingles_b
        )
        if overlap and overlap >= 0.8 * (weights[text_a] + weights[text_b] - overlap):
            clusters |= dict.fromkeys(
                merged := clusters[text_a] | clusters[text_b], merged
            )
    return [clusters[text or ""] for _, text, *_ in rows]


def reference_cluster_ids(rows):
    clusters = reference_clusters(rows)
    memberships = [
        (cluster, row[0]) for cluster, row in zip(clusters, rows) if row[0] is not None
    ]
    return [
        min(
            (doc_id for doc_cluster, doc_id in memberships if doc_cluster == cluster),
            default=None,
        )
        for cluster in clusters
    ]


def _build_test_rows():
    revisions = [generate_text(1, 300)]
    boilerplate = generate_text(2, 60)
    long_text = generate_text(3, 20_000)
    for step in range(12):
        revisions.append(replace_random_words(revisions[-1], step, 4))
    texts = [
        *revisions,
        *(
            replace_random_words(generate_text(4, 200), seed, seed % 5)
            for seed in range(60)
        ),
        *(f"{boilerplate} {generate_text(seed, 7, 'south')}" for seed in range(20)),
        *(
            long_text,
            replace_random_words(long_text, 0, 100),
            long_text,
            generate_text(5, 90),
            generate_text(5, 90).upper().replace(",", ""),
        ),
        *(
            "echo " * 100,
            "echo " * 90,
            "echo " * 30,
            "Two words",
            "two, words!",
            "two words more",
            "?",
            "!",
        ),
    ]
    return [
        *((i * 37 % 1000, text) for i, text in enumerate(texts)),
        (None, long_text),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("tile_texts", [256, 3])
def test_clusters_match_connected_components_of_similar_pairs(spark, tile_texts):
    rows = _build_test_rows()
    settings = NearDedupSettings(tile_texts=tile_texts, block_bytes=2**21)
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["class_id", "digest", "node"], F.lit("own"))
    )
    cluster_ids = [
        row["class_id"]
        for row in collect_in_input_order(find_near_duplicates(docs, settings))
    ]
    assert cluster_ids == reference_cluster_ids(rows)
    assert len(set(cluster_ids[:13])) == 1 and len(set(cluster_ids[73:93])) == 20


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = _build_test_rows()
    docs = documents(spark, rows).withColumn("class_id", F.lit("own"))
    deduplicated = collect_in_input_order(drop_near_duplicates(docs))
    clusters = reference_clusters(rows)
    cluster_ids = reference_cluster_ids(rows)
    assert Counter(clusters[row["row"]] for row in deduplicated) == Counter(
        set(clusters)
    )
    assert all(
        row["doc_id"] == cluster_ids[row["row"]] and list(row) == docs.columns
        for row in deduplicated
    )


@pytest.mark.parametrize("copies", [2, 600])
def test_near_duplicates_form_one_cluster_regardless_of_count(spark, copies):
    near_duplicates = [
        f"{generate_text(1, 100)} {' '.join(f'word{pos}of{copy}' for pos in range(5))}"
        for copy in range(copies)
    ]
    unique_texts = [generate_text(seed, 100) for seed in range(2, 1202)]
    actual = collect_in_input_order(
        find_near_duplicates(
            documents(spark, list(enumerate(near_duplicates + unique_texts)))
        )
    )
    assert [row["class_id"] for row in actual] == [0] * copies + list(
        range(copies, copies + len(unique_texts))
    )


def test_dissimilar_template_pages_are_pruned_before_verification(spark, monkeypatch):
    tile_row_counts = []
    original_verify = near_dedup._verify

    def verify_spy(tiles, **kwargs):
        if kwargs["texts"] == len(rows):
            tile_row_counts.append(tiles.count())
        return original_verify(tiles, **kwargs)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    rows = [
        (
            page,
            f"{generate_text(1, 100)} {' '.join(f'word{pos}of{page}' for pos in range(10))}",
        )
        for page in range(700)
    ]
    assert [
        row["class_id"]
        for row in collect_in_input_order(find_near_duplicates(documents(spark, rows)))
    ] == list(range(700))
    assert tile_row_counts == [0]


def _build_template_pages(n_pages):
    """Build pages with each variable part on two pages, so none has enough unique shingles to be pruned."""
    parts = [
        " ".join(f"word{pos}of{part}" for pos in range(6)) for part in range(n_pages)
    ]
    return [
        (
            page,
            f"{parts[page - page % 2]} {generate_text(1, 100)} {parts[page - 1 + page % 2]}",
        )
        for page in range(n_pages)
    ]


def test_verification_input_scales_linearly_with_template_page_count(
    spark, monkeypatch
):
    tile_row_counts = Counter()
    original_verify = near_dedup._verify

    def verify_spy(tiles, **kwargs):
        tile_row_counts[kwargs["texts"]] += tiles.count()
        return original_verify(tiles, **kwargs)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    for n_pages in (300, 1200):
        rows = _build_template_pages(n_pages)
        actual = collect_in_input_order(
            find_near_duplicates(
                documents(spark, rows), NearDedupSettings(tile_texts=32)
            )
        )
        assert n_pages > 300 or [
            row["class_id"] for row in actual
        ] == reference_cluster_ids(rows)
    assert 0 < tile_row_counts[1200] < 5 * tile_row_counts[300]


@pytest.mark.scenario
def test_large_candidate_group_near_threshold_matches_reference(spark):
    rng = random.Random(0)
    parts = [generate_text(seed, 4 + seed % 12, "south") for seed in range(40)]
    rows = [
        (
            page,
            " ".join([rng.choice(parts), generate_text(1, 70), *rng.sample(parts, 2)]),
        )
        for page in range(250)
    ]
    actual = collect_in_input_order(
        find_near_duplicates(documents(spark, rows), NearDedupSettings(tile_texts=4))
    )
    expected = reference_cluster_ids(rows)
    assert [row["class_id"] for row in actual] == expected and 20 < len(
        set(expected)
    ) < 245


def test_long_near_duplicates_are_split_across_tiles(spark, monkeypatch):
    max_tile_sizes = []
    original_verify = near_dedup._verify

    def verify_spy(tiles, **kwargs):
        if kwargs["texts"] == len(rows):
            max_tile_sizes.append(
                max(
                    (tile["count"] for tile in tiles.groupBy("tile").count().collect()),
                    default=0,
                )
            )
        return original_verify(tiles, **kwargs)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    long_text = generate_text(1, 60_000)
    rows = [(copy, replace_random_words(long_text, copy, 5)) for copy in range(17)]
    actual = collect_in_input_order(
        find_near_duplicates(documents(spark, rows), NearDedupSettings(tile_texts=20))
    )
    assert [row["class_id"] for row in actual] == [0] * len(rows)
    assert max(max_tile_sizes) <= len(rows) / 2


def test_empty_input(spark):
    assert collect_in_input_order(find_near_duplicates(documents(spark, []))) == []


def test_connected_components_contracts_long_paths(spark):
    edges = (
        spark.range(79).filter("id != 39").selectExpr("id AS node", "id + 1 AS other")
    )
    with ScratchDir(spark) as scratch:
        component_ids = dict(connected_components(edges, scratch).collect())
    assert [component_ids[node] == component_ids[0] for node in range(80)] == [
        True
    ] * 40 + [False] * 40
    assert len(set(component_ids.values())) == 2
