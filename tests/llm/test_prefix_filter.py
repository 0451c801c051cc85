"""Tests for the prefix filter against exact all-pairs similarity."""

from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from wattloom.llm.prefix_filter import build_candidate_groups, compute_prefix


@pytest.mark.parametrize("threshold", [0.6, 0.8])
@pytest.mark.scenario
def test_prunes_most_eligible_pairs_without_false_negatives(spark, threshold):
    rng = np.random.default_rng(0)
    base_vectors = np.repeat(rng.random((50, 1000)) < 4 / np.arange(1, 1001), 4, axis=0)
    vectors = (
        base_vectors
        * (rng.random(base_vectors.shape) < 0.9)
        * rng.uniform(1, 1.3, base_vectors.shape)
    )
    frequencies = np.count_nonzero(vectors, axis=0)
    rows = []
    for node, vector in enumerate(vectors):
        features = np.flatnonzero(vector)
        node_fields = {
            "node": node,
            "party": node,
            "places": 1,
            "stray": node % 3 == 0,
            "weight": vector.sum(),
        }
        prefix = zip(
            *compute_prefix(
                features,
                vector[features],
                frequencies[features],
                vector.sum(),
                threshold,
            )
        )
        rows += [
            {**node_fields, "feature": feature, "reach": reach}
            for feature, reach in prefix
        ]

    left, right = defaultdict(list), defaultdict(list)
    for member in build_candidate_groups(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    ).collect():
        left[member.meeting] += [member.node] * member.left
        right[member.meeting] += [member.node] * member.right
    candidate_pairs = {
        tuple(sorted(pair))
        for group_id in left
        for pair in product(left[group_id], right[group_id])
    }

    eligible_pairs = {
        pair
        for pair in combinations(range(len(vectors)), 2)
        if any(node % 3 == 0 for node in pair)
    }
    similar_pairs = {
        pair
        for pair in eligible_pairs
        if vectors[[*pair]].min(0).sum() >= threshold * vectors[[*pair]].max(0).sum()
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs & eligible_pairs) < len(eligible_pairs) / 2
