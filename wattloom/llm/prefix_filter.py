"""Exact prefix filtering for weighted Jaccard similarity, for large groups of texts a sketch cannot distinguish.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008). Features are ordered
globally, rarest first. The overlap of two vectors is bounded by the weight each has remaining at their first common
feature. This gives each feature of a vector a *reach*: the maximum weight a similar vector can have if that is their
first common feature.

For the lower-weight vector of a similar pair, the reach at that feature is at least its own weight, which makes it a
*host* of the feature's posting list. Template features sort last, where pages that differ too much are never hosts, so
those pages never become candidate pairs.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.hot_keys import with_group_totals


def compute_prefix(
    features: np.ndarray,
    weights: np.ndarray,
    frequencies: np.ndarray,
    total_weight: float,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that could be the first one shared with a similar vector, and the reach of each.

    Features unique to this vector count towards ``total_weight``, but may be omitted from ``features``.
    """
    descending_order = np.lexsort([features, frequencies])[::-1]
    reach = np.cumsum(weights[descending_order]) * (1 + 1 / threshold) - total_weight
    in_prefix = reach >= threshold * total_weight
    return features[descending_order[in_prefix]], reach[in_prefix]


def build_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Group nodes so that every similar pair involving a ``stray`` node is on opposite sides of some candidate group.

    ``prefixes`` is a materialized table with one row per ``node`` and ``feature``, holding the feature's ``reach`` and
    the node's ``weight``, ``places``, ``stray`` and ``party``. Nodes with the same ``party`` are already connected and
    need not be compared. Returns ``meeting`` (the group ID), ``node``, ``places``, ``left`` and ``right``.

    Posting lists with the same first host are merged, so two long texts are compared once, not once per common feature.
    """
    postings = with_group_totals(
        prefixes.withColumn("hosts", F.col("reach") >= F.col("weight")),
        "feature",
        "node",
        "min(if(hosts, xxhash64(node), NULL)) AS first_host",
        "min(if(hosts, weight, NULL)) AS lightest",
        "max(if(hosts, reach, NULL)) AS farthest",
        "max(stray) AND min(party) != max(party) AS is_open",
        having="is_open AND first_host IS NOT NULL",
    )
    candidates = postings.filter("reach >= lightest AND weight <= farthest")
    merged = candidates.groupBy("first_host", "node", "places", "stray").agg(
        F.max("hosts").alias("hosts")
    )
    # Hosts flagged ``stray`` are paired with all nodes; other hosts are paired only with ``stray`` nodes.
    sides_expr = "stack(2, 0, hosts AND stray, true, 1, hosts AND NOT stray, stray) AS (turn, `left`, `right`)"
    members = merged.selectExpr("first_host", "node", "places", sides_expr).filter(
        F.col("left") | F.col("right")
    )
    return members.select(
        F.xxhash64("first_host", "turn").alias("meeting"),
        "node",
        "places",
        "left",
        "right",
    )
