"""Weighted Jaccard similarity: MinHash sketches to estimate it, and exact computation for a block of vectors."""

from itertools import pairwise

import numpy as np

from wattloom.llm.arrays import extend_hashes, distinct, segment_ids, mix64

_POOL_BITS = 12
_FEATURE_BATCH_SIZE = 1024


class ConsistentSampler:
    """Weighted MinHash sampler from Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).

    Two vectors produce the same sample with probability equal to their weighted Jaccard similarity. Each feature's
    three random variables are looked up in precomputed pools, indexed by separate bits of its hash, which is far
    cheaper than generating them per feature.
    """

    def __init__(self, num_samples: int, seed: int = 0) -> None:
        shape = (5, 2**_POOL_BITS, num_samples)
        bits = extend_hashes(
            mix64(np.arange(np.prod(shape))), np.uint64(seed)
        ) >> np.uint64(12)
        uniform = ((bits + 0.5) / 2**52).reshape(shape)
        # The sum of two exponential variables follows a Gamma(2, 1) distribution.
        self._widths = -np.log(uniform[0] * uniform[1]).astype(np.float32)
        self._log_costs = np.log(-np.log(uniform[2] * uniform[3])).astype(np.float32)
        self._shifts = uniform[4].astype(np.float32)

    def sample(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature (one hash per sample) of distinct 64-bit ``features`` with positive ``weights``."""
        sample_idx = np.arange(self._widths.shape[1])
        min_costs = np.full(len(sample_idx), np.inf)
        signature = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            batch = features[start : start + _FEATURE_BATCH_SIZE].view(np.int64)
            pool_rows = [
                batch >> pool * _POOL_BITS & 2**_POOL_BITS - 1 for pool in range(3)
            ]
            log_weights = np.log(
                weights[start : start + _FEATURE_BATCH_SIZE, None]
            ).astype(np.float32)
            widths = self._widths[pool_rows[0]]
            steps = np.floor(
                log_weights / widths + (shifts := self._shifts[pool_rows[1]])
            )
            costs = self._log_costs[pool_rows[2]] - widths * (steps - shifts + 1)
            min_idx = costs.argmin(axis=0)
            hashes = extend_hashes(
                batch[min_idx].view(np.uint64),
                steps[min_idx, sample_idx].astype(np.int64),
            )
            signature = np.where(
                costs[min_idx, sample_idx] < min_costs, hashes, signature
            )
            min_costs = np.minimum(min_costs, costs[min_idx, sample_idx])
        return signature


def compute_weighted_intersections(
    features: np.ndarray,
    weights: np.ndarray,
    bounds: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the sum of element-wise minimum weights for each pair of ``left`` (rows) and ``right`` (columns) vectors.

    Each feature is decomposed into layers, one per distinct weight. Two vectors share all layers up to the smaller
    weight, so the sum of minima can be computed as a matrix product.
    """
    feature_ids = distinct(features)[1]
    unique_weights, weight_ranks = np.unique(weights, return_inverse=True)
    first_idx, layer_ids = distinct(feature_ids * len(unique_weights) + weight_ranks)
    thresholds = weights[first_idx]
    layer_features = feature_ids[first_idx]
    increments = thresholds - np.where(
        np.diff(layer_features, prepend=-1) == 0, np.roll(thresholds, 1), 0
    )

    layer_order = np.argsort(layer_ids)
    vector_ids = segment_ids(bounds)
    intersections = np.zeros((len(left), len(right)))
    batch_bounds = np.arange(
        0, layer_features[-1] + 1 + _FEATURE_BATCH_SIZE, _FEATURE_BATCH_SIZE
    )
    batches = zip(
        batch_bounds,
        pairwise(np.searchsorted(feature_ids[layer_order], batch_bounds)),
        pairwise(np.searchsorted(layer_features, batch_bounds)),
    )
    for offset, entries, layers in batches:
        entries = layer_order[slice(*entries)]
        layers = slice(*layers)
        dense = np.zeros((len(bounds) - 1, _FEATURE_BATCH_SIZE))
        dense[vector_ids[entries], feature_ids[entries] - offset] = weights[entries]
        layer_mask = dense[:, layer_features[layers] - offset] >= thresholds[layers]
        intersections += (layer_mask[left] * increments[layers]) @ layer_mask[
            right
        ].T.astype(np.float64)
    return intersections
