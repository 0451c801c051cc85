"""A generalised additive classifier with pairwise interactions, fitted by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions" (2013). Each tree
uses one feature or one feature pair, so all trees for a term can be summed into a single lookup table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from wattloom.llm.arrays import sigmoid

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Splits require a minimum gain (on a chi-square scale), which acts as early stopping."""

    bins: int = 64
    rounds: int = 80
    learning_rate: float = 0.1
    l2: float = 2.0
    min_gain: float = 3.0
    min_pair_gain: float = 18.0
    pairs: int = 8


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin edges for each feature and per-bin log-odds contributions for each term (feature or pair)."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of every row for each feature."""
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        bin_indices = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bin_indices[feature] for feature in term)]
        return sigmoid(logits)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges at quantiles and in the widest gaps between values, where quantiles would merge two clusters."""
    unique_values, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts),
        np.linspace(0, len(values), max_bins - max_bins // 8, endpoint=False)[1:],
    )
    split_indices = np.union1d(
        quantile_indices,
        np.argsort(-np.diff(unique_values), kind="stable")[: max_bins // 8],
    )
    split_indices = split_indices[split_indices < len(unique_values) - 1]
    return (unique_values[split_indices] + unique_values[split_indices + 1]) / 2


def _leaf_score(sums: np.ndarray, l2: float) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + l2)


def _fit_interval_tree(
    histogram: np.ndarray, params: BoostingParams, max_depth: int = 2
) -> np.ndarray:
    """Fit a shallow single-feature tree and return per-bin values. ``histogram`` rows are residual and Hessian sums."""
    total = histogram.sum(axis=1, keepdims=True)
    left = histogram.cumsum(axis=1)[:, :-1]
    gains = (
        _leaf_score(left, params.l2)
        + _leaf_score(total - left, params.l2)
        - _leaf_score(total, params.l2)
    )
    if max_depth == 0 or gains.max(initial=0) < params.min_gain:
        return np.repeat(total[0] / (total[1] + params.l2), histogram.shape[1])
    child_histograms = np.split(histogram, [gains.argmax() + 1], axis=1)
    return np.concatenate(
        [_fit_interval_tree(child, params, max_depth - 1) for child in child_histograms]
    )


def _fit_quadrant_tree(
    histogram: np.ndarray, params: BoostingParams
) -> tuple[float, np.ndarray]:
    """Return the gain and per-bin values of the best tree that splits once on each of two features."""
    corner = histogram.cumsum(axis=1).cumsum(axis=2)
    above = corner[:, :, -1:]
    left = corner[:, -1:]
    total = corner[:, -1:, -1:]
    quadrants = np.stack(
        [corner, above - corner, left - corner, total - above - left + corner], axis=1
    )
    gains = _leaf_score(quadrants, params.l2).sum(axis=0) - _leaf_score(
        total, params.l2
    )
    split_row, split_column = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = quadrants[0, :, split_row, split_column] / (
        quadrants[1, :, split_row, split_column] + params.l2
    )
    rows, columns = np.indices(gains.shape)
    return gains.max(), leaf_values[
        2 * (rows > split_row) + (columns > split_column)
    ] * (gains.max() >= params.min_pair_gain)


def fit_additive(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit main effects by cyclic boosting, then the pairwise interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        [_compute_bin_edges(column, params.bins) for column in features.T],
        intercept,
        {},
    )
    bin_indices = model.bins(features)
    logits = np.full(len(labels), intercept)

    def build_histogram(term: Term) -> tuple[np.ndarray, np.ndarray]:
        shape = [len(model.edges[feature]) + 1 for feature in term]
        flat_indices = np.ravel_multi_index(
            [bin_indices[feature] for feature in term], shape
        )
        probs = sigmoid(logits)
        sums = [
            np.bincount(flat_indices, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return flat_indices, np.reshape(sums, (2, *shape))

    def boost_terms(terms: list[Term]) -> None:
        for term in terms * params.rounds:
            flat_indices, histogram = build_histogram(term)
            tree = (
                _fit_interval_tree(histogram, params)
                if len(term) == 1
                else _fit_quadrant_tree(histogram, params)[1]
            )
            model.tables[term] = model.tables.get(term, 0) + params.learning_rate * tree
            logits[:] += params.learning_rate * tree.ravel()[flat_indices]

    boost_terms([(feature,) for feature in range(len(bin_indices))])
    pair_gains = {
        pair: _fit_quadrant_tree(build_histogram(pair)[1], params)[0]
        for pair in combinations(range(len(bin_indices)), 2)
    }
    boost_terms(sorted(pair_gains, key=pair_gains.get, reverse=True)[: params.pairs])
    return model
