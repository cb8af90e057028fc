"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of terms stored as lookup tables indexed by bin: one per feature and one per
selected feature pair. Training uses cyclic boosting. Each step fits a shallow tree to the current
residuals using only one term's features, then adds it to that table, scaled by the learning rate.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 64
# Number of feature bins merged into each row or column of an interaction table.
BINS_PER_PAIR_CELL = 4
LEARNING_RATE = 0.1
# Added to each leaf's Hessian sum to shrink the values of leaves with few samples.
L2_PENALTY = 5.0

Features = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    edges: list[np.ndarray]
    intercept: float
    tables: dict[Features, np.ndarray]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 24,
        pairs: int = 8,
    ) -> "AdditiveModel":
        """Fit the model to a feature matrix and binary (0 or 1) labels.

        Interaction pairs are selected by their gain on the residuals of the main effects.
        With no training rows, the model always predicts 0.5.
        """
        edges = [_bin_edges(column) for column in values.T]
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        booster = _Booster(_bin_values(values, edges), labels, intercept)
        main_effects = booster.boost(
            [(feature,) for feature in range(len(edges))], num_rounds, leaves=3
        )
        top_pairs = booster.most_gainful(
            list(combinations(range(len(edges)), 2)), pairs, leaves=4
        )
        return cls(
            edges,
            intercept,
            main_effects | booster.boost(top_pairs, num_rounds, leaves=4),
        )

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        bins = _bin_values(values, self.edges)
        log_odds = np.full(len(values), self.intercept)
        for features, table in self.tables.items():
            log_odds += table.take(_cell_indices(bins, features))
        return _sigmoid(log_odds)


class _Booster:
    """Histogram-based Newton boosting with logistic loss."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray, intercept: float):
        self._bins = bins
        self._labels = labels
        self._log_odds = np.zeros(len(labels))
        self._add(intercept)

    def boost(
        self, terms: list[Features], num_rounds: int, leaves: int
    ) -> dict[Features, np.ndarray]:
        tables = {features: np.zeros(_histogram_shape(features)) for features in terms}
        cells = {features: _cell_indices(self._bins, features) for features in terms}
        for _ in range(num_rounds):
            for features, table in tables.items():
                step = LEARNING_RATE * _fit_tree(
                    self._histogram(cells[features], table.shape), leaves
                )
                table += step
                self._add(step.take(cells[features]))
        return tables

    def most_gainful(
        self, terms: list[Features], count: int, leaves: int
    ) -> list[Features]:
        def compute_gain(features: Features) -> float:
            histogram = self._histogram(
                _cell_indices(self._bins, features), _histogram_shape(features)
            )
            return (_fit_tree(histogram, leaves) * histogram[0]).sum()

        return sorted(terms, key=compute_gain, reverse=True)[:count]

    def _add(self, step: np.ndarray | float) -> None:
        self._log_odds += step
        probability = _sigmoid(self._log_odds)
        self._derivatives = (
            self._labels - probability,
            probability * (1 - probability),
        )

    def _histogram(self, cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Return the residual and Hessian sums for each cell of a lookup table."""
        sums = [
            np.bincount(cells, weights, np.prod(shape)) for weights in self._derivatives
        ]
        return np.reshape(sums, (2, *shape))


def _fit_tree(histogram: np.ndarray, leaves: int) -> np.ndarray:
    """Fit a tree to a one- or two-feature histogram and return its values as a lookup table."""
    if histogram.ndim == 3:
        return _fit_interaction_tree(histogram)
    cumsums = np.concatenate([np.zeros((2, 1)), histogram.cumsum(axis=1)], axis=1)
    splits = np.array([0, BINS])
    candidates = np.arange(1, BINS)
    for _ in range(leaves - 1):
        upper_idx = np.searchsorted(splits, candidates)
        low = cumsums[:, splits[upper_idx - 1]]
        middle = cumsums[:, candidates]
        high = cumsums[:, splits[upper_idx]]
        gains = _gain(middle - low) + _gain(high - middle) - _gain(high - low)
        splits = np.union1d(splits, candidates[gains.argmax()])
    return np.repeat(_leaf_value(np.diff(cumsums[:, splits])), np.diff(splits))


def _fit_interaction_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split per feature, chosen jointly to capture XOR interactions."""
    cumsums = histogram.cumsum(axis=1).cumsum(axis=2)
    row_cumsums = cumsums[:, :, -1:]
    col_cumsums = cumsums[:, -1:, :]
    total = cumsums[:, -1:, -1:]
    quadrants = (
        cumsums,
        row_cumsums - cumsums,
        col_cumsums - cumsums,
        total - row_cumsums - col_cumsums + cumsums,
    )
    row_split, col_split = np.unravel_index(
        sum(map(_gain, quadrants)).argmax(), cumsums.shape[1:]
    )
    leaf_values = np.array(
        [_leaf_value(quadrant[:, row_split, col_split]) for quadrant in quadrants]
    )
    indices = np.arange(cumsums.shape[1])
    return leaf_values[2 * (indices[:, None] > row_split) + (indices > col_split)]


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return approximate quantile bin edges, each midway between adjacent distinct values."""
    distinct, counts = np.unique(column, return_counts=True)
    lower_idx = np.unique(
        np.searchsorted(counts.cumsum(), np.arange(1, BINS) * len(column) / BINS)
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _bin_values(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, values.T)
        ]
    )


def _histogram_shape(features: Features) -> tuple[int, ...]:
    return (BINS,) if len(features) == 1 else (BINS // BINS_PER_PAIR_CELL,) * 2


def _cell_indices(bins: np.ndarray, features: Features) -> np.ndarray:
    if len(features) == 1:
        return bins[features[0]]
    return np.ravel_multi_index(
        bins[list(features)] // BINS_PER_PAIR_CELL, _histogram_shape(features)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
