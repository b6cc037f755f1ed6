"""A generalised additive model with pairwise interactions for binary classification.

See Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). Cyclic boosting iterates
over the terms, fitting a shallow tree on each term's binned features only. A term's trees are summed
into one lookup table, so scoring takes one bin search and one addition per term.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to a leaf's Hessian sum to prevent large updates in leaves with few samples.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters: `cycles` rounds over the main effects, then `pair_cycles` over the top `pairs`."""

    cycles: int = 60
    pair_cycles: int = 20
    pairs: int = 6
    bins: int = 64
    pair_bins: int = 16
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A log-odds lookup `table` over one or two `features`, binned at `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index in the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Models log-odds as an `intercept` plus one lookup table value per term."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _logistic(log_odds)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to 0/1 `labels`. If either class is missing, the model predicts the smoothed label mean."""
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, [])
    state = _TrainingState(rows, labels, np.full(len(labels), intercept))
    main_effects = _init_terms(rows, 1, config.bins)
    state.boost(main_effects, config.cycles, config.learning_rate)
    interactions = sorted(
        _init_terms(rows, 2, config.pair_bins), key=state.strength, reverse=True
    )[: config.pairs]
    state.boost(interactions, config.pair_cycles, config.learning_rate)
    return AdditiveModel(intercept, [*main_effects, *interactions])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _init_terms(rows: np.ndarray, arity: int, max_bins: int) -> list[Term]:
    edges = [_bin_edges(values, max_bins) for values in rows.T]
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(range(len(edges)), arity)
    ]


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges midway between quantiles, so a gap between two clusters is split at its midpoint."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, max_bins), method="nearest")
    )
    return (quantiles[1:] + quantiles[:-1]) / 2


@dataclass
class _TrainingState:
    """Training data and the model's current `log_odds` for each row."""

    rows: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray

    def boost(self, terms: Sequence[Term], cycles: int, learning_rate: float) -> None:
        binned = [(term.table, term.cells(self.rows)) for term in terms]
        for table, cells in binned * cycles:
            step = learning_rate * _fit_tree(
                self._histogram(cells, table.shape), depth=2
            )
            table += step
            self.log_odds += step.take(cells)

    def strength(self, pair: Term) -> float:
        """Score a feature pair's interaction strength as the gain of its best four-quadrant split on the residuals."""
        cum_sums = (
            self._histogram(pair.cells(self.rows), pair.table.shape)
            .cumsum(axis=1)
            .cumsum(axis=2)
        )
        row_sums = cum_sums[:, :, -1:]
        col_sums = cum_sums[:, -1:, :]
        total = cum_sums[:, -1:, -1:]
        quadrants = (
            cum_sums,
            row_sums - cum_sums,
            col_sums - cum_sums,
            total - row_sums - col_sums + cum_sums,
        )
        return float(sum(map(_gain, quadrants)).max())

    def _histogram(self, cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Return the stacked per-cell sums of the logistic loss residuals and Hessians."""
        predicted = _logistic(self.log_odds)
        weights = (self.labels - predicted, predicted * (1 - predicted))
        return np.stack(
            [
                np.bincount(cells, weight, np.prod(shape)).reshape(shape)
                for weight in weights
            ]
        )


def _gain(sums: np.ndarray) -> np.ndarray:
    residual, hessian = sums
    return residual**2 / (hessian + _L2_PENALTY)


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree of at most `depth` levels to a histogram and return each cell's Newton step."""
    residual, hessian = sums = histogram.reshape(2, -1).sum(axis=1)
    splits = []
    for axis in range(1, histogram.ndim):
        if depth and histogram.shape[axis] > 1:
            marginal_sums = (
                np.moveaxis(histogram, axis, 1)
                .reshape(2, histogram.shape[axis], -1)
                .sum(axis=2)
            )
            left_sums = marginal_sums.cumsum(axis=1)[:, :-1]
            gains = _gain(left_sums) + _gain(sums[:, None] - left_sums)
            splits.append((gains.max(), axis, gains.argmax() + 1))
    gain, axis, split_index = max(splits, default=(0, 0, 0))
    if gain <= _gain(sums):
        return np.full(histogram.shape[1:], residual / (hessian + _L2_PENALTY))
    return np.concatenate(
        [
            _fit_tree(child, depth - 1)
            for child in np.split(histogram, [split_index], axis)
        ],
        axis - 1,
    )
