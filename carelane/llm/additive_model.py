"""A generalised additive model with pairwise interactions (Lou, Caruana and others, KDD 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. Cyclic
boosting updates each table in turn with a shallow tree scaled by the learning rate. Interaction
pairs are selected by the gain of such a tree on the residuals of the main effects.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

# Bin counts for main effects and interactions, used for both quantile and equal-width binning.
_SINGLE_BINS = 64
_PAIR_BINS = 24
_LEARNING_RATE = 0.1
_RIDGE = 0.1


class Term:
    """A log-odds lookup ``table`` with one axis per entry in ``features``, binned by ``edges``."""

    def __init__(self, features: Sequence[int], edges: Sequence[np.ndarray]):
        self.features = tuple(features)
        self.edges = [edges[feature] for feature in features]
        self.table = np.zeros([len(bin_edges) + 1 for bin_edges in self.edges])

    def cells(self, x: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of the feature matrix ``x``."""
        axes = zip(self.features, self.edges)
        bins = [
            np.searchsorted(bin_edges, x[:, feature]) for feature, bin_edges in axes
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """An intercept and lookup tables that sum to the log-odds of label 1."""

    intercept: float
    terms: list[Term]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix ``x``."""
        log_odds = np.full(len(x), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(x))
        return _logistic(log_odds)


def fit_additive_model(
    x: np.ndarray, labels: np.ndarray, rounds: int = 60, pairs: int = 8
) -> AdditiveModel:
    """Fit the model to binary (0/1) labels. With no training rows, it always predicts 0.5."""
    n_positive = labels.sum()
    intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    features = range(x.shape[1])

    fine_edges = [_compute_bin_edges(values, _SINGLE_BINS) for values in x.T]
    main_effects = [Term([feature], fine_edges) for feature in features]
    _boost(main_effects, x, labels, log_odds, rounds)

    coarse_edges = [_compute_bin_edges(values, _PAIR_BINS) for values in x.T]
    interactions = [Term(pair, coarse_edges) for pair in combinations(features, 2)]
    interactions.sort(
        key=lambda term: -_fit_tree(term, term.cells(x), labels, log_odds).gain
    )
    _boost(interactions[:pairs], x, labels, log_odds, rounds)
    return AdditiveModel(intercept, main_effects + interactions[:pairs])


class _Tree(NamedTuple):
    values: np.ndarray
    gain: float


def _boost(
    terms: Sequence[Term],
    x: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    term_cells = [(term, term.cells(x)) for term in terms]
    for _ in range(rounds):
        for term, cells in term_cells:
            step = _LEARNING_RATE * _fit_tree(term, cells, labels, log_odds).values
            term.table += step
            log_odds += step.take(cells)


def _fit_tree(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> _Tree:
    """Fit the highest-gain tree with one split per table axis and a Newton step in each leaf."""
    predicted = _logistic(log_odds)
    shape = term.table.shape
    derivatives = (labels - predicted, predicted * (1 - predicted))
    sums = np.stack(
        [np.bincount(cells, values, term.table.size) for values in derivatives]
    )
    # Indexed by derivative, leaf, and the last bin before the split on each axis.
    sums = sums.reshape(2, 1, *shape)
    for axis in range(2, sums.ndim):
        left_sums = sums.cumsum(axis)
        sums = np.concatenate(
            [left_sums, sums.sum(axis, keepdims=True) - left_sums], axis=1
        )
    steps = sums[0] / (sums[1] + _RIDGE)
    gains = (steps * sums[0]).sum(axis=0)
    splits = np.unravel_index(gains.argmax(), shape)
    leaves = sum(
        (bins > splits[axis]) << axis for axis, bins in enumerate(np.indices(shape))
    )
    return _Tree(steps[(leaves, *splits)], gains.max())


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return quantile edges plus equal-width edges for the tails, at midpoints between values."""
    distinct = np.unique(values)
    fractions = np.linspace(0, 1, n_bins + 1)
    quantile_edges = np.quantile(values, fractions, method="lower")
    width_edges = distinct[0] + fractions * (distinct[-1] - distinct[0])
    indices = np.unique(
        np.searchsorted(distinct, [quantile_edges, width_edges], side="right") - 1
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
