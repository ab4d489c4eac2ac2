"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds are a sum of lookup tables over the bins of one or two features. Cyclic boosting adds one
shallow tree to each table in turn, with a low learning rate so that no single feature absorbs an effect
shared by several. Interactions are ranked by the gain of their best four-quadrant split on the residuals.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from basketlens.llm.logistic import prior_log_odds, sigmoid


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. ``ridge`` is the L2 penalty, which shrinks leaves with a small Hessian sum."""

    bins: int = 128
    cycles: int = 50
    pairs: int = 6
    pair_bins: int = 16
    pair_cycles: int = 20
    step: float = 0.08
    ridge: float = 1.0


class Term(NamedTuple):
    """A lookup table with one axis per entry in ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, inputs[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: list[Term]

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return each term's contribution to each row's log-odds, relative to the training mean."""
        return np.column_stack(
            [term.table.ravel()[term.cells(inputs)] for term in self.terms]
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return sigmoid(self.intercept + self.contributions(inputs).sum(axis=1))


def fit_additive_model(
    inputs: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a main effect per feature, then the highest-gain interactions. Empty input gives an all-zero model."""
    intercept = prior_log_odds(labels)
    features = range(inputs.shape[1])
    log_odds = np.full(len(labels), intercept)
    main_effects = [
        _init_term((feature,), [_compute_bin_edges(inputs[:, feature], params.bins)])
        for feature in features
    ]
    _boost(main_effects, inputs, labels, log_odds, params.cycles, params)

    coarse_edges = [
        _compute_bin_edges(inputs[:, feature], params.pair_bins) for feature in features
    ]
    bin_indices = [
        np.searchsorted(coarse_edges[feature], inputs[:, feature])
        for feature in features
    ]
    grad_hess = _gradients_and_hessians(labels, log_odds)

    def score_pair(pair: Term) -> float:
        cell_indices = (
            bin_indices[pair.features[0]] * pair.table.shape[1]
            + bin_indices[pair.features[1]]
        )
        return _best_interaction_gain(
            _histogram(pair, cell_indices, grad_hess), params.ridge
        )

    candidates = [
        _init_term(pair, [coarse_edges[feature] for feature in pair])
        for pair in combinations(features, 2)
    ]
    interactions = sorted(
        (pair for pair in candidates if min(pair.table.shape) > 1), key=score_pair
    )[::-1][: params.pairs]
    _boost(interactions, inputs, labels, log_odds, params.pair_cycles, params)

    for term in main_effects + interactions:
        mean = term.table.ravel()[term.cells(inputs)].sum() / max(len(labels), 1)
        term.table[...] -= mean
        intercept += mean
    return AdditiveModel(float(intercept), main_effects + interactions)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return midpoints between adjacent values at evenly spaced quantiles of both the rows and the distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = np.linspace(0, 1, num_bins // 2, endpoint=False)
    lower_idx = np.union1d(
        np.searchsorted(np.cumsum(counts), quantiles * len(values)),
        (quantiles * len(distinct)).astype(int),
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    return Term(
        features, tuple(edges), np.zeros([len(axis_edges) + 1 for axis_edges in edges])
    )


def _boost(
    terms: list[Term],
    inputs: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    params: BoostingParams,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(inputs) for term in terms]
    for _ in range(cycles):
        for term, cell_indices in zip(terms, cells_by_term):
            sums = _histogram(
                term, cell_indices, _gradients_and_hessians(labels, log_odds)
            )
            tree = np.zeros(term.table.shape)
            fit_leaves = (
                _fit_interval_leaves if tree.ndim == 1 else _fit_interaction_leaves
            )
            for leaf in fit_leaves(sums, params.ridge):
                tree[leaf] = (
                    params.step
                    * sums[0][leaf].sum()
                    / (sums[1][leaf].sum() + params.ridge)
                )
            term.table[...] += tree
            log_odds += tree.ravel()[cell_indices]


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each example's log-likelihood."""
    probabilities = (1 + np.tanh(log_odds / 2)) / 2
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(
    term: Term, cell_indices: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.array(
        [
            np.bincount(cell_indices, values, term.table.size).reshape(term.table.shape)
            for values in grad_hess
        ],
        float,
    )


def _split_gain(ridge: float, *leaves: np.ndarray) -> np.ndarray:
    return sum(gradient**2 / (hessian + ridge) for gradient, hessian in leaves)


def _fit_interval_leaves(sums: np.ndarray, ridge: float, depth: int = 2) -> list[slice]:
    """Greedily fit a tree over ordered bins and return its leaves as slices."""

    def split(leaf: slice) -> list[slice]:
        if leaf.stop - leaf.start < 2:
            return [leaf]
        cumulative = np.cumsum(sums[:, leaf], axis=1)
        split_idx = (
            leaf.start
            + 1
            + int(
                _split_gain(
                    ridge, cumulative[:, :-1], cumulative[:, -1:] - cumulative[:, :-1]
                ).argmax()
            )
        )
        return [slice(leaf.start, split_idx), slice(split_idx, leaf.stop)]

    leaves = [slice(0, sums.shape[1])]
    for _ in range(depth):
        leaves = [child for leaf in leaves for child in split(leaf)]
    return leaves


def _interaction_gains(sums: np.ndarray, ridge: float) -> np.ndarray:
    """Compute the gain of splitting a table into four quadrants after each row and column."""
    cumulative = sums.cumsum(axis=1).cumsum(axis=2)
    top_left = cumulative[:, :-1, :-1]
    total = cumulative[:, -1:, -1:]
    top = cumulative[:, :-1, -1:]
    left = cumulative[:, -1:, :-1]
    return _split_gain(
        ridge, top_left, top - top_left, left - top_left, total - top - left + top_left
    )


def _best_interaction_gain(sums: np.ndarray, ridge: float) -> float:
    return float(_interaction_gains(sums, ridge).max())


def _fit_interaction_leaves(
    sums: np.ndarray, ridge: float
) -> list[tuple[slice, slice]]:
    gains = _interaction_gains(sums, ridge)
    row_split, column_split = (
        int(index) + 1 for index in np.unravel_index(gains.argmax(), gains.shape)
    )
    return [
        (rows, columns)
        for rows in np.s_[:row_split, row_split:]
        for columns in np.s_[:column_split, column_split:]
    ]
