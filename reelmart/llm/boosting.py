"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from reelmart.llm.arrays import sigmoid

_NUM_BINS = 256


class BoostingParams(NamedTuple):
    """Hyperparameters: tree count, max depth, learning rate, L2 penalty and min rows per leaf."""

    trees: int = 40
    depth: int = 4
    step: float = 0.3
    penalty: float = 1.0
    least_leaf_rows: int = 3


class TreeEnsemble(NamedTuple):
    """The nodes of all trees, stored in parallel arrays.

    A row goes to node ``left`` if its ``feature`` is at most ``threshold``, and to ``left + 1``
    otherwise. A leaf has an infinite threshold and points to itself, so traversal can be vectorized
    as exactly ``depth`` steps over all rows and trees.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit trees to the logistic loss using Newton boosting and histogram-based split finding.

    The predicted probability is non-decreasing in features with constraint 1 and non-increasing in
    those with -1; 0 means unconstrained. With no training rows, the model always predicts 0.5.
    """
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    thresholds = [_compute_bin_thresholds(column) for column in features.T]
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(thresholds, features.T)], np.uint8
    )
    log_odds = np.full(len(labels), bias)
    roots = []
    nodes = []
    for _ in range(params.trees):
        probability = sigmoid(log_odds)
        grad_hess = np.stack([probability - labels, probability * (1 - probability)])
        roots.append(len(nodes))
        nodes.append(None)
        stack = [(roots[-1], np.arange(len(labels)), 0, (-np.inf, np.inf))]
        while stack:
            node, rows, depth, bounds = stack.pop()
            node_grad_hess = grad_hess.take(rows, axis=1)
            split = depth < params.depth and _find_best_split(
                bins.take(rows, axis=1),
                node_grad_hess,
                monotone_constraints,
                bounds,
                params,
            )
            if not split:
                value = (
                    params.step
                    * _compute_leaf_value_and_gain(
                        *node_grad_hess.sum(axis=1), bounds, params
                    )[0]
                )
                nodes[node] = (0, np.inf, node, value)
                log_odds[rows] += value
                continue
            feature, split_bin, left_bounds, right_bounds = split
            nodes[node] = (feature, thresholds[feature][split_bin], len(nodes), 0.0)
            left_mask = bins[feature, rows] <= split_bin
            stack.append((len(nodes), rows[left_mask], depth + 1, left_bounds))
            stack.append((len(nodes) + 1, rows[~left_mask], depth + 1, right_bounds))
            nodes += [None, None]
    return TreeEnsemble(
        float(bias), params.depth, np.array(roots), *map(np.array, zip(*nodes))
    )


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Select midpoints between adjacent values, at evenly spaced ranks and in the widest gaps."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _NUM_BINS:
        return midpoints
    quantile_indices = np.linspace(
        0, len(midpoints) - 1, _NUM_BINS * 3 // 4 - 1
    ).astype(int)
    return midpoints[
        np.union1d(quantile_indices, np.argsort(np.diff(values))[-_NUM_BINS // 4 :])
    ]


def _compute_leaf_value_and_gain(
    grad_sum: np.ndarray,
    hess_sum: np.ndarray,
    bounds: tuple[float, float],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
    value = np.clip(-grad_sum / (hess_sum + params.penalty), *bounds)
    return value, -value * (grad_sum + (hess_sum + params.penalty) * value / 2)


def _find_best_split(
    bins: np.ndarray,
    grad_hess: np.ndarray,
    monotone_constraints: Sequence[int],
    bounds: tuple[float, float],
    params: BoostingParams,
) -> tuple[int, int, tuple[float, float], tuple[float, float]] | None:
    """Return the highest-gain split as (feature, last left bin, left bounds, right bounds).

    Returns None if no split reduces the loss. A split on a constrained feature must have child
    values in the required order, and bounds each subtree at their midpoint, which makes the whole
    tree monotonic.
    """
    histograms = [
        [np.bincount(feature_bins, weights, _NUM_BINS) for feature_bins in bins]
        for weights in (*grad_hess, None)
    ]
    left_sums = np.cumsum(histograms, axis=2)
    right_sums = left_sums[:, :, -1:] - left_sums
    left_value, left_gain = _compute_leaf_value_and_gain(*left_sums[:2], bounds, params)
    right_value, right_gain = _compute_leaf_value_and_gain(
        *right_sums[:2], bounds, params
    )
    is_valid = np.minimum(left_sums[2], right_sums[2]) >= max(params.least_leaf_rows, 1)
    is_valid &= (
        np.array(monotone_constraints)[:, None] * (right_value - left_value) >= 0
    )
    gains = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
    if gains.max() <= 1e-6:
        return None
    # Empty bins have equal gain; pick the middle one to maximize the margin on both sides.
    feature = int(gains.max(axis=1).argmax())
    tied_bins = np.flatnonzero(gains[feature] == gains.max())
    split_bin = int(tied_bins[len(tied_bins) // 2])
    if not monotone_constraints[feature]:
        return feature, split_bin, bounds, bounds
    midpoint = (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2
    return (
        feature,
        split_bin,
        *[(bounds[0], midpoint), (midpoint, bounds[1])][
            :: monotone_constraints[feature]
        ],
    )
