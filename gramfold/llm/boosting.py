"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import warnings
from typing import NamedTuple

import numpy as np

_BINS = 64


class BoostingParams(NamedTuple):
    """Hyperparameters for gradient boosting.

    A split must reduce the regularised log loss by ``min_gain``, which limits overfitting to label
    noise. Boosting stops early when a tree reduces the mean loss by less than ``tolerance``.
    """

    depth: int = 4
    learning_rate: float = 0.3
    l2: float = 1.0
    min_gain: float = 3.0
    min_leaf_rows: int = 3
    tolerance: float = 1e-4
    max_trees: int = 300


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, stored one per array row.

    Node ``n`` has children ``2n + 1`` and ``2n + 2``. Values above a node's threshold go to the
    right child. Nodes without a split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict each row's class 1 probability. Traversal is vectorised over rows and trees."""
        tree_ids = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(values), len(tree_ids)), np.intp)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                values, self.features[tree_ids, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, nodes - n_internal].sum(axis=1)
        )


def fit_boosted_trees(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit a model to a feature matrix and labels in [0, 1]. With no rows, it predicts 0.5."""
    edges = np.stack([_bin_edges(column) for column in values.T])
    bins = np.stack(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, values.T)]
    )
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    margins = np.full(len(labels), bias)
    loss, trees = _log_loss(margins, labels), []
    for _ in range(params.max_trees):
        probs = _sigmoid(margins)
        gradients = probs - labels
        hessians = probs * (1 - probs)
        features, split_bins, leaves, leaf_ids = _grow_tree(
            bins, gradients, hessians, params
        )
        trees.append((features, edges[features, split_bins], leaves))
        margins += leaves[leaf_ids]
        prev_loss, loss = loss, _log_loss(margins, labels)
        if prev_loss - loss < params.tolerance:
            break
    else:
        warnings.warn(
            f"boosting had not converged after {params.max_trees} trees", stacklevel=2
        )
    return BoostedTrees(bias, *map(np.stack, zip(*trees)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _log_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    return float((np.logaddexp(0, margins) - labels * margins).sum()) / max(
        len(labels), 1
    )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each at the midpoint of two observed values."""
    edges = np.full(_BINS, np.inf)
    distinct = np.unique(column).astype(np.float64)
    if len(distinct) > 1:
        quantiles = np.quantile(
            column, np.arange(_BINS - 1) / (_BINS - 1), method="lower"
        )
        lower_idx = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
        )
        edges[: len(lower_idx)] = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return edges


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return its split features, split bins, leaf values and each row's leaf."""
    rows = np.arange(bins.shape[1])
    nodes, levels = np.zeros(len(rows), np.intp), []
    for level in range(params.depth):
        cells = bins + nodes * _BINS
        hists = [
            _build_histograms(cells, weights, 2**level)
            for weights in (gradients, hessians, None)
        ]
        features, split_bins = _find_best_splits(np.stack(hists), params)
        levels.append((features, split_bins))
        nodes = 2 * nodes + (bins[features[nodes], rows] > split_bins[nodes])
    grad_sums, hess_sums = (
        np.bincount(nodes, w, 2**params.depth) for w in (gradients, hessians)
    )
    leaves = -params.learning_rate * grad_sums / (hess_sums + params.l2)
    return *map(np.concatenate, zip(*levels)), leaves, nodes


def _build_histograms(
    cells: np.ndarray, weights: np.ndarray | None, n_nodes: int
) -> np.ndarray:
    """Sum the weights by node, feature and bin."""
    hists = [
        np.bincount(idx, weights, n_nodes * _BINS).reshape(n_nodes, _BINS)
        for idx in cells
    ]
    return np.stack(hists, axis=1)


def _find_best_splits(
    hists: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's best feature and split bin from gradient, hessian and count histograms.

    The split bin is the last bin assigned to the left child.
    """
    left = hists.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left
    scores = [sums[0] ** 2 / (sums[1] + params.l2) / 2 for sums in (left, right, total)]
    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(is_valid, scores[0] + scores[1] - scores[2], 0).reshape(
        hists.shape[1], -1
    )
    best = np.where(
        gains.max(axis=1) > params.min_gain, gains.argmax(axis=1), _BINS - 1
    )
    return np.divmod(best, _BINS)
