"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``ridge`` is the L2 penalty, which shrinks the values of small leaves toward 0."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    least_leaf_rows: int = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble with all nodes stored in parallel arrays.

    A row moves from a node to ``child[node]``, or to ``child[node] + 1`` if its ``feature`` exceeds
    the ``threshold``. Leaves point to themselves and have an infinite threshold, so traversal can be
    vectorized over all rows and trees for a fixed ``depth`` steps.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``features``."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.child[nodes] + (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit an ensemble by Newton boosting on log loss, using feature quantiles as split candidates.

    Predictions are non-decreasing in features with monotonic constraint 1 and non-increasing in those
    with constraint -1. With no training examples, the model always predicts 0.5.
    """
    builder = _TreeBuilder(features, np.asarray(constraints), params)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits, roots = np.full(len(labels), prior), []
    for _ in range(params.trees):
        probs = sigmoid(logits)
        roots.append(len(builder.nodes))
        logits += builder.add_tree(probs - labels, probs * (1 - probs))
    return TreeEnsemble(
        prior, params.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


class _TreeBuilder:
    """Builds trees into a single list of ``(feature, threshold, child, value)`` nodes."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, params: BoostingParams
    ) -> None:
        self.features = features
        self.directions = constraints
        self.boosting = params
        self.nodes: list[tuple] = []
        # Bin by scaled rank to get equal-frequency bins and keep tied values in the same bin.
        ranks = np.column_stack(
            [np.searchsorted(np.sort(column), column) for column in features.T]
        )
        self.cells = ranks * _NUM_BINS // max(1, len(features)) + _NUM_BINS * np.arange(
            len(constraints)
        )

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Grow one tree and return the logit update for each row.

        After a split on a constrained feature, the midpoint of the two child values bounds both
        subtrees. This keeps the whole tree monotonic regardless of deeper splits.
        """
        updates = np.zeros(len(gradients))
        stack = [(len(self.nodes), np.arange(len(gradients)), 0, (-np.inf, np.inf))]
        self.nodes.append(())
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = depth < self.boosting.depth and self._best_split(
                rows, gradients[rows], hessians[rows], bounds
            )
            if not split:
                value, _ = self._leaf(
                    gradients[rows].sum(), hessians[rows].sum(), bounds
                )
                updates[rows] = self.boosting.learning_rate * value
                self.nodes[node] = (
                    0,
                    np.inf,
                    node,
                    self.boosting.learning_rate * value,
                )
                continue
            split_bin, midpoint = split
            feature = split_bin // _NUM_BINS
            child = len(self.nodes)
            goes_left = self.cells[rows, feature] <= split_bin
            left, right = rows[goes_left], rows[~goes_left]
            threshold = (
                self.features[left, feature].max() + self.features[right, feature].min()
            ) / 2
            self.nodes[node] = (feature, threshold, child, 0.0)
            self.nodes += [(), ()]
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                self.directions[feature]
            ]
            stack += [
                (child, left, depth + 1, child_bounds[0]),
                (child + 1, right, depth + 1, child_bounds[1]),
            ]
        return updates

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, float] | None:
        """Return the best valid split as its last left-side bin and the midpoint of its child values, or None."""
        num_features = len(self.directions)
        bins = self.cells[rows].ravel()

        def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
            return (
                np.bincount(
                    bins, np.repeat(weights, num_features), num_features * _NUM_BINS
                )
                .reshape(num_features, _NUM_BINS)
                .cumsum(axis=1)
            )

        left_count, left_grad, left_hess = map(
            cumulative_histogram, (np.ones(len(rows)), gradients, hessians)
        )
        left_value, left_loss = self._leaf(left_grad, left_hess, bounds)
        right_value, right_loss = self._leaf(
            gradients.sum() - left_grad, hessians.sum() - left_hess, bounds
        )
        gains = (
            self._leaf(gradients.sum(), hessians.sum(), bounds)[1]
            - left_loss
            - right_loss
        )
        gains[
            np.minimum(left_count, len(rows) - left_count)
            < max(1, self.boosting.least_leaf_rows)
        ] = 0
        gains[self.directions[:, None] * (right_value - left_value) < 0] = 0
        best = int(gains.argmax())
        return (
            (best, (left_value.flat[best] + right_value.flat[best]) / 2)
            if gains.flat[best] > 1e-9
            else None
        )

    def _leaf(
        self, grad_sum: np.ndarray, hess_sum: np.ndarray, bounds: tuple[float, float]
    ) -> tuple:
        """Return the optimal leaf value, clipped to ``bounds``, and the resulting change in loss."""
        regularized_hess = hess_sum + self.boosting.ridge
        value = np.clip(-grad_sum / regularized_hess, *bounds)
        return value, grad_sum * value + regularized_hess * value**2 / 2
