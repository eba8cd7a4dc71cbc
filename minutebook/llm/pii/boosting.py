"""Gradient-boosted trees for the logistic loss, fitted on a bounded sample and applied as a SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebook.llm.logistic import sigmoid

# Features are small counts. Split thresholds stay below this value, so all larger values share the last bin.
_BINS = 64
_LEAF_PENALTY, _MIN_GAIN = 1.0, 0.1


@dataclass(frozen=True)
class Split:
    """A tree node that branches to ``low`` if the feature is at most ``limit``, else to ``high``. Leaves are floats."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to the log-odds of the positive class."""

    trees: tuple[Split | float, ...]

    @staticmethod
    def fit(
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int = 40,
        max_depth: int = 5,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit ``rounds`` trees, each a Newton step on the current ensemble's loss, scaled by ``learning_rate``."""
        binned = np.clip(features, 0, _BINS - 1)
        margins = np.zeros(len(labels))
        trees = []
        for _ in range(rounds):
            predicted = sigmoid(margins)
            trees.append(
                _grow_tree(
                    binned,
                    labels - predicted,
                    predicted * (1 - predicted),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _evaluate(trees[-1], binned)
        return BoostedTrees(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each row."""
        return sum(
            (_evaluate(tree, features) for tree in self.trees), np.zeros(len(features))
        )

    def margin(self, features_column: str) -> Column:
        """Build an expression that predicts the log-odds from a column of feature arrays."""
        margin_sql = " + ".join(map(_tree_to_sql, self.trees))
        # Bind the features to a lambda argument so they are computed once, wherever the optimizer moves this expression.
        return F.expr(f"transform(array({features_column}), x -> {margin_sql})[0]")


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    leaf_value = float(learning_rate * residual_sum / (hessian_sum + _LEAF_PENALTY))
    if max_depth == 0 or len(binned) < 2:
        return leaf_value
    low_residual, low_hessian = (
        np.array([np.bincount(column, weights, _BINS) for column in binned.T]).cumsum(
            axis=1
        )[:, :-1]
        for weights in (residuals, hessians)
    )
    gains = _leaf_gain(low_residual, low_hessian) + _leaf_gain(
        residual_sum - low_residual, hessian_sum - low_hessian
    )
    feature, threshold = map(int, np.unravel_index(gains.argmax(), gains.shape))
    if gains.max() - _leaf_gain(residual_sum, hessian_sum) < _MIN_GAIN:
        return leaf_value
    is_low = binned[:, feature] <= threshold
    children = (
        _grow_tree(
            binned[mask], residuals[mask], hessians[mask], max_depth - 1, learning_rate
        )
        for mask in (is_low, ~is_low)
    )
    return Split(feature, threshold, *children)


def _leaf_gain(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + _LEAF_PENALTY)


def _evaluate(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.limit
    return np.where(
        is_low, _evaluate(tree.low, features), _evaluate(tree.high, features)
    )


def _tree_to_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if(x[{tree.feature}] <= {tree.limit}, {_tree_to_sql(tree.low)}, {_tree_to_sql(tree.high)})"
