"""Gradient-boosted trees over integer features, with inference compiled to a single SQL expression.

Trees are trained on the logistic loss with second-order gains (Chen and Guestrin, "XGBoost: A scalable tree boosting
system", 2016), from a bounded table of distinct examples and their counts.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.calibration import sigmoid

N_TREES, MAX_DEPTH, LEARNING_RATE = 30, 4, 0.4

# L2 regularization on leaf values, and the minimum gain required to split a node.
RIDGE, MIN_GAIN = 1.0, 1.0


class Split(NamedTuple):
    """A tree node that routes rows with ``feature`` <= ``bound`` to ``low``. Each child is a split or a leaf margin."""

    feature: int
    bound: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[Tree]:
    trees, margins = [], np.zeros(len(labels))
    for _ in range(N_TREES):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features,
                counts * (probs - labels),
                counts * probs * (1 - probs),
                MAX_DEPTH,
            )
        )
        margins += predict_margins(trees[-1:], features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.bound,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_sql(trees: list[Tree], features_sql: str) -> str:
    """Build the SQL equivalent of ``predict_margins`` for one row, given the SQL expression for its feature array."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        return f"if({features_sql}[{tree.feature}] <= {tree.bound}, {to_sql(tree.low)}, {to_sql(tree.high)})"

    return " + ".join(map(to_sql, trees))


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_gain, best_split = MIN_GAIN, None
    for feature in range(features.shape[1] if depth and len(features) else 0):
        bounds, bin_indices = np.unique(features[:, feature], return_inverse=True)
        grad_low = np.bincount(bin_indices, gradients).cumsum()
        hess_low = np.bincount(bin_indices, hessians).cumsum()
        gains = grad_low**2 / (hess_low + RIDGE) + (grad_sum - grad_low) ** 2 / (
            hess_sum - hess_low + RIDGE
        )
        gains -= grad_sum**2 / (hess_sum + RIDGE)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(bounds[gains.argmax()]))
    if best_split is None:
        return float(-LEARNING_RATE * grad_sum / (hess_sum + RIDGE))
    is_low = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(features[mask], gradients[mask], hessians[mask], depth - 1)
            for mask in (is_low, ~is_low)
        ),
    )
