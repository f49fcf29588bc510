"""A binary decision tree that is fitted on a small in-memory dataset and evaluated as a Spark expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows with ``feature <= threshold`` to ``low`` and all others to ``high``."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool

# Leaves with fewer rows than this are likely to overfit, unless they cover at least 1% of the training data.
_MIN_LEAF_ROWS = 3


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_rows: float
) -> tuple[float, float]:
    """Return the lowest Gini impurity achievable by splitting on these values, and the split threshold."""
    unique_values, codes = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return np.inf, 0.0
    low_counts, low_positives = (
        np.cumsum(np.bincount(codes, weights))[:-1] for weights in (None, labels)
    )
    child_stats = (low_counts, low_positives), (
        len(labels) - low_counts,
        labels.sum() - low_positives,
    )
    impurity = sum(
        positives * (size - positives) / size for size, positives in child_stats
    )
    impurity[np.minimum(low_counts, len(labels) - low_counts) < min_leaf_rows] = np.inf
    best_index = int(np.argmin(impurity))
    return float(impurity[best_index]), float(
        unique_values[best_index : best_index + 2].mean()
    )


def fit_tree(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    max_depth: int,
) -> Tree:
    """Fit a tree by splitting greedily until leaves are pure or at ``max_depth``. Ties go to the first feature."""
    min_leaf_rows = min(_MIN_LEAF_ROWS, len(labels) / 100)

    def build_subtree(
        node_rows: np.ndarray, node_labels: np.ndarray, depth: int
    ) -> Tree:
        majority_label = bool(2 * node_labels.sum() >= len(node_labels))
        if depth == max_depth or node_labels.all() or not node_labels.any():
            return majority_label
        splits = [
            _find_best_split(column, node_labels, min_leaf_rows)
            for column in node_rows.T
        ]
        best_feature = int(np.argmin([impurity for impurity, _ in splits]))
        impurity, threshold = splits[best_feature]
        if impurity == np.inf:
            return majority_label
        is_low = node_rows[:, best_feature] <= threshold
        low, high = (
            build_subtree(node_rows[mask], node_labels[mask], depth + 1)
            for mask in (is_low, ~is_low)
        )
        return (
            low
            if low == high
            else Split(feature_names[best_feature], threshold, low, high)
        )

    return build_subtree(feature_matrix, labels, 0)


def predict_tree(tree: Tree, features: Column) -> Column:
    """Return the tree's prediction for a struct column of features."""
    if not isinstance(tree, Split):
        return F.lit(tree)
    return F.when(
        features[tree.feature] <= tree.threshold, predict_tree(tree.low, features)
    ).otherwise(predict_tree(tree.high, features))
