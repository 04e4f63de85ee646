"""A small classification tree (CART with Gini impurity) that Spark runs as a CASE expression."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """An internal node. Rows with ``feature <= threshold`` go to ``low``, the rest to ``high``."""

    feature: str
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    leading: Collection[str] = (),
) -> Tree:
    """Fit a tree on in-memory data, splitting on non-constant ``leading`` features first.

    Ties between splits resolve to the earlier feature. A tied leaf predicts True.
    """
    can_split = max_depth and 0 < labels.sum() < len(labels)
    candidates = [
        name for name, values in features.items() if can_split and np.ptp(values)
    ]
    if not candidates:
        return bool(2 * labels.sum() >= len(labels))
    splits = {name: _find_best_split(features[name], labels) for name in candidates}
    name = min(candidates, key=lambda name: (name not in leading, splits[name][0]))
    _, threshold = splits[name]

    def fit_subtree(mask: np.ndarray) -> Tree:
        subset = {feature: values[mask] for feature, values in features.items()}
        return fit_tree(subset, labels[mask], max_depth - 1, leading)

    low = fit_subtree(features[name] <= threshold)
    high = fit_subtree(features[name] > threshold)
    return low if low == high else Split(name, threshold, low, high)


def predict_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as an expression over the given feature columns."""
    if isinstance(tree, bool):
        return F.lit(tree)
    low = predict_tree(tree.low, features)
    high = predict_tree(tree.high, features)
    return F.when(features[tree.feature] <= tree.threshold, low).otherwise(high)


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the impurity and threshold of the lowest-impurity split on one feature."""
    distinct, inverse = np.unique(values, return_inverse=True)
    n_low = np.cumsum(np.bincount(inverse))[:-1]
    n_low_true = np.cumsum(np.bincount(inverse, labels))[:-1]
    n_high = len(labels) - n_low
    n_high_true = labels.sum() - n_low_true
    impurity = n_low_true * (1 - n_low_true / n_low) + n_high_true * (
        1 - n_high_true / n_high
    )
    best_index = impurity.argmin()
    return round(float(impurity[best_index]), 9), float(
        distinct[best_index : best_index + 2].mean()
    )
