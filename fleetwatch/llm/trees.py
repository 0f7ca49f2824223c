"""Small decision trees, grown in numpy on a bounded table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Node:
    """A leaf (no ``feature``), or a split: rows with ``feature <= threshold`` go to ``low``."""

    value: float
    feature: int | None = None
    threshold: float = 0.0
    low: Node | None = None
    high: Node | None = None


def best_split(x: np.ndarray, y: np.ndarray, features: np.ndarray, min_rows: int) -> tuple[int, float] | None:
    """The split that lowers the squared error most; the first of equal ones."""
    best, found = 1e-9 + y.sum() ** 2 / len(y), None
    for f in features:
        order = np.argsort(x[:, f], kind="stable")
        values, left = x[order, f], np.cumsum(y[order])[:-1]
        n = np.arange(1, len(y))
        gain = left**2 / n + (left[-1:] + y[order[-1]] - left) ** 2 / (len(y) - n)
        gain[(values[1:] <= values[:-1]) | (n < min_rows) | (len(y) - n < min_rows)] = -1
        if len(gain) and gain.max() > best:
            i = int(gain.argmax())
            best, found = gain[i], (int(f), float((values[i] + values[i + 1]) / 2))
    return found


def grow(
    x: np.ndarray,
    y: np.ndarray,
    depth: int,
    min_rows: int = 1,
    rng: np.random.Generator | None = None,
    tried: int | None = None,
) -> Node:
    """A regression tree of ``y`` on ``x``; with ``rng``, each split looks at ``tried`` random features."""
    node = Node(float(y.mean()))
    features = np.arange(x.shape[1]) if rng is None else rng.choice(x.shape[1], tried, replace=False)
    if depth and len(y) >= 2 * min_rows and (split := best_split(x, y, features, min_rows)):
        node.feature, node.threshold = split
        low = x[:, node.feature] <= node.threshold
        node.low = grow(x[low], y[low], depth - 1, min_rows, rng, tried)
        node.high = grow(x[~low], y[~low], depth - 1, min_rows, rng, tried)
    return node


def predict(node: Node, x: np.ndarray) -> np.ndarray:
    """The leaf value of every row."""
    if node.feature is None:
        return np.full(len(x), node.value)
    low = x[:, node.feature] <= node.threshold
    result = np.empty(len(x))
    result[low], result[~low] = predict(node.low, x[low]), predict(node.high, x[~low])
    return result
