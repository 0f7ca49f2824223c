"""Text quality from a sparse ensemble of rules.

Random trees over text statistics propose rules: each path from a root is a conjunction of
thresholds. A logistic regression with lasso penalty weighs the rules, most with 0, and the
rest becomes one Spark column expression, so scoring runs where the text is read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import let
from fleetwatch.llm.trees import Node, grow

#: Labelled documents that training looks at, about.
SAMPLE = 6000
TREES = 30
DEPTH = 3
MIN_ROWS = 12
PENALTY = 0.001
STEPS = 600
WHITE = r"[\x20\x09-\x0D]+"


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at. Shares are of characters or words; all are 0 for an empty text."""
    text = F.coalesce(text, F.lit(""))
    chars, words = F.greatest(F.length(text), F.lit(1)), F.split(F.trim(text), WHITE)
    lines = F.split(text, "\n")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    def distinct(parts: Column) -> Column:
        return let(parts, lambda p: F.size(F.array_distinct(p)) / F.size(p))

    return {
        "chars": F.length(text).cast("double"),
        "words": F.size(words) / chars,
        "distinct_words": distinct(words),
        "distinct_lines": distinct(lines),
        "lines": F.size(lines) / chars,
        "symbols": share(r"[!-&*+/<-@\[-`{-~]"),
        "capitals": share(r"[A-Z]"),
        "digits": share(r"[0-9]"),
        "stops": share(r"[.,;:]"),
    }


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic lies within its bounds (above the first, up to the second)."""

    bounds: tuple[tuple[int, float, float], ...]

    def rows(self, x: np.ndarray) -> np.ndarray:
        return np.all([(x[:, f] > low) & (x[:, f] <= high) for f, low, high in self.bounds], axis=0)

    def column(self, names: list[str]) -> Column:
        tests = [F.col(names[f]) > low for f, low, _ in self.bounds if low > -np.inf]
        tests += [F.col(names[f]) <= high for f, _, high in self.bounds if high < np.inf]
        return reduce(lambda a, b: a & b, tests)


@dataclass
class RuleModel:
    names: list[str]
    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        """The probability of good quality as an expression over the statistics' columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.column(self.names), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def paths(node: Node, bounds: dict[int, tuple[float, float]] | None = None) -> list[Rule]:
    """The conjunction that leads to every node below the root."""
    bounds = bounds or {}
    found = [Rule(tuple((f, *b) for f, b in sorted(bounds.items())))] if bounds else []
    if node.feature is not None:
        low, high = bounds.get(node.feature, (-np.inf, np.inf))
        found += paths(node.low, bounds | {node.feature: (low, min(high, node.threshold))})
        found += paths(node.high, bounds | {node.feature: (max(low, node.threshold), high)})
    return found


def lasso(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = STEPS) -> tuple[float, np.ndarray]:
    """Logistic regression with an absolute-value penalty, by accelerated proximal steps."""
    x = np.column_stack([np.ones(len(x)), x])
    pace = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    weights = ahead = np.zeros(x.shape[1])
    t = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-x @ ahead)) - y
        new = ahead - pace * (x.T @ error) / len(x)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - pace * penalty, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, weights = new + (before - 1) / t * (new - weights), new
    return float(weights[0]), weights[1:]


def fit(x: np.ndarray, y: np.ndarray, names: list[str], seed: int = 6) -> RuleModel:
    """Rules from random trees on resampled rows, weighted by the lasso."""
    if len(np.unique(y)) < 2:
        return RuleModel(names, float(np.sign(y.mean() - 0.5) * 4) if len(y) else 0.0, [])
    rng = np.random.default_rng(seed)
    rules: dict[Rule, None] = {}
    for _ in range(TREES):
        rows = rng.integers(0, len(y), len(y))
        tree = grow(x[rows], y[rows], DEPTH, min(MIN_ROWS, max(len(y) // 10, 1)), rng, max(x.shape[1] // 2, 1))
        rules |= dict.fromkeys(paths(tree))
    intercept, weights = lasso(np.column_stack([r.rows(x) for r in rules]).astype(float), y)
    return RuleModel(names, intercept, [(r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6])


def train(labelled: DataFrame, sample: int = SAMPLE) -> RuleModel:
    """A model from ``labelled`` (``doc_id``, ``text``, ``quality`` 0 or 1).

    Takes about ``sample`` rows, chosen by a hash of doc_id; null labels don't count. With one
    label or none, every text gets the same score. Only the statistics leave the executors.
    """
    names = list(statistics(F.col("text")))
    known = labelled.where("quality is not null")
    share = min(1.0, sample / max(known.count(), 1))
    rows = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < int(share * 2**32))
    columns = rows.select("doc_id", F.col("quality").cast("double").alias("quality"), *_named(F.col("text")))
    table = columns.toPandas().sort_values(["doc_id", "quality"])
    return fit(table[names].to_numpy(dtype=float), table["quality"].to_numpy(), names)


def _named(text: Column) -> list[Column]:
    return [value.alias(name) for name, value in statistics(text).items()]


def score(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, from its whole text alone."""
    return docs.select("doc_id", *_named(F.col("text"))).select("doc_id", model.score().alias("score"))
