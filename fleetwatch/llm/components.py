"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import written


def forest(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the links ``x[i]``-``y[i]`` connect: each node and the least of its group."""
    nodes, ends = np.unique(np.concatenate([x, y]), return_inverse=True)
    a, b = ends[: len(x)], ends[len(x) :]
    least = np.arange(len(nodes))
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        np.minimum.at(new, b, least[a])
        new = new[new]
        if (new == least).all():
            return nodes, nodes[least]
        least = new


def _minima(edges: DataFrame, include_self: bool) -> DataFrame:
    """The smallest neighbour of each ``u``, or ``u`` itself if that is smaller and counts."""
    least = F.min("v")
    return edges.groupBy("u").agg((F.least("u", least) if include_self else least).alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``edges`` (``u``, ``v``).

    Alternates two steps until nothing changes. The first hangs every larger neighbour of a
    node on the node's smallest neighbour, the second every smaller one and the node itself.
    Both keep the components, and the graph becomes a star around each smallest id after
    about as many rounds as the logarithm of its size. Minima are partly aggregated before
    the shuffle, and the joins that use them can split a hub's edges.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges, seen = written(edges, "component-edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_minima(both, True), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.join(_minima(large, False), "u").select("u", "v", "m")
        hung = small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = written(hung.select("e.*").where("u != v").distinct(), "component-edges")
