"""Outages with one cause: silences that begin and end at nearly the same times.

Thousands of streams may fall silent with one cable, so silences aren't compared pair by pair.
They meet in blocks by length and beginning. A block links its silences with few links, and the
links of all blocks are followed across the fleet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.session import settled

#: Two silences are linked if the time between their beginnings and the time between their ends
#: make up at most a fifth of the time from the earlier beginning to the later end.
PARTS = 5
#: The longer of two linked silences is at most this many times as long as the shorter one.
RATIO = PARTS / (PARTS - 1)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``group``, the least id that the links (``a``, ``b``) lead to, for every id in them."""
    both = settled(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    groups = settled(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("group")))
    while True:
        reached = both.join(groups, F.col("b") == F.col("id")).groupBy("a").agg(F.min("group").alias("near"))
        nearer = groups.join(reached, F.col("id") == F.col("a")).select("id", "group", F.least("group", "near").alias("near"))
        # Following the group's own group halves the way that is left.
        onward = groups.select(F.col("id").alias("via"), F.col("group").alias("onward"))
        moved = settled(
            nearer.join(onward, F.col("near") == F.col("via")).select("id", "group", F.least("near", "onward").alias("next"))
        )
        groups = moved.select("id", F.col("next").alias("group"))
        if moved.where("next < group").isEmpty():
            return groups


def block_groups(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each interval the number of its group, by links within these intervals.

    Intervals that differ by little are linked for certain and form a cell. Two cells whose
    extremes leave it open are compared interval by interval until one link is found.
    """
    width = max(int((end - start).min()) // (2 * PARTS), 1)
    cells, cell = np.unique(np.stack([start // width, end // width]), axis=1, return_inverse=True)
    n, cell = cells.shape[1], cell.ravel()
    low, high = np.full((2, n), np.iinfo(np.int64).max), np.full((2, n), np.iinfo(np.int64).min)
    for side, values in enumerate((start, end)):
        np.minimum.at(low[side], cell, values)
        np.maximum.at(high[side], cell, values)
    apart = np.maximum(low[:, :, None], low[:, None]) - np.minimum(high[:, :, None], high[:, None])
    reach = np.maximum(high[:, :, None], high[:, None]) - np.minimum(low[:, :, None], low[:, None])
    longest = np.maximum(high[1][:, None], high[1]) - np.minimum(low[0][:, None], low[0])
    shortest = np.maximum(low[1][:, None], low[1]) - np.minimum(high[0][:, None], high[0])
    certain = PARTS * reach.sum(axis=0) <= shortest
    possible = PARTS * np.maximum(apart, 0).sum(axis=0) <= longest

    group = np.arange(n)

    def join(a: int, b: int) -> None:
        group[group == max(group[a], group[b])] = min(group[a], group[b])

    for a, b in np.argwhere(np.triu(certain, 1)):
        join(a, b)
    members = np.split(np.argsort(cell, kind="stable"), np.cumsum(np.bincount(cell))[:-1])
    for a, b in np.argwhere(np.triu(possible & ~certain, 1)):
        if group[a] != group[b] and any(
            (PARTS * (np.abs(start[i] - start[members[b]]) + np.abs(end[i] - end[members[b]]))
             <= np.maximum(end[i], end[members[b]]) - np.minimum(start[i], start[members[b]])).any()
            for i in members[a]
        ):
            join(a, b)
    return group[cell]


def common_causes(silences: DataFrame) -> DataFrame:
    """Silences (``id``, ``from_s``, ``to_s``) that are linked to others, with their ``group``."""
    size = F.floor(F.log(F.col("to_s") - F.col("from_s")) / F.log(F.lit(RATIO)))
    width = F.ceil(F.pow(F.lit(RATIO), F.col("size") + 1))
    place = F.floor(F.col("from_s") / width)
    blocks = (
        silences.select("id", "from_s", "to_s", F.explode(F.array(size, size + 1)).alias("size"))
        .withColumn("place", F.explode(F.array(place, place + 1)))
    )

    def links(block: pd.DataFrame) -> pd.DataFrame:
        """Each silence linked to the least id of its group in the block."""
        groups = pd.Series(block_groups(block["from_s"].to_numpy(), block["to_s"].to_numpy()), index=block.index)
        least = block["id"].groupby(groups).transform("min")
        return pd.DataFrame({"a": block["id"], "b": least})[block["id"] != least]

    found = blocks.groupBy("size", "place").applyInPandas(links, "a long, b long")
    return silences.join(components(found), "id")
