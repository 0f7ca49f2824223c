"""Near-duplicate vectors through an inverted multi-index.

Two independent codebooks, one for each half of the vectors, span a grid of cells, so that a few
centroids name very many cells. Each vector lies in one cell and visits those nearest to it, in
the order of the summed distances of their halves, as many as a target recall needs. Vectors
that meet in a cell are compared exactly. Copies of one vector go through the index once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.components import components, forest
from fleetwatch.llm.tables import written

SIMILARITY = 0.9
TARGET_RECALL = 0.995
#: Distinct vectors that the codebooks are fitted on at least, and those of them whose neighbours are looked for among all.
SAMPLE, QUERIES = 8192, 2048
#: Sampled vectors per centroid, so that the sample grows with the square root of the rows.
CENTROID_ROWS = 8
#: Pairs that a measured recall needs at least.
LEAST_PAIRS = 200
#: Vectors per cell that the size of the codebooks aims at.
CELL_ROWS = 64
#: The fewest cells to visit, and how many the first search for the number looks at.
MIN_VISITS, FIRST_VISITS = 4, 64
#: Stands for pairs that don't meet in the cells looked at.
NEVER = 1 << 30
#: Vectors of one side that are compared in one task.
BLOCK_ROWS = 2048
#: Numbers in one table of distances to cells.
TABLE_SIZE = 1 << 21


@dataclass
class MultiIndex:
    """Centroids of both halves and the number of cells that each vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = MIN_VISITS

    def nearest(self, unit: np.ndarray, visits: int | None = None) -> np.ndarray:
        """The nearest cells of each unit vector, nearest first.

        Cells come in the order of the sum of two sorted lists of distances. The n-th sum
        can only be one whose places in the lists, from 1, multiply to n at most, so a short
        table of places holds all cells to visit.
        """
        visits = min(visits or self.visits, len(self.first) * len(self.second))
        rows = max(TABLE_SIZE // (visits * (1 + visits.bit_length())), 1)
        if len(unit) > rows:
            return np.concatenate([self.nearest(unit[i : i + rows], visits) for i in range(0, len(unit), rows)])
        half = unit.shape[1] // 2
        ranked = []
        for part, book in ((unit[:, :half], self.first), (unit[:, half:], self.second)):
            distance = (book**2).sum(axis=1) - 2 * part @ book.T
            order = np.argsort(distance, axis=1, kind="stable")[:, :visits]
            ranked.append((order, np.take_along_axis(distance, order, axis=1)))
        (a, a_far), (b, b_far) = ranked
        places = [(i, j) for i in range(a.shape[1]) for j in range(min(visits // (i + 1), b.shape[1]))]
        i, j = np.array(places).T
        chosen = np.argsort(a_far[:, i] + b_far[:, j], axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(a[:, i] * len(self.second) + b[:, j], chosen, axis=1)


def unit_vectors(vectors: list | pd.Series) -> np.ndarray:
    rows = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    # Scaled first, so that squares of very large or small numbers stay finite.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centroids(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """A codebook by k-means."""
    book = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        owner = ((book**2).sum(axis=1) - 2 * points @ book.T).argmin(axis=1)
        size = np.bincount(owner, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, owner, points)
        book = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], book)
    return book


def book_size(rows: int) -> int:
    """Centroids of each half for ``rows`` vectors."""
    return max(math.isqrt(rows // CELL_ROWS), 2)


def fit(unit: np.ndarray, rows: int, seed: int = 5) -> MultiIndex:
    """An index for ``rows`` vectors, with codebooks from a sample of them."""
    rng, half, k = np.random.default_rng(seed), unit.shape[1] // 2, book_size(rows)
    return MultiIndex(centroids(unit[:, :half], k, rng), centroids(unit[:, half:], k, rng))


def visits_to_meet(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many cells the vectors of each pair must visit until one reaches the other's own cell."""
    either = (x == y[:, :1]) | (y == x[:, :1])
    return np.where(either.any(axis=1), either.argmax(axis=1) + 1, NEVER)


def _neighbours(
    distinct: DataFrame, index: MultiIndex, ids: np.ndarray, unit: np.ndarray, similarity: float, limit: int
) -> pd.DataFrame:
    """The ``visits`` to meet that some query vectors need for their ``n`` neighbours among all rows."""
    shared = distinct.sparkSession.sparkContext.broadcast((index, ids, unit.astype(np.float32), index.nearest(unit, limit)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, ids, queries, cells = shared.value
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[start : start + BLOCK_ROWS]
                rows = unit_vectors(part["embedding"])
                x, q = np.nonzero(rows.astype(np.float32) @ queries.T >= similarity)
                other = part["vec_id"].to_numpy()[x] != ids[q]
                x, q = x[other], q[other]
                near, place = np.unique(x, return_inverse=True)
                if len(near):
                    own = index.nearest(rows[near], limit)
                    # In slices, as each row of a large group is near many queries.
                    needed = [visits_to_meet(own[place[i : i + 65536]], cells[q[i : i + 65536]]) for i in range(0, len(q), 65536)]
                    found = pd.DataFrame({"query": ids[q], "visits": np.concatenate(needed)})
                    yield found.groupby(["query", "visits"]).size().reset_index(name="n")

    found = distinct.select("vec_id", "embedding").mapInPandas(run, "query long, visits long, n long")
    return found.groupBy("query", "visits").agg(F.sum("n").alias("n")).toPandas()


def _reaching(needed: np.ndarray, weight: np.ndarray) -> int:
    """The visits at which pairs of ``TARGET_RECALL`` of the weight have met."""
    order = np.argsort(needed, kind="stable")
    met = np.cumsum(weight[order])
    return int(needed[order][min(np.searchsorted(met, TARGET_RECALL * met[-1]), len(met) - 1)])


def visits_for_recall(
    found: pd.DataFrame, index: MultiIndex, unit: np.ndarray, similarity: float, limit: int, seed: int = 5
) -> int | None:
    """The visits that reach ``TARGET_RECALL`` of the neighbours found, or None if ``limit`` visits don't.

    They must do so over all neighbours and over the mean vector, which keeps a large group from
    speaking for all others. Twice the number guards against what the queries lack. Where
    neighbours are too rare to measure by, made ones at the lowest similarity count too. These
    are the hardest to meet, so their number needs no guard.
    """
    reached = [MIN_VISITS]
    if len(found):
        needed, n = found["visits"].to_numpy(), found["n"].to_numpy(dtype=float)
        share = n / found.groupby("query")["n"].transform("sum").to_numpy(dtype=float)
        reached += [2 * _reaching(needed, weight) for weight in (n, share)]
    if found["query"].nunique() < LEAST_PAIRS:
        start = np.resize(unit, (LEAST_PAIRS, unit.shape[1]))
        aside = np.random.default_rng(seed).normal(size=start.shape)
        aside -= (aside * start).sum(axis=1, keepdims=True) * start
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        made = similarity * start + math.sqrt(max(1 - similarity**2, 0)) * aside
        needed = visits_to_meet(index.nearest(start, limit), index.nearest(made, limit))
        reached.append(_reaching(needed, np.ones(len(needed))))
    return None if max(reached) >= NEVER else min(max(reached), len(index.first) * len(index.second))


def compare(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Compare the visitors of a cell with its residents.

    Gives each vector the number of vectors it links with, copies counted, and for its
    component one link, so that a large group of similar vectors costs no list of its pairs.
    Two vectors that visit each other's cells count in the cell of the lower number.
    """
    homes, guests = rows[rows["resident"]], rows[~rows["resident"]]
    if not len(homes) or not len(guests):
        return pd.DataFrame({"vec_id": [], "n": [], "linked": []}).astype("int64")
    home_id, guest_id = homes["vec_id"].to_numpy(), guests["vec_id"].to_numpy()
    at, guest_home = rows["cell"].iloc[0], guests["home"].to_numpy()
    near = unit_vectors(guests["embedding"]) @ unit_vectors(homes["embedding"]).T >= similarity
    g, h = np.nonzero(near)
    home_visits = np.stack(homes["visits"].to_numpy())
    mutual = (home_visits[h] == guest_home[g, None]).any(axis=1)
    counts = np.where(guest_home[g] == at, guest_id[g] < home_id[h], ~mutual | (at < guest_home[g]))
    g, h = g[counts], h[counts]
    if not len(g):
        return pd.DataFrame({"vec_id": [], "n": [], "linked": []}).astype("int64")
    n_guest = np.bincount(g, homes["copies"].to_numpy()[h], len(guests)).astype(np.int64)
    n_home = np.bincount(h, guests["copies"].to_numpy()[g], len(homes)).astype(np.int64)
    node, least = forest(guest_id[g], home_id[h])
    ids = np.concatenate([guest_id, home_id, node])
    n = np.concatenate([n_guest, n_home, np.zeros(len(node), dtype=np.int64)])
    linked = np.concatenate([guest_id, home_id, least])
    used = (n > 0) | (ids != linked)
    return pd.DataFrame({"vec_id": ids[used], "n": n[used], "linked": linked[used]})


def _in_cells(distinct: DataFrame, index: MultiIndex) -> DataFrame:
    """Each vector with the cells it visits; the first of them is its own."""
    shared = distinct.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[start : start + BLOCK_ROWS]
                visits = shared.value.nearest(unit_vectors(part["embedding"]))
                yield part.assign(home=visits[:, 0], visits=list(visits))

    columns = distinct.select("vec_id", "embedding", "copies")
    return columns.mapInPandas(run, "vec_id long, embedding array<float>, copies long, home long, visits array<long>")


def _meetings(placed: DataFrame) -> DataFrame:
    """Residents and visitors of each cell, in blocks, so that many tasks share a crowded cell."""
    here = placed.withColumn("cell", F.explode("visits")).withColumn("at_home", F.col("cell") == F.col("home"))
    sizes = here.groupBy("cell").agg(F.count_if("at_home").alias("homes"), F.count("*").alias("guests")).where("homes > 0")
    blocks = [F.ceil(F.col(c) / BLOCK_ROWS) for c in ("homes", "guests")]
    sized = here.join(sizes, "cell").withColumn("i", F.pmod(F.xxhash64("vec_id"), blocks[0])).withColumn(
        "j", F.pmod(F.xxhash64("vec_id", F.lit(1)), blocks[1])
    )
    columns = ["cell", "vec_id", "embedding", "copies", "home"]
    guests = sized.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), blocks[0] - 1)))
    homes = sized.where("at_home").withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), blocks[1] - 1)))
    # Only residents need their list of cells, and there are many more visitors.
    none = F.lit(None).cast("array<long>").alias("visits")
    return guests.select(*columns, none, "i", "j", F.lit(False).alias("resident")).unionByName(
        homes.select(*columns, "visits", "i", "j", F.lit(True).alias("resident"))
    )


def _links(distinct: DataFrame, rows: int, similarity: float) -> DataFrame:
    """What ``compare`` finds among ``rows`` distinct vectors of one length."""
    size = max(SAMPLE, CENTROID_ROWS * book_size(rows))
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(size).select("vec_id", "embedding").toPandas()
    unit = unit_vectors(sample["embedding"])
    index, limit, visits = fit(unit, rows), FIRST_VISITS, None
    ids, queries = sample["vec_id"].to_numpy()[:QUERIES], unit[:QUERIES]
    while visits is None:
        # All pairs meet once the limit reaches the number of cells.
        found = _neighbours(distinct, index, ids, queries, similarity, limit)
        visits, limit = visits_for_recall(found, index, queries, similarity, limit), 4 * limit
    index.visits = visits
    met = _meetings(written(_in_cells(distinct, index), "vectors-cells"))
    return written(
        met.groupBy("cell", "i", "j").applyInPandas(lambda g: compare(g, similarity), "vec_id long, n long, linked long"),
        "vectors-links",
    )


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Links join vectors (``embedding``) whose cosine is ``similarity`` or more, in double
    precision. ``component_id`` is the smallest vec_id that links reach, and ``kept`` is true
    for that vector. Null, empty and zero vectors and those with null or non-finite numbers link
    with nothing. Vectors link only with others of their length; each length has its own index.
    """
    ids = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = ids.where(sound & F.exists("embedding", lambda x: x != 0))
    distinct = written(
        rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors-distinct"
    )
    lengths = distinct.groupBy(F.size("embedding").alias("length")).count().orderBy("length").collect()
    found = distinct.select("vec_id", F.lit(0).cast("long").alias("n"), F.col("vec_id").alias("linked")).limit(0)
    for length, rows in lengths:
        if rows > 1:
            found = found.unionByName(_links(distinct.where(F.size("embedding") == length), rows, similarity))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    joined = components(found.select(F.col("vec_id").alias("u"), F.col("linked").alias("v")))
    classes = distinct.join(links, "vec_id", "left").join(joined.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "embedding",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    return (
        ids.join(classes, "embedding", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
