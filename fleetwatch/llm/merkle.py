"""A Merkle tree over a dataset, and proofs for all of its documents at once.

Documents are the leaves, ordered by id within their source. Every three neighbours become one
node, level by level, until a source has a single node, its subroot; the subroots form the root
in the same way. One changed character changes the root, and the siblings along a document's
path prove that the root covers it.

Proofs are made as an octopus takes hold: with many arms at once. Leaves lie in blocks. A block
knows all nodes above its own leaves, so it works out which nodes it lacks for all its proofs
together, fetches each of them once, and expands the proofs of its documents locally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import written

ARITY = 3
#: Levels that a block of leaves spans; its nodes are derived in one task.
LEVELS = 7
BLOCK = ARITY**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree of subroots; the tree of a source has a longer name.
FOREST = ""
NODES = "tree string, level int, place long, digest string"


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(size: int) -> int:
    """Levels above ``size`` leaves until one node is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def leaf(**changed: Column) -> Column:
    """The digest of a document's fields: each ``-`` if null, else its bytes' number, ``:`` and the value."""

    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` (``tree``, ``digest``) with their ``place`` in the tree by ``order``, and its ``size``.

    Rows are sorted in ranges, so a tree may be of any size. Counts of the ranges give the
    places: a row's number within its range and the rows of the tree in earlier ones.
    """
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = written(ranges.withColumn("row", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.shiftright("row", 33).alias("part")
    earlier = Window.partitionBy("tree").orderBy("part")
    runs = (
        rows.groupBy("tree", part)
        .agg(F.min("row").alias("first"), F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(earlier) - F.col("n"))
        .withColumn("size", F.sum("n").over(Window.partitionBy("tree")))
        .drop("n")
    )
    located = rows.withColumn("part", part).join(runs, ["tree", "part"])
    return located.withColumn("place", F.col("row") - F.col("first") + F.col("before")).drop("row", "part", "first", "before")


def levels_of(digests: list[str], size: int) -> list[list[str]]:
    """A block's nodes by level, its own ``digests`` first; ``size`` counts the whole tree's lowest level."""
    levels = [digests]
    for _ in range(min(LEVELS, height(size))):
        below = levels[-1]
        levels.append([digest_of("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def _rising(level: int, lowest: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Makes the nodes over a block of nodes of ``level``, from ``lowest`` levels above them on."""

    def rise(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = levels_of(block["digest"].tolist(), int(block["size"].iloc[0]))
        tree, start = block["tree"].iloc[0], int(block["place"].iloc[0])
        rows = [
            (tree, level + up, start // ARITY**up + i, digest)
            for up in range(min(lowest, len(levels) - 1), len(levels))
            for i, digest in enumerate(levels[up])
        ]
        return pd.DataFrame(rows, columns=["tree", "level", "place", "digest"])

    return rise


def nodes_above(leaves: DataFrame, whole: bool) -> DataFrame:
    """Nodes (``tree``, ``level``, ``place``, ``digest``) over ``leaves``, which have ``place`` and ``size``.

    With ``whole``, all of them, the leaves included. Without, the lowest levels are left out,
    as each block can derive them: only the top of each block and what lies above it is kept.
    """
    columns = ["tree", "place", "size", "digest"]
    base, found = leaves.select(*columns), None
    largest, level = base.agg(F.max("size")).first()[0] or 0, 0
    while True:
        # What a round starts from is known already, except for the leaves of a whole tree.
        lowest = 1 if level else 0 if whole else LEVELS
        blocks = base.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
        nodes = written(blocks.applyInPandas(_rising(level, lowest), NODES), "merkle-nodes")
        found = nodes if found is None else found.unionByName(nodes)
        largest, level = -(-largest // BLOCK), level + LEVELS
        if largest <= 1:
            return found
        sizes = base.groupBy("tree").agg(F.ceil(F.max("size") / BLOCK).alias("size")).where("size > 1")
        base = nodes.where(F.col("level") == level).join(sizes, "tree").select(*columns)


def _lacking(blocks: Iterator[pd.DataFrame], sources: int) -> Iterator[pd.DataFrame]:
    """The places of the nodes that each block needs from outside: its top's siblings on the way to the root."""
    for batch in blocks:
        rows = []
        for tree, block, size, source in zip(batch["tree"], batch["block"], batch["size"], batch["source_place"]):
            ways = [(tree, LEVELS, block, -(-size // BLOCK)), (FOREST, 0, source, sources)]
            for name, level, place, count in ways:
                while count > 1:
                    first = place // ARITY * ARITY
                    others = (p for p in range(first, min(first + ARITY, count)) if p != place)
                    rows += [(tree, block, name, level, p, p < place) for p in others]
                    # A node without siblings still gets a parent of its own.
                    if count - first == 1:
                        rows.append((tree, block, name, level, -1, False))
                    place, count, level = place // ARITY, -(-count // ARITY), level + 1
        yield pd.DataFrame(rows, columns=["tree", "block", "node_tree", "level", "place", "left"])


def _expand(leaves: pd.DataFrame, outside: pd.DataFrame, root: str) -> pd.DataFrame:
    """Every leaf's proof, from the block's own nodes and those fetched from outside."""
    leaves = leaves.sort_values("place")
    levels = levels_of(leaves["digest"].tolist(), int(leaves["size"].iloc[0]))
    # By level, what stands left and right of the path; the source's own tree comes before the forest.
    outside = outside.assign(forest=outside["node_tree"] == FOREST).sort_values(["forest", "level", "place"])
    above = [
        (forest, "".join(way["digest"][way["left"]].dropna()), "".join(way["digest"][~way["left"]].dropna()))
        for (forest, _), way in outside.groupby(["forest", "level"], sort=False)
    ]
    subroot = levels[-1][0]
    for forest, left, right in above:
        if not forest:
            subroot = digest_of(left + subroot + right)
    shared = "".join(left + right for _, left, right in above)
    rows = []
    for i, seen in enumerate(leaves["seen"]):
        own, place = [], i
        for nodes in levels[:-1]:
            first = place // ARITY * ARITY
            own.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + ARITY])))
            place //= ARITY
        for left, right in own + [way[1:] for way in above]:
            seen = digest_of(left + seen + right)
        rows.append((digest_of("".join(map("".join, own)) + shared), seen))
    proofs = pd.DataFrame(rows, columns=["proof_sha256", "folded_root"])
    return pd.DataFrame(
        {
            "doc_id": leaves["doc_id"].to_numpy(),
            "leaf": leaves["digest"].to_numpy(),
            "subroot": subroot,
            "root": root,
            "proof_sha256": proofs["proof_sha256"],
            "folded_root": proofs["folded_root"],
            "verified": proofs["folded_root"] == root,
        }
    )


def verify(docs: DataFrame, seen_text: Column | None = None) -> DataFrame:
    """A proof for every document, checked against its text as seen now.

    ``docs`` is the dataset that the tree is built over; ``seen_text`` (default: ``text``) is each
    document's text in the copy to be checked. Returns ``doc_id``, ``leaf``, ``subroot`` (of its
    source), ``root``, ``proof_sha256`` (digest of the proof's nodes from the leaf up, left to
    right), ``folded_root`` (what the seen text and the proof lead to) and ``verified`` (whether
    that is the root). Null fields are values of their own; documents without source form a
    source, the first one. Of equal ids, the one with the smaller digest comes first. An empty
    table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n"))
    seen = leaf(text=F.col("text") if seen_text is None else seen_text)
    leaves = placed(docs.select("doc_id", tree.alias("tree"), leaf().alias("digest"), seen.alias("seen")), "doc_id", "digest")
    tops = nodes_above(leaves, whole=False)
    subroots = tops.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))
    forest = placed(subroots.select(F.lit(FOREST).alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    sources = forest.count()
    nodes = tops.unionByName(nodes_above(forest, whole=True))
    top = nodes.where((F.col("tree") == FOREST) & (F.col("level") == height(sources))).first()
    root = top["digest"] if top else ""

    block = F.floor(F.col("place") / BLOCK).alias("block")
    blocks = leaves.groupBy("tree", block).agg(F.max("size").alias("size"))
    blocks = blocks.join(forest.select(F.col("name").alias("tree"), F.col("place").alias("source_place")), "tree")
    wanted = blocks.mapInPandas(
        lambda batches: _lacking(batches, sources),
        "tree string, block long, node_tree string, level int, place long, left boolean",
    )
    known = nodes.withColumnRenamed("tree", "node_tree")
    outside = wanted.join(known, ["node_tree", "level", "place"], "left")
    kind = leaves.schema["doc_id"].dataType.simpleString()
    return (
        leaves.withColumn("block", block)
        .groupBy("tree", "block")
        .cogroup(outside.groupBy("tree", "block"))
        .applyInPandas(
            lambda own, others: _expand(own, others, root),
            f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
        )
    )
