"""A trie of conversations by their first turns, to find what many of them share.

Each node is a distinct beginning of some conversations. Training or serving can compute a
shared beginning once; the trie says which ones are worth it.

Most turns of most conversations are shared with no other. A count-min sketch of all beginnings
finds them: it never counts too low, so an estimate of one proves that a beginning occurs once.
All beyond it occurs once too, and those nodes are made on the spot. Only beginnings that may be
shared are shuffled and grouped exactly, by 128-bit digests, without texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import written

#: Counters of the sketch for each beginning, and the most there are in one of its two rows. A
#: counter only tells none, one and more, which takes two bits. If a table has more beginnings
#: than counters, more of them are grouped exactly.
COUNTERS_EACH = 8
MAX_COUNTERS = 2**25
SEGMENT = 2**15
NODE = ["depth", "a", "b"]
WORD = r"[^\x20\x09-\x0D]+"


def turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), two digests ``x`` and ``y``, and the number of ``words`` of every turn.

    Turns stand in the order of ``turn``, null first; those with the same one in that of role and
    the beginning of the text. Null roles and texts count as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = conversations.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.substring(text, 1, 64).alias("start"),
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit("y"), text, role).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "start", "x", "y")
    return narrow.select("conv_id", F.row_number().over(order).alias("place"), "x", "y", "words")


def beginnings(rows: DataFrame) -> DataFrame:
    """Every beginning of every conversation, the empty one too, from its turns in order.

    ``rows`` has ``conv_id``, ``place``, ``x``, ``y`` and ``words``; a row of place 0 stands for no
    turn, and each conversation has one. The digest ``a``, ``b`` of a beginning combines those of
    its turns with their places; ``parent_a``, ``parent_b`` is that of the one before, ``length``
    the number of turns of the whole conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("place")
    numbered = rows.withColumn("depth", F.row_number().over(order) - 1)

    def digest(turn: str) -> Column:
        return F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64("depth", turn)).otherwise(0)).over(order)

    return (
        numbered.withColumn("a", digest("x"))
        .withColumn("b", digest("y"))
        .withColumn("parent_a", F.lag("a").over(order))
        .withColumn("parent_b", F.lag("b").over(order))
        .withColumn("length", F.max("depth").over(Window.partitionBy("conv_id")))
        .select("conv_id", "depth", "length", "words", "a", "b", "parent_a", "parent_b")
    )


def _cells(batch: pa.RecordBatch, names: tuple[str, str], counters: int) -> list[np.ndarray]:
    """The counter of each row in either row of the sketch; digests are even enough to be used as they are."""
    return [batch.column(n).fill_null(0).to_numpy(zero_copy_only=False) & (counters - 1) for n in names]


def _merge(one: np.ndarray, many: np.ndarray, other_one: np.ndarray, other_many: np.ndarray) -> None:
    """Add the counts of another part: ``one`` tells counters that aren't zero, ``many`` those above one."""
    many |= other_many | (one & other_one)
    one |= other_one


def sketch(rows: DataFrame, counters: int) -> np.ndarray:
    """Which counters of the two rows hold more than one beginning."""
    n_segments = max(counters // SEGMENT, 1)
    size = counters // n_segments

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, many = np.zeros((2, 2, counters), dtype=bool)
        for batch in batches:
            for row, cells in enumerate(_cells(batch, ("a", "b"), counters)):
                found, n = np.unique(cells, return_counts=True)
                many[row, found[one[row, found] | (n > 1)]] = True
                one[row, found] = True
        used = np.flatnonzero(one.reshape(-1, size).any(axis=1))
        for at in np.array_split(used, -(-len(used) // 1024)) if len(used) else ():
            parts = [[np.packbits(bits.reshape(-1, size)[i]).tobytes() for i in at] for bits in (one, many)]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), *(pa.array(p, pa.binary()) for p in parts)], ["segment", "one", "many"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for segment, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                bits = [np.frombuffer(p, dtype=np.uint8) for p in parts]
                if segment in merged:
                    _merge(*merged[segment], *bits)
                else:
                    merged[segment] = [b.copy() for b in bits]
        for segment, (_, many) in merged.items():
            yield pa.RecordBatch.from_pydict({"segment": [segment], "many": [many.tobytes()]})

    parts = rows.select("a", "b").mapInArrow(count, "segment long, one binary, many binary")
    result = np.zeros((2 * n_segments, size), dtype=bool)
    for segment, many in parts.repartition("segment").mapInArrow(merge, "segment long, many binary").collect():
        result[segment] = np.unpackbits(np.frombuffer(many, dtype=np.uint8), count=size)
    return np.packbits(result.reshape(2, counters), axis=1)


def screened(rows: DataFrame) -> DataFrame:
    """``rows`` with ``open`` and ``parent_open``: whether a beginning, and the one before, may be shared."""
    n = rows.count()
    counters = min(max(1 << (COUNTERS_EACH * n).bit_length(), SEGMENT), MAX_COUNTERS)
    known = rows.sparkSession.sparkContext.broadcast(sketch(rows, counters))

    def test(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = []
            for names in (("a", "b"), ("parent_a", "parent_b")):
                bits = [
                    (row[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1
                    for row, cells in zip(known.value, _cells(batch, names, counters))
                ]
                answers.append(pa.array((bits[0] & bits[1]).astype(bool)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *answers], [*batch.schema.names, "open", "parent_open"])

    # The empty beginning has no parent; it is the root, whatever the sketch says.
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(test, f"{columns}, open boolean, parent_open boolean").withColumn(
        "open", F.col("open") | (F.col("depth") == 0)
    ).withColumn("parent_open", F.col("parent_open") | (F.col("depth") <= 1))


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids that end there, ascending and comma-joined.

    The ids of a node pass through one task, as a digest can't be made in parts, but as a stream.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                dict(zip([*NODE, "ends_sha256"], ([v] for v in (*node, digest.hexdigest())))),
                schema=pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]),
            )

        for batch in batches:
            for *at, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if at != node:
                    if node:
                        yield finished()
                    node, digest = at, sha256(str(conv_id).encode())
                else:
                    digest.update(f",{conv_id}".encode())
        if node:
            yield finished()

    ordered = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(run, "depth int, a long, b long, ends_sha256 string")


def trie(begun: DataFrame) -> DataFrame:
    """Every node of the trie over ``beginnings``.

    Returns ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id`` (of the node
    before; null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or
    below it), ``saved_tokens`` (words at or below it that needn't be computed again) and
    ``ends_sha256`` (digest of the ids that end there). No conversations give no nodes.
    """
    rows = written(screened(begun), "trie-beginnings")
    nobody = sha256(b"").hexdigest()
    ends_here = F.col("depth") == F.col("length")
    single = rows.where("not open and not parent_open").select(
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        (~ends_here).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(ends_here, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nobody).alias("ends_sha256"),
    )

    maybe = rows.where("open or parent_open").select("conv_id", *NODE, "length", "words")
    exact = maybe.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), (F.max("length") == F.col("depth")).alias("childless")
    )
    # Each node belongs to its smallest conversation, so what lies below a node can be summed
    # over its conversations without counting any node twice.
    path = Window.partitionBy("conv_id").orderBy("depth")
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    owns = F.col("owner") == F.col("conv_id")
    last_row = F.lead("depth").over(path).isNull()
    # A path that goes on outside these rows ends in a leaf of its own.
    leaf = (last_row & (F.col("depth") < F.col("length"))) | (owns & F.col("childless"))
    members = (
        maybe.join(exact, NODE)
        .withColumn("parent", F.lag("owner").over(path))
        .withColumn("child", F.coalesce(F.lead(owns.cast("long")).over(path), (F.col("depth") < F.col("length")).cast("long")))
        .withColumn("leaf", leaf.cast("long"))
        .withColumn("leaves", F.sum("leaf").over(below))
        .withColumn("saved", F.sum(F.when(owns, (F.col("n_convs") - 1) * F.col("words")).otherwise(0)).over(below))
    )
    nodes = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.when(owns, F.col("parent"))).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    shared = nodes.join(_digests_of_ends(maybe.where(ends_here)), NODE, "left")
    return single.unionByName(shared.drop("a", "b").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nobody))))
