"""Sharding by extendible hashing, so that every shard fits a byte limit.

A directory indexed by the first bits of a key's hash names the shard of each row. All rows
start in one bucket; a bucket over the limit splits on the next bit, the others stay as they
are. Splitting needs only sums of bytes by hash prefix, never the rows themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import written

SHARD_BYTES = 64 * 1024 * 1024
#: Bits looked at in one pass, beyond those that equal shares of the limit would need.
SPARE_BITS = 6
HASH_BITS = 64
#: Rows of one hash that are summed up together when their bucket can't be split.
OVERFLOW_ROWS = 10_000


def _prefix(bits: int):
    """The first ``bits`` bits of ``hash`` as a string."""
    return F.substring(F.lpad(F.bin("hash"), HASH_BITS, "0"), 1, bits)


def _split(rows: DataFrame, known: int, bits: int, max_bytes: int) -> DataFrame:
    """The directory after splitting: a row per cell (prefix of ``bits`` bits) with its bucket.

    A cell's bucket is its shortest prefix, of ``known`` bits at least, whose rows fit the
    limit. A cell over the limit gets its own prefix and ``over``, with ``stuck`` when all its
    rows share one hash, so that more bits won't help.
    """
    cells = rows.groupBy(_prefix(bits).alias("cell")).agg(
        F.sum("n_bytes").alias("cell_bytes"), (F.min("hash") == F.max("hash")).alias("stuck")
    )
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(known), F.lit(bits)))).withColumn(
        "shard", F.expr("substring(cell, 1, depth)")
    )
    fits = levels.groupBy("shard").agg(F.sum("cell_bytes").alias("bytes")).where(F.col("bytes") <= max_bytes)
    return (
        levels.join(fits, "shard", "left")
        .groupBy("cell")
        .agg(
            F.min(F.when(F.col("bytes").isNotNull(), F.col("depth"))).alias("depth"),
            F.first("stuck").alias("stuck"),
        )
        .select(
            "cell",
            F.expr(f"substring(cell, 1, coalesce(depth, {bits}))").alias("shard"),
            F.col("depth").isNull().alias("over"),
            "stuck",
        )
    )


def _pages(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Overflow pages for rows that share one hash: runs of at most ``max_bytes``, a longer row alone.

    Rows are summed in chunks of ``OVERFLOW_ROWS``, the chunks' sums then give each chunk its
    start, so that no task holds all rows of a hot key. A page takes the rows that start
    within one half of the limit, which leaves room for the last of them.
    """
    half = max(max_bytes // 2, 1)
    large = F.col("n_bytes") > half
    rows = written(
        rows.withColumn("row_no", F.monotonically_increasing_id()).withColumn(
            "chunk", F.floor(F.col("row_no") / OVERFLOW_ROWS)
        ),
        "shard-overflow",
    )
    small = F.when(large, 0).otherwise(F.col("n_bytes"))
    chunks = rows.groupBy("hash", "chunk").agg(F.sum(small).alias("sum"), F.count(F.when(large, 1)).alias("n"))
    earlier = Window.partitionBy("hash").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select(
        "hash",
        "chunk",
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("large_before"),
    )
    inside = Window.partitionBy("hash", "chunk").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum(small).over(inside), F.lit(0))
    turn = F.col("large_before") + F.coalesce(F.count(F.when(large, 1)).over(inside), F.lit(0))
    page = F.when(large, -1 - turn).otherwise(F.floor(start / half))
    return rows.join(starts, ["hash", "chunk"]).withColumn("page", page.cast("long")).drop(
        "row_no", "chunk", "before", "large_before"
    )


def shards(docs: DataFrame, key: str = "doc_id", text: str = "text", max_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shard of every row, by the hash of ``key``; no shard's texts exceed ``max_bytes``.

    Returns ``key``, ``n_bytes`` (UTF-8 bytes of the text, 0 for null), ``shard`` (the hash
    bits that its rows share, empty if all rows fit one shard), ``depth`` (their number) and
    ``page``. The page is 0 except for rows that share one hash and exceed the limit
    together, such as repeated keys: no bit tells them apart, so they fill numbered overflow
    pages, and (shard, page) is then what fits. A text over half the limit has its own
    (negative) page there, and only a single text can be larger than the limit. Null keys are
    a key like any other.
    """
    columns = [key, "n_bytes", "shard", F.length("shard").alias("depth"), "page"]
    rows = written(
        docs.select(
            key,
            F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
            F.xxhash64(key).alias("hash"),
        ),
        "shard-rows",
    )
    done, known = [], 0
    while True:
        total = rows.agg(F.sum("n_bytes")).first()[0] or 0
        more = math.ceil(math.log2(max(total / max_bytes, 1))) + SPARE_BITS
        bits = min(known + more, HASH_BITS)
        directory = written(_split(rows, known, bits, max_bytes), "shard-directory")
        placed = rows.withColumn("cell", _prefix(bits)).join(directory, "cell")
        done.append(placed.where("not over").withColumn("page", F.lit(0).cast("long")).select(*columns))
        left = {bool(r["stuck"]) for r in directory.where("over").select("stuck").distinct().collect()}
        if True in left:
            done.append(_pages(placed.where("over and stuck"), max_bytes).select(*columns))
        if False not in left:
            break
        rows, known = written(placed.where("over and not stuck").select(*rows.columns), "shard-rows"), bits
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` (with unique keys) to ``path``, a folder for each shard and page of ``assigned``.

    The rows of a shard go to one task, which is safe since a shard fits its byte limit.
    """
    placed = docs.join(assigned.select(key, "shard", "page"), key)
    named = placed.withColumn("shard", F.concat(F.lit("b"), "shard"))
    named.repartition("shard", "page").write.partitionBy("shard", "page").parquet(path)
