"""Near-duplicate documents: banded MinHash, odd sketches and exact confirmation.

Each document becomes a set of hashed word shingles. Documents with equal sets form a class,
and only one of each class goes on. Bands of MinHash values put similar documents into common
buckets. The MinHash values are also folded into a parity bitmap, the odd sketch; the bits in
which two sketches differ tell high similarities apart well enough to drop most false
candidates, and full sets confirm the rest.

Buckets may hold very many documents, so pairs are tried in two rounds. First each document
meets the smallest one of its buckets, which joins most groups of copies. The second round looks
at documents that have a like sketch in one of their buckets, but in another component. They
are compared on full sets, cluster by cluster and block by block, and only links that connect
something leave a block. So no group ever becomes a list of its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.batches import sliced
from fleetwatch.llm.components import components, forest
from fleetwatch.llm.tables import written

SHINGLE_WORDS = 5
#: Two sets are similar if 100 times their intersection is at least so many times their union.
SIMILAR_PERCENT = 80
BANDS, BAND_ROWS = 28, 5
SKETCH_BITS = 512
#: Standard errors that an estimate may fall short of the wanted similarity.
MARGIN = 4.5
#: Documents of a bucket or cluster that are compared with as many others in one task.
BLOCK_ROWS = 500

_RANDOM = np.random.default_rng(10)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _RANDOM.integers(0, 2**62, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
for _capital in range(ord("A"), ord("Z") + 1):
    _BYTE_VALUES[_capital] = _BYTE_VALUES[_capital + 32]
_BYTE_VALUES[_WHITE] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of UTF-8 texts, A-Z taken as a-z, and where each text's words end."""
    raw = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    white = _WHITE[raw]
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    if not len(starts):
        return np.empty(0, dtype=np.uint64), ends
    raw = raw[starts[0] :]
    starts = starts - starts[0]
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    powers = np.full(int(place.max()) + 1, _STEP)
    powers[0] = 1
    values = _BYTE_VALUES[raw] * np.cumprod(powers, dtype=np.uint64)[place]
    return _mixed(np.add.reduceat(values, starts)), ends


def shingle_sets(texts: list[bytes], shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words, ends = word_hashes(texts)

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        return reduce(lambda done, word: _mixed(done * _STEP + word), parts)

    n = max(len(words) - shingle_words + 1, 0)
    shingles = joined([words[i : i + n] for i in range(shingle_words)])
    start = 0
    for end in ends:
        if end - start >= shingle_words:
            yield np.unique(shingles[start : end - shingle_words + 1])
        elif end > start:
            yield joined([words[i : i + 1] for i in range(start, end)]) + np.uint64(end - start)
        else:
            yield words[:0]
        start = end


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch of each non-empty set, both as signed 64-bit integers."""
    least = np.full((len(sets), BANDS * BAND_ROWS), 2**32 - 1, dtype=np.uint32)
    for row, hashes in zip(least, sets):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(short), 1024):
            np.minimum(row, (short[i : i + 1024, None] * _FACTORS).min(axis=0), out=row)
    values = least.astype(np.uint64)
    bands = _mixed((values.reshape(-1, BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64))
    bits = _mixed(values * _STEP + np.arange(values.shape[1], dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    places = bits.astype(np.int64) + np.arange(len(sets))[:, None] * SKETCH_BITS
    odd = np.bincount(places.ravel(), minlength=len(sets) * SKETCH_BITS).astype(np.uint8) & 1
    return bands.view(np.int64), np.packbits(odd.reshape(len(sets), -1), axis=1).view(np.int64)


def most_different_bits(percent: int = SIMILAR_PERCENT) -> int:
    """The most bits in which the odd sketches of two similar sets should differ."""
    n, share = BANDS * BAND_ROWS, 1 - percent / 100
    unlike = n * share + MARGIN * math.sqrt(n * share * (1 - share))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * unlike / SKETCH_BITS)))


def _lists(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _bytes(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def signed(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set, ``bands`` and ``sketch`` of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            sets = list(shingle_sets(_bytes(batch), shingle_words))
            bands, sketch = signatures(sets)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            columns = [
                batch.column("doc_id").cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.binary()),
                _lists(bands),
                _lists(sketch),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
    )


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the array of its ``shingles``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(_bytes(batch), shingle_words)]
            offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), column], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def _differing_bits(first: str, second: str) -> Column:
    parts = [F.bit_count(F.get(first, i).bitwiseXOR(F.get(second, i))) for i in range(SKETCH_BITS // 64)]
    return reduce(lambda a, b: a + b, parts)


def sets_of(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """The full sets of the documents in ``ids`` (``doc_id``), made again from their text.

    The ids are written on their own, so that their size shows whether they can be broadcast;
    if not, the join shuffles the texts once.
    """
    ids = written(ids.select("doc_id").distinct(), "duplicate-ids")
    return written(full_sets(docs.join(ids, "doc_id", "left_semi"), shingle_words), "duplicate-sets")


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``u``, ``v``) whose full shingle sets are similar."""
    pairs = written(pairs, "duplicate-pairs")
    sets = sets_of(docs, pairs.select(F.explode(F.array("u", "v")).alias("doc_id")), shingle_words)
    both = F.size(F.array_intersect("first", "second"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("first")), "u")
        .join(sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("second")), "v")
        .where(100 * both >= percent * (F.size("first") + F.size("second") - both))
        .select("u", "v")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id that links of similar documents reach, and ``kept``
    is true for that document. Null and empty texts link with nothing. doc_id should be
    unique; rows that repeat one share their component.
    """
    most = most_different_bits(percent)
    rows = written(signed(docs, shingle_words), "duplicate-signatures")
    classes = written(
        rows.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")),
        "duplicate-classes",
    )
    firsts = rows.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")
    entries = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = written(entries.join(shared, "bucket"), "duplicate-buckets")

    # First round: each document and the hub that its sketch is nearest to.
    sketches = firsts.select("doc_id", "sketch")
    hubs = members.where("doc_id != hub").select(F.col("doc_id").alias("u"), F.col("hub").alias("v")).distinct()
    nearest = (
        hubs.join(sketches.select(F.col("doc_id").alias("u"), F.col("sketch").alias("first")), "u")
        .join(sketches.select(F.col("doc_id").alias("v"), F.col("sketch").alias("second")), "v")
        .withColumn("bits", _differing_bits("first", "second"))
        .where(F.col("bits") <= most)
        .groupBy("u")
        .agg(F.min(F.struct("bits", "v")).alias("best"))
        .select("u", "best.v")
    )
    links = written(confirmed(nearest, docs, shingle_words, percent), "duplicate-links")
    joined = written(components(links), "duplicate-components")

    # Second round: documents of one bucket that are still apart.
    placed = members.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "bucket", "size", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    apart = placed.groupBy("bucket").agg((F.min("component") != F.max("component")).alias("apart")).where("apart")
    open_rows = written(placed.join(apart.select("bucket"), "bucket").join(sketches, "doc_id"), "duplicate-apart")
    clusters = written(_clusters(open_rows, most), "duplicate-clusters")
    more = written(_cluster_links(clusters, docs, shingle_words, percent, most), "duplicate-links")
    joined = written(components(links.unionByName(more)), "duplicate-components")

    several = classes.where("n > 1").select("digest", "first_id")
    return (
        rows.select("doc_id", "n_shingles", "digest")
        .join(several, "digest", "left")
        .withColumn("first_id", F.coalesce("first_id", "doc_id"))
        .join(joined.withColumnRenamed("id", "first_id"), "first_id", "left")
        .withColumn("component_id", F.coalesce("component", "first_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def _clusters(rows: DataFrame, most: int) -> DataFrame:
    """Documents with a like sketch in their bucket but in another component, by cluster.

    ``rows`` has ``bucket``, ``size``, ``doc_id``, ``component`` and ``sketch``. A bucket's
    documents are dealt into blocks of about ``BLOCK_ROWS``, and every two blocks meet under a
    key of their own, so that many tasks share a large bucket. A semi-join tells whether a
    document has a partner without listing them. Those that share a bucket form a cluster.
    """
    blocks = F.ceil(F.col("size") / BLOCK_ROWS)
    every = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
    first = dealt.withColumnRenamed("block", "i").withColumn("j", every)
    second = dealt.select(
        F.col("bucket").alias("other_bucket"),
        every.alias("other_i"),
        F.col("block").alias("other_j"),
        F.col("component").alias("other_component"),
        F.col("sketch").alias("other_sketch"),
    )
    same_key = (F.col("bucket") == F.col("other_bucket")) & (F.col("i") == F.col("other_i")) & (F.col("j") == F.col("other_j"))
    like = (F.col("component") != F.col("other_component")) & (_differing_bits("sketch", "other_sketch") <= most)
    near = written(first.join(second, same_key & like, "left_semi").select("bucket", "doc_id").distinct(), "duplicate-near")
    hubs = near.groupBy("bucket").agg(F.min("doc_id").alias("v"))
    clusters = components(near.join(hubs, "bucket").select(F.col("doc_id").alias("u"), "v"))
    documents = rows.select("doc_id", F.struct("component", "sketch").alias("row")).groupBy("doc_id").agg(F.first("row").alias("row"))
    return clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster")).join(documents, "doc_id").select(
        "doc_id", "cluster", "row.*"
    )


def _cluster_links(clusters: DataFrame, docs: DataFrame, shingle_words: int, percent: int, most: int) -> DataFrame:
    """Links (``u``, ``v``) that connect what similar documents of each cluster connect."""
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    dealt = (
        clusters.join(sets_of(docs, clusters, shingle_words), "doc_id")
        .join(sizes, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
    )
    columns = ["cluster", "i", "j", "block", "doc_id", "component", "sketch", "shingles"]
    return dealt.select(*columns).groupBy("cluster", "i", "j").applyInPandas(
        lambda rows: compare(rows, percent, most), "u long, v long"
    )


def compare(rows: pd.DataFrame, percent: int, most: int) -> pd.DataFrame:
    """Compare two blocks of a cluster, or one with itself, on full sets.

    Only documents of different components with like sketches are looked at.
    """
    ids, component = rows["doc_id"].to_numpy(), rows["component"].to_numpy()
    # Unsigned, as numpy counts the bits of a signed number's absolute value.
    sketches = np.stack(rows["sketch"].to_numpy()).view(np.uint64)
    sizes = rows["shingles"].map(len).to_numpy()
    second = np.flatnonzero(rows["block"].to_numpy() == rows["j"].iloc[0])
    first = np.flatnonzero(rows["block"].to_numpy() == rows["i"].iloc[0])
    codes = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(codes), dtype=bool)
    u, v = [], []
    for a in first:
        bits = np.bitwise_count(sketches[a] ^ sketches[second]).sum(axis=1)
        others = second[(bits <= most) & (component[second] != component[a])]
        if len(others):
            marked[own[a]] = True
            starts = np.cumsum(sizes[others]) - sizes[others]
            both = np.add.reduceat(marked[np.concatenate([own[b] for b in others])].astype(np.int64), starts)
            marked[own[a]] = False
            linked = others[100 * both >= percent * (sizes[a] + sizes[others] - both)]
            u.append(np.full(len(linked), ids[a]))
            v.append(ids[linked])
    if not sum(map(len, u)):
        return pd.DataFrame({"u": [], "v": []}).astype("int64")
    nodes, least = forest(np.concatenate(u), np.concatenate(v))
    return pd.DataFrame({"u": nodes, "v": least})


def without_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one document, the one of smallest doc_id, of each group of near duplicates."""
    copies = near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id")
    return docs.join(written(copies, "duplicate-copies"), "doc_id", "left_anti").select(*docs.columns)
