"""Mixing sources to target weights with Sainte-Laguë apportionment.

The mix is counted in blocks of equal numbers of words, small enough for its smallest source. Sources get whole blocks by highest
quotients of their targets. A source's documents are dealt by a seeded hash into cells of
about equal size, and the source's blocks go to its cells by highest quotients of their
sizes. In each cell the documents stand in seeded order, and the mix takes the words that
the cell's blocks cover, from the start and, past the end, once more from the start.

No step holds a source's documents together: a source with a third of all rows has
proportionally more cells. One task holds the table of sources (a row for each), and one
task per source the table of its cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2
#: Words of a block, fewer where the smallest target would get less than so many blocks.
BLOCK_WORDS, LEAST_BLOCKS = 256, 16
CELL_WORDS = 1_000_000
CELL_DOCUMENTS = 10_000
SEED = 20


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, null last, have the
    given weights in turn and share ``share`` times all words. A target stops at
    ``max_repeats`` times its source's words; what it leaves is shared by the others by
    weight. So every target is ``min(weight * level, cap)`` for one common level, which the
    sources in the order of ``cap / weight`` give directly. Returns ``source_no`` (from 0),
    ``source``, ``source_rows``, ``source_size`` and ``target``.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("source_rows"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        totals.withColumn("source_no", turn)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
        .withColumn("cap", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("fill", F.row_number().over(by_fill))
        .withColumn("level", level)
        .withColumn(
            "level",
            F.min_by("level", F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("fill"))).over(everything),
        )
        .withColumn("target", F.least(F.coalesce(F.col("weight") * F.col("level"), F.col("cap")), F.col("cap")))
        .select("source_no", "source", "source_rows", "source_size", "target")
    )


def apportion(parties: DataFrame, group: list[str], party: str, value: str, seats: str) -> DataFrame:
    """Sainte-Laguë: deal the ``seats`` of each group to its parties by highest ``value / (2k - 1)``.

    Only quotients near the last seat need a rank. With ``x = value * seats / sum(value)``
    and n parties, the result differs from ``round(x)`` by at most ``1.5 * n * x / seats + 1``,
    so each group ranks a few rows per party, however many seats it has. Ties go to the lower
    party. Returns the columns of ``group``, ``party`` and ``quota``; parties without value
    get 0.
    """
    whole = Window.partitionBy(*group)
    share = F.when(F.col("_sum") > 0, F.col(value) * F.col(seats) / F.col("_sum")).otherwise(F.lit(0.0))
    near = (
        parties.select(*group, party, F.col(value).cast("double").alias(value), seats)
        .withColumn("_sum", F.sum(value).over(whole))
        .withColumn("_n", F.count("*").over(whole))
        .withColumn("_share", share)
        .withColumn("_reach", F.ceil(1.5 * F.col("_n") * F.col("_share") / F.greatest(seats, F.lit(1))) + 1)
        .withColumn("_sure", F.greatest(F.round("_share") - F.col("_reach"), F.lit(0)).cast("long"))
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
        .withColumn("_k", F.explode(F.sequence("_sure", (F.round("_share") + F.col("_reach")).cast("long"))))
    )
    # The row with k = _sure stands for the seats that are sure, the others for one seat each.
    quotient = F.when(F.col("_k") > F.col("_sure"), F.col(value) / (2 * F.col("_k") - 1))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.col("_quotient").desc_nulls_last(), party, "_k"))
    won = (F.col("_quotient") > 0) & (F.col("_rank") <= F.col("_open"))
    return (
        near.withColumn("_quotient", quotient)
        .withColumn("_rank", rank)
        .groupBy(*group, party)
        .agg((F.first("_sure") + F.count(F.when(won, 1))).alias("quota"))
    )


def _in_cells(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Each row with its source's columns and its cell, dealt by a seeded hash of doc_id."""
    cells = F.greatest(
        F.ceil(F.col("source_size") / CELL_WORDS), F.ceil(F.col("source_rows") / CELL_DOCUMENTS), F.lit(1)
    )
    same = sized["source"].eqNullSafe(sources["source"])
    return sized.join(sources.withColumn("cells", cells), same).select(
        sized["*"], "source_no", "source_size", "target", F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), "cells").alias("cell")
    )


def mix(sized: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """What the mix takes of each document.

    ``sized`` has ``doc_id``, ``source``, ``size`` (words) and any other columns but those
    added here: ``source_size``, ``target``, ``taken`` (words taken, repeats counted, 2
    times ``size`` at most) and ``copies`` (how often the document is taken if only whole
    documents can be, which is by the place of its middle word). ``sizes`` may give
    the same rows without the other columns, so that these are read only once. Every row of
    ``sized`` comes back, repeated ones too; documents without words give 0. The seed and
    the ids alone decide, so reruns agree.
    """
    sizes = sized if sizes is None else sizes
    everything = Window.partitionBy()
    least = F.floor(F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything) / LEAST_BLOCKS)
    block = F.greatest(F.least(least, F.lit(BLOCK_WORDS)), F.lit(1)).cast("long")
    sources = written(source_targets(sizes).withColumn("block_words", block), "mix-sources")
    blocks = sources.select(
        "source_no", "target", F.round(F.sum("target").over(everything) / F.col("block_words")).cast("long").alias("seats")
    ).withColumn("mix", F.lit(0))
    by_source = apportion(blocks, ["mix"], "source_no", "target", "seats").select("source_no", F.col("quota").alias("seats"))
    cells = _in_cells(sizes, sources).groupBy("source_no", "cell").agg(F.sum("size").alias("cell_size"))
    quotas = written(
        apportion(cells.join(by_source, "source_no"), ["source_no"], "cell", "cell_size", "seats")
        .join(cells, ["source_no", "cell"])
        .join(sources.select("source_no", "block_words"), "source_no")
        .select("source_no", "cell", "cell_size", (F.col("quota") * F.col("block_words")).alias("quota")),
        "mix-quotas",
    )
    seeded = Window.partitionBy("source_no", "cell").orderBy(F.xxhash64(F.lit(SEED + 1), "doc_id"), "doc_id", "size")
    end = F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def covered(words: Column) -> Column:
        return F.least(F.greatest(words - F.col("start"), F.lit(0)), F.col("size"))

    def whole(words: Column) -> Column:
        return ((F.col("size") > 0) & (F.col("start") + F.col("size") / 2 < words)).cast("int")

    first, again = F.col("quota"), F.col("quota") - F.col("cell_size")
    return (
        _in_cells(sized, sources)
        .withColumn("start", end - F.col("size"))
        .join(quotas, ["source_no", "cell"])
        .withColumn("taken", covered(first) + covered(again))
        .withColumn("copies", whole(first) + whole(again))
        .drop("source_no", "cell", "start", "quota", "cell_size")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, whole, each as often as the mix takes it, with their own columns."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    sizes = written(sized.drop("document"), "mix-sizes")
    return (
        mix(sized, sizes)
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
        .select("document.*")
    )
