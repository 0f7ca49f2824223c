"""Intervals of time: merging those that overlap, and what two sets of them share.

Intervals are half-open, in whole seconds since 1970: ``from_s`` and ``to_s``. Each belongs to a
key, such as an instrument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Intervals meet in bins of this length, so a key with many of them isn't compared all with all.
BIN_SECONDS = 30 * 86_400


def merged(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """The same time in intervals that neither overlap nor touch; empty ones go."""
    order = Window.partitionBy(*keys).orderBy("from_s", "to_s")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("from_s") > F.max("to_s").over(earlier), F.lit(True))
    return (
        intervals.where("from_s < to_s")
        .withColumn("starts", starts.cast("int"))
        .withColumn("island", F.sum("starts").over(order))
        .groupBy(*keys, "island")
        .agg(F.min("from_s").alias("from_s"), F.max("to_s").alias("to_s"))
        .drop("island")
    )


def shared(left: DataFrame, right: DataFrame, keys: list[str], bin_seconds: int = BIN_SECONDS) -> DataFrame:
    """Rows of ``left`` with each interval that they share with one of ``right``: ``shared_from``, ``shared_to``.

    Two intervals may meet in several bins and count in the one where what they share begins.
    """

    def binned(rows: DataFrame) -> DataFrame:
        last = F.floor((F.col("to_s") - 1) / bin_seconds)
        bins = F.sequence(F.floor(F.col("from_s") / bin_seconds), last)
        return rows.where("from_s < to_s").withColumn("bin", F.explode(bins))

    others = binned(right.select(*keys, "from_s", "to_s")).withColumnsRenamed({"from_s": "other_from", "to_s": "other_to"})
    return (
        binned(left)
        .join(others, [*keys, "bin"])
        .withColumn("shared_from", F.greatest("from_s", "other_from"))
        .withColumn("shared_to", F.least("to_s", "other_to"))
        .where("shared_from < shared_to")
        .where(F.floor(F.col("shared_from") / bin_seconds) == F.col("bin"))
        .drop("bin", "other_from", "other_to")
    )


def shared_seconds(left: DataFrame, right: DataFrame, keys: list[str], row: list[str], name: str) -> DataFrame:
    """``left``, one row per ``row``, with the seconds that it shares with the merged intervals of ``right``."""
    total = F.sum(F.col("shared_to") - F.col("shared_from")).alias(name)
    sums = shared(left.select(*dict.fromkeys([*keys, *row, "from_s", "to_s"])), right, keys).groupBy(*row).agg(total)
    return left.join(sums, row, "left").withColumn(name, F.coalesce(name, F.lit(0)))
