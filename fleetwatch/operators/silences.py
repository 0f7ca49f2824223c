"""Silences: times in which a stream that should deliver live data delivered nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import epoch_micros, utc_date
from fleetwatch.operators import intervals
from fleetwatch.operators.notes import noted_periods

STREAM_KEY = ["refdes", "method", "stream"]
SILENCE = [*STREAM_KEY, "from_s"]
DAY = 86_400


def seconds(ts) -> F.Column:
    """Whole seconds since 1970, a fraction cut off."""
    return F.floor(F.unix_micros(ts) / 1_000_000)


def silences(streams: DataFrame, records: DataFrame, start, as_of) -> DataFrame:
    """Gaps of more than 24 hours in the records of ``streams``: the stream key, ``from_s``, ``to_s``.

    ``records`` lie between ``start`` and ``as_of``, which count as borders of the first and last
    gap. Two records of one date are never that far apart, so each date's first and last record
    tell all gaps, and a stream with very many records costs no more than any other.
    """
    first, last = epoch_micros(start) // 1_000_000, epoch_micros(as_of) // 1_000_000
    days = (
        records.join(streams, STREAM_KEY, "left_semi")
        .groupBy(*STREAM_KEY, utc_date("event_ts").alias("date"))
        .agg(F.min(seconds("event_ts")).alias("first_s"), F.max(seconds("event_ts")).alias("last_s"))
    )
    borders = streams.select(*STREAM_KEY, F.inline(F.array(
        F.struct(F.lit(first).alias("first_s"), F.lit(first).alias("last_s"), F.lit(0).alias("turn")),
        F.struct(F.lit(last).alias("first_s"), F.lit(last).alias("last_s"), F.lit(2).alias("turn")),
    )))
    order = Window.partitionBy(*STREAM_KEY).orderBy("turn", "first_s")
    return (
        days.withColumn("turn", F.lit(1))
        .drop("date")
        .unionByName(borders)
        .select(*STREAM_KEY, F.lag("last_s").over(order).alias("from_s"), F.col("first_s").alias("to_s"))
        .where(F.col("to_s") - F.col("from_s") > DAY)
    )


def explained(gaps: DataFrame, deployments: DataFrame, notes: DataFrame, as_of) -> DataFrame:
    """``gaps`` with ``silent_s`` split into ``undeployed_s``, ``noted_s`` and ``unexplained_s``.

    A second counts as undeployed if no deployment of the instrument holds it, else as noted if a
    not-operational note covers the instrument then. Overlapping periods count once.
    """
    end = F.lit(epoch_micros(as_of) // 1_000_000)
    instruments = gaps.select("refdes").distinct()
    deployed = intervals.merged(
        deployments.select("refdes", seconds("start_ts").alias("from_s"), F.coalesce(seconds("end_ts"), end).alias("to_s")),
        ["refdes"],
    )
    noted = noted_periods(instruments, notes).select(
        "refdes", seconds("begin_ts").alias("from_s"), F.coalesce(seconds("end_ts"), end).alias("to_s")
    )
    excused = intervals.shared(intervals.merged(noted, ["refdes"]), deployed, ["refdes"]).select(
        "refdes", F.col("shared_from").alias("from_s"), F.col("shared_to").alias("to_s")
    )
    split = intervals.shared_seconds(gaps, deployed, ["refdes"], SILENCE, "deployed_s")
    split = intervals.shared_seconds(split, excused, ["refdes"], SILENCE, "noted_s")
    silent = F.col("to_s") - F.col("from_s")
    return split.select(
        *STREAM_KEY,
        "from_s",
        "to_s",
        silent.alias("silent_s"),
        (silent - F.col("deployed_s")).alias("undeployed_s"),
        "noted_s",
        (F.col("deployed_s") - F.col("noted_s")).alias("unexplained_s"),
    )


def return_chances(gaps: DataFrame, start, as_of) -> DataFrame:
    """Per ``stream`` name and days of silence, the chance that a silence has ended by then.

    A product-limit estimate: silences still open at ``as_of`` count among those at risk up to
    their length, but never as returned. Those since ``start`` are left out, as their true
    length is unknown. Only lengths at which a silence ended have a row.
    """
    first, last = epoch_micros(start) // 1_000_000, epoch_micros(as_of) // 1_000_000
    longer = Window.partitionBy("stream").orderBy(F.desc("days"))
    so_far = Window.partitionBy("stream").orderBy("days")
    return (
        gaps.where(F.col("from_s") > first)
        .groupBy("stream", F.floor((F.col("to_s") - F.col("from_s")) / DAY).alias("days"))
        .agg(F.count("*").alias("n"), F.count_if(F.col("to_s") < last).alias("n_returned"))
        .withColumn("n_at_risk", F.sum("n").over(longer))
        .where("n_returned > 0")
        .withColumn("return_chance", 1 - F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(so_far))
        .select("stream", "days", "n_at_risk", "n_returned", "return_chance")
    )
