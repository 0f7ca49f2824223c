"""Presence checks: heartbeats of expected streams and the feed-level outage alarm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import join_on, utc_date

STREAM_KEY = ["refdes", "method", "stream"]


def heartbeats(expected: DataFrame, windowed_records: DataFrame, extra=()) -> DataFrame:
    """Latest record time of each expected stream key in the window; ``alive`` when any.

    Records are reduced to one row per stream key (partial aggregation) before the join
    with the expected set, so the join never sees record-level rows.
    """
    keys = STREAM_KEY + list(extra)
    last = windowed_records.groupBy(*keys).agg(F.max("event_ts").alias("last_seen"))
    return join_on(expected, last, keys, "left").withColumn("alive", F.col("last_seen").isNotNull())


def total_outage(beats: DataFrame, group_cols=("report_group",)) -> DataFrame:
    """One alarm row per group when none of its watched streams is alive."""
    counts = beats.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_watched"), F.count_if(F.col("alive")).alias("n_alive")
    )
    return counts.where(F.col("n_alive") == 0)


def silent_spells(stream_days: DataFrame, records: DataFrame) -> DataFrame:
    """Runs of consecutive expected stream-days on which a stream delivered no record.

    Records are first reduced to the distinct (stream key, UTC date) they were delivered
    on, with partial aggregation, so a busy stream costs one row per day. The expected
    stream-days without a delivery are then numbered within their stream; consecutive
    dates share ``date - row_number``, which names each spell. The window sees at most
    one row per deployed day of one stream.
    """
    delivered = records.select(*STREAM_KEY, utc_date("event_ts").alias("date")).distinct()
    silent = stream_days.select(*STREAM_KEY, "date").join(delivered, STREAM_KEY + ["date"], "left_anti")
    order = Window.partitionBy(*STREAM_KEY).orderBy("date")
    spells = silent.withColumn("_spell", F.date_sub("date", F.row_number().over(order)))
    return spells.groupBy(*STREAM_KEY, "_spell").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("n_days"),
    ).drop("_spell")
