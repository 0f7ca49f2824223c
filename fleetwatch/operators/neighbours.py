"""Sensors compared with their neighbours: an as-of join to the nearest reading in time.

Two sensors meet in bins of time at least as long as the greatest allowed gap, so a sensor with
very many readings is spread over many tasks. All a bin needs from outside is each sensor's last
reading before it and first one after it. Within a bin, sorting by time and carrying the other
sensor's last reading along finds the nearest one, without comparing readings pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import MICROS_PER_SECOND
from fleetwatch.operators.series import time_chunk

MIN_BIN_SECONDS = 3600


def neighbour_pairs(ranges: DataFrame) -> DataFrame:
    """``low`` and ``high``, two instruments of one node with a range for the same ``parameter``."""
    sensors = ranges.select(F.substring("refdes", 1, 14).alias("node"), "parameter", "refdes").dropna()
    others = sensors.withColumnRenamed("refdes", "high")
    return sensors.withColumnRenamed("refdes", "low").join(others, ["node", "parameter"]).where("low < high").drop("node")


def _border_readings(binned: DataFrame) -> DataFrame:
    """Each sensor's last reading of a bin, for the next bin, and its first one, for the bin before.

    Of readings at one instant, the one of smallest record_id counts.
    """
    ends = binned.groupBy("refdes", "parameter", "bin").agg(
        F.min(F.struct("ts", "record_id", "value")).alias("first"),
        F.max(F.struct("ts", F.bitwise_not("record_id").alias("turned"), "value")).alias("last"),
    )
    first, last = F.col("first"), F.col("last")
    guests = F.array(
        F.struct((F.col("bin") - 1).alias("bin"), first["ts"], first["record_id"], first["value"]),
        F.struct((F.col("bin") + 1).alias("bin"), last["ts"], F.bitwise_not(last["turned"]).alias("record_id"), last["value"]),
    )
    return ends.select("refdes", "parameter", F.inline(guests))


def nearest_readings(readings: DataFrame, pairs: DataFrame, max_gap_seconds: float) -> DataFrame:
    """Every reading with the ``neighbour`` and the neighbour's reading nearest in time, as ``partner_value``.

    ``readings`` has ``record_id``, ``refdes``, ``parameter``, ``obs_ts`` and ``value``, each reading
    once; ``pairs`` are ``neighbour_pairs``. Of two equally near partners the earlier counts, then
    the one of smallest record_id. Readings without one within the gap have no row.
    """
    seconds = max(int(-(-max_gap_seconds // 1)), MIN_BIN_SECONDS)
    binned = readings.select(
        "refdes", "parameter", time_chunk("obs_ts", seconds).alias("bin"), F.unix_micros("obs_ts").alias("ts"),
        "record_id", "value",
    )
    rows = binned.withColumn("guest", F.lit(False)).unionByName(_border_readings(binned).withColumn("guest", F.lit(True)))
    sides = F.array(
        F.struct(F.col("low").alias("refdes"), "low", "high"), F.struct(F.col("high").alias("refdes"), "low", "high")
    )
    met = rows.join(pairs.select("parameter", F.inline(sides)), ["refdes", "parameter"])

    group = Window.partitionBy("low", "high", "parameter", "bin")
    is_low = F.col("refdes") == F.col("low")
    before = F.struct("ts", F.bitwise_not("record_id").alias("turned"), "value")
    after = F.struct((-F.col("ts")).alias("ts"), F.bitwise_not("record_id").alias("turned"), "value")

    def carried(reading: F.Column, order: Window) -> F.Column:
        """The other sensor's latest reading in this order, those at the same instant included."""
        upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        low, high = F.max(F.when(is_low, reading)).over(upto), F.max(F.when(~is_low, reading)).over(upto)
        return F.when(is_low, high).otherwise(low)

    found = met.withColumn("before", carried(before, group.orderBy("ts"))).withColumn(
        "after", carried(after, group.orderBy(F.desc("ts")))
    )
    back, ahead = F.col("ts") - F.col("before.ts"), -F.col("after.ts") - F.col("ts")
    earlier = F.coalesce(back <= ahead, F.col("before").isNotNull())
    return (
        found.where("not guest")
        .withColumn("partner_value", F.when(earlier, F.col("before.value")).otherwise(F.col("after.value")))
        .where(F.when(earlier, back).otherwise(ahead) <= int(max_gap_seconds * MICROS_PER_SECOND))
        .select(
            "refdes", F.when(is_low, F.col("high")).otherwise(F.col("low")).alias("neighbour"), "parameter",
            F.timestamp_micros("ts").alias("obs_ts"), "record_id", "value", "partner_value",
        )
    )
