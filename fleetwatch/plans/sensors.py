"""Reviews of the sensors themselves, from their readings.

A reading within its global range can still be wrong: a spike, a value that no longer moves, a
drift away from the sensor beside it. Each query takes ``(spark, base_dir)`` and keyword
parameters, as all named queries do.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import utc_date
from fleetwatch.operators import series
from fleetwatch.operators.neighbours import nearest_readings, neighbour_pairs
from fleetwatch.plans.fleet import Fleet
from fleetwatch.sources import metadata


def _readings(fleet: Fleet) -> DataFrame:
    return series.readings(fleet.records(dedupe=False), fleet.ranges, fleet.config.clock_fields)


def stuck_and_spiking_sensors(spark, base_dir) -> DataFrame:
    """Days on which a sensor's readings spiked or stuck at one value, by its quality settings."""
    fleet = Fleet.at(spark, base_dir)
    settings = metadata.spike_and_stuck_settings(fleet.tables.qc_settings)
    return series.spikes_and_stuck_values(_readings(fleet), settings)


def neighbour_disagreement(spark, base_dir, max_gap=timedelta(hours=1)) -> DataFrame:
    """How far sensors on one node disagree about the same parameter, month by month.

    Each reading is compared with the neighbour's reading nearest in time, at most ``max_gap``
    away. A drifting sensor departs from all its neighbours, while they agree with each other.
    """
    fleet = Fleet.at(spark, base_dir)
    pairs = neighbour_pairs(fleet.ranges)
    # Payloads of instruments without a neighbour aren't parsed. An aggregate, unlike the pairs' join,
    # is known to be small when the query is planned, so no payload is shuffled for this.
    beside = fleet.ranges.groupBy(F.substring("refdes", 1, 14), "parameter").agg(F.collect_set("refdes").alias("beside"))
    sensors = beside.where(F.size("beside") > 1).select(F.explode("beside").alias("refdes"), "parameter")
    records = fleet.records(dedupe=False).join(sensors.select("refdes").distinct(), "refdes", "left_semi")
    ranges = fleet.ranges.join(sensors, ["refdes", "parameter"], "left_semi")
    readings = series.readings(records, ranges, fleet.config.clock_fields)
    compared = nearest_readings(readings, pairs, max_gap.total_seconds())
    difference = F.col("value") - F.col("partner_value")
    return compared.groupBy(
        "refdes", "neighbour", "parameter", F.trunc(utc_date("obs_ts"), "month").alias("month")
    ).agg(
        F.count("*").alias("n_compared"),
        F.avg(difference).alias("mean_diff"),
        F.avg(F.abs(difference)).alias("mean_abs_diff"),
    )
