"""Hourly values of each sensor from its good readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import CLOCK_FIELDS
from fleetwatch.functions.columns import MICROS_PER_SECOND
from fleetwatch.operators.observations import checked_observations

HOUR = ["refdes", "parameter", "hour"]
HOUR_MICROS = 3600 * MICROS_PER_SECOND


def while_deployed(records: DataFrame, deployments: DataFrame) -> DataFrame:
    """Records taken during a deployment of their instrument, both ends included; an open one has no end."""
    spans = deployments.select(F.col("refdes").alias("deployed"), "start_ts", "end_ts").distinct()
    during = (F.col("event_ts") >= F.col("start_ts")) & (F.col("end_ts").isNull() | (F.col("event_ts") <= F.col("end_ts")))
    return records.join(spans, (F.col("refdes") == F.col("deployed")) & during, "left_semi")


def hourly_series(records: DataFrame, ranges: DataFrame, clocks=CLOCK_FIELDS) -> DataFrame:
    """Count, mean, least and greatest of the readings in range, per instrument, parameter and UTC hour.

    An instrument's memory, read out after recovery, is more complete than what it sent
    live. So where an hour has readings of a recovered method, only these count. Both kinds are
    summed up in one pass, and readings meet only as partial sums.
    """
    good = checked_observations(records, ranges, clocks=clocks).where("passed and not is_clock")
    recovered = F.coalesce(F.col("method").contains("recovered"), F.lit(False))
    hour = F.timestamp_micros(F.floor(F.unix_micros("obs_ts") / HOUR_MICROS) * HOUR_MICROS)
    kinds = good.select(
        "refdes", "parameter", hour.alias("hour"), "value", F.when(recovered, F.col("value")).alias("recovered_value")
    )
    measures = {"n_readings": F.count, "mean_value": F.avg, "min_value": F.min, "max_value": F.max}
    sums = kinds.groupBy(*HOUR).agg(
        *(f("value").alias(name) for name, f in measures.items()),
        *(f("recovered_value").alias(f"recovered_{name}") for name, f in measures.items()),
    )
    replaced = F.col("recovered_n_readings") > 0
    return sums.select(
        *HOUR,
        F.when(replaced, "recovered").otherwise("live").alias("source"),
        *(F.when(replaced, F.col(f"recovered_{name}")).otherwise(F.col(name)).alias(name) for name in measures),
    )
