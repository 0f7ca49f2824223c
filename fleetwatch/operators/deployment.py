"""Deployment operators: instruments deployed now and the days each was deployed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import MICROS_PER_DAY, ts_lit, utc_date


def active_deployments(deployments: DataFrame) -> DataFrame:
    """Instruments with a deployment whose stop is null (a future stop does not count)."""
    return deployments.where(F.col("end_ts").isNull()).select("refdes").distinct()


def days_by_deployment(deployments: DataFrame, as_of) -> DataFrame:
    """Every deployment once per UTC ``date`` it covers; one that covers none has a null date.

    It covers ``n = floor((end - start) / 24 h)`` dates starting at the start date; an open
    deployment ends at ``as_of``.
    """
    end = F.coalesce(F.col("end_ts"), ts_lit(as_of))
    n_days = F.floor((F.unix_micros(end) - F.unix_micros("start_ts")) / F.lit(MICROS_PER_DAY)).cast("int")
    first = utc_date("start_ts")
    dates = F.when(n_days > 0, F.sequence(first, F.date_add(first, n_days - 1)))
    return deployments.select("*", F.explode_outer(dates).alias("date"))


def deployment_days(deployments: DataFrame, as_of) -> DataFrame:
    """Every UTC date an instrument was deployed; overlapping deployments count once."""
    return days_by_deployment(deployments, as_of).where(F.col("date").isNotNull()).select("refdes", "date").distinct()
