"""Ingest of the sensor-record fact table.

A record is accepted when it carries at least one clock; its stream key comes from
``pk`` and its NTP clocks become UTC timestamps. Repeated deliveries of a record id
are identical rows, so filters may run before the de-duplication shuffle and reduce
what it moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import CLOCK_FIELDS
from fleetwatch.functions.columns import compose_refdes, ntp_to_timestamp, timestamp_to_ntp


def clock_column(clock: str) -> str:
    return f"{clock}_ts"


def _any_clock(clocks) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in clocks])


def _projected(raw: DataFrame, clocks=CLOCK_FIELDS) -> DataFrame:
    pk = F.col("pk")
    return raw.select(
        "record_id",
        compose_refdes(pk["subsite"], pk["node"], pk["sensor"]).alias("refdes"),
        pk["method"].alias("method"),
        pk["stream"].alias("stream"),
        *[ntp_to_timestamp(c).alias(clock_column(c)) for c in clocks],
        "ingest_ts",
        "payload",
    )


def event_ts(clocks=CLOCK_FIELDS) -> Column:
    """The record's dating clock: the last listed clock it carries."""
    return F.coalesce(*[F.col(clock_column(c)) for c in reversed(clocks)])


def one_per_record(rows: DataFrame) -> DataFrame:
    """Keep one row per delivered record.

    Repeated deliveries of a record id are identical rows, and every column derived here
    is a function of the row, so dropping repeated rows is the same as keeping one row
    per record id. ``distinct`` runs as a hash aggregation: copies collapse map-side
    before the shuffle (a hot group of copies costs one row per task), and no sort of the
    wide payload column is needed, which keeping one row per key would require.
    """
    return rows.distinct()


def accepted_records(raw: DataFrame, clocks=CLOCK_FIELDS, dedupe: bool = True) -> DataFrame:
    """One row per distinct record id that has a clock, with stream key and UTC clocks."""
    rows = _projected(raw.where(_any_clock(clocks)), clocks)
    rows = rows.select(
        "record_id",
        "refdes",
        "method",
        "stream",
        *[clock_column(c) for c in clocks],
        event_ts(clocks).alias("event_ts"),
        "ingest_ts",
        "payload",
    )
    return one_per_record(rows) if dedupe else rows


def rejected_records(raw: DataFrame, clocks=CLOCK_FIELDS) -> DataFrame:
    """Delivered records without any clock, once per record id, with reason ``no_clock``."""
    pk = F.col("pk")
    return (
        raw.where(~_any_clock(clocks))
        .select(
            "record_id",
            compose_refdes(pk["subsite"], pk["node"], pk["sensor"]).alias("refdes"),
            pk["method"].alias("method"),
            pk["stream"].alias("stream"),
            "ingest_ts",
            "payload",
            F.lit("no_clock").alias("reason"),
        )
        .distinct()
    )


def raw_event_window(lo, hi, clocks=CLOCK_FIELDS, slack_seconds: float = 1.0) -> Column:
    """A predicate on the stored NTP clocks that keeps every record whose event time is in [lo, hi).

    It is written on stored columns so Parquet statistics can skip row groups; the exact
    bound is applied after conversion.
    """
    lo_ntp = timestamp_to_ntp(lo) - slack_seconds
    hi_ntp = timestamp_to_ntp(hi) + slack_seconds
    terms = []
    for i, clock in enumerate(clocks):
        later_absent = [F.col(c).isNull() for c in clocks[i + 1:]]
        term = F.col(clock).between(lo_ntp, hi_ntp)
        for cond in later_absent:
            term = term & cond
        terms.append(term)
    return reduce(lambda a, b: a | b, terms)
