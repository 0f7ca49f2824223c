"""Operator notes: which instruments are known to be down, and triage of missing streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import NOT_OPERATIONAL
from fleetwatch.functions.columns import date_lit, refdes_node, refdes_sensor, refdes_subsite, to_utc, utc_date

STREAM_KEY = ["refdes", "method", "stream"]


def open_outage_notes(notes: DataFrame, site_level_only: bool = False) -> DataFrame:
    """Open ``not_operational`` notes; with ``site_level_only``, only notes without a sensor."""
    cond = (F.col("qc_flag") == NOT_OPERATIONAL) & F.col("end_ts").isNull()
    if site_level_only:
        cond = cond & F.col("sensor").isNull()
    return notes.where(cond).select(
        F.col("subsite").alias("n_subsite"), F.col("node").alias("n_node"), F.col("sensor").alias("n_sensor")
    )


def covered_instruments(instruments: DataFrame, notes: DataFrame, scope: str = "sensor") -> DataFrame:
    """Instruments (distinct ``refdes`` rows, other columns kept) covered by an open outage note.

    ``scope='sensor'``: the note's subsite matches and its node and sensor are null or
    match. ``scope='node'``: subsite matches and node is null or matches. ``scope=
    'subsite'``: the subsite alone decides. The join is an equi-join on subsite.
    """
    parts = instruments.withColumn("_subsite", refdes_subsite()).withColumn("_node", refdes_node()).withColumn(
        "_sensor", refdes_sensor()
    )
    cond = parts["_subsite"] == notes["n_subsite"]
    if scope in ("sensor", "node"):
        cond = cond & (notes["n_node"].isNull() | (notes["n_node"] == parts["_node"]))
    if scope == "sensor":
        cond = cond & (notes["n_sensor"].isNull() | (notes["n_sensor"] == parts["_sensor"]))
    return parts.join(notes, cond, "left_semi").drop("_subsite", "_node", "_sensor")


def noted_days(instrument_days: DataFrame, notes: DataFrame, as_of) -> DataFrame:
    """Those ``refdes`` and ``date`` on which an outage note, open or closed, covers the instrument.

    A note counts from the date it begins to the date it ends, both included; an open one
    counts up to ``as_of``.
    """
    last = F.coalesce(utc_date("end_ts"), date_lit(to_utc(as_of).date()))
    covers = _covers_instrument() & F.col("date").between(utc_date("begin_ts"), last)
    return instrument_days.select("refdes", "date").distinct().join(_outages(notes), covers, "left_semi")


def noted_periods(instruments: DataFrame, notes: DataFrame) -> DataFrame:
    """``refdes`` with ``begin_ts`` and ``end_ts`` of every outage note, open or closed, that covers it."""
    return instruments.join(_outages(notes), _covers_instrument()).select("refdes", "begin_ts", "end_ts")


def _outages(notes: DataFrame) -> DataFrame:
    return notes.where(F.col("qc_flag") == NOT_OPERATIONAL).select("subsite", "node", "sensor", "begin_ts", "end_ts")


def _covers_instrument() -> Column:
    """Whether a note on a subsite, a node or a sensor holds for ``refdes``."""
    return (
        (refdes_subsite() == F.col("subsite"))
        & (F.col("node").isNull() | (F.col("node") == refdes_node()))
        & (F.col("sensor").isNull() | (F.col("sensor") == refdes_sensor()))
    )


def triage(missing: DataFrame, covered: DataFrame) -> DataFrame:
    """Missing streams with ``annotated`` telling whether their instrument is covered by a note."""
    flags = covered.select("refdes").distinct().withColumn("annotated", F.lit(True))
    return missing.join(flags, "refdes", "left").withColumn("annotated", F.coalesce("annotated", F.lit(False)))


def stale(covered: DataFrame, missing: DataFrame) -> DataFrame:
    """Covered instruments none of whose streams is missing."""
    return covered.join(missing.select("refdes").distinct(), "refdes", "left_anti")
