"""Reviews of silences: how long streams deliver nothing, why, and whether they come back.

Each query takes ``(spark, base_dir)`` and keyword parameters, as all named queries do. All look
at live science streams between ``start`` and ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_AS_OF
from fleetwatch.functions.columns import epoch_micros, refdes_subsite
from fleetwatch.operators import silences as gaps
from fleetwatch.operators.catalog import live_streams
from fleetwatch.operators.outages import common_causes
from fleetwatch.plans.fleet import Fleet
from fleetwatch.session import settled

STREAM_KEY = ["refdes", "method", "stream"]
START = "2025-02-01T00:00:00Z"


def _silences(fleet: Fleet, start, as_of) -> DataFrame:
    streams = live_streams(fleet.science).select(*STREAM_KEY).distinct()
    return gaps.silences(streams, fleet.records(event_from=start, event_to=as_of, dedupe=False), start, as_of)


def _explained(fleet: Fleet, start, as_of) -> DataFrame:
    return gaps.explained(settled(_silences(fleet, start, as_of)), fleet.deployments, fleet.annotations(as_of), as_of)


def _times(*names: str) -> list:
    """Seconds named ``from_s`` or ``to_s`` as timestamps, under the names given after a colon."""
    return [F.timestamp_seconds(old).alias(new) for old, new in (n.split(":") for n in names)]


def explained_silences(spark, base_dir, start=START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every silence of more than 24 hours, split into time undeployed, noted and unexplained."""
    rows = _explained(Fleet.at(spark, base_dir), start, as_of)
    return rows.select(
        *STREAM_KEY, *_times("from_s:silent_from", "to_s:silent_to"), "silent_s", "undeployed_s", "noted_s", "unexplained_s"
    )


def common_cause_outages(spark, base_dir, start=START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silences that began and ended together, grouped into outages across the whole fleet.

    Silences that began before ``start`` or lie outside deployments altogether don't count, and
    one that is linked to no other has no row.
    """
    rows = _explained(Fleet.at(spark, base_dir), start, as_of).where("undeployed_s < silent_s")
    rows = rows.where(F.col("from_s") > epoch_micros(start) // 1_000_000)
    numbered = settled(rows.select(F.monotonically_increasing_id().alias("id"), *STREAM_KEY, "from_s", "to_s"))
    linked = common_causes(numbered)
    outages = linked.groupBy("group").agg(
        F.min("from_s").alias("first_s"),
        F.max("to_s").alias("last_s"),
        F.count_distinct(*STREAM_KEY).alias("n_streams"),
        F.count_distinct(refdes_subsite()).alias("n_subsites"),
    )
    return linked.join(outages, "group").select(
        *STREAM_KEY,
        *_times("from_s:silent_from", "to_s:silent_to", "first_s:outage_from", "last_s:outage_to"),
        "n_streams",
        "n_subsites",
    )


def silence_return_chance(spark, base_dir, start=START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How likely a silent stream is to come back by itself, by its name and the days of silence."""
    return gaps.return_chances(_silences(Fleet.at(spark, base_dir), start, as_of), start, as_of)
