"""Builds a small fleet of landed tables from Python rows, for hand-computed cases.

All ids, readings and notes made here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from fleetwatch.config import NTP_EPOCH_OFFSET_SECONDS
from fleetwatch.sources.tables import SCHEMAS

EMPTY = {name: [] for name in SCHEMAS}


def ntp(text: str) -> float:
    """NTP seconds of an ISO UTC instant."""
    dt = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.timestamp() + NTP_EPOCH_OFFSET_SECONDS


def ms(text: str) -> int:
    dt = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp() * 1000)


def ts(text: str) -> datetime:
    dt = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return (dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)).astimezone(timezone.utc)


def record(record_id, refdes, method, stream, time=None, met=None, ingest="2024-01-01T00:00:00Z", **fields):
    subsite, node, sensor = refdes[:8], refdes[9:14], refdes[15:]
    payload = "{" + ", ".join(f'"{k}": {_json(v)}' for k, v in fields.items()) + "}"
    return (
        record_id,
        (subsite, node, sensor, method, stream),
        ntp(time) if isinstance(time, str) else time,
        ntp(met) if isinstance(met, str) else met,
        ts(ingest),
        payload,
    )


def _json(v):
    if isinstance(v, float) and v != v:
        return "NaN"
    if isinstance(v, list):
        return "[" + ", ".join(_json(x) for x in v) + "]"
    if isinstance(v, str) and v.startswith("raw:"):
        return v[4:]
    return json.dumps(v)


def qc(refdes, parameter, setting, value, test="dataqc_globalrangetest_minmax"):
    subsite, node, sensor = refdes[:8], refdes[9:14], refdes[15:]
    return ((test, setting, parameter, (subsite, node, sensor)), value)


def ranged(refdes, parameter, lo, hi):
    rows = []
    if lo is not None:
        rows.append(qc(refdes, parameter, "dat_min", str(lo)))
    if hi is not None:
        rows.append(qc(refdes, parameter, "dat_max", str(hi)))
    return rows


def build(spark, root, **tables) -> str:
    """Write each table (rows as tuples in schema order) as Parquet under ``root``."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return str(root)
