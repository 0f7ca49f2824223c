"""Compare a Spark query result with its DuckDB reference statement as row multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

FLEET_TABLES = (
    "sensor_records",
    "science_catalog",
    "stream_catalog",
    "qc_settings",
    "deployments",
    "annotations",
    "watch_list",
)


def duck_connection(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FLEET_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalize(rows, columns):
    return Counter(tuple(_norm(r[i]) for i in range(len(columns))) for r in rows)


def compare(spark_df, con, sql: str):
    """Return (ok, message). Columns are matched by position after checking names."""
    cols = spark_df.columns
    got = normalize([tuple(r) for r in spark_df.collect()], cols)
    rel = con.sql(sql)
    dcols = list(rel.columns)
    want = normalize(rel.fetchall(), dcols)
    if [c.lower() for c in cols] != [c.lower() for c in dcols]:
        return False, f"columns differ: spark {cols} vs reference {dcols}"
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = got - want
    missing = want - got
    return False, (
        f"spark {sum(got.values())} rows, reference {sum(want.values())}; "
        f"only in spark {sum(extra.values())} e.g. {list(extra)[:3]}; "
        f"only in reference {sum(missing.values())} e.g. {list(missing)[:3]}"
    )
