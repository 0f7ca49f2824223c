"""Issue snapshots per run, with a manifest of completed runs.

Each write goes to a new attempt folder under its run date and is then recorded in an
append-only manifest. Readers take, for each run date, the latest recorded attempt, so
a rerun replaces a day's snapshot completely (even with no issues) and nothing is
deleted. A run without a manifest row never happened, whatever files it left.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["level", "refdes", "method_type", "method", "stream", "parameter"]
SNAPSHOT_SCHEMA = (
    "level string, refdes string, method_type string, method string, stream string, parameter string"
)
MANIFEST_SCHEMA = "run_date date, attempt string, path string, n_rows bigint, recorded_at timestamp"


class CorruptStateError(RuntimeError):
    """A recorded snapshot cannot be read."""


def _manifest_path(root: str) -> str:
    return f"{root}/_manifest"


def write_snapshot(issues: DataFrame, root: str, run_date) -> str:
    """Write one run's failing keys and record the run; returns the attempt folder."""
    spark = issues.sparkSession
    attempt = f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/run_date={run_date.isoformat()}/attempt={attempt}"
    cols = [F.col(c) if c in issues.columns else F.lit(None).cast("string").alias(c) for c in SNAPSHOT_COLUMNS]
    rows = issues.select(*cols).distinct().coalesce(1)
    rows.write.mode("errorifexists").parquet(path)
    n = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).count()
    entry = spark.createDataFrame(
        [(run_date, attempt, path, n, datetime.now(timezone.utc).replace(tzinfo=None))], MANIFEST_SCHEMA
    )
    entry.coalesce(1).write.mode("append").parquet(_manifest_path(root))
    return path


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """Completed runs: the latest attempt per run date."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(root))
    except Exception as exc:  # a missing manifest means no run was ever recorded
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise CorruptStateError(f"snapshot manifest at {root} is unreadable") from exc
    w = Window.partitionBy("run_date").orderBy(F.col("recorded_at").desc(), F.col("attempt").desc())
    return rows.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")


def _read_attempt(spark: SparkSession, run_date, path: str) -> DataFrame:
    try:
        df = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
        df.limit(1).collect()
    except Exception as exc:
        raise CorruptStateError(f"snapshot {path} of run {run_date} is unreadable") from exc
    return df.select(F.lit(run_date).alias("run_date"), *SNAPSHOT_COLUMNS)


def read_snapshot(spark: SparkSession, root: str, run_date) -> DataFrame:
    """The recorded snapshot of ``run_date``, or an empty table when none was recorded."""
    runs = manifest(spark, root).where(F.col("run_date") == F.lit(run_date)).select("path").collect()
    if not runs:
        return spark.createDataFrame([], "run_date date, " + SNAPSHOT_SCHEMA)
    return _read_attempt(spark, run_date, runs[0]["path"])


def previous_snapshot(spark: SparkSession, root: str, run_date) -> DataFrame:
    """The snapshot of the latest recorded run strictly before ``run_date`` (empty if none)."""
    earlier = manifest(spark, root).where(F.col("run_date") < F.lit(run_date))
    latest = earlier.agg(F.max("run_date")).collect()[0][0]
    if latest is None:
        return spark.createDataFrame([], "run_date date, " + SNAPSHOT_SCHEMA)
    return read_snapshot(spark, root, latest)
