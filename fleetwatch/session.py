"""Spark session settings the monitor relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC day boundaries and adaptive execution. Joins broadcast a
# side only when its measured size is under the threshold below (the catalogs, ranges,
# expected stream sets and notes are bounded by the number of instruments, a few MB);
# anything larger is shuffled, and adaptive execution splits skewed partitions such as
# the records of a hot instrument.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "fleetwatch", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the monitor's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session-level settings that results depend on (UTC dates)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """Write a small derived table (bounded by the expected key set, not by records) to the
    shared checkpoint folder and continue from the written copy.

    The alert plans reuse such tables in many sections; continuing from the written copy
    keeps each section's plan short, and a lost executor re-reads the copy instead of
    recomputing it from the fact table.
    """
    return df.checkpoint(eager=True)
