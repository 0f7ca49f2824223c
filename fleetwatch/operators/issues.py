"""Comparing issue sets across runs, and the digest that reports them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_CONFIG, NEW_ALERT_SECTIONS, MonitorConfig
from fleetwatch.functions.columns import audience, join_on

DIGEST_COLUMNS = ["report_group", "audience", "section", "refdes", "method", "stream", "parameter"]


def new_issues(current: DataFrame, previous: DataFrame, keys) -> DataFrame:
    """Issues of the current run absent from the previous one; on a first run all are new."""
    return join_on(current, previous.select(*keys).distinct(), keys, "left_anti")


def resumed_issues(current: DataFrame, previous: DataFrame, expected: DataFrame, keys, expected_keys=None) -> DataFrame:
    """Issues of the previous run gone today, among keys still expected today."""
    gone = join_on(previous, current.select(*keys).distinct(), keys, "left_anti")
    ek = list(expected_keys or keys)
    return join_on(gone, expected.select(*ek).distinct(), ek, "left_semi")


def run_transitions(
    issues: DataFrame, expected: DataFrame, keys, n_runs: int, run_col: str = "run", expected_keys=None
) -> DataFrame:
    """New and resumed issues for every consecutive pair of runs, in one grouped pass.

    ``issues`` holds the failing keys of each run (``run_col`` is the run index). Each
    key is tagged as present in run ``i`` and, shifted by one, as present in the run
    before ``i + 1``; one aggregation gives both flags per (run, key), and a join with
    the expected keys tells whether a key that went away is still expected. Run 0
    only serves as the previous run of run 1.
    """
    keys = list(keys)
    ek = list(expected_keys or keys)
    cur = issues.select(run_col, *keys, F.lit(1).alias("_cur"), F.lit(0).alias("_prev"))
    prev = issues.select((F.col(run_col) + 1).alias(run_col), *keys, F.lit(0).alias("_cur"), F.lit(1).alias("_prev"))
    flags = (
        cur.unionByName(prev.where(F.col(run_col) < n_runs))
        .groupBy(run_col, *keys)
        .agg(F.max("_cur").alias("_cur"), F.max("_prev").alias("_prev"))
    )
    exp = expected.select(*ek).distinct().withColumn("_exp", F.lit(True))
    flags = join_on(flags, exp, ek, "left")
    new = (F.col("_cur") == 1) & (F.col("_prev") == 0) & (F.col(run_col) > 0)
    resumed = (F.col("_cur") == 0) & (F.col("_prev") == 1) & F.coalesce(F.col("_exp"), F.lit(False))
    change = F.when(new, F.lit("new")).when(resumed, F.lit("resumed"))
    return flags.withColumn("change", change).where(F.col("change").isNotNull()).drop("_cur", "_prev", "_exp")


def section(df: DataFrame, name: str) -> DataFrame:
    """One digest section with the digest's key columns (missing ones null)."""
    cols = []
    for c in ["report_group", "refdes", "method", "stream", "parameter"]:
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c))
    return df.select(F.lit(name).alias("section"), *cols)


def digest(sections: list, config: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Union the sections into one table per reporting group and audience; distinct rows."""
    rows = reduce(DataFrame.unionByName, sections)
    return rows.select(
        "report_group",
        audience("report_group", config.audiences).alias("audience"),
        "section",
        "refdes",
        "method",
        "stream",
        "parameter",
    ).distinct()


def alert_status(digest_rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``new alert`` when a group has any new, resumed or stale-annotation row, else ``ongoing``."""
    flagged = (
        digest_rows.where(F.col("section").isin(*NEW_ALERT_SECTIONS))
        .select("report_group")
        .distinct()
        .withColumn("_new", F.lit(True))
    )
    return groups.select("report_group").distinct().join(flagged, "report_group", "left").select(
        "report_group",
        F.when(F.col("_new"), F.lit("new alert")).otherwise(F.lit("ongoing")).alias("status"),
    )


def section_counts(digest_rows: DataFrame, groups: DataFrame, sections) -> DataFrame:
    """Digest rows per group and section, with zeros for empty sections."""
    names = F.array(*[F.lit(s) for s in sections])
    grid = groups.select("report_group").distinct().select("report_group", F.explode(names).alias("section"))
    counts = digest_rows.groupBy("report_group", "section").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["report_group", "section"], "left").select(
        "report_group", "section", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
