"""Scheduled jobs: each computes its result, writes its stored outputs and returns the
result. Output folders are arguments; by default a fresh folder under the cluster's
shared checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_AS_OF, SCIENCE_SECTIONS
from fleetwatch.functions.columns import shift, to_date_value, to_utc, ts_lit, utc_date
from fleetwatch.operators import availability, degradation, drift, hourly, issues, restatements, scoring
from fleetwatch.operators.audit import coverage_audit
from fleetwatch.operators.deployment import deployment_days
from fleetwatch.operators.expected import expected_daily_parameters, expected_stream_days
from fleetwatch.plans import alerts, history
from fleetwatch.plans import queries as q
from fleetwatch.plans.fleet import Fleet
from fleetwatch.session import settled
from fleetwatch.sinks import snapshots, tables
from fleetwatch.sinks.paths import default_output
from fleetwatch.sources import metadata
from fleetwatch.sources.records import one_per_record

STREAM_KEY = ["refdes", "method", "stream"]
#: Later than any landing: all records count.
DEFAULT_LANDED_BY = "9999-01-01T00:00:00Z"


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else default_output(spark, name)


# ================================================================ ingest


def records_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the accepted records, and beside them the rejected ones; returns the accepted ones.

    Both tables are partitioned by landing date. A run replaces the dates that it reads, so a
    rerun adds no duplicates and other dates stay.
    """
    out = _out(spark, out_dir, "records")
    records_quarantine(spark, base_dir, out)
    return tables.stored_records(q.records_ingest(spark, base_dir), f"{out}/accepted")


def records_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store and return the records without a clock, as ``records_ingest`` does."""
    out = _out(spark, out_dir, "records")
    return tables.stored_records(q.records_quarantine(spark, base_dir), f"{out}/rejected")


# ================================================================ History


def history_run(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF,
                run_date=None) -> DataFrame:
    """Weekly History: score every expected stream-day, store the pass rates, roll up
    the four availability levels from the store, export them as CSV per group and level,
    and write the metadata audit and rejected deployments. Returns the four levels."""
    out = _out(spark, out_dir, "history")
    run_date = to_date_value(run_date or as_of)
    fleet = Fleet.at(spark, base_dir)
    metadata.deployment_rejects(fleet.tables.deployments).write.mode("overwrite").parquet(
        f"{out}/rejected_deployments/run_date={run_date.isoformat()}"
    )
    scores = history.history_scores(fleet, as_of)
    tables.write_pass_rates(scores.rates, f"{out}/pass_rates")
    stored = tables.read_pass_rates(spark, f"{out}/pass_rates")
    flags = history.flags_from_rates(scores.expected, stored, fleet.config.threshold_percent)
    levels = history.levels_from_flags(fleet, flags)
    tables.write_availability(levels, f"{out}/availability", run_date)
    coverage_audit(scores.expected, fleet.ranges).write.mode("overwrite").parquet(
        f"{out}/coverage_audit/run_date={run_date.isoformat()}"
    )
    exported = tables.read_availability(spark, f"{out}/availability").where(F.col("run_date") == F.lit(run_date))
    return exported.select("level", "report_group", "refdes", "method_type", "method", "stream", "parameter", "date",
                           "value")


def pass_rates_store(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write daily pass rates partitioned by slice date and read them back."""
    out = _out(spark, out_dir, "pass-rates")
    rates = history.history_scores(Fleet.at(spark, base_dir), as_of).rates
    tables.write_pass_rates(rates, out)
    return tables.read_pass_rates(spark, out)


def availability_export(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF,
                        run_date=None) -> DataFrame:
    """Export the four daily levels as CSV per run date, group and level; read all back."""
    out = _out(spark, out_dir, "availability")
    run_date = to_date_value(run_date or as_of)
    levels = history.history_levels(Fleet.at(spark, base_dir), as_of)
    tables.write_availability(levels, out, run_date)
    return tables.read_availability(spark, out)


def history_incremental_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                previous_cutoff="2025-04-24T08:00:00Z", cutoff=DEFAULT_AS_OF) -> DataFrame:
    """Refresh stored pass rates for only the stream-days touched since the last refresh.

    The store first holds the pass rates as of ``previous_cutoff``. A stream-day is
    touched when a record landed in ``(previous_cutoff, cutoff]`` falls in its band, or
    when it became expected since; touched stream-days are rescored from all records
    landed by ``cutoff`` and replace their rows; other stream-days keep theirs.
    """
    out = _out(spark, out_dir, "pass-rates-incremental")
    fleet = Fleet.at(spark, base_dir)
    store = f"{out}/pass_rates"
    base = history.history_scores(fleet, previous_cutoff, landed_by=previous_cutoff).rates
    tables.write_pass_rates(base, store)
    refresh_pass_rates(spark, fleet, store, previous_cutoff, cutoff)
    return tables.read_pass_rates(spark, store)


def refresh_pass_rates(spark: SparkSession, fleet: Fleet, store: str, previous_cutoff, cutoff) -> None:
    """Merge rescored touched stream-days into the pass-rate store at ``store``."""
    guard = fleet.config.guard_seconds
    old_days = deployment_days(fleet.deployments, previous_cutoff)
    new_days = deployment_days(fleet.deployments, cutoff)
    old_sd = expected_stream_days(fleet.science, old_days)
    new_sd = expected_stream_days(fleet.science, new_days)
    newly_expected = new_sd.join(old_sd, STREAM_KEY + ["date"], "left_anti")
    landed = fleet.records(dedupe=False).where(
        (F.col("ingest_ts") > ts_lit(previous_cutoff)) & (F.col("ingest_ts") <= ts_lit(cutoff))
    )
    touched_by_records = scoring.day_slices(landed, new_sd, guard).select(
        *STREAM_KEY, F.col("slice_date").alias("date")
    )
    touched = touched_by_records.unionByName(newly_expected).distinct().checkpoint()
    fresh = history.history_scores(fleet, cutoff, landed_by=cutoff, only_slices=touched).rates
    dates = touched.select(F.col("date").alias("slice_date")).distinct()
    stored = tables.read_pass_rates(spark, store)
    kept = stored.join(dates, "slice_date", "left_semi").join(
        touched.withColumnRenamed("date", "slice_date"), STREAM_KEY + ["slice_date"], "left_anti"
    )
    merged = kept.unionByName(fresh).checkpoint()
    tables.write_pass_rates(merged, store)


def history_restatements(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         previous_as_of="2025-04-24T08:00:00Z", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Availability flags of the previous weekly run that late data has changed since.

    The pass rates are scored once as the previous run saw them. Then only stream-days with
    records landed since are scored again, and the flags before and after are compared. Days
    that are merely new since the previous run are left out.
    """
    store = f"{_out(spark, out_dir, 'restatements')}/pass_rates"
    fleet = Fleet.at(spark, base_dir)
    covered = deployment_days(fleet.deployments, previous_as_of).where(
        F.col("date") < F.lit(to_date_value(previous_as_of))
    )

    def levels(run_time) -> DataFrame:
        expected = expected_daily_parameters(fleet.science, deployment_days(fleet.deployments, run_time))
        flags = history.flags_from_rates(expected, tables.read_pass_rates(spark, store), fleet.config.threshold_percent)
        return history.levels_from_flags(fleet, flags.join(covered, ["refdes", "date"], "left_semi"))

    tables.write_pass_rates(history.history_scores(fleet, previous_as_of, landed_by=previous_as_of).rates, store)
    # Written now, as the refresh replaces what it is read from.
    before = settled(levels(previous_as_of))
    refresh_pass_rates(spark, fleet, store, previous_as_of, as_of)
    return restatements.restated(before, levels(as_of))


# ================================================================ alerts


def _issue_levels(runs: alerts.ScienceRuns, fleet: Fleet, run: int) -> DataFrame:
    """The science run's failing keys at four levels, as snapshot rows."""
    cfg = fleet.config
    s = alerts.at_run(runs.missing, run).select(F.lit("stream").alias("level"), *STREAM_KEY)
    p = alerts.at_run(runs.failing, run).select(F.lit("parameter").alias("level"), *STREAM_KEY, "parameter")
    m = alerts.at_run(runs.methods(cfg), run).where(F.col("value") == 0).select(
        F.lit("method").alias("level"), "refdes", "method_type"
    )
    i = alerts.at_run(runs.instruments(cfg), run).where(F.col("value") == 0).select(
        F.lit("instrument").alias("level"), "refdes"
    )
    return s.unionByName(p, allowMissingColumns=True).unionByName(m, allowMissingColumns=True).unionByName(
        i, allowMissingColumns=True
    )


def issue_snapshot_store(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Save the science run's failing keys at four levels under its run date; read back."""
    out = _out(spark, out_dir, "science-snapshots")
    fleet = Fleet.at(spark, base_dir)
    runs = alerts.science_runs(fleet, as_of, 1)
    run_date = to_utc(as_of).date()
    snapshots.write_snapshot(_issue_levels(runs, fleet, 0), out, run_date)
    return snapshots.read_snapshot(spark, out, run_date)


def store_science_snapshots(spark: SparkSession, base_dir: str, store: str, first_as_of, n_runs: int) -> None:
    """Score ``n_runs`` daily science runs in one plan and store each run's snapshot."""
    fleet = Fleet.at(spark, base_dir)
    runs = alerts.science_runs(fleet, first_as_of, n_runs)
    levels = [_issue_levels(runs, fleet, r) for r in range(n_runs)]
    for r in range(n_runs):
        snapshots.write_snapshot(levels[r], store, to_utc(shift(first_as_of, days=r)).date())


def previous_snapshot(spark: SparkSession, store: str, run_date="2025-05-01") -> DataFrame:
    """The stored snapshot of the latest completed run strictly before ``run_date``."""
    return snapshots.previous_snapshot(spark, store, to_date_value(run_date))


def _write_status(status: DataFrame, out: str, run_date) -> None:
    status.coalesce(1).write.mode("overwrite").parquet(f"{out}/status/run_date={run_date.isoformat()}")


def science_alert_run(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily science alert: digest of missing, failing, new, resumed and annotated issues.

    Today and the previous day are scored in one plan. The run's issue snapshot is
    stored and recorded in the manifest, and the status per group is written.
    """
    out = _out(spark, out_dir, "science-alert")
    fleet = Fleet.at(spark, base_dir)
    runs = alerts.science_runs(fleet, shift(as_of, hours=-24), 2)
    run_date = to_utc(as_of).date()
    snapshots.write_snapshot(_issue_levels(runs, fleet, 1), f"{out}/snapshots", run_date)
    dig = settled(q.science_digest(fleet, runs, as_of))
    _write_status(issues.alert_status(dig, runs.expected), out, run_date)
    dig.write.mode("overwrite").parquet(f"{out}/digest/run_date={run_date.isoformat()}")
    return spark.read.parquet(f"{out}/digest/run_date={run_date.isoformat()}")


def engineering_alert_run(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily engineering alert: presence of non-science streams, triage, new and resumed."""
    out = _out(spark, out_dir, "engineering-alert")
    fleet = Fleet.at(spark, base_dir)
    expected = alerts.engineering_expected(fleet)
    beats = alerts.presence_runs(fleet, expected, shift(as_of, hours=-24), 2)
    run_date = to_utc(as_of).date()
    missing = alerts.at_run(beats, 1).where(~F.col("alive")).select(F.lit("stream").alias("level"), *STREAM_KEY)
    snapshots.write_snapshot(missing, f"{out}/snapshots", run_date)
    dig = settled(q.engineering_digest(fleet, expected, beats, as_of))
    _write_status(issues.alert_status(dig, expected), out, run_date)
    dig.write.mode("overwrite").parquet(f"{out}/digest/run_date={run_date.isoformat()}")
    return spark.read.parquet(f"{out}/digest/run_date={run_date.isoformat()}")


def platform_alert_run(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF,
                       group: str = "RS") -> DataFrame:
    """Daily platform alert over the watch list, with the total-outage alarm."""
    out = _out(spark, out_dir, "platform-alert")
    fleet = Fleet.at(spark, base_dir)
    expected = alerts.watched_expected(fleet, group)
    beats = alerts.presence_runs(fleet, expected, shift(as_of, hours=-24), 2)
    run_date = to_utc(as_of).date()
    missing = alerts.at_run(beats, 1).where(~F.col("alive")).select(F.lit("stream").alias("level"), *STREAM_KEY)
    snapshots.write_snapshot(missing, f"{out}/snapshots", run_date)
    dig = q.platform_digest(fleet, expected, beats, as_of)
    dig.write.mode("overwrite").parquet(f"{out}/digest/run_date={run_date.isoformat()}")
    return spark.read.parquet(f"{out}/digest/run_date={run_date.isoformat()}")


# ================================================================ data products


def clean_hourly_series(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the quality-controlled hourly series of every sensor while deployed.

    Readings in range count, recovered ones instead of live ones. The table is partitioned by
    day; a run replaces the days that it has readings for, so a rerun adds no duplicates.
    """
    out = _out(spark, out_dir, "hourly-series")
    fleet = Fleet.at(spark, base_dir)
    records = one_per_record(hourly.while_deployed(fleet.records(dedupe=False), fleet.deployments))
    series = hourly.hourly_series(records, fleet.ranges, fleet.config.clock_fields)
    dated = series.withColumn("date", utc_date("hour")).hint("rebalance", "date")
    tables.write_partitions(dated, out, ["date"])
    return spark.read.schema(dated.schema).parquet(out).select(*series.columns)


# ================================================================ sensors over time


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if no run has written it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def degradation_onsets(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """When each sensor's daily pass rate began to fall for good, long before the sensor fails.

    The state of every series is stored under the run's date. The next run with the same
    ``out_dir`` goes on from the latest state before its own date.
    """
    out = f"{_out(spark, out_dir, 'degradation')}/states"
    fleet, run_date = Fleet.at(spark, base_dir), to_utc(as_of).date()
    runs = _stored(spark, out, f"{degradation.STATE}, run_date date").where(F.col("run_date") < F.lit(run_date))
    before = runs.where(F.col("run_date") == F.lit(runs.agg(F.max("run_date")).first()[0])).drop("run_date")
    rates = history.history_scores(fleet, as_of).rates.where(~F.col("parameter").isin(*fleet.config.clock_fields))
    states = degradation.degradation_states(rates, before).withColumn("run_date", F.lit(run_date))
    tables.write_partitions(states, out, ["run_date"])
    return degradation.detections(_stored(spark, out, states.schema).where(F.col("run_date") == F.lit(run_date)))


def monthly_range_drift(spark: SparkSession, base_dir: str, out_dir: str | None = None, landed_by=DEFAULT_LANDED_BY) -> DataFrame:
    """How each sensor's readings move within their global range, month against month.

    Every run summarises only the readings that landed since the run before with the same
    ``out_dir``, and stores that beside the earlier summaries. Late readings count in their month.
    """
    out = f"{_out(spark, out_dir, 'range-drift')}/summaries"
    fleet = Fleet.at(spark, base_dir)
    stored = _stored(spark, out, f"{drift.SUMMARY}, landed_by timestamp")
    done = stored.where(F.col("landed_by") < ts_lit(landed_by)).agg(F.max("landed_by")).first()[0]
    records = fleet.records(landed_by=landed_by, dedupe=False)
    if done is not None:
        records = records.where(F.col("ingest_ts") > ts_lit(done))
    summaries = drift.monthly_summaries(records, fleet.ranges, fleet.config.clock_fields)
    tables.write_partitions(summaries.withColumn("landed_by", ts_lit(landed_by)), out, ["landed_by"])
    upto = _stored(spark, out, f"{drift.SUMMARY}, landed_by timestamp").where(F.col("landed_by") <= ts_lit(landed_by))
    return drift.monthly_quantiles(upto).join(fleet.ranges, ["refdes", "parameter"]).select(
        *drift.MONTH, "min_value", "max_value", "n_readings", "n_outside", *drift.SHARES, "previous_p50"
    )
