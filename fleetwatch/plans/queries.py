"""Named queries over a fleet's landed tables.

Every function takes ``(spark, base_dir)`` plus keyword parameters with the fleet's
defaults, reads the tables under ``base_dir`` and returns a DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_AS_OF, SCIENCE_SECTIONS
from fleetwatch.functions.columns import (
    date_lit,
    join_on,
    method_type,
    refdes_subsite,
    report_group,
    shift,
    to_date_value,
    to_utc,
    utc_date,
)
from fleetwatch.operators import availability, catalog, issues, notes, scoring
from fleetwatch.operators.deployment import active_deployments as _active
from fleetwatch.operators.deployment import deployment_days as _deployment_days
from fleetwatch.operators.expected import expected_daily_parameters as _expected_daily
from fleetwatch.operators.expected import expected_now_engineering as _expected_now_engineering
from fleetwatch.operators.expected import expected_now_parameters as _expected_now_parameters
from fleetwatch.operators.expected import expected_stream_days
from fleetwatch.operators.observations import observations as _observations
from fleetwatch.operators.observations import range_check as _range_check
from fleetwatch.operators.observations import vector_readings as _vector_readings
from fleetwatch.operators.presence import silent_spells, total_outage
from fleetwatch.plans import alerts, history
from fleetwatch.plans.fleet import Fleet
from fleetwatch.session import settled
from fleetwatch.sources import metadata
from fleetwatch.sources.records import accepted_records, clock_column, rejected_records

STREAM_KEY = ["refdes", "method", "stream"]
PARAMETER_KEY = STREAM_KEY + ["parameter"]
ISSUE_COLUMNS = ["level", "refdes", "method", "stream", "parameter", "report_group"]
DIGEST_COLUMNS = ["report_group", "audience", "section", "refdes", "method", "stream", "parameter"]
WINDOW_RATE_COLUMNS = ["refdes", "method", "stream", "parameter", "n_pass", "n_points", "percent"]


def _fleet(spark: SparkSession, base_dir: str) -> Fleet:
    return Fleet.at(spark, base_dir)


# ================================================================ loads


def records_ingest(spark, base_dir) -> DataFrame:
    """Accepted records: one clean row per distinct record id that carries a clock."""
    f = _fleet(spark, base_dir)
    return accepted_records(f.tables.sensor_records, f.config.clock_fields)


def records_quarantine(spark, base_dir) -> DataFrame:
    """Delivered records without any clock, once per record id, with the reason."""
    f = _fleet(spark, base_dir)
    return rejected_records(f.tables.sensor_records, f.config.clock_fields)


def science_catalog_load(spark, base_dir) -> DataFrame:
    return _fleet(spark, base_dir).science


def stream_catalog_load(spark, base_dir) -> DataFrame:
    return _fleet(spark, base_dir).streams


def watch_list_load(spark, base_dir) -> DataFrame:
    return _fleet(spark, base_dir).watch_list()


def global_ranges(spark, base_dir) -> DataFrame:
    return _fleet(spark, base_dir).ranges


def deployments_load(spark, base_dir) -> DataFrame:
    return _fleet(spark, base_dir).deployments


def deployment_rejects(spark, base_dir) -> DataFrame:
    return metadata.deployment_rejects(_fleet(spark, base_dir).tables.deployments)


def annotations_load(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _fleet(spark, base_dir).annotations(as_of)


# ================================================================ catalog and deployments


def asset_dimension(spark, base_dir) -> DataFrame:
    return catalog.asset_dimension(_fleet(spark, base_dir).tables.science_catalog)


def reporting_groups(spark, base_dir) -> DataFrame:
    f = _fleet(spark, base_dir)
    return catalog.reporting_groups(f.tables.science_catalog, f.tables.stream_catalog, f.config)


def method_type_labels(spark, base_dir) -> DataFrame:
    f = _fleet(spark, base_dir)
    return catalog.method_type_labels(f.tables.science_catalog, f.tables.stream_catalog, f.config)


def live_streams(spark, base_dir) -> DataFrame:
    return catalog.live_streams(_fleet(spark, base_dir).science)


def engineering_streams(spark, base_dir) -> DataFrame:
    return catalog.engineering_streams(_fleet(spark, base_dir).streams)


def active_deployments(spark, base_dir) -> DataFrame:
    return _active(_fleet(spark, base_dir).deployments)


def deployment_days(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _deployment_days(_fleet(spark, base_dir).deployments, as_of)


def expected_daily_parameters(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base_dir)
    return _expected_daily(f.science, _deployment_days(f.deployments, as_of))


def expected_now_parameters(spark, base_dir) -> DataFrame:
    f = _fleet(spark, base_dir)
    return _expected_now_parameters(f.science, f.deployments, f.config)


def expected_now_engineering(spark, base_dir) -> DataFrame:
    f = _fleet(spark, base_dir)
    return _expected_now_engineering(f.streams, f.deployments, f.config)


# ================================================================ records to observations


def record_clocks(spark, base_dir) -> DataFrame:
    """One row per clock present on each accepted record, with its UTC date."""
    f = _fleet(spark, base_dir)
    recs = accepted_records(f.tables.sensor_records, f.config.clock_fields)
    clocks = F.array(
        *[F.struct(F.lit(c).alias("clock"), F.col(clock_column(c)).alias("clock_ts")) for c in f.config.clock_fields]
    )
    rows = recs.select("record_id", "refdes", "method", "stream", "event_ts", F.inline(clocks))
    return rows.where(F.col("clock_ts").isNotNull()).select(
        "record_id", "refdes", "method", "stream", "clock", "clock_ts", utc_date("clock_ts").alias("clock_date"),
        "event_ts",
    )


def observations(spark, base_dir) -> DataFrame:
    f = _fleet(spark, base_dir)
    return _observations(f.records(), f.ranges, f.config.clock_fields)


def vector_readings(spark, base_dir) -> DataFrame:
    f = _fleet(spark, base_dir)
    return _vector_readings(f.records(), f.ranges, f.config.clock_fields)


def range_check(spark, base_dir) -> DataFrame:
    f = _fleet(spark, base_dir)
    return _range_check(f.records(), f.ranges, clocks=f.config.clock_fields)


def range_check_open_bounds(spark, base_dir) -> DataFrame:
    f = _fleet(spark, base_dir)
    return _range_check(f.records(), f.ranges, open_bounds=True, clocks=f.config.clock_fields)


# ================================================================ History


def day_slices(spark, base_dir, as_of=DEFAULT_AS_OF, guard_seconds=5) -> DataFrame:
    _, _, sliced = history.history_slices(_fleet(spark, base_dir), as_of, guard_seconds)
    return sliced.select("record_id", "refdes", "method", "stream", "slice_date", "event_ts")


def capped_samples(spark, base_dir, as_of=DEFAULT_AS_OF, n=50) -> DataFrame:
    _, _, sliced = history.history_slices(_fleet(spark, base_dir), as_of, cap=n)
    return sliced.select("record_id", "refdes", "method", "stream", "slice_date", "event_ts")


def _history_counts(spark, base_dir, as_of):
    f = _fleet(spark, base_dir)
    s = history.history_scores(f, as_of)
    return f, scoring.slice_counts(s.checked, history.SLICE)


def modal_day(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, counts = _history_counts(spark, base_dir, as_of)
    return scoring.modal_days(counts, history.SLICE)


def sample_counts(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f, counts = _history_counts(spark, base_dir, as_of)
    modal = scoring.modal_days(counts, history.SLICE).select(*history.SLICE, "modal_date")
    kept = counts.join(modal, history.SLICE).where(F.col("obs_date") == F.col("modal_date"))
    return scoring.sample_points(kept, history.SLICE, f.config.clock_fields).select(
        *history.SLICE, "clock", "n_points"
    )


def daily_pass_rates(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return history.history_scores(_fleet(spark, base_dir), as_of).rates


def daily_pass_rates_no_guard(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return history.history_scores(_fleet(spark, base_dir), as_of, guard_seconds=0).rates


def daily_pass_rates_capped(spark, base_dir, as_of=DEFAULT_AS_OF, n=50) -> DataFrame:
    return history.history_scores(_fleet(spark, base_dir), as_of, cap=n).rates


def passing_parameter_days(spark, base_dir, as_of=DEFAULT_AS_OF, threshold=50) -> DataFrame:
    rates = history.history_scores(_fleet(spark, base_dir), as_of).rates
    return scoring.passing(rates, PARAMETER_KEY + ["date"], threshold)


def parameter_availability_daily(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base_dir)
    return history.parameter_flags(history.history_scores(f, as_of), f.config.threshold_percent)


def parameter_availability_expected_only(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base_dir)
    return history.parameter_flags(history.history_scores(f, as_of), f.config.threshold_percent, expected_only=True)


def stream_availability_daily(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return availability.stream_level(parameter_availability_daily(spark, base_dir, as_of), extra=["date"])


def method_availability_daily(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base_dir)
    streams = stream_availability_daily(spark, base_dir, as_of)
    return availability.method_level(streams, extra=["date"], config=f.config)


def instrument_availability_daily(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return availability.instrument_level(method_availability_daily(spark, base_dir, as_of), extra=["date"])


def history_levels(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The four daily availability levels of the weekly run, as one table."""
    return history.history_levels(_fleet(spark, base_dir), as_of)


def history_group_summary(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per level, reporting group and deployed day: how many expected keys were available,
    how many were expected, and the share, as the headline of the weekly report.

    Only the expected set counts (passing keys outside the catalog are left out), and the
    four levels come from one grouping-sets pass over the parameter flags.
    """
    f = _fleet(spark, base_dir)
    flags = history.parameter_flags(history.history_scores(f, as_of), f.config.threshold_percent, expected_only=True)
    levels = availability.all_levels(flags, extra=["date"], config=f.config)
    grp = report_group("refdes", f.config.group_overrides)
    summary = levels.groupBy("level", grp.alias("report_group"), "date").agg(
        F.sum("value").cast("bigint").alias("n_available"), F.count(F.lit(1)).alias("n_expected")
    )
    return summary.withColumn("share", F.col("n_available") / F.col("n_expected"))


def monthly_availability(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return history.monthly_availability(_fleet(spark, base_dir), as_of)


# ================================================================ science alert


def _science(spark, base_dir, as_of, n_runs=1, **kw):
    f = _fleet(spark, base_dir)
    first = shift(as_of, hours=-24 * (n_runs - 1))
    return f, alerts.science_runs(f, first, n_runs, **kw)


def lookback_slice(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, runs = _science(spark, base_dir, as_of)
    return runs.records.select("record_id", "refdes", "method", "stream", "event_ts")


def window_pass_rates(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, runs = _science(spark, base_dir, as_of)
    return runs.rates.select(*WINDOW_RATE_COLUMNS)


def window_pass_rates_full_window(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, runs = _science(spark, base_dir, as_of, modal_day=False)
    return runs.rates.select(*WINDOW_RATE_COLUMNS)


def service_capped_alert_scoring(spark, base_dir, as_of=DEFAULT_AS_OF, n=1000) -> DataFrame:
    """Science window scoring on at most ``n`` records per stream, evenly spread in time,
    as the data service returned them, with the resulting 0/1 parameter flag."""
    f, runs = _science(spark, base_dir, as_of, cap=n)
    # The capped scores feed both the flags and the returned rates; write them once.
    runs.rates = settled(runs.rates)
    flags = alerts.at_run(runs.parameters, 0)
    rates = alerts.at_run(runs.rates, 0).select(*WINDOW_RATE_COLUMNS)
    return flags.join(rates, PARAMETER_KEY, "left").select(
        *PARAMETER_KEY, "report_group", "n_pass", "n_points", "percent", "value"
    )


def parameter_availability_now(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, runs = _science(spark, base_dir, as_of)
    return alerts.at_run(runs.parameters, 0).select(*PARAMETER_KEY, "report_group", "value")


def stream_availability_now(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, runs = _science(spark, base_dir, as_of)
    return alerts.at_run(runs.streams, 0).select(*STREAM_KEY, "report_group", "value")


def method_availability_now(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f, runs = _science(spark, base_dir, as_of)
    return alerts.at_run(runs.methods(f.config), 0).select("refdes", "method_type", "report_group", "value")


def instrument_availability_now(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f, runs = _science(spark, base_dir, as_of)
    return alerts.at_run(runs.instruments(f.config), 0).select("refdes", "report_group", "value")


def missing_streams_now(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, runs = _science(spark, base_dir, as_of)
    return alerts.at_run(runs.missing, 0).select(*STREAM_KEY, "report_group")


def failing_parameters(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, runs = _science(spark, base_dir, as_of)
    return alerts.at_run(runs.failing, 0).select(*PARAMETER_KEY, "report_group")


def instrument_outages(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = _fleet(spark, base_dir)
    expected = _expected_now_parameters(f.science, f.deployments, f.config)
    return alerts.science_outages(f, expected, as_of).select("refdes", "report_group")


def _triage(f, runs, as_of, run=0):
    missing = alerts.at_run(runs.missing, run).select(*STREAM_KEY, "report_group")
    covered = alerts.science_outages(f, runs.expected, as_of).select("refdes")
    return missing, covered


def missing_stream_triage(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f, runs = _science(spark, base_dir, as_of)
    missing, covered = _triage(f, runs, as_of)
    return notes.triage(missing, covered).select(*STREAM_KEY, "report_group", "annotated")


def stale_annotations(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f, runs = _science(spark, base_dir, as_of)
    missing, _ = _triage(f, runs, as_of)
    covered = alerts.science_outages(f, runs.expected, as_of).select("refdes", "report_group")
    return notes.stale(covered, missing).select("refdes", "report_group")


def _changes(spark, base_dir, as_of, require_pass=False):
    f, runs = _science(spark, base_dir, as_of, n_runs=2)
    return f, runs, alerts.at_run(alerts.science_transitions(runs, require_pass), 1)


def new_issues(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, _, ch = _changes(spark, base_dir, as_of)
    return ch.where(F.col("change") == "new").select(*ISSUE_COLUMNS)


def resumed_issues(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, _, ch = _changes(spark, base_dir, as_of)
    return ch.where(F.col("change") == "resumed").select(*ISSUE_COLUMNS)


def resumed_issues_require_pass(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, _, ch = _changes(spark, base_dir, as_of, require_pass=True)
    return ch.where(F.col("change") == "resumed").select(*ISSUE_COLUMNS)


def science_digest(f: Fleet, runs, as_of) -> DataFrame:
    """The science digest of the last run in ``runs`` (which must hold two runs).

    The run comparison and the triage are small tables kept after their first use; every
    section is a filter over one of them.
    """
    today = runs.n_runs - 1
    ch = settled(alerts.at_run(alerts.science_transitions(runs), today))
    missing = alerts.at_run(runs.missing, today).select(*STREAM_KEY, "report_group")
    covered = settled(alerts.science_outages(f, runs.expected, as_of).select("refdes", "report_group"))
    tri = settled(notes.triage(missing, covered.select("refdes")))
    new, resumed = F.col("change") == "new", F.col("change") == "resumed"
    stream, param = F.col("level") == "stream", F.col("level") == "parameter"
    sect = [
        issues.section(ch.where(new & stream), "stream_new"),
        issues.section(notes.stale(covered, missing), "stale_annotation"),
        issues.section(ch.where(new & param), "parameter_new"),
        issues.section(ch.where(resumed & stream), "stream_resumed"),
        issues.section(ch.where(resumed & param), "parameter_resumed"),
        issues.section(tri.where(~F.col("annotated")), "missing_unannotated"),
        issues.section(tri.where(F.col("annotated")), "missing_annotated"),
        issues.section(alerts.at_run(runs.failing, today), "parameter_failing"),
    ]
    return issues.digest(sect, f.config).select(*DIGEST_COLUMNS)


def method_instrument_changes(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """New and resumed science issues at the method-family and instrument levels.

    An issue at these levels is a (refdes, method family) or an instrument flagged 0 in
    the 24-hour window. Today's run is compared with the run 24 hours earlier: ``new`` is
    failing only today, ``resumed`` failed before, not today, and is still expected.
    """
    f, runs = _science(spark, base_dir, as_of, n_runs=2)
    cfg = f.config
    null_type = F.lit(None).cast("string").alias("method_type")
    methods = runs.methods(cfg).where(F.col("value") == 0).select(
        "run", F.lit("method").alias("level"), "refdes", "method_type", "report_group"
    )
    instruments = runs.instruments(cfg).where(F.col("value") == 0).select(
        "run", F.lit("instrument").alias("level"), "refdes", null_type, "report_group"
    )
    typed = runs.expected.select("refdes", method_type("method", cfg.method_families).alias("method_type"))
    expected = typed.select(F.lit("method").alias("level"), "refdes", "method_type").unionByName(
        typed.select(F.lit("instrument").alias("level"), "refdes", null_type)
    )
    keys = ["level", "refdes", "method_type"]
    ch = issues.run_transitions(methods.unionByName(instruments), expected, keys + ["report_group"], 2,
                                expected_keys=keys)
    return alerts.at_run(ch, 1).select("change", *keys, "report_group")


def alert_digest(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f, runs = _science(spark, base_dir, as_of, n_runs=2)
    return science_digest(f, runs, as_of)


def alert_status(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f, runs = _science(spark, base_dir, as_of, n_runs=2)
    return issues.alert_status(science_digest(f, runs, as_of), runs.expected)


def alert_section_counts(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f, runs = _science(spark, base_dir, as_of, n_runs=2)
    return issues.section_counts(science_digest(f, runs, as_of), runs.expected, SCIENCE_SECTIONS)


def alert_backfill_transitions(spark, base_dir, first_run="2025-02-02", last_run="2025-05-01") -> DataFrame:
    """New and resumed science issues for every consecutive pair of daily runs, in one plan."""
    first_day, last_day = to_date_value(first_run), to_date_value(last_run)
    n_runs = (last_day - first_day).days + 2
    first_as_of = to_utc(f"{first_day.isoformat()}T08:00:00Z")
    f = _fleet(spark, base_dir)
    runs = alerts.science_runs(f, shift(first_as_of, days=-1), n_runs)
    ch = alerts.science_transitions(runs)
    origin = date_lit(shift(first_as_of, days=-1))
    return ch.select(
        F.date_add(origin, F.col("run")).alias("run_date"),
        "change", "level", "refdes", "method", "stream", "parameter",
    )


# ================================================================ engineering alert


def _engineering(spark, base_dir, as_of, n_runs=1):
    f = _fleet(spark, base_dir)
    expected = alerts.engineering_expected(f)
    first = shift(as_of, hours=-24 * (n_runs - 1))
    return f, expected, alerts.presence_runs(f, expected, first, n_runs)


def stream_silent_spells(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per expected science stream of the History set, each run of consecutive deployed
    days with no accepted record dated that day (UTC date of its event time, no guard
    band), with its first and last date and length. Records landed after ``as_of`` and
    days from ``as_of`` on are left out."""
    f = _fleet(spark, base_dir)
    stream_days = expected_stream_days(f.science, _deployment_days(f.deployments, as_of)).where(
        F.col("date") < date_lit(to_utc(as_of).date())
    )
    return silent_spells(stream_days, f.records(landed_by=as_of, dedupe=False)).select(
        *STREAM_KEY, "start_date", "end_date", "n_days"
    )


def stream_heartbeats(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, _, beats = _engineering(spark, base_dir, as_of)
    return alerts.at_run(beats, 0).select(*STREAM_KEY, "report_group", "last_seen", "alive")


def engineering_availability_now(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    beats = stream_heartbeats(spark, base_dir, as_of)
    return beats.select(*STREAM_KEY, F.col("alive").cast("int").alias("value"))


def _engineering_triage(f, expected, beats, as_of, run):
    today = alerts.at_run(beats, run)
    missing = today.where(~F.col("alive")).select(*STREAM_KEY, "report_group")
    instruments = expected.select("refdes", "report_group").distinct()
    covered = notes.covered_instruments(instruments, notes.open_outage_notes(f.annotations(as_of)), scope="sensor")
    return missing, covered


def engineering_triage(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    f, expected, beats = _engineering(spark, base_dir, as_of)
    missing, covered = _engineering_triage(f, expected, beats, as_of, 0)
    tri = notes.triage(missing, covered.select("refdes")).select(*STREAM_KEY, "report_group", "annotated")
    st = notes.stale(covered, missing).select(
        "refdes", F.lit(None).cast("string").alias("method"), F.lit(None).cast("string").alias("stream"),
        "report_group", F.lit(True).alias("annotated"),
    )
    return tri.unionByName(st)


def engineering_issue_changes(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected engineering streams newly missing today (``new``) or missing at the previous
    run and present today while still expected (``resumed``). Each run counts only records
    landed by its own run time."""
    _, expected, beats = _engineering(spark, base_dir, as_of, n_runs=2)
    ch = alerts.at_run(alerts.presence_transitions(beats, expected, 2), 1)
    return ch.select("change", *STREAM_KEY, "report_group")


def engineering_digest(f, expected, beats, as_of) -> DataFrame:
    ch = alerts.at_run(alerts.presence_transitions(beats, expected, 2), 1)
    missing, covered = _engineering_triage(f, expected, beats, as_of, 1)
    tri = notes.triage(missing, covered.select("refdes"))
    sect = [
        issues.section(ch.where(F.col("change") == "new"), "stream_new"),
        issues.section(notes.stale(covered, missing), "stale_annotation"),
        issues.section(ch.where(F.col("change") == "resumed"), "stream_resumed"),
        issues.section(tri.where(~F.col("annotated")), "missing_unannotated"),
        issues.section(tri.where(F.col("annotated")), "missing_annotated"),
    ]
    return issues.digest(sect, f.config).select(*DIGEST_COLUMNS)


def engineering_alert(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The engineering alert's digest (no outputs written)."""
    f, expected, beats = _engineering(spark, base_dir, as_of, n_runs=2)
    return engineering_digest(f, expected, beats, as_of)


# ================================================================ platform alert


def _platform(spark, base_dir, as_of, group="RS", n_runs=1):
    f = _fleet(spark, base_dir)
    expected = alerts.watched_expected(f, group)
    first = shift(as_of, hours=-24 * (n_runs - 1))
    return f, expected, alerts.presence_runs(f, expected, first, n_runs)


def watched_heartbeats(spark, base_dir, as_of=DEFAULT_AS_OF, group="RS") -> DataFrame:
    _, _, beats = _platform(spark, base_dir, as_of, group)
    return alerts.at_run(beats, 0).select(*STREAM_KEY, "report_group", "last_seen", "alive")


def total_outage_alarm(spark, base_dir, as_of=DEFAULT_AS_OF, group="RS") -> DataFrame:
    return total_outage(watched_heartbeats(spark, base_dir, as_of, group)).select(
        "report_group", "n_watched", "n_alive"
    )


def _platform_triage(f, beats, as_of, run, scope):
    missing = alerts.at_run(beats, run).where(~F.col("alive")).select(*STREAM_KEY, "report_group")
    site_notes = notes.open_outage_notes(f.annotations(as_of), site_level_only=True)
    covered = notes.covered_instruments(missing.select("refdes").distinct(), site_notes, scope=scope)
    return notes.triage(missing, covered).select(*STREAM_KEY, "report_group", "annotated")


def platform_triage(spark, base_dir, as_of=DEFAULT_AS_OF, group="RS") -> DataFrame:
    f, _, beats = _platform(spark, base_dir, as_of, group)
    return _platform_triage(f, beats, as_of, 0, "subsite")


def platform_triage_node_scope(spark, base_dir, as_of=DEFAULT_AS_OF, group="RS") -> DataFrame:
    f, _, beats = _platform(spark, base_dir, as_of, group)
    return _platform_triage(f, beats, as_of, 0, "node")


def platform_issue_changes(spark, base_dir, as_of=DEFAULT_AS_OF, group="RS") -> DataFrame:
    _, expected, beats = _platform(spark, base_dir, as_of, group, n_runs=2)
    ch = alerts.at_run(alerts.presence_transitions(beats, expected, 2), 1)
    return ch.select("change", *STREAM_KEY, "report_group")


def platform_digest(f, expected, beats, as_of) -> DataFrame:
    ch = alerts.at_run(alerts.presence_transitions(beats, expected, 2), 1)
    tri = _platform_triage(f, beats, as_of, 1, "subsite")
    alarm = total_outage(alerts.at_run(beats, 1))
    sect = [
        issues.section(ch.where(F.col("change") == "new"), "stream_new"),
        issues.section(ch.where(F.col("change") == "resumed"), "stream_resumed"),
        issues.section(tri.where(~F.col("annotated")), "missing_unannotated"),
        issues.section(tri.where(F.col("annotated")), "missing_annotated"),
        issues.section(alarm.select("report_group"), "total_outage"),
    ]
    return issues.digest(sect, f.config).select(*DIGEST_COLUMNS)


def platform_alert(spark, base_dir, as_of=DEFAULT_AS_OF, group="RS") -> DataFrame:
    """The platform alert's digest (no outputs written)."""
    f, expected, beats = _platform(spark, base_dir, as_of, group, n_runs=2)
    return platform_digest(f, expected, beats, as_of)
