"""The daily alerts: science (range quality), engineering and platform (presence).

Each alert can be evaluated for a run of consecutive days in one plan: records are
tagged with the run whose 24-hour window holds them (a column, not a join), and the
run index becomes part of every key. A single day is one run; "today versus the
previous run" is two runs; a backfill is many.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_AS_OF
from fleetwatch.functions.columns import join_on, report_group, shift, to_utc
from fleetwatch.operators import availability, notes, scoring
from fleetwatch.operators.expected import expected_now_engineering, expected_now_parameters
from fleetwatch.operators.issues import run_transitions
from fleetwatch.operators.observations import checked_observations
from fleetwatch.operators.presence import heartbeats
from fleetwatch.plans.fleet import Fleet
from fleetwatch.sources.records import one_per_record
from fleetwatch.session import settled

STREAM_KEY = ["refdes", "method", "stream"]
PARAMETER_KEY = STREAM_KEY + ["parameter"]
RUN = "run"


def windowed_records(fleet: Fleet, first_as_of, n_runs: int, expected_streams: DataFrame) -> DataFrame:
    """Accepted records of expected streams tagged with their run, landed by that run."""
    last_as_of = shift(first_as_of, days=n_runs - 1)
    recs = fleet.records(
        landed_by=last_as_of, event_from=shift(first_as_of, hours=-24), event_to=last_as_of, dedupe=False
    )
    tagged = scoring.run_windows(recs, first_as_of, n_runs)
    return one_per_record(tagged.join(expected_streams, STREAM_KEY, "left_semi"))


def _runs(df: DataFrame, n_runs: int) -> DataFrame:
    return df.withColumn(RUN, F.explode(F.sequence(F.lit(0), F.lit(n_runs - 1))))


# ---------------------------------------------------------------- science


class ScienceRuns:
    """The scored science runs. Records, pass rates and the per-key flags are built on
    first use; the flags are small (one row per expected key and run) and every alert
    section derives from them, so they are written once to the checkpoint folder."""

    def __init__(self, fleet: Fleet, expected: DataFrame, records: DataFrame, rates: DataFrame,
                 first_as_of, n_runs: int):
        self.fleet = fleet
        self.expected = expected
        self.records = records
        self.rates = rates
        self.first_as_of = first_as_of
        self.n_runs = n_runs

    @cached_property
    def parameters(self) -> DataFrame:
        cfg = self.fleet.config
        passed = scoring.passing(self.rates, [RUN] + PARAMETER_KEY, cfg.threshold_percent)
        params = availability.reconcile(_runs(self.expected, self.n_runs), passed, [RUN] + PARAMETER_KEY)
        return settled(params.withColumn("report_group", report_group("refdes", cfg.group_overrides)))

    @cached_property
    def streams(self) -> DataFrame:
        return settled(availability.stream_level(self.parameters, extra=[RUN, "report_group"]))

    @property
    def missing(self) -> DataFrame:
        return self.streams.where(F.col("value") == 0).drop("value")

    @property
    def failing(self) -> DataFrame:
        ranged_pairs = self.fleet.ranges.select("refdes", "parameter").distinct()
        return (
            self.parameters.where(F.col("value") == 0)
            .drop("value")
            .join(self.missing.select(RUN, *STREAM_KEY), [RUN] + STREAM_KEY, "left_anti")
            .join(ranged_pairs, ["refdes", "parameter"], "left_semi")
        )

    def methods(self, config) -> DataFrame:
        return availability.method_level(self.streams, extra=[RUN, "report_group"], config=config)

    def instruments(self, config) -> DataFrame:
        return availability.instrument_level(self.methods(config), extra=[RUN, "report_group"])


def science_runs(
    fleet: Fleet,
    first_as_of=DEFAULT_AS_OF,
    n_runs: int = 1,
    modal_day: bool = True,
    cap: int | None = None,
    open_bounds: bool = False,
) -> ScienceRuns:
    """Score the live science streams for ``n_runs`` daily runs starting at ``first_as_of``."""
    cfg = fleet.config
    expected = expected_now_parameters(fleet.science, fleet.deployments, cfg)
    recs = windowed_records(fleet, first_as_of, n_runs, expected.select(*STREAM_KEY).distinct())
    if cap is not None:
        recs = scoring.cap_records(recs, [RUN] + STREAM_KEY, cap)
    checked = checked_observations(recs, fleet.ranges, carry=[RUN], open_bounds=open_bounds, clocks=cfg.clock_fields)
    rates = scoring.pass_rates(checked, [RUN] + STREAM_KEY, modal_day=modal_day, clocks=cfg.clock_fields)
    return ScienceRuns(fleet, expected, recs, rates, first_as_of, n_runs)


def science_transitions(runs: ScienceRuns, require_pass: bool = False) -> DataFrame:
    """New and resumed stream and parameter issues between consecutive runs.

    Both levels go through one grouped comparison; the stream level has a null
    parameter, which the key join matches null-safely.
    """
    null_param = F.lit(None).cast("string").alias("parameter")
    issues_all = runs.missing.select(RUN, F.lit("stream").alias("level"), *STREAM_KEY, null_param,
                                     "report_group").unionByName(
        runs.failing.select(RUN, F.lit("parameter").alias("level"), *PARAMETER_KEY, "report_group")
    )
    expected = runs.expected.select(F.lit("stream").alias("level"), *STREAM_KEY, null_param).unionByName(
        runs.expected.select(F.lit("parameter").alias("level"), *PARAMETER_KEY)
    )
    keys = ["level"] + PARAMETER_KEY
    ch = run_transitions(issues_all, expected, keys + ["report_group"], runs.n_runs, expected_keys=keys)
    if require_pass:
        ok = runs.parameters.where(F.col("value") == 1).select(RUN, *PARAMETER_KEY, F.lit(True).alias("_ok"))
        ch = join_on(ch, ok, [RUN] + PARAMETER_KEY, "left").where(
            (F.col("change") == "new") | (F.col("level") == "stream") | F.col("_ok").isNotNull()
        ).drop("_ok")
    cols = [RUN, "change", "level", "refdes", "method", "stream", "parameter", "report_group"]
    return ch.select(*cols)


def science_outages(fleet: Fleet, expected: DataFrame, as_of) -> DataFrame:
    """Live science instruments covered by an open not-operational note."""
    instruments = expected.select("refdes", "report_group").distinct()
    return notes.covered_instruments(instruments, notes.open_outage_notes(fleet.annotations(as_of)), scope="sensor")


def at_run(df: DataFrame, run: int) -> DataFrame:
    return df.where(F.col(RUN) == run).drop(RUN)


# ---------------------------------------------------------------- presence


def presence_runs(fleet: Fleet, expected: DataFrame, first_as_of, n_runs: int) -> DataFrame:
    """Heartbeats of the expected streams for each run."""
    recs = windowed_records(fleet, first_as_of, n_runs, expected.select(*STREAM_KEY).distinct())
    return settled(heartbeats(_runs(expected, n_runs), recs, extra=[RUN]))


def engineering_expected(fleet: Fleet) -> DataFrame:
    return expected_now_engineering(fleet.streams, fleet.deployments, fleet.config)


def watched_expected(fleet: Fleet, group: str = "RS") -> DataFrame:
    """The watch list as expected streams, all reporting under the caller's group."""
    return fleet.watch_list().withColumn("report_group", F.lit(group))


def presence_transitions(beats: DataFrame, expected: DataFrame, n_runs: int) -> DataFrame:
    missing = beats.where(~F.col("alive")).select(RUN, *STREAM_KEY, "report_group")
    return run_transitions(missing, expected, STREAM_KEY + ["report_group"], n_runs, expected_keys=STREAM_KEY)


def previous_day(as_of):
    return shift(to_utc(as_of), hours=-24)
