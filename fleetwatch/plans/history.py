"""History: daily 0/1 availability of every deployed parameter, stream, method family
and instrument, recomputed over all landed records.

Plan shape: records are filtered to expected stream-days by a semi join (broadcast when
the measured stream-day table is small), de-duplicated by record id (one shuffle on a
uniform key), exploded to observations and reduced to counts per (stream-day, date,
parameter) with partial aggregation. Everything after that works on count rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_AS_OF
from fleetwatch.functions.columns import report_group, utc_date
from fleetwatch.operators import availability, scoring
from fleetwatch.operators.deployment import deployment_days
from fleetwatch.operators.expected import expected_daily_parameters, expected_stream_days
from fleetwatch.operators.observations import checked_observations
from fleetwatch.plans.fleet import Fleet
from fleetwatch.sources.records import one_per_record

STREAM_KEY = ["refdes", "method", "stream"]
PARAMETER_KEY = STREAM_KEY + ["parameter"]
SLICE = STREAM_KEY + ["slice_date"]
RATE_COLUMNS = ["refdes", "method", "stream", "parameter", "slice_date", "date", "n_pass", "n_points", "percent"]


@dataclass
class HistoryScores:
    days: DataFrame
    expected: DataFrame
    slices: DataFrame
    checked: DataFrame
    rates: DataFrame


def history_slices(
    fleet: Fleet,
    as_of=DEFAULT_AS_OF,
    guard_seconds: int | None = None,
    cap: int | None = None,
    landed_by=None,
    only_slices: DataFrame | None = None,
) -> tuple:
    """Deployment days, the expected set and the records of each expected stream-day.

    ``only_slices`` (refdes, method, stream, date) restricts scoring to those stream-days.
    """
    guard = fleet.config.guard_seconds if guard_seconds is None else guard_seconds
    days = deployment_days(fleet.deployments, as_of)
    expected = expected_daily_parameters(fleet.science, days)
    stream_days = expected_stream_days(fleet.science, days)
    recs = fleet.records(landed_by=landed_by, dedupe=False)
    if only_slices is not None:
        stream_days = stream_days.join(only_slices, STREAM_KEY + ["date"], "left_semi")
        # Dates are few, so records of other days drop out before their payloads are shuffled.
        dates = F.broadcast(only_slices.select("date").distinct())
        recs = recs.join(dates, utc_date("event_ts") == F.col("date"), "left_semi")
    sliced = one_per_record(scoring.day_slices(recs, stream_days, guard))
    if cap is not None:
        sliced = scoring.cap_records(sliced, SLICE, cap)
    return days, expected, sliced


def history_scores(
    fleet: Fleet,
    as_of=DEFAULT_AS_OF,
    guard_seconds: int | None = None,
    cap: int | None = None,
    landed_by=None,
    open_bounds: bool = False,
    only_slices: DataFrame | None = None,
) -> HistoryScores:
    days, expected, sliced = history_slices(fleet, as_of, guard_seconds, cap, landed_by, only_slices)
    checked = checked_observations(sliced, fleet.ranges, carry=["slice_date"], open_bounds=open_bounds,
                                   clocks=fleet.config.clock_fields)
    rates = scoring.pass_rates(checked, SLICE, modal_day=True, clocks=fleet.config.clock_fields)
    return HistoryScores(days, expected, sliced, checked, rates.select(*RATE_COLUMNS))


def parameter_flags(scores: HistoryScores, threshold: float = 50.0, expected_only: bool = False) -> DataFrame:
    return flags_from_rates(scores.expected, scores.rates, threshold, expected_only)


def flags_from_rates(expected: DataFrame, rates: DataFrame, threshold: float = 50.0, expected_only: bool = False):
    """Daily parameter flags from the expected set and (stored or fresh) pass rates."""
    passed = scoring.passing(rates, PARAMETER_KEY + ["date"], threshold)
    return availability.reconcile(expected, passed, PARAMETER_KEY + ["date"], expected_only)


def levels_from_flags(fleet: Fleet, flags: DataFrame) -> DataFrame:
    levels = availability.all_levels(flags, extra=["date"], config=fleet.config)
    return levels.select(
        "level",
        report_group("refdes", fleet.config.group_overrides).alias("report_group"),
        "refdes",
        "method_type",
        "method",
        "stream",
        "parameter",
        "date",
        "value",
    )


def history_levels(fleet: Fleet, as_of=DEFAULT_AS_OF, expected_only: bool = False, scores: HistoryScores | None = None) -> DataFrame:
    """The four daily levels in one table, with reporting group."""
    scores = scores or history_scores(fleet, as_of)
    flags = parameter_flags(scores, fleet.config.threshold_percent, expected_only)
    levels = availability.all_levels(flags, extra=["date"], config=fleet.config)
    return levels.select(
        "level",
        report_group("refdes", fleet.config.group_overrides).alias("report_group"),
        "refdes",
        "method_type",
        "method",
        "stream",
        "parameter",
        "date",
        "value",
    )


def monthly_availability(fleet: Fleet, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Available and expected days per month at parameter, stream and instrument level,
    over the expected set only.

    The daily levels come from one grouping-sets pass over the parameter flags, and one
    aggregation turns all three levels into months.
    """
    flags = parameter_flags(history_scores(fleet, as_of), fleet.config.threshold_percent, expected_only=True)
    levels = availability.all_levels(flags, extra=["date"], config=fleet.config).where(F.col("level") != "method")
    months = availability.monthly(levels, ["level"] + PARAMETER_KEY)
    return months.select("level", *PARAMETER_KEY, "month", "available_days", "expected_days", "ratio")
