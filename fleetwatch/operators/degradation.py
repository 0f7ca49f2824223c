"""The day on which a sensor began to degrade: a cumulative sum of what its pass rate falls short.

Each series is followed day by day with a small state, which can be kept. A later run goes on
from it, unless late data has changed the days that it covers; then the series starts anew.
"""

from __future__ import annotations

from hashlib import sha256
from statistics import fmean, median

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.series import SERIES

#: Days that make a series' baseline.
BASELINE_DAYS = 14
#: Percentage points below the baseline that count as usual.
ALLOWANCE = 10.0
#: Sum of missing percentage points above which a series has degraded. The thousandths make
#: rounding errors harmless.
LIMIT = 150.001
ZERO = 0.001
#: ``recent`` holds the percentages of the baseline so far or, later, those since the onset.
STATE = (
    "refdes string, method string, stream string, parameter string, last_date date, seen string, baseline double, "
    "deficit double, onset_date date, recent array<double>, "
    "detections array<struct<onset_date:date,detected_date:date,baseline:double,mean_percent:double>>"
)
NEW = {"last_date": None, "seen": "", "baseline": None, "deficit": 0.0, "onset_date": None, "recent": [], "detections": []}


def digest_of(days: list[tuple]) -> str:
    return sha256(repr([(str(date), float(percent)) for date, percent in days]).encode()).hexdigest()


def follow(state: dict, days: list[tuple]) -> dict:
    """``state`` after further ``days``, pairs of date and percentage in order."""
    state = {**state, "recent": list(state["recent"]), "detections": list(state["detections"])}
    for date, percent in days:
        state["last_date"] = date
        if state["baseline"] is None:
            state["recent"].append(percent)
            if len(state["recent"]) == BASELINE_DAYS:
                state.update(baseline=median(state["recent"]), recent=[])
            continue
        deficit = state["deficit"] + state["baseline"] - percent - ALLOWANCE
        if deficit < ZERO:
            state.update(deficit=0.0, onset_date=None, recent=[])
            continue
        state.update(deficit=deficit, onset_date=state["onset_date"] or date, recent=[*state["recent"], percent])
        if deficit > LIMIT:
            found = {"onset_date": state["onset_date"], "detected_date": date, "baseline": state["baseline"]}
            state["detections"].append({**found, "mean_percent": fmean(state["recent"])})
            state.update(baseline=None, deficit=0.0, onset_date=None, recent=[])
    return state


def _go_on(key: tuple, rates: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
    days = sorted(zip(rates["slice_date"], rates["percent"]))
    state = states.iloc[0].to_dict() if len(states) else NEW
    covered = [d for d in days if state["last_date"] is not None and d[0] <= state["last_date"]]
    if state["seen"] != digest_of(covered):
        state, covered = NEW, []
    state = follow({k: None if k == "baseline" and pd.isna(state[k]) else state[k] for k in NEW}, days[len(covered) :])
    return pd.DataFrame([{**dict(zip(SERIES, key)), **state, "seen": digest_of(days)}])


def degradation_states(rates: DataFrame, before: DataFrame) -> DataFrame:
    """The state of every series after all of its daily pass ``rates``, going on from the states ``before``.

    Days without a percentage are passed over. A series has one row a day, so it fits into a task.
    """
    valid = rates.where(F.col("percent").isNotNull()).select(*SERIES, "slice_date", "percent")
    return valid.groupBy(*SERIES).cogroup(before.groupBy(*SERIES)).applyInPandas(_go_on, STATE)


def detections(states: DataFrame) -> DataFrame:
    return states.select(*SERIES, F.inline("detections"))
