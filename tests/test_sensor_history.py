"""Sensors over months: runs that go on from stored states equal one run over everything."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from fleetwatch.operators import degradation
from fleetwatch.plans import jobs, queries

KEY = ["refdes", "method", "stream", "parameter"]


def plain_onsets(days):
    found, start = [], 0
    while start + 14 < len(days):
        first = sorted(p for _, p in days[start : start + 14])
        baseline, deficit, onset = (first[6] + first[7]) / 2, 0.0, start + 14
        for i in range(start + 14, len(days)):
            deficit += baseline - days[i][1] - 10
            if deficit < 0.001:
                deficit, onset = 0.0, i + 1
            if deficit > 150.001:
                since = [p for _, p in days[onset : i + 1]]
                found.append((days[onset][0], days[i][0], baseline, pytest.approx(sum(since) / len(since))))
                start = i + 1
                break
        else:
            break
    return found


def onsets(df):
    rows = defaultdict(list)
    for r in df.orderBy("detected_date").collect():
        rows[tuple(r[k] for k in KEY)].append((r.onset_date, r.detected_date, r.baseline, r.mean_percent))
    return dict(rows)


def test_degradation_goes_on_from_any_day(spark):
    rng = random.Random(8)
    series = {}
    for n in range(12):
        level, days = 95.0, []
        for i in range(150):
            level = level - rng.choice([0, 0, 4, 30]) if i % 60 > 20 else 95.0
            if rng.random() < 0.9:
                days.append((date(2024, 1, 1) + timedelta(i), max(level + rng.randint(-5, 5), 0.0)))
        series["r", "m" if n % 2 else None, "s", f"p{n}"] = days
    rows = [(*k, *d) for k, days in series.items() for d in days]
    schema = "refdes string, method string, stream string, parameter string, slice_date date, percent double"
    expected = {k: v for k, days in series.items() if (v := plain_onsets(days))}
    assert len(expected) > 5
    states = spark.createDataFrame([], degradation.STATE)
    for end in (date(2024, 1, 10), date(2024, 3, 3), date(2024, 6, 30)):
        # Late data raises a value of one series after the first run.
        late = [(*r[:5], 100.0) if end.month == 1 and r[3] == "p3" else r for r in rows if r[4] <= end]
        states = degradation.degradation_states(spark.createDataFrame(late, schema), states).checkpoint()
    assert onsets(degradation.detections(states)) == expected


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_degradation_runs_equal_a_plain_loop(spark, request, tmp_path, tables):
    base_dir = request.getfixturevalue(tables)
    days = defaultdict(list)
    for r in queries.daily_pass_rates(spark, base_dir).where("percent is not null and parameter not in ('time', 'met_timeflx')").collect():
        days[tuple(r[k] for k in KEY)].append((r.slice_date, r.percent))
    expected = {k: v for k, d in days.items() if (v := plain_onsets(sorted(d)))}
    out = str(tmp_path / "runs")
    jobs.degradation_onsets(spark, base_dir, out, as_of="2025-03-20T08:00:00Z")
    for _ in range(2):
        assert onsets(jobs.degradation_onsets(spark, base_dir, out)) == expected


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_monthly_drift_from_several_runs_equals_all_readings(spark, request, tmp_path, tables):
    base_dir = request.getfixturevalue(tables)
    readings, outside = defaultdict(list), defaultdict(int)
    for r in queries.range_check(spark, base_dir).where("value is not null and not isnan(value)").collect():
        key = (r.refdes, r.parameter, r.obs_date.replace(day=1))
        readings[key].append(r.value)
        outside[key] += not r.passed
    out = str(tmp_path / "runs")
    for landed_by in ("2025-03-10T00:00:00Z", "2025-04-02T00:00:00Z", jobs.DEFAULT_LANDED_BY, jobs.DEFAULT_LANDED_BY):
        rows = jobs.monthly_range_drift(spark, base_dir, out, landed_by=landed_by)
    rows = {(r.refdes, r.parameter, r.month): r for r in rows.collect()}
    assert rows.keys() == readings.keys()
    for key, r in rows.items():
        values = np.array(readings[key])
        assert (r.n_readings, r.n_outside) == (len(values), outside[key])
        for p, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert (values < v).mean() <= p + 0.01 and (values <= v).mean() >= p - 0.01
        before = rows.get((*key[:2], (r.month - timedelta(days=1)).replace(day=1)))
        assert r.previous_p50 == (before.p50 if before else None)
