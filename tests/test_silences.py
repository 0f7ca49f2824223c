"""Silences and misspelt names against plain loops."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from fleet_builder import build, ms, record
from fleetwatch.config import DEFAULT_AS_OF
from fleetwatch.operators.outages import block_groups, common_causes
from fleetwatch.plans import queries, silences

A = "RS01ABCD-NODE1-01-CTDXYZ001"
B = "RS01ABCD-NODE2-02-OPTXYZ002"
START, END = datetime(2025, 2, 1), DEFAULT_AS_OF.replace(tzinfo=None)
DAY = timedelta(days=1)


def expected_silences(spark, base_dir):
    """Each silence with the numbers of its hours that are undeployed, noted and unexplained, hour by hour."""
    seen = defaultdict(list)
    for r in queries.records_ingest(spark, base_dir).select("refdes", "method", "stream", "event_ts").collect():
        if START <= r.event_ts < END:
            seen[r.refdes, r.method, r.stream].append(r.event_ts.replace(microsecond=0))
    gaps = []
    for key in {(r.refdes, r.method, r.stream) for r in queries.live_streams(spark, base_dir).collect()}:
        times = [START, *sorted(seen[key]), END]
        gaps += [(*key, a, b) for a, b in zip(times, times[1:]) if b - a > DAY]
    return gaps


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_silences_equal_a_plain_loop(spark, request, tables):
    base_dir = request.getfixturevalue(tables)
    rows = silences.explained_silences(spark, base_dir).collect()
    gaps = expected_silences(spark, base_dir)
    assert Counter(tuple(r)[:5] for r in rows) == Counter(gaps)
    deployed = defaultdict(list)
    for d in queries.deployments_load(spark, base_dir).collect():
        deployed[d.refdes].append((d.start_ts, d.end_ts or END))
    noted = [n for n in queries.annotations_load(spark, base_dir).collect() if n.qc_flag == "not_operational"]
    for r in rows:
        covers = [
            (n.begin_ts, n.end_ts or END) for n in noted
            if n.subsite == r.refdes[:8] and n.node in (None, r.refdes[9:14]) and n.sensor in (None, r.refdes[15:])
        ]
        times = [t.replace(microsecond=0) for p in deployed[r.refdes] + covers for t in p]
        cuts = sorted({r.silent_from, r.silent_to, *(t for t in times if r.silent_from < t < r.silent_to)})
        split = [0, 0, 0]
        for a, b in zip(cuts, cuts[1:]):
            held = [any(s.replace(microsecond=0) <= a < e.replace(microsecond=0) for s, e in p) for p in (deployed[r.refdes], covers)]
            split[0 if not held[0] else 1 if held[1] else 2] += int((b - a).total_seconds())
        assert [r.undeployed_s, r.noted_s, r.unexplained_s] == split and r.silent_s == sum(split)


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_return_chances_equal_a_plain_loop(spark, request, tables):
    base_dir = request.getfixturevalue(tables)
    ended, lengths = defaultdict(Counter), defaultdict(list)
    for _, _, stream, a, b in expected_silences(spark, base_dir):
        if a > START:
            lengths[stream].append((b - a).days)
            ended[stream][(b - a).days] += b < END
    rows = silences.silence_return_chance(spark, base_dir).collect()
    found = {(r.stream, r.days): (r.n_at_risk, r.n_returned, r.return_chance) for r in rows}
    expected = {}
    for stream, days in ended.items():
        stays = 1.0
        for d in sorted(d for d, n in days.items() if n):
            at_risk = sum(x >= d for x in lengths[stream])
            stays *= 1 - days[d] / at_risk
            expected[stream, d] = (at_risk, days[d], pytest.approx(1 - stays))
    assert found == expected


def linked_groups(spans):
    """The least index that links reach, from all pairs; None for those without a link."""
    group = list(range(len(spans)))
    linked = set()
    for i, (a, b) in enumerate(spans):
        for j in range(i):
            c, d = spans[j]
            if 5 * (min(b, d) - max(a, c)) >= 4 * (max(b, d) - min(a, c)):
                linked |= {i, j}
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [g if i in linked else None for i, g in enumerate(group)]


@pytest.mark.parametrize("spread", [30, 3_000, 40_000])
def test_outages_equal_all_pairs(spark, spread):
    rng = random.Random(spread)
    centres = [(s, s + rng.randint(86_401, 900_000)) for s in (rng.randint(0, 2_000_000) for _ in range(12))]
    spans = [(a + rng.randint(0, spread), b + rng.randint(0, spread)) for a, b in rng.choices(centres, k=250)]
    expected = linked_groups(spans)
    rows = spark.createDataFrame([(i, *s) for i, s in enumerate(spans)], "id long, from_s long, to_s long")
    found = {r.id: r.group for r in common_causes(rows).collect()}
    assert found == {i: g for i, g in enumerate(expected) if g is not None}


def test_a_great_outage_is_one_group():
    rng = np.random.default_rng(2)
    start = rng.integers(0, 5_000, 200_000)
    assert set(block_groups(start, start + 100_000 + rng.integers(0, 5_000, 200_000))) == {0}


def test_outage_rows_describe_their_group(spark, tmp_path):
    rows = []
    for i, (refdes, gap) in enumerate([(A, range(40, 50)), (B, range(40, 50)), ("CE01ABCD-NODE1-01-CTDXYZ001", range(60, 64))]):
        days = [START + n * DAY for n in range(90) if n not in gap]
        rows += [record(1000 * i + n, refdes, "streamed", "s", time=t.isoformat() + "Z", p=1.0) for n, t in enumerate(days)]
        # Two records a day, so that a silence begins with the last one before the gap.
        rows += [record(1000 * i + 500 + n, refdes, "streamed", "s", time=(t + DAY / 2).isoformat() + "Z") for n, t in enumerate(days)]
    base_dir = build(
        spark, tmp_path, sensor_records=rows, science_catalog=[(r, "streamed", "s", "p") for r in {r[1][0] + "-" + r[1][1] + "-" + r[1][2] for r in rows}],
        deployments=[(A, 1, ms("2025-01-01T00:00:00Z"), None), (B, 1, ms("2025-01-01T00:00:00Z"), None)],
    )
    found = silences.common_cause_outages(spark, base_dir).collect()
    assert {(r.refdes, r.outage_from, r.outage_to, r.n_streams, r.n_subsites) for r in found} == {
        (x, START + 39.5 * DAY, START + 50 * DAY, 2, 1) for x in (A, B)
    }


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
