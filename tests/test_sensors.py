"""Reviews of sensors against plain loops over the readings of a small fleet."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from fleet_builder import build, qc, ranged, record
from fleetwatch.operators import series
from fleetwatch.plans import queries, sensors

A = "RS01ABCD-NODE1-01-CTDXYZ001"
B = "RS01ABCD-NODE1-02-CTDXYZ002"
HOUR = timedelta(hours=1)


def readings(spark, base_dir):
    rows = queries.observations(spark, base_dir).where("not is_clock and value is not null and not isnan(value)")
    return rows.orderBy("obs_ts", "record_id").collect()


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return 0.0


def spikes_and_stuck(spark, base_dir):
    settings = defaultdict(list)
    for r in spark.read.parquet(f"{base_dir}/qc_settings.parquet").collect():
        pk = r.qcParameterPK
        if (pk.qcId, pk.parameter) in (("dataqc_spiketest", "acc"), ("dataqc_stuckvaluetest", "num")) and number(r.value) > 0:
            settings["-".join(map(str, pk.refDes)), pk.streamParameter, pk.parameter].append(number(r.value))
    by_series = defaultdict(list)
    for r in readings(spark, base_dir):
        by_series[r.refdes, r.method, r.stream, r.parameter].append(r)
    counts = defaultdict(lambda: [0, 0, 0])
    for key, rows in by_series.items():
        acc, num = (min(settings.get((key[0], key[3], s), [0])) for s in ("acc", "num"))
        values = [r.value for r in rows]
        for i, r in enumerate(rows):
            counts[*key, r.obs_date][0] += 1
            around = values[max(i - 2, 0) : i] + values[i + 1 : i + 3]
            if acc and len(around) == 4 and i >= 2:
                counts[*key, r.obs_date][1] += abs(r.value - sum(around) / 4) > 5 * max(acc, max(around) - min(around))
        for _, run in groupby(rows, key=lambda r: r.value):
            run = list(run)
            for r in run if num and len(run) >= num else ():
                counts[*key, r.obs_date][2] += 1
    return {k: tuple(v) for k, v in counts.items() if v[1] or v[2]}


def found_spikes(df):
    key = ["refdes", "method", "stream", "parameter", "date"]
    return {tuple(r[k] for k in key): (r.n_readings, r.n_spikes, r.n_stuck) for r in df.collect()}


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Made-up readings on uneven times: long runs over midnight, spikes at any place, repeated deliveries."""
    rng = random.Random(1)
    rows, minute = [], 0
    for i in range(900):
        minute += rng.choice([0, 1, 5, 30, 200])
        day, rest = divmod(minute, 1440)
        value = rng.choice([3.0, 3.0, 3.0, 3.1]) if i % 150 < 90 else 5.0 + (i % 37 == 0) * 90
        time = f"2024-01-{day % 28 + 1:02d}T{rest // 60:02d}:{rest % 60:02d}:00Z"
        rows.append(record(i, rng.choice([A, B]), rng.choice(["streamed", "streamed", None]), "s", time=time, p=value))
    rows += rows[::50]
    return build(
        spark, tmp_path_factory.mktemp("busy"), sensor_records=rows,
        qc_settings=ranged(A, "p", 0, 10) + ranged(B, "p", 0, None)
        + [qc(r, "p", s, v, t) for r, s, v, t in [
            (A, "acc", "0.5", "dataqc_spiketest"), (A, "acc", "-1", "dataqc_spiketest"), (A, "num", "5", "dataqc_stuckvaluetest"),
            (B, "acc", "9", "dataqc_spiketest"), (B, "acc", " 0.2 ", "dataqc_spiketest"), (B, "num", "3", "dataqc_stuckvaluetest"),
            (B, "num", "n/a", "dataqc_stuckvaluetest")]],
    )


@pytest.mark.parametrize("tables", ["busy_dir", "sf0001", "odd_dir"])
def test_spikes_and_stuck_values_equal_a_plain_loop(spark, request, tables):
    base_dir = request.getfixturevalue(tables)
    expected = spikes_and_stuck(spark, base_dir)
    assert found_spikes(sensors.stuck_and_spiking_sensors(spark, base_dir)) == expected
    assert tables != "busy_dir" or {bool(n) for _, n, _ in expected.values()} == {True, False}


def test_chunk_length_changes_nothing(spark, busy_dir):
    fleet = sensors.Fleet.at(spark, busy_dir)
    settings = sensors.metadata.spike_and_stuck_settings(fleet.tables.qc_settings)
    values = series.readings(fleet.records(dedupe=False), fleet.ranges, fleet.config.clock_fields)
    results = [found_spikes(series.spikes_and_stuck_values(values, settings, s)) for s in (60, 86_400)]
    assert results[0] == results[1] != {}


def disagreements(spark, base_dir, max_gap):
    sensor_rows = defaultdict(list)
    for r in readings(spark, base_dir):
        sensor_rows[r.parameter, r.refdes].append(r)
    compared = defaultdict(list)
    for (parameter, refdes), own in sensor_rows.items():
        for (p, neighbour), others in sensor_rows.items():
            if p == parameter and neighbour != refdes and neighbour[:14] == refdes[:14]:
                for r in own:
                    near = min(others, key=lambda o: (abs(o.obs_ts - r.obs_ts), o.obs_ts, o.record_id))
                    if abs(near.obs_ts - r.obs_ts) <= max_gap:
                        compared[refdes, neighbour, parameter, r.obs_ts.date().replace(day=1)].append(r.value - near.value)
    return {k: (len(d), sum(d) / len(d), sum(map(abs, d)) / len(d)) for k, d in compared.items()}


@pytest.mark.parametrize("tables, gap", [("busy_dir", HOUR), ("busy_dir", 30 * HOUR), ("sf0001", HOUR), ("odd_dir", HOUR)])
def test_neighbours_meet_at_the_nearest_reading(spark, request, tables, gap):
    base_dir = request.getfixturevalue(tables)
    expected = disagreements(spark, base_dir, gap)
    found = {
        (r.refdes, r.neighbour, r.parameter, r.month): (r.n_compared, r.mean_diff, r.mean_abs_diff)
        for r in sensors.neighbour_disagreement(spark, base_dir, max_gap=gap).collect()
    }
    assert found.keys() == expected.keys() and (found or tables != "busy_dir")
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)
