"""Hand-computed cases for the operators and the monitor's edge-case decisions.

Every instrument id, reading and note below is made up for the tests.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fleet_builder import build, ms, ranged, record
from fleetwatch.operators import scoring
from fleetwatch.operators.issues import run_transitions
from fleetwatch.plans import jobs
from fleetwatch.plans import queries as Q

A = "RS01ABCD-NODE1-01-CTDXYZ001"  # 27 characters, sensor part holds '-'
B = "RS01ABCD-NODE2-02-OPTXYZ002"
AS_OF = "2024-01-30T08:00:00Z"


def sci(refdes, method, stream, *params):
    return [(refdes, method, stream, p) for p in params]


def deploy(refdes, start, stop=None, number=1):
    return (refdes, number, ms(start), ms(stop) if stop else None)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture
def fleet_dir(spark, tmp_path):
    def make(**tables):
        return build(spark, tmp_path / f"fleet{len(list(tmp_path.iterdir()))}", **tables)

    return make


def test_range_test_is_strict_and_fails_nan_and_null(spark, fleet_dir):
    values = [0.0, 5.0, 10.0, float("nan"), None]
    recs = [record(i, A, "streamed", "s", time=f"2024-01-02T12:0{i}:00Z", p=v) for i, v in enumerate(values)]
    d = fleet_dir(
        sensor_records=recs,
        science_catalog=sci(A, "streamed", "s", "p"),
        qc_settings=ranged(A, "p", 0, 10),
        deployments=[deploy(A, "2024-01-01T00:00:00Z")],
    )
    out = Q.daily_pass_rates(spark, d, as_of=AS_OF).where("parameter = 'p'")
    assert rows(out, "n_pass", "n_points", "percent") == [(1, 5, 20.0)]


def test_passing_is_strictly_above_threshold(spark):
    rates = spark.createDataFrame([("a", 2, 4), ("b", 3, 5), ("c", 0, 0)], "k string, n_pass long, n_points long")
    assert rows(scoring.passing(rates, ["k"], 50), "k") == [("b",)]


def test_missing_parameter_counts_against_it_and_bad_readings_keep_stream(spark, fleet_dir):
    recs = [
        record(1, A, "streamed", "s", time="2024-01-02T01:00:00Z", p=5.0, q=99.0),
        record(2, A, "streamed", "s", time="2024-01-02T02:00:00Z", p=6.0, q=99.0),
        record(3, A, "streamed", "s", time="2024-01-02T03:00:00Z", q=99.0),
        record(4, A, "streamed", "s", time="2024-01-02T04:00:00Z", q=99.0),
    ]
    d = fleet_dir(
        sensor_records=recs,
        science_catalog=sci(A, "streamed", "s", "p", "q"),
        qc_settings=ranged(A, "p", 0, 10) + ranged(A, "q", 0, 10),
        deployments=[deploy(A, "2024-01-01T00:00:00Z", "2024-01-04T00:00:00Z")],
    )
    rates = Q.daily_pass_rates(spark, d, as_of=AS_OF)
    assert rows(rates.where("parameter = 'p'"), "percent") == [(50.0,)]
    flags = Q.parameter_availability_daily(spark, d, as_of=AS_OF).where("date = '2024-01-02'")
    assert rows(flags, "parameter", "value") == [("p", 0), ("q", 0), ("time", 1)]
    streams = Q.stream_availability_daily(spark, d, as_of=AS_OF).where("date = '2024-01-02'")
    assert rows(streams, "value") == [(1,)]
    only_expected = Q.parameter_availability_expected_only(spark, d, as_of=AS_OF).where("date = '2024-01-02'")
    assert rows(only_expected, "parameter") == [("p",), ("q",)]


def test_vector_readings_take_first_valid_element(spark, fleet_dir):
    nan = float("nan")
    recs = [
        record(1, A, "streamed", "s", time="2024-01-02T01:00:00Z", v=[nan, 3.0, 99.0]),
        record(2, A, "streamed", "s", time="2024-01-02T02:00:00Z", v=[nan]),
        record(3, A, "streamed", "s", time="2024-01-02T03:00:00Z", v=[]),
    ]
    d = fleet_dir(sensor_records=recs, qc_settings=ranged(A, "v", 0, 10))
    out = Q.vector_readings(spark, d)
    assert rows(out, "record_id", "n_elements", "value") == [(1, 3, 3.0), (2, 1, None), (3, 0, None)]


def test_clock_fraction_never_moves_the_date_and_last_clock_dates_readings(spark, fleet_dir):
    recs = [
        record(1, A, "met", "met_flux", time=3913142399.9, p=1.0),
        record(2, A, "met", "met_flux", time="2024-01-01T12:00:00Z", met="2024-01-02T12:00:00Z", p=1.0),
        record(3, A, "met", "met_flux", p=1.0),
    ]
    d = fleet_dir(sensor_records=recs, qc_settings=ranged(A, "p", 0, 10))
    clocks = Q.record_clocks(spark, d)
    assert rows(clocks.where("record_id = 1"), "clock", "clock_date") == [("time", date(2024, 1, 1))]
    first = clocks.where("record_id = 1").first()["clock_ts"]
    assert first.microsecond == 900000
    obs = Q.observations(spark, d).where("record_id = 2")
    assert rows(obs, "parameter", "obs_date") == [
        ("met_timeflx", date(2024, 1, 2)), ("p", date(2024, 1, 2)), ("time", date(2024, 1, 1))
    ]
    assert rows(Q.records_quarantine(spark, d), "record_id", "reason") == [(3, "no_clock")]
    assert rows(Q.records_ingest(spark, d), "record_id") == [(1,), (2,)]


def test_modal_day_ties_go_to_earliest(spark):
    counts = spark.createDataFrame(
        [("s", date(2024, 1, 2), 3), ("s", date(2024, 1, 1), 3)], "k string, obs_date date, n_rows long"
    )
    assert rows(scoring.modal_days(counts, ["k"]), "modal_date") == [(date(2024, 1, 1),)]


def test_deployment_days_are_floored(spark, fleet_dir):
    d = fleet_dir(
        deployments=[
            deploy(A, "2024-01-01T18:00:00Z", "2024-01-04T06:00:00Z"),
            deploy(B, "2024-01-01T00:00:00Z", "2024-01-01T23:00:00Z"),
            (B, 2, None, None),
            (B, 3, ms("2024-01-05T00:00:00Z"), ms("2024-01-04T00:00:00Z")),
        ]
    )
    assert rows(Q.deployment_days(spark, d, as_of=AS_OF), "refdes", "date") == [
        (A, date(2024, 1, 1)), (A, date(2024, 1, 2))
    ]
    assert rows(Q.deployment_rejects(spark, d), "reason") == [("null_start",), ("stop_before_start",)]


def test_guard_band_keeps_only_inner_seconds(spark, fleet_dir):
    times = ["2024-01-02T00:00:04Z", "2024-01-02T00:00:05Z", "2024-01-02T23:59:55Z", "2024-01-02T23:59:55.5Z"]
    recs = [record(i, A, "streamed", "s", time=t, p=1.0) for i, t in enumerate(times)]
    d = fleet_dir(
        sensor_records=recs,
        science_catalog=sci(A, "streamed", "s", "p"),
        deployments=[deploy(A, "2024-01-01T00:00:00Z", "2024-01-05T00:00:00Z"),
                     deploy(A, "2024-01-01T12:00:00Z", "2024-01-04T00:00:00Z", 2)],
    )
    assert rows(Q.day_slices(spark, d, as_of=AS_OF), "record_id") == [(1,), (2,)]
    assert rows(Q.day_slices(spark, d, as_of=AS_OF, guard_seconds=0), "record_id") == [(0,), (1,), (2,), (3,)]
    expected = Q.expected_daily_parameters(spark, d, as_of=AS_OF)
    assert expected.count() == expected.distinct().count() == 4


def test_tightest_ranges_and_blank_values(spark, fleet_dir):
    d = fleet_dir(
        qc_settings=ranged(A, "p", 0, 10) + ranged(A, "p", 2, 12) + ranged(A, "q", " 1.5 ", None)
        + [((" x", "dat_min", "p", ("RS01ABCD", "NODE1", "01-CTDXYZ001")), "7")]
        + ranged(A, "r", "n/a", "NaN")
    )
    assert rows(Q.global_ranges(spark, d), "parameter", "min_value", "max_value") == [
        ("p", 2.0, 10.0), ("q", 1.5, None), ("r", None, None)
    ]


def test_method_families(spark, fleet_dir):
    d = fleet_dir(
        science_catalog=[(A, m, "s", "p") for m in ("recovered_inst", "recovered_host", "manual", "telemetered")]
    )
    assert rows(Q.method_type_labels(spark, d), "method", "method_type") == [
        ("manual", "other"), ("recovered_host", "recovered"), ("recovered_inst", "recovered"),
        ("telemetered", "telemetered")
    ]


def _alert_fleet(fleet_dir, records, notes=(), extra_science=()):
    return fleet_dir(
        sensor_records=records,
        science_catalog=sci(A, "streamed", "s1", "p1") + sci(A, "streamed", "s2", "p2", "p3")
        + sci(B, "streamed", "s4", "p4") + list(extra_science),
        qc_settings=ranged(A, "p1", 0, 10) + ranged(A, "p3", 0, 10) + ranged(B, "p4", 0, 10),
        deployments=[deploy(A, "2024-01-01T00:00:00Z"), deploy(B, "2024-01-01T00:00:00Z")],
        annotations=list(notes),
        stream_catalog=[(A, "streamed", "eng", "Engineering"), (B, "streamed", "eng", "Engineering")],
        watch_list=[(A, "eng"), (B, "eng"), ("SS01ZZSP-LJ01D-00-ENG", "node_status")],
    )


def test_failing_parameters_exclude_missing_streams_and_absent_ranges(spark, fleet_dir):
    recs = [record(1, A, "streamed", "s2", time="2024-01-30T01:00:00Z", p3=99.0),
            record(2, B, "streamed", "s4", time="2024-01-30T01:00:00Z", p4=5.0)]
    d = _alert_fleet(fleet_dir, recs)
    assert rows(Q.missing_streams_now(spark, d, as_of=AS_OF), "stream") == [("s1",)]
    assert rows(Q.failing_parameters(spark, d, as_of=AS_OF), "parameter") == [("p3",)]


def test_triage_counts_an_instrument_once_and_partial_recovery_is_not_stale(spark, fleet_dir):
    recs = [record(1, A, "streamed", "s2", time="2024-01-30T01:00:00Z", p3=5.0),
            record(2, B, "streamed", "s4", time="2024-01-30T01:00:00Z", p4=5.0)]
    notes = [
        (1, "RS01ABCD", "NODE1", "01-CTDXYZ001", "not_operational", ms("2024-01-20T00:00:00Z"), None, "n", "op"),
        (2, "RS01ABCD", None, None, "not_operational", ms("2024-01-20T00:00:00Z"), None, "n", "op"),
        (3, "RS01ABCD", "NODE2", "02-OPTXYZ002", "not_operational", ms("2024-01-20T00:00:00Z"),
         ms("2024-01-21T00:00:00Z"), "closed", "op"),
    ]
    d = _alert_fleet(fleet_dir, recs, notes)
    assert rows(Q.missing_stream_triage(spark, d, as_of=AS_OF), "stream", "annotated") == [("s1", True)]
    assert rows(Q.stale_annotations(spark, d, as_of=AS_OF), "refdes") == [(B,)]
    status = Q.alert_status(spark, d, as_of=AS_OF)
    assert rows(status, "report_group", "status") == [("RS", "new alert")]


def test_platform_triage_scope_and_total_outage(spark, fleet_dir):
    notes = [(1, "RS01ABCD", "NODE1", None, "not_operational", ms("2024-01-20T00:00:00Z"), None, "n", "op")]
    d = _alert_fleet(fleet_dir, [], notes)
    wide = Q.platform_triage(spark, d, as_of=AS_OF)
    assert rows(wide, "refdes", "annotated") == [(A, True), (B, True), ("SS01ZZSP-LJ01D-00-ENG", False)]
    narrow = Q.platform_triage_node_scope(spark, d, as_of=AS_OF)
    assert rows(narrow, "refdes", "annotated") == [(A, True), (B, False), ("SS01ZZSP-LJ01D-00-ENG", False)]
    assert rows(Q.total_outage_alarm(spark, d, as_of=AS_OF), "report_group", "n_watched", "n_alive") == [
        ("RS", 3, 0)
    ]
    assert rows(Q.engineering_availability_now(spark, d, as_of=AS_OF), "refdes", "value") == [(A, 0), (B, 0)]


def test_new_and_resumed_between_runs(spark):
    def keys(run, names):
        return [(run, n) for n in names]

    issues = spark.createDataFrame(keys(0, "abc") + keys(1, "bd"), "run int, k string")
    expected = spark.createDataFrame([(k,) for k in "abd"], "k string")
    out = run_transitions(issues, expected, ["k"], 2)
    assert rows(out, "run", "change", "k") == [(1, "new", "d"), (1, "resumed", "a")]


def test_resumed_parameter_with_missing_stream_needs_a_pass_when_asked(spark, fleet_dir):
    recs = [record(1, A, "streamed", "s1", time="2024-01-29T01:00:00Z", p1=99.0)]
    d = _alert_fleet(fleet_dir, recs)
    default = Q.resumed_issues(spark, d, as_of=AS_OF).where("level = 'parameter'")
    assert rows(default, "parameter") == [("p1",)]
    strict = Q.resumed_issues_require_pass(spark, d, as_of=AS_OF).where("level = 'parameter'")
    assert strict.count() == 0


def test_capped_samples_keep_first_of_each_tile(spark):
    base = datetime(2024, 1, 2, 1, 0, 0)
    recs = spark.createDataFrame(
        [(i, "s", base.replace(minute=i * 7)) for i in range(7)], "record_id long, k string, event_ts timestamp"
    )
    kept = scoring.cap_records(recs, ["k"], 3)
    assert rows(kept, "record_id") == [(0,), (3,), (5,)]
    assert scoring.cap_records(recs, ["k"], 10).count() == 7


def test_silent_spells_are_runs_of_undelivered_deployed_days(spark, fleet_dir):
    tel, st = "telemetered", "streamed"
    d = fleet_dir(
        science_catalog=sci(A, tel, "s1", "temp") * 2 + sci(B, st, "s2", "o2"),
        deployments=[
            deploy(A, "2024-01-20T00:00:00Z", "2024-01-28T00:00:00Z"),
            deploy(B, "2024-01-28T00:00:00Z", "2024-02-10T00:00:00Z"),  # stop after the run
        ],
        sensor_records=[
            record(1, A, tel, "s1", time="2024-01-20T10:00:00Z", temp=1.0),
            record(2, A, tel, "s1", time="2024-01-21T10:00:00Z", temp=1.0),
            record(3, A, tel, "s1", time="2024-01-24T10:00:00Z", temp=1.0),
            record(3, A, tel, "s1", time="2024-01-24T10:00:00Z", temp=1.0),  # delivered twice
            # Dated by its last clock, which falls on the 27th, not the 26th.
            record(4, A, tel, "s1", time="2024-01-26T23:59:50Z", met="2024-01-27T00:00:20Z", temp=1.0),
            record(5, A, tel, "s1", time="2024-01-25T10:00:00Z", ingest="2024-02-05T00:00:00Z", temp=1.0),
            record(6, A, tel, "s1", temp=1.0),  # no clock at all
            record(7, A, None, "s1", time="2024-01-22T10:00:00Z", temp=1.0),
        ],
    )
    got = rows(Q.stream_silent_spells(spark, d, as_of=AS_OF), "refdes", "stream", "start_date", "end_date", "n_days")
    assert got == [
        (A, "s1", date(2024, 1, 22), date(2024, 1, 23), 2),
        (A, "s1", date(2024, 1, 25), date(2024, 1, 26), 2),
        (B, "s2", date(2024, 1, 28), date(2024, 1, 29), 2),
    ]


def test_quoted_readings_are_no_numbers(spark, fleet_dir):
    quoted = {"a": '"5"', "b": '"NaN"', "c": '"[7,8]"', "d": "NaN", "e": "[NaN, 7]", "f": "true", "g": "1e1"}
    d = fleet_dir(
        sensor_records=[record(1, A, "streamed", "s", time="2024-01-02T01:00:00Z", **{k: f"raw:{v}" for k, v in quoted.items()})],
        qc_settings=[row for k in quoted for row in ranged(A, k, 0, 20)],
    )
    found = {r.parameter: r.value for r in Q.observations(spark, d).where("not is_clock").collect()}
    assert {k: str(v) for k, v in found.items()} == {
        "a": "None", "b": "None", "c": "None", "d": "nan", "e": "7.0", "f": "None", "g": "10.0"
    }
    assert rows(Q.range_check(spark, d).where("passed and value is not null"), "parameter") == [("e",), ("g",)]
    assert rows(Q.vector_readings(spark, d), "parameter", "n_elements") == [("e", 2)]


def test_only_plain_numbers_are_settings(spark, fleet_dir):
    texts = ["5d", "1.5f", "0x1p3", "Infinity", "\t-.5 ", "+2.", "3e2"]
    d = fleet_dir(qc_settings=[row for i, t in enumerate(texts) for row in ranged(A, f"p{i}", t, None)])
    assert [r[1] for r in rows(Q.global_ranges(spark, d), "parameter", "min_value")] == [None] * 4 + [-0.5, 2.0, 300.0]


def test_stored_records_stay_the_same_in_a_rerun(spark, fleet_dir, tmp_path):
    recs = [record(i, A, "streamed", "s", time=f"2024-01-02T0{i}:00:00Z" if i else None, ingest=f"2024-01-0{i + 1}T00:00:00Z") for i in range(4)]
    d = fleet_dir(sensor_records=recs + recs[:2])
    for _ in range(2):
        stored = jobs.records_ingest(spark, d, str(tmp_path / "records"))
        assert stored.columns == Q.records_ingest(spark, d).columns
        assert rows(stored, "record_id") == [(1,), (2,), (3,)]
        assert rows(spark.read.parquet(str(tmp_path / "records/rejected")), "record_id", "reason") == [(0, "no_clock")]
