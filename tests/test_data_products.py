"""Hourly series, restated history and instruments that are powered but mute."""

import pytest
from pyspark.sql import functions as F

from fleet_builder import build, ms, ranged, record
from fleetwatch.operators.observations import exploded_observations
from fleetwatch.plans import history, jobs
from fleetwatch.plans.fleet import Fleet
from fleetwatch.plans.reference_sql import REFERENCE_SQL
from fleetwatch.streaming import deliveries
from oracle_compare import compare, duck_connection

R = "RS01ABCD-MJ01A-01-CTDPFA101"
ENGINE = "RS01ABCD-MJ01A-00-ENG000001"


@pytest.mark.parametrize("name", ["clean_hourly_series", "history_restatements"])
def test_job_matches_reference_on_odd_rows(spark, odd_dir, tmp_path, name):
    ok, msg = compare(getattr(jobs, name)(spark, odd_dir, str(tmp_path)), duck_connection(odd_dir), REFERENCE_SQL[name])
    assert ok, msg


def test_recovered_readings_replace_live_ones(spark, tmp_path):
    def reading(i, time, temp, method="streamed"):
        return record(i, R, method, "ctd", time=time, temp=temp)

    records = [
        reading(1, "2024-01-01T10:00:00Z", 5.0),
        reading(1, "2024-01-01T10:00:00Z", 5.0),
        reading(2, "2024-01-01T10:59:59Z", 7.0, None),
        reading(3, "2024-01-01T10:30:00Z", 50.0),
        reading(4, "2024-01-01T11:00:00Z", 5.0),
        reading(5, "2024-01-01T11:10:00Z", 6.0, "recovered_host"),
        reading(6, "2024-01-01T12:10:00Z", 6.0),
        # Out of range, so it replaces nothing.
        reading(7, "2024-01-01T12:20:00Z", 60.0, "recovered_host"),
        # The first and the last instant of the deployment, and one outside.
        reading(8, "2024-01-01T09:00:00Z", 1.0),
        reading(9, "2024-01-01T13:00:00Z", 2.0),
        reading(10, "2024-01-01T13:00:01Z", 3.0),
    ]
    spans = [("2024-01-01T09:00:00Z", "2024-01-01T13:00:00Z"), ("2024-01-01T10:00:00Z", "2024-01-01T12:00:00Z")]
    deployments = [(R, i, ms(start), ms(end)) for i, (start, end) in enumerate(spans)]
    base = build(spark, tmp_path / "fleet", sensor_records=records, qc_settings=ranged(R, "temp", 0, 10), deployments=deployments)
    for _ in range(2):
        rows = jobs.clean_hourly_series(spark, base, str(tmp_path / "out")).orderBy("hour").collect()
    found = [(r.hour.hour, r.source, r.n_readings, r.mean_value, r.min_value, r.max_value) for r in rows]
    hours = [h for h, *_ in found]
    assert [h - hours[0] for h in hours] == [0, 1, 2, 3, 4]
    assert [f[1:] for f in found] == [
        ("live", 1, 1.0, 1.0, 1.0),
        ("live", 2, 6.0, 5.0, 7.0),
        ("recovered", 1, 6.0, 6.0, 6.0),
        ("live", 1, 6.0, 6.0, 6.0),
        ("live", 1, 2.0, 2.0, 2.0),
    ]


def test_rescoring_drops_other_days_before_the_shuffle(spark, tmp_path, capsys):
    records = [record(i, R, "streamed", "ctd", time=f"2024-01-0{i}T10:00:00Z", temp=5.0) for i in (1, 2, 3)]
    base = build(
        spark, tmp_path, sensor_records=records, science_catalog=[(R, "streamed", "ctd", "temp")],
        deployments=[(R, 1, ms("2024-01-01T00:00:00Z"), None)],
    )
    touched = spark.sql(f"SELECT '{R}' refdes, 'streamed' method, 'ctd' stream, date'2024-01-02' date").checkpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        slices = history.history_slices(Fleet.at(spark, base), "2024-01-05T08:00:00Z", only_slices=touched)[2]
        slices.explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        assert [r.record_id for r in slices.collect()] == [2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_arrays_are_read_by_their_first_number(spark, tmp_path):
    """Arrays count by their first valid number, wherever it stands; quoted numbers aren't readings."""
    nan = float("nan")
    values = [[4.5, nan], [nan, None, 3.0], [nan], [], [None, 2], 7, "8", None, True, nan]
    records = [record(i, R, "streamed", "s", time="2024-01-01T10:00:00Z", temp=v) for i, v in enumerate(values)]
    base = build(spark, tmp_path, sensor_records=records, qc_settings=ranged(R, "temp", 0, 10))
    fleet = Fleet.at(spark, base)
    rows = exploded_observations(fleet.records(), fleet.ranges).where("not is_clock").orderBy("record_id").collect()
    found = [(None if r.value is None or r.value != r.value else r.value, r.n_elements) for r in rows]
    assert found == [
        (4.5, 2), (3.0, 3), (None, 1), (None, 0), (2.0, 2), (7.0, None), (None, None), (None, None), (None, None), (None, None)
    ]


def test_late_science_data_ends_muteness(spark, tmp_path):
    """Two runs of the stream: the second brings copies and late data, and repeats nothing."""
    engine = [
        record(i, ENGINE, "streamed", "power", time=f"2024-01-0{day}T0{i}:00:00Z", ingest=f"2024-01-0{day}T12:00:00Z")
        for i, day in enumerate((2, 2, 3, 4), 1)
    ]
    science = record(9, R, "streamed", "ctd", time="2024-01-03T05:00:00Z", ingest="2024-01-05T00:00:00Z")
    base = build(
        spark,
        tmp_path / "fleet",
        science_catalog=[(R, "streamed", "ctd", "temp")],
        stream_catalog=[(ENGINE, "streamed", "power", "Engineering")],
        deployments=[(R, 1, ms("2024-01-01T00:00:00Z"), None)],
    )
    fleet = Fleet.at(spark, base)
    roles = deliveries.stream_roles(fleet.science, fleet.streams)
    found = []
    for i, rows in enumerate(([*engine, engine[0]], [science, engine[3]])):
        landed = spark.createDataFrame(rows, fleet.tables.sensor_records.schema)
        landed.coalesce(1).write.parquet(str(tmp_path / f"landing/{i}"))
        deliveries.start_delivery_counts(
            spark, str(tmp_path / "landing/*"), roles, str(tmp_path / "counts"), str(tmp_path / "checkpoint")
        ).awaitTermination()
        counts = deliveries.read_delivery_counts(spark, str(tmp_path / "counts"))
        mute = deliveries.powered_but_mute(counts, fleet.science, fleet.deployments, "2024-01-05T08:00:00Z")
        found.append({(r.day, r.n_engineering) for r in mute.withColumn("day", F.dayofmonth("date")).collect()})
    assert found == [{(2, 2), (3, 1), (4, 1)}, {(2, 2), (4, 1)}]
