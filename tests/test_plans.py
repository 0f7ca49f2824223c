"""Plan checks: batch plans stay JVM-side, have no Cartesian products, and push
landing-time filters to the scan."""

import pytest

from fleetwatch.plans import queries as q

BATCH = ["daily_pass_rates", "parameter_availability_daily", "window_pass_rates", "alert_digest",
         "stream_heartbeats", "alert_backfill_transitions", "capped_samples"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_or_cartesian(spark, sf0001, name):
    text = plan_text(getattr(q, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_lookback_filters_reach_the_scan(spark, sf0001):
    text = plan_text(q.lookback_slice(spark, sf0001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "sensor_records" in line]
    assert scans
    assert all("ingest_ts" in s and "PushedFilters" in s for s in scans)
    assert all("Or(" in s.split("PushedFilters")[1] for s in scans)


def test_scan_reads_only_needed_columns(spark, sf0001):
    from fleetwatch.config import DEFAULT_AS_OF
    from fleetwatch.functions.columns import shift
    from fleetwatch.operators.presence import heartbeats
    from fleetwatch.plans import alerts
    from fleetwatch.plans.fleet import Fleet

    fleet = Fleet.at(spark, sf0001)
    expected = alerts.engineering_expected(fleet)
    first = shift(DEFAULT_AS_OF, hours=-24)
    recs = alerts.windowed_records(fleet, first, 2, expected.select("refdes", "method", "stream").distinct())
    text = plan_text(heartbeats(expected, recs))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "sensor_records" in line]
    assert scans and all("payload" not in s.split("ReadSchema")[1] for s in scans)
