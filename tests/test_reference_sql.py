"""Every query with a reference statement returns the same rows as its statement."""

import pytest

from fleetwatch.plans import jobs
from fleetwatch.plans import queries as q
from fleetwatch.plans.reference_sql import REFERENCE_SQL
from oracle_compare import compare, duck_connection

# Queries whose functions take only (spark, base_dir); job queries are checked separately.
BATCH = sorted(n for n in REFERENCE_SQL if hasattr(q, n))


@pytest.fixture(scope="module")
def duck_small(sf0001):
    return duck_connection(sf0001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", BATCH)
def test_query_matches_reference(spark, sf0001, duck_small, name):
    ok, msg = compare(getattr(q, name)(spark, sf0001), duck_small, REFERENCE_SQL[name])
    assert ok, msg


def test_history_run_and_store_match_reference(spark, sf0001, duck_small, tmp_path):
    ok, msg = compare(jobs.history_run(spark, sf0001, str(tmp_path / "h")), duck_small, REFERENCE_SQL["history_run"])
    assert ok, msg
    stored = jobs.pass_rates_store(spark, sf0001, str(tmp_path / "p"))
    ok, msg = compare(stored, duck_small, REFERENCE_SQL["daily_pass_rates"])
    assert ok, msg
