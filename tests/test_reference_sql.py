"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from oracle_compare import compare, duck_connection
from tarmac import catalog
from tarmac.plans.oracle import oracle_queries

ORACLE = oracle_queries()


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_reference_on_sample(spark, sf001, duck_sf001, name):
    ok, msg = compare(getattr(catalog, name)(spark, sf001), duck_sf001, ORACLE[name])
    assert ok, msg


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_reference_on_odd_rows(spark, odd_dir, duck_odd, name):
    ok, msg = compare(getattr(catalog, name)(spark, odd_dir), duck_odd, ORACLE[name])
    assert ok, msg


# Queries whose results depend on time arithmetic; they must not depend on the session time zone.
TIME_QUERIES = [
    "silver_passengers", "silver_baggage", "silver_gate_events",
    "delay_reconciliation", "gate_boarding_times", "age_birth_mismatch", "gate_overlaps",
    "aircraft_rotation_delays", "passenger_trip_sequence", "daily_operations", "weekday_mismatch",
    "terminal_peak_hours", "gate_event_stream_windows", "retail_stream_revenue",
]


@pytest.mark.parametrize("name", TIME_QUERIES)
def test_time_results_ignore_session_time_zone(spark, sf001, duck_sf001, name):
    from tarmac.plans.warehouse import Warehouse

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        wh = Warehouse(spark, sf001)
        Warehouse.register(wh)
        ok, msg = compare(getattr(catalog, name)(spark, sf001), duck_sf001, ORACLE[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ok, msg
