"""Values, keys, baskets and histories on hand-worked rows, and totals that must add up."""

from collections import Counter
from itertools import combinations

import pytest

from rawdata import write_feeds
from tarmac.plans.baskets import store_combinations
from tarmac.plans.review import CHANGED_COLUMNS, gold_quality_report, silver_value_changes
from tarmac.plans.tracing import booking_timeline
from tarmac.plans.warehouse import Warehouse


def test_value_changes_add_up(spark, odd_dir):
    rows, wh = silver_value_changes(spark, odd_dir).collect(), Warehouse.open(spark, odd_dir)
    sums = Counter()
    for r in rows:
        sums[r.table_name, r.column_name] += r.value_rows
    assert sums == {(t, x): wh.silver(t).count() for t, columns in CHANGED_COLUMNS.items() for x in columns}
    pairs = {(r.column_name, r.raw_value, r.silver_value) for r in rows}
    assert {("origin_airport", "DEL", "Delhi"), ("gender", "M", "Male")} <= pairs and any(c == "load_factor_percentage" and v == "100.00" for c, _, v in pairs)


def test_gold_report(spark):
    feeds = {
        "ops_flights": [{"flight_id": "F1", "ticket_revenue": "10.50"}, {"flight_id": "f1", "ticket_revenue": "1"}],
        "pax_passengers": [{"passenger_id": "P1", "flight_number": "F1", "baggage_count": "2", "satisfaction_score": "7.5"}, {"passenger_id": "P2", "flight_number": "F9", "baggage_count": "1"}],
    }
    rows = {r.view_name: r for r in gold_quality_report(spark, write_feeds(feeds)).collect()}
    assert len(rows) == 6 and rows["fact_retail_sales"].view_rows == 0
    flights, journeys = rows["dim_flights"], rows["fact_passenger_journey"]
    assert (flights.view_rows, flights.grain_values, flights.surplus_rows, float(flights.view_total)) == (2, 1, 1, 11.5)
    assert flights.missing_passenger_keys is None and float(journeys.silver_total) == 3
    assert (journeys.view_rows, journeys.surplus_rows, float(journeys.view_total)) == (3, 1, 5)  # F1 is there twice, so its booking is too


def test_store_combinations_match_all_subsets(spark, odd_dir):
    baskets = {}
    for r in Warehouse.open(spark, odd_dir).retail.collect():
        if all((v or "").strip(" ") for v in (r.passenger_passport_number, r.flight_number, r.store_name)):
            baskets.setdefault((r.passenger_passport_number.upper(), r.flight_number.upper()), set()).add(r.store_name.upper())
    counts = Counter(s for b in baskets.values() for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    want = {s: n for s, n in counts.items() if len(s) > 1 and n >= 0.001 * len(baskets)}
    rows = store_combinations(spark, odd_dir).collect()
    assert {tuple(sorted(s.upper() for s in r.stores)): r.baskets for r in rows} == want and want
    for r in rows:
        chance = 1.0
        for s in r.stores:
            chance *= counts[(s.upper(),)] / len(baskets)
        assert r.lift == pytest.approx(r.share / chance)


def test_booking_history(spark):
    at = "2025-03-01 {}:00".format
    feeds = {
        "ops_flights": [{"flight_id": "F1", "actual_departure_time": at("12:00")}],
        "pax_passengers": [{"passenger_id": "P1", "passenger_passport_number": "PP", "flight_number": "f1", "checkin_time": at("10:00"), "boarding_time": at("11:30")}, {"passenger_id": "P2"}],
        "ops_baggage": [{"baggage_tag_number": "b1", "passenger_id": "p1", "flight_id": "F1", "checkin_time": "3/1/25 10:00"}, {"baggage_tag_number": "b2", "passenger_id": "p1", "flight_id": "F1"}],
        "ret_retail_transactions": [{"transaction_id": "s", "passenger_passport_number": "pp", "flight_number": "F1", "transaction_timestamp": at("10:45")}],
    }
    rows = booking_timeline(spark, write_feeds(feeds)).orderBy("booking_id", "step").collect()
    assert [(r.step, r.event_type, r.minutes_since_previous) for r in rows] == [(1, "Check-in", None), (2, "Bag Check-in", 0), (3, "Purchase", 45), (4, "Boarding", 45), (5, "Departure", 30)]
