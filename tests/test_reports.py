"""The business questions on one small airport, worked out by hand: NULLs, ties and two spellings of a key."""

from decimal import Decimal

import pytest

from rawdata import write_feeds
from tarmac import catalog


def flight(name, airline, delay, terminal, gate, booked, revenue, hour, boarding, departure, tons, destination):
    clock = lambda text: text and f"2025-03-01 {text}:00"
    return {
        "flight_id": name, "airline_name": airline, "departure_delay_minutes": delay, "terminal": terminal, "gate_number": gate, "seat_capacity": "100", "booked_passengers": booked,
        "ticket_revenue": revenue, "scheduled_departure_time": clock(hour), "boarding_start_time": clock(boarding), "actual_departure_time": clock(departure),
        "baggage_load_tons": tons, "origin_airport": "DEL", "destination_airport": destination,
    }


FEEDS = {
    "ops_flights": [
        flight("F1", "Blue", "10", "T1", "a1", "80", "100", "10:00", "10:00", "10:30", "1", "DXB"),
        flight("F2", "BLUE", "0", "t1", "A1", "100", "50.50", "11:05", "11:00", "11:41", "2", "dxb"),
        flight("F3", None, None, None, None, "100", None, "10:00", None, "12:00", None, "SIN"),
    ],
    "pax_passengers": [
        {"passenger_id": p, "flight_number": f, "travel_class": travel, "date_of_birth": born, "passenger_passport_number": passport, "nationality": nation}
        for p, f, travel, born, passport, nation in (
            ("P1", "F1", "Economy", "2000-01-01", "PP1", "India"), ("p1", "f1", "ECONOMY", "2000-01-01", "PP1", "India"),
            ("P1", "F2", None, "2000-01-01", "PP1", "India"), ("P2", "F1", "economy", None, "PP2", None),
        )
    ],
    "ops_baggage": [
        {"baggage_tag_number": t, "flight_id": f, "baggage_status": s, "baggage_delay_minutes": d} for t, f, s, d in (("1", "F1", "Loaded", "31"), ("2", "f1", "LOADED", "30"), ("3", None, None, None))
    ],
    "ops_gate_events": [
        {"gate_event_id": e, "terminal": "T1", "gate_number": g, "event_type": kind, "passenger_count": n}
        for e, g, kind, n in (("1", "a1", "boarding_start", "5"), ("2", "A1", "Boarding Start", None), ("3", "A1", "Boarding End", "9"))
    ],
    "ret_retail_transactions": [
        {"transaction_id": t, "passenger_passport_number": p, "flight_number": "F1", "total_amount": total, "unit_price": unit, "currency": currency}
        for t, p, total, unit, currency in (("1", "PP1", "100", "50", "INR"), ("2", "pp1", "6000", "6000", "inr"), ("3", "PP2", "100", "100", "USD"))
    ],
}

ANSWERS = {
    "airline_delay_rates": [("BLUE", 2, 1, 0.5), (None, 1, 0, 0.0)],
    "route_revenue": [(2, 150.5), (1, None)],
    "busiest_terminals_and_gates": [("gate", "T1", "A1", 2, 180), ("gate", None, None, 1, 100), ("terminal", "T1", None, 2, 180), ("terminal", None, None, 1, 100), ("all", None, None, 3, 280)],
    "fullest_flights": [("F2", 100.0, 1), ("F3", 100.0, 1), ("F1", 80.0, 2)],
    "trips_by_age_group": [("Adult", 3), ("Senior", 1)],
    "travel_class_mix": [("ECONOMY", 3, 0.75), (None, 1, 0.25)],
    "repeat_travelers": [("P1", 3, 2)],
    "spend_by_nationality": [("India", "INR", 2, 6100.0, 3050.0), (None, "USD", 1, 100.0, 100.0)],
    "flight_bag_delay_rates": [("F1", 2, 1, 0.5), (None, 1, 0, 0.0)],
    "bag_status_mix": [("LOADED", 2), (None, 1)],
    "route_baggage_load": [(2, 3.0, 1.5), (1, None, None)],
    "gate_throughput": [("T1", "A1", 2, 5)],
    "gate_boarding_times": [("T1", "A1", 2, 35.5)],
    "terminal_peak_hours": [("T1", 11, 100), (None, 10, 100)],
    "terminal_retail_revenue": [("T1", "INR", 1, 100.0), ("T3", "INR", 1, 6000.0), ("T1", "USD", 1, 100.0)],
    "product_performance": [("Food", "INR", 100.0, 2, 1), ("Electronics", "INR", 6000.0, 1, 1), ("Food", "USD", 100.0, 1, 1)],
    "flight_retail_spend": [("F1", "INR", 6100.0, 1, 6100.0), ("F1", "USD", 100.0, 1, 100.0)],
    "payment_mix": [("Cash", 2, 2 / 3), ("Card", 1, 1 / 3)],
}
#: Columns that the answers leave out.
LEFT_OUT = {"route_revenue": ["route_name"], "route_baggage_load": ["route"], "fullest_flights": ["flight_key", "airline_name", "route_name"]}


@pytest.fixture(scope="module")
def airport():
    return write_feeds(FEEDS)


@pytest.mark.parametrize("question", ANSWERS)
def test_business_question(spark, airport, question):
    rows = getattr(catalog, question)(spark, airport).drop(*LEFT_OUT.get(question, [])).collect()
    got = [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows]
    assert sorted(got, key=str) == sorted(ANSWERS[question], key=str)
