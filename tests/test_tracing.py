"""Chains of delays, waiting peaks and sales beside gate events, on hand-worked rows and long sequences."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rawdata import write_feeds
from tarmac.operators.running import carry_forward
from tarmac.plans.tracing import delay_root_causes, gate_waiting_peaks, sale_gate_context


def leg(flight, aircraft, hour, delay, arrived, reason=None):
    """A made-up leg that should leave at ``hour`` on the first day and arrived at ``arrived`` (both in hours)."""
    clock = lambda h: None if h is None else (dt.datetime(2025, 1, 1) + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")
    return {
        "flight_id": flight, "aircraft_registration": aircraft, "scheduled_departure_time": clock(hour), "actual_arrival_time": clock(arrived),
        "departure_delay_minutes": None if delay is None else str(delay), "delay_reason": reason,
    }


def test_carry_forward_in_blocks(spark):
    rng = random.Random(2)
    values = [rng.choice([None, None, None, i]) for i in range(500)]
    rows = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "n long, v int").repartition(7)
    last, want = None, {}
    for i, v in enumerate(values):
        last = v if v is not None else last
        want[i + 1] = last
    for block in (1, 3, 100, 1000):
        assert {r.n: r.v for r in carry_forward(rows, "n", "v", block).collect()} == want
    assert carry_forward(rows.limit(0), "n", "v").count() == 0


def test_delay_chains(spark):
    legs = [
        leg("A1", "vx-1", 0, 30, 5, "WX"), leg("A2", "VX-1", 4, 60, 9, "TURNAROUND"), leg("A3", "VX-1", 8, 5, 10),
        leg("A4", "VX-1", 10, 7, 12, "CREW"),  # the aircraft came on time to the second
        leg("A5", "VX-1", 11, 0, 20), leg("A6", "VX-1", 15, 9, 21, "ATC"),  # a punctual leg in between ends the chain
        leg("A7", "VX-1", 18, 1, None), leg("A8", "VX-1", 19, 2, 22, "TECH"),  # an unknown arrival carries nothing
        leg("B1", "VX-2", 0, 10, 9, "TECH"), leg("B2", "VX-2", 3, None, 9), leg("B3", None, 1, 5, 2), leg("B4", "VX-2", None, 5, 2),
    ]
    rows = delay_root_causes(spark, write_feeds({"ops_flights": legs})).collect()
    ids = {r.id: r.flight_id for r in rows}
    assert {r.flight_id: (ids[r.root_id], r.legs_in_chain, r.root_delay_minutes, r.root_delay_reason) for r in rows} == {
        "A1": ("A1", 1, 30, "WEATHER"), "A2": ("A1", 2, 30, "WEATHER"), "A3": ("A1", 3, 30, "WEATHER"), "A4": ("A4", 1, 7, "CREW ISSUE"),
        "A6": ("A6", 1, 9, "AIR TRAFFIC CONTROL"), "A7": ("A6", 2, 9, "AIR TRAFFIC CONTROL"), "A8": ("A8", 1, 2, "TECHNICAL"), "B1": ("B1", 1, 10, "TECHNICAL"),
    }


def test_long_chain_leads_to_its_root(spark):
    legs = [leg(f"L{i}", "VX-9", i, 90, i + 2, "WX" if i == 0 else None) for i in range(10_000)]
    result = delay_root_causes(spark, write_feeds({"ops_flights": legs}))
    row = result.agg(F.countDistinct("root_id"), F.max("legs_in_chain"), F.sum("legs_in_chain"), F.min("root_delay_reason")).first()
    assert tuple(row) == (1, 10_000, 10_000 * 10_001 // 2, "WEATHER")


def booking(gate, checkin, boarding):
    return {"passenger_id": "P", "gate_number": gate, "checkin_time": checkin, "boarding_time": boarding}


def test_waiting_peaks(spark):
    day = "2025-03-01 "
    rows = [booking("a1", day + "10:00:00", day + "10:30:00"), booking("A1 ", day + "10:10:00", day + "10:40:00"), booking("A1", day + "10:30:00", day + "10:50:00")]
    rows += [booking("B2", "2025-03-01 23:00:00", "2025-03-04 01:00:00")] * 2 + [booking("B2", "2025-03-03 00:00:00", "2025-03-03 00:00:01")]
    rows += [booking("B2", "2025-03-05 00:00:00", "2025-03-05 02:00:00")] * 3
    rows += [booking(" ", day + "10:00:00", day + "11:00:00"), booking("C3", day + "10:00:00", day + "10:00:00"), booking("C3", None, day + "10:00:00")]
    got = {r.gate_number: (r.bookings, r.peak_waiting, str(r.peak_time)) for r in gate_waiting_peaks(spark, write_feeds({"pax_passengers": rows})).collect()}
    assert got == {"A1": (3, 2, day + "10:10:00"), "B2": (6, 3, "2025-03-03 00:00:00")}


def test_latest_gate_event_before_a_sale(spark):
    def event(name, flight, at, kind="Gate Change"):
        return {"gate_event_id": name, "flight_id": flight, "event_timestamp": at, "event_type": kind, "gate_number": "a1"}

    def sale(name, flight, at):
        return {"transaction_id": name, "flight_number": flight, "passenger_passport_number": "PP", "transaction_timestamp": at, "total_amount": "5"}

    at = "2025-03-01 10:0{}:30".format
    feeds = {
        "ops_flights": [{"flight_id": "F1"}, {"flight_id": "F2"}], "pax_passengers": [{"passenger_id": "P", "passenger_passport_number": "PP"}],
        "ops_gate_events": [event("e1", "f1", at(1)), event("e2", "F1", at(3)), event("e3", "F1", at(3)), event("e4", None, at(1)), event("e5", "F1", None)],
        "ret_retail_transactions": [sale("s0", "F1", at(0)), sale("s1", "F1", at(2)), sale("s2", "f1", at(3)), sale("s2", "f1", at(3)), sale("s3", "F2", at(9)), sale("s4", "F1", None)],
    }
    rows = sale_gate_context(spark, write_feeds(feeds)).collect()
    assert sorted((r.transaction_id, r.gate_event_id, r.minutes_since_event) for r in rows if r.gate_event_id) == [("s1", "e1", 1), ("s2", "e3", 0), ("s2", "e3", 0)]
    assert sorted(r.transaction_id for r in rows if r.gate_event_id is None) == ["s0", "s3", "s4"] and len({r.id for r in rows}) == 6
