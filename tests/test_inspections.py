"""Hand-worked rows for the raw-feed checks, drill-downs, gate timelines and spelling-blind fact figures."""

import json

from rawdata import write_feeds
from tarmac import catalog
from tarmac.sources.feeds import FEEDS
from tarmac.sources.readers import feed_path, read_delivered, write_csv

T = "2025-01-01 {}:00"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_raw_feed_violations(spark):
    raw = write_feeds({
        "ops_flights": [
            {"flight_id": "A-1", "booked_passengers": "9", "seat_capacity": "8"}, {"flight_id": "a-1"}, {"flight_id": "\\N"},
            {"flight_id": "B-1", "boarding_start_time": T.format("10:01"), "actual_departure_time": T.format("10:00")},
        ],
        "pax_passengers": [
            {"passenger_id": "P1", "loyalty_number": "L1", "passenger_passport_number": "X", "first_name": "Ann", "date_of_birth": "1899-12-31"},
            {"passenger_id": "P2", "loyalty_number": "L2", "passenger_passport_number": "x", "first_name": "ANN", "date_of_birth": "1900-01-01"},
        ],
        "ops_baggage": [{"baggage_tag_number": "1", "checkin_time": "1/2/25 3:04", "baggage_scan_time": "1/2/25 3:03"}],
        "ops_gate_events": [{"gate_event_id": "G", "gate_open_time": T.format("10:00"), "gate_close_time": T.format("09:00")}],
    })
    assert rows(catalog.raw_feed_violations(spark, raw)) == sorted([
        ("repeated_flight_id", "A-1", 2), ("repeated_flight_id", None, 1), ("overbooked", "A-1", 1),
        ("boarding_after_departure", "B-1", 1), ("repeated_traveller", "X|Ann|", 2), ("birth_date_range", "P1", 1),
        ("bag_time_order", "1", 1), ("gate_time_order", "G", 1),
    ], key=str)
    report = dict(rows(spark.table("raw_feed_report")))
    assert report["repeated_flight_id"] == 3 and report["repeated_transaction_id"] == 0 and len(report) == 12


def test_quarantined_rows_are_unchanged(spark):
    raw = write_feeds({
        "ops_flights": [{"flight_id": "F-1"}, {"flight_id": " ", "terminal": " é\"1 ", "gate_number": "\\N"}],
        "pax_passengers": [{"passenger_id": "P1", "passenger_passport_number": "PP-1"}],
        "ret_retail_transactions": [
            {"transaction_id": "1", "passenger_passport_number": "pp-1", "flight_number": "f-1"},
            {"transaction_id": "2", "passenger_passport_number": " PP-1", "flight_number": "F-1"},
            {"transaction_id": "3", "passenger_passport_number": "PP-1", "flight_number": None},
        ],
    })
    got = {(r.table_name, r.reason): r.raw_row for r in catalog.quarantine_rows(spark, raw).collect()}
    assert got[("ops_flights", "blank_key")] == '{"flight_id":" ","terminal":" é\\"1 ","gate_number":"\\\\N"}'
    assert json.loads(got[("ret_retail_transactions", "unknown_passport")])["transaction_id"] == "2"
    assert json.loads(got[("ret_retail_transactions", "unknown_flight")])["transaction_id"] == "3"
    assert len(got) == 3 and catalog.silver_retail(spark, raw).count() == 1


def test_children_and_delayed_flights(spark):
    raw = write_feeds({
        "ops_flights": [
            {"flight_id": "F-1", "departure_delay_minutes": "90", "delay_category": " Minor "},
            {"flight_id": "F-2", "departure_delay_minutes": "0"}, {"flight_id": "F-3"},
        ],
        "pax_passengers": [
            {"passenger_id": "P1", "date_of_birth": "1990-01-01", "passenger_age": " 35", "age_group": "child "},
            {"passenger_id": "P2", "date_of_birth": "2020-01-01", "passenger_age": "40", "age_group": "Adult"},
            {"passenger_id": "P3", "date_of_birth": "1990-01-01", "passenger_age": "35", "age_group": "Adult"},
        ],
    })
    delayed = catalog.delayed_flight_details(spark, raw).select("flight_id", "source_delay_category", "delay_category")
    assert rows(delayed) == [("F-1", "Minor", "Moderate-High")]
    children = catalog.child_passengers(spark, raw).select("passenger_id", "source_age", "source_age_group", "passenger_age", "age_group")
    assert rows(children) == [("P1", "35", "child", 35, "Adult"), ("P2", "40", "Adult", 5, "Child")]


def test_gate_gaps_timelines_and_overlaps(spark):
    def leg(fid, start, end, gate="A1"):
        return {"flight_id": fid, "terminal": "T1", "gate_number": gate, "boarding_start_time": start, "actual_departure_time": end}

    raw = write_feeds({
        "ops_flights": [
            leg("F-1", T.format("10:00"), T.format("11:00")), leg("F-2", T.format("11:00"), T.format("11:30"), "a1"),
            leg("F-3", "1975-01-01 00:00:00", "2025-01-01 10:30:00"), leg("F-4", T.format("10:00"), T.format("11:00"), "B1"),
        ],
        "ops_gate_events": [
            {"gate_event_id": "T1-2", "flight_id": "f-1", "event_timestamp": T.format("10:05"), "gate_number": "A2"},
            {"gate_event_id": "T1-1", "flight_id": "F-1", "event_timestamp": T.format("10:00"), "gate_number": "A1"},
        ],
    })
    assert rows(catalog.gate_turnaround_by_gate(spark, raw)) == [("T1", "A1", 3, 30.0), ("T1", "B1", 1, None)]
    overlaps = catalog.gate_overlaps(spark, raw).select("first_id", "second_id", "overlap_minutes")
    assert rows(overlaps) == [(1, 2, 0), (1, 3, 30)]
    timeline = catalog.gate_event_timeline(spark, raw).select("gate_event_id", "event_seq", "minutes_since_previous", "gate_changed")
    assert rows(timeline) == [("T1-1", 1, None, None), ("T1-2", 2, 5, 1)]


def test_unaccompanied_bags(spark):
    def bag(tag, owner, status="loaded"):
        return {"baggage_tag_number": tag, "passenger_id": owner, "flight_id": "f-1", "baggage_status": status}

    def booking(owner, boarded=None, no_show="False"):
        return {"passenger_id": owner, "flight_number": "F-1", "boarding_time": boarded, "no_show_flag": no_show}

    raw = write_feeds({
        "ops_baggage": [bag("1", "p1"), bag("2", "P2"), bag("3", "P3"), bag("4", "P4"), bag("5", None), bag("6", "P2", "Lost")],
        "pax_passengers": [
            booking("P1"), booking("P1", T.format("10:00")), booking("P2", no_show="True"), booking("P2"), booking("P3"),
        ],
    })
    got = catalog.unaccompanied_bags(spark, raw).select("baggage_tag_number", "reason")
    assert rows(got) == [("2", "No Show"), ("3", "Not Boarded"), ("4", "No Booking"), ("5", "No Booking")]


def test_two_spellings_share_a_ranking(spark):
    raw = write_feeds({
        "ops_flights": [{"flight_id": "F-1", "airline_name": "Blue", "ticket_revenue": "5"}, {"flight_id": "F-2", "airline_name": "BLUE", "ticket_revenue": "7"}],
        "ops_baggage": [
            {"baggage_tag_number": "1", "flight_id": "F-1", "baggage_weight_kg": "10", "baggage_status": "LOST"},
            {"baggage_tag_number": "2", "flight_id": "f-1", "baggage_weight_kg": "20"},
        ],
    })
    bags = catalog.fact_baggage_performance(spark, raw)
    assert rows(bags.selectExpr("baggage_tag_number", "baggage_weight_rank_in_flight", "int(avg_baggage_weight_per_flight)")) == [("1", 2, 15), ("2", 1, 15)]
    flights = catalog.fact_flight_operations(spark, raw)
    assert rows(flights.select("flight_id", "airline_revenue_rank", "baggage_issue_count")) == [("F-1", 2, 1), ("F-2", 1, 0)]
    assert spark.table("fact_flight_operations").count() == 2


def test_csv_load_keeps_every_text(spark, tmp_path):
    text = ' a,"b"\\ é\r\nc '
    raw = write_feeds({"ops_flights": [{"flight_id": text, "terminal": ""}, {"flight_id": "\\N", "terminal": "T1"}, {"flight_id": '"'}]})
    for f in FEEDS.values():
        write_csv(read_delivered(spark, feed_path(raw, f), f), feed_path(str(tmp_path), f, "csv"))
    got = {r.column_name: tuple(r)[2:] for r in catalog.load_bronze_csv(spark, str(tmp_path)).where("table_name = 'ops_flights'").collect()}
    assert got["flight_id"] == (3, 2, 0, len(text) + 1)
    assert got["terminal"] == (3, 2, 1, 2) and got["season"] == (3, 0, 0, 0)


def test_flight_and_gender_repairs(spark):
    def flight(name, booked, delay, category):
        return {"flight_id": name, "seat_capacity": "100", "booked_passengers": booked, "departure_delay_minutes": delay, "delay_category": category}

    raw = write_feeds({
        "ops_flights": [flight("A-1", "120", "0", "On-Time"), flight("A-2", "100", "0", "On-Time"), flight("A-3", "9", "0", None), flight(None, "120", "0", "Severe")],
        "pax_passengers": [{"passenger_id": f"P{i}", "gender": g} for i, g in enumerate(["M", "M", " f", "Male", None])],
    })
    assert rows(catalog.flight_repair_preview(spark, raw)) == [
        ("A-1", 100, "120", 100, 0, "On-Time", "On-Time"), ("A-3", 100, "9", 9, 0, None, "On-Time"),
    ]
    assert rows(catalog.gender_decoding(spark, raw)) == sorted([("M", "Male", 2), (" f", "Female", 1), ("Male", "n/a", 1), (None, "n/a", 1)], key=str)


def test_two_spellings_of_a_flight_count_once(spark):
    raw = write_feeds({"pax_passengers": [{"passenger_id": p, "flight_number": f} for p, f in (("P1", "AI-1"), ("p1", "ai-1"), ("P1", "AI-2"), ("P1", None))]})
    assert rows(catalog.passenger_summary(spark, raw).select("passenger_id", "bookings", "distinct_flights")) == [("P1", 4, 2)]
