"""Hand-worked boundary cases of the cleaning, banding and gold rules."""

import datetime as dt
from decimal import Decimal

from rawdata import write_feeds
from tarmac.functions import parse_int
from tarmac import catalog
from tarmac.plans import gold
from tarmac.plans.warehouse import Warehouse
from tarmac.session import Scratch


def flight(fid, **kw):
    row = {"flight_id": fid, "seat_capacity": "180", "booked_passengers": "100"}
    row.update(kw)
    return row


def by(rows, key):
    return {r[key]: r for r in rows}


def test_blank_keys_are_dropped(spark):
    raw = write_feeds({"ops_flights": [flight(None), flight(""), flight("   "), flight("\\N"), flight(" AB-1 ")]})
    rows = catalog.silver_flights(spark, raw).collect()
    assert [r.flight_id for r in rows] == ["AB-1"]
    assert rows[0].id == 1


def test_flags_delay_bands_and_caps(spark):
    delays = ["-5", "0", "1", "60", "61", "120", "121", None]
    flags = [" true ", "1", "yes", None, "TRUE", "false", "True", "x"]
    raw = write_feeds({
        "ops_flights": [
            flight(f"F-{i}", departure_delay_minutes=d, international_flight_flag=fl)
            for i, (d, fl) in enumerate(zip(delays, flags))
        ] + [
            flight("C-1", booked_passengers="200", load_factor_percentage="104.567"),
            flight("C-2", booked_passengers=None, load_factor_percentage=None),
        ]
    })
    rows = by(catalog.silver_flights(spark, raw).collect(), "flight_id")
    bands = [rows[f"F-{i}"].delay_category for i in range(8)]
    assert bands == ["High", "On-Time", "Moderate", "Moderate", "Moderate-High", "Moderate-High", "High", "High"]
    assert [rows[f"F-{i}"].international_flight_flag for i in range(4)] == [1, 0, 0, 0]
    assert rows["C-1"].booked_passengers == 180 and rows["C-1"].load_factor_percentage == Decimal("100.00")
    assert rows["C-2"].booked_passengers is None and rows["C-2"].load_factor_percentage is None


def test_airport_decoding(spark):
    raw = write_feeds({"ops_flights": [
        flight("A-1", origin_airport="del", destination_airport="DEL"),
        flight("A-2", origin_airport="SIN", destination_airport=" sin "),
        flight("A-3", origin_airport=" xyz", destination_airport="zzz"),
    ]})
    rows = by(catalog.silver_flights(spark, raw).collect(), "flight_id")
    assert (rows["A-1"].origin_airport, rows["A-1"].destination_airport) == ("Delhi", "DEL")
    assert (rows["A-2"].origin_airport, rows["A-2"].destination_airport) == ("SIN", "Singapore")
    assert (rows["A-3"].origin_airport, rows["A-3"].destination_airport) == ("xyz", "zzz")


def test_junk_numbers_become_null_and_fractions_drop(spark):
    raw = write_feeds({"ops_flights": [
        flight("N-1", seat_capacity="12.7"), flight("N-2", seat_capacity="abc"),
        flight("N-3", seat_capacity="9999999999"), flight("N-4", ticket_revenue="1,234.50"),
        flight("N-5", ticket_revenue="NaN"), flight("N-6", ticket_revenue="10.005"),
    ]})
    rows = by(catalog.silver_flights(spark, raw).collect(), "flight_id")
    assert rows["N-1"].seat_capacity == 12
    assert rows["N-2"].seat_capacity is None and rows["N-3"].seat_capacity is None
    assert rows["N-4"].ticket_revenue is None and rows["N-5"].ticket_revenue is None
    assert rows["N-6"].ticket_revenue == Decimal("10.01")


def test_passenger_rules(spark):
    births = ["2025-06-30", "2024-06-30", "2013-06-30", "2012-06-30", "2001-06-30", "2000-06-30", "1961-06-30",
              "1960-06-30", None]
    pax = [{"passenger_id": f"P{i}", "date_of_birth": b, "passenger_age": "-1"} for i, b in enumerate(births)]
    pax += [
        {"passenger_id": "G1", "gender": "m", "booking_channel": "economy"},
        {"passenger_id": "G2", "gender": "F", "booking_channel": "  "},
        {"passenger_id": "G3", "gender": "Male", "booking_channel": " Web "},
        {"passenger_id": "G4", "gender": None, "checkin_time": "2025-01-01 10:00:00.999999",
         "loyalty_number": "  ", "satisfaction_score": "-1.00"},
    ]
    rows = by(catalog.silver_passengers(spark, write_feeds({"pax_passengers": pax})).collect(), "passenger_id")
    groups = [rows[f"P{i}"].age_group for i in range(9)]
    assert groups == ["Senior", "Child", "Child", "Youth", "Youth", "Adult", "Adult", "Senior", "Senior"]
    assert rows["P1"].passenger_age == 1 and rows["P8"].passenger_age is None
    assert [rows[g].gender for g in ("G1", "G2", "G3", "G4")] == ["Male", "Female", "n/a", "n/a"]
    assert [rows[g].booking_channel for g in ("G1", "G2", "G3")] == ["n/a", "n/a", "Web"]
    assert rows["G4"].checkin_time == dt.datetime(2025, 1, 1, 10, 0, 0)
    assert rows["G4"].loyalty_number is None and rows["G4"].satisfaction_score is None


def test_leap_day_birth_counts_completed_years(spark):
    from pyspark.sql import functions as F

    from tarmac.functions import completed_years

    df = spark.createDataFrame([("2000-02-29",)], "d string").select(F.to_date("d").alias("d"))
    got = df.select(completed_years(F.col("d"), F.lit("2025-02-28").cast("timestamp_ntz")).alias("y")).first().y
    assert got == 24


def test_baggage_check_in_and_rebuilt_times(spark):
    bags = [
        {"baggage_tag_number": "1", "checkin_time": "3/5/25 7:04"},
        {"baggage_tag_number": "2", "checkin_time": "03/05/75 07:04"},
        {"baggage_tag_number": "3", "checkin_time": "junk"},
    ]
    rows = by(catalog.silver_baggage(spark, write_feeds({"ops_baggage": bags})).collect(), "baggage_tag_number")
    assert rows["1"].checkin_time == dt.datetime(2025, 3, 5, 7, 4)
    assert rows["2"].checkin_time == dt.datetime(1975, 3, 5, 7, 4)
    assert rows["3"].checkin_time == dt.datetime(2025, 6, 30)
    for r in rows.values():
        scan = (r.baggage_scan_time - r.checkin_time).total_seconds() / 60
        load = (r.baggage_loaded_time - r.checkin_time).total_seconds() / 60
        assert 5 <= scan <= 29 and 15 <= load <= 88


def test_gate_event_offsets(spark):
    ev = [{"gate_event_id": "T1-R01-1", "event_type": "boarding_start", "event_timestamp": "2025-01-01 10:00:00"}]
    r = catalog.silver_gate_events(spark, write_feeds({"ops_gate_events": ev})).first()
    assert r.event_type == "Boarding Start"
    assert (r.gate_open_time, r.boarding_completion_time, r.gate_close_time) == (
        dt.datetime(2025, 1, 1, 9, 15), dt.datetime(2025, 1, 1, 10, 30), dt.datetime(2025, 1, 1, 10, 45)
    )
    assert r.previous_event_timestamp is None


def _sales(cases):
    pax = [{"passenger_id": "P1", "passenger_passport_number": "PP-1"}]
    flights = [flight("F-1")]
    sales = [
        {"transaction_id": f"T{i}", "passenger_passport_number": "PP-1", "flight_number": "F-1",
         "unit_price": u, "total_amount": t}
        for i, (u, t) in enumerate(cases)
    ]
    return write_feeds({"pax_passengers": pax, "ops_flights": flights, "ret_retail_transactions": sales})


def test_retail_bands_at_edges(spark):
    totals = ["4000", "4000.50", "4001", "4999", "4999.50", "5000", "5999", "5999.50", "6000"]
    rows = by(catalog.silver_retail(spark, _sales([("1", t) for t in totals])).collect(), "transaction_id")
    r = [rows[f"T{i}"] for i in range(len(totals))]
    assert [x.product_category for x in r[:3]] == ["Perfume", "Luxury Goods", "Electronics"]
    assert [x.payment_method for x in r[3:6]] == ["Wallet", "Cash", "Card"]
    assert [x.loyalty_points_earned for x in r[3:6]] == [249, 249, 500]
    assert [x.terminal for x in r[6:9]] == ["T2", "T1", "T3"]


def test_retail_amount_repair(spark):
    cases = [("400", "1000"), ("900", "500"), ("0", "500"), (None, "500")]
    rows = by(catalog.silver_retail(spark, _sales(cases)).collect(), "transaction_id")
    got = [(rows[f"T{i}"].quantity, rows[f"T{i}"].unit_price, rows[f"T{i}"].calculated_amount) for i in range(4)]
    assert got[0] == (3, Decimal("400.00"), Decimal("1200.00"))
    assert got[1] == (1, Decimal("500.00"), Decimal("500.00"))
    assert got[2] == (1, Decimal("0.00"), None)
    assert got[3] == (None, None, None)


def test_padded_passport_sale_is_dropped(spark):
    raw = write_feeds({
        "pax_passengers": [{"passenger_id": "P1", "passenger_passport_number": "PP-1"}],
        "ops_flights": [flight("F-1")],
        "ret_retail_transactions": [
            {"transaction_id": "T1", "passenger_passport_number": " PP-1", "flight_number": "F-1", "total_amount": "5"},
            {"transaction_id": "T2", "passenger_passport_number": "PP-1", "flight_number": "F-1", "total_amount": "5"},
        ],
    })
    assert [r.transaction_id for r in catalog.silver_retail(spark, raw).collect()] == ["T2"]
    rejects = {(r.table_name, r.reason): r.rejected_rows for r in catalog.silver_rejects(spark, raw).collect()}
    assert rejects == {("ret_retail_transactions", "unknown_passport"): 1}


def test_dimensions(spark):
    raw = write_feeds({
        "ops_flights": [flight("F-1", seat_capacity="160", booked_passengers="23"), flight("F-2", seat_capacity="0")],
        "pax_passengers": [
            {"passenger_id": "P1", "first_name": "Ana", "last_name": None, "vip_flag": "TRUE", "travel_class": "First"},
            {"passenger_id": "P2", "first_name": "Bo", "last_name": "Li", "travel_class": "business"},
        ],
    })
    f = by(catalog.dim_flights(spark, raw).collect(), "flight_id")
    assert f["F-1"].recalculated_load_factor_percentage == Decimal("14.38")
    assert f["F-2"].recalculated_load_factor_percentage is None
    p = by(catalog.dim_passengers(spark, raw).collect(), "passenger_id")
    assert p["P1"].passenger_name is None and p["P1"].passenger_segment == "VIP Passenger"
    assert p["P2"].passenger_name == "Bo Li" and p["P2"].passenger_segment == "Business Passenger"


def test_flight_fact_counts_and_fan_out(spark):
    raw = write_feeds({
        "ops_flights": [
            flight("F-1"), flight("F-0"),
            flight("D-1", scheduled_departure_time="2025-01-01 10:00:00"),
            flight("D-1", scheduled_departure_time="2025-01-02 10:00:00"),
        ],
        "pax_passengers": [{"passenger_id": f"P{i}", "flight_number": "F-1"} for i in range(3)],
        "ops_baggage": [
            {"baggage_tag_number": "B1", "flight_id": "F-1", "baggage_status": "Lost", "baggage_weight_kg": "10"},
            {"baggage_tag_number": "B2", "flight_id": "F-1", "baggage_status": "Loaded", "baggage_weight_kg": "15"},
        ],
    })
    rows = catalog.fact_flight_operations(spark, raw).collect()
    f1 = [r for r in rows if r.flight_id == "F-1"][0]
    assert (f1.passenger_count, f1.baggage_count, f1.baggage_issue_count) == (3, 2, 3)
    assert f1.avg_baggage_weight_kg == Decimal("12.50")
    f0 = [r for r in rows if r.flight_id == "F-0"][0]
    assert (f0.passenger_count, f0.baggage_count, f0.avg_baggage_weight_kg) == (0, 0, None)
    assert len([r for r in rows if r.flight_id == "D-1"]) == 4


def test_journey_fan_out(spark):
    raw = write_feeds({
        "ops_flights": [flight("F-1"), flight("F-2")],
        "pax_passengers": [{"passenger_id": "P1", "flight_number": "F-1"}, {"passenger_id": "P1", "flight_number": "F-2"}],
    })
    rows = catalog.fact_passenger_journey(spark, raw).collect()
    assert len(rows) == 4 and {r.total_flights_taken for r in rows} == {4}
    assert sorted(r.passenger_trip_number for r in rows) == [1, 2, 3, 4]


def test_bag_issue_categories(spark):
    raw = write_feeds({"ops_baggage": [
        {"baggage_tag_number": "1", "baggage_status": "lost", "damaged_baggage_flag": "TRUE"},
        {"baggage_tag_number": "2", "baggage_delay_minutes": "30"},
        {"baggage_tag_number": "3", "baggage_delay_minutes": "31"},
        {"baggage_tag_number": "4", "damaged_baggage_flag": "true"},
    ]})
    rows = by(catalog.fact_baggage_performance(spark, raw).collect(), "baggage_tag_number")
    assert [rows[k].baggage_issue_category for k in "1234"] == ["Critical", "Normal", "Delayed", "Damaged"]


def test_sale_matching_two_passengers(spark):
    raw = write_feeds({
        "ops_flights": [flight("F-1")],
        "pax_passengers": [
            {"passenger_id": "P1", "passenger_passport_number": "PP-1"},
            {"passenger_id": "P2", "passenger_passport_number": "PP-1"},
        ],
        "ret_retail_transactions": [
            {"transaction_id": "T1", "passenger_passport_number": "PP-1", "flight_number": "F-1", "total_amount": "100"}
        ],
    })
    rows = catalog.fact_retail_sales(spark, raw).collect()
    assert len(rows) == 2 and {r.total_retail_sales_per_flight for r in rows} == {Decimal("200.00")}


def test_sales_rows_are_not_stored_after_the_join_with_buyers(spark, monkeypatch):
    buyers, stored = 30, []
    raw = write_feeds({
        "ops_flights": [flight("F-1")],
        "pax_passengers": [{"passenger_id": f"P{i}", "passenger_passport_number": "PP-1", "nationality": "ab"[i % 2]} for i in range(buyers)],
        "ret_retail_transactions": [
            {"transaction_id": f"T{i}", "passenger_passport_number": "pp-1", "flight_number": "F-1", "total_amount": str(i), "transaction_timestamp": f"2025-01-01 10:00:{i:02d}"}
            for i in range(40)
        ],
    })
    silver = Warehouse(spark, raw).build_all()
    store = Scratch.store
    monkeypatch.setattr(Scratch, "store", lambda self, df, name="stage": stored.append(store(self, df, name)) or stored[-1])
    rows = gold.fact_retail_sales(silver["ret_retail_transactions"], silver["pax_passengers"], silver["ops_flights"]).collect()
    assert max(df.count() for df in stored) == 40
    assert len(rows) == 40 * buyers
    assert {(r.total_retail_sales_per_flight, r.total_retail_sales_per_terminal, r.avg_spend_by_nationality) for r in rows} == {(Decimal(780 * buyers), Decimal(780 * buyers), Decimal("19.50"))}
    ordered = sorted(rows, key=lambda r: r.passenger_purchase_sequence)
    assert [r.passenger_purchase_sequence for r in ordered] == list(range(1, 40 * buyers + 1))
    assert [r.transaction_timestamp for r in ordered] == sorted(r.transaction_timestamp for r in rows)
    assert {(r.transaction_id, r.spend_rank_within_terminal) for r in rows} == {(f"T{i}", 40 - i) for i in range(40)}


def test_null_terminal_passes_and_null_flight_is_orphan(spark):
    raw = write_feeds({
        "ops_flights": [flight("F-1", terminal=None)],
        "pax_passengers": [{"passenger_id": "P1", "flight_number": None}],
    })
    assert catalog.unaccepted_values(spark, raw).count() == 0
    orphans = catalog.orphan_references(spark, raw).collect()
    assert [(r.check_id, r.key_value) for r in orphans] == [("6.1", None)]


def test_integers_drop_every_fraction(spark):
    texts = ["12.99999999999", "-0.99999999999", ".5", "+.9", "+7", "2147483647.9", "2147483648", "12.", ".", "1e3", None]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(parse_int("v")).collect()
    assert [r[0] for r in rows] == [12, 0, 0, 0, 7, 2147483647, None, 12, None, None, None]
