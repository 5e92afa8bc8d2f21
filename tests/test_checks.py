"""Silver checks on hand-made silver rows: for each check, rows that pass, that fail, and that have nothing to compare."""

import pytest

from tarmac.plans import checks
from tarmac.plans.warehouse import Warehouse


def table(spark, columns, *rows):
    """Rows of texts, NULL where None, cast to the given types; ids count from 1. A clock time stands for one on the same day."""
    kinds = dict(c.rsplit(" ", 1) for c in columns.split(", "))
    day = [[f"2025-01-01 {v}:00" if v and t == "timestamp_ntz" else v for v, t in zip(r, kinds.values())] for r in rows]
    df = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(day)], ", ".join(["id long", *(f"{c} string" for c in kinds)]))
    return df.selectExpr("id", *(f"CAST({c} AS {t}) AS {c}" for c, t in kinds.items()))


@pytest.fixture(scope="module")
def wh(spark):
    ts = "timestamp_ntz"
    return Warehouse.from_silver(spark, "", {
        "ops_flights": table(
            spark, f"flight_id string, scheduled_departure_time {ts}, actual_departure_time {ts}, actual_arrival_time {ts}, departure_delay_minutes int, load_factor_percentage decimal(5,2), booked_passengers int, seat_capacity int, delay_category string",
            ("F1", "10:00", "10:00", "11:00", "0", "100", "9", "9", "on-time"), ("f1", "10:00", "09:59", "11:00", "60", "100.01", "10", "9", "On-Time"),
            ("F2", None, "10:00", "09:00", "-1", None, None, "9", None), (None, "10:00", None, None, "61", "5", "5", None, "On-Time"), ("F3", None, None, None, "121", None, None, None, "Moderate"),
        ),
        "pax_passengers": table(
            spark, f"passenger_id string, checkin_time {ts}, boarding_time {ts}, passenger_age int, date_of_birth date, nationality string",
            ("P1", "10:00", "10:00", "25", "2000-06-30", "India"), ("p1", "10:00", "09:00", "24", "2000-06-30", " "), (None, "10:00", None, "121", None, None), ("P4", None, None, "-1", None, "x"),
        ),
        "ops_baggage": table(
            spark, f"baggage_tag_number string, checkin_time {ts}, baggage_scan_time {ts}, baggage_loaded_time {ts}, baggage_weight_kg decimal(8,4), baggage_delay_minutes int",
            ("1", "10:00", "10:00", "10:00", "0", "0"), ("2", "10:00", "09:00", None, "-0.5", "-1"), ("3", None, "10:00", "09:00", None, None),
        ),
        "ops_gate_events": table(
            spark, f"gate_event_id string, event_timestamp {ts}, gate_open_time {ts}, boarding_completion_time {ts}, gate_close_time {ts}, passenger_count int, gate_number string",
            ("1", "10:00", "10:00", "10:00", "10:00", "0", "A1"), ("1", "10:00", "10:01", "09:59", "11:00", "-1", ""), ("2", "11:00", "09:00", "12:00", "10:59", None, None), ("3", None, None, None, None, "3", "B"),
        ),
        "ret_retail_transactions": table(
            spark, "transaction_id string, total_amount decimal(12,2), quantity int, unit_price decimal(12,2), calculated_amount decimal(12,2), product_category string",
            ("1", "10", "1", "10", "11", "Food"), ("2", "-1", "0", "5", "0.01", "  "), ("3", None, None, "5", "5", None),
        ),
    })


@pytest.mark.parametrize("check, want", [
    (checks.timestamp_order_violations, {("1.2", 2), ("1.3", 3), ("2.7", 2), ("3.4", 2), ("3.4", 3), ("4.4", 2), ("4.5", 2), ("4.5", 3)}),
    (checks.out_of_range_values, {("1.4", 3), ("1.5", 2), ("2.4", 3), ("2.4", 4), ("3.2", 2), ("3.5", 2), ("4.3", 2), ("5.2", 2), ("5.5", 2)}),
    (checks.bound_violations, {("1.6", 2), ("5.6", 2)}),
    (checks.missing_required_text, {("2.3", 2), ("2.3", 3), ("4.2", 2), ("4.2", 3), ("5.3", 2), ("5.3", 3)}),
    (checks.age_birth_mismatch, {("2.5", 2)}),
    (checks.gate_interval_violations, {("4.6", 2), ("4.6", 3)}),
    (checks.amount_tolerance_violations, {("5.7", 2)}),
])
def test_rows_that_fail(wh, check, want):
    rows = check(wh).select("check_id", "id").collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_keys_and_delay_bands(wh):
    assert {tuple(r) for r in checks.duplicate_keys(wh).select("check_id", "key_value", "key_rows").collect()} == {("2.1", "P1", 2), ("2.1", None, 1), ("4.1", "1", 2)}
    assert {tuple(r)[1:] for r in checks.delay_band_mismatch(wh).collect()} == {(60, "On-Time"), (121, "Moderate")}
