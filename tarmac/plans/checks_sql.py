"""Reference DuckDB SQL for the 40 silver data-quality checks and their report."""

from __future__ import annotations

from tarmac import DEFAULT_AS_OF
from tarmac.plans.sqlkit import ts_lit, years


def _keys(check: str, table: str, rel: str, key: str) -> str:
    k = f"CAST({key} AS VARCHAR)"
    return (
        f"SELECT '{check}' AS check_id, '{table}' AS table_name, min({k}) AS key_value, "
        f"CAST(count(*) AS BIGINT) AS key_rows FROM {rel} GROUP BY upper({k}) "
        f"HAVING upper({k}) IS NULL OR count(*) > 1"
    )


DUPLICATE_KEYS = " UNION ALL ".join([
    _keys("1.1", "ops_flights", "silver_flights", "id"),
    _keys("2.1", "pax_passengers", "silver_passengers", "passenger_id"),
    _keys("3.1", "ops_baggage", "silver_baggage", "baggage_tag_number"),
    _keys("4.1", "ops_gate_events", "silver_gate_events", "gate_event_id"),
    _keys("5.1", "ret_retail_transactions", "silver_retail", "transaction_id"),
])


def _rows(check: str, table: str, rel: str, cond: str) -> str:
    return f"SELECT '{check}' AS check_id, '{table}' AS table_name, id FROM {rel} WHERE {cond}"


TIMESTAMP_ORDER_VIOLATIONS = " UNION ALL ".join([
    _rows("1.2", "ops_flights", "silver_flights", "actual_departure_time < scheduled_departure_time"),
    _rows("1.3", "ops_flights", "silver_flights", "actual_arrival_time < actual_departure_time"),
    _rows("2.7", "pax_passengers", "silver_passengers", "boarding_time < checkin_time"),
    _rows("3.4", "ops_baggage", "silver_baggage",
          "baggage_scan_time < checkin_time OR baggage_loaded_time < baggage_scan_time"),
    _rows("4.4", "ops_gate_events", "silver_gate_events", "boarding_completion_time < event_timestamp"),
    _rows("4.5", "ops_gate_events", "silver_gate_events",
          "boarding_completion_time < gate_open_time OR gate_close_time < boarding_completion_time"),
])

OUT_OF_RANGE_VALUES = " UNION ALL ".join([
    _rows("1.4", "ops_flights", "silver_flights", "departure_delay_minutes < 0"),
    _rows("1.5", "ops_flights", "silver_flights", "load_factor_percentage > 100"),
    _rows("2.4", "pax_passengers", "silver_passengers", "NOT (passenger_age BETWEEN 0 AND 120)"),
    _rows("3.2", "ops_baggage", "silver_baggage", "baggage_weight_kg < 0"),
    _rows("3.5", "ops_baggage", "silver_baggage", "baggage_delay_minutes < 0"),
    _rows("4.3", "ops_gate_events", "silver_gate_events", "passenger_count < 0"),
    _rows("5.2", "ret_retail_transactions", "silver_retail", "total_amount < 0"),
    _rows("5.5", "ret_retail_transactions", "silver_retail", "quantity <= 0"),
])

BOUND_VIOLATIONS = " UNION ALL ".join([
    _rows("1.6", "ops_flights", "silver_flights", "booked_passengers > seat_capacity"),
    _rows("5.6", "ret_retail_transactions", "silver_retail", "unit_price > total_amount"),
])


def _values(check: str, table: str, rel: str, col: str, accepted: tuple[str, ...]) -> str:
    v = f"CAST({col} AS VARCHAR)"
    lst = ", ".join(f"'{a.upper()}'" for a in accepted)
    return (
        f"SELECT DISTINCT '{check}' AS check_id, '{table}' AS table_name, {v} AS value FROM {rel} "
        f"WHERE {v} IS NOT NULL AND upper({v}) NOT IN ({lst})"
    )


UNACCEPTED_VALUES = " UNION ALL ".join([
    _values("1.7", "ops_flights", "silver_flights", "terminal", ("T1", "T2", "T3")),
    _values("2.2", "pax_passengers", "silver_passengers", "travel_class", ("Economy", "Business", "First")),
    _values("2.6", "pax_passengers", "silver_passengers", "gender", ("Male", "Female", "n/a")),
    _values("2.8", "pax_passengers", "silver_passengers", "no_show_flag", ("0", "1")),
    _values("3.3", "ops_baggage", "silver_baggage", "baggage_status", ("Loaded", "In-Transit", "Delivered", "Lost")),
    _values("5.4", "ret_retail_transactions", "silver_retail", "payment_method", ("Card", "Wallet", "Cash")),
])

DELAY_BAND_MISMATCH = """
SELECT DISTINCT '1.8' AS check_id, departure_delay_minutes, delay_category FROM silver_flights
WHERE (departure_delay_minutes = 0 AND upper(delay_category) <> 'ON-TIME')
   OR (departure_delay_minutes BETWEEN 1 AND 60 AND upper(delay_category) <> 'MODERATE')
   OR (departure_delay_minutes > 120 AND upper(delay_category) <> 'HIGH')
"""

MISSING_REQUIRED_TEXT = " UNION ALL ".join([
    _rows("2.3", "pax_passengers", "silver_passengers", "nationality IS NULL OR trim(nationality, ' ') = ''"),
    _rows("4.2", "ops_gate_events", "silver_gate_events", "gate_number IS NULL OR trim(gate_number, ' ') = ''"),
    _rows("5.3", "ret_retail_transactions", "silver_retail",
          "product_category IS NULL OR trim(product_category, ' ') = ''"),
])

_years = years("date_of_birth", ts_lit(DEFAULT_AS_OF))
AGE_BIRTH_MISMATCH = f"""
SELECT '2.5' AS check_id, id, passenger_age, CAST({_years} AS INTEGER) AS completed_years FROM silver_passengers
WHERE passenger_age <> {_years}
"""

GATE_INTERVAL_VIOLATIONS = """
SELECT '4.6' AS check_id, id FROM silver_gate_events
WHERE event_timestamp < gate_open_time OR event_timestamp > gate_close_time
"""

AMOUNT_TOLERANCE_VIOLATIONS = """
SELECT '5.7' AS check_id, id, CAST(abs(calculated_amount - total_amount) AS DECIMAL(13,2)) AS difference
FROM silver_retail WHERE abs(calculated_amount - total_amount) > 1
"""


def _orphans(check: str, table: str, rel: str, key: str, parent: str, parent_key: str) -> str:
    return (
        f"SELECT '{check}' AS check_id, '{table}' AS table_name, c.id, c.{key} AS key_value FROM {rel} c "
        f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE upper(p.{parent_key}) = upper(c.{key}))"
    )


ORPHAN_REFERENCES = " UNION ALL ".join([
    _orphans("6.1", "pax_passengers", "silver_passengers", "flight_number", "silver_flights", "flight_id"),
    _orphans("6.2", "ops_baggage", "silver_baggage", "passenger_id", "silver_passengers", "passenger_id"),
    _orphans("6.3", "ops_baggage", "silver_baggage", "flight_id", "silver_flights", "flight_id"),
    _orphans("6.4", "ret_retail_transactions", "silver_retail", "passenger_passport_number", "silver_passengers",
             "passenger_passport_number"),
    _orphans("6.5", "ret_retail_transactions", "silver_retail", "flight_number", "silver_flights", "flight_id"),
    _orphans("6.6", "ops_gate_events", "silver_gate_events", "flight_id", "silver_flights", "flight_id"),
])

_CHECKS = [
    ("1.1", "ops_flights"), ("1.2", "ops_flights"), ("1.3", "ops_flights"), ("1.4", "ops_flights"),
    ("1.5", "ops_flights"), ("1.6", "ops_flights"), ("1.7", "ops_flights"), ("1.8", "ops_flights"),
    ("2.1", "pax_passengers"), ("2.2", "pax_passengers"), ("2.3", "pax_passengers"), ("2.4", "pax_passengers"),
    ("2.5", "pax_passengers"), ("2.6", "pax_passengers"), ("2.7", "pax_passengers"), ("2.8", "pax_passengers"),
    ("3.1", "ops_baggage"), ("3.2", "ops_baggage"), ("3.3", "ops_baggage"), ("3.4", "ops_baggage"),
    ("3.5", "ops_baggage"), ("4.1", "ops_gate_events"), ("4.2", "ops_gate_events"), ("4.3", "ops_gate_events"),
    ("4.4", "ops_gate_events"), ("4.5", "ops_gate_events"), ("4.6", "ops_gate_events"),
    ("5.1", "ret_retail_transactions"), ("5.2", "ret_retail_transactions"), ("5.3", "ret_retail_transactions"),
    ("5.4", "ret_retail_transactions"), ("5.5", "ret_retail_transactions"), ("5.6", "ret_retail_transactions"),
    ("5.7", "ret_retail_transactions"), ("6.1", "pax_passengers"), ("6.2", "ops_baggage"), ("6.3", "ops_baggage"),
    ("6.4", "ret_retail_transactions"), ("6.5", "ret_retail_transactions"), ("6.6", "ops_gate_events"),
]
_check_values = ", ".join(f"('{c}', '{t}')" for c, t in _CHECKS)
_all_rule_rows = " UNION ALL ".join(
    f"SELECT check_id FROM ({q})"
    for q in (
        DUPLICATE_KEYS, TIMESTAMP_ORDER_VIOLATIONS, OUT_OF_RANGE_VALUES, BOUND_VIOLATIONS, UNACCEPTED_VALUES,
        DELAY_BAND_MISMATCH, MISSING_REQUIRED_TEXT, AGE_BIRTH_MISMATCH, GATE_INTERVAL_VIOLATIONS,
        AMOUNT_TOLERANCE_VIOLATIONS, ORPHAN_REFERENCES,
    )
)
SILVER_QUALITY_REPORT = f"""
SELECT c.check_id, c.table_name, CAST(coalesce(v.n, 0) AS BIGINT) AS violations
FROM (VALUES {_check_values}) AS c(check_id, table_name)
LEFT JOIN (SELECT check_id, count(*) AS n FROM ({_all_rule_rows}) GROUP BY check_id) v ON c.check_id = v.check_id
"""

QUERIES = {
    "duplicate_keys": DUPLICATE_KEYS,
    "timestamp_order_violations": TIMESTAMP_ORDER_VIOLATIONS,
    "out_of_range_values": OUT_OF_RANGE_VALUES,
    "bound_violations": BOUND_VIOLATIONS,
    "unaccepted_values": UNACCEPTED_VALUES,
    "delay_band_mismatch": DELAY_BAND_MISMATCH,
    "missing_required_text": MISSING_REQUIRED_TEXT,
    "age_birth_mismatch": AGE_BIRTH_MISMATCH,
    "gate_interval_violations": GATE_INTERVAL_VIOLATIONS,
    "amount_tolerance_violations": AMOUNT_TOLERANCE_VIOLATIONS,
    "orphan_references": ORPHAN_REFERENCES,
    "silver_quality_report": SILVER_QUALITY_REPORT,
}
