"""Reference DuckDB SQL for the silver tables, written from the cleaning rules.

Each constant is one SELECT over the raw feed views (named after the feeds)
that yields the silver table, ids included. Tests compare the Spark builds
with these.
"""

from __future__ import annotations

from tarmac import DEFAULT_AS_OF, DEFAULT_SEED
from tarmac.plans.silver import DELAY_REASONS, DESTINATION_CITIES
from tarmac.plans.sqlkit import (
    add_minutes, blank, draw, flag, least_or_null, month_first_ts, raw, t, to_date, to_dec, to_int, to_ts, ts_lit,
    years,
)

AS_OF = ts_lit(DEFAULT_AS_OF)


def _case(expr: str, mapping: dict[str, str], fallback: str) -> str:
    whens = " ".join(f"WHEN upper({expr}) = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {fallback} END)"


def _numbered(select: str, key: str, columns: list[str], carried: tuple[str, ...] = ()) -> str:
    order = ", ".join([f"upper({key}) ASC NULLS FIRST"] + [f"{c} ASC NULLS FIRST" for c in columns])
    cols = ", ".join(columns)
    extra = "".join(f", {c}" for c in carried)
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS id, {cols}, "
        f"CAST({AS_OF} AS TIMESTAMP) AS dwh_create_date{extra} FROM ({select}) s"
    )


def _with_raw(select: str, names: tuple[str, ...]) -> str:
    """``select`` plus the raw text of ``names`` as ``raw_*`` columns."""
    extra = "".join(f", {raw(n)} AS raw_{n}" for n in names)
    head, sep, tail = select.partition("\nFROM ")
    return f"{head}{extra}{sep}{tail}"


_delay = to_int("departure_delay_minutes")
_FLIGHT_SELECT = f"""
SELECT
  {t('flight_id')} AS flight_id,
  {t('airline_name')} AS airline_name,
  upper({t('airline_code')}) AS airline_code,
  (CASE WHEN upper({t('origin_airport')}) = 'DEL' THEN 'Delhi' ELSE {t('origin_airport')} END) AS origin_airport,
  {_case(t('destination_airport'), DESTINATION_CITIES, t('destination_airport'))} AS destination_airport,
  {to_ts('scheduled_departure_time')} AS scheduled_departure_time,
  {to_ts('actual_departure_time')} AS actual_departure_time,
  {to_ts('scheduled_arrival_time')} AS scheduled_arrival_time,
  {to_ts('actual_arrival_time')} AS actual_arrival_time,
  {t('aircraft_type')} AS aircraft_type,
  upper({t('aircraft_registration')}) AS aircraft_registration,
  {to_int('seat_capacity')} AS seat_capacity,
  {least_or_null(to_int('booked_passengers'), to_int('seat_capacity'))} AS booked_passengers,
  {t('flight_status')} AS flight_status,
  {_delay} AS departure_delay_minutes,
  {_case(t('delay_reason'), DELAY_REASONS, f"upper({t('delay_reason')})")} AS delay_reason,
  upper({t('terminal')}) AS terminal,
  upper({t('gate_number')}) AS gate_number,
  {flag('international_flight_flag')} AS international_flight_flag,
  {to_int('flight_distance_km')} AS flight_distance_km,
  {to_dec('ticket_revenue', 12, 2)} AS ticket_revenue,
  {to_ts('boarding_start_time')} AS boarding_start_time,
  {flag('delayed_flight_flag')} AS delayed_flight_flag,
  (CASE WHEN {_delay} = 0 THEN 'On-Time' WHEN {_delay} BETWEEN 1 AND 60 THEN 'Moderate'
        WHEN {_delay} BETWEEN 61 AND 120 THEN 'Moderate-High' ELSE 'High' END) AS delay_category,
  CAST({least_or_null(to_dec('load_factor_percentage', 5, 2), 'CAST(100 AS DECIMAL(5,2))')} AS DECIMAL(5,2))
    AS load_factor_percentage,
  {to_int('flight_duration_minutes')} AS flight_duration_minutes,
  {to_dec('baggage_load_tons', 8, 4)} AS baggage_load_tons,
  {t('arrival_time_of_day')} AS arrival_time_of_day,
  {t('departure_day_of_week')} AS departure_day_of_week,
  {flag('weekend_flight_flag')} AS weekend_flight_flag,
  {t('season')} AS season,
  {t('route_type')} AS route_type
FROM ops_flights
WHERE NOT {blank('flight_id')}
"""
FLIGHT_COLUMNS = [
    "flight_id", "airline_name", "airline_code", "origin_airport", "destination_airport",
    "scheduled_departure_time", "actual_departure_time", "scheduled_arrival_time", "actual_arrival_time",
    "aircraft_type", "aircraft_registration", "seat_capacity", "booked_passengers", "flight_status",
    "departure_delay_minutes", "delay_reason", "terminal", "gate_number", "international_flight_flag",
    "flight_distance_km", "ticket_revenue", "boarding_start_time", "delayed_flight_flag", "delay_category",
    "load_factor_percentage", "flight_duration_minutes", "baggage_load_tons", "arrival_time_of_day",
    "departure_day_of_week", "weekend_flight_flag", "season", "route_type",
]
SILVER_FLIGHTS = _numbered(_FLIGHT_SELECT, "flight_id", FLIGHT_COLUMNS)

_years = years(to_date("date_of_birth"), AS_OF)
_age = to_int("passenger_age")
_score = to_dec("satisfaction_score", 4, 2)
_channel = t("booking_channel")
_PASSENGER_SELECT = f"""
SELECT
  {t('passenger_id')} AS passenger_id,
  NULLIF({t('loyalty_number')}, '') AS loyalty_number,
  {t('passenger_passport_number')} AS passenger_passport_number,
  {t('first_name')} AS first_name,
  {t('last_name')} AS last_name,
  {t('nationality')} AS nationality,
  {to_date('date_of_birth')} AS date_of_birth,
  (CASE WHEN upper({t('gender')}) = 'M' THEN 'Male' WHEN upper({t('gender')}) = 'F' THEN 'Female' ELSE 'n/a' END)
    AS gender,
  {t('seat_number')} AS seat_number,
  {t('travel_class')} AS travel_class,
  {t('flight_number')} AS flight_number,
  {to_ts('checkin_time', 19)} AS checkin_time,
  {to_ts('boarding_time', 19)} AS boarding_time,
  upper({t('gate_number')}) AS gate_number,
  {to_int('baggage_count')} AS baggage_count,
  {t('email_address')} AS email_address,
  {t('phone_number')} AS phone_number,
  {flag('no_show_flag')} AS no_show_flag,
  (CASE WHEN {_score} < 0 THEN NULL ELSE {_score} END) AS satisfaction_score,
  {flag('vip_flag')} AS vip_flag,
  (CASE WHEN {_channel} IS NULL OR {_channel} = '' OR upper({_channel}) IN ('ECONOMY', 'BUSINESS', 'FIRST')
        THEN 'n/a' ELSE {_channel} END) AS booking_channel,
  CAST(CASE WHEN {_age} < 0 THEN {_years}
            WHEN {_age} IS NOT NULL AND {_years} IS NOT NULL AND {_age} <> {_years} THEN {_years}
            ELSE {_age} END AS INTEGER) AS passenger_age,
  (CASE WHEN {_years} BETWEEN 1 AND 12 THEN 'Child' WHEN {_years} BETWEEN 13 AND 24 THEN 'Youth'
        WHEN {_years} BETWEEN 25 AND 64 THEN 'Adult' ELSE 'Senior' END) AS age_group
FROM pax_passengers
WHERE NOT {blank('passenger_id')}
"""
PASSENGER_COLUMNS = [
    "passenger_id", "loyalty_number", "passenger_passport_number", "first_name", "last_name", "nationality",
    "date_of_birth", "gender", "seat_number", "travel_class", "flight_number", "checkin_time", "boarding_time",
    "gate_number", "baggage_count", "email_address", "phone_number", "no_show_flag", "satisfaction_score",
    "vip_flag", "booking_channel", "passenger_age", "age_group",
]
SILVER_PASSENGERS = _numbered(_PASSENGER_SELECT, "passenger_id", PASSENGER_COLUMNS)
SILVER_PASSENGERS_WITH_RAW = _numbered(
    _with_raw(_PASSENGER_SELECT, ("passenger_age", "age_group")), "passenger_id", PASSENGER_COLUMNS,
    ("raw_passenger_age", "raw_age_group"),
)

_tag = t("baggage_tag_number")
_checkin = f"coalesce({month_first_ts('checkin_time')}, {AS_OF})"
_scan = draw(DEFAULT_SEED, _tag, "scan", 5, 29)
_load = f"({draw(DEFAULT_SEED, _tag, 'load_first', 5, 29)} + {draw(DEFAULT_SEED, _tag, 'load_second', 10, 59)})"
_BAGGAGE_SELECT = f"""
SELECT
  {_tag} AS baggage_tag_number,
  {t('passenger_id')} AS passenger_id,
  {t('flight_id')} AS flight_id,
  {t('passenger_passport_number')} AS passenger_passport_number,
  {to_dec('baggage_weight_kg', 8, 4)} AS baggage_weight_kg,
  {t('baggage_dimensions_cm')} AS baggage_dimensions_cm,
  {t('baggage_type')} AS baggage_type,
  upper({t('checkin_counter')}) AS checkin_counter,
  {_checkin} AS checkin_time,
  {add_minutes(_checkin, _scan)} AS baggage_scan_time,
  {to_int('terminal_number')} AS terminal_number,
  {t('baggage_status')} AS baggage_status,
  {flag('oversized_baggage_flag')} AS oversized_baggage_flag,
  {to_int('baggage_delay_minutes')} AS baggage_delay_minutes,
  {t('baggage_location')} AS baggage_location,
  {add_minutes(_checkin, _load)} AS baggage_loaded_time,
  {flag('damaged_baggage_flag')} AS damaged_baggage_flag
FROM ops_baggage
WHERE NOT {blank('baggage_tag_number')}
"""
BAGGAGE_COLUMNS = [
    "baggage_tag_number", "passenger_id", "flight_id", "passenger_passport_number", "baggage_weight_kg",
    "baggage_dimensions_cm", "baggage_type", "checkin_counter", "checkin_time", "baggage_scan_time",
    "terminal_number", "baggage_status", "oversized_baggage_flag", "baggage_delay_minutes", "baggage_location",
    "baggage_loaded_time", "damaged_baggage_flag",
]
SILVER_BAGGAGE = _numbered(_BAGGAGE_SELECT, "baggage_tag_number", BAGGAGE_COLUMNS)
SILVER_BAGGAGE_WITH_RAW = _numbered(
    _with_raw(_BAGGAGE_SELECT, ("checkin_time", "baggage_scan_time", "baggage_loaded_time")), "baggage_tag_number",
    BAGGAGE_COLUMNS, ("raw_checkin_time", "raw_baggage_scan_time", "raw_baggage_loaded_time"),
)

_event = to_ts("event_timestamp")
_GATE_SELECT = f"""
SELECT
  {t('gate_event_id')} AS gate_event_id,
  {t('flight_id')} AS flight_id,
  upper({t('gate_number')}) AS gate_number,
  upper({t('terminal')}) AS terminal,
  (CASE WHEN upper({t('event_type')}) IN ('BOARDING START', 'BOARDING_START') THEN 'Boarding Start'
        ELSE {t('event_type')} END) AS event_type,
  {_event} AS event_timestamp,
  {t('staff_id')} AS staff_id,
  {to_int('passenger_count')} AS passenger_count,
  {t('event_category')} AS event_category,
  {flag('gate_change_flag')} AS gate_change_flag,
  CAST(NULL AS TIMESTAMP) AS previous_event_timestamp,
  {add_minutes(_event, '-45')} AS gate_open_time,
  {add_minutes(_event, '45')} AS gate_close_time,
  {add_minutes(_event, '30')} AS boarding_completion_time
FROM ops_gate_events
WHERE NOT {blank('gate_event_id')}
"""
GATE_EVENT_COLUMNS = [
    "gate_event_id", "flight_id", "gate_number", "terminal", "event_type", "event_timestamp", "staff_id",
    "passenger_count", "event_category", "gate_change_flag", "previous_event_timestamp", "gate_open_time",
    "gate_close_time", "boarding_completion_time",
]
SILVER_GATE_EVENTS = _numbered(_GATE_SELECT, "gate_event_id", GATE_EVENT_COLUMNS)

_total = to_dec("total_amount", 12, 2)
_unit = f"CAST({least_or_null(to_dec('unit_price', 12, 2), _total)} AS DECIMAL(12,2))"
_qty = (
    f"TRY_CAST(CASE WHEN {_unit} <= 0 THEN 1 "
    f"WHEN {_unit} IS NULL OR {_total} IS NULL THEN NULL "
    f"ELSE greatest(1, round(CAST({_total} AS DOUBLE) / CAST({_unit} AS DOUBLE), 0)) END AS INTEGER)"
)
_RETAIL_SELECT = f"""
SELECT
  {t('transaction_id')} AS transaction_id,
  {t('staff_id')} AS staff_id,
  {t('store_name')} AS store_name,
  (CASE WHEN {_total} < 2000 THEN 'F&B' WHEN {_total} BETWEEN 2000 AND 5000 THEN 'Retail' ELSE 'Luxury Retail' END)
    AS store_category,
  {t('passenger_passport_number')} AS passenger_passport_number,
  {t('flight_number')} AS flight_number,
  {to_ts('transaction_timestamp')} AS transaction_timestamp,
  (CASE WHEN {_total} < 1500 THEN 'Food' WHEN {_total} BETWEEN 1500 AND 4000 THEN 'Perfume'
        WHEN {_total} BETWEEN 4001 AND 7000 THEN 'Electronics' ELSE 'Luxury Goods' END) AS product_category,
  {_qty} AS quantity,
  {_unit} AS unit_price,
  {_total} AS total_amount,
  TRY_CAST(CASE WHEN {_unit} = 0 THEN NULL ELSE round(CAST({_qty} AS DECIMAL(12,0)) * {_unit}, 2) END
           AS DECIMAL(12,2)) AS calculated_amount,
  (CASE WHEN {_total} >= 5000 THEN 'Card' WHEN {_total} BETWEEN 2000 AND 4999 THEN 'Wallet' ELSE 'Cash' END)
    AS payment_method,
  upper({t('currency')}) AS currency,
  CAST(CASE WHEN {_total} >= 5000 THEN floor({_total} / 10) WHEN {_total} >= 2000 THEN floor({_total} / 20)
            ELSE 0 END AS INTEGER) AS loyalty_points_earned,
  (CASE WHEN {_total} >= 6000 THEN 'T3' WHEN {_total} BETWEEN 3000 AND 5999 THEN 'T2' ELSE 'T1' END) AS terminal,
  (CASE WHEN {_total} >= 6000 THEN 'Airside' WHEN {_total} BETWEEN 3000 AND 5999 THEN 'Near Gate'
        ELSE 'Landside' END) AS store_location,
  (CASE WHEN {_total} >= 3000 THEN 1 ELSE 0 END)::TINYINT AS duty_free_flag
FROM ret_retail_transactions r
WHERE NOT {blank('transaction_id')}
  AND upper(r.passenger_passport_number) IN (SELECT upper(passenger_passport_number) FROM silver_passengers)
  AND upper(r.flight_number) IN (SELECT upper(flight_id) FROM silver_flights)
"""
RETAIL_COLUMNS = [
    "transaction_id", "staff_id", "store_name", "store_category", "passenger_passport_number", "flight_number",
    "transaction_timestamp", "product_category", "quantity", "unit_price", "total_amount", "calculated_amount",
    "payment_method", "currency", "loyalty_points_earned", "terminal", "store_location", "duty_free_flag",
]
SILVER_RETAIL = _numbered(_RETAIL_SELECT, "transaction_id", RETAIL_COLUMNS)
SILVER_RETAIL_WITH_RAW = _numbered(
    _with_raw(_RETAIL_SELECT, ("unit_price", "total_amount")), "transaction_id", RETAIL_COLUMNS,
    ("raw_unit_price", "raw_total_amount"),
)
