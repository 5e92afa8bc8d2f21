"""Reference DuckDB SQL for the raw-feed profiles and previews."""

from __future__ import annotations

from tarmac.plans import silver_sql
from tarmac.plans.profiling import DOMAIN_COLUMNS
from tarmac.plans.silver import DELAY_REASONS
from tarmac.plans.sqlkit import blank, minutes, raw, t, to_dec, to_ts
from tarmac.sources.feeds import FEEDS

COLUMN_VALUE_DOMAINS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, {raw(col)} AS value, CAST(count(*) AS BIGINT) AS value_rows "
    f"FROM {table} GROUP BY {raw(col)}"
    for table, cols in DOMAIN_COLUMNS.items()
    for col in cols
)

AIRLINE_CODE_PAIRS = f"""
WITH pairs AS (
  SELECT upper({t('airline_name')}) AS airline_name, upper({t('airline_code')}) AS airline_code,
    CAST(count(*) AS BIGINT) AS pair_rows
  FROM ops_flights GROUP BY 1, 2
)
SELECT airline_name, airline_code, pair_rows,
  CAST(count(airline_code) OVER (PARTITION BY airline_name) AS BIGINT) AS codes_for_name
FROM pairs
"""

PADDED_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, {raw(col)} AS value, CAST(count(*) AS BIGINT) AS value_rows "
    f"FROM {table} WHERE {raw(col)} <> trim({raw(col)}, ' ') GROUP BY {raw(col)}"
    for table, f in FEEDS.items()
    for col in f.columns
)

COLUMN_COMPLETENESS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count({raw(col)}) AS BIGINT) AS non_null, "
    f"CAST(count(*) FILTER (WHERE {raw(col)} IS NULL OR trim({raw(col)}, ' ') = '') AS BIGINT) AS null_or_blank "
    f"FROM {table}"
    for table, f in FEEDS.items()
    for col in f.columns
)


def _coverage(relation: str, child: str, parent: str) -> str:
    return (
        f"SELECT '{relation}' AS relation, c.value, EXISTS (SELECT 1 FROM ({parent}) p WHERE p.k = c.value) AS matched "
        f"FROM (SELECT DISTINCT value FROM ({child}) WHERE value IS NOT NULL) c"
    )


KEY_COVERAGE = " UNION ALL ".join([
    _coverage("booking_flight", "SELECT flight_number AS value FROM silver_passengers",
              "SELECT flight_id AS k FROM silver_flights"),
    _coverage("gate_event_flight", f"SELECT trim({raw('flight_id')}, ' ') AS value FROM ops_gate_events",
              "SELECT flight_id AS k FROM silver_flights"),
    _coverage("sale_passport", f"SELECT {raw('passenger_passport_number')} AS value FROM ret_retail_transactions",
              "SELECT passenger_passport_number AS k FROM silver_passengers"),
    _coverage("sale_flight", f"SELECT {raw('flight_number')} AS value FROM ret_retail_transactions",
              "SELECT flight_id AS k FROM silver_flights"),
])

DELAY_RECONCILIATION = f"""
SELECT id, flight_id, departure_delay_minutes,
  {minutes('scheduled_departure_time', 'actual_departure_time')} AS computed_minutes,
  CAST(departure_delay_minutes - {minutes('scheduled_departure_time', 'actual_departure_time')} AS INTEGER) AS difference
FROM silver_flights WHERE departure_delay_minutes > 0
"""

ARRIVAL_PUNCTUALITY = """
SELECT arrival, CAST(count(*) AS BIGINT) AS flights FROM (
  SELECT CASE WHEN scheduled_arrival_time IS NULL OR actual_arrival_time IS NULL THEN 'unknown'
              WHEN actual_arrival_time < scheduled_arrival_time THEN 'early'
              WHEN actual_arrival_time > scheduled_arrival_time THEN 'late' ELSE 'on_time' END AS arrival
  FROM silver_flights
) GROUP BY arrival
"""

WEEKDAY_MISMATCH = """
SELECT * FROM (
  SELECT id, flight_id, departure_day_of_week AS stated_day,
    list_extract(['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'], dayofweek(scheduled_departure_time) + 1)
      AS computed_day,
    weekend_flight_flag AS stated_weekend,
    CAST(CASE WHEN dayofweek(scheduled_departure_time) IN (0, 6) THEN 1 ELSE 0 END AS TINYINT) AS computed_weekend
  FROM silver_flights WHERE scheduled_departure_time IS NOT NULL
) WHERE upper(stated_day) <> upper(computed_day) OR stated_weekend <> computed_weekend
"""

GATE_EVENT_ID_PREFIX_MISMATCH = """
SELECT id, gate_event_id, trim(split_part(gate_event_id, '-', 1), ' ') AS prefix, terminal FROM silver_gate_events
WHERE terminal IS NOT NULL AND upper(trim(split_part(gate_event_id, '-', 1), ' ')) <> upper(terminal)
"""

DUPLICATE_FLIGHT_ROWS = """
SELECT id, flight_id, id_rows, scheduled_departure_time, actual_departure_time, airline_code, destination_airport
FROM (SELECT *, CAST(count(*) OVER (PARTITION BY upper(flight_id)) AS BIGINT) AS id_rows FROM silver_flights)
WHERE id_rows > 1
"""

RETAIL_AMOUNT_REPAIR_PREVIEW = f"""
SELECT id, transaction_id, raw_unit_price, raw_total_amount, unit_price, quantity, total_amount, calculated_amount
FROM ({silver_sql.SILVER_RETAIL_WITH_RAW})
"""

PASSENGER_AGE_REPAIR_PREVIEW = f"""
SELECT id, raw_passenger_age AS raw_age, raw_age_group, date_of_birth, passenger_age, age_group
FROM ({silver_sql.SILVER_PASSENGERS_WITH_RAW})
WHERE NOT (trim(raw_passenger_age, ' ') IS NOT DISTINCT FROM CAST(passenger_age AS VARCHAR))
   OR NOT (trim(raw_age_group, ' ') IS NOT DISTINCT FROM age_group)
"""

_RAW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}" for name in FEEDS
)
LOAD_BRONZE = _RAW_COUNTS

SILVER_REJECTS = " UNION ALL ".join(
    [
        f"SELECT '{name}' AS table_name, 'blank_key' AS reason, CAST(count(*) AS BIGINT) AS rejected_rows "
        f"FROM {name} WHERE {blank(f.key)} HAVING count(*) > 0"
        for name, f in FEEDS.items()
    ]
    + [
        "SELECT 'ret_retail_transactions', 'unknown_passport', CAST(count(*) AS BIGINT) FROM ret_retail_transactions r "
        f"WHERE NOT {blank('transaction_id')} AND NOT (upper(r.passenger_passport_number) IN "
        "(SELECT upper(passenger_passport_number) FROM silver_passengers WHERE passenger_passport_number IS NOT NULL) "
        "AND r.passenger_passport_number IS NOT NULL) HAVING count(*) > 0",
        "SELECT 'ret_retail_transactions', 'unknown_flight', CAST(count(*) AS BIGINT) FROM ret_retail_transactions r "
        f"WHERE NOT {blank('transaction_id')} AND upper(r.passenger_passport_number) IN "
        "(SELECT upper(passenger_passport_number) FROM silver_passengers WHERE passenger_passport_number IS NOT NULL) "
        "AND NOT (r.flight_number IS NOT NULL AND upper(r.flight_number) IN (SELECT upper(flight_id) FROM silver_flights)) "
        "HAVING count(*) > 0",
    ]
)

GATE_EVENT_STREAM_WINDOWS = """
SELECT min(terminal) AS terminal, min(gate_number) AS gate_number,
  time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS window_start, CAST(count(*) AS BIGINT) AS events,
  CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM silver_gate_events WHERE event_timestamp IS NOT NULL
GROUP BY upper(terminal), upper(gate_number), time_bucket(INTERVAL 15 MINUTE, event_timestamp)
"""

_sale_total = to_dec("total_amount", 12, 2)
_sale_time = to_ts("transaction_timestamp")
RETAIL_STREAM_REVENUE = f"""
SELECT terminal, currency, hour_start, CAST(count(*) AS BIGINT) AS sales,
  CAST(sum(total) AS DECIMAL(22,2)) AS revenue
FROM (
  SELECT upper({t('terminal')}) AS terminal, upper({t('currency')}) AS currency,
    date_trunc('hour', {_sale_time}) AS hour_start, {_sale_total} AS total
  FROM ret_retail_transactions
  WHERE NOT {blank('transaction_id')} AND {_sale_total} IS NOT NULL AND {_sale_time} IS NOT NULL
) GROUP BY terminal, currency, hour_start
"""

BAGGAGE_TIME_REPAIR_PREVIEW = f"""
SELECT id, baggage_tag_number, raw_checkin_time, raw_baggage_scan_time AS raw_scan_time,
  raw_baggage_loaded_time AS raw_loaded_time, checkin_time, baggage_scan_time, baggage_loaded_time
FROM ({silver_sql.SILVER_BAGGAGE_WITH_RAW})
"""

_reason = t("delay_reason")
_decoded = " ".join(f"WHEN upper({_reason}) = '{k}' THEN '{v}'" for k, v in DELAY_REASONS.items())
DELAY_REASON_DECODING = f"""
SELECT {raw('delay_reason')} AS raw_delay_reason, any_value(CASE {_decoded} ELSE upper({_reason}) END) AS delay_reason,
  CAST(count(*) AS BIGINT) AS flights
FROM ops_flights WHERE NOT {blank('flight_id')} GROUP BY {raw('delay_reason')}
"""

INTERNATIONAL_ROUTE_TYPES = """
SELECT route_type, CAST(count(*) AS BIGINT) AS flights FROM silver_flights WHERE international_flight_flag = 1
GROUP BY route_type
"""

QUERIES = {
    "baggage_time_repair_preview": BAGGAGE_TIME_REPAIR_PREVIEW,
    "delay_reason_decoding": DELAY_REASON_DECODING,
    "international_route_types": INTERNATIONAL_ROUTE_TYPES,
    "column_value_domains": COLUMN_VALUE_DOMAINS,
    "airline_code_pairs": AIRLINE_CODE_PAIRS,
    "padded_values": PADDED_VALUES,
    "column_completeness": COLUMN_COMPLETENESS,
    "key_coverage": KEY_COVERAGE,
    "delay_reconciliation": DELAY_RECONCILIATION,
    "arrival_punctuality": ARRIVAL_PUNCTUALITY,
    "weekday_mismatch": WEEKDAY_MISMATCH,
    "gate_event_id_prefix_mismatch": GATE_EVENT_ID_PREFIX_MISMATCH,
    "duplicate_flight_rows": DUPLICATE_FLIGHT_ROWS,
    "retail_amount_repair_preview": RETAIL_AMOUNT_REPAIR_PREVIEW,
    "passenger_age_repair_preview": PASSENGER_AGE_REPAIR_PREVIEW,
    "load_bronze": LOAD_BRONZE,
    "feed_stream_ingest": LOAD_BRONZE,
    "silver_rejects": SILVER_REJECTS,
    "gate_event_stream_windows": GATE_EVENT_STREAM_WINDOWS,
    "retail_stream_revenue": RETAIL_STREAM_REVENUE,
}
