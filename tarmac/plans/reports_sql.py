"""Reference DuckDB SQL for the business reports."""

from __future__ import annotations

from tarmac.plans.sqlkit import mean_decimal, minutes, round_div


def _fold_group(rel: str, keys: list[str], aggs: str, where: str = "") -> str:
    shown = ", ".join(f"min({k}) AS {k}" for k in keys)
    groups = ", ".join(f"upper({k})" for k in keys)
    w = f"WHERE {where}" if where else ""
    return f"SELECT {shown}, {aggs} FROM {rel} {w} GROUP BY {groups}"


AIRLINE_DELAY_RATES = f"""
SELECT airline_name, flights, delayed_flights, CAST(delayed_flights AS DOUBLE) / flights AS delay_rate FROM (
  {_fold_group('dim_flights', ['airline_name'],
               'CAST(count(*) AS BIGINT) AS flights, '
               'CAST(count(*) FILTER (WHERE departure_delay_minutes > 0) AS BIGINT) AS delayed_flights')}
)
"""

ROUTE_REVENUE = _fold_group(
    "dim_flights", ["route_name"],
    "CAST(count(*) AS BIGINT) AS flights, CAST(sum(ticket_revenue) AS DECIMAL(22,2)) AS ticket_revenue",
)

BUSIEST_TERMINALS_AND_GATES = """
SELECT 'gate' AS level, min(terminal) AS terminal, min(gate_number) AS gate_number, CAST(count(*) AS BIGINT) AS flights,
  CAST(sum(booked_passengers) AS BIGINT) AS booked_passengers
FROM dim_flights GROUP BY upper(terminal), upper(gate_number)
UNION ALL
SELECT 'terminal', min(terminal), CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT), CAST(sum(booked_passengers) AS BIGINT)
FROM dim_flights GROUP BY upper(terminal)
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT),
  CAST(sum(booked_passengers) AS BIGINT)
FROM dim_flights
"""

FULLEST_FLIGHTS = """
SELECT flight_key, flight_id, airline_name, route_name, recalculated_load_factor_percentage, load_rank FROM (
  SELECT *, CAST(DENSE_RANK() OVER (ORDER BY recalculated_load_factor_percentage DESC) AS INTEGER) AS load_rank
  FROM dim_flights WHERE recalculated_load_factor_percentage IS NOT NULL
) WHERE load_rank <= 10
"""

TRIPS_BY_AGE_GROUP = "SELECT age_group, CAST(count(*) AS BIGINT) AS bookings FROM dim_passengers GROUP BY age_group"

TRAVEL_CLASS_MIX = f"""
SELECT travel_class, bookings, CAST(bookings AS DOUBLE) / sum(bookings) OVER () AS share FROM (
  {_fold_group('dim_passengers', ['travel_class'], 'CAST(count(*) AS BIGINT) AS bookings')}
)
"""

REPEAT_TRAVELERS = f"""
SELECT * FROM (
  {_fold_group('silver_passengers', ['passenger_id'],
               'CAST(count(*) AS BIGINT) AS bookings, CAST(count(DISTINCT upper(flight_number)) AS BIGINT) AS distinct_flights')}
) WHERE distinct_flights > 1
"""

SPEND_BY_NATIONALITY = f"""
WITH buyer AS (
  SELECT upper(passenger_passport_number) AS passport, arg_min_null(nationality, id) AS nationality
  FROM silver_passengers WHERE passenger_passport_number IS NOT NULL GROUP BY upper(passenger_passport_number)
), sales AS (
  SELECT r.*, b.nationality FROM silver_retail r LEFT JOIN buyer b ON upper(r.passenger_passport_number) = b.passport
)
{_fold_group('sales', ['nationality', 'currency'],
             'CAST(count(*) AS BIGINT) AS sales, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_spend, '
             + mean_decimal('total_amount', 2, 2, 'DECIMAL(16,2)') + ' AS avg_spend')}
"""

FLIGHT_BAG_DELAY_RATES = f"""
SELECT flight_id, bags, delayed_bags, CAST(delayed_bags AS DOUBLE) / bags AS delay_rate FROM (
  {_fold_group('silver_baggage', ['flight_id'],
               'CAST(count(*) AS BIGINT) AS bags, '
               'CAST(count(*) FILTER (WHERE baggage_delay_minutes > 30) AS BIGINT) AS delayed_bags')}
)
"""

BAG_STATUS_MIX = _fold_group("silver_baggage", ["baggage_status"], "CAST(count(*) AS BIGINT) AS bags")

ROUTE_BAGGAGE_LOAD = f"""
WITH r AS (SELECT *, origin_airport || ' - ' || destination_airport AS route FROM silver_flights)
{_fold_group('r', ['route'],
             'CAST(count(*) AS BIGINT) AS flights, CAST(sum(baggage_load_tons) AS DECIMAL(18,4)) AS total_tons, '
             + mean_decimal('baggage_load_tons', 4, 4, 'DECIMAL(12,4)') + ' AS avg_tons')}
"""

GATE_THROUGHPUT = _fold_group(
    "silver_gate_events", ["terminal", "gate_number"],
    "CAST(count(*) AS BIGINT) AS events, CAST(sum(passenger_count) AS BIGINT) AS passengers",
    "upper(event_type) = 'BOARDING START'",
)

GATE_BOARDING_TIMES = _fold_group(
    "silver_flights", ["terminal", "gate_number"],
    "CAST(count(*) AS BIGINT) AS flights, "
    f"avg(CAST({minutes('boarding_start_time', 'actual_departure_time')} AS DOUBLE)) AS avg_boarding_minutes",
    "boarding_start_time IS NOT NULL AND actual_departure_time IS NOT NULL",
)

TERMINAL_PEAK_HOURS = """
WITH hourly AS (
  SELECT upper(terminal) AS t, min(terminal) AS terminal, hour(scheduled_departure_time) AS h,
    CAST(coalesce(sum(booked_passengers), 0) AS BIGINT) AS booked
  FROM silver_flights WHERE scheduled_departure_time IS NOT NULL
  GROUP BY upper(terminal), hour(scheduled_departure_time)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY t ORDER BY booked DESC, h ASC) AS rn,
    min(terminal) OVER (PARTITION BY t) AS shown
  FROM hourly
)
SELECT shown AS terminal, CAST(h AS INTEGER) AS peak_hour, booked AS booked_passengers FROM ranked WHERE rn = 1
"""

TERMINAL_RETAIL_REVENUE = _fold_group(
    "silver_retail", ["terminal", "currency"],
    "CAST(count(*) AS BIGINT) AS sales, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue",
)

PRODUCT_PERFORMANCE = _fold_group(
    "silver_retail", ["product_category", "currency"],
    "CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units, "
    "CAST(count(*) AS BIGINT) AS sales",
)

FLIGHT_RETAIL_SPEND = f"""
SELECT flight_number, currency, revenue, buyers,
  CASE WHEN buyers = 0 THEN NULL ELSE
    CAST(CAST({round_div('CAST(revenue * 100 AS HUGEINT)', 'buyers')} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) END
    AS spend_per_buyer
FROM (
  {_fold_group('silver_retail', ['flight_number', 'currency'],
               'CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, '
               'CAST(count(DISTINCT upper(passenger_passport_number)) AS BIGINT) AS buyers')}
)
"""

PAYMENT_MIX = """
SELECT payment_method, sales, CAST(sales AS DOUBLE) / sum(sales) OVER () AS share FROM (
  SELECT payment_method, CAST(count(*) AS BIGINT) AS sales FROM silver_retail GROUP BY payment_method
)
"""

QUERIES = {
    "airline_delay_rates": AIRLINE_DELAY_RATES,
    "route_revenue": ROUTE_REVENUE,
    "busiest_terminals_and_gates": BUSIEST_TERMINALS_AND_GATES,
    "fullest_flights": FULLEST_FLIGHTS,
    "trips_by_age_group": TRIPS_BY_AGE_GROUP,
    "travel_class_mix": TRAVEL_CLASS_MIX,
    "repeat_travelers": REPEAT_TRAVELERS,
    "spend_by_nationality": SPEND_BY_NATIONALITY,
    "flight_bag_delay_rates": FLIGHT_BAG_DELAY_RATES,
    "bag_status_mix": BAG_STATUS_MIX,
    "route_baggage_load": ROUTE_BAGGAGE_LOAD,
    "gate_throughput": GATE_THROUGHPUT,
    "gate_boarding_times": GATE_BOARDING_TIMES,
    "terminal_peak_hours": TERMINAL_PEAK_HOURS,
    "terminal_retail_revenue": TERMINAL_RETAIL_REVENUE,
    "product_performance": PRODUCT_PERFORMANCE,
    "flight_retail_spend": FLIGHT_RETAIL_SPEND,
    "payment_mix": PAYMENT_MIX,
}
