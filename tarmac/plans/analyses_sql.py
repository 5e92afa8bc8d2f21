"""Reference DuckDB SQL for the cross-table analyses, written with plain joins and windows."""

from __future__ import annotations

from tarmac.plans.sqlkit import hours, minutes


def _fold_group(rel: str, keys: list[str], aggs: str, where: str = "") -> str:
    shown = ", ".join(f"min({k}) AS {k}" for k in keys)
    groups = ", ".join(f"upper({k})" for k in keys)
    w = f"WHERE {where}" if where else ""
    return f"SELECT {shown}, {aggs} FROM {rel} {w} GROUP BY {groups}"


AIRLINE_SCORECARD = """
WITH card AS (
  SELECT upper(airline_name) AS a, min(airline_name) AS airline_name, CAST(count(*) AS BIGINT) AS flights,
    CAST(count(*) FILTER (WHERE departure_delay_minutes > 0) AS DOUBLE) / count(*) AS delay_rate,
    avg(CAST(recalculated_load_factor_percentage AS DOUBLE)) AS avg_load_factor,
    CAST(sum(ticket_revenue) AS DECIMAL(22,2)) AS ticket_revenue
  FROM dim_flights GROUP BY upper(airline_name)
), airline_bags AS (
  SELECT DISTINCT upper(f.airline_name) AS a, b.id, b.baggage_status, b.damaged_baggage_flag
  FROM dim_flights f JOIN silver_baggage b ON upper(b.flight_id) = upper(f.flight_id)
), bag_stats AS (
  SELECT a, count(*) AS bags,
    count(*) FILTER (WHERE upper(baggage_status) = 'LOST' OR damaged_baggage_flag = 1) AS bad
  FROM airline_bags GROUP BY a
)
SELECT c.airline_name, c.flights, c.delay_rate, c.avg_load_factor, c.ticket_revenue,
  CAST(coalesce(s.bags, 0) AS BIGINT) AS bags,
  CASE WHEN s.bags > 0 THEN CAST(s.bad AS DOUBLE) / s.bags END AS mishandled_rate
FROM card c LEFT JOIN bag_stats s ON c.a IS NOT DISTINCT FROM s.a
"""

PASSENGER_SUMMARY = """
WITH base AS (
  SELECT upper(passenger_id) AS k, min(passenger_id) AS passenger_id, CAST(count(*) AS BIGINT) AS bookings,
    CAST(count(DISTINCT upper(flight_number)) AS BIGINT) AS distinct_flights
  FROM silver_passengers GROUP BY upper(passenger_id)
), bags AS (
  SELECT upper(passenger_id) AS k, count(*) AS bags, count(*) FILTER (WHERE upper(baggage_status) = 'LOST') AS lost
  FROM silver_baggage WHERE passenger_id IS NOT NULL GROUP BY upper(passenger_id)
), sales AS (
  SELECT DISTINCT upper(p.passenger_id) AS k, r.id, r.total_amount
  FROM silver_passengers p JOIN silver_retail r
    ON upper(r.passenger_passport_number) = upper(p.passenger_passport_number)
  WHERE r.currency = 'INR'
), spend AS (SELECT k, count(*) AS n, sum(total_amount) AS amt FROM sales GROUP BY k)
SELECT b.passenger_id, b.bookings, b.distinct_flights, CAST(coalesce(g.bags, 0) AS BIGINT) AS bags,
  CAST(coalesce(g.lost, 0) AS BIGINT) AS lost_bags, CAST(coalesce(s.n, 0) AS BIGINT) AS purchases,
  CAST(coalesce(s.amt, 0) AS DECIMAL(22,2)) AS spend_inr
FROM base b LEFT JOIN bags g ON b.k = g.k LEFT JOIN spend s ON b.k = s.k
"""

DAILY_OPERATIONS = """
WITH f AS (
  SELECT CAST(scheduled_departure_time AS DATE) AS day, count(*) AS flights,
    count(*) FILTER (WHERE upper(flight_status) = 'CANCELLED') AS cancelled,
    count(*) FILTER (WHERE departure_delay_minutes > 0) AS delayed, coalesce(sum(booked_passengers), 0) AS booked
  FROM silver_flights WHERE scheduled_departure_time IS NOT NULL GROUP BY 1
), p AS (
  SELECT CAST(checkin_time AS DATE) AS day, count(*) AS checkins FROM silver_passengers
  WHERE checkin_time IS NOT NULL GROUP BY 1
), b AS (
  SELECT CAST(checkin_time AS DATE) AS day, count(*) AS bags FROM silver_baggage WHERE checkin_time IS NOT NULL GROUP BY 1
), r AS (
  SELECT CAST(transaction_timestamp AS DATE) AS day, count(*) AS sales,
    coalesce(sum(total_amount) FILTER (WHERE currency = 'INR'), 0) AS revenue
  FROM silver_retail WHERE transaction_timestamp IS NOT NULL GROUP BY 1
), days AS (SELECT day FROM f UNION SELECT day FROM p UNION SELECT day FROM b UNION SELECT day FROM r)
SELECT d.day, CAST(coalesce(f.flights, 0) AS BIGINT) AS flights, CAST(coalesce(f.cancelled, 0) AS BIGINT) AS cancelled,
  CAST(coalesce(f.delayed, 0) AS BIGINT) AS delayed, CAST(coalesce(f.booked, 0) AS BIGINT) AS booked_passengers,
  CAST(coalesce(p.checkins, 0) AS BIGINT) AS checkins, CAST(coalesce(b.bags, 0) AS BIGINT) AS bags,
  CAST(coalesce(r.sales, 0) AS BIGINT) AS sales, CAST(coalesce(r.revenue, 0) AS DECIMAL(22,2)) AS revenue_inr
FROM days d LEFT JOIN f ON d.day = f.day LEFT JOIN p ON d.day = p.day LEFT JOIN b ON d.day = b.day
LEFT JOIN r ON d.day = r.day
"""

ROUTE_PERFORMANCE = """
WITH j AS (SELECT d.*, s.baggage_load_tons FROM dim_flights d JOIN silver_flights s ON d.flight_key = s.id)
SELECT min(route_name) AS route_name, CAST(count(*) AS BIGINT) AS flights,
  avg(CAST(departure_delay_minutes AS DOUBLE)) AS avg_delay,
  CAST(count(*) FILTER (WHERE delay_category = 'On-Time') AS DOUBLE) / count(*) AS on_time_share,
  avg(CAST(recalculated_load_factor_percentage AS DOUBLE)) AS avg_load_factor,
  CAST(sum(ticket_revenue) AS DECIMAL(22,2)) AS ticket_revenue,
  CAST(sum(baggage_load_tons) AS DECIMAL(18,4)) AS baggage_tons
FROM j GROUP BY upper(route_name)
"""

GATE_OVERLAPS = f"""
WITH s AS (
  SELECT id, terminal, gate_number, boarding_start_time AS st, actual_departure_time AS en FROM silver_flights
  WHERE terminal IS NOT NULL AND gate_number IS NOT NULL AND boarding_start_time IS NOT NULL
    AND actual_departure_time IS NOT NULL AND boarding_start_time <= actual_departure_time
)
SELECT a.id AS first_id, b.id AS second_id, a.terminal, a.gate_number,
  {minutes('greatest(a.st, b.st)', 'least(a.en, b.en)')} AS overlap_minutes
FROM s a JOIN s b ON upper(a.terminal) = upper(b.terminal) AND upper(a.gate_number) = upper(b.gate_number)
  AND a.id < b.id AND a.st <= b.en AND b.st <= a.en
"""

AIRCRAFT_ROTATION_DELAYS = f"""
WITH legs AS (
  SELECT id, aircraft_registration, scheduled_departure_time, actual_arrival_time, departure_delay_minutes,
    lag(id) OVER w AS prev_id, lag(departure_delay_minutes) OVER w AS prev_departure_delay,
    lag(actual_arrival_time) OVER w AS prev_arrival
  FROM silver_flights
  WHERE aircraft_registration IS NOT NULL AND scheduled_departure_time IS NOT NULL
  WINDOW w AS (PARTITION BY upper(aircraft_registration) ORDER BY scheduled_departure_time, id)
)
SELECT id, aircraft_registration, prev_id, prev_departure_delay,
  {minutes('prev_arrival', 'scheduled_departure_time')} AS turnaround_minutes
FROM legs
"""

PASSENGER_TRIP_SEQUENCE = f"""
WITH t AS (
  SELECT id, passenger_id, checkin_time,
    row_number() OVER w AS seq, lag(flight_number) OVER w AS prev_flight_number, lag(checkin_time) OVER w AS prev_checkin
  FROM silver_passengers WHERE checkin_time IS NOT NULL
  WINDOW w AS (PARTITION BY upper(passenger_id) ORDER BY checkin_time, id)
)
SELECT id, passenger_id, CAST(seq AS INTEGER) AS trip_seq, prev_flight_number,
  {hours('prev_checkin', 'checkin_time')} AS hours_since_prev
FROM t
"""

SATISFACTION_BY_CLASS_AND_DELAY = """
WITH j AS (
  SELECT p.travel_class, f.delay_category, p.satisfaction_score
  FROM silver_passengers p JOIN silver_flights f ON upper(p.flight_number) = upper(f.flight_id)
)
SELECT min(travel_class) AS travel_class, min(delay_category) AS delay_category, CAST(count(*) AS BIGINT) AS bookings,
  avg(CAST(satisfaction_score AS DOUBLE)) AS avg_satisfaction
FROM j GROUP BY upper(travel_class), upper(delay_category)
"""

NO_SHOW_RATE_BY_CHANNEL = f"""
SELECT booking_channel, travel_class, bookings, no_shows, CAST(no_shows AS DOUBLE) / bookings AS no_show_rate FROM (
  {_fold_group('silver_passengers', ['booking_channel', 'travel_class'],
               'CAST(count(*) AS BIGINT) AS bookings, CAST(count(*) FILTER (WHERE no_show_flag = 1) AS BIGINT) AS no_shows')}
)
"""

BAG_MISHANDLING_BY_ROUTE = """
WITH j AS (
  SELECT d.route_name, b.baggage_status, b.damaged_baggage_flag
  FROM silver_baggage b JOIN dim_flights d ON upper(b.flight_id) = upper(d.flight_id)
)
SELECT route_name, bags, mishandled, CAST(mishandled AS DOUBLE) / bags AS mishandled_rate FROM (
  SELECT min(route_name) AS route_name, CAST(count(*) AS BIGINT) AS bags,
    CAST(count(*) FILTER (WHERE upper(baggage_status) = 'LOST' OR damaged_baggage_flag = 1) AS BIGINT) AS mishandled
  FROM j GROUP BY upper(route_name)
)
"""

QUERIES = {
    "airline_scorecard": AIRLINE_SCORECARD,
    "passenger_summary": PASSENGER_SUMMARY,
    "daily_operations": DAILY_OPERATIONS,
    "route_performance": ROUTE_PERFORMANCE,
    "gate_overlaps": GATE_OVERLAPS,
    "aircraft_rotation_delays": AIRCRAFT_ROTATION_DELAYS,
    "passenger_trip_sequence": PASSENGER_TRIP_SEQUENCE,
    "satisfaction_by_class_and_delay": SATISFACTION_BY_CLASS_AND_DELAY,
    "no_show_rate_by_channel": NO_SHOW_RATE_BY_CHANNEL,
    "bag_mishandling_by_route": BAG_MISHANDLING_BY_ROUTE,
}
