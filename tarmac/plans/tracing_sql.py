"""Reference SQL for the jobs in ``tracing``."""

from tarmac.plans.sqlkit import minutes

DELAY_ROOT_CAUSES = """
WITH legs AS (
  SELECT *, lag(departure_delay_minutes) OVER w > 0 AND lag(actual_arrival_time) OVER w > scheduled_departure_time AS late_aircraft, row_number() OVER w AS n
  FROM silver_flights WHERE aircraft_registration IS NOT NULL AND scheduled_departure_time IS NOT NULL
  WINDOW w AS (PARTITION BY upper(aircraft_registration) ORDER BY scheduled_departure_time, id)
), chains AS (
  SELECT *, sum(CASE WHEN coalesce(late_aircraft, FALSE) THEN 0 ELSE 1 END) OVER (PARTITION BY upper(aircraft_registration) ORDER BY n) AS chain
  FROM legs WHERE departure_delay_minutes > 0
)
SELECT id, flight_id, departure_delay_minutes, first_value(id) OVER c AS root_id, CAST(n - first_value(n) OVER c + 1 AS INTEGER) AS legs_in_chain,
  first_value(departure_delay_minutes) OVER c AS root_delay_minutes, first_value(delay_reason) OVER c AS root_delay_reason
FROM chains WINDOW c AS (PARTITION BY upper(aircraft_registration), chain ORDER BY n)
"""

# Waits are counted anew at every check-in, the only moments when a gate fills.
GATE_WAITING_PEAKS = """
WITH waits AS (
  SELECT upper(gate_number) AS gate_number, checkin_time, boarding_time FROM silver_passengers
  WHERE trim(gate_number, ' ') <> '' AND boarding_time > checkin_time
), levels AS (
  SELECT a.gate_number, a.checkin_time, count(*) AS waiting
  FROM (SELECT DISTINCT gate_number, checkin_time FROM waits) a
  JOIN waits b ON a.gate_number = b.gate_number AND b.checkin_time <= a.checkin_time AND a.checkin_time < b.boarding_time
  GROUP BY ALL
)
SELECT gate_number, (SELECT count(*) FROM waits w WHERE w.gate_number = l.gate_number) AS bookings,
  max(waiting) AS peak_waiting, arg_max(checkin_time, (waiting, -epoch(checkin_time))) AS peak_time
FROM levels l GROUP BY gate_number
"""

SALE_GATE_CONTEXT = f"""
WITH candidates AS (
  SELECT s.id, e.*, row_number() OVER (PARTITION BY s.id ORDER BY e.event_timestamp DESC, e.id DESC) AS back
  FROM silver_retail s JOIN silver_gate_events e ON upper(e.flight_id) = upper(s.flight_number) AND e.event_timestamp <= s.transaction_timestamp
)
SELECT s.id, s.transaction_id, s.flight_number, s.transaction_timestamp, s.total_amount, e.gate_event_id, e.event_type, e.gate_number, e.event_timestamp,
  {minutes('e.event_timestamp', 's.transaction_timestamp')} AS minutes_since_event
FROM silver_retail s LEFT JOIN candidates e ON e.id = s.id AND e.back = 1
"""

QUERIES = {
    "delay_root_causes": DELAY_ROOT_CAUSES,
    "gate_waiting_peaks": GATE_WAITING_PEAKS,
    "sale_gate_context": SALE_GATE_CONTEXT,
}
