"""Reference DuckDB SQL for the two gold dimensions."""

from __future__ import annotations

from tarmac.plans.sqlkit import round_div

_load_factor = (
    "CASE WHEN seat_capacity = 0 OR seat_capacity IS NULL OR booked_passengers IS NULL THEN NULL ELSE "
    "TRY_CAST(CAST("
    + round_div("CAST(booked_passengers AS HUGEINT) * 10000 * sign(seat_capacity)", "abs(seat_capacity)")
    + " AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2)) END"
)

DIM_FLIGHTS = f"""
SELECT id AS flight_key, flight_id, airline_name, airline_code, origin_airport, destination_airport,
  origin_airport || ' - ' || destination_airport AS route_name, route_type, aircraft_type, aircraft_registration,
  terminal, gate_number, season, departure_day_of_week, arrival_time_of_day, international_flight_flag,
  weekend_flight_flag, flight_status, delay_category, departure_delay_minutes, flight_duration_minutes,
  seat_capacity, booked_passengers, {_load_factor} AS recalculated_load_factor_percentage, ticket_revenue
FROM silver_flights
"""

DIM_PASSENGERS = """
SELECT id AS passenger_key, passenger_id, loyalty_number, first_name || ' ' || last_name AS passenger_name,
  nationality, gender, date_of_birth, passenger_age, age_group, travel_class, booking_channel, vip_flag,
  no_show_flag, satisfaction_score,
  CASE WHEN vip_flag = 1 THEN 'VIP Passenger' WHEN upper(travel_class) = 'FIRST' THEN 'Premium Passenger'
       WHEN upper(travel_class) = 'BUSINESS' THEN 'Business Passenger' ELSE 'Regular Passenger' END
    AS passenger_segment
FROM silver_passengers
"""

RELATIONS = {"dim_flights": DIM_FLIGHTS, "dim_passengers": DIM_PASSENGERS}

QUERIES = {
    "dim_flights": "SELECT * FROM dim_flights",
    "dim_passengers": "SELECT * FROM dim_passengers",
}
