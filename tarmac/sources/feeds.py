"""The five raw airport feeds: names, column order, business keys, source systems.

Every raw column is text. Column order is the feed's field order, which the
CSV reader binds by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class Feed:
    name: str
    columns: tuple[str, ...]
    key: str
    source_system: str
    file_name: str
    # Fields present in the file but not kept in bronze.
    discarded: tuple[str, ...] = ()

    @property
    def file_schema(self) -> StructType:
        return StructType([StructField(c, StringType(), True) for c in self.columns + self.discarded])

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, StringType(), True) for c in self.columns])


FLIGHTS = Feed(
    name="ops_flights",
    columns=(
        "flight_id", "airline_name", "airline_code", "origin_airport", "destination_airport",
        "scheduled_departure_time", "actual_departure_time", "scheduled_arrival_time",
        "actual_arrival_time", "aircraft_type", "aircraft_registration", "seat_capacity",
        "booked_passengers", "flight_status", "departure_delay_minutes", "delay_reason",
        "terminal", "gate_number", "international_flight_flag", "flight_distance_km",
        "ticket_revenue", "boarding_start_time", "delayed_flight_flag", "delay_category",
        "load_factor_percentage", "flight_duration_minutes", "baggage_load_tons",
        "arrival_time_of_day", "departure_day_of_week", "weekend_flight_flag", "season",
        "route_type",
    ),
    key="flight_id",
    source_system="AOMS",
    file_name="ops_flights",
)

PASSENGERS = Feed(
    name="pax_passengers",
    columns=(
        "passenger_id", "loyalty_number", "passenger_passport_number", "first_name",
        "last_name", "nationality", "date_of_birth", "gender", "seat_number", "travel_class",
        "flight_number", "checkin_time", "boarding_time", "gate_number", "baggage_count",
        "special_meal_request", "wheelchair_assistance_flag", "unaccompanied_minor_flag",
        "email_address", "phone_number", "frequent_flyer_tier", "passport_expiry_date",
        "no_show_flag", "satisfaction_score", "vip_flag", "booking_channel", "passenger_age",
        "age_group",
    ),
    key="passenger_id",
    source_system="PAX",
    file_name="pax_passengers",
)

BAGGAGE = Feed(
    name="ops_baggage",
    columns=(
        "baggage_tag_number", "passenger_id", "flight_id", "passenger_passport_number",
        "baggage_weight_kg", "baggage_dimensions_cm", "baggage_type", "checkin_counter",
        "checkin_time", "baggage_scan_time", "terminal_number", "baggage_status",
        "oversized_baggage_flag", "baggage_delay_minutes", "baggage_location",
        "baggage_loaded_time", "damaged_baggage_flag",
    ),
    key="baggage_tag_number",
    source_system="AOMS",
    file_name="ops_baggage",
    discarded=("trailing_field",),
)

GATE_EVENTS = Feed(
    name="ops_gate_events",
    columns=(
        "gate_event_id", "flight_id", "gate_number", "terminal", "event_type",
        "event_timestamp", "staff_id", "passenger_count", "event_category", "gate_change_flag",
        "previous_event_timestamp", "gate_open_time", "gate_close_time",
        "boarding_completion_time",
    ),
    key="gate_event_id",
    source_system="AOMS",
    file_name="ops_gate_events",
)

RETAIL = Feed(
    name="ret_retail_transactions",
    columns=(
        "transaction_id", "staff_id", "store_name", "store_category",
        "passenger_passport_number", "flight_number", "transaction_timestamp",
        "product_category", "quantity", "unit_price", "total_amount", "payment_method",
        "currency", "loyalty_points_earned", "terminal", "store_location", "duty_free_flag",
    ),
    key="transaction_id",
    source_system="POS",
    file_name="ret_retail_transactions",
)

FEEDS: dict[str, Feed] = {f.name: f for f in (FLIGHTS, PASSENGERS, BAGGAGE, GATE_EVENTS, RETAIL)}


def feed(name: str) -> Feed:
    return FEEDS[name]
