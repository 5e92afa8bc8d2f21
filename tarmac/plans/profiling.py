"""Profiling of the raw feeds, to find what the silver cleaning must fix.

Raw values are read as bronze text: byte-exact, with the NULL marker read
as NULL. Column-wide profiles scan each feed once: the columns are folded
into (column, value) rows with ``stack`` and counted with map-side
combining, or aggregated side by side in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import clean_text, completed_minutes, fold, parse_int
from tarmac.operators import profile
from tarmac.operators.grouping import attach_group_aggregates
from tarmac.operators.rules import union_all
from tarmac.plans.silver import DELAY_REASONS, clean_flights, clean_passengers, decode
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.feeds import FEEDS

c = F.col

# Categorical columns whose raw values are listed, per feed.
DOMAIN_COLUMNS = {
    "ops_flights": (
        "airline_name", "airline_code", "origin_airport", "destination_airport", "flight_status",
        "delay_reason", "terminal", "gate_number", "aircraft_type", "route_type", "delay_category",
    ),
    "pax_passengers": ("nationality", "gender", "travel_class", "booking_channel", "age_group"),
    "ops_baggage": ("baggage_type", "baggage_status", "baggage_location"),
    "ops_gate_events": ("event_type", "event_category", "terminal", "gate_number"),
    "ret_retail_transactions": (
        "store_name", "store_category", "product_category", "payment_method", "currency", "terminal",
        "store_location",
    ),
}


def column_value_domains(wh: Warehouse) -> DataFrame:
    """Distinct raw values with row counts of the categorical columns of every feed."""
    frames = []
    for table, columns in DOMAIN_COLUMNS.items():
        counted = profile.value_domains(wh.raw(table), columns)
        frames.append(counted.select(F.lit(table).alias("table_name"), "column_name", "value", "value_rows"))
    return union_all(frames)


def airline_code_pairs(wh: Warehouse) -> DataFrame:
    """Distinct (airline name, code) pairs, trimmed and upper-cased, with row counts and codes per name."""
    raw = wh.raw("ops_flights").select(
        F.upper(clean_text("airline_name")).alias("airline_name"), F.upper(clean_text("airline_code")).alias("airline_code")
    )
    pairs = profile.value_pairs(raw, "airline_name", "airline_code")
    return attach_group_aggregates(
        pairs, ["airline_name"], [F.count("airline_code").alias("codes_for_name")]
    ).select("airline_name", "airline_code", "pair_rows", "codes_for_name")


def padded_values(wh: Warehouse) -> DataFrame:
    """Raw values with leading or trailing spaces in every column of every feed, with row counts."""
    frames = []
    for table, f in FEEDS.items():
        counted = profile.padded_values(wh.raw(table), f.columns)
        frames.append(counted.select(F.lit(table).alias("table_name"), "column_name", "value", "value_rows"))
    return union_all(frames)


def column_completeness(wh: Warehouse) -> DataFrame:
    """Rows, non-NULL values and NULL-or-blank values of every raw column, one scan per feed."""
    frames = []
    for table, f in FEEDS.items():
        frames.append(
            profile.completeness(wh.raw(table), f.columns).select(
                F.lit(table).alias("table_name"), "column_name", "total_rows", "non_null", "null_or_blank"
            )
        )
    return union_all(frames)


def _coverage(relation: str, child: DataFrame, parent: DataFrame) -> DataFrame:
    covered = profile.key_coverage(child, c("value"), parent, c("__p"))
    return covered.select(F.lit(relation).alias("relation"), "value", "matched")


def key_coverage(wh: Warehouse) -> DataFrame:
    """Distinct child keys and whether a parent has an equal key.

    Raw sale keys are compared untrimmed, as the retail cleaning compares
    them; gate event flights are compared trimmed.
    """
    flights = wh.flights.select(c("flight_id").alias("__p"))
    passports = wh.passengers.select(c("passenger_passport_number").alias("__p"))
    raw_sales = wh.raw("ret_retail_transactions")
    return union_all([
        _coverage("booking_flight", wh.passengers.select(c("flight_number").alias("value")), flights),
        _coverage("gate_event_flight", wh.raw("ops_gate_events").select(F.trim(c("flight_id")).alias("value")), flights),
        _coverage("sale_passport", raw_sales.select(c("passenger_passport_number").alias("value")), passports),
        _coverage("sale_flight", raw_sales.select(c("flight_number").alias("value")), flights),
    ])


def delay_reconciliation(wh: Warehouse) -> DataFrame:
    """Late departures: recorded delay beside whole minutes from scheduled to actual departure."""
    computed = completed_minutes(c("scheduled_departure_time"), c("actual_departure_time"))
    return wh.flights.where(c("departure_delay_minutes") > 0).select(
        "id", "flight_id", "departure_delay_minutes", computed.alias("computed_minutes"),
        F.try_subtract(c("departure_delay_minutes"), computed).alias("difference"),
    )


def arrival_punctuality(wh: Warehouse) -> DataFrame:
    """Flights per arrival label: early, late, on_time (same second) or unknown."""
    sched, actual = c("scheduled_arrival_time"), c("actual_arrival_time")
    label = (
        F.when(sched.isNull() | actual.isNull(), "unknown")
        .when(actual < sched, "early")
        .when(actual > sched, "late")
        .otherwise("on_time")
    )
    return wh.flights.groupBy(label.alias("arrival")).agg(F.count(F.lit(1)).alias("flights"))


# Three-letter English weekday names by Spark's dayofweek number (1 = Sunday).
WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def weekday_mismatch(wh: Warehouse) -> DataFrame:
    """Flights whose stated weekday or weekend flag contradicts the scheduled departure date."""
    f = wh.flights.where(c("scheduled_departure_time").isNotNull())
    dow = F.dayofweek("scheduled_departure_time")
    computed_day = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), dow)
    computed_weekend = F.when(dow.isin(1, 7), F.lit(1)).otherwise(F.lit(0)).cast("tinyint")
    f = f.select(
        "id", "flight_id", c("departure_day_of_week").alias("stated_day"), computed_day.alias("computed_day"),
        c("weekend_flight_flag").alias("stated_weekend"), computed_weekend.alias("computed_weekend"),
    )
    return f.where(
        (fold(c("stated_day")) != fold(c("computed_day"))) | (c("stated_weekend") != c("computed_weekend"))
    )


def gate_event_id_prefix_mismatch(wh: Warehouse) -> DataFrame:
    """Gate events whose id prefix (before the first '-') differs from their terminal."""
    prefix = F.trim(F.substring_index(c("gate_event_id"), "-", 1))
    g = wh.gate_events.select("id", "gate_event_id", prefix.alias("prefix"), "terminal")
    return g.where(c("terminal").isNotNull() & (fold(c("prefix")) != fold(c("terminal"))))


def duplicate_flight_rows(wh: Warehouse) -> DataFrame:
    """Every flight row whose flight id (case-insensitive) is shared with another row."""
    f = wh.flights.withColumn("__k", fold(c("flight_id")))
    counted = attach_group_aggregates(f, ["__k"], [F.count(F.lit(1)).alias("id_rows")])
    return counted.where(c("id_rows") > 1).select(
        "id", "flight_id", "id_rows", "scheduled_departure_time", "actual_departure_time", "airline_code",
        "destination_airport",
    )


def retail_amount_repair_preview(wh: Warehouse) -> DataFrame:
    """Raw unit price and total of each silver sale beside the repaired amounts."""
    return wh.silver_with_raw("ret_retail_transactions").select(
        "id", "transaction_id", c("__raw_unit_price").alias("raw_unit_price"),
        c("__raw_total_amount").alias("raw_total_amount"), "unit_price", "quantity", "total_amount",
        "calculated_amount",
    )


def passenger_age_repair_preview(wh: Warehouse) -> DataFrame:
    """Bookings whose repaired age or age group differs from the raw text, beside the raw values."""
    p = wh.silver_with_raw("pax_passengers")
    raw_age, raw_group = c("__raw_passenger_age"), c("__raw_age_group")
    changed = ~F.trim(raw_age).eqNullSafe(c("passenger_age").cast("string")) | ~F.trim(raw_group).eqNullSafe(
        c("age_group")
    )
    return p.where(changed).select(
        "id", raw_age.alias("raw_age"), raw_group.alias("raw_age_group"), "date_of_birth", "passenger_age", "age_group"
    )


def baggage_time_repair_preview(wh: Warehouse) -> DataFrame:
    """Raw bag check-in, scan and load texts beside the parsed check-in and the rebuilt scan and load times."""
    return wh.silver_with_raw("ops_baggage").select(
        "id", "baggage_tag_number",
        c("__raw_checkin_time").alias("raw_checkin_time"),
        c("__raw_baggage_scan_time").alias("raw_scan_time"),
        c("__raw_baggage_loaded_time").alias("raw_loaded_time"),
        "checkin_time", "baggage_scan_time", "baggage_loaded_time",
    )


def delay_reason_decoding(wh: Warehouse) -> DataFrame:
    """Each distinct raw delay reason of keyed flight rows with its decoded silver text and row count."""
    raw = profile_keyed(wh, "ops_flights")
    decoded = decode(clean_text("delay_reason"), DELAY_REASONS, F.upper(clean_text("delay_reason")))
    return raw.groupBy(c("delay_reason").alias("raw_delay_reason")).agg(
        F.first(decoded).alias("delay_reason"), F.count(F.lit(1)).alias("flights")
    )


def flight_repair_preview(wh: Warehouse) -> DataFrame:
    """Flights booked above their capacity or with another delay category than their delay gives, raw text beside repaired values."""
    f = clean_flights(wh.raw("ops_flights"), keep_raw=("booked_passengers", "delay_category"))
    raw_booked, raw_category = c("__raw_booked_passengers"), c("__raw_delay_category")
    changed = (parse_int("__raw_booked_passengers") > c("seat_capacity")) | ~F.trim(raw_category).eqNullSafe(c("delay_category"))
    return f.where(changed).select(
        "flight_id", "seat_capacity", raw_booked.alias("raw_booked_passengers"), "booked_passengers",
        "departure_delay_minutes", raw_category.alias("raw_delay_category"), "delay_category",
    )


def gender_decoding(wh: Warehouse) -> DataFrame:
    """Each distinct raw gender of keyed bookings with its decoded silver text and row count."""
    p = clean_passengers(wh.raw("pax_passengers"), wh.as_of, keep_raw=("gender",))
    return p.groupBy(c("__raw_gender").alias("raw_gender"), "gender").agg(F.count(F.lit(1)).alias("bookings"))


def international_route_types(wh: Warehouse) -> DataFrame:
    """Route types recorded on international flights, with flight counts, to spot domestic labels."""
    return (
        wh.flights.where(c("international_flight_flag") == 1)
        .groupBy("route_type")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def profile_keyed(wh: Warehouse, table: str) -> DataFrame:
    """Raw rows of ``table`` that carry a business key (the rows silver keeps)."""
    from tarmac.operators.cleanse import require_key
    from tarmac.sources.feeds import feed

    return require_key(wh.raw(table), feed(table).key)
