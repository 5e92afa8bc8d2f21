"""Silver layer: typed, cleaned tables built from the bronze text feeds.

Each builder keeps one row per raw row whose business key is present (repeats
are kept), trims text, parses numbers and times tolerantly (junk becomes
NULL), decodes codes, repairs known defects and numbers the rows 1..n by the
upper-cased key and then every other column, so ids do not depend on file
order. ``dwh_create_date`` is the run timestamp.

The projections are narrow (no shuffle); numbering is the only data movement
besides retail's two semi joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import (
    as_of_literal,
    blank_to_null,
    clean_text,
    completed_years,
    first_match,
    fold,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_int,
    parse_month_first_timestamp,
    parse_timestamp,
)
from tarmac.functions.bands import null_safe_least
from tarmac.operators.cleanse import keep_referenced, require_key
from tarmac.operators.numbering import number_rows
from tarmac.session import Scratch

# Destination airport codes decoded to city names; unknown codes keep their text.
DESTINATION_CITIES = {
    "SIN": "Singapore", "DXB": "Dubai", "MAA": "Chennai", "KUL": "Kuala Lumpur",
    "AMS": "Amsterdam", "BLR": "Bengaluru", "CDG": "Paris", "BOM": "Mumbai",
    "HYD": "Hyderabad", "FRA": "Frankfurt", "JFK": "New York", "CCU": "Kolkata",
    "LHR": "London", "DOH": "Doha",
}
# Origin codes decoded to city names (the feed's home airport only).
ORIGIN_CITIES = {"DEL": "Delhi"}
# Delay reason codes spelled out; other reasons are upper-cased.
DELAY_REASONS = {
    "ATC": "AIR TRAFFIC CONTROL", "WX": "WEATHER", "TECH": "TECHNICAL",
    "CREW": "CREW ISSUE", "TURNAROUND": "AIRCRAFT TURNAROUND",
}
# Booking channels that are really cabin classes, and so unknown.
CABIN_CLASS_CHANNELS = ("ECONOMY", "BUSINESS", "FIRST")
# Gate event types that mean boarding started.
BOARDING_START_SPELLINGS = ("BOARDING START", "BOARDING_START")
# Minutes from a gate event to gate open (negative), boarding completion and gate close.
GATE_OPEN_OFFSET, BOARDING_COMPLETION_OFFSET, GATE_CLOSE_OFFSET = -45, 30, 45
# Bag handling draws, in minutes (inclusive bounds): check-in to scan, and the two load legs.
SCAN_DRAW, LOAD_FIRST_DRAW, LOAD_SECOND_DRAW = (5, 29), (5, 29), (10, 59)

FLIGHT_COLUMNS = (
    "flight_id", "airline_name", "airline_code", "origin_airport", "destination_airport",
    "scheduled_departure_time", "actual_departure_time", "scheduled_arrival_time",
    "actual_arrival_time", "aircraft_type", "aircraft_registration", "seat_capacity",
    "booked_passengers", "flight_status", "departure_delay_minutes", "delay_reason", "terminal",
    "gate_number", "international_flight_flag", "flight_distance_km", "ticket_revenue",
    "boarding_start_time", "delayed_flight_flag", "delay_category", "load_factor_percentage",
    "flight_duration_minutes", "baggage_load_tons", "arrival_time_of_day",
    "departure_day_of_week", "weekend_flight_flag", "season", "route_type",
)


def decode(text: Column, mapping: dict[str, str], fallback: Column) -> Column:
    """Map the upper-cased value through ``mapping``; unmatched values take ``fallback``."""
    key = F.upper(text)
    return first_match([(key == F.lit(code), label) for code, label in mapping.items()], fallback)


def delay_band(delay: Column) -> Column:
    """0 On-Time, 1-60 Moderate, 61-120 Moderate-High, anything else (NULL too) High."""
    return first_match(
        [
            (delay == 0, "On-Time"),
            (delay.between(1, 60), "Moderate"),
            (delay.between(61, 120), "Moderate-High"),
        ],
        "High",
    )


def age_band(years: Column) -> Column:
    """1-12 Child, 13-24 Youth, 25-64 Adult, anything else (0 and NULL too) Senior."""
    return first_match(
        [(years.between(1, 12), "Child"), (years.between(13, 24), "Youth"), (years.between(25, 64), "Adult")],
        "Senior",
    )


RAW_PREFIX = "__raw_"


def with_ids(df: DataFrame, key: str, as_of: str, stage: str) -> DataFrame:
    """Number rows 1..n by upper-cased key, then every column; add ``id`` first and the create date last.

    Columns named ``__raw_*`` carry raw text alongside for previews; they do
    not take part in the ordering and follow the create date.
    """
    cols = [x for x in df.columns if not x.startswith(RAW_PREFIX)]
    carried = [x for x in df.columns if x.startswith(RAW_PREFIX)]
    order = [fold(F.col(key)).asc_nulls_first()] + [F.col(x).asc_nulls_first() for x in cols]
    # Sampling for the sort reads the rows a second time, so they are cleaned and stored before it.
    scratch = Scratch(df.sparkSession)
    cleaned = scratch.store(df, f"{stage}-cleaned")
    numbered = number_rows(cleaned, order, name="id", stage_name=stage, size=cleaned.count())
    scratch.drop(cleaned)
    return numbered.select(
        F.col("id").cast("bigint"), *cols, as_of_literal(as_of).alias("dwh_create_date"), *carried
    )


def carry_raw(df_columns: list[Column], names: tuple[str, ...]) -> list[Column]:
    """Raw text of ``names`` carried as ``__raw_*`` columns."""
    return df_columns + [F.col(n).alias(RAW_PREFIX + n) for n in names]


def clean_flights(raw: DataFrame, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Typed flight legs without ids: codes decoded, counts capped, delay banded."""
    t = clean_text
    capacity = parse_int("seat_capacity")
    delay = parse_int("departure_delay_minutes")
    return require_key(raw, "flight_id").select(*carry_raw([
        t("flight_id").alias("flight_id"),
        t("airline_name").alias("airline_name"),
        F.upper(t("airline_code")).alias("airline_code"),
        decode(t("origin_airport"), ORIGIN_CITIES, t("origin_airport")).alias("origin_airport"),
        decode(t("destination_airport"), DESTINATION_CITIES, t("destination_airport")).alias("destination_airport"),
        parse_timestamp("scheduled_departure_time").alias("scheduled_departure_time"),
        parse_timestamp("actual_departure_time").alias("actual_departure_time"),
        parse_timestamp("scheduled_arrival_time").alias("scheduled_arrival_time"),
        parse_timestamp("actual_arrival_time").alias("actual_arrival_time"),
        t("aircraft_type").alias("aircraft_type"),
        F.upper(t("aircraft_registration")).alias("aircraft_registration"),
        capacity.alias("seat_capacity"),
        null_safe_least(parse_int("booked_passengers"), capacity).cast("int").alias("booked_passengers"),
        t("flight_status").alias("flight_status"),
        delay.alias("departure_delay_minutes"),
        decode(t("delay_reason"), DELAY_REASONS, F.upper(t("delay_reason"))).alias("delay_reason"),
        F.upper(t("terminal")).alias("terminal"),
        F.upper(t("gate_number")).alias("gate_number"),
        parse_flag("international_flight_flag").alias("international_flight_flag"),
        parse_int("flight_distance_km").alias("flight_distance_km"),
        parse_decimal("ticket_revenue", 12, 2).alias("ticket_revenue"),
        parse_timestamp("boarding_start_time").alias("boarding_start_time"),
        parse_flag("delayed_flight_flag").alias("delayed_flight_flag"),
        delay_band(delay).alias("delay_category"),
        null_safe_least(parse_decimal("load_factor_percentage", 5, 2), F.lit(100).cast("decimal(5,2)"))
        .cast("decimal(5,2)")
        .alias("load_factor_percentage"),
        parse_int("flight_duration_minutes").alias("flight_duration_minutes"),
        parse_decimal("baggage_load_tons", 8, 4).alias("baggage_load_tons"),
        t("arrival_time_of_day").alias("arrival_time_of_day"),
        t("departure_day_of_week").alias("departure_day_of_week"),
        parse_flag("weekend_flight_flag").alias("weekend_flight_flag"),
        t("season").alias("season"),
        t("route_type").alias("route_type"),
    ], keep_raw))


def repaired_age(source_age: Column, years: Column) -> Column:
    """Completed years when the source age is negative or disagrees with them, else the source."""
    return (
        F.when(source_age < 0, years)
        .when(source_age.isNotNull() & years.isNotNull() & (source_age != years), years)
        .otherwise(source_age)
    )


def clean_passengers(raw: DataFrame, as_of: str, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Typed bookings without ids: gender decoded, age repaired and banded, channel cleaned."""
    t = clean_text
    # Parsed in a step of its own: several columns derive from these values, and Java only compiles methods of limited length.
    parsed = require_key(raw, "passenger_id").withColumns({
        "__born": parse_date("date_of_birth"), "__age": parse_int("passenger_age"), "__score": parse_decimal("satisfaction_score", 4, 2),
        "__checkin": parse_timestamp("checkin_time", first_chars=19), "__boarding": parse_timestamp("boarding_time", first_chars=19),
    })
    parsed = parsed.withColumn("__years", completed_years(F.col("__born"), as_of_literal(as_of)))
    dob, years = F.col("__born"), F.col("__years")
    score = F.col("__score")
    channel = t("booking_channel")
    gender = F.upper(t("gender"))
    return parsed.select(*carry_raw([
        t("passenger_id").alias("passenger_id"),
        blank_to_null(t("loyalty_number")).alias("loyalty_number"),
        t("passenger_passport_number").alias("passenger_passport_number"),
        t("first_name").alias("first_name"),
        t("last_name").alias("last_name"),
        t("nationality").alias("nationality"),
        dob.alias("date_of_birth"),
        first_match([(gender == "M", "Male"), (gender == "F", "Female")], "n/a").alias("gender"),
        t("seat_number").alias("seat_number"),
        t("travel_class").alias("travel_class"),
        t("flight_number").alias("flight_number"),
        F.col("__checkin").alias("checkin_time"),
        F.col("__boarding").alias("boarding_time"),
        F.upper(t("gate_number")).alias("gate_number"),
        parse_int("baggage_count").alias("baggage_count"),
        t("email_address").alias("email_address"),
        t("phone_number").alias("phone_number"),
        parse_flag("no_show_flag").alias("no_show_flag"),
        F.when(score < 0, F.lit(None)).otherwise(score).cast("decimal(4,2)").alias("satisfaction_score"),
        parse_flag("vip_flag").alias("vip_flag"),
        F.when(
            channel.isNull() | (channel == "") | F.upper(channel).isin(*CABIN_CLASS_CHANNELS), F.lit("n/a")
        ).otherwise(channel).alias("booking_channel"),
        repaired_age(F.col("__age"), years).cast("int").alias("passenger_age"),
        age_band(years).alias("age_group"),
    ], keep_raw))


def handling_draw(seed: int, tag: Column, draw: str, bounds: tuple[int, int]) -> Column:
    """A repeatable whole number in ``bounds`` for one bag and one named draw.

    The first 32 bits of an MD5 over (seed, tag, draw name) pick the value, so
    reruns with the same seed give the same times and each draw is independent.
    """
    lo, hi = bounds
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), tag, F.lit(draw)))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (F.lit(lo) + F.pmod(as_int, F.lit(hi - lo + 1))).cast("int")


def clean_baggage(raw: DataFrame, as_of: str, seed: int, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Typed bags without ids: check-in parsed month-first, scan and load times rebuilt."""
    t = clean_text
    tag = t("baggage_tag_number")
    checkin = F.coalesce(parse_month_first_timestamp("checkin_time"), as_of_literal(as_of))
    scan_after = handling_draw(seed, tag, "scan", SCAN_DRAW)
    load_after = handling_draw(seed, tag, "load_first", LOAD_FIRST_DRAW) + handling_draw(
        seed, tag, "load_second", LOAD_SECOND_DRAW
    )
    return require_key(raw, "baggage_tag_number").select(*carry_raw([
        tag.alias("baggage_tag_number"),
        t("passenger_id").alias("passenger_id"),
        t("flight_id").alias("flight_id"),
        t("passenger_passport_number").alias("passenger_passport_number"),
        parse_decimal("baggage_weight_kg", 8, 4).alias("baggage_weight_kg"),
        t("baggage_dimensions_cm").alias("baggage_dimensions_cm"),
        t("baggage_type").alias("baggage_type"),
        F.upper(t("checkin_counter")).alias("checkin_counter"),
        checkin.alias("checkin_time"),
        F.timestamp_add("MINUTE", scan_after, checkin).alias("baggage_scan_time"),
        parse_int("terminal_number").alias("terminal_number"),
        t("baggage_status").alias("baggage_status"),
        parse_flag("oversized_baggage_flag").alias("oversized_baggage_flag"),
        parse_int("baggage_delay_minutes").alias("baggage_delay_minutes"),
        t("baggage_location").alias("baggage_location"),
        F.timestamp_add("MINUTE", load_after, checkin).alias("baggage_loaded_time"),
        parse_flag("damaged_baggage_flag").alias("damaged_baggage_flag"),
    ], keep_raw))


def normalise_event_type(text: Column) -> Column:
    """Spellings of boarding start become ``Boarding Start``; other types stay as given."""
    return F.when(F.upper(text).isin(*BOARDING_START_SPELLINGS), F.lit("Boarding Start")).otherwise(text)


def clean_gate_events(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed gate events without ids: event type normalised, gate times at fixed offsets.

    ``carry`` names extra input columns passed through unchanged after the cleaned ones.
    """
    t = clean_text
    event = parse_timestamp("event_timestamp")
    return require_key(raw, "gate_event_id").select(
        t("gate_event_id").alias("gate_event_id"),
        t("flight_id").alias("flight_id"),
        F.upper(t("gate_number")).alias("gate_number"),
        F.upper(t("terminal")).alias("terminal"),
        normalise_event_type(t("event_type")).alias("event_type"),
        event.alias("event_timestamp"),
        t("staff_id").alias("staff_id"),
        parse_int("passenger_count").alias("passenger_count"),
        t("event_category").alias("event_category"),
        parse_flag("gate_change_flag").alias("gate_change_flag"),
        F.lit(None).cast("timestamp_ntz").alias("previous_event_timestamp"),
        F.timestamp_add("MINUTE", F.lit(GATE_OPEN_OFFSET), event).alias("gate_open_time"),
        F.timestamp_add("MINUTE", F.lit(GATE_CLOSE_OFFSET), event).alias("gate_close_time"),
        F.timestamp_add("MINUTE", F.lit(BOARDING_COMPLETION_OFFSET), event).alias("boarding_completion_time"),
        *carry,
    )


def with_amounts(sales: DataFrame) -> DataFrame:
    """Raw sales with ``__total``, ``__unit`` (unit price capped at the total), ``__quantity`` and the recomputed ``__amount``.

    Each is worked out once and then read by all that derives from it.

    u = min(unit, total), NULL if either is NULL; quantity is 1 when u <= 0,
    else max(1, round(total / u)), NULL when that ratio is NULL; the recomputed amount is quantity x u
    rounded to cents, NULL when u is 0 or NULL.
    """
    total, unit, ratio = F.col("__total"), F.col("__unit"), F.col("__ratio")
    at_least_one = F.when(ratio.isNotNull(), F.greatest(F.lit(1).cast("decimal(38,0)"), ratio))
    amount = F.when(unit == 0, F.lit(None)).otherwise(F.round(F.col("__quantity").cast("decimal(12,0)") * unit, 2))
    return (
        sales.withColumns({"__total": parse_decimal("total_amount", 12, 2), "__unit": parse_decimal("unit_price", 12, 2)})
        .withColumn("__unit", null_safe_least(unit, total).cast("decimal(12,2)"))
        .withColumn("__ratio", F.round(F.try_divide(total, unit), 0))
        .withColumn("__quantity", F.when(unit <= 0, F.lit(1)).otherwise(at_least_one).try_cast("int"))
        .withColumn("__amount", amount.try_cast("decimal(12,2)"))
    )


def retail_bands(total: Column) -> dict[str, Column]:
    """Store, product, payment, points, location and duty-free labels derived from the total.

    Bands are inclusive and leave gaps (4000.50 is Luxury Goods, 4999.50 is
    Cash, 5999.50 is T1 Landside); a gap value or a NULL total takes the
    last branch.
    """
    terminal_rules = [(total >= 6000, "T3"), (total.between(3000, 5999), "T2")]
    location_rules = [(total >= 6000, "Airside"), (total.between(3000, 5999), "Near Gate")]
    return {
        "store_category": first_match([(total < 2000, "F&B"), (total.between(2000, 5000), "Retail")], "Luxury Retail"),
        "product_category": first_match(
            [(total < 1500, "Food"), (total.between(1500, 4000), "Perfume"), (total.between(4001, 7000), "Electronics")],
            "Luxury Goods",
        ),
        "payment_method": first_match([(total >= 5000, "Card"), (total.between(2000, 4999), "Wallet")], "Cash"),
        "loyalty_points_earned": first_match(
            [(total >= 5000, F.floor(total / 10)), (total >= 2000, F.floor(total / 20))], F.lit(0)
        ).cast("int"),
        "terminal": first_match(terminal_rules, "T1"),
        "store_location": first_match(location_rules, "Landside"),
        "duty_free_flag": F.when(total >= 3000, F.lit(1)).otherwise(F.lit(0)).cast("tinyint"),
    }


def known_sales(raw: DataFrame, passengers: DataFrame, flights: DataFrame) -> DataFrame:
    """Raw sales with a key whose untrimmed passport and flight exist in silver, in any case (semi joins)."""
    return keep_referenced(
        require_key(raw, "transaction_id"),
        [("passenger_passport_number", passengers, "passenger_passport_number"), ("flight_number", flights, "flight_id")],
    )


def clean_retail(
    raw: DataFrame, passengers: DataFrame, flights: DataFrame, keep_raw: tuple[str, ...] = ()
) -> DataFrame:
    """Typed sales of known passports and flights, without ids."""
    return clean_sales(known_sales(raw, passengers, flights), keep_raw)


def clean_sales(sales: DataFrame, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Typed sales without ids; amounts and bands from the total."""
    t = clean_text
    bands = retail_bands(F.col("__total"))
    return with_amounts(sales).select(*carry_raw([
        t("transaction_id").alias("transaction_id"),
        t("staff_id").alias("staff_id"),
        t("store_name").alias("store_name"),
        bands["store_category"].alias("store_category"),
        t("passenger_passport_number").alias("passenger_passport_number"),
        t("flight_number").alias("flight_number"),
        parse_timestamp("transaction_timestamp").alias("transaction_timestamp"),
        bands["product_category"].alias("product_category"),
        F.col("__quantity").alias("quantity"),
        F.col("__unit").alias("unit_price"),
        F.col("__total").alias("total_amount"),
        F.col("__amount").alias("calculated_amount"),
        bands["payment_method"].alias("payment_method"),
        F.upper(t("currency")).alias("currency"),
        bands["loyalty_points_earned"].alias("loyalty_points_earned"),
        bands["terminal"].alias("terminal"),
        bands["store_location"].alias("store_location"),
        bands["duty_free_flag"].alias("duty_free_flag"),
    ], keep_raw))
