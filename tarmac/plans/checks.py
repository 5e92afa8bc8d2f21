"""The 40 silver data-quality checks and their summary report.

Checks are numbered by table: 1.x flights, 2.x passengers, 3.x baggage,
4.x gate events, 5.x retail and 6.x cross-table references. Each rule query
lists its violations; the report counts them per check. A failing check
never stops a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import completed_years, as_of_literal, fold
from tarmac.operators.rules import AcceptedValuesRule, KeyRule, ReferenceRule, RowRule, union_all
from tarmac.plans.warehouse import Warehouse

c = F.col

KEY_RULES = (
    KeyRule("1.1", "ops_flights", "id"),
    KeyRule("2.1", "pax_passengers", "passenger_id"),
    KeyRule("3.1", "ops_baggage", "baggage_tag_number"),
    KeyRule("4.1", "ops_gate_events", "gate_event_id"),
    KeyRule("5.1", "ret_retail_transactions", "transaction_id"),
)


def timestamp_order_rules():
    return (
        RowRule("1.2", "ops_flights", c("actual_departure_time") < c("scheduled_departure_time")),
        RowRule("1.3", "ops_flights", c("actual_arrival_time") < c("actual_departure_time")),
        RowRule("2.7", "pax_passengers", c("boarding_time") < c("checkin_time")),
        RowRule(
            "3.4", "ops_baggage",
            (c("baggage_scan_time") < c("checkin_time")) | (c("baggage_loaded_time") < c("baggage_scan_time")),
        ),
        RowRule("4.4", "ops_gate_events", c("boarding_completion_time") < c("event_timestamp")),
        RowRule(
            "4.5", "ops_gate_events",
            (c("boarding_completion_time") < c("gate_open_time")) | (c("gate_close_time") < c("boarding_completion_time")),
        ),
    )


def range_rules():
    return (
        RowRule("1.4", "ops_flights", c("departure_delay_minutes") < 0),
        RowRule("1.5", "ops_flights", c("load_factor_percentage") > 100),
        RowRule("2.4", "pax_passengers", ~c("passenger_age").between(0, 120)),
        RowRule("3.2", "ops_baggage", c("baggage_weight_kg") < 0),
        RowRule("3.5", "ops_baggage", c("baggage_delay_minutes") < 0),
        RowRule("4.3", "ops_gate_events", c("passenger_count") < 0),
        RowRule("5.2", "ret_retail_transactions", c("total_amount") < 0),
        RowRule("5.5", "ret_retail_transactions", c("quantity") <= 0),
    )


def bound_rules():
    return (
        RowRule("1.6", "ops_flights", c("booked_passengers") > c("seat_capacity")),
        RowRule("5.6", "ret_retail_transactions", c("unit_price") > c("total_amount")),
    )

# Accepted value lists, compared case-insensitively.
ACCEPTED_VALUE_RULES = (
    AcceptedValuesRule("1.7", "ops_flights", "terminal", ("T1", "T2", "T3")),
    AcceptedValuesRule("2.2", "pax_passengers", "travel_class", ("Economy", "Business", "First")),
    AcceptedValuesRule("2.6", "pax_passengers", "gender", ("Male", "Female", "n/a")),
    AcceptedValuesRule("2.8", "pax_passengers", "no_show_flag", ("0", "1")),
    AcceptedValuesRule("3.3", "ops_baggage", "baggage_status", ("Loaded", "In-Transit", "Delivered", "Lost")),
    AcceptedValuesRule("5.4", "ret_retail_transactions", "payment_method", ("Card", "Wallet", "Cash")),
)


def _blank(col):
    return col.isNull() | (F.trim(col) == "")


def required_text_rules():
    return (
        RowRule("2.3", "pax_passengers", _blank(c("nationality"))),
        RowRule("4.2", "ops_gate_events", _blank(c("gate_number"))),
        RowRule("5.3", "ret_retail_transactions", _blank(c("product_category"))),
    )


def gate_interval_rule():
    return RowRule(
        "4.6", "ops_gate_events",
        (c("event_timestamp") < c("gate_open_time")) | (c("event_timestamp") > c("gate_close_time")),
    )
# Largest allowed gap between the recomputed amount and the total.
AMOUNT_TOLERANCE = 1


def amount_tolerance_rule():
    return RowRule(
        "5.7", "ret_retail_transactions", F.abs(c("calculated_amount") - c("total_amount")) > AMOUNT_TOLERANCE
    )

REFERENCE_RULES = (
    ReferenceRule("6.1", "pax_passengers", "flight_number", "ops_flights", "flight_id"),
    ReferenceRule("6.2", "ops_baggage", "passenger_id", "pax_passengers", "passenger_id"),
    ReferenceRule("6.3", "ops_baggage", "flight_id", "ops_flights", "flight_id"),
    ReferenceRule("6.4", "ret_retail_transactions", "passenger_passport_number", "pax_passengers", "passenger_passport_number"),
    ReferenceRule("6.5", "ret_retail_transactions", "flight_number", "ops_flights", "flight_id"),
    ReferenceRule("6.6", "ops_gate_events", "flight_id", "ops_flights", "flight_id"),
)

DELAY_BAND_CHECK = "1.8"
AGE_CHECK = "2.5"


def _row_rules(wh: Warehouse, rules) -> DataFrame:
    return union_all([r.violations(wh.silver(r.table)) for r in rules])


def duplicate_keys(wh: Warehouse) -> DataFrame:
    """Key values that are NULL or repeated per silver table (checks 1.1, 2.1, 3.1, 4.1, 5.1)."""
    return union_all([r.violations(wh.silver(r.table)) for r in KEY_RULES])


def timestamp_order_violations(wh: Warehouse) -> DataFrame:
    """Rows whose later timestamp precedes an earlier one (checks 1.2, 1.3, 2.7, 3.4, 4.4, 4.5)."""
    return _row_rules(wh, timestamp_order_rules())


def out_of_range_values(wh: Warehouse) -> DataFrame:
    """Rows with values outside their allowed range (checks 1.4, 1.5, 2.4, 3.2, 3.5, 4.3, 5.2, 5.5)."""
    return _row_rules(wh, range_rules())


def bound_violations(wh: Warehouse) -> DataFrame:
    """Bookings above capacity (1.6) and unit price above total (5.6)."""
    return _row_rules(wh, bound_rules())


def unaccepted_values(wh: Warehouse) -> DataFrame:
    """Distinct values outside each column's accepted list (checks 1.7, 2.2, 2.6, 2.8, 3.3, 5.4)."""
    return union_all([r.violations(wh.silver(r.table)) for r in ACCEPTED_VALUE_RULES])


def delay_band_failing():
    d, cat = c("departure_delay_minutes"), fold(c("delay_category"))
    return (
        ((d == 0) & (cat != "ON-TIME"))
        | (d.between(1, 60) & (cat != "MODERATE"))
        | ((d > 120) & (cat != "HIGH"))
    )


def delay_band_mismatch(wh: Warehouse) -> DataFrame:
    """Distinct (delay, category) pairs that break the band rule (check 1.8); 61-120 is not tested."""
    return (
        wh.flights.where(delay_band_failing())
        .select(F.lit(DELAY_BAND_CHECK).alias("check_id"), "departure_delay_minutes", "delay_category")
        .distinct()
    )


def missing_required_text(wh: Warehouse) -> DataFrame:
    """Rows with NULL or blank nationality (2.3), gate number (4.2) or product category (5.3)."""
    return _row_rules(wh, required_text_rules())


def age_birth_mismatch(wh: Warehouse) -> DataFrame:
    """Passengers whose age differs from completed years since birth at the run date (2.5)."""
    years = completed_years(c("date_of_birth"), as_of_literal(wh.as_of))
    return (
        wh.passengers.withColumn("completed_years", years)
        .where(c("passenger_age") != c("completed_years"))
        .select(F.lit(AGE_CHECK).alias("check_id"), "id", "passenger_age", "completed_years")
    )


def gate_interval_violations(wh: Warehouse) -> DataFrame:
    """Gate events outside their own open-close span, bounds inclusive (4.6)."""
    return gate_interval_rule().violations(wh.gate_events).select("check_id", "id")


def amount_tolerance_violations(wh: Warehouse) -> DataFrame:
    """Sales whose recomputed amount differs from the total by more than the tolerance (5.7)."""
    return wh.retail.where(amount_tolerance_rule().predicate).select(
        F.lit("5.7").alias("check_id"), "id",
        F.abs(c("calculated_amount") - c("total_amount")).cast("decimal(13,2)").alias("difference"),
    )


def orphan_references(wh: Warehouse) -> DataFrame:
    """Child rows whose reference finds no parent (checks 6.1 to 6.6)."""
    silver = wh.build_all()
    return union_all([r.violations(silver[r.table], silver[r.parent_table]) for r in REFERENCE_RULES])


# Every check and the silver table it examines (the child table for references).
CHECK_TABLES = (
    ("1.1", "ops_flights"), ("1.2", "ops_flights"), ("1.3", "ops_flights"), ("1.4", "ops_flights"),
    ("1.5", "ops_flights"), ("1.6", "ops_flights"), ("1.7", "ops_flights"), ("1.8", "ops_flights"),
    ("2.1", "pax_passengers"), ("2.2", "pax_passengers"), ("2.3", "pax_passengers"), ("2.4", "pax_passengers"),
    ("2.5", "pax_passengers"), ("2.6", "pax_passengers"), ("2.7", "pax_passengers"), ("2.8", "pax_passengers"),
    ("3.1", "ops_baggage"), ("3.2", "ops_baggage"), ("3.3", "ops_baggage"), ("3.4", "ops_baggage"),
    ("3.5", "ops_baggage"),
    ("4.1", "ops_gate_events"), ("4.2", "ops_gate_events"), ("4.3", "ops_gate_events"), ("4.4", "ops_gate_events"),
    ("4.5", "ops_gate_events"), ("4.6", "ops_gate_events"),
    ("5.1", "ret_retail_transactions"), ("5.2", "ret_retail_transactions"), ("5.3", "ret_retail_transactions"),
    ("5.4", "ret_retail_transactions"), ("5.5", "ret_retail_transactions"), ("5.6", "ret_retail_transactions"),
    ("5.7", "ret_retail_transactions"),
    ("6.1", "pax_passengers"), ("6.2", "ops_baggage"), ("6.3", "ops_baggage"), ("6.4", "ret_retail_transactions"),
    ("6.5", "ret_retail_transactions"), ("6.6", "ops_gate_events"),
)


def silver_quality_report(wh: Warehouse) -> DataFrame:
    """Violation count of each of the 40 checks, 0 when none.

    Every rule that looks at one table's rows — row tests, distinct values
    outside accepted lists, distinct delay-band pairs — is counted in a
    single aggregation over that table. Key and reference rules count the
    rows their rule query returns.
    """
    spark = wh.spark
    counts: list[DataFrame] = []
    row_rules = timestamp_order_rules() + range_rules() + bound_rules() + required_text_rules() + (
        gate_interval_rule(), amount_tolerance_rule(),
    )
    by_table: dict[str, list] = {}
    for r in row_rules:
        by_table.setdefault(r.table, []).append((r.check_id, F.count_if(r.predicate)))
    years = completed_years(c("date_of_birth"), as_of_literal(wh.as_of))
    by_table.setdefault("pax_passengers", []).append((AGE_CHECK, F.count_if(c("passenger_age") != years)))
    for r in ACCEPTED_VALUE_RULES:
        failing_value = F.when(r.failing(), c(r.column).cast("string"))
        by_table.setdefault(r.table, []).append((r.check_id, F.count_distinct(failing_value)))
    band_pair = F.when(delay_band_failing(), F.struct("departure_delay_minutes", "delay_category"))
    by_table.setdefault("ops_flights", []).append((DELAY_BAND_CHECK, F.count_distinct(band_pair)))
    for table, aggs in by_table.items():
        row = wh.silver(table).agg(*[a.alias(f"c{i}") for i, (_, a) in enumerate(aggs)])
        stack = ", ".join(f"'{cid}', CAST(c{i} AS BIGINT)" for i, (cid, _) in enumerate(aggs))
        counts.append(row.selectExpr(f"stack({len(aggs)}, {stack}) as (check_id, violations)"))
    counts.append(duplicate_keys(wh).groupBy("check_id").agg(F.count(F.lit(1)).alias("violations")))
    counts.append(orphan_references(wh).groupBy("check_id").agg(F.count(F.lit(1)).alias("violations")))
    found = union_all([df.select("check_id", F.col("violations").cast("bigint")) for df in counts])
    checks = spark.createDataFrame(list(CHECK_TABLES), "check_id string, table_name string")
    return checks.join(found, "check_id", "left").select(
        "check_id", "table_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )
