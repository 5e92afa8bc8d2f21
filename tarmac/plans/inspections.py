"""Row-level looks at the raw feeds and at what cleaning did to them.

The silver builds repair impossible values, so these jobs read the feeds as
they were delivered, or put a silver row's own raw text beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import (
    as_of_literal, clean_text, fold, is_blank, parse_date, parse_int, parse_month_first_timestamp, parse_timestamp,
)
from tarmac.operators.rules import union_all
from tarmac.plans.warehouse import Warehouse
from tarmac.session import materialize
from tarmac.sources.feeds import FEEDS

c = F.col

EARLIEST_BIRTH_DATE = "1900-01-01"
#: Columns whose values should stand on one row each, per feed.
UNIQUE_COLUMNS = {
    "ops_flights": ("flight_id",),
    "pax_passengers": ("passenger_id", "loyalty_number"),
    "ops_baggage": ("baggage_tag_number",),
    "ops_gate_events": ("gate_event_id",),
    "ret_retail_transactions": ("transaction_id",),
}


def _row_rules(as_of: str) -> dict[str, dict[str, Column]]:
    """Conditions that no raw row should meet, per feed and check name."""
    born = parse_date("date_of_birth")
    checked_in, scanned, loaded = map(
        parse_month_first_timestamp, ("checkin_time", "baggage_scan_time", "baggage_loaded_time")
    )
    opened, completed, closed = map(parse_timestamp, ("gate_open_time", "boarding_completion_time", "gate_close_time"))
    return {
        "ops_flights": {
            "boarding_after_departure": parse_timestamp("boarding_start_time") > parse_timestamp("actual_departure_time"),
            "overbooked": parse_int("booked_passengers") > parse_int("seat_capacity"),
        },
        "pax_passengers": {
            "birth_date_range": (born < F.lit(EARLIEST_BIRTH_DATE).cast("date")) | (born > as_of_literal(as_of).cast("date")),
        },
        "ops_baggage": {"bag_time_order": (scanned < checked_in) | (loaded < scanned)},
        "ops_gate_events": {"gate_time_order": (completed < opened) | (closed < completed) | (closed < opened)},
    }


def _traveller() -> Column:
    return F.concat_ws("|", *[F.coalesce(c(x), F.lit("")) for x in ("passenger_passport_number", "first_name", "last_name")])


def raw_feed_violations(wh: Warehouse) -> DataFrame:
    """Repeated or missing keys and impossible dates, times and counts in the raw feeds, with row counts.

    Every row gives one entry per key column and per rule that it breaks, and
    each feed is read and grouped once. Values compare in any case and show
    their smallest spelling. Each check's total, 0 included, is stored and
    named ``raw_feed_report``.
    """
    found, names = [], []
    rules = _row_rules(wh.as_of)
    for feed, columns in UNIQUE_COLUMNS.items():
        keys = [(f"repeated_{x}", c(x), c(x).isNull()) for x in columns]
        if feed == "pax_passengers":
            keys.append(("repeated_traveller", _traveller(), c("passenger_passport_number").isNull()))
        entries = [
            F.struct(F.lit(name).alias("check_name"), value.alias("value"), alone.alias("alone")) for name, value, alone in keys
        ] + [
            F.when(broken, F.struct(F.lit(name).alias("check_name"), c(FEEDS[feed].key).alias("value"), F.lit(True).alias("alone")))
            for name, broken in rules.get(feed, {}).items()
        ]
        names += [name for name, _, _ in keys] + list(rules.get(feed, {}))
        grouped = (
            wh.raw(feed).select(F.explode(F.array(*entries)).alias("e")).where(c("e").isNotNull()).select("e.*")
            .groupBy("check_name", fold("value").alias("__value"))
            .agg(F.min("value").alias("value"), F.count(F.lit(1)).alias("violating_rows"), F.max("alone").alias("alone"))
        )
        found.append(grouped.where(c("alone") | (c("violating_rows") > 1)).select("check_name", "value", "violating_rows"))
    violations = materialize(union_all(found), "raw-violations")
    checks = wh.spark.createDataFrame([(n,) for n in names], "check_name string")
    totals = checks.join(violations.groupBy("check_name").agg(F.sum("violating_rows").alias("n")), "check_name", "left")
    report = materialize(totals.select("check_name", F.coalesce("n", F.lit(0)).alias("violating_rows")), "raw-report")
    report.createOrReplaceTempView("raw_feed_report")
    return violations


def quarantine_rows(wh: Warehouse) -> DataFrame:
    """Every feed row that its silver build drops, with the reason and the row as delivered in JSON.

    A row without a business key is ``blank_key``. A keyed sale whose
    untrimmed passport is no silver passport, in any case, is
    ``unknown_passport``, else one whose untrimmed flight number is no silver
    flight id is ``unknown_flight``. Each dropped row appears once.
    """
    def row(feed: str) -> Column:
        return F.to_json(F.struct(*FEEDS[feed].file_schema.names)).alias("raw_row")

    frames = [
        wh.delivered(name).where(is_blank(f.key)).select(F.lit(name).alias("table_name"), F.lit("blank_key").alias("reason"), row(name))
        for name, f in FEEDS.items()
    ]
    sales = wh.delivered("ret_retail_transactions").where(~is_blank("transaction_id"))
    passports = wh.passengers.select(fold("passenger_passport_number").alias("__passport")).distinct()
    flights = wh.flights.select(fold("flight_id").alias("__flight")).distinct()
    buyer_known = fold("passenger_passport_number") == c("__passport")
    no_passport = sales.join(passports, buyer_known, "left_anti")
    no_flight = sales.join(passports, buyer_known, "left_semi").join(flights, fold("flight_number") == c("__flight"), "left_anti")
    for dropped, reason in ((no_passport, "unknown_passport"), (no_flight, "unknown_flight")):
        name = "ret_retail_transactions"
        frames.append(dropped.select(F.lit(name).alias("table_name"), F.lit(reason).alias("reason"), row(name)))
    return union_all(frames)


def child_passengers(wh: Warehouse) -> DataFrame:
    """Bookings that the source or the repaired age calls a child, with stated and repaired ages."""
    p = wh.silver_with_raw("pax_passengers")
    stated = {x: clean_text(f"__raw_{x}") for x in ("passenger_age", "age_group", "unaccompanied_minor_flag")}
    child = (fold(stated["age_group"]) == "CHILD") | (c("age_group") == "Child")
    return p.where(child).select(
        "id", "passenger_id", "flight_number", "date_of_birth", stated["passenger_age"].alias("source_age"),
        stated["age_group"].alias("source_age_group"), stated["unaccompanied_minor_flag"].alias("source_minor_flag"),
        "passenger_age", "age_group",
    )


def delayed_flight_details(wh: Warehouse) -> DataFrame:
    """Flights with a delay above 0: the source's delay category beside the recomputed one."""
    return wh.silver_with_raw("ops_flights").where(c("departure_delay_minutes") > 0).select(
        "id", "flight_id", "airline_name", "departure_delay_minutes",
        clean_text("__raw_delay_category").alias("source_delay_category"), "delay_category", "delay_reason", "flight_status",
    )
