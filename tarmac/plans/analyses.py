"""Cross-table operational analyses: scorecards, daily figures, sequences, overlaps.

Where two tables with repeated keys meet, each side is aggregated per key
before the join, so a busy flight or a shared key never multiplies rows.
Sequences within a group (an aircraft's legs, a traveller's bookings) are
numbered without sorting a whole group in one task and then paired with the
previous element by an equi-join on the number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import completed_hours, completed_minutes, fold, is_blank
from tarmac.functions.timecalc import epoch_seconds
from tarmac.operators.grouping import fold_group_by, join_null_safe
from tarmac.operators.numbering import number_with_previous
from tarmac.plans import gold
from tarmac.plans.warehouse import Warehouse

c = F.col


def airline_scorecard(wh: Warehouse) -> DataFrame:
    """Per airline: flights, delay rate, mean load factor, revenue, bags and mishandled share.

    A bag belongs to an airline when its flight id matches one of that
    airline's flights; it counts once per airline however many of them match.
    """
    flights = gold.dim_flights(wh.flights).withColumn("__airline", fold(c("airline_name")))
    card = flights.groupBy("__airline").agg(
        F.min("airline_name").alias("airline_name"),
        F.count(F.lit(1)).alias("flights"),
        (F.count_if(c("departure_delay_minutes") > 0) / F.count(F.lit(1))).cast("double").alias("delay_rate"),
        F.avg(c("recalculated_load_factor_percentage").cast("double")).alias("avg_load_factor"),
        F.sum("ticket_revenue").cast("decimal(22,2)").alias("ticket_revenue"),
    )
    airline_flights = flights.select("__airline", fold(c("flight_id")).alias("__flight")).distinct()
    bags = (
        wh.baggage.where(c("flight_id").isNotNull())
        .groupBy(fold(c("flight_id")).alias("__flight"))
        .agg(
            F.count(F.lit(1)).alias("__bags"),
            F.count_if((fold(c("baggage_status")) == "LOST") | (c("damaged_baggage_flag") == 1)).alias("__bad"),
        )
    )
    per_airline = (
        airline_flights.join(bags, "__flight")
        .groupBy("__airline")
        .agg(F.sum("__bags").alias("bags"), F.sum("__bad").alias("__bad"))
    )
    out = join_null_safe(card, per_airline, ["__airline"], "left")
    return out.select(
        "airline_name", "flights", "delay_rate", "avg_load_factor", "ticket_revenue",
        F.coalesce(c("bags"), F.lit(0)).cast("bigint").alias("bags"),
        F.when(c("bags") > 0, (c("__bad") / c("bags")).cast("double")).alias("mishandled_rate"),
    )


def passenger_summary(wh: Warehouse) -> DataFrame:
    """Per traveller id: bookings, distinct flights, bags, lost bags, INR purchases and spend.

    A sale counts once per traveller id whose bookings carry its passport; a
    passport shared by several ids credits each of them.
    """
    pax = wh.passengers.withColumn("__pid", fold(c("passenger_id")))
    base = pax.groupBy("__pid").agg(
        F.min("passenger_id").alias("passenger_id"),
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct(fold(c("flight_number"))).alias("distinct_flights"),
    )
    bags = (
        wh.baggage.where(c("passenger_id").isNotNull())
        .groupBy(fold(c("passenger_id")).alias("__pid"))
        .agg(F.count(F.lit(1)).alias("bags"), F.count_if(fold(c("baggage_status")) == "LOST").alias("lost_bags"))
    )
    passports = (
        pax.where(c("passenger_passport_number").isNotNull())
        .select("__pid", fold(c("passenger_passport_number")).alias("__passport"))
        .distinct()
    )
    sales = (
        wh.retail.where(c("currency") == "INR")
        .groupBy(fold(c("passenger_passport_number")).alias("__passport"))
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("total_amount").alias("__amt"))
    )
    spend = (
        passports.join(sales, "__passport")
        .groupBy("__pid")
        .agg(F.sum("__n").alias("purchases"), F.sum("__amt").alias("spend_inr"))
    )
    out = base.join(bags, "__pid", "left").join(spend, "__pid", "left")
    return out.select(
        "passenger_id", "bookings", "distinct_flights",
        F.coalesce(c("bags"), F.lit(0)).cast("bigint").alias("bags"),
        F.coalesce(c("lost_bags"), F.lit(0)).cast("bigint").alias("lost_bags"),
        F.coalesce(c("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(c("spend_inr"), F.lit(0)).cast("decimal(22,2)").alias("spend_inr"),
    )


DAILY_MEASURES = ("flights", "cancelled", "delayed", "booked_passengers", "checkins", "bags", "sales", "revenue_inr")


def _daily(df: DataFrame, day: Column, **measures: Column) -> DataFrame:
    grouped = df.where(day.isNotNull()).groupBy(day.alias("day")).agg(
        *[agg.alias(name) for name, agg in measures.items()]
    )
    return grouped.select(
        "day",
        *[
            (c(m) if m in measures else F.lit(0)).cast("decimal(22,2)" if m == "revenue_inr" else "bigint").alias(m)
            for m in DAILY_MEASURES
        ],
    )


def daily_operations(wh: Warehouse) -> DataFrame:
    """Per calendar date: flights, cancellations, delays, bookings, check-ins, bags, sales and INR revenue."""
    f = wh.build("ops_flights", "pax_passengers", "ops_baggage", "ret_retail_transactions")["ops_flights"]
    parts = [
        _daily(
            f, F.to_date("scheduled_departure_time"),
            flights=F.count(F.lit(1)),
            cancelled=F.count_if(fold(c("flight_status")) == "CANCELLED"),
            delayed=F.count_if(c("departure_delay_minutes") > 0),
            booked_passengers=F.coalesce(F.sum("booked_passengers"), F.lit(0)),
        ),
        _daily(wh.passengers, F.to_date("checkin_time"), checkins=F.count(F.lit(1))),
        _daily(wh.baggage, F.to_date("checkin_time"), bags=F.count(F.lit(1))),
        _daily(
            wh.retail, F.to_date("transaction_timestamp"),
            sales=F.count(F.lit(1)),
            revenue_inr=F.coalesce(F.sum(F.when(c("currency") == "INR", c("total_amount"))), F.lit(0)),
        ),
    ]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return unioned.groupBy("day").agg(
        *[F.sum(m).cast("decimal(22,2)" if m == "revenue_inr" else "bigint").alias(m) for m in DAILY_MEASURES]
    )


def route_performance(wh: Warehouse) -> DataFrame:
    """Per route: flights, mean delay, on-time share, mean load factor, revenue and baggage tons."""
    dim = gold.dim_flights(wh.flights)
    tons = wh.flights.select(c("id").alias("flight_key"), "baggage_load_tons")
    df = dim.join(tons, "flight_key")
    return fold_group_by(
        df, ["route_name"],
        [
            F.count(F.lit(1)).alias("flights"),
            F.avg("departure_delay_minutes").cast("double").alias("avg_delay"),
            (F.count_if(c("delay_category") == "On-Time") / F.count(F.lit(1))).cast("double").alias("on_time_share"),
            F.avg(c("recalculated_load_factor_percentage").cast("double")).alias("avg_load_factor"),
            F.sum("ticket_revenue").cast("decimal(22,2)").alias("ticket_revenue"),
            F.sum("baggage_load_tons").cast("decimal(18,4)").alias("baggage_tons"),
        ],
    )


# Width of the time buckets used to find overlapping gate occupations, in seconds.
GATE_BUCKET_SECONDS = 3600


#: Bits of the narrowest time bucket: 4,096 seconds, about the usual time at a gate.
NARROWEST = 12


def gate_overlaps(wh: Warehouse) -> DataFrame:
    """Pairs of flights whose [boarding start, actual departure] spans overlap at the same gate.

    Of two overlapping spans, the one starting later (or, on equal starts,
    the larger id) starts inside the other. Each span is listed in buckets of
    a power-of-two width above its own length, so it covers one or two of
    them however long it is. The other side is looked up by its start, once
    per width that occurs, and every pair is found exactly once.
    """
    f = wh.flights.where(
        c("terminal").isNotNull() & c("gate_number").isNotNull() & (c("boarding_start_time") <= c("actual_departure_time"))
    ).select(
        "id", "terminal", "gate_number",
        fold(c("terminal")).alias("__t"), fold(c("gate_number")).alias("__g"),
        c("boarding_start_time").alias("__start"), c("actual_departure_time").alias("__end"),
        epoch_seconds(c("boarding_start_time")).alias("__from"), epoch_seconds(c("actual_departure_time")).alias("__to"),
    ).withColumn("__bits", F.greatest(F.lit(NARROWEST), F.length(F.bin(c("__to") - c("__from")))))
    # At most one row per bit of a time span.
    widths = sorted(r[0] for r in f.select("__bits").distinct().collect()) or [NARROWEST]
    covering = f.withColumn("__bucket", F.explode(F.expr("sequence(shiftright(__from, __bits), shiftright(__to, __bits))")))
    starting = f.drop("__bits").withColumn("__bits", F.explode(F.array(*map(F.lit, widths)))).withColumn(
        "__bucket", F.expr("shiftright(__from, __bits)")
    )
    a = covering.select(*[c(x).alias(f"a{x}") for x in ("id", "terminal", "gate_number", "__t", "__g", "__start", "__end", "__bits", "__bucket")])
    b = starting.select(*[c(x).alias(f"b{x}") for x in ("id", "__t", "__g", "__start", "__end", "__bits", "__bucket")])
    a_first = (c("a__start") < c("b__start")) | ((c("a__start") == c("b__start")) & (c("aid") < c("bid")))
    same_place = (c("a__t") == c("b__t")) & (c("a__g") == c("b__g"))
    same_bucket = (c("a__bits") == c("b__bits")) & (c("a__bucket") == c("b__bucket"))
    pairs = a.join(b, same_place & same_bucket & a_first & (c("b__start") <= c("a__end")))
    return pairs.select(
        F.least(c("aid"), c("bid")).alias("first_id"), F.greatest(c("aid"), c("bid")).alias("second_id"),
        c("aterminal").alias("terminal"), c("agate_number").alias("gate_number"),
        completed_minutes(c("b__start"), F.least(c("a__end"), c("b__end"))).alias("overlap_minutes"),
    )


def gate_turnaround_by_gate(wh: Warehouse) -> DataFrame:
    """Departures and mean minutes between consecutive departures per gate.

    The gaps of a gate add up to the time from its first to its last
    departure, so no sort is needed. One departure gives no mean.
    """
    departed = wh.flights.where(c("actual_departure_time").isNotNull() & ~is_blank("terminal") & ~is_blank("gate_number"))
    at = epoch_seconds(c("actual_departure_time"))
    gates = fold_group_by(
        departed, ["terminal", "gate_number"],
        [F.count(F.lit(1)).alias("departures"), (F.max(at) - F.min(at)).alias("__seconds")],
    )
    gaps = F.when(c("departures") > 1, c("departures") - 1)
    return gates.select("terminal", "gate_number", "departures", (c("__seconds") / 60 / gaps).cast("double").alias("avg_gap_minutes"))


def gate_event_timeline(wh: Warehouse) -> DataFrame:
    """Each flight's gate events in time order, with the previous event's time and whether the gate changed."""
    events = wh.gate_events.where(~is_blank("flight_id") & c("event_timestamp").isNotNull()).select(
        "id", "gate_event_id", "flight_id", "event_type", "event_timestamp", "terminal", "gate_number",
        fold("flight_id").alias("__flight"),
    )
    out = _with_previous(
        events, "__flight", [c("event_timestamp").asc(), c("id").asc()], ["event_timestamp", "terminal", "gate_number"], "gate-timeline"
    )
    changed = ~c("prev_terminal").eqNullSafe(c("terminal")) | ~c("prev_gate_number").eqNullSafe(c("gate_number"))
    return out.select(
        "id", "gate_event_id", "flight_id", "event_type", "event_timestamp", c("__seq").alias("event_seq"),
        c("prev_event_timestamp").alias("previous_event_timestamp"),
        completed_minutes(c("prev_event_timestamp"), c("event_timestamp")).alias("minutes_since_previous"),
        F.when(c("prev_event_timestamp").isNotNull(), changed.cast("int")).alias("gate_changed"),
    )


def unaccompanied_bags(wh: Warehouse) -> DataFrame:
    """Loaded bags whose owner did not board the bag's flight, with the reason.

    The owner's bookings on the flight are reduced to one row per traveller
    and flight first, so a bag appears once however many there are.
    """
    status = gold.boarding_status(c("no_show_flag"), c("boarding_time"))
    bookings = wh.passengers.groupBy(fold("passenger_id").alias("__owner"), fold("flight_number").alias("__flight")).agg(
        F.max(status == "Boarded").alias("__boarded"), F.max(status == "No Show").alias("__no_show")
    )
    bags = wh.baggage.where(fold("baggage_status") == "LOADED")
    owned = (fold("passenger_id") == c("__owner")) & (fold("flight_id") == c("__flight"))
    reason = F.when(c("__boarded").isNull(), "No Booking").when(c("__no_show"), "No Show").otherwise("Not Boarded")
    return bags.join(bookings, owned, "left").where(~F.coalesce("__boarded", F.lit(False))).select(
        "id", "baggage_tag_number", "flight_id", "passenger_id", "baggage_location", reason.alias("reason")
    )


def _with_previous(df: DataFrame, group: str, order: list[Column], keep: list[str], stage: str) -> DataFrame:
    """Number rows within ``group`` by ``order`` and attach the previous row's ``keep`` columns as prev_*."""
    return number_with_previous(df, order, [group], keep, "__seq", stage)


def aircraft_rotation_delays(wh: Warehouse) -> DataFrame:
    """Each leg with the same aircraft's previous leg, its delay and the turnaround minutes."""
    f = wh.flights.where(c("aircraft_registration").isNotNull() & c("scheduled_departure_time").isNotNull()).select(
        "id", "aircraft_registration", "scheduled_departure_time", "actual_arrival_time", "departure_delay_minutes",
        fold(c("aircraft_registration")).alias("__reg"),
    )
    out = _with_previous(
        f, "__reg", [c("scheduled_departure_time").asc(), c("id").asc()],
        ["id", "departure_delay_minutes", "actual_arrival_time"], "rotation",
    )
    return out.select(
        "id", "aircraft_registration",
        c("prev_id").alias("prev_id"),
        c("prev_departure_delay_minutes").alias("prev_departure_delay"),
        completed_minutes(c("prev_actual_arrival_time"), c("scheduled_departure_time")).alias("turnaround_minutes"),
    )


def passenger_trip_sequence(wh: Warehouse) -> DataFrame:
    """Each traveller's bookings in check-in order with the previous flight and hours since it."""
    p = wh.passengers.where(c("checkin_time").isNotNull()).select(
        "id", "passenger_id", "flight_number", "checkin_time", fold(c("passenger_id")).alias("__pid")
    )
    out = _with_previous(
        p, "__pid", [c("checkin_time").asc(), c("id").asc()], ["flight_number", "checkin_time"], "trip-sequence"
    )
    return out.select(
        "id", "passenger_id", c("__seq").cast("int").alias("trip_seq"), "prev_flight_number",
        completed_hours(c("prev_checkin_time"), c("checkin_time")).alias("hours_since_prev"),
    )


def satisfaction_by_class_and_delay(wh: Warehouse) -> DataFrame:
    """Bookings and mean satisfaction per travel class and flight delay category.

    Bookings join every flight with their flight id. Both sides are reduced
    to per-flight groups first, so the figures of the joined rows follow by
    multiplying group counts and sums.
    """
    pax = (
        wh.passengers.where(c("flight_number").isNotNull())
        .groupBy(fold(c("flight_number")).alias("__f"), fold(c("travel_class")).alias("__cls"))
        .agg(
            F.min("travel_class").alias("__cls_min"), F.count(F.lit(1)).alias("__pn"),
            F.sum(c("satisfaction_score").cast("double")).alias("__ssum"), F.count("satisfaction_score").alias("__scnt"),
        )
    )
    flights = (
        wh.flights.groupBy(fold(c("flight_id")).alias("__f"), fold(c("delay_category")).alias("__cat"))
        .agg(F.min("delay_category").alias("__cat_min"), F.count(F.lit(1)).alias("__fn"))
    )
    joined = pax.join(flights, "__f")
    out = joined.groupBy("__cls", "__cat").agg(
        F.min("__cls_min").alias("travel_class"),
        F.min("__cat_min").alias("delay_category"),
        F.sum(c("__pn") * c("__fn")).alias("bookings"),
        F.sum(c("__ssum") * c("__fn")).alias("__s"),
        F.sum(c("__scnt") * c("__fn")).alias("__n"),
    )
    return out.select(
        "travel_class", "delay_category", c("bookings").cast("bigint"),
        F.when(c("__n") > 0, (c("__s") / c("__n")).cast("double")).alias("avg_satisfaction"),
    )


def no_show_rate_by_channel(wh: Warehouse) -> DataFrame:
    """Bookings, no-shows and no-show rate per booking channel and travel class."""
    out = fold_group_by(
        wh.passengers, ["booking_channel", "travel_class"],
        [F.count(F.lit(1)).alias("bookings"), F.count_if(c("no_show_flag") == 1).alias("no_shows")],
    )
    return out.select(
        "booking_channel", "travel_class", "bookings", "no_shows", (c("no_shows") / c("bookings")).cast("double").alias("no_show_rate")
    )


def bag_mishandling_by_route(wh: Warehouse) -> DataFrame:
    """Bags, mishandled bags (lost in any case, or damaged) and their share per route."""
    bags = (
        wh.baggage.where(c("flight_id").isNotNull())
        .groupBy(fold(c("flight_id")).alias("__f"))
        .agg(
            F.count(F.lit(1)).alias("__bn"),
            F.count_if((fold(c("baggage_status")) == "LOST") | (c("damaged_baggage_flag") == 1)).alias("__bm"),
        )
    )
    dim = gold.dim_flights(wh.flights)
    routes = dim.groupBy(fold(c("flight_id")).alias("__f"), fold(c("route_name")).alias("__r")).agg(
        F.min("route_name").alias("__route"), F.count(F.lit(1)).alias("__fn")
    )
    out = routes.join(bags, "__f").groupBy("__r").agg(
        F.min("__route").alias("route_name"),
        F.sum(c("__bn") * c("__fn")).alias("bags"),
        F.sum(c("__bm") * c("__fn")).alias("mishandled"),
    )
    return out.select(
        "route_name", c("bags").cast("bigint"), c("mishandled").cast("bigint"),
        (c("mishandled") / c("bags")).cast("double").alias("mishandled_rate"),
    )
