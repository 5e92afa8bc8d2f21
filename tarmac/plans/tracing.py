"""Questions about the order of events: where a delay began, how many wait at a gate, what came before a sale.

None of them sorts one aircraft, gate or flight in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import as_of_literal, completed_minutes, fold, is_blank
from tarmac.operators.numbering import number_rows, number_with_previous
from tarmac.operators.rules import union_all
from tarmac.operators.running import carry_forward
from tarmac.plans.warehouse import Warehouse

c = F.col


def delay_root_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each delayed leg with the leg where its delay began, and that leg's delay and reason.

    A delay is carried over when the aircraft's previous leg was delayed too and arrived after this leg should have
    left. A leg whose delay isn't carried over is a root; the others follow the last root before them, however long
    the chain.
    """
    flights = Warehouse.open(spark, raw_dir).flights
    legs = flights.where("aircraft_registration IS NOT NULL AND scheduled_departure_time IS NOT NULL").select(
        "id", "flight_id", "departure_delay_minutes", "delay_reason", "scheduled_departure_time", "actual_arrival_time", fold("aircraft_registration").alias("aircraft")
    )
    legs = number_rows(legs, [c("aircraft").asc(), c("scheduled_departure_time").asc(), c("id").asc()], name="leg", stage_name="legs")
    previous = legs.where("departure_delay_minutes > 0").select((c("leg") + 1).alias("leg"), c("aircraft").alias("earlier"), c("actual_arrival_time").alias("arrived"))
    delayed = legs.where("departure_delay_minutes > 0").join(previous, "leg", "left")
    carried = F.coalesce((c("earlier") == c("aircraft")) & (c("arrived") > c("scheduled_departure_time")), F.lit(False))
    traced = carry_forward(delayed.withColumn("root", F.when(~carried, F.struct("leg", "id", "departure_delay_minutes", "delay_reason"))), "leg", "root")
    return traced.select(
        "id", "flight_id", "departure_delay_minutes", c("root.id").alias("root_id"), (c("leg") - c("root.leg") + 1).cast("int").alias("legs_in_chain"),
        c("root.departure_delay_minutes").alias("root_delay_minutes"), c("root.delay_reason").alias("root_delay_reason"),
    )


def gate_waiting_peaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per gate: bookings that waited there, the most that waited at once, and the earliest moment of that.

    A booking waits from its check-in until its boarding, which no longer counts. Changes are added up per second,
    then scanned per gate and day. A day hands on its sum, its highest level and the time of that, so a busy gate
    is split over its days.
    """
    waits = Warehouse.open(spark, raw_dir).passengers.where(~is_blank("gate_number") & (c("boarding_time") > c("checkin_time")))
    arrives = F.struct(c("checkin_time").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("bookings"))
    leaves = F.struct(c("boarding_time").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("bookings"))
    changes = (
        waits.select(fold("gate_number").alias("gate_number"), F.explode(F.array(arrives, leaves)).alias("e"))
        .groupBy("gate_number", c("e.at").alias("at")).agg(F.sum("e.change").alias("change"), F.sum("e.bookings").alias("bookings"))
        .withColumn("day", c("at").cast("date"))
    )
    level = F.sum("change").over(Window.partitionBy("gate_number", "day").orderBy("at"))
    # the least of (-level, time) is the highest level at its earliest time
    days = changes.withColumn("level", level).groupBy("gate_number", "day").agg(
        F.sum("change").alias("change"), F.sum("bookings").alias("bookings"), F.min(F.struct((-c("level")).alias("low"), "at")).alias("peak")
    )
    earlier = Window.partitionBy("gate_number").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    low = c("peak.low") - F.coalesce(F.sum("change").over(earlier), F.lit(0))
    gates = days.withColumn("peak", F.struct(low.alias("low"), c("peak.at").alias("at"))).groupBy("gate_number").agg(F.sum("bookings").alias("bookings"), F.min("peak").alias("peak"))
    return gates.select("gate_number", "bookings", (-c("peak.low")).alias("peak_waiting"), c("peak.at").alias("peak_time"))


def sale_gate_context(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each sale with its flight's latest gate event up to the moment of the sale.

    Sales and events are put in one order of flight and time, where each sale takes the last event before it. Among
    events at the same time, the one with the largest id comes last. Without a time or an event, the event's columns are NULL.
    """
    wh = Warehouse.open(spark, raw_dir)
    event = F.struct("gate_event_id", "event_type", "gate_number", "event_timestamp", fold("flight_id").alias("flight"))
    events = wh.gate_events.where("flight_id IS NOT NULL AND event_timestamp IS NOT NULL").select(
        fold("flight_id").alias("flight"), c("event_timestamp").alias("at"), F.lit(0).alias("kind"), "id", event.alias("event")
    )
    sale = F.struct("id", "transaction_id", "flight_number", "transaction_timestamp", "total_amount")
    sales = wh.retail.select(fold("flight_number").alias("flight"), c("transaction_timestamp").alias("at"), F.lit(1).alias("kind"), "id", sale.alias("sale"))
    order = [c("flight").asc_nulls_first(), c("at").asc_nulls_first(), c("kind").asc(), c("id").asc()]
    both = number_rows(events.unionByName(sales, allowMissingColumns=True), order, name="place", stage_name="sales-and-events")
    placed = carry_forward(both, "place", "event").where("sale IS NOT NULL")
    placed = placed.withColumn("event", F.when((c("event.flight") == c("flight")) & c("at").isNotNull(), c("event")))
    return placed.select(
        "sale.*", "event.gate_event_id", "event.event_type", "event.gate_number", "event.event_timestamp",
        completed_minutes(c("event.event_timestamp"), c("at")).alias("minutes_since_event"),
    )


#: Event types of a booking's history, in the order that they take at the same moment.
STEPS = ("Check-in", "Bag Check-in", "Purchase", "Boarding", "Departure")


def booking_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The history of every booking: check-in, bags, purchases, boarding and departure, each with the minutes since the step before.

    Events without a time are left out, as are bags whose check-in time is only the run time that silver puts in for a missing one.
    """
    wh = Warehouse.open(spark, raw_dir)
    wh.build("ops_flights", "pax_passengers", "ops_baggage", "ret_retail_transactions")
    booking = wh.passengers.select(c("id").alias("booking_id"), "passenger_id", "flight_number", "checkin_time", "boarding_time", "passenger_passport_number")
    flight = fold(booking["flight_number"])

    def events(rows: DataFrame, kind: str, at: Column, source: Column) -> DataFrame:
        return rows.where(at.isNotNull()).select("booking_id", "passenger_id", "flight_number", F.lit(STEPS.index(kind)).alias("kind"), at.alias("event_time"), source.alias("source_id"))

    bags = wh.baggage.where(c("checkin_time") != as_of_literal(wh.as_of)).select(c("id").alias("source"), c("checkin_time").alias("at"), fold("passenger_id").alias("k"), fold("flight_id").alias("f"))
    sales = wh.retail.select(c("id").alias("source"), c("transaction_timestamp").alias("at"), fold("passenger_passport_number").alias("k"), fold("flight_number").alias("f"))
    flights = wh.flights.select(c("id").alias("source"), c("actual_departure_time").alias("at"), fold("flight_id").alias("f"))
    every = union_all([
        events(booking, "Check-in", c("checkin_time"), c("booking_id")),
        events(booking.join(bags, (fold(booking["passenger_id"]) == bags["k"]) & (flight == bags["f"])), "Bag Check-in", c("at"), c("source")),
        events(booking.join(sales, (fold(booking["passenger_passport_number"]) == sales["k"]) & (flight == sales["f"])), "Purchase", c("at"), c("source")),
        events(booking, "Boarding", c("boarding_time"), c("booking_id")),
        events(booking.join(flights, flight == flights["f"]), "Departure", c("at"), c("source")),
    ])
    steps = number_with_previous(every, [c("event_time").asc(), c("kind").asc(), c("source_id").asc()], ["booking_id"], ["event_time"], "step", "timeline")
    return steps.select(
        "booking_id", "step", "passenger_id", "flight_number", F.element_at(F.array(*map(F.lit, STEPS)), c("kind") + 1).alias("event_type"), "event_time", "source_id",
        completed_minutes(c("prev_event_time"), c("event_time")).alias("minutes_since_previous"),
    )
