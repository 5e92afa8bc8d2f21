"""Business reports over the dimensions and silver tables.

Each answers one operational question. Text groups compare
case-insensitively and show the smallest spelling in the group; NULL is a
group of its own. Reports aggregate with map-side combining, and where a
report needs a join of two tables with repeated keys, both sides are first
aggregated per key so the join never builds the fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import completed_minutes, fold
from tarmac.operators.grouping import fold_group_by
from tarmac.plans import gold
from tarmac.plans.warehouse import Warehouse

c = F.col


def _rate(num: str, den: str) -> Column:
    return (c(num) / c(den)).cast("double")


def _share_of_total(df: DataFrame, count_col: str, name: str = "share") -> DataFrame:
    """Each group's share of all rows; the window runs over the (small) grouped result."""
    return df.withColumn(name, (c(count_col) / F.sum(count_col).over(Window.partitionBy())).cast("double"))


def airline_delay_rates(wh: Warehouse) -> DataFrame:
    """Share of flights departing late (delay above 0) per airline."""
    df = gold.dim_flights(wh.flights)
    out = fold_group_by(
        df, ["airline_name"],
        [F.count(F.lit(1)).alias("flights"), F.count_if(c("departure_delay_minutes") > 0).alias("delayed_flights")],
    )
    return out.select("airline_name", "flights", "delayed_flights", _rate("delayed_flights", "flights").alias("delay_rate"))


def route_revenue(wh: Warehouse) -> DataFrame:
    """Ticket revenue and flights per route."""
    df = gold.dim_flights(wh.flights)
    return fold_group_by(
        df, ["route_name"],
        [F.count(F.lit(1)).alias("flights"), F.sum("ticket_revenue").cast("decimal(22,2)").alias("ticket_revenue")],
    )


def busiest_terminals_and_gates(wh: Warehouse) -> DataFrame:
    """Flights and booked passengers per gate, with terminal subtotals and a grand total (one rollup)."""
    df = gold.dim_flights(wh.flights)
    rolled = df.rollup(fold(c("terminal")).alias("__t"), fold(c("gate_number")).alias("__g")).agg(
        F.grouping_id().alias("__level"),
        F.min("terminal").alias("__terminal"),
        F.min("gate_number").alias("__gate"),
        F.count(F.lit(1)).alias("flights"),
        F.sum("booked_passengers").cast("bigint").alias("booked_passengers"),
    )
    level = F.when(c("__level") == 0, "gate").when(c("__level") == 1, "terminal").otherwise("all")
    return rolled.select(
        level.alias("level"),
        F.when(c("__level") <= 1, c("__terminal")).alias("terminal"),
        F.when(c("__level") == 0, c("__gate")).alias("gate_number"),
        "flights",
        "booked_passengers",
    )


# Number of distinct load factors reported by fullest_flights.
FULLEST_TOP_N = 10


def fullest_flights(wh: Warehouse, top_n: int = FULLEST_TOP_N) -> DataFrame:
    """Flights whose recalculated load factor is among the ``top_n`` highest distinct values; ties kept.

    The top values are found with a top-k over the distinct values, so the
    ranked set broadcast back to the flights has at most ``top_n`` rows.
    """
    lf = "recalculated_load_factor_percentage"
    df = gold.dim_flights(wh.flights).where(c(lf).isNotNull())
    top = df.select(lf).distinct().orderBy(c(lf).desc()).limit(top_n)
    ranked = top.select(lf, F.dense_rank().over(Window.orderBy(c(lf).desc())).alias("load_rank"))
    return df.join(F.broadcast(ranked), lf).select(
        "flight_key", "flight_id", "airline_name", "route_name", lf, c("load_rank").cast("int")
    )


def trips_by_age_group(wh: Warehouse) -> DataFrame:
    """Bookings per age group."""
    return gold.dim_passengers(wh.passengers).groupBy("age_group").agg(F.count(F.lit(1)).alias("bookings"))


def travel_class_mix(wh: Warehouse) -> DataFrame:
    """Bookings and share of all bookings per travel class."""
    grouped = fold_group_by(gold.dim_passengers(wh.passengers), ["travel_class"], [F.count(F.lit(1)).alias("bookings")])
    return _share_of_total(grouped, "bookings")


def repeat_travelers(wh: Warehouse) -> DataFrame:
    """Passenger ids booked on more than one distinct flight."""
    out = fold_group_by(
        wh.passengers, ["passenger_id"],
        [F.count(F.lit(1)).alias("bookings"), F.countDistinct(fold(c("flight_number"))).alias("distinct_flights")],
    )
    return out.where(c("distinct_flights") > 1)


def spend_by_nationality(wh: Warehouse) -> DataFrame:
    """Retail sales, total and mean spend per nationality and currency.

    A sale takes the nationality of the lowest-id booking with its passport;
    that lookup has one row per passport, so the join adds no rows.
    """
    buyer = (
        wh.passengers.where(c("passenger_passport_number").isNotNull())
        .groupBy(fold(c("passenger_passport_number")).alias("__passport"))
        .agg(F.min_by("nationality", "id").alias("nationality"))
    )
    sales = wh.retail.withColumn("__passport", fold(c("passenger_passport_number")))
    joined = sales.join(buyer, "__passport", "left")
    return fold_group_by(
        joined, ["nationality", "currency"],
        [
            F.count(F.lit(1)).alias("sales"),
            F.sum("total_amount").cast("decimal(22,2)").alias("total_spend"),
            F.round(F.avg("total_amount"), 2).cast("decimal(16,2)").alias("avg_spend"),
        ],
    )


# Bag delay above which a bag counts as delayed, in minutes.
BAG_DELAY_THRESHOLD = 30


def flight_bag_delay_rates(wh: Warehouse) -> DataFrame:
    """Share of bags delayed over 30 minutes per flight."""
    out = fold_group_by(
        wh.baggage, ["flight_id"],
        [F.count(F.lit(1)).alias("bags"), F.count_if(c("baggage_delay_minutes") > BAG_DELAY_THRESHOLD).alias("delayed_bags")],
    )
    return out.select("flight_id", "bags", "delayed_bags", _rate("delayed_bags", "bags").alias("delay_rate"))


def bag_status_mix(wh: Warehouse) -> DataFrame:
    """Bags per baggage status."""
    return fold_group_by(wh.baggage, ["baggage_status"], [F.count(F.lit(1)).alias("bags")])


def route_baggage_load(wh: Warehouse) -> DataFrame:
    """Total and mean baggage tons per route."""
    df = wh.flights.withColumn("route", gold.route_name(c("origin_airport"), c("destination_airport")))
    return fold_group_by(
        df, ["route"],
        [
            F.count(F.lit(1)).alias("flights"),
            F.sum("baggage_load_tons").cast("decimal(18,4)").alias("total_tons"),
            F.round(F.avg("baggage_load_tons"), 4).cast("decimal(12,4)").alias("avg_tons"),
        ],
    )


def gate_throughput(wh: Warehouse) -> DataFrame:
    """Boarding-start events and passengers per terminal and gate."""
    df = wh.gate_events.where(fold(c("event_type")) == "BOARDING START")
    return fold_group_by(
        df, ["terminal", "gate_number"],
        [F.count(F.lit(1)).alias("events"), F.sum("passenger_count").cast("bigint").alias("passengers")],
    )


def gate_boarding_times(wh: Warehouse) -> DataFrame:
    """Mean whole minutes from boarding start to actual departure per terminal and gate."""
    df = wh.flights.where(c("boarding_start_time").isNotNull() & c("actual_departure_time").isNotNull())
    df = df.withColumn("__minutes", completed_minutes(c("boarding_start_time"), c("actual_departure_time")))
    return fold_group_by(
        df, ["terminal", "gate_number"],
        [F.count(F.lit(1)).alias("flights"), F.avg("__minutes").cast("double").alias("avg_boarding_minutes")],
    )


def terminal_peak_hours(wh: Warehouse) -> DataFrame:
    """Each terminal's scheduled-departure hour with the most booked passengers; ties take the earliest hour."""
    df = wh.flights.where(c("scheduled_departure_time").isNotNull())
    hourly = df.groupBy(fold(c("terminal")).alias("__t"), F.hour("scheduled_departure_time").alias("__hour")).agg(
        F.min("terminal").alias("__terminal"),
        F.coalesce(F.sum("booked_passengers"), F.lit(0)).cast("bigint").alias("__booked"),
    )
    best = hourly.groupBy("__t").agg(
        F.min("__terminal").alias("terminal"),
        F.max(F.struct(c("__booked"), (-c("__hour")).alias("__neg_hour"))).alias("__best"),
    )
    return best.select(
        "terminal",
        (-c("__best.__neg_hour")).cast("int").alias("peak_hour"),
        c("__best.__booked").alias("booked_passengers"),
    )


def terminal_retail_revenue(wh: Warehouse) -> DataFrame:
    """Retail sales and revenue per terminal and currency (terminal is a band of the total)."""
    return fold_group_by(
        wh.retail, ["terminal", "currency"],
        [F.count(F.lit(1)).alias("sales"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue")],
    )


def product_performance(wh: Warehouse) -> DataFrame:
    """Revenue, units and sales per product category and currency."""
    return fold_group_by(
        wh.retail, ["product_category", "currency"],
        [
            F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("sales"),
        ],
    )


def flight_retail_spend(wh: Warehouse) -> DataFrame:
    """Retail revenue, distinct buyers and spend per buyer per flight and currency."""
    out = fold_group_by(
        wh.retail, ["flight_number", "currency"],
        [
            F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
            F.countDistinct(fold(c("passenger_passport_number"))).alias("buyers"),
        ],
    )
    per_buyer = F.when(c("buyers") == 0, F.lit(None)).otherwise(
        F.round(c("revenue") / c("buyers").cast("decimal(20,0)"), 2)
    )
    return out.select("flight_number", "currency", "revenue", "buyers", per_buyer.cast("decimal(22,2)").alias("spend_per_buyer"))


def payment_mix(wh: Warehouse) -> DataFrame:
    """Sales and share per payment method (the method is a band of the total)."""
    grouped = wh.retail.groupBy("payment_method").agg(F.count(F.lit(1)).alias("sales"))
    return _share_of_total(grouped, "sales")
