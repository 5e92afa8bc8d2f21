"""Gold star schema: two dimensions and four facts over silver.

Joins follow the published view definitions: left joins on keys compared
case-insensitively, where NULL keys match nothing. Duplicate keys are not
removed, so a fact row appears once per matching combination, and the
per-group figures (counts, sums, means, ranks) are taken over those output
rows.

Figures and numbers per passenger, flight, passport or airline group on the
folded key too, so two spellings of one id share a sequence. Per-group
figures are computed as aggregates joined back to the rows, and
per-group numbering uses :func:`tarmac.operators.numbering.number_rows`, so
no window sorts the long rows of a whole hot group inside one task. The joined rows of each
fact but the sales fact are stored once before those steps, since each step reads them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import completed_minutes, fold
from tarmac.operators.grouping import attach_group_aggregates, join_null_safe
from tarmac.operators.numbering import dense_rank_within, number_rows
from tarmac.session import materialize


# Output columns that break ties in per-group numbering, so the numbering is
# the same on every run: rows tied on all of them are identical.
JOURNEY_TIE_COLUMNS = (
    "passenger_key", "flight_key", "passenger_id", "passenger_name", "flight_number", "travel_class", "age_group",
    "nationality", "booking_channel", "vip_flag", "no_show_flag", "baggage_count", "checkin_to_boarding_minutes",
    "event_type", "gate_number", "terminal", "gate_passenger_count", "boarding_status",
)
BAG_TIE_COLUMNS = (
    "flight_key", "passenger_key", "baggage_tag_number", "flight_id", "passenger_id", "baggage_type",
    "baggage_weight_kg", "baggage_status", "baggage_delay_minutes", "baggage_location", "oversized_baggage_flag",
    "damaged_baggage_flag", "terminal_number", "checkin_to_scan_minutes", "scan_to_load_minutes",
    "baggage_issue_category",
)
SALE_TIE_COLUMNS = (
    "passenger_key", "flight_key", "transaction_id", "transaction_timestamp", "flight_number", "store_name",
    "store_category", "product_category", "payment_method", "currency", "terminal", "store_location", "quantity",
    "unit_price", "total_amount", "loyalty_points_earned", "duty_free_flag", "nationality", "travel_class",
    "age_group", "vip_flag", "airline_name", "route_type", "destination_airport",
)


def _ties(df: DataFrame, columns) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def recalculated_load_factor(booked: Column, capacity: Column) -> Column:
    """booked x 100 / capacity in exact decimal arithmetic, rounded half up to 2 places; NULL at capacity 0."""
    ratio = F.try_divide(booked.cast("decimal(12,0)") * F.lit(100), capacity.cast("decimal(12,0)"))
    return F.when(capacity == 0, F.lit(None)).otherwise(F.round(ratio, 2)).try_cast("decimal(8,2)")


def route_name(origin: Column, destination: Column) -> Column:
    """``origin - destination``; NULL if either side is NULL."""
    return F.concat(origin, F.lit(" - "), destination)


def dim_flights(flights: DataFrame) -> DataFrame:
    """One row per silver flight: key (the silver id), route name, recalculated load factor."""
    f = F.col
    return flights.select(
        f("id").alias("flight_key"), "flight_id", "airline_name", "airline_code", "origin_airport",
        "destination_airport", route_name(f("origin_airport"), f("destination_airport")).alias("route_name"),
        "route_type", "aircraft_type", "aircraft_registration", "terminal", "gate_number", "season",
        "departure_day_of_week", "arrival_time_of_day", "international_flight_flag", "weekend_flight_flag",
        "flight_status", "delay_category", "departure_delay_minutes", "flight_duration_minutes",
        "seat_capacity", "booked_passengers",
        recalculated_load_factor(f("booked_passengers"), f("seat_capacity")).alias("recalculated_load_factor_percentage"),
        "ticket_revenue",
    )


def passenger_segment(vip: Column, travel_class: Column) -> Column:
    """VIP flag first, then First and Business class (any case), else regular."""
    cls = F.upper(travel_class)
    return (
        F.when(vip == 1, F.lit("VIP Passenger"))
        .when(cls == "FIRST", F.lit("Premium Passenger"))
        .when(cls == "BUSINESS", F.lit("Business Passenger"))
        .otherwise(F.lit("Regular Passenger"))
    )


def dim_passengers(passengers: DataFrame) -> DataFrame:
    """One row per silver booking: key (the silver id), full name, segment."""
    f = F.col
    return passengers.select(
        f("id").alias("passenger_key"), "passenger_id", "loyalty_number",
        F.concat(f("first_name"), F.lit(" "), f("last_name")).alias("passenger_name"),
        "nationality", "gender", "date_of_birth", "passenger_age", "age_group", "travel_class",
        "booking_channel", "vip_flag", "no_show_flag", "satisfaction_score",
        passenger_segment(f("vip_flag"), f("travel_class")).alias("passenger_segment"),
    )


FLIGHT_FACT_ATTRIBUTES = (
    "flight_id", "airline_name", "origin_airport", "destination_airport", "route_type", "terminal",
    "gate_number", "scheduled_departure_time", "actual_departure_time", "scheduled_arrival_time",
    "actual_arrival_time", "departure_delay_minutes", "delay_category", "flight_status",
    "booked_passengers", "seat_capacity", "load_factor_percentage", "flight_distance_km",
    "flight_duration_minutes", "ticket_revenue", "baggage_load_tons",
)
# Bag statuses, in any case, counted as handling issues in the flight fact.
FLIGHT_ISSUE_STATUSES = ("LOST", "DAMAGED")


def fact_flight_operations(flights: DataFrame, passengers: DataFrame, baggage: DataFrame) -> DataFrame:
    """Per flight key and flight attributes: delays, passenger and bag counts, bag issues, ranks.

    The defining query joins each flight to all its dimension rows,
    bookings and bags and then groups, which builds bookings x bags rows
    per flight. Here each child table is aggregated per folded flight id
    first. Distinct counts and the mean bag weight are unchanged by the
    fan-out; the issue count of the joined form equals
    m x max(bookings, 1) x issue bags, where m counts the identical flight
    rows merged into one group.
    """
    k = "__flight_fold"
    grouped = flights.groupBy(*FLIGHT_FACT_ATTRIBUTES).agg(F.count(F.lit(1)).alias("__m"))
    grouped = grouped.withColumn(k, fold(F.col("flight_id")))
    keys = flights.select(fold(F.col("flight_id")).alias(k), F.col("id").alias("flight_key"))
    pax = (
        passengers.where(F.col("flight_number").isNotNull())
        .groupBy(fold(F.col("flight_number")).alias(k))
        .agg(F.count(F.lit(1)).alias("__p_rows"), F.countDistinct(fold("passenger_id")).alias("__p_distinct"))
    )
    bags = (
        baggage.where(F.col("flight_id").isNotNull())
        .groupBy(fold(F.col("flight_id")).alias(k))
        .agg(
            F.countDistinct(fold("baggage_tag_number")).alias("__b_distinct"),
            F.avg("baggage_weight_kg").alias("__b_avg"),
            F.count_if(fold("baggage_status").isin(*FLIGHT_ISSUE_STATUSES)).alias("__b_issues"),
        )
    )
    joined = grouped.join(keys, k, "left").join(pax, k, "left").join(bags, k, "left")
    out = joined.select(
        "flight_key", *FLIGHT_FACT_ATTRIBUTES,
        completed_minutes(F.col("scheduled_arrival_time"), F.col("actual_arrival_time")).alias("arrival_delay_minutes"),
        F.coalesce(F.col("__p_distinct"), F.lit(0)).cast("bigint").alias("passenger_count"),
        F.coalesce(F.col("__b_distinct"), F.lit(0)).cast("bigint").alias("baggage_count"),
        F.round(F.col("__b_avg"), 2).cast("decimal(8,2)").alias("avg_baggage_weight_kg"),
        (
            F.col("__m")
            * F.greatest(F.coalesce(F.col("__p_rows"), F.lit(0)), F.lit(1))
            * F.coalesce(F.col("__b_issues"), F.lit(0))
        ).cast("bigint").alias("baggage_issue_count"),
        fold("airline_name").alias("__airline"),
    )
    # Stored once: both ranks read the grouped rows twice (distinct values, then the join back).
    out = materialize(out, "flight-fact")
    out = dense_rank_within(out, "ticket_revenue", True, ["__airline"], "airline_revenue_rank")
    out = dense_rank_within(out, "departure_delay_minutes", True, [], "overall_delay_rank")
    return out.select(
        "flight_key", "flight_id", "airline_name", "origin_airport", "destination_airport", "route_type",
        "terminal", "gate_number", "scheduled_departure_time", "actual_departure_time",
        "scheduled_arrival_time", "actual_arrival_time", "departure_delay_minutes", "arrival_delay_minutes",
        "delay_category", "flight_status", "booked_passengers", "seat_capacity", "load_factor_percentage",
        "flight_distance_km", "flight_duration_minutes", "ticket_revenue", "baggage_load_tons",
        "passenger_count", "baggage_count", "avg_baggage_weight_kg", "baggage_issue_count",
        "airline_revenue_rank", "overall_delay_rank",
    )


def boarding_status(no_show: Column, boarding_time: Column) -> Column:
    return (
        F.when(no_show == 1, F.lit("No Show"))
        .when(boarding_time.isNotNull(), F.lit("Boarded"))
        .otherwise(F.lit("Not Boarded"))
    )


def fact_passenger_journey(passengers: DataFrame, flights: DataFrame, gate_events: DataFrame) -> DataFrame:
    """Per booking and matching gate event: boarding time and status, trip order, nationality satisfaction."""
    p = passengers.select(
        "passenger_id", "flight_number", "travel_class", "age_group", "nationality", "booking_channel",
        "vip_flag", "no_show_flag", "baggage_count", "checkin_time", "boarding_time", "satisfaction_score",
        fold(F.col("passenger_id")).alias("__pid_fold"),
        fold(F.col("flight_number")).alias("__flight_fold"),
        fold(F.col("gate_number")).alias("__gate_fold"),
    )
    dp = dim_passengers(passengers).select(
        fold(F.col("passenger_id")).alias("__pid_fold"), "passenger_key", "passenger_name"
    ).where(F.col("__pid_fold").isNotNull())
    df_ = flights.select(fold(F.col("flight_id")).alias("__flight_fold"), F.col("id").alias("flight_key"))
    ge = gate_events.select(
        fold(F.col("flight_id")).alias("__flight_fold"),
        fold(F.col("gate_number")).alias("__gate_fold"),
        "event_type",
        F.col("gate_number").alias("__ge_gate"),
        F.col("terminal").alias("__ge_terminal"),
        F.col("passenger_count").alias("gate_passenger_count"),
    ).where(F.col("__flight_fold").isNotNull() & F.col("__gate_fold").isNotNull())
    rows = (
        p.join(dp, "__pid_fold", "left")
        .join(df_, "__flight_fold", "left")
        .join(ge, ["__flight_fold", "__gate_fold"], "left")
    )
    rows = rows.select(
        "passenger_key", "flight_key", "passenger_id", "passenger_name", "flight_number", "travel_class",
        "age_group", "nationality", "booking_channel", "vip_flag", "no_show_flag", "baggage_count",
        completed_minutes(F.col("checkin_time"), F.col("boarding_time")).alias("checkin_to_boarding_minutes"),
        "event_type",
        F.col("__ge_gate").alias("gate_number"),
        F.col("__ge_terminal").alias("terminal"),
        "gate_passenger_count",
        boarding_status(F.col("no_show_flag"), F.col("boarding_time")).alias("boarding_status"),
        "boarding_time", "satisfaction_score", "__pid_fold",
    )
    # Stored once: numbering and the group figures each read the joined rows.
    rows = materialize(rows, "journey-fact")
    rows = number_rows(
        rows, [F.col("boarding_time").desc_nulls_last(), *_ties(rows, JOURNEY_TIE_COLUMNS)], ["__pid_fold"],
        "passenger_trip_number", "trip-number", size=rows.count(),
    )
    rows = attach_group_aggregates(rows, ["__pid_fold"], [F.count(F.lit(1)).alias("total_flights_taken")])
    rows = attach_group_aggregates(
        rows, ["nationality"],
        [F.round(F.avg("satisfaction_score"), 2).cast("decimal(6,2)").alias("avg_nationality_satisfaction_score")],
    )
    return rows.select(
        "passenger_key", "flight_key", "passenger_id", "passenger_name", "flight_number", "travel_class",
        "age_group", "nationality", "booking_channel", "vip_flag", "no_show_flag", "baggage_count",
        "checkin_to_boarding_minutes", "event_type", "gate_number", "terminal", "gate_passenger_count",
        "boarding_status", F.col("passenger_trip_number").cast("int"), "total_flights_taken",
        "avg_nationality_satisfaction_score",
    )


def baggage_issue_category(status: Column, damaged: Column, delay: Column) -> Column:
    """Lost (any case) Critical; damaged flag Damaged; delay over 30 Delayed; else Normal."""
    return (
        F.when(F.upper(status) == "LOST", F.lit("Critical"))
        .when(damaged == 1, F.lit("Damaged"))
        .when(delay > 30, F.lit("Delayed"))
        .otherwise(F.lit("Normal"))
    )


def fact_baggage_performance(baggage: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Per bag and matching dimension rows: handling minutes, issue category, weight rank and flight mean."""
    b = baggage.select(
        "baggage_tag_number", "flight_id", "passenger_id", "baggage_type", "baggage_weight_kg",
        "baggage_status", "baggage_delay_minutes", "baggage_location", "oversized_baggage_flag",
        "damaged_baggage_flag", "terminal_number", "checkin_time", "baggage_scan_time", "baggage_loaded_time",
        fold(F.col("flight_id")).alias("__flight_fold"),
        fold(F.col("passenger_id")).alias("__pid_fold"),
    )
    df_ = flights.select(fold(F.col("flight_id")).alias("__flight_fold"), F.col("id").alias("flight_key"))
    dp = passengers.select(fold(F.col("passenger_id")).alias("__pid_fold"), F.col("id").alias("passenger_key"))
    rows = b.join(df_, "__flight_fold", "left").join(dp, "__pid_fold", "left")
    rows = rows.select(
        "flight_key", "passenger_key", "baggage_tag_number", "flight_id", "passenger_id", "baggage_type",
        "baggage_weight_kg", "baggage_status", "baggage_delay_minutes", "baggage_location",
        "oversized_baggage_flag", "damaged_baggage_flag", "terminal_number",
        completed_minutes(F.col("checkin_time"), F.col("baggage_scan_time")).alias("checkin_to_scan_minutes"),
        completed_minutes(F.col("baggage_scan_time"), F.col("baggage_loaded_time")).alias("scan_to_load_minutes"),
        baggage_issue_category(
            F.col("baggage_status"), F.col("damaged_baggage_flag"), F.col("baggage_delay_minutes")
        ).alias("baggage_issue_category"),
        "__flight_fold",
    )
    rows = materialize(rows, "bag-fact")
    rows = number_rows(
        rows, [F.col("baggage_weight_kg").desc_nulls_last(), *_ties(rows, BAG_TIE_COLUMNS)], ["__flight_fold"],
        "baggage_weight_rank_in_flight", "weight-rank", size=rows.count(),
    )
    rows = attach_group_aggregates(
        rows, ["__flight_fold"],
        [F.round(F.avg("baggage_weight_kg"), 2).cast("decimal(8,2)").alias("avg_baggage_weight_per_flight")],
    )
    return rows.select(
        "flight_key", "passenger_key", "baggage_tag_number", "flight_id", "passenger_id", "baggage_type",
        "baggage_weight_kg", "baggage_status", "baggage_delay_minutes", "baggage_location",
        "oversized_baggage_flag", "damaged_baggage_flag", "terminal_number", "checkin_to_scan_minutes",
        "scan_to_load_minutes", "baggage_issue_category",
        F.col("baggage_weight_rank_in_flight").cast("int"), "avg_baggage_weight_per_flight",
    )


def fact_retail_sales(retail: DataFrame, passengers: DataFrame, flights: DataFrame) -> DataFrame:
    """Per sale and matching buyer and flight rows: attributes, totals, mean spend, rank, purchase order.

    Masked passports fit more bookings as bookings grow, so the joined rows
    outgrow the sales. Totals, ranks and purchase numbers are worked out from
    sales and buyers before these are joined, each sale weighed by its number
    of buyers; the joined rows are never sorted, shuffled or stored.
    """
    passport, flight = "__passport_fold", "__flight_fold"
    buyers = _sale_buyers(passengers, passport)
    r = retail.select(
        "transaction_id", "transaction_timestamp", "flight_number", "store_name", "store_category",
        "product_category", "payment_method", "currency", "terminal", "store_location", "quantity",
        "unit_price", "total_amount", "loyalty_points_earned", "duty_free_flag",
        fold(F.col("passenger_passport_number")).alias(passport),
        fold(F.col("flight_number")).alias(flight),
    )
    f = flights.select(fold(F.col("flight_id")).alias(flight), "airline_name", "route_type", "destination_airport")
    df_ = flights.select(fold(F.col("flight_id")).alias(flight), F.col("id").alias("flight_key"))
    # f's flight_id folds to the sale's folded flight number, so the flight
    # dimension joins on the same folded key.
    sales = materialize(r.join(f, flight, "left").join(df_, flight, "left"), "sales-fact")
    counts = buyers.where("__buyer = 1").select(passport, "__buyers")
    weighed = materialize(sales.select(passport, flight, "terminal", "total_amount").join(counts, passport, "left"), "sale-weights")
    spent = F.sum(F.col("total_amount") * F.coalesce("__buyers", F.lit(1)).cast("decimal(10,0)")).cast("decimal(22,2)")
    per_flight = weighed.groupBy(flight).agg(spent.alias("total_retail_sales_per_flight"))
    per_terminal = weighed.groupBy("terminal").agg(spent.alias("total_retail_sales_per_terminal"))
    per_nationality = _spend_by_nationality(weighed, buyers, passport)
    ranks = dense_rank_within(weighed.select("terminal", "total_amount").distinct(), "total_amount", True, ["terminal"], "spend_rank_within_terminal")

    ties = _ties(sales, ("flight_key", *[c for c in SALE_TIE_COLUMNS if c in r.columns]))
    order = [F.col(passport).asc_nulls_first(), F.col("transaction_timestamp").asc_nulls_first(), *ties]
    rows = number_rows(sales, order, name="__sale", stage_name="purchase-sequence", size=sales.count())
    first = rows.groupBy(passport).agg(F.min("__sale").alias("__first")).where(F.col(passport).isNotNull())
    rows = join_null_safe(rows, per_flight, [flight], "left")
    rows = join_null_safe(rows, per_terminal, ["terminal"], "left")
    rows = join_null_safe(rows, ranks, ["terminal", "total_amount"], "left")
    # Sales without a buyer belong to the group without a nationality.
    unknown = per_nationality.where("nationality IS NULL").agg(F.max("avg_spend_by_nationality").alias("__unknown_spend"))
    buyers = join_null_safe(buyers, per_nationality, ["nationality"], "left")
    rows = rows.crossJoin(F.broadcast(unknown)).join(first, passport, "left").join(buyers, passport, "left")
    # All sales of a passport have the same buyers, so the rows before a sale's own are its earlier sales times the buyers.
    # Sales without a passport come first of all.
    earlier = F.col("__sale") - F.coalesce("__first", F.lit(1))
    sequence = earlier * F.coalesce("__buyers", F.lit(1)) + F.coalesce("__buyer", F.lit(1))
    return rows.select(
        "passenger_key", "flight_key", "transaction_id", "transaction_timestamp", "flight_number", "store_name",
        "store_category", "product_category", "payment_method", "currency", "terminal", "store_location",
        "quantity", "unit_price", "total_amount", "loyalty_points_earned", "duty_free_flag", "nationality",
        "travel_class", "age_group", "vip_flag", "airline_name", "route_type", "destination_airport",
        "total_retail_sales_per_flight", "total_retail_sales_per_terminal",
        F.when(F.col("__buyers").isNull(), F.col("__unknown_spend")).otherwise(F.col("avg_spend_by_nationality")).alias("avg_spend_by_nationality"),
        F.col("spend_rank_within_terminal").cast("int"), sequence.cast("int").alias("passenger_purchase_sequence"),
    )


def _sale_buyers(passengers: DataFrame, passport: str) -> DataFrame:
    """Bookings with a passport and their dimension keys, numbered per passport (``__buyer`` of ``__buyers``).

    These rows are short, so one task can sort those of a passport, however many share it.
    """
    p = passengers.select(
        fold(F.col("passenger_passport_number")).alias(passport), fold(F.col("passenger_id")).alias("__pid_fold"),
        "nationality", "travel_class", "age_group", "vip_flag",
    ).where(F.col(passport).isNotNull())
    dp = passengers.select(fold(F.col("passenger_id")).alias("__pid_fold"), F.col("id").alias("passenger_key"))
    buyers = p.join(dp.where(F.col("__pid_fold").isNotNull()), "__pid_fold", "left").drop("__pid_fold")
    group = Window.partitionBy(passport)
    order = _ties(buyers, ("passenger_key", "nationality", "travel_class", "age_group", "vip_flag"))
    return materialize(buyers.withColumns({"__buyer": F.row_number().over(group.orderBy(*order)), "__buyers": F.count(F.lit(1)).over(group)}), "sale-buyers")


def _spend_by_nationality(sales: DataFrame, buyers: DataFrame, passport: str) -> DataFrame:
    """Mean total per nationality over all pairs of sale and buyer; sales without a buyer have none."""
    figures = [F.sum("total_amount").alias("spent"), F.count("total_amount").alias("paid")]
    bought = sales.where("__buyers IS NOT NULL").groupBy(passport).agg(*figures).join(buyers.select(passport, "nationality"), passport)
    others = sales.where("__buyers IS NULL").groupBy(F.lit(None).cast("string").alias("nationality")).agg(*figures)
    mean = F.try_divide(F.sum("spent").cast("decimal(22,2)"), F.sum("paid").cast("decimal(20,0)")).cast("decimal(16,6)")
    return (
        bought.select("nationality", "spent", "paid").unionByName(others)
        .groupBy("nationality").agg(F.round(mean, 2).cast("decimal(16,2)").alias("avg_spend_by_nationality"))
    )
