"""Every warehouse query as a function of (spark, raw_dir).

``raw_dir`` is the folder holding the five raw feeds as Parquet
(``ops_flights.parquet`` and so on). Silver tables are built once per
session and folder and shared by all queries, until a feed changes. Silver
tables, gold views and the quality report are also named in the session's
catalog, so SQL can read them after the query has run. Jobs that store tables
replace them in a fixed folder for each raw folder (see
:mod:`tarmac.sources.tables`), where later sessions find them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac import DEFAULT_AS_OF
from tarmac.plans import analyses, checks, estimates, gold, identity, inspections, profiling, refresh, reports
from tarmac.plans.keys import frequent_values, misspelled_references
from tarmac.plans.tracing import delay_root_causes, gate_waiting_peaks, sale_gate_context
from tarmac.plans.warehouse import Warehouse
from tarmac.session import scratch_dir
from tarmac.sources.bronze import control_totals
from tarmac.sources.bronze import load_bronze as _load_bronze
from tarmac.sources.tables import replace_table, tables_dir
from tarmac.streaming import gate_events as _gate_streams
from tarmac.streaming import ingest as _ingest
from tarmac.streaming import retail as _retail_stream


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.open(spark, raw_dir)


def _published(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` in the session's catalog, replacing what the name stood for."""
    df.createOrReplaceTempView(name)
    return df


def _stored(spark: SparkSession, raw_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Store a result in place of the one before it, and name it in the session's catalog."""
    return _published(replace_table(df, os.path.join(tables_dir(spark, raw_dir), f"{name}.parquet")), name)


def _silver(spark: SparkSession, raw_dir: str, feed: str, name: str) -> DataFrame:
    """A silver table, stored once for each state of the feeds."""
    wh = _wh(spark, raw_dir)
    if name not in wh.stored:
        wh.stored[name] = _stored(spark, raw_dir, wh.silver(feed), name)
    return _published(wh.stored[name], name)


def silver_flights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver flights: typed legs with decoded codes, capped counts, delay band and id."""
    return _silver(spark, raw_dir, "ops_flights", "silver_flights")


def silver_passengers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver passengers: typed bookings with decoded gender, repaired age, age group, cleaned channel."""
    return _silver(spark, raw_dir, "pax_passengers", "silver_passengers")


def silver_baggage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver baggage: typed bags with month-first check-in and rebuilt scan and load times."""
    return _silver(spark, raw_dir, "ops_baggage", "silver_baggage")


def silver_gate_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver gate events: typed events with normalised type and fixed gate time offsets."""
    return _silver(spark, raw_dir, "ops_gate_events", "silver_gate_events")


def silver_retail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver retail: sales of known passports and flights with amounts, bands and points."""
    return _silver(spark, raw_dir, "ret_retail_transactions", "silver_retail")


def dim_flights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flight dimension: every silver flight with key, route name, recalculated load factor."""
    wh = _wh(spark, raw_dir)
    return _published(gold.dim_flights(wh.flights), "dim_flights")


def dim_passengers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Passenger dimension: every silver booking with key, full name, segment."""
    wh = _wh(spark, raw_dir)
    return _published(gold.dim_passengers(wh.passengers), "dim_passengers")


def fact_flight_operations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-flight operations facts: delays, counts, bag weight and issues, ranks."""
    wh = _wh(spark, raw_dir)
    return _published(gold.fact_flight_operations(wh.flights, wh.passengers, wh.baggage), "fact_flight_operations")


def fact_passenger_journey(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-booking journey facts: boarding time and status, gate event, trip order, satisfaction."""
    wh = _wh(spark, raw_dir)
    return _published(gold.fact_passenger_journey(wh.passengers, wh.flights, wh.gate_events), "fact_passenger_journey")


def fact_baggage_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-bag handling facts: minutes, issue category, weight rank, flight mean weight."""
    wh = _wh(spark, raw_dir)
    return _published(gold.fact_baggage_performance(wh.baggage, wh.flights, wh.passengers), "fact_baggage_performance")


def fact_retail_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-sale retail facts: buyer and flight attributes, totals, rank, purchase order."""
    wh = _wh(spark, raw_dir)
    return _published(gold.fact_retail_sales(wh.retail, wh.passengers, wh.flights), "fact_retail_sales")


def duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key values that are NULL or repeated per silver table (checks 1.1, 2.1, 3.1, 4.1, 5.1)."""
    return checks.duplicate_keys(_wh(spark, raw_dir))


def timestamp_order_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows whose later timestamp precedes an earlier one (checks 1.2, 1.3, 2.7, 3.4, 4.4, 4.5)."""
    return checks.timestamp_order_violations(_wh(spark, raw_dir))


def out_of_range_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows with values outside their allowed range (checks 1.4, 1.5, 2.4, 3.2, 3.5, 4.3, 5.2, 5.5)."""
    return checks.out_of_range_values(_wh(spark, raw_dir))


def bound_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings above capacity (1.6) and unit price above total (5.6)."""
    return checks.bound_violations(_wh(spark, raw_dir))


def unaccepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct values outside each column's accepted list (checks 1.7, 2.2, 2.6, 2.8, 3.3, 5.4)."""
    return checks.unaccepted_values(_wh(spark, raw_dir))


def delay_band_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct (delay, category) pairs that break the band rule (check 1.8); 61-120 is not tested."""
    return checks.delay_band_mismatch(_wh(spark, raw_dir))


def missing_required_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows with NULL or blank nationality (2.3), gate number (4.2) or product category (5.3)."""
    return checks.missing_required_text(_wh(spark, raw_dir))


def age_birth_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Passengers whose age differs from completed years since birth at the run date (2.5)."""
    return checks.age_birth_mismatch(_wh(spark, raw_dir))


def gate_interval_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gate events outside their own open-close span, bounds inclusive (4.6)."""
    return checks.gate_interval_violations(_wh(spark, raw_dir))


def amount_tolerance_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales whose recomputed amount differs from the total by more than the tolerance (5.7)."""
    return checks.amount_tolerance_violations(_wh(spark, raw_dir))


def orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Child rows whose reference finds no parent (checks 6.1 to 6.6)."""
    return checks.orphan_references(_wh(spark, raw_dir))


def silver_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violation count of each of the 40 checks, 0 when none."""
    return _stored(spark, raw_dir, checks.silver_quality_report(_wh(spark, raw_dir)), "silver_quality_report")


def airline_delay_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of flights departing late (delay above 0) per airline."""
    return reports.airline_delay_rates(_wh(spark, raw_dir))


def route_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ticket revenue and flights per route."""
    return reports.route_revenue(_wh(spark, raw_dir))


def busiest_terminals_and_gates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flights and booked passengers per gate, with terminal subtotals and a grand total (one rollup)."""
    return reports.busiest_terminals_and_gates(_wh(spark, raw_dir))


def fullest_flights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flights whose recalculated load factor is among the ``top_n`` highest distinct values; ties kept."""
    return reports.fullest_flights(_wh(spark, raw_dir))


def trips_by_age_group(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings per age group."""
    return reports.trips_by_age_group(_wh(spark, raw_dir))


def travel_class_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings and share of all bookings per travel class."""
    return reports.travel_class_mix(_wh(spark, raw_dir))


def repeat_travelers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Passenger ids booked on more than one distinct flight."""
    return reports.repeat_travelers(_wh(spark, raw_dir))


def spend_by_nationality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Retail sales, total and mean spend per nationality and currency."""
    return reports.spend_by_nationality(_wh(spark, raw_dir))


def flight_bag_delay_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of bags delayed over 30 minutes per flight."""
    return reports.flight_bag_delay_rates(_wh(spark, raw_dir))


def bag_status_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bags per baggage status."""
    return reports.bag_status_mix(_wh(spark, raw_dir))


def route_baggage_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Total and mean baggage tons per route."""
    return reports.route_baggage_load(_wh(spark, raw_dir))


def gate_throughput(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Boarding-start events and passengers per terminal and gate."""
    return reports.gate_throughput(_wh(spark, raw_dir))


def gate_boarding_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean whole minutes from boarding start to actual departure per terminal and gate."""
    return reports.gate_boarding_times(_wh(spark, raw_dir))


def terminal_peak_hours(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each terminal's scheduled-departure hour with the most booked passengers; ties take the earliest hour."""
    return reports.terminal_peak_hours(_wh(spark, raw_dir))


def terminal_retail_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Retail sales and revenue per terminal and currency (terminal is a band of the total)."""
    return reports.terminal_retail_revenue(_wh(spark, raw_dir))


def product_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, units and sales per product category and currency."""
    return reports.product_performance(_wh(spark, raw_dir))


def flight_retail_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Retail revenue, distinct buyers and spend per buyer per flight and currency."""
    return reports.flight_retail_spend(_wh(spark, raw_dir))


def payment_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales and share per payment method (the method is a band of the total)."""
    return reports.payment_mix(_wh(spark, raw_dir))


def airline_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per airline: flights, delay rate, mean load factor, revenue, bags and mishandled share."""
    return analyses.airline_scorecard(_wh(spark, raw_dir))


def passenger_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per traveller id: bookings, distinct flights, bags, lost bags, INR purchases and spend."""
    return analyses.passenger_summary(_wh(spark, raw_dir))


def daily_operations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per calendar date: flights, cancellations, delays, bookings, check-ins, bags, sales and INR revenue."""
    return analyses.daily_operations(_wh(spark, raw_dir))


def route_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per route: flights, mean delay, on-time share, mean load factor, revenue and baggage tons."""
    return analyses.route_performance(_wh(spark, raw_dir))


def gate_overlaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of flights whose [boarding start, actual departure] spans overlap at the same gate."""
    return analyses.gate_overlaps(_wh(spark, raw_dir))


def aircraft_rotation_delays(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each leg with the same aircraft's previous leg, its delay and the turnaround minutes."""
    return analyses.aircraft_rotation_delays(_wh(spark, raw_dir))


def passenger_trip_sequence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each traveller's bookings in check-in order with the previous flight and hours since it."""
    return analyses.passenger_trip_sequence(_wh(spark, raw_dir))


def satisfaction_by_class_and_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings and mean satisfaction per travel class and flight delay category."""
    return analyses.satisfaction_by_class_and_delay(_wh(spark, raw_dir))


def no_show_rate_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings, no-shows and no-show rate per booking channel and travel class."""
    return analyses.no_show_rate_by_channel(_wh(spark, raw_dir))


def bag_mishandling_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bags, mishandled bags (lost in any case, or damaged) and their share per route."""
    return analyses.bag_mishandling_by_route(_wh(spark, raw_dir))


def column_value_domains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct raw values with row counts of the categorical columns of every feed."""
    return profiling.column_value_domains(_wh(spark, raw_dir))


def airline_code_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct (airline name, code) pairs, trimmed and upper-cased, with row counts and codes per name."""
    return profiling.airline_code_pairs(_wh(spark, raw_dir))


def padded_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw values with leading or trailing spaces in every column of every feed, with row counts."""
    return profiling.padded_values(_wh(spark, raw_dir))


def column_completeness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, non-NULL values and NULL-or-blank values of every raw column, one scan per feed."""
    return profiling.column_completeness(_wh(spark, raw_dir))


def key_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct child keys and whether a parent has an equal key."""
    return profiling.key_coverage(_wh(spark, raw_dir))


def delay_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late departures: recorded delay beside whole minutes from scheduled to actual departure."""
    return profiling.delay_reconciliation(_wh(spark, raw_dir))


def arrival_punctuality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flights per arrival label: early, late, on_time (same second) or unknown."""
    return profiling.arrival_punctuality(_wh(spark, raw_dir))


def weekday_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flights whose stated weekday or weekend flag contradicts the scheduled departure date."""
    return profiling.weekday_mismatch(_wh(spark, raw_dir))


def gate_event_id_prefix_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gate events whose id prefix (before the first '-') differs from their terminal."""
    return profiling.gate_event_id_prefix_mismatch(_wh(spark, raw_dir))


def duplicate_flight_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every flight row whose flight id (case-insensitive) is shared with another row."""
    return profiling.duplicate_flight_rows(_wh(spark, raw_dir))


def retail_amount_repair_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw unit price and total of each silver sale beside the repaired amounts."""
    return profiling.retail_amount_repair_preview(_wh(spark, raw_dir))


def passenger_age_repair_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings whose repaired age or age group differs from the raw text, beside the raw values."""
    return profiling.passenger_age_repair_preview(_wh(spark, raw_dir))


def baggage_time_repair_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw bag check-in, scan and load texts beside the parsed check-in and the rebuilt scan and load times."""
    return profiling.baggage_time_repair_preview(_wh(spark, raw_dir))


def delay_reason_decoding(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct raw delay reason of keyed flight rows with its decoded silver text and row count."""
    return profiling.delay_reason_decoding(_wh(spark, raw_dir))


def flight_repair_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flights whose booked passengers were capped or whose delay category was replaced, beside the raw text."""
    return profiling.flight_repair_preview(_wh(spark, raw_dir))


def gender_decoding(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct raw gender of keyed bookings with its decoded silver text and row count."""
    return profiling.gender_decoding(_wh(spark, raw_dir))


def international_route_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Route types recorded on international flights, with flight counts, to spot domestic labels."""
    return profiling.international_route_types(_wh(spark, raw_dir))


def approx_column_cardinality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, NULLs and estimated distinct raw values of every column of every feed, one scan per feed."""
    return estimates.approx_column_cardinality(_wh(spark, raw_dir))


def approx_passengers_per_flight(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bookings and estimated distinct passenger ids (case-insensitive) per flight."""
    return estimates.approx_passengers_per_flight(_wh(spark, raw_dir))


def delay_percentiles_by_airline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flights and approximate median, 90th and 99th percentile departure delay per airline."""
    return estimates.delay_percentiles_by_airline(_wh(spark, raw_dir))


def traveler_identity_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cluster id (smallest booking id) and cluster size for every booking."""
    return _stored(spark, raw_dir, identity.traveler_identity_clusters(_wh(spark, raw_dir)), "traveler_identity_clusters")


def silver_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows dropped by the silver builds, counted per table and reason; the rows are kept in a quarantine table."""
    return refresh.silver_rejects(_wh(spark, raw_dir), quarantine=os.path.join(tables_dir(spark, raw_dir), "silver_rejects.parquet"))


def load_bronze(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load the five feeds into bronze tables, replacing their contents, and count each table's rows."""
    return _load_bronze(spark, raw_dir, os.path.join(tables_dir(spark, raw_dir), "bronze"), as_of)


def warehouse_refresh(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Replace the stored bronze, silver and quality tables and the gold views; row counts per layer."""
    return refresh.warehouse_refresh(spark, raw_dir, os.path.join(tables_dir(spark, raw_dir), "warehouse"), as_of)


def feed_stream_ingest(spark: SparkSession, raw_dir: str, work_dir: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stream every feed's files into bronze tables with exactly-once appends; rows per table.

    Like the other streams, it goes on where it stopped if ``work_dir`` names the folder of an earlier run.
    """
    work = work_dir or scratch_dir(spark, "stream-ingest")
    return _ingest.feed_stream_ingest(
        spark, raw_dir, os.path.join(work, "bronze"), os.path.join(work, "checkpoints"), as_of
    )


def gate_event_stream_dedup(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream gate events and keep the first arrival of each event id."""
    work = work_dir or scratch_dir(spark, "gate-dedup")
    return _gate_streams.gate_event_stream_dedup(
        spark, raw_dir, os.path.join(work, "out"), os.path.join(work, "checkpoint")
    )


def gate_event_stream_windows(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream gate events into 15-minute per-gate event and passenger counts, late events included."""
    work = work_dir or scratch_dir(spark, "gate-windows")
    return _gate_streams.gate_event_stream_windows(
        spark, raw_dir, os.path.join(work, "out"), os.path.join(work, "checkpoint")
    )


def retail_stream_revenue(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream sales into hourly revenue per terminal and currency, late sales included."""
    work = work_dir or scratch_dir(spark, "retail-revenue")
    return _retail_stream.retail_stream_revenue(
        spark, raw_dir, os.path.join(work, "out"), os.path.join(work, "checkpoint")
    )


def load_bronze_csv(spark: SparkSession, csv_dir: str, as_of: str = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Load the feeds' CSV files into bronze tables, replacing their contents, and report control totals per column."""
    bronze = target or os.path.join(tables_dir(spark, csv_dir), "bronze")
    _load_bronze(spark, csv_dir, bronze, as_of, "csv")
    return control_totals(spark, bronze)


def raw_feed_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated keys and impossible dates, times and counts in the raw feeds, with row counts."""
    return _stored(spark, raw_dir, inspections.raw_feed_violations(_wh(spark, raw_dir)), "raw_feed_violations")


def quarantine_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows that the silver builds drop, each with its table and reason."""
    return inspections.quarantine_rows(_wh(spark, raw_dir))


def child_passengers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Child bookings with stated and repaired ages."""
    return inspections.child_passengers(_wh(spark, raw_dir))


def delayed_flight_details(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delayed flights with the source's delay category beside the recomputed one."""
    return inspections.delayed_flight_details(_wh(spark, raw_dir))


def gate_turnaround_by_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean minutes between consecutive departures per gate."""
    return analyses.gate_turnaround_by_gate(_wh(spark, raw_dir))


def gate_event_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each flight's gate events in time order, with the previous event's time."""
    return analyses.gate_event_timeline(_wh(spark, raw_dir))


def unaccompanied_bags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bags loaded on a flight that their owner did not board."""
    return analyses.unaccompanied_bags(_wh(spark, raw_dir))
