"""Reviews of what the warehouse made of the feeds: value by value in silver, and view by view in gold."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import fold
from tarmac.operators.rules import union_all
from tarmac.plans import silver as S
from tarmac.plans.refresh import gold_views
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.tables import replace_table, tables_dir

#: Columns whose values the silver builds cap, decode or derive.
CHANGED_COLUMNS = {
    "ops_flights": ("origin_airport", "destination_airport", "booked_passengers", "load_factor_percentage", "delay_category"),
    "pax_passengers": ("gender", "satisfaction_score", "booking_channel"),
    "ops_gate_events": ("event_type",),
    "ret_retail_transactions": (
        "store_category", "product_category", "payment_method", "currency", "loyalty_points_earned", "terminal", "store_location", "duty_free_flag",
    ),
}
#: Per gold view: the columns that should tell its rows apart, a measure, and the silver table that holds the measure.
GOLD_GRAIN = {
    "dim_flights": (("flight_id",), "ticket_revenue", "ops_flights"),
    "dim_passengers": (("passenger_id",), "satisfaction_score", "pax_passengers"),
    "fact_flight_operations": (("flight_id",), "ticket_revenue", "ops_flights"),
    "fact_passenger_journey": (("passenger_id", "flight_number"), "baggage_count", "pax_passengers"),
    "fact_baggage_performance": (("baggage_tag_number",), "baggage_weight_kg", "ops_baggage"),
    "fact_retail_sales": (("transaction_id",), "total_amount", "ret_retail_transactions"),
}


def silver_value_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each pair of raw text and silver value of the changed columns, with its silver rows; unchanged values too."""
    wh = Warehouse.open(spark, raw_dir)
    raw = {
        "ops_flights": lambda columns: S.clean_flights(wh.raw("ops_flights"), columns),
        "pax_passengers": lambda columns: S.clean_passengers(wh.raw("pax_passengers"), wh.as_of, columns),
        "ops_gate_events": lambda columns: S.clean_gate_events(wh.raw("ops_gate_events"), tuple(F.col(x).alias(S.RAW_PREFIX + x) for x in columns)),
        "ret_retail_transactions": lambda columns: S.clean_retail(wh.raw("ret_retail_transactions"), wh.passengers, wh.flights, columns),
    }
    frames = []
    for name, columns in CHANGED_COLUMNS.items():
        pairs = F.array(*[F.struct(F.lit(x).alias("column_name"), F.col(S.RAW_PREFIX + x).alias("raw_value"), F.col(x).cast("string").alias("silver_value")) for x in columns])
        counted = raw[name](columns).select(F.explode(pairs).alias("p")).groupBy("p.column_name", "p.raw_value", "p.silver_value").agg(F.count("*").alias("value_rows"))
        frames.append(counted.select(F.lit(name).alias("table_name"), "column_name", "raw_value", "silver_value", "value_rows"))
    return union_all(frames)


def gold_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per gold view: rows beyond its grain, missing keys, and a total beside silver's. The report is kept as a table."""
    silver = {name: df for name, df in Warehouse.open(spark, raw_dir).build_all().items()}
    views, totals = [], []
    for name, df in gold_views(silver).items():
        grain, measure, source = GOLD_GRAIN[name]
        missing = {key: F.count_if(F.col(key).isNull()) if key in df.columns else F.lit(None).cast("long") for key in ("flight_key", "passenger_key")}
        figures = [F.count("*").alias("n"), *[figure.alias(key) for key, figure in missing.items()], _total(measure).alias("total")]
        groups = df.groupBy(*[fold(F.col(g)).alias(f"g{i}") for i, g in enumerate(grain)]).agg(*figures)
        views.append(groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("view_rows"), F.count("*").alias("grain_values"),
            *[(F.coalesce(F.sum(key), F.lit(0)) if key in df.columns else F.lit(None).cast("long")).alias(key) for key in missing], _total("total").alias("view_total"),
        ).withColumn("view_name", F.lit(name)))
        totals.append(silver[source].agg(_total(measure).alias("silver_total")).withColumn("view_name", F.lit(name)))
    report = union_all(views).join(union_all(totals), "view_name").select(
        "view_name", "view_rows", "grain_values", (F.col("view_rows") - F.col("grain_values")).alias("surplus_rows"),
        F.col("flight_key").alias("missing_flight_keys"), F.col("passenger_key").alias("missing_passenger_keys"), "view_total", "silver_total",
    )
    return replace_table(report, os.path.join(tables_dir(spark, raw_dir), "gold_quality_report.parquet"))


def _total(measure: str):
    """A column's sum, 0 without values."""
    return F.coalesce(F.sum(F.col(measure).cast("decimal(28,4)")), F.lit(0)).cast("decimal(38,4)")
