"""Approximate profiles stay within their error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from tarmac import catalog
from tarmac.functions import fold
from tarmac.plans.warehouse import Warehouse


def test_passengers_per_flight_within_bounds(spark, sf001):
    approx = {r.flight_number: r for r in catalog.approx_passengers_per_flight(spark, sf001).collect()}
    p = Warehouse.open(spark, sf001).passengers
    exact = p.groupBy(fold(F.col("flight_number")).alias("k")).agg(
        F.min("flight_number").alias("flight_number"), F.count(F.lit(1)).alias("bookings"),
        F.countDistinct(fold(F.col("passenger_id"))).alias("n"),
    ).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[r.flight_number]
        assert a.bookings == r.bookings
        if r.n <= 100:
            assert a.approx_passengers == r.n
        else:
            assert abs(a.approx_passengers - r.n) <= 0.05 * r.n


def test_column_cardinality_within_bounds(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    got = {(r.table_name, r.column_name): r for r in catalog.approx_column_cardinality(spark, sf001).collect()}
    raw = wh.raw("ops_flights")
    exact = raw.agg(*[F.countDistinct(c).alias(c) for c in raw.columns]).first().asDict()
    nulls = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns]).first().asDict()
    rows = raw.count()
    for col, n in exact.items():
        r = got[("ops_flights", col)]
        assert r.total_rows == rows and r.nulls == nulls[col]
        assert r.approx_distinct == n if n <= 100 else abs(r.approx_distinct - n) <= 0.05 * n


def test_delay_percentiles_rank_error(spark, sf001):
    f = Warehouse.open(spark, sf001).flights.where(F.col("departure_delay_minutes").isNotNull())
    groups = f.groupBy(fold(F.col("airline_name")).alias("k")).agg(
        F.min("airline_name").alias("airline_name"), F.sort_array(F.collect_list("departure_delay_minutes")).alias("d")
    ).collect()
    got = {r.airline_name: r for r in catalog.delay_percentiles_by_airline(spark, sf001).collect()}
    for g in groups:
        r = got[g.airline_name]
        n = len(g.d)
        assert r.flights == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(g.d) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
