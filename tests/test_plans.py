"""Physical plans stay JVM-side and never pair rows without a join key."""

import pytest

from tarmac import catalog
from tarmac.plans.oracle import oracle_queries

# Queries that store tables or run streams as part of building their result.
SIDE_EFFECTS = {"load_bronze", "warehouse_refresh", "feed_stream_ingest", "silver_rejects",
                "gate_event_stream_dedup", "gate_event_stream_windows", "retail_stream_revenue"}
BATCH = sorted(set(oracle_queries()) - SIDE_EFFECTS | {"traveler_identity_clusters", "approx_column_cardinality",
                                                      "approx_passengers_per_flight", "delay_percentiles_by_airline"})
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", BATCH)
def test_plan_is_jvm_side_and_keyed(spark, sf001, name):
    plan = getattr(catalog, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plan contains {op}"


def test_filters_reach_the_silver_scan(spark, sf001):
    plan = catalog.delay_reconciliation(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(departure_delay_minutes,0)" in plan
