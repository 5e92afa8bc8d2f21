"""Bronze loads and the full refresh: lineage columns, whole replacement, identical reruns."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tarmac import catalog
from tarmac.sources.bronze import bronze_path, load_bronze
from tarmac.sources.feeds import FEEDS


def test_bronze_lineage_and_rerun(spark, sf001):
    target = tempfile.mkdtemp(prefix="tarmac-test-bronze-")
    counts = {r.table_name: r.row_count for r in load_bronze(spark, sf001, target).collect()}
    again = {r.table_name: r.row_count for r in load_bronze(spark, sf001, target).collect()}
    assert counts == again
    for name, f in FEEDS.items():
        df = spark.read.parquet(bronze_path(target, name))
        assert df.columns == list(f.columns) + ["dwh_source_system", "dwh_load_date", "dwh_batch_id", "dwh_file_name"]
        assert df.count() == spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).count() == counts[name]
        row = df.select("dwh_source_system", "dwh_load_date", "dwh_batch_id", "dwh_file_name").distinct().collect()
        assert len(row) == 1
        assert row[0].dwh_source_system == f.source_system
        assert row[0].dwh_load_date == dt.datetime(2025, 6, 30)
        assert row[0].dwh_batch_id == "batch_20250630_000000"
        assert row[0].dwh_file_name == f"{name}.parquet"
    assert "trailing_field" not in spark.read.parquet(bronze_path(target, "ops_baggage")).columns
    assert spark.read.parquet(bronze_path(target, "ops_flights")).where(F.col("flight_id") == "\\N").count() == 0


def test_a_changed_feed_changes_the_next_result(spark, sf001, tmp_path):
    for name in ("ops_flights", "pax_passengers", "ops_baggage", "ops_gate_events", "ret_retail_transactions"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(60).write.parquet(f"{tmp_path}/{name}.parquet")
    before = catalog.silver_flights(spark, str(tmp_path)).count()
    spark.read.parquet(f"{sf001}/ops_flights.parquet").limit(10).write.mode("overwrite").parquet(f"{tmp_path}/ops_flights.parquet")
    assert catalog.silver_flights(spark, str(tmp_path)).count() <= 10 < before
