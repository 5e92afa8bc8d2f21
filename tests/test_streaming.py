"""Streaming jobs: first-arrival dedup, late data, and restarts without loss or repeats."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rawdata import write_feeds
from tarmac.plans.silver import clean_gate_events
from tarmac.sources.readers import read_feed
from tarmac.sources.bronze import bronze_path
from tarmac.sources.feeds import feed
from tarmac.streaming import gate_events, ingest, retail


def _split_feed(src_dir: str, name: str, parts: int) -> list[str]:
    """Copy one feed into ``parts`` files written in order (so arrival order is file order)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix="tarmac-test-stream-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}_part{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        paths.append(path)
    return paths


def _hide(paths):
    """Move files out of the watched folder so they can 'arrive' later."""
    hidden = tempfile.mkdtemp(prefix="tarmac-test-later-")
    moved = []
    for p in paths:
        target = os.path.join(hidden, os.path.basename(p))
        os.rename(p, target)
        moved.append((target, p))
    return moved


def _arrive(moved):
    for src, dst in moved:
        stat = os.stat(src)
        os.rename(src, dst)
        os.utime(dst, (stat.st_atime, stat.st_mtime))


def test_dedup_keeps_first_arrival(spark, sf001):
    raw = pq.read_table(os.path.join(sf001, "ops_gate_events.parquet")).to_pylist()
    first = {}
    for r in raw:
        gid = r["gate_event_id"]
        if gid is None or gid == "\\N" or gid.strip(" ") == "":
            continue
        first.setdefault(gid.strip(" ").upper(), r)
    work = tempfile.mkdtemp(prefix="tarmac-test-dedup-")
    paths = _split_feed(sf001, "ops_gate_events", 3)
    later = _hide(paths[1:])
    folder = os.path.dirname(paths[0])
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    gate_events.gate_event_stream_dedup(spark, folder, out, ckpt)
    _arrive(later)
    got = gate_events.gate_event_stream_dedup(spark, folder, out, ckpt).collect()
    assert len(got) == len(first)
    for row in got:
        src = first[row.gate_event_id.upper()]
        assert row.staff_id == (None if src["staff_id"] in (None, "\\N") else src["staff_id"].strip(" "))
        assert row.flight_id == (None if src["flight_id"] in (None, "\\N") else src["flight_id"].strip(" "))


def test_dedup_keeps_no_state_per_id_and_replays_a_stopped_batch(spark, tmp_path):
    events = [{"gate_event_id": x, "staff_id": s} for x, s in (("a", "1"), ("B", "2"), (" A", "3"))]
    folder, out, ckpt = write_feeds({"ops_gate_events": events}), str(tmp_path / "out"), str(tmp_path / "ckpt")
    want = [("B", "2"), ("a", "1")]
    query = gate_events.run_gate_event_dedup(spark, folder, out, ckpt)
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    os.remove(os.path.join(ckpt, "commits", "0"))  # as if the stop came before the batch was noted as done
    crc = os.path.join(ckpt, "commits", ".0.crc")
    if os.path.exists(crc):
        os.remove(crc)
    rows = gate_events.gate_event_stream_dedup(spark, folder, out, ckpt)
    assert rows.columns == list(gate_events.GATE_EVENT_COLUMNS)
    assert sorted((r.gate_event_id, r.staff_id) for r in rows.collect()) == want


def _raw_parts(spark, folder, name):
    return read_feed(spark, os.path.join(folder, f"{name}_part*.parquet"), name)


def _batch_windows(spark, folder):
    g = clean_gate_events(_raw_parts(spark, folder, "ops_gate_events")).where(F.col("event_timestamp").isNotNull())
    start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("event_timestamp").cast("timestamp")) / 900) * 900)
    return g.groupBy(F.upper("terminal"), F.upper("gate_number"), start.cast("timestamp_ntz").alias("w")).agg(
        F.min("terminal"), F.min("gate_number"), F.count(F.lit(1)), F.sum("passenger_count").cast("bigint")
    ).select(*[F.col(c) for c in ["min(terminal)", "min(gate_number)", "w", "count(1)",
                                  "CAST(sum(passenger_count) AS BIGINT)"]])


def test_windows_with_late_files_and_restart_equal_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="tarmac-test-windows-")
    paths = _split_feed(sf001, "ops_gate_events", 4)
    folder = os.path.dirname(paths[0])
    later = _hide(paths[2:])
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    gate_events.gate_event_stream_windows(spark, folder, out, ckpt)
    gate_events.gate_event_stream_windows(spark, folder, out, ckpt)  # restart with nothing new
    _arrive(later)
    got = gate_events.gate_event_stream_windows(spark, folder, out, ckpt)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = _batch_windows(spark, folder)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_retail_revenue_restart_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="tarmac-test-retail-")
    paths = _split_feed(sf001, "ret_retail_transactions", 3)
    folder = os.path.dirname(paths[0])
    later = _hide(paths[1:])
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    retail.retail_stream_revenue(spark, folder, out, ckpt)
    _arrive(later)
    got = retail.retail_stream_revenue(spark, folder, out, ckpt)
    sales = retail.countable_sales(_raw_parts(spark, folder, "ret_retail_transactions"))
    want = sales.groupBy(
        "terminal", "currency", F.date_trunc("hour", "transaction_timestamp").cast("timestamp_ntz").alias("h")
    ).agg(F.count(F.lit(1)), F.sum("total_amount").cast("decimal(22,2)"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_ingest_restart_neither_loses_nor_repeats(spark, sf001):
    work = tempfile.mkdtemp(prefix="tarmac-test-ingest-")
    paths = _split_feed(sf001, "ops_flights", 3)
    folder = os.path.dirname(paths[0])
    later = _hide(paths[1:])
    bronze, ckpt = os.path.join(work, "bronze"), os.path.join(work, "ckpt")
    ingest.start_feed_ingest(spark, folder, bronze, ckpt, "ops_flights").awaitTermination()
    ingest.start_feed_ingest(spark, folder, bronze, ckpt, "ops_flights").awaitTermination()
    _arrive(later)
    ingest.start_feed_ingest(spark, folder, bronze, ckpt, "ops_flights").awaitTermination()
    stored = spark.read.parquet(bronze_path(bronze, "ops_flights"))
    source = _raw_parts(spark, folder, "ops_flights")
    assert stored.count() == source.count()
    cols = source.columns
    diff = stored.select(*cols).exceptAll(_raw_parts(spark, folder, "ops_flights").select(*cols))
    assert diff.count() == 0


def test_one_far_future_event_loses_nothing_and_folders_stream_like_files(spark, tmp_path):
    """Made-up events in a feed stored as a folder of part files."""
    columns = feed("ops_gate_events").file_schema.fieldNames()

    def arrive(rows):
        values = [tuple(r.get(c) for c in columns) for r in rows]
        spark.createDataFrame(values, feed("ops_gate_events").file_schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw/ops_gate_events.parquet")

    event = {"flight_id": "BL-1", "terminal": "T1", "gate_number": "A1", "event_type": "Boarding Start", "passenger_count": "5"}
    arrive([event | {"gate_event_id": "T1-R01-1", "event_timestamp": "2099-01-01 00:00:00"}])
    args = spark, f"{tmp_path}/raw", f"{tmp_path}/out", f"{tmp_path}/ckpt"
    gate_events.gate_event_stream_windows(*args)
    arrive([event | {"gate_event_id": f"T1-R01-{i}", "event_timestamp": "2025-01-01 10:05:00"} for i in range(2, 5)])
    counted = {str(r.window_start): (r.events, r.passengers) for r in gate_events.gate_event_stream_windows(*args).collect()}
    assert counted == {"2099-01-01 00:00:00": (1, 5), "2025-01-01 10:00:00": (3, 15)}
