"""Tables that outlast a run: batches, versions, and feeds without repeated rows."""

import random

import pytest

from rawdata import write_feeds
from tarmac import catalog
from tarmac.plans import silver as S
from tarmac.plans.upkeep import SilverUpkeep, describe_upkeep
from tarmac.plans.warehouse import SILVER_TABLES, Warehouse
from tarmac.sources.feeds import FEEDS
from tarmac.sources.readers import read_raw
from tarmac.sources.tables import tables_dir


def rows_of(df):
    return sorted((tuple(r) for r in df.drop("id").collect()), key=repr)


def cut(df, seed, parts):
    """A feed's rows in random batches."""
    rows, rng = df.collect(), random.Random(seed)
    picks = [rng.randrange(parts) for _ in rows]
    return [df.sparkSession.createDataFrame([r for r, p in zip(rows, picks) if p == i], df.schema) for i in range(parts)]


def test_any_cut_gives_the_full_build(spark, odd_dir, tmp_path):
    wh = Warehouse.open(spark, odd_dir)
    feeds = {name: read_raw(spark, odd_dir, name) for name in FEEDS}
    cuts = {name: cut(df, i, 3) for i, (name, df) in enumerate(feeds.items())}
    upkeep = SilverUpkeep(spark, str(tmp_path))
    for i in range(3):
        upkeep.add_batch(f"b/{i}", {name: parts[i] for name, parts in cuts.items()})
        upkeep.add_batch("b/0", {name: parts[0] for name, parts in cuts.items()})
    assert upkeep.finished() == ["b/0", "b/1", "b/2"]
    for name in SILVER_TABLES:
        table = upkeep.table(name)
        assert table.columns == wh.silver(name).columns and rows_of(table) == rows_of(wh.silver(name)), name
        assert table.select("id").distinct().count() == table.count()
    report = {r.table_name: r for r in describe_upkeep(upkeep, feeds).collect()}
    assert all(r.row_count + r.waiting_or_rejected == feeds[name].count() for name, r in report.items())


def test_a_sale_waits_for_both_parents_and_survives_a_stop(spark, tmp_path, monkeypatch):
    feeds = {
        "ops_flights": [{"flight_id": "F1"}], "pax_passengers": [{"passenger_id": "P", "passenger_passport_number": "pp"}],
        "ret_retail_transactions": [{"transaction_id": t, "flight_number": f, "passenger_passport_number": "PP", "total_amount": "5"} for t, f in (("s1", "f1"), ("s2", "F2"), (" ", "F1"))],
    }
    folder = write_feeds(feeds)
    raw = {name: read_raw(spark, folder, name) for name in feeds}
    upkeep = SilverUpkeep(spark, str(tmp_path))

    def sales():
        return sorted(r.transaction_id for r in upkeep.table("ret_retail_transactions").collect())

    upkeep.add_batch("sales", {"ret_retail_transactions": raw["ret_retail_transactions"]})
    upkeep.add_batch("flights", {"ops_flights": raw["ops_flights"]})
    assert sales() == []
    with monkeypatch.context() as broken:
        broken.setattr(S, "clean_sales", lambda sales: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.add_batch("passengers", {"pax_passengers": raw["pax_passengers"]})
    assert upkeep.finished() == ["sales", "flights"] and upkeep.table("pax_passengers").count() == 0
    upkeep = SilverUpkeep(spark, str(tmp_path))
    upkeep.add_batch("passengers", {"pax_passengers": raw["pax_passengers"]})
    assert sales() == ["s1"] and upkeep.table("pax_passengers").count() == 1
    upkeep.add_batch("nothing", {})
    assert sales() == ["s1"] and len(upkeep.finished()) == 4


def test_another_session_reads_what_a_second_run_replaced(spark, odd_dir):
    for _ in range(2):
        catalog.load_bronze(spark, odd_dir)
        silver, report = catalog.silver_flights(spark, odd_dir), catalog.silver_quality_report(spark, odd_dir)
    folder, other = tables_dir(spark, odd_dir), spark.newSession()
    assert other.read.parquet(f"{folder}/silver_flights.parquet").count() == silver.count() == Warehouse.open(spark, odd_dir).flights.count()
    assert other.read.parquet(f"{folder}/silver_quality_report.parquet").count() == report.count() == 40
    assert other.read.parquet(f"{folder}/bronze/ops_flights.parquet").count() == read_raw(spark, odd_dir, "ops_flights").count()


def test_a_stream_goes_on_in_its_work_folder(spark, odd_dir, tmp_path):
    first = sorted(map(tuple, catalog.feed_stream_ingest(spark, odd_dir, str(tmp_path)).collect()))
    assert sorted(map(tuple, catalog.feed_stream_ingest(spark, odd_dir, str(tmp_path)).collect())) == first
