"""Silver tables that a report needs are built side by side, and their shared values are parsed once."""

import threading

import pytest

from rawdata import write_feeds
from tarmac.plans import analyses, checks
from tarmac.plans.silver import clean_sales
from tarmac.plans.warehouse import Warehouse


@pytest.mark.parametrize("report, together", [(analyses.daily_operations, 3), (checks.orphan_references, 4)])
def test_independent_tables_are_built_at_the_same_time(spark, monkeypatch, report, together):
    wh, meeting, build = Warehouse(spark, write_feeds({})), threading.Barrier(together, timeout=20), Warehouse._build_silver

    def meet(self, name):
        if name != "ret_retail_transactions":
            meeting.wait()
        return build(self, name)

    monkeypatch.setattr(Warehouse, "_build_silver", meet)
    assert report(wh).collect() == []


def test_a_total_is_parsed_once(spark):
    sales = spark.read.parquet(f"{write_feeds({})}/ret_retail_transactions.parquet")
    plan = clean_sales(sales)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(") <= 3  # total, unit price and time of the sale
