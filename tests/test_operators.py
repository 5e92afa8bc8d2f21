"""Table-level operators and the CSV reader."""

import csv
import os
import tempfile

from tarmac.operators import cleanse
from tarmac.sources.feeds import FEEDS
from tarmac.sources.readers import read_feed


def test_keep_referenced_ignores_case_only(spark):
    child = spark.createDataFrame([("a",), ("A",), (" a",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), (None,)], "p string")
    assert [r.k for r in cleanse.keep_referenced(child, [("k", parent, "p")]).collect()] == ["a", "A"]


def test_csv_feed_round_trip(spark, sf001):
    """Writing a feed as CSV (quotes, doubled quotes, NULL marker) and reading it back gives the same rows."""
    f = FEEDS["ops_flights"]
    rows = [list(r) for r in read_feed(spark, os.path.join(sf001, "ops_flights.parquet"), f).collect()]
    rows.append(["Q-1", 'Air "Quoted", Ltd'] + [None] * (len(f.columns) - 2))
    rows.append(["Q-2", ""] + [None] * (len(f.columns) - 2))
    folder = tempfile.mkdtemp(prefix="tarmac-test-csv-")
    path = os.path.join(folder, "ops_flights.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(f.columns)
        for r in rows:
            w.writerow(["\\N" if v is None else v for v in r])
    back = read_feed(spark, path, f, fmt="csv")
    got = sorted((tuple(r) for r in back.collect()), key=str)
    assert got == sorted((tuple(r) for r in rows), key=str)
