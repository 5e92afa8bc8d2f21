"""Silver tables kept current as feeds arrive in batches, without reading earlier raw rows again.

A batch's rows are cleaned and stored in folders of that batch. The batch
becomes visible in all tables at once when it is marked as finished. One that
stopped midway has no mark: its folders are written anew by the next run.

A sale enters silver only if its passport and flight are known. Others wait,
with a note of which of the two is known already, so that later batches check
them against new bookings and flights only.
"""

from __future__ import annotations

import os
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import DEFAULT_AS_OF, DEFAULT_SEED
from tarmac.functions import fold
from tarmac.operators.cleanse import require_key
from tarmac.operators.rules import union_all
from tarmac.plans import silver as S
from tarmac.session import Scratch
from tarmac.sources.feeds import FEEDS
from tarmac.sources.files import create_marker, names_in

#: What a sale refers to: its column, the parent's feed and column, and the note that the parent is known.
PARENTS = (
    ("passenger_passport_number", "pax_passengers", "passenger_passport_number", "__passport_known"),
    ("flight_number", "ops_flights", "flight_id", "__flight_known"),
)
_SALES = "ret_retail_transactions"


class SilverUpkeep:
    """The silver tables in one folder and the batches they hold. One writer at a time; readers may come at any time."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, seed: int = DEFAULT_SEED):
        self._spark, self._root, self._as_of, self._seed = spark, root, as_of, seed

    def finished(self) -> list[str]:
        """Names of the batches that the tables hold, in order."""
        return [unquote(mark.split("-", 1)[1]) for mark in names_in(self._spark, os.path.join(self._root, "finished"))]

    def table(self, name: str) -> DataFrame:
        """A silver table, named as its feed, with the rows of all finished batches."""
        return self._upto(name, len(self.finished()))

    def add_batch(self, batch: str, feeds: dict[str, DataFrame]) -> None:
        """Take in a batch: raw rows by feed, any feed may be missing. A batch that is finished already changes nothing."""
        done = self.finished()
        if batch in done:
            return
        number = len(done) + 1
        cleaned = {
            "ops_flights": lambda raw: S.clean_flights(raw),
            "pax_passengers": lambda raw: S.clean_passengers(raw, self._as_of),
            "ops_baggage": lambda raw: S.clean_baggage(raw, self._as_of, self._seed),
            "ops_gate_events": lambda raw: S.clean_gate_events(raw),
        }
        raw = {name: feeds[name] if name in feeds else self._spark.createDataFrame([], f.schema) for name, f in FEEDS.items()}
        for name, clean in cleaned.items():
            self._store(name, number, clean(raw[name]))
        self._admit_sales(number, raw[_SALES])
        create_marker(self._spark, os.path.join(self._root, "finished", f"{number:09d}-{quote(batch, safe='')}"))

    def _folder(self, name: str) -> str:
        return os.path.join(self._root, "silver", name)

    def _upto(self, name: str, number: int) -> DataFrame:
        return self._spark.read.parquet(self._folder(name)).where(F.col("batch") <= number).drop("batch")

    def _store(self, name: str, number: int, cleaned: DataFrame) -> None:
        """Write a batch's rows, with ids that follow on from the earlier batches'."""
        before = self._upto(name, number - 1).count() if number > 1 else 0  # from the files' footers
        numbered = S.with_ids(cleaned, FEEDS[name].key, self._as_of, f"batch-{name}")
        numbered.withColumn("id", F.col("id") + before).write.mode("overwrite").parquet(os.path.join(self._folder(name), f"batch={number}"))

    def _admit_sales(self, number: int, raw: DataFrame) -> None:
        """Store the sales whose parents are both known, new or waiting, and keep the others waiting."""
        scratch = Scratch(self._spark)
        sales = require_key(raw, FEEDS[_SALES].key).select(*FEEDS[_SALES].columns, *[F.lit(False).alias(note) for *_, note in PARENTS])
        for column, parent, key, note in PARENTS:
            sales = _note_known(sales, column, self._upto(parent, number), key, note)
        if number > 1:
            waiting = self._spark.read.schema(sales.schema).parquet(self._waiting(number - 1))
            for column, parent, key, note in PARENTS:
                waiting = _note_known(waiting, column, self._spark.read.parquet(os.path.join(self._folder(parent), f"batch={number}")), key, note)
            sales = union_all([sales, waiting])
        sales = scratch.store(sales, "sales")
        known = F.col(PARENTS[0][3]) & F.col(PARENTS[1][3])
        self._store(_SALES, number, S.clean_sales(sales.where(known)))
        sales.where(~known).write.mode("overwrite").parquet(self._waiting(number))
        scratch.drop(sales)

    def _waiting(self, number: int) -> str:
        """Sales that wait after a batch. Two folders take turns, so a batch that stops leaves those before it."""
        return os.path.join(self._root, "waiting", str(number % 2))


def _note_known(sales: DataFrame, column: str, parents: DataFrame, key: str, note: str) -> DataFrame:
    """Set ``note`` where a parent has the same key in any case."""
    keys = parents.select(fold(key).alias("__key")).where("__key IS NOT NULL").distinct().withColumn("__found", F.lit(True))
    known: Column = F.col(note) | F.coalesce("__found", F.lit(False))
    return sales.join(keys, fold(sales[column]) == keys["__key"], "left").withColumn(note, known).select(sales.columns)


def describe_upkeep(upkeep: SilverUpkeep, feeds: dict[str, DataFrame]) -> DataFrame:
    """Per silver table: rows, distinct keys in any case, and how many of the feed's rows are rejected or wait."""
    reports = []
    for name, raw in feeds.items():
        keys = upkeep.table(name).groupBy(fold(FEEDS[name].key)).agg(F.count("*").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.count("*").alias("distinct_keys"))
        reports.append(keys.select(
            F.lit(name).alias("table_name"), "row_count", "distinct_keys", (F.lit(raw.count()) - F.col("row_count")).alias("waiting_or_rejected")
        ))
    return union_all(reports)
