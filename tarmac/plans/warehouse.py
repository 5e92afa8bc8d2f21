"""The warehouse: raw feeds in one folder, silver tables built once per session.

A :class:`Warehouse` names where the five raw feeds live and the run's
parameters (``as_of`` timestamp and hash ``seed``). Silver tables are built
on first use and stored once in the shared scratch folder, so the gold views,
checks and reports that read them do not parse text again.
"""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tarmac import DEFAULT_AS_OF, DEFAULT_SEED
from tarmac.plans import silver as S
from tarmac.sources.feeds import FEEDS
from tarmac.sources.readers import feed_path, feed_state, read_delivered, read_raw

# Raw texts kept beside the silver rows for the repair previews.
FLIGHT_RAW_TEXT = ("delay_category",)
PASSENGER_RAW_TEXT = ("passenger_age", "age_group", "unaccompanied_minor_flag")
RETAIL_RAW_TEXT = ("unit_price", "total_amount")
BAGGAGE_RAW_TEXT = ("checkin_time", "baggage_scan_time", "baggage_loaded_time")

SILVER_TABLES = ("ops_flights", "pax_passengers", "ops_baggage", "ops_gate_events", "ret_retail_transactions")


class Warehouse:
    _open: dict[tuple, "Warehouse"] = {}
    _lock = threading.Lock()

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        as_of: str = DEFAULT_AS_OF,
        seed: int = DEFAULT_SEED,
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.as_of = as_of
        self.seed = seed
        self.fmt = fmt
        #: Lasting copies written from this warehouse, by table name.
        self.stored: dict[str, DataFrame] = {}
        self._silver: dict[str, DataFrame] = {}
        self._silver_public: dict[str, DataFrame] = {}
        self._raw: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        raw_dir: str,
        as_of: str = DEFAULT_AS_OF,
        seed: int = DEFAULT_SEED,
        fmt: str = "parquet",
    ) -> "Warehouse":
        """The session's warehouse for this folder and parameters, reusing silver tables built since the feeds last changed."""
        key = (spark.sparkContext.applicationId, os.path.abspath(raw_dir), feed_state(spark, raw_dir, fmt), as_of, seed, fmt)
        with cls._lock:
            wh = cls._open.get(key)
            if wh is None or wh.spark is not spark:
                wh = cls(spark, raw_dir, as_of, seed, fmt)
                cls._open[key] = wh
            return wh

    @classmethod
    def register(cls, wh: "Warehouse") -> None:
        """Make ``wh`` the session's warehouse for its folder and parameters."""
        key = (wh.spark.sparkContext.applicationId, os.path.abspath(wh.raw_dir), feed_state(wh.spark, wh.raw_dir, wh.fmt), wh.as_of, wh.seed, wh.fmt)
        with cls._lock:
            cls._open[key] = wh

    @classmethod
    def from_silver(
        cls, spark: SparkSession, raw_dir: str, tables: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF,
        seed: int = DEFAULT_SEED,
    ) -> "Warehouse":
        """A warehouse over silver tables that are already stored."""
        wh = cls(spark, raw_dir, as_of, seed, "parquet")
        wh._silver.update(tables)
        return wh

    def raw(self, name: str) -> DataFrame:
        """Feed ``name`` as bronze text: every row and column, the NULL marker read as NULL."""
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.raw_dir, name, self.fmt)
        return self._raw[name]

    def delivered(self, name: str) -> DataFrame:
        """Feed ``name`` exactly as delivered: every field of the file, the NULL marker kept as text."""
        return read_delivered(self.spark, feed_path(self.raw_dir, FEEDS[name], self.fmt), FEEDS[name], self.fmt)

    def silver(self, name: str) -> DataFrame:
        """Silver table ``name`` (the feed's name), built once and then reused."""
        if name not in self._silver_public:
            full = self.silver_with_raw(name)
            self._silver_public[name] = full.select(*[c for c in full.columns if not c.startswith(S.RAW_PREFIX)])
        return self._silver_public[name]

    def silver_with_raw(self, name: str) -> DataFrame:
        """Silver table ``name`` plus the raw text of repaired columns, as ``__raw_*`` columns."""
        with self._build_lock(name):
            if name not in self._silver:
                self._silver[name] = self._build_silver(name)
        return self._silver[name]

    def _build_lock(self, name: str) -> threading.Lock:
        with Warehouse._lock:
            return self._locks.setdefault(name, threading.Lock())

    def _build_silver(self, name: str) -> DataFrame:
        if name == "ops_flights":
            return S.with_ids(S.clean_flights(self.raw(name), keep_raw=FLIGHT_RAW_TEXT), "flight_id", self.as_of, "silver-flights")
        if name == "pax_passengers":
            cleaned = S.clean_passengers(self.raw(name), self.as_of, keep_raw=PASSENGER_RAW_TEXT)
            return S.with_ids(cleaned, "passenger_id", self.as_of, "silver-passengers")
        if name == "ops_baggage":
            cleaned = S.clean_baggage(self.raw(name), self.as_of, self.seed, keep_raw=BAGGAGE_RAW_TEXT)
            return S.with_ids(cleaned, "baggage_tag_number", self.as_of, "silver-baggage")
        if name == "ops_gate_events":
            return S.with_ids(S.clean_gate_events(self.raw(name)), "gate_event_id", self.as_of, "silver-gate-events")
        if name == "ret_retail_transactions":
            cleaned = S.clean_retail(
                self.raw(name), self.silver("pax_passengers"), self.silver("ops_flights"), keep_raw=RETAIL_RAW_TEXT
            )
            return S.with_ids(cleaned, "transaction_id", self.as_of, "silver-retail")
        raise KeyError(name)

    def build_all(self) -> dict[str, DataFrame]:
        """Build every silver table."""
        return self.build(*SILVER_TABLES)

    def build(self, *names: str) -> dict[str, DataFrame]:
        """Build the named silver tables, the independent ones concurrently, then retail.

        Concurrent jobs keep the cluster busy while each build waits on its
        sampling, write and planning steps; retail needs flights and bookings.
        """
        independent = [n for n in names if n != "ret_retail_transactions"]
        with ThreadPoolExecutor(max_workers=len(SILVER_TABLES)) as pool:
            list(pool.map(self.silver_with_raw, independent))
        return {name: self.silver(name) for name in names}

    # Short names used throughout the jobs.
    @property
    def flights(self) -> DataFrame:
        return self.silver("ops_flights")

    @property
    def passengers(self) -> DataFrame:
        return self.silver("pax_passengers")

    @property
    def baggage(self) -> DataFrame:
        return self.silver("ops_baggage")

    @property
    def gate_events(self) -> DataFrame:
        return self.silver("ops_gate_events")

    @property
    def retail(self) -> DataFrame:
        return self.silver("ret_retail_transactions")
