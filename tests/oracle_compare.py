"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = ("ops_flights", "pax_passengers", "ops_baggage", "ops_gate_events", "ret_retail_transactions")


def duck_connection(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(raw_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_equal(spark_rows, duck_rows, columns):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            for j, (u, v) in enumerate(zip(x, y)):
                if u != v and not (isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)):
                    return False, f"row {i} column {columns[j]}: spark={u!r} duck={v!r}\n  spark={x}\n  duck ={y}"
    return True, ""


def compare(spark_df, con, sql):
    columns = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    duck_cols = rel.columns
    if [c.lower() for c in duck_cols] != [c.lower() for c in columns]:
        return False, f"columns differ: spark={columns} duck={duck_cols}"
    return rows_equal(spark_rows, rel.fetchall(), columns)
