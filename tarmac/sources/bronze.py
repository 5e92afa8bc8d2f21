"""Bronze layer: raw feeds stored as text with lineage columns.

A load replaces each bronze table wholly (write to a new set of files, then
commit), so rerunning after a stop part-way leaves the same tables as one
clean run. Lineage: the source system, the load time, a batch id derived
from the load time, and the source file name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import DEFAULT_AS_OF
from tarmac.functions import as_of_literal
from tarmac.operators.rules import union_all
from tarmac.sources.feeds import FEEDS, Feed
from tarmac.sources.readers import feed_path, read_feed

LINEAGE_COLUMNS = ("dwh_source_system", "dwh_load_date", "dwh_batch_id", "dwh_file_name")


def batch_id(load_time: Column) -> Column:
    """``batch_`` followed by the load time as yyyyMMdd_HHmmss."""
    return F.concat(F.lit("batch_"), F.date_format(load_time, "yyyyMMdd_HHmmss"))


def stamp_lineage(df: DataFrame, f: Feed, as_of: str) -> DataFrame:
    """Add the four lineage columns; ``dwh_file_name`` must already hold the source file name."""
    load_time = as_of_literal(as_of)
    return df.select(
        *f.columns,
        F.lit(f.source_system).alias("dwh_source_system"),
        load_time.alias("dwh_load_date"),
        batch_id(load_time).alias("dwh_batch_id"),
        F.col("dwh_file_name"),
    )


def bronze_path(bronze_dir: str, name: str) -> str:
    return os.path.join(bronze_dir, f"{name}.parquet")


def load_feed(spark: SparkSession, raw_dir: str, bronze_dir: str, f: Feed, as_of: str, fmt: str) -> str:
    """Load one feed into its bronze table, replacing earlier contents; returns the table path."""
    df = stamp_lineage(read_feed(spark, feed_path(raw_dir, f, fmt), f, fmt, with_file_name=True), f, as_of)
    target = bronze_path(bronze_dir, f.name)
    df.write.mode("overwrite").parquet(target)
    return target


def table_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table_name, row_count) of stored Parquet tables."""
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in tables.items()
    ]
    return union_all(frames)


def load_bronze(
    spark: SparkSession, raw_dir: str, bronze_dir: str, as_of: str = DEFAULT_AS_OF, fmt: str = "parquet"
) -> DataFrame:
    """Load all five feeds into bronze and report each table's row count."""
    tables = {name: load_feed(spark, raw_dir, bronze_dir, f, as_of, fmt) for name, f in FEEDS.items()}
    return table_counts(spark, tables)


def control_totals(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows, non-NULL values, empty values and characters of every loaded column, lineage columns left out."""
    frames = []
    for name, f in FEEDS.items():
        figures = [F.count(F.lit(1)).alias("row_count")]
        for i, x in enumerate(f.columns):
            figures += [
                F.count(x).alias(f"v{i}"), F.count_if(F.col(x) == "").alias(f"e{i}"),
                F.coalesce(F.sum(F.length(x)), F.lit(0)).alias(f"c{i}"),
            ]
        rows = ", ".join(f"'{x}', v{i}, e{i}, c{i}" for i, x in enumerate(f.columns))
        frames.append(
            spark.read.parquet(bronze_path(bronze_dir, name)).agg(*figures).selectExpr(
                f"'{name}' AS table_name", "row_count",
                f"stack({len(f.columns)}, {rows}) AS (column_name, non_null, empty_values, characters)",
            ).select("table_name", "column_name", "row_count", "non_null", "empty_values", "characters")
        )
    return union_all(frames)
