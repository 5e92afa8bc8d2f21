"""Readers for raw feeds.

A feed is one Parquet file or folder of all-text columns, or a CSV export with
one header line, optional double-quote quoting and positional fields. Both
yield the feed's fixed all-text schema, with the literal ``\\N`` read as NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.text import NULL_MARKER
from tarmac.sources.feeds import FEEDS, Feed, feed as feed_by_name

# The NULL marker as it is written inside a SQL string literal.
NULL_MARKER_SQL = NULL_MARKER.replace("\\", "\\\\")


def feed_path(raw_dir: str, f: Feed, fmt: str = "parquet") -> str:
    return os.path.join(raw_dir, f"{f.file_name}.{'csv' if fmt == 'csv' else 'parquet'}")


def csv_options(reader):
    """Options for the feeds' CSV exports: one header line, double-quote quoting, doubled quotes and line breaks inside.

    Line breaks inside fields keep Spark from splitting a file, so large exports should come as several files.
    """
    return (
        reader.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
    )


def text_columns(df: DataFrame, f: Feed, fmt: str = "parquet") -> list[str]:
    """SQL for the feed's columns in order, with the NULL marker read as NULL.

    A CSV field that is empty, or missing from a short line, is the empty
    string (the CSV reader yields NULL for both); only ``\\N`` means NULL.
    The projection is given as SQL text so a wide feed costs one call to
    build rather than one per expression node.
    """
    out = []
    for c in f.columns:
        v = f"coalesce(`{c}`, '')" if fmt == "csv" else f"`{c}`"
        out.append(f"CASE WHEN {v} = '{NULL_MARKER_SQL}' THEN NULL ELSE {v} END AS `{c}`")
    return out


def read_delivered(spark: SparkSession, path: str, f: Feed, fmt: str = "parquet") -> DataFrame:
    """One feed's fields as the file holds them."""
    if fmt == "csv":
        return csv_options(spark.read.schema(f.file_schema)).csv(path)
    return spark.read.schema(f.file_schema).parquet(path)


def read_feed(
    spark: SparkSession, path: str, f: Feed | str, fmt: str = "parquet", with_file_name: bool = False
) -> DataFrame:
    """Read one feed as text with its fixed schema; unnamed trailing fields are dropped.

    With ``with_file_name`` a ``dwh_file_name`` column holds each row's source file name.
    """
    f = feed_by_name(f) if isinstance(f, str) else f
    df = read_delivered(spark, path, f, fmt)
    extra = ["_metadata.file_name AS dwh_file_name"] if with_file_name else []
    return df.selectExpr(*text_columns(df, f, fmt), *extra)


def feed_state(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> tuple[tuple[str, int, int], ...]:
    """Name, size and change time of every feed file, to tell whether any feed has changed."""
    sc, found = spark.sparkContext, []
    for f in FEEDS.values():
        path = sc._jvm.org.apache.hadoop.fs.Path(feed_path(raw_dir, f, fmt))
        system = path.getFileSystem(sc._jsc.hadoopConfiguration())
        files = system.listFiles(path, True) if system.exists(path) else None
        while files is not None and files.hasNext():
            one = files.next()
            found.append((one.getPath().toString(), one.getLen(), one.getModificationTime()))
    return tuple(sorted(found))


def read_raw(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read feed ``name`` from the folder that holds all five feeds."""
    f = feed_by_name(name)
    return read_feed(spark, feed_path(raw_dir, f, fmt), f, fmt)


def write_csv(df: DataFrame, path: str) -> None:
    """Write text rows in the form that the CSV reader takes: NULL as the marker, empty text as an empty field."""
    (
        df.write.option("header", True).option("escape", '"').option("nullValue", NULL_MARKER).option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
