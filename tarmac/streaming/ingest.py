"""Continuous ingest of feed files into bronze tables.

Each feed is a file stream appended to its bronze table by Spark's file
sink, whose commit log and the query checkpoint make the append exactly
once: a restart at any point neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import DEFAULT_AS_OF
from tarmac.sources.bronze import bronze_path, stamp_lineage, table_counts
from tarmac.sources.feeds import FEEDS
from tarmac.streaming.sources import stream_feed


def start_feed_ingest(
    spark: SparkSession, raw_dir: str, bronze_dir: str, checkpoint_dir: str, name: str,
    as_of: str = DEFAULT_AS_OF, fmt: str = "parquet", available_now: bool = True,
):
    """Start the stream that appends feed ``name``'s arriving files to its bronze table."""
    f = FEEDS[name]
    stamped = stamp_lineage(stream_feed(spark, raw_dir, f, fmt), f, as_of)
    writer = (
        stamped.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(checkpoint_dir, name))
        .option("path", bronze_path(bronze_dir, name))
        .outputMode("append")
        .queryName(f"ingest_{name}_{os.path.basename(checkpoint_dir.rstrip('/'))}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def feed_stream_ingest(
    spark: SparkSession, raw_dir: str, bronze_dir: str, checkpoint_dir: str,
    as_of: str = DEFAULT_AS_OF, fmt: str = "parquet",
) -> DataFrame:
    """Ingest every file available now for all five feeds; report each bronze table's row count."""
    queries = [
        start_feed_ingest(spark, raw_dir, bronze_dir, checkpoint_dir, name, as_of, fmt) for name in FEEDS
    ]
    for q in queries:
        q.awaitTermination()
    return table_counts(spark, {name: bronze_path(bronze_dir, name) for name in FEEDS})


def ingested_rows(spark: SparkSession, bronze_dir: str, name: str) -> DataFrame:
    """The rows of one bronze table written by the stream (only committed files)."""
    return spark.read.parquet(bronze_path(bronze_dir, name)).select(*FEEDS[name].columns, F.col("dwh_file_name"))
