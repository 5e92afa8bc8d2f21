"""Streaming jobs over the gate events feed.

Both read the feed as a file stream and clean rows exactly as the silver
gate events table does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, IntegerType, StringType, StructField, StructType, TimestampNTZType,
)

from tarmac.functions import fold
from tarmac.functions.timecalc import instant_to_wall_clock, wall_clock_to_instant
from tarmac.plans.silver import clean_gate_events
from tarmac.streaming.sinks import BatchRows, BatchSums
from tarmac.streaming.sources import stream_feed

GATE_EVENT_COLUMNS = (
    "gate_event_id", "flight_id", "gate_number", "terminal", "event_type", "event_timestamp", "staff_id",
    "passenger_count", "event_category", "gate_change_flag", "previous_event_timestamp", "gate_open_time",
    "gate_close_time", "boarding_completion_time",
)


GATE_EVENT_SCHEMA = StructType([
    StructField("gate_event_id", StringType()), StructField("flight_id", StringType()),
    StructField("gate_number", StringType()), StructField("terminal", StringType()),
    StructField("event_type", StringType()), StructField("event_timestamp", TimestampNTZType()),
    StructField("staff_id", StringType()), StructField("passenger_count", IntegerType()),
    StructField("event_category", StringType()), StructField("gate_change_flag", ByteType()),
    StructField("previous_event_timestamp", TimestampNTZType()), StructField("gate_open_time", TimestampNTZType()),
    StructField("gate_close_time", TimestampNTZType()), StructField("boarding_completion_time", TimestampNTZType()),
])


def run_gate_event_dedup(
    spark: SparkSession, raw_dir: str, out_dir: str, checkpoint_dir: str, fmt: str = "parquet",
    files_per_batch: int | None = None,
):
    """Start the stream that appends each gate event id once, keeping its first arrival.

    Rows are cleaned as in silver and keyed by the folded id. Within a
    micro-batch the earliest arrival (file time, file, row position) of an id
    wins; ids that earlier batches delivered are left out. Each batch has its
    own part of the table, which a batch that runs again after a stop replaces.
    """
    stream = stream_feed(spark, raw_dir, "ops_gate_events", fmt, files_per_batch, with_arrival=True)
    cleaned = clean_gate_events(stream, carry=("__arrival",))
    table = BatchRows(out_dir)

    def emit(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(fold("gate_event_id").alias("__key")).agg(F.min_by(F.struct(*GATE_EVENT_COLUMNS), "__arrival").alias("event"))
        delivered = table.before(batch.sparkSession, GATE_EVENT_SCHEMA, batch_id).select(fold("gate_event_id").alias("__key"))
        table.write(first.join(delivered, "__key", "left_anti").select("event.*"), batch_id)

    return (
        cleaned.writeStream.foreachBatch(emit)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def gate_event_stream_dedup(
    spark: SparkSession, raw_dir: str, out_dir: str, checkpoint_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Run the dedup stream over the files available now and return the unique events."""
    run_gate_event_dedup(spark, raw_dir, out_dir, checkpoint_dir, fmt).awaitTermination()
    return spark.read.schema(GATE_EVENT_SCHEMA).parquet(out_dir).select(*GATE_EVENT_COLUMNS)


# Event-time window width.
GATE_WINDOW = "15 minutes"
WINDOW_KEYS = ("__terminal", "__gate", "window_start")


def run_gate_event_windows(
    spark: SparkSession, raw_dir: str, out_dir: str, checkpoint_dir: str, fmt: str = "parquet",
    files_per_batch: int | None = None,
):
    """Start the windowed count of gate events and passengers per gate ; each batch stores its own counts."""
    cleaned = clean_gate_events(stream_feed(spark, raw_dir, "ops_gate_events", fmt, files_per_batch))
    timed = cleaned.where(F.col("event_timestamp").isNotNull()).withColumn(
        "__event_instant", wall_clock_to_instant(F.col("event_timestamp"))
    )
    log = BatchSums(out_dir)

    def emit(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(
            F.window("__event_instant", GATE_WINDOW).alias("__window"),
            fold(F.col("terminal")).alias("__terminal"),
            fold(F.col("gate_number")).alias("__gate"),
        ).agg(
            F.min("terminal").alias("terminal"),
            F.min("gate_number").alias("gate_number"),
            F.count(F.lit(1)).alias("events"),
            F.sum("passenger_count").cast("bigint").alias("passengers"),
        )
        log.write(
            counts.select(
                "__terminal", "__gate", instant_to_wall_clock(F.col("__window.start")).alias("window_start"),
                "terminal", "gate_number", "events", "passengers",
            ),
            batch_id,
        )

    return (
        timed.writeStream.foreachBatch(emit)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def gate_event_stream_windows(
    spark: SparkSession, raw_dir: str, out_dir: str, checkpoint_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Run the windowed stream over the files available now and return the current window counts."""
    run_gate_event_windows(spark, raw_dir, out_dir, checkpoint_dir, fmt).awaitTermination()
    spellings_and_sums = (
        F.min("terminal").alias("terminal"), F.min("gate_number").alias("gate_number"),
        F.sum("events").alias("events"), F.sum("passengers").alias("passengers"),
    )
    return BatchSums(out_dir).total(spark, WINDOW_KEYS, spellings_and_sums).select("terminal", "gate_number", "window_start", "events", "passengers")
