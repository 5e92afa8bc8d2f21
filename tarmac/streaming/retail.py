"""Hourly retail revenue maintained while sales stream in.

A sale counts when it has a transaction id and its total and timestamp
parse as in the silver retail table; it is not checked against bookings or
flights, so revenue is visible as soon as a sale arrives. A sale counts
however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import clean_text, is_blank, parse_decimal, parse_timestamp
from tarmac.functions.timecalc import instant_to_wall_clock, wall_clock_to_instant
from tarmac.streaming.sinks import BatchSums
from tarmac.streaming.sources import stream_feed

RETAIL_WINDOW = "1 hour"
REVENUE_KEYS = ("terminal", "currency", "hour_start")


def countable_sales(raw: DataFrame) -> DataFrame:
    """Sales with an id, a parsed total and a parsed time; terminal and currency trimmed and upper-cased."""
    sales = raw.where(~is_blank("transaction_id")).select(
        F.upper(clean_text("terminal")).alias("terminal"),
        F.upper(clean_text("currency")).alias("currency"),
        parse_timestamp("transaction_timestamp").alias("transaction_timestamp"),
        parse_decimal("total_amount", 12, 2).alias("total_amount"),
    )
    return sales.where(F.col("transaction_timestamp").isNotNull() & F.col("total_amount").isNotNull())


def run_retail_revenue(
    spark: SparkSession, raw_dir: str, out_dir: str, checkpoint_dir: str, fmt: str = "parquet",
    files_per_batch: int | None = None,
):
    """Start the hourly revenue stream, which stores each batch's own sums."""
    sales = countable_sales(stream_feed(spark, raw_dir, "ret_retail_transactions", fmt, files_per_batch))
    timed = sales.withColumn("__sale_instant", wall_clock_to_instant(F.col("transaction_timestamp")))
    log = BatchSums(out_dir)

    def emit(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.groupBy(F.window("__sale_instant", RETAIL_WINDOW).alias("__window"), "terminal", "currency").agg(
            F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue")
        )
        log.write(
            hourly.select(
                "terminal", "currency", instant_to_wall_clock(F.col("__window.start")).alias("hour_start"),
                "sales", "revenue",
            ),
            batch_id,
        )

    return (
        timed.writeStream.foreachBatch(emit)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def retail_stream_revenue(
    spark: SparkSession, raw_dir: str, out_dir: str, checkpoint_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Run the revenue stream over the files available now and return the current hourly figures."""
    run_retail_revenue(spark, raw_dir, out_dir, checkpoint_dir, fmt).awaitTermination()
    sums = (F.sum("sales").alias("sales"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    return BatchSums(out_dir).total(spark, REVENUE_KEYS, sums)
