"""Idempotent micro-batch sinks.

Each micro-batch has a folder of its own, named after the batch id; replaying a
batch after a restart overwrites its own folder. Where batches hold counts and
sums, the current result adds up all of them, so a row counts however late it
arrives.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


class BatchRows:
    """A table that grows by the rows of each batch."""

    def __init__(self, path: str):
        self.path = path

    def batch_path(self, batch_id: int) -> str:
        return os.path.join(self.path, f"{BATCH}={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def before(self, spark: SparkSession, schema: StructType, batch_id: int) -> DataFrame:
        """Rows of all earlier batches. A batch that runs again doesn't see what its first try left."""
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(StructType([*schema, StructField(BATCH, LongType())])).parquet(self.path).where(F.col(BATCH) < batch_id).drop(BATCH)


class BatchSums(BatchRows):
    """A table of each batch's own counts and sums."""

    def total(self, spark: SparkSession, keys: Sequence[str], sums: Sequence[Column]) -> DataFrame:
        """All batches together, by key."""
        return spark.read.parquet(self.path).groupBy(*keys).agg(*sums)
