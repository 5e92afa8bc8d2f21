"""Where tables that outlast the session are kept."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

#: Setting that names the folder of all lasting tables; without it they are kept in the SQL warehouse folder.
TABLES_SETTING = "spark.tarmac.tables"


def tables_dir(spark: SparkSession, raw_dir: str) -> str:
    """The folder of the tables built from the feeds in ``raw_dir``; the same one in every session."""
    root = spark.conf.get(TABLES_SETTING, None) or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "tarmac")
    source = raw_dir.rstrip("/") if "://" in raw_dir else os.path.abspath(raw_dir)
    return os.path.join(root, f"{os.path.basename(source)}-{hashlib.sha256(source.encode()).hexdigest()[:8]}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table at ``path``, in place of what was there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
