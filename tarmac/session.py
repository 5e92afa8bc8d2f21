"""Spark session and scratch-space helpers."""

from __future__ import annotations

import atexit
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for small data: AQE on, UTC, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tarmac")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for materialized intermediates.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh folder under the system temp dir; on a
    cluster a missing setting is an error, because executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile

        root = tempfile.mkdtemp(prefix="tarmac-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared scratch folder and read it back.

    This cuts lineage: later jobs read the stored rows instead of recomputing
    (possibly nondeterministic) upstream stages, and a lost executor only
    costs a re-read. Reading Parquet back keeps column pruning and filter
    pushdown, which an RDD checkpoint would lose. The copy lasts until Python
    exits, since frames built on it may be read until then; use
    :class:`Scratch` for copies that can go earlier.
    """
    return Scratch(df.sparkSession).store(df, name)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared scratch folder."""
    return os.path.join(scratch_root(spark), f"tarmac-{name}-{uuid.uuid4().hex}")


class Scratch:
    """Stored intermediates of one job, deleted when the job no longer needs them, at the latest when Python exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[int, tuple[DataFrame, str]] = {}
        atexit.register(self.clear)

    def store(self, df: DataFrame, name: str = "stage") -> DataFrame:
        """Write ``df`` once under the shared scratch folder and read it back."""
        path = scratch_dir(self._spark, name)
        df.write.parquet(path, compression="zstd")
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = stored, path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete the files behind a frame that ``store`` returned."""
        _, path = self._paths.pop(id(stored))
        jvm_path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        jvm_path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)

    def clear(self) -> None:
        """Delete everything still stored, unless the session has ended."""
        if self._spark.sparkContext._jsc is not None:
            for stored, _ in list(self._paths.values()):
                self.drop(stored)
