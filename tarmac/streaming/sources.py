"""Streaming readers for feed files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.feeds import Feed, feed as feed_by_name
from tarmac.sources.readers import csv_options, text_columns


def stream_feed(
    spark: SparkSession,
    folder: str,
    f: Feed | str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    with_arrival: bool = False,
) -> DataFrame:
    """Stream the files of feed ``f`` that land in ``folder``, oldest first, as bronze text.

    Files, and folders of part files, are matched by the feed's file name stem. With ``with_arrival`` the
    rows carry ``__arrival``, a sortable (file time, file name, row position)
    that orders rows in arrival order.
    """
    f = feed_by_name(f) if isinstance(f, str) else f
    reader = spark.readStream.schema(f.file_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arriving = f"{folder}/{f.file_name}*"
    df = csv_options(reader).csv(arriving) if fmt == "csv" else reader.parquet(arriving)
    extra = ["_metadata.file_name AS dwh_file_name"]
    if with_arrival:
        position = "_metadata.row_index" if fmt != "csv" else "monotonically_increasing_id()"
        extra.append(
            "named_struct('file_time', _metadata.file_modification_time, 'file_path', _metadata.file_path, "
            f"'row_position', {position}) AS __arrival"
        )
    return df.selectExpr(*text_columns(df, f, fmt), *extra)
