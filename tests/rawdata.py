"""Build small raw feed folders for tests: every column text, unspecified columns NULL."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tarmac.sources.feeds import FEEDS


def write_feeds(rows: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write each feed's rows (dicts of column to text) as ``<feed>.parquet``; missing feeds are empty."""
    folder = folder or tempfile.mkdtemp(prefix="tarmac-test-raw-")
    for name, f in FEEDS.items():
        cols = list(f.columns) + list(f.discarded)
        data = {c: [r.get(c) for r in rows.get(name, [])] for c in cols}
        table = pa.table({c: pa.array(v, type=pa.string()) for c, v in data.items()})
        pq.write_table(table, os.path.join(folder, f"{f.file_name}.parquet"))
    return folder
