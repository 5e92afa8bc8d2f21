"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts
anywhere else, in the same text or another one. The search sorts suffixes by
bucket-pointer refinement: buckets of suffixes with equal first bytes are
refined by sorting on the bucket pointers of later offsets, and each
refinement reuses the pointers that the one before it updated, so the known
depth doubles until it covers ``length`` bytes.

Only suffixes that can repeat are sorted, and they are dealt out by content:

1. Every window of ``length`` bytes is keyed by the smallest fingerprint of
   the short strings in it. Equal windows have equal keys, and neighbouring
   windows mostly share one, so a text becomes a few *pieces* (runs of windows
   with one key).
2. A key that occurs once is settled: nothing in its piece repeats. A key
   whose pieces are all the same text is settled too: all of it repeats.
3. For the other keys, each distinct piece is sorted once, together with the
   pieces of the same key. Keys with more distinct pieces than one task should
   hold are compared through fingerprints of their windows instead, which
   Spark groups; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.bytestext import BLOCK, Prefixes, byte_arrays, sliding_minimum
from tarmac.session import Scratch

LENGTH = 400
#: Bytes of the short strings that key a window.
ANCHOR = 64
#: Distinct pieces of one key that are sorted together; keys with more go through window fingerprints.
SORTED_PIECES = 20_000
#: Bytes of pieces that are sorted at once.
SORTED_BYTES = 2 << 20

_PIECES = "row_id long, start int, windows int, key long, piece long, loops boolean"
_REPEATS = "key long, piece long, first int, last int"


def cut(data: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces of one text, block by block: start, number of windows, key, fingerprint, and whether a piece holds its key twice."""
    width = length - ANCHOR + 1
    for at in range(0, max(0, len(data) - length + 1), BLOCK):
        block = data[at : at + BLOCK + length - 1]
        sums = Prefixes(block)
        anchors = sums.windows(ANCHOR)
        keys = sliding_minimum(anchors, width)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(starts[1:], len(keys))
        own = keys[starts]
        loops = [np.count_nonzero(anchors[a : b + width - 1] == k) > 1 for a, b, k in zip(starts.tolist(), ends.tolist(), own)]
        yield starts + at, ends - starts, own, sums.slices(starts, ends + length - 1), np.array(loops)


def repeated_windows(data: np.ndarray, valid: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of the ``valid`` positions start a string of ``length`` bytes that another valid position starts too.

    Bucket-pointer refinement: ``pointer[i]`` is the bucket of the suffix at i among all suffixes,
    ordered by their first ``depth`` bytes. Suffixes alone in a bucket are in their final place.
    """
    n, depth = len(data), 8
    padded, sort_by = np.concatenate([data, np.zeros(depth, np.uint8)]), np.zeros(n, np.uint64)
    for j in range(depth):
        sort_by <<= np.uint64(8)
        sort_by |= padded[j : j + n]
    active, pointer = np.arange(n, dtype=np.int32), np.zeros(n + length, np.int32)
    while len(active):
        order = np.argsort(sort_by)
        sort_by = sort_by[order]
        active = active[order]
        del order  # memory counts here: many suffixes are sorted at once
        opens = np.append(True, sort_by[1:] != sort_by[:-1])
        del sort_by
        # a bucket keeps its place; its parts get the places of their first members
        before = pointer[active]
        pointer[active] = before + _latest(opens) - _latest(np.append(True, before[1:] != before[:-1]))
        active = active[~(opens & np.append(opens[1:], True))]
        if depth == length:
            break
        step = min(depth, length - depth)
        sort_by = pointer[active] * np.int64(n + 1) + pointer[active + step]
        depth += step
    # Suffixes that run past the end of their piece are no windows: they don't make others repeated.
    left = active[valid[active]]
    _, where, counts = np.unique(pointer[left], return_inverse=True, return_counts=True)
    out = np.zeros(n, bool)
    out[left[counts[where] > 1]] = True
    return out


def _latest(opens: np.ndarray) -> np.ndarray:
    """For every place, the last one up to it that is set."""
    return np.maximum.accumulate(np.where(opens, np.arange(len(opens), dtype=np.int32), np.int32(0)))


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _cut_batches(length: int):
    def run(batches):
        for batch in batches:
            ids, parts = batch.column(0).to_pylist(), []
            for i, data in zip(ids, byte_arrays(batch.column(1))):
                parts += [(np.full(len(p[0]), i), *p) for p in cut(data, length)]
            if parts:
                row, start, windows, key, piece, loops = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row, pa.int64()), pa.array(start, pa.int32()), pa.array(windows, pa.int32()), pa.array(key.view(np.int64)), pa.array(piece.view(np.int64)), pa.array(loops)],
                    names=["row_id", "start", "windows", "key", "piece", "loops"],
                )

    return run


def _fetch_batches(batches):
    """Texts of the wanted pieces. Pieces overlap, so together they are longer than the texts; they are handed on in small batches."""
    rows, held = [], 0
    for batch in batches:
        for wanted, data in zip(batch.column("wanted"), byte_arrays(batch.column("text"))):
            for w in wanted.as_py() or ():
                rows.append((w["key"], w["piece"], data[w["start"] : w["end"]].tobytes()))
                held += w["end"] - w["start"]
                if held > SORTED_BYTES:
                    yield _fetched(rows)
                    rows, held = [], 0
    if rows:
        yield _fetched(rows)


def _fetched(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    key, piece, text = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(piece, pa.int64()), pa.array(text, pa.binary())], names=["key", "piece", "text"])


def _repeats(keys: list[int], pieces: list[int], texts: list[np.ndarray], length: int) -> pa.RecordBatch:
    """Runs of repeated windows of each piece, relative to its start."""
    data = np.concatenate(texts)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    valid = np.arange(len(data)) <= np.repeat(ends - length, sizes)
    first, last = _runs(repeated_windows(data, valid, length))
    where = np.searchsorted(ends, first, side="right")
    # a run of flags may join two pieces only if one has no bytes after its last window, which can't be
    begin = (ends - sizes)[where]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(keys)[where], pa.int64()), pa.array(np.array(pieces)[where], pa.int64()), pa.array(first - begin, pa.int32()), pa.array(last - begin, pa.int32())],
        names=["key", "piece", "first", "last"],
    )


def _sort_batches(length: int):
    """Pieces come sorted by key; whole keys are gathered up to SORTED_BYTES and sorted together."""

    def run(batches):
        keys, pieces, texts, held = [], [], [], 0
        for batch in batches:
            for key, piece, text in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist(), byte_arrays(batch.column("text"))):
                if keys and (key, piece) == (keys[-1], pieces[-1]):  # from a repeated row
                    continue
                if held > SORTED_BYTES and key != keys[-1]:
                    yield _repeats(keys, pieces, texts, length)
                    keys, pieces, texts, held = [], [], [], 0
                keys.append(key), pieces.append(piece), texts.append(text.copy())
                held += len(text)
        if keys:
            yield _repeats(keys, pieces, texts, length)

    return run


def _window_batches(length: int):
    """Two fingerprints of every window of each piece."""

    def run(batches):
        for batch in batches:
            for key, piece, text in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist(), byte_arrays(batch.column("text"))):
                whole = Prefixes(text).windows(length)
                tail = Prefixes(text[::-1]).windows(length)[::-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(whole), key), pa.int64()), pa.array(np.full(len(whole), piece), pa.int64()), pa.array(np.arange(len(whole)), pa.int32()), pa.array(whole.view(np.int64)), pa.array(tail.view(np.int64))],
                    names=["key", "piece", "first", "a", "b"],
                )

    return run


def repeated_spans(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, sorted_pieces: int = SORTED_PIECES) -> DataFrame:
    """Spans of each text that repeat: id, ``starts`` and ``ends`` (bytes, end exclusive; spans may overlap).

    Texts shorter than ``length``, NULL and empty texts have no spans. Rows with a NULL id have none either,
    and don't count as other places. Ids must tell different texts apart; a repeated row is another place.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("row_id"), F.col(text_col).alias("text")).where("row_id IS NOT NULL")
    pieces = scratch.store(texts.mapInArrow(_cut_batches(length), _PIECES), "pieces")
    keys = (
        pieces.groupBy("key").agg(F.count("*").alias("n"), F.min("piece").alias("low"), F.max("piece").alias("high"), F.max("loops").alias("looped"))
        .where("n > 1 OR looped").select("key", (F.expr("low = high AND NOT looped")).alias("alike"))
    )
    hits = scratch.store(pieces.drop("loops").join(keys, "key"), "hits")
    scratch.drop(pieces)

    whole = hits.where("alike").select("row_id", "start", F.expr(f"start + windows + {length - 1}").alias("end"))
    mixed = hits.where("NOT alike")
    one_each = mixed.groupBy("key", "piece").agg(F.count("*").alias("places"), F.min(F.struct("row_id", "start", "windows")).alias("at"))
    one_each = scratch.store(one_each, "distinct")
    large = one_each.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > sorted_pieces).select("key")
    wanted = one_each.groupBy(F.col("at.row_id").alias("row_id")).agg(
        F.collect_list(F.struct("key", "piece", F.col("at.start").alias("start"), F.expr(f"at.start + at.windows + {length - 1}").alias("end"))).alias("wanted")
    )
    found = texts.join(wanted, "row_id").select("text", "wanted").mapInArrow(_fetch_batches, "key long, piece long, text binary")
    found = scratch.store(found, "texts")

    by_sorting = (
        found.join(large, "key", "left_anti").repartition("key").sortWithinPartitions("key", "piece").mapInArrow(_sort_batches(length), _REPEATS)
    )
    windows = found.join(large, "key", "left_semi").mapInArrow(_window_batches(length), "key long, piece long, first int, a long, b long")
    place = F.struct("key", "piece", "first")
    twice = windows.groupBy("a", "b").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one <> other").select("a", "b")
    by_fingerprint = windows.join(twice, ["a", "b"], "left_semi").select("key", "piece", "first", F.expr("first + 1").alias("last"))
    # A piece that occurs in several places repeats as a whole.
    copied = one_each.where("places > 1").select("key", "piece", F.lit(0).alias("first"), F.col("at.windows").alias("last"))
    repeats = by_sorting.unionByName(by_fingerprint).unionByName(copied)
    parts = mixed.join(repeats, ["key", "piece"]).select("row_id", F.expr("start + first").alias("start"), F.expr(f"start + last + {length - 1}").alias("end"))
    spans = whole.unionByName(parts).distinct().groupBy("row_id").agg(F.collect_list(F.struct("start", "end")).alias("s"))
    spans = scratch.store(spans.select(F.col("row_id").alias(id_col), F.col("s.start").alias("starts"), F.col("s.end").alias("ends")), "spans")
    for part in (hits, one_each, found):
        scratch.drop(part)
    return spans


_ADDED = {"kept_bytes": "binary", "n_removed": "long", "n_spans": "long"}


def _strip_batches(whole_characters: bool):
    def run(batches):
        for batch in batches:
            kept, removed, spans = [], [], []
            for data, starts, ends in zip(byte_arrays(batch.column("text")), batch.column("starts"), batch.column("ends")):
                if not starts.is_valid:
                    kept.append(data.tobytes()), removed.append(0), spans.append(0)
                    continue
                edges = np.zeros(len(data) + 1, np.int32)
                np.add.at(edges, starts.values.to_numpy(), 1)
                np.add.at(edges, ends.values.to_numpy(), -1)
                gone = np.cumsum(edges[:-1]) > 0
                rest = data[~gone].tobytes()
                kept.append(rest.decode(errors="ignore").encode() if whole_characters else rest)
                removed.append(int(gone.sum())), spans.append(len(_runs(gone)[0]))
            others = [c for c in batch.schema.names if c not in ("starts", "ends")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], names=[*others, *_ADDED]
            )

    return run


def remove_repeats(docs: DataFrame, scratch: Scratch, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """``docs`` with what is left of ``text``: ``kept_bytes`` (binary), ``n_removed`` bytes and ``n_spans`` maximal removed runs.

    With ``whole_characters``, characters that a removed run cuts in two go entirely. Columns of ``docs`` that have
    one of the added names are replaced.
    """
    docs = docs.drop("starts", "ends", *_ADDED)
    joined = docs.join(repeated_spans(docs, scratch, length=length), "doc_id", "left")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name not in ("starts", "ends")]
    return joined.mapInArrow(_strip_batches(whole_characters), ", ".join([*fields, *(f"{c} {t}" for c, t in _ADDED.items())]))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of the bytes that stay."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, Scratch(spark)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )
