"""Byte-level byte-pair encoding and decoding in numpy.

Distinct pre-tokens of a slice of texts are merged together: those of similar
length form one padded matrix with a row each, and every round merges the
leftmost pair of least rank in each row. Pair ranks come from a hash table,
and finished rows leave the matrix. A very long pre-token is a matrix of its
own: its pairs lie in square form, so that a round touches few rows of it.
"""

from __future__ import annotations

import base64
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import pretokens

_NONE = np.int32(2**31 - 1)
#: Bytes from which on a pre-token is merged by itself.
LONG = 1024
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes -> rank, from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class PairRanks:
    """Hash table from a pair of ids to the id of their merger."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self._bits = max(4, len(pairs).bit_length() + 2)
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NONE)
        left = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slot, self._probes = self._slots(left), 0
        while len(left):
            free = self._keys[slot] == -1
            self._keys[slot[free]] = left[free]  # the last of those that want a slot gets it
            mine = self._keys[slot] == left
            self._ranks[slot[mine]] = values[mine]
            left, values, slot = left[~mine], values[~mine], (slot[~mine] + 1) & ((1 << self._bits) - 1)
            self._probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MULTIPLIER) >> np.uint64(64 - self._bits)).astype(np.int64)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair, or a large number; negative ids are padding."""
        keys = (a.astype(np.int64) << 32) | b
        slot = self._slots(keys)
        out = np.full(keys.shape, _NONE)
        for step in range(self._probes):
            at = (slot + step) & ((1 << self._bits) - 1)
            found = self._keys[at]
            out = np.where(found == keys, self._ranks[at], out)
            if step and not ((found != keys) & (found != -1)).any():
                break
        return np.where((a < 0) | (b < 0), _NONE, out)


    def one(self, a: int, b: int) -> int:
        """The same for a single pair."""
        if a < 0 or b < 0:
            return int(_NONE)
        key = a << 32 | b
        slot = (key * int(_MULTIPLIER) & 2**64 - 1) >> (64 - self._bits)
        while (found := self._keys.item(slot)) != key:
            if found == -1:
                return int(_NONE)
            slot = (slot + 1) & ((1 << self._bits) - 1)
        return self._ranks.item(slot)


class Encoder:
    """Ids of pre-tokens, as little-endian 32-bit bytes."""

    def __init__(self, content: bytes):
        self._whole = read_ranks(content)
        self._pairs = PairRanks(self._whole)
        self._single = np.array([self._whole[bytes([b])] for b in range(256)], np.int32)

    def encode(self, tokens: list[str]) -> list[bytes]:
        """One entry per pre-token."""
        data = [t.encode() for t in tokens]
        out: list[bytes] = [b""] * len(data)
        buckets: dict[int, list[int]] = {}
        for i, t in enumerate(data):
            if (rank := self._whole.get(t)) is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(t) >= LONG:
                out[i] = self._merge_long(t).tobytes()
            else:
                buckets.setdefault((len(t) - 1).bit_length(), []).append(i)
        for rows in buckets.values():
            for i, ids in zip(rows, self._merge([data[i] for i in rows])):
                out[i] = ids.tobytes()
        return out

    def _merge(self, tokens: list[bytes]) -> list[np.ndarray]:
        lengths = np.array([len(t) for t in tokens])
        width = int(lengths.max())
        flat = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in tokens), np.uint8).reshape(len(tokens), width)
        columns = np.arange(width)
        ids = np.where(columns < lengths[:, None], self._single[flat], -1).astype(np.int32)
        ids = np.concatenate([ids, np.full((len(ids), 1), -1, np.int32)], axis=1)
        ranks = self._pairs(ids[:, :-1], ids[:, 1:])
        out: list[np.ndarray] = [ids[0]] * len(tokens)
        rows = np.arange(len(tokens))
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            done = best == _NONE
            if done.any():
                for row, line in zip(rows[done].tolist(), ids[done]):
                    out[row] = line[line >= 0]
                rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
                every = np.arange(len(rows))
                if not len(rows):
                    break
            ids[every, at] = best
            # close the gap behind the merged pair
            source = np.arange(ids.shape[1] - 1) + (np.arange(ids.shape[1] - 1) > at[:, None])
            ids = np.take_along_axis(ids, np.minimum(source, ids.shape[1] - 1), axis=1)
            ids = np.concatenate([ids, np.full((len(ids), 1), -1, np.int32)], axis=1) if ids.shape[1] < 2 else ids
            ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], ranks.shape[1] - 1), axis=1) if ranks.shape[1] > 1 else ranks
            if ranks.shape[1] != ids.shape[1] - 1:
                ranks = self._pairs(ids[:, :-1], ids[:, 1:])
                continue
            last = ranks.shape[1] - 1
            here, before = np.minimum(at, last), np.maximum(at - 1, 0)
            ranks[every, here] = self._pairs(ids[every, here], ids[every, here + 1])
            ranks[every, before] = self._pairs(ids[every, before], ids[every, before + 1])
        return out


    def _merge_long(self, token: bytes) -> np.ndarray:
        """Ids of one long pre-token; gaps stay open until the end, and each row of pairs remembers its least rank."""
        start = self._single[np.frombuffer(token, np.uint8)]
        width = isqrt(len(start)) + 1
        ranks = np.full((width, width), _NONE)
        flat = ranks.reshape(-1)
        flat[: len(start) - 1] = self._pairs(start[:-1], start[1:])
        least = ranks.min(axis=1)
        ids = [*start.tolist(), -1]  # the last entry stands for both ends
        after, before = [*range(1, len(ids)), 0], [len(start), *range(len(start))]
        while (best := least.item(row := int(least.argmin()))) != _NONE:
            at = row * width + int(ranks[row].argmin())
            gone, left = after[at], before[at]
            right = after[gone]
            ids[at], ids[gone] = best, -1
            after[at], before[right] = right, at
            flat[gone], flat[at] = _NONE, self._pairs.one(best, ids[right])
            touched = {row, gone // width}
            if ids[left] >= 0:
                flat[left] = self._pairs.one(ids[left], best)
                touched.add(left // width)
            for i in touched:
                least[i] = ranks[i].min()
        ids = np.array(ids, np.int32)
        return ids[ids >= 0]


def _encode_batches(content: bytes):
    def run(batches):
        memory = pretokens.Memory(Encoder(content).encode)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            others = [c for c in batch.schema.names if c != "ids"]
            for a, b in pretokens.slices(texts):
                split = [pretokens.split(t or "") for t in texts[a:b]]
                memory.learn(t for tokens in split for t in tokens)
                rows = [b"".join(map(memory.__getitem__, tokens)) for tokens in split]
                ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), ids], names=[*others, "ids"])

    return run


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with ``ids`` (array<int>), the tokens of the whole ``text``; NULL and empty texts have none."""
    docs = docs.drop("ids")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_encode_batches(vocabulary), f"{fields}, ids array<int>")


def _decode_batches(content: bytes):
    def run(batches):
        ranks = read_ranks(content)
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        for batch in batches:
            others = [c for c in batch.schema.names if c != "decoded"]
            column = batch.column("ids")
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                texts = [b"".join(map(table.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else None for x in column.slice(i, 500)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(texts, pa.binary())], names=[*others, "decoded"])

    return run


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with ``decoded`` (binary), the bytes that ``ids`` stand for; NULL ids give NULL."""
    encoded = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode_batches(vocabulary), f"{fields}, decoded binary")


def encoding_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, a digest of the ids, and a digest of the text decoded from them."""
    vocabulary = pretokens.vocabulary_bytes("byte_bpe_50k.tiktoken", tokenizer_dir)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ids = encode(docs, vocabulary).drop("text")
    return decode(ids, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
