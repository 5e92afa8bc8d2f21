"""Packing tokenised documents into training sequences of fixed length.

Documents are dealt into cells by a hash, and each cell is packed in one task
that holds only lengths. Best-fit decreasing gives a first packing. If it uses
more sequences than a lower bound, a branch-and-bound search by bin completion
looks for a better one: around the largest document left, it tries all fillings
that no other filling dominates and that waste no more than an improvement
allows, and goes back to earlier sequences when none is left. The search is
exact unless it runs out of ``STEPS``. The least filled sequence of each cell is
then packed again together with those of other cells.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tarmac.llm import pretokens
from tarmac.session import materialize

CAPACITY = 4096
#: Documents per cell, about.
CELL_DOCS = 8192
#: Cells whose least filled sequences are packed again together.
JOINT_CELLS = 64
#: Steps of the search in one cell; after that, the best packing so far is taken.
STEPS = 1_000_000
#: Steps after which the fillings found so far are tried, fullest first.
SORTED = 500
END_ID = 1
#: A control character that is one token by itself; words that hold it are encoded alone.
MARK = b"\x01"
_AFTER = b" " + MARK + b" "
#: Words that the tokenizer library gets in one text.
WORDS_AT_ONCE = 300


def best_fit(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes to the fullest bin that has room."""
    bins, room = [], []  # room: sorted (free, bin)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            free, k = room.pop(at)
            bins[k].append(i)
        else:
            free, k = capacity, len(bins)
            bins.append([i])
        insort(room, (free - lengths[i], k))
    return bins


def least_bins(lengths: list[int], capacity: int = CAPACITY) -> int:
    """A number of bins that no packing can go below.

    For any ``k``, items over half a bin need a bin each, and only those up to ``capacity - k`` have room for items of ``k`` and more.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, counts * np.arange(capacity + 1)))  # of items below a size
    half, k = capacity // 2 + 1, np.arange(capacity // 2 + 1)
    room = (number[capacity - k + 1] - number[half]) * capacity - (total[capacity - k + 1] - total[half])
    more = -(-(total[half] - total[k] - room) // capacity)
    return int(number[-1] - number[half] + max(0, more.max()))


def _dominated(filling: list[int], free: int, unused: int) -> bool:
    """Whether one unused item could replace some items of a filling, or none, that together are no larger.

    Another packing with as few bins then has that item here and those items in its place. Sets of sizes are bit masks.
    """
    if unused & ((2 << free) - 1):
        return True
    single = several = 0
    for n in filling:
        several |= (single | several) << n
        single |= 1 << n
    if several & unused or not free:
        return bool(several & unused)
    larger, width = (1 | single | several) << 1, 1
    while width < free:
        step = min(width, free - width)
        larger |= larger << step
        width += step
    return bool(larger & unused)


class _Items:
    """Items that are not in a bin yet, by size."""

    def __init__(self, lengths: list[int]):
        self.count = Counter(lengths)
        self.sizes, self.total, self.mask = sorted(self.count), sum(lengths), sum(1 << n for n in self.count)

    def take(self, n: int) -> None:
        self.count[n] -= 1
        self.total -= n
        if not self.count[n]:
            self.sizes.pop(bisect_left(self.sizes, n))
            self.mask ^= 1 << n

    def put_back(self, n: int) -> None:
        if not self.count[n]:
            insort(self.sizes, n)
            self.mask ^= 1 << n
        self.count[n] += 1
        self.total += n


def _fillings(items: _Items, free: int, waste: int, steps: Iterator[int]) -> Iterator[tuple[int, ...]]:
    """All fillings of ``free`` that waste at most ``waste`` and that no other dominates, the fullest of each ``SORTED`` steps first.

    ``items`` may change between two fillings if it is as before when the next one is asked for.
    """
    if items.total <= free:
        yield tuple(n for n in items.sizes for _ in range(items.count[n]))
        return
    if free < items.sizes[0]:
        if free <= waste:
            yield ()
        return
    chosen, held, stack, found, looked = [], Counter(), [(free, len(items.sizes))], [], 0
    while stack:
        left, upto = stack.pop()
        k = bisect_right(items.sizes, left, 0, upto) - 1
        if k < 0:
            if chosen:
                held[chosen.pop()] -= 1
            continue
        stack.append((left, k))
        n = items.sizes[k]
        next(steps)
        looked += 1
        if held[n] < items.count[n]:
            chosen.append(n)
            held[n] += 1
            left -= n
            stack.append((left, k + 1))
            if left <= waste:
                for _ in range(len(chosen) // 8):  # what follows takes longer for many items
                    next(steps)
                used_up = sum(1 << m for m in set(chosen) if held[m] == items.count[m])
                if not _dominated(chosen, left, items.mask ^ used_up):
                    if not left:
                        yield tuple(chosen)
                    else:
                        found.append((left, tuple(chosen)))
        if looked >= SORTED:
            yield from (f for _, f in sorted(found))
            found, looked = [], 0
    yield from (f for _, f in sorted(found))


def complete_bins(lengths: list[int], most: int, steps: Iterator[int], capacity: int = CAPACITY) -> list[list[int]] | None:
    """A packing into at most ``most`` bins, or None if there is none."""
    items, bins = _Items(lengths), []
    levels = []  # of each bin: largest item, its fillings, the one taken, and what may be wasted from here on
    waste = most * capacity - items.total
    while items.sizes:
        largest = items.sizes[-1]
        items.take(largest)
        levels.append([largest, _fillings(items, capacity - largest, waste, steps), (), waste])
        while levels:
            largest, fillings, taken, waste = levels[-1]
            for n in taken:
                items.put_back(n)
            levels[-1][2] = taken = next(fillings, None)
            if taken is not None:
                for n in taken:
                    items.take(n)
                waste -= capacity - largest - sum(taken)
                break
            items.put_back(largest)
            levels.pop()
        else:
            return None
    places: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        places.setdefault(n, []).append(i)
    for largest, _, taken, _ in levels:
        bins.append([places[n].pop() for n in (largest, *taken)])
    return bins


class OutOfSteps(Exception):
    """The search ended before it was through."""


def _steps(most: int) -> Iterator[int]:
    yield from range(most)
    raise OutOfSteps


def search(lengths: list[int], capacity: int = CAPACITY, steps: int = STEPS) -> tuple[list[list[int]], bool]:
    """Bins of item numbers, and whether there are surely none fewer; no length may exceed ``capacity``."""
    bins, least, left = best_fit(lengths, capacity), least_bins(lengths, capacity), _steps(steps)
    try:
        while len(bins) > least and (better := complete_bins(lengths, len(bins) - 1, left, capacity)):
            bins = better
    except OutOfSteps:
        return bins, False
    return bins, True


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Bins of item numbers, as few as are found; no length may exceed ``capacity``."""
    return search(lengths, capacity)[0]


class WordEncoder:
    """Ids of words, as little-endian 32-bit bytes, for a vocabulary in which white space ends every token and is dropped.

    The library takes many words at a time, with a mark after each, since most of its time for single words is overhead.
    """

    def __init__(self, content: bytes):
        settings = json.loads(content)
        steps = settings["normalizer"]["normalizers"]
        settings["normalizer"]["normalizers"] = [s for s in steps if s["type"] != "Replace"]  # it only unifies white space
        self._tokenizer, model = Tokenizer.from_str(json.dumps(settings)), settings["model"]
        # every word comes once, so the library's own cache of words would only cost time
        self._tokenizer.model = BPE(model["vocab"], [tuple(m) for m in model["merges"]], cache_capacity=0, end_of_word_suffix=model["end_of_word_suffix"])
        (self._mark,) = self._ids([MARK.decode()])[0]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, words: list[bytes]) -> list[bytes]:
        """One entry per word."""
        alone = {i for i, w in enumerate(words) if MARK in w}
        together = [w for w in words if MARK not in w] if alone else words
        texts = [b" ".join([_AFTER.join(together[i : i + WORDS_AT_ONCE]), MARK]).decode() for i in range(0, len(together), WORDS_AT_ONCE)]
        out = []
        for ids in self._ids(texts):
            data, start = ids.tobytes(), 0
            for end in (4 * np.flatnonzero(ids == self._mark)).tolist():
                out.append(data[start:end])
                start = end + 4
        if alone:
            single = iter(self._ids([words[i].decode() for i in sorted(alone)]))
            others = iter(out)
            out = [next(single).tobytes() if i in alone else next(others) for i in range(len(words))]
        return out


def _tokenize_batches(content: bytes, capacity: int):
    def run(batches):
        memory, end, step = pretokens.Memory(WordEncoder(content).encode), END_ID.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            texts, names = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            for a, b in pretokens.slices(texts):
                words, rows = [(t or "").encode().split() for t in texts[a:b]], []
                memory.learn(w for x in words for w in x)
                for name, own in zip(names[a:b], words):
                    data = b"".join([*map(memory.__getitem__, own), end])
                    rows += [(name, k, at // 4, len(part) // 4, zlib.crc32(part)) for k, at in enumerate(range(0, len(data), step)) if (part := data[at : at + step])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], names=["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return run


def _pack_cell(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths, cell = table["length"].to_pylist(), table["cell"][0].as_py()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        bins = pack(lengths, capacity)
        last = min(range(len(bins)), key=lambda k: sum(lengths[i] for i in bins[k]))
        for k, members in enumerate(bins):
            at = 0
            for i in members:
                sequence[i], offset[i] = (cell << 32) + k, at
                at += lengths[i]
        out = table.drop_columns(["cell"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        return out.append_column("least_filled", pa.array(sequence == (cell << 32) + last))

    return run


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, cell_docs: int = CELL_DOCS) -> DataFrame:
    """Pieces of all documents with their place in a sequence of at most ``capacity`` tokens.

    A document is the tokens of its whole ``text`` and an end token (NULL and empty texts: the end token alone).
    Only longer ones are cut, into full sequences and a rest. Repeated rows are packed once each.
    """
    cells = -(-docs.count() // cell_docs) or 1
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_tokenize_batches(vocabulary, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long")
    dealt = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(cells)))
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, least_filled boolean"
    packed = dealt.groupBy("cell").applyInArrow(_pack_cell(capacity), fields)
    if cells == 1:
        return packed.drop("least_filled")
    packed = materialize(packed, "packed")
    joint = F.lit(cells) + F.floor(F.shiftright("sequence_id", 32) / JOINT_CELLS)  # numbers that no cell has yet
    again = packed.where("least_filled").withColumn("cell", joint).drop("sequence_id", "offset", "least_filled")
    return packed.where("not least_filled").unionByName(again.groupBy("cell").applyInArrow(_pack_cell(capacity), fields)).drop("least_filled")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), pretokens.vocabulary_bytes("word_bpe_49k.json", tokenizer_dir))
