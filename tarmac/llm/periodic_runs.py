"""Periodic runs: stretches of words that say the same few words over and over.

A run is a stretch whose words are the same ``period`` words apart, with the
smallest such period, at least ``EXPONENT`` periods and ``LENGTH`` words long,
that no neighbouring word extends.

The search is internal pattern matching. A run of period q holds a whole
aligned block of 2**k words, with q < 2**k <= 2q, and the block's next or
previous occurrence is exactly q words away: within a run, the occurrences of
such a block form a progression whose step is the period. So:

1. Suffixes are sorted by their first 2, 4, 8, ... words. After each step, the
   suffixes that start like an aligned block are an interval of the suffix array.
2. A wavelet tree over the suffix array answers, for all blocks at once, which
   position in such an interval comes next after the block, and which before it.
3. A distance that fits the block's size is a candidate period. Neighbouring
   blocks with one period are joined, and their ends are found word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.bytestext import byte_arrays

#: Periods that a run holds at least. The search relies on four or more.
EXPONENT = 4
#: Words that a run holds at least. The search relies on four or more.
LENGTH = 6
#: Bytes of short texts that are searched together; a longer text is searched alone, as a whole.
CHUNK = 1 << 20

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_SQL = "struct<start:bigint,length:bigint,period:bigint>"
_ADDED = {"runs": f"array<{_RUN_SQL}>", "strongest_run": _RUN_SQL, "collapsed": "binary"}


class WaveletTree:
    """Numbers split by their bits, the highest first; each level counts the zeros up to every place."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int64)
            np.cumsum(~ones, out=zeros[1:])
            self._levels.append((1 << bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers at the places from ``low`` up to ``high`` are smaller than ``value``."""
        count = np.zeros_like(low)
        for bit, zeros in self._levels:
            a, b, one = zeros[low], zeros[high], (value & bit) > 0
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number of the given rank (from 0) among those at the places from ``low`` up to ``high``."""
        value = np.zeros_like(low)
        for bit, zeros in self._levels:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            value += np.where(one, bit, 0)
            rank = np.where(one, rank - (b - a), rank)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def _repeated_blocks(pairs: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
    """Suffixes whose first two words come again, in order, and the aligned blocks that come again.

    ``pairs`` identifies each word together with the next one. A block is given by its position, its size
    and the interval of the suffixes that start like it.
    """
    n = len(pairs)
    bucket, suffixes = np.full(n + 1, -1), np.arange(n)
    places, members, key, size, blocks, repeated = np.arange(n), np.arange(n), pairs, 2, [], None
    while True:
        order = np.argsort(key)
        key, members = key[order], members[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
        counts = np.diff(np.append(first, len(key)))
        low, count = np.repeat(places[first], counts), np.repeat(counts, counts)
        bucket[members], suffixes[places] = low, members
        again = count > 1
        places, members, low, count = places[again], members[again], low[again], count[again]
        if repeated is None:
            repeated = places
        aligned = members % size == 0
        start = np.searchsorted(repeated, low[aligned])
        blocks.append((members[aligned], np.full(aligned.sum(), size), start, start + count[aligned]))
        if size * EXPONENT > longest or not len(members):
            return suffixes[repeated], *map(np.concatenate, zip(*blocks))
        key = bucket[members] * (n + 1) + bucket[members + size] + 1
        size *= 2


def _reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words in a row, from ``at`` on in the direction of ``step``, equal the word one period later."""
    done, left, width = np.zeros_like(at), np.arange(len(at)), 4
    while len(left):
        ahead = at[left, None] + step * (done[left, None] + np.arange(width))
        later = ahead + period[left, None]
        inside = (ahead >= 0) & (later < len(words))
        same = inside & (words[np.where(inside, ahead, 0)] == words[np.where(inside, later, 0)])
        equal = np.where(same.all(axis=1), width, same.argmin(axis=1))
        done[left] += equal
        left = left[equal == width]
        width = min(width * 2, max(4, (1 << 20) // max(1, len(left))))
    return done


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and then period.

    ``words`` are numbers from 0 that stand for the words of several texts in a row, ``sizes`` the words of
    each text. A run lies within one text; its start counts from the first word of all.
    """
    none = (np.zeros(0, np.int64),) * 3
    if sizes.max(initial=0) < LENGTH:
        return none
    kinds = int(words.max()) + 2
    own = np.repeat(np.arange(len(sizes)), sizes) * kinds + words
    following = np.append(words[1:], 0)
    following[np.cumsum(sizes[sizes > 0]) - 1] = kinds - 1  # the last word of a text has none after it
    suffixes, at, size, low, high = _repeated_blocks(own * kinds + following, int(sizes.max()))
    if not len(at):
        return none
    tree = WaveletTree(suffixes)
    rank = tree.smaller(low, high, at)
    after, before = rank + 1 < high - low, rank > 0
    step = np.concatenate([
        tree.smallest(low[after], high[after], rank[after] + 1) - at[after],
        at[before] - tree.smallest(low[before], high[before], rank[before] - 1),
    ])
    start = np.concatenate([at[after], at[before] - step[after.sum() :]])
    size = np.concatenate([size[after], size[before]])
    fits = (step < size) & (2 * step >= size)
    start, size, step = start[fits], size[fits], step[fits]
    if not len(start):
        return none

    # Each candidate says that ``size`` words from ``start`` on equal those one step later. Touching ones are joined.
    order = np.lexsort((start, step))
    start, end, step = start[order], (start + size)[order], step[order]
    opens = np.concatenate([[True], (step[1:] != step[:-1]) | (start[1:] > end[:-1])])
    start, end, step = start[opens], end[np.append(opens[1:], True)], step[opens]
    start, end = start - _reach(own, start - 1, step, -1), end + _reach(own, end, step, 1)
    length = end - start + step
    long = length >= np.maximum(LENGTH, EXPONENT * step)
    start, length, step = start[long], length[long], step[long]
    # A multiple of a run's period gives the same stretch again.
    order = np.lexsort((step, length, start))
    start, length, step = start[order], length[order], step[order]
    new = np.concatenate([[True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])]) if len(start) else order
    start, length, step = start[new], length[new], step[new]
    order = np.lexsort((step, start))
    return start[order], length[order], step[order]


def _strongest(lengths: list[int], periods: list[int]) -> int:
    """Place of the run with the most periods; the first of equal ones."""
    best = 0
    for i in range(1, len(lengths)):
        if lengths[i] * periods[best] > lengths[best] * periods[i]:
            best = i
    return best


def _search(texts: list[np.ndarray]) -> tuple[list, list, list]:
    """Runs, strongest run and collapsed text of each text."""
    split = [t.tobytes().split() for t in texts]  # at ASCII white space
    sizes = np.array([len(words) for words in split])
    every = pa.array([w for words in split for w in words], pa.large_binary()).dictionary_encode().indices
    start, length, period = find_runs(every.to_numpy().astype(np.int64), sizes)
    begins = np.cumsum(sizes) - sizes
    bounds = np.searchsorted(start, np.append(begins, sizes.sum())).tolist()
    runs, strongest, collapsed = [], [], []
    for words, begin, a, b in zip(split, begins.tolist(), bounds, bounds[1:]):
        if a == b:
            runs.append([]), strongest.append(None), collapsed.append(b" ".join(words))
            continue
        own = [{"start": s - begin, "length": n, "period": p} for s, n, p in zip(start[a:b].tolist(), length[a:b].tolist(), period[a:b].tolist())]
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, start[a:b] - begin + period[a:b], 1)
        np.add.at(edges, start[a:b] - begin + length[a:b], -1)
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
        runs.append(own), strongest.append(own[_strongest(length[a:b].tolist(), period[a:b].tolist())])
        collapsed.append(b" ".join([words[i] for i in kept]))
    return runs, strongest, collapsed


def _run_batches(batches):
    for batch in batches:
        texts, at = byte_arrays(batch.column("text")), 0
        ends = np.cumsum([len(t) for t in texts])
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK, side="right")))
            runs, strongest, collapsed = _search(texts[at:upto])
            rows = batch.slice(at, upto - at)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(runs, pa.list_(_RUN)), pa.array(strongest, _RUN), pa.array(collapsed, pa.binary())], names=[*rows.schema.names, *_ADDED]
            )
            at = upto


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the periodic runs of ``text``.

    ``runs`` lists all runs by start and then period, in words counted from 0; ``strongest_run`` is the one with
    the most periods (the first of equal ones), NULL without runs; ``collapsed`` is the text without the words that
    only repeat, each run keeping its first period, joined by single spaces. NULL and empty texts have no runs and
    an empty ``collapsed``. Columns of ``docs`` that have one of the added names are replaced.
    """
    docs = docs.drop(*_ADDED)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    found = docs.mapInArrow(_run_batches, ", ".join([*fields, *(f"{c} {t}" for c, t in _ADDED.items())]))
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
