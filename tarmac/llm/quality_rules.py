"""Quality rules for documents, applied as a short-circuit cascade.

A document must pass every rule, so the verdict doesn't depend on their order
but the work does. Each task times all rules on the first documents it gets
and counts how many each rule rejects. From then on it asks the rules in order
of rejections per second, and stops at the first that rejects.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.bytestext import byte_arrays

#: Documents on which a task measures the rules before it orders them.
SAMPLE_DOCS = 100

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


class Page:
    """One text's words, lines and counts, each worked out when first asked for."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.words = data.tobytes().split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words: every byte but spaces and UTF-8 continuation bytes."""
        return int(np.count_nonzero(~_SPACE[self.data] & ((self.data & 0xC0) != 0x80)))

    @cached_property
    def n_symbols(self) -> int:
        return int(np.count_nonzero(_SYMBOL[self.data]))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.data.tobytes().split(b"\n") if line.split(None, 1)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 5-word windows that the text holds twice or more."""
        if self.n_words < 6:
            return 0
        ids = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)
        n = self.n_words - 4
        windows = sum((ids[k : k + n] ^ (ids[k : k + n] >> np.uint64(29))) * _ODD[k] for k in range(5))
        _, where, counts = np.unique(windows, return_inverse=True, return_counts=True)
        edges = np.zeros(self.n_words + 1, np.int32)
        twice = counts[where] > 1
        edges[:n] += twice
        edges[5 : n + 5] -= twice
        return int(np.count_nonzero(np.cumsum(edges[:-1])))

    @property
    def base_failed(self) -> bool:
        """Too short, or over a fifth of the words in repeated windows."""
        return self.n_words < 10 or 100 * self.n_repeat_words > 20 * self.n_words


def too_many_symbols(page: Page) -> bool:
    """More than one markup or currency symbol per ten words."""
    return 10 * page.n_symbols > page.n_words


def odd_word_length(page: Page) -> bool:
    """Mean word length outside 2 to 15 characters."""
    return not 2 * page.n_words <= page.word_chars <= 15 * page.n_words


def repeated_lines(page: Page) -> bool:
    """More than half of the lines repeat an earlier one."""
    return 2 * page.n_dup_lines > len(page.lines)


def shouting(page: Page) -> bool:
    """More than half of the words have capitals and no small letters."""
    return 2 * sum(w.isupper() for w in page.words) > page.n_words


def exclaiming(page: Page) -> bool:
    """More than three words in ten end with an exclamation mark."""
    return 10 * sum(w.endswith(b"!") for w in page.words) > 3 * page.n_words


def one_word_dominates(page: Page) -> bool:
    """One word makes up more than three tenths of the text."""
    return 10 * Counter(page.words).most_common(1)[0][1] > 3 * page.n_words


def stuttering(page: Page) -> bool:
    """More than three words in ten repeat the word before them."""
    return 10 * sum(map(eq, page.words, page.words[1:])) > 3 * page.n_words


RULES: tuple[Callable[[Page], bool], ...] = (too_many_symbols, odd_word_length, repeated_lines, shouting, exclaiming, one_word_dominates, stuttering)


class Cascade:
    """Asks rules until one rejects, the best rejection per second first."""

    def __init__(self, rules=RULES, sample_docs: int = SAMPLE_DOCS):
        self.rules, self._left = list(rules), sample_docs
        self._seconds, self._rejected = Counter(), Counter()

    def rejects(self, page: Page) -> bool:
        if not self._left:
            return any(rule(page) for rule in self.rules)
        for rule in self.rules:
            began = time.perf_counter()
            self._rejected[rule] += rule(page)
            self._seconds[rule] += time.perf_counter() - began
        verdict = any(rule(page) for rule in self.rules)
        self._left -= 1
        if not self._left:  # the added half document orders rules that rejected none by their cost
            self.rules.sort(key=lambda r: (self._rejected[r] + 0.5) / self._seconds[r], reverse=True)
        return verdict


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _judge(rules, sample_docs: int):
    def run(batches):
        cascade = Cascade(rules, sample_docs)
        for batch in batches:
            rows = []
            for data in byte_arrays(batch.column("text")):
                page = Page(data)
                rows.append((*(getattr(page, c) for c in _COUNTS), page.base_failed, not page.base_failed and not cascade.rejects(page)))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, pa.int64()) for c in columns[:5]), *(pa.array(c, pa.bool_()) for c in columns[5:])],
                names=[*batch.schema.names, *_COUNTS, "base_failed", "kept"],
            )

    return run


def judge(docs: DataFrame, rules=RULES, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``docs`` with word, symbol and repetition counts of ``text``, ``base_failed`` and ``kept``.

    NULL and empty texts have no words and are rejected. Columns of ``docs`` that have one of the added names are replaced.
    """
    docs = docs.drop(*_COUNTS, "base_failed", "kept")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_judge(rules, sample_docs), f"{fields}, {', '.join(f'{c} long' for c in _COUNTS)}, base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
