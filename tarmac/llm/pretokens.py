"""Splitting texts into pre-tokens, and a bounded memory of what was worked out for each distinct one."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import regex

#: How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct keys that a worker remembers; it forgets all and starts anew beyond that.
REMEMBERED = 600_000
#: Characters of text that are handled at once.
SLICE_CHARS = 2_000_000

split = regex.compile(PATTERN).findall


def vocabulary_bytes(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read once on Spark's driver and sent to the tasks; its size doesn't grow with the data."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class Memory(dict):
    """key -> value, filled for all unknown keys of a slice at once."""

    def __init__(self, work_out: Callable[[list], Iterable]):
        self._work_out = work_out

    def learn(self, keys: Iterable) -> None:
        keys = set(keys)
        unknown = [k for k in keys if k not in self]
        if len(self) + len(unknown) > REMEMBERED:
            self.clear()
            unknown = list(keys)
        if unknown:
            self.update(zip(unknown, self._work_out(unknown)))


def slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``limit`` characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= limit:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
