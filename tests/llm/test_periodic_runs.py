"""Periodic runs against a brute-force search, and what is left of looping texts."""

import random

import numpy as np
import pytest

from tarmac.llm import periodic_runs as runs
from tarmac.llm.periodic_runs import WaveletTree, find_runs, periodic_runs


def brute_force(words):
    """Every stretch by period, start and end, shortest periods first."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_matches_brute_force():
    rng = random.Random(1)
    for _ in range(600):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.choice([0, 1, 5, 6, 20, 90]))]
            if len(words) > 10:
                at, period = rng.randrange(len(words)), rng.randint(1, 12)
                for i in range(at + period, rng.randint(at, len(words))):
                    words[i] = words[i - period]
            texts.append(words)
        sizes = np.array([len(t) for t in texts])
        got = zip(*(x.tolist() for x in find_runs(np.array(sum(texts, []), np.int64), sizes)))
        want = [(start + before, length, period) for before, t in zip(np.cumsum(sizes) - sizes, texts) for start, length, period in brute_force(t)]
        assert sorted(got) == sorted(want), texts


def test_wavelet_tree_counts_and_selects():
    rng = np.random.default_rng(2)
    values = rng.permutation(200)
    low = rng.integers(0, 199, 500)
    high = rng.integers(low + 1, 201)
    tree, value = WaveletTree(values), rng.integers(0, 200, 500)
    rank = rng.integers(0, high - low)
    assert tree.smaller(low, high, value).tolist() == [int((values[a:b] < v).sum()) for a, b, v in zip(low, high, value)]
    assert tree.smallest(low, high, rank).tolist() == [int(np.sort(values[a:b])[r]) for a, b, r in zip(low, high, rank)]


@pytest.mark.parametrize("chunk", [1, 1 << 20])
def test_collapses_runs(spark, monkeypatch, chunk):
    monkeypatch.setattr(runs, "CHUNK", chunk)
    looping = "start " + "one  two\n" * 5 + "one end " + "no " * 6
    docs = spark.createDataFrame([(1, looping, "kept"), (2, None, None), (3, "", None), (4, "a b\tc", None), (None, "\x1f " * 9, None), (1, looping, "kept")], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert [tuple(r) for r in rows[1].runs] == [(1, 11, 2), (13, 6, 1)] and tuple(rows[1].strongest_run) == (13, 6, 1)
    assert rows[1].collapsed == "start one two end no"
    assert [(rows[i].runs, rows[i].strongest_run, rows[i].collapsed) for i in (2, 3, 4)] == [([], None, ""), ([], None, ""), ([], None, "a b c")]
    assert rows[None].collapsed == "\x1f" and periodic_runs(docs).count() == 6
    assert periodic_runs(docs.limit(0)).count() == 0


def test_long_loops_are_fast():
    words = np.tile(np.arange(70), 5000)
    assert [x.tolist() for x in find_runs(words, np.array([len(words)]))] == [[0], [350_000], [70]]
