"""Repeated strings against a brute-force search over small made-up corpora."""

from collections import Counter

import numpy as np
import pytest

from tarmac.llm.suffix_dedup import remove_repeats, repeated_spans, repeated_windows
from tarmac.session import Scratch

SCHEMA = "doc_id long, text string, note string"


def brute_force(texts, length=400):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(d.translate(None) if not gone.any() else bytes(b for b, g in zip(d, gone) if not g))
    return out


def corpus():
    """Made-up texts: shared passages at the length limit, copies, loops, and odd rows."""
    rng = np.random.default_rng(3)

    def prose(n):
        return "".join(rng.choice(list("abcdeé fghij\n"), n))

    passage, short, whole = prose(700), prose(340), prose(2000)
    texts = [None, "", "word", whole, whole, whole[:900] + "X" + whole[901:], prose(500) + passage + prose(300), passage + prose(90), prose(40) + passage[100:600]]
    texts += [prose(60) + short + prose(60) for _ in range(12)]
    texts += ["ab" * 600, "ab" * 205, "x" * 399, "x" * 400, "y" * 401, prose(3000) + whole[500:950]]
    exact = "".join(rng.choice(list("klmnop"), 400))
    return texts + ["q" + exact + "r", exact + "s", "t" + exact[1:] + "u"]


@pytest.mark.parametrize("sorted_pieces", [20_000, 1])
def test_matches_brute_force(spark, sorted_pieces):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    want = brute_force(texts)
    spans = {r.doc_id: (r.starts, r.ends) for r in repeated_spans(docs, Scratch(spark), sorted_pieces=sorted_pieces).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for a, b in zip(*spans.get(i, ((), ()))):
            gone[a:b] = True
        assert bytes(np.frombuffer(data, np.uint8)[~gone]) == want[i], i


def test_kept_bytes_and_counts(spark):
    text = "".join(np.random.default_rng(5).choice(list("abcdefgh "), 1000))
    docs = spark.createDataFrame([(1, text[:500] + "!", None), (2, "?" + text[:450], "x"), (3, None, None), (None, text, None)], SCHEMA)
    rows = {r.doc_id: r for r in remove_repeats(docs, Scratch(spark)).collect()}
    assert bytes(rows[1].kept_bytes) == (text[450:500] + "!").encode() and (rows[1].n_removed, rows[1].n_spans) == (450, 1)
    assert bytes(rows[2].kept_bytes) == b"?"
    assert bytes(rows[3].kept_bytes) == b"" and rows[3].n_removed == 0
    assert bytes(rows[None].kept_bytes) == text.encode()
    assert remove_repeats(docs.limit(0), Scratch(spark)).count() == 0


def test_bucket_refinement_finds_equal_windows():
    data = np.random.default_rng(1).integers(0, 256, 3000).astype(np.uint8)
    data[2000:2450] = data[100:550]
    valid = np.arange(3000) <= 2600
    flags = repeated_windows(data, valid)
    assert set(np.flatnonzero(flags)) == {*range(100, 151), *range(2000, 2051)}
