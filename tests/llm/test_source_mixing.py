"""Source targets against a plain resharing of the excess, and the copies that follow from them."""

import random
from collections import Counter

import pytest

from tarmac.llm.source_mixing import add_copies, count_words, mix_sources, source_rates
from tarmac.session import Scratch

SCHEMA = "doc_id long, source string, text string, copies string"


def reshared(sizes):
    """Targets of sources in order: what exceeds three times a source's size goes to the others by weight, again and again."""
    weights, targets, left = [1 + i % 3 for i in range(len(sizes))], [0.0] * len(sizes), float(sum(sizes))
    while left > 1e-9:
        open_ = [i for i in range(len(sizes)) if targets[i] < 3 * sizes[i] - 1e-9]
        share, left = left / sum(weights[i] for i in open_), 0.0
        for i in open_:
            targets[i] += share * weights[i]
            left += max(0.0, targets[i] - 3 * sizes[i])
            targets[i] = min(targets[i], 3.0 * sizes[i])
    return targets


def corpus(spark):
    """Sources of very different sizes, one of them without words and one NULL."""
    rng, rows = random.Random(4), []
    for source, count in (("a", 400), ("B", 5), ("", 30), ("é", 2), ("zero", 3), (None, 60), ("c", 90)):
        for _ in range(count):
            rows.append((len(rows), source, "  " if source == "zero" else "word \n" * rng.randint(1, 60), None))
    return spark.createDataFrame(rows + [(len(rows), "a", None, None)], SCHEMA)


def test_targets_and_copies(spark):
    sized = count_words(corpus(spark))
    rates = source_rates(sized, Scratch(spark))
    sizes = Counter()
    for r in sized.collect():
        sizes[r.source] += r.size
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = dict(zip(order, reshared([sizes[s] for s in order])))
    assert {r.source: r.target for r in rates.collect()} == pytest.approx(want)

    rows = add_copies(sized, rates).collect()
    assert len(rows) == sized.count()
    for source, target in want.items():
        own = [r for r in rows if r.source == source]
        rate = target / sizes[source] if sizes[source] else 0
        assert all(int(rate) <= r.copies <= int(rate) + 1 and r.copies <= 3 for r in own)
        assert abs(sum(r.copies * r.size for r in own) - target) <= max(r.size for r in own)
    again = add_copies(sized.repartition(5), source_rates(sized, Scratch(spark))).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in rows}


def test_mix_repeats_whole_rows(spark):
    docs = corpus(spark)
    copies = {r.doc_id: r.copies for r in add_copies(count_words(docs), source_rates(count_words(docs), Scratch(spark))).collect()}
    mixed = mix_sources(docs, Scratch(spark))
    assert mixed.schema == docs.schema
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({d: n for d, n in copies.items() if n})
    assert mix_sources(docs.limit(0), Scratch(spark)).count() == 0
