"""Components of made-up graphs against known answers."""

from tarmac.operators import components
from tarmac.session import Scratch


def labels(spark, pairs):
    return {r.id: r.component for r in components.linked_components(spark.createDataFrame(pairs, "a long, b long"), Scratch(spark)).collect()}


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    stored = []
    store = Scratch.store
    monkeypatch.setattr(Scratch, "store", lambda self, *a: stored.append(1) or store(self, *a))
    chain = [((i * 7919) % 1009, ((i + 1) * 7919) % 1009) for i in range(1000)]
    out = labels(spark, chain)
    assert len(out) == 1001 and len(set(out.values())) == 1 and len(stored) <= 20


def test_stars_cycles_and_loops(spark):
    out = labels(spark, [(5, 1), (5, 2), (5, 3), (10, 11), (11, 12), (12, 10), (7, 7), (20, 21), (21, 20)])
    assert out == {1: 1, 2: 1, 3: 1, 5: 1, 10: 10, 11: 10, 12: 10, 20: 20, 21: 20}
    assert labels(spark, [(1, 1)]) == {}
