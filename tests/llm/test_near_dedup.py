"""Components against a comparison of all pairs, on made-up copies."""

import random
import re

import numpy as np
import pytest

from tarmac.llm import near_dedup
from tarmac.llm.near_dedup import document_components, near_duplicates
from tarmac.session import Scratch


def naive(rows):
    sets = {}
    for i, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                label[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def check(rows, out):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in out}
    assert got == naive(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


@pytest.mark.parametrize("block_docs", [256, 5])
def test_matches_all_pairs(spark, monkeypatch, block_docs):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(near_dedup, "PART_DOCS", 16)
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdefghéß") for _ in range(rng.randint(1, 9))) for _ in range(800)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    texts = [None, "", " \n ", "one two", "One  TWO\n", "one two three", "É a", "é a"]
    line = " ".join(prose(12))
    for _ in range(40):
        texts.append(" ".join(prose(rng.randint(3, 150))) + "\n" + line)
    for edits in (1, 2, 3):  # edits so many that only some pairs of copies stay linked
        base = prose(120)
        for _ in range(40):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary) + "x"
            texts.append(" ".join(copy))
    texts += [texts[50]] * 30
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, doc string").repartition(4)
    check(rows, near_duplicates(docs, Scratch(spark)).collect())
    assert near_duplicates(docs.limit(0), Scratch(spark)).count() == 0


def test_matches_all_pairs_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    check(rows, document_components(spark, folder).collect())


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, "other words here"), (7, text + " end")], "doc_id long, text string")
    rows = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs, Scratch(spark)).collect()), key=str)
    assert rows == [(3, 3, True), (3, 3, True), (7, 3, False), (None, 3, False), (None, None, True)]


def test_matches_follow_the_similarity():
    assert [near_dedup.least_matches(s) for s in (85, 80, 50)] == [17, 15, 5]
    with pytest.raises(ValueError):
        near_dedup.least_matches(20)
    first, second = np.arange(32, dtype=np.int32), np.arange(32, dtype=np.int32)
    second[15:] += 100  # 15 coordinates agree
    own = np.arange(90, dtype=np.uint64)
    assert near_dedup.Block([1], [own], first[None], 80).links(2, own[:72], second) == [(2, 1)]


def test_a_shared_passage_costs_no_comparison_of_all(spark, monkeypatch):
    """Documents that share a long made-up licence, but aren't copies: the texts read twice don't grow with the square of their number."""
    rng, links, compared = random.Random(9), near_dedup._links, []
    licence = " ".join(f"term{i}" for i in range(150))
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(110)) + " " + licence for _ in range(1600)]
    texts += [texts[5] + " more", texts[900].replace("term7 ", "")]

    def counted(placed, *args):
        compared.append(placed.count())
        return links(placed, *args)

    monkeypatch.setattr(near_dedup, "_links", counted)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), Scratch(spark)).where("NOT kept").collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1600, 5), (1601, 900)}
    assert sum(compared) < 3 * len(texts)


def test_recall_at_the_asked_similarity(spark):
    """Made-up pairs that share 85 to 87 of 100 shingles: all are found."""
    rng, rows = random.Random(10), []
    for i in range(1500):
        words = [f"w{rng.randrange(10**9)}" for _ in range(104)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[: 104 - rng.choice([13, 14, 15])]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark))
    assert found.where("NOT kept AND component_id = doc_id - 1").count() == 1500
