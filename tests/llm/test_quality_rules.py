import re
from collections import Counter

import pytest

from tarmac.llm.quality_rules import RULES, document_quality, judge

CLEAN = "The river rose slowly over night and by morning the lower fields were under water again."
#: Made up: clean prose, junk of several kinds, and odd rows.
TEXTS = [
    CLEAN, CLEAN + "\n" + CLEAN, None, "", "  \n\t ", "too short", "é ñ ü a b c d e f\x0bg h i", "word " * 50,
    " ".join(w + "###" for w in CLEAN.split()), CLEAN.upper() + " " + "NOW!! " * 3, " ".join(f"{w} {w}" for w in CLEAN.split()), "same line here\n" * 2 + "x" * 70000 + " " + CLEAN,
]


def naive(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    dups = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(repeated), failed


def test_counts_match_plain_reading(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, kept string")
    rows = {r.doc_id: r for r in judge(docs).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == naive(text), i
    assert [i for i, r in sorted(rows.items()) if r.kept] == [0]
    assert judge(docs.limit(0)).count() == 0


def test_order_of_rules_does_not_change_verdicts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 5)], "doc_id long, text string").coalesce(1)
    verdicts = [{r.doc_id: r.kept for r in judge(docs, rules, sample).collect()} for rules, sample in ((RULES, 3), (RULES[::-1], 0), (RULES, 10**6))]
    assert verdicts[0] == verdicts[1] == verdicts[2]


def test_labelled_documents(spark, data_dir):
    """Documents labelled good stay and those labelled bad go, but for those that the base counts decide."""
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = document_quality(spark, f"{data_dir}/sf0.1").where("NOT base_failed").join(labels, "doc_id").groupBy("quality").agg({"*": "count", "n_words": "max"}, ).collect()
    kept = document_quality(spark, f"{data_dir}/sf0.1").where("kept").join(labels, "doc_id").groupBy("quality").count().collect()
    total, stay = {r.quality: r["count(1)"] for r in rows}, {r.quality: r["count"] for r in kept}
    assert stay[1] == pytest.approx(total[1], rel=0.01) and stay.get(0, 0) <= 0.05 * total[0]
