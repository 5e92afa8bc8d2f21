import hashlib

from pyspark.sql import functions as F

from tarmac.llm import lexicon_fingerprints as lf


def test_edited_copies_and_likeness(spark, data_dir, monkeypatch):
    monkeypatch.setattr(lf, "PART_DOCS", 70)  # several parts
    folder = f"{data_dir}/sf0.01"
    docs = sorted(((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()), reverse=True)
    out = {r.doc_id: r for r in lf.edited_document_fingerprints(spark, folder).collect()}
    assert len(out) == len(docs)
    by_text = {}
    for k, (i, text) in enumerate(docs):
        after, half = docs[(k + 1) % len(docs)], len(text) // 2
        edited = text[: len(text) - half] + after[1][:half]
        assert out[i].n_chars == len(text) and out[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest(), i
        assert by_text.setdefault(text, out[i].fingerprint) == out[i].fingerprint
        assert 0 <= out[i].near_edited <= 1 and 0 <= out[i].near_next <= 1
        if after[1] == text:
            assert out[i].near_next == 1
    mean = [sum(getattr(r, c) for r in out.values()) / len(out) for c in ("near_edited", "near_next")]
    assert mean[0] > 0.08 > 0.03 > mean[1], mean
    assert len({r.fingerprint for r in out.values()}) > 0.95 * len(by_text)


def test_odd_rows(spark, tmp_path):
    rows = [(1, None), (5, ""), (5, ""), (None, "some words"), (9, "é " * 5), (-3, "one")]
    for name, some in (("odd", rows), ("one", rows[-1:]), ("none", [])):
        spark.createDataFrame(some, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert lf.edited_document_fingerprints(spark, f"{tmp_path}/{name}").count() == len(some)
    alone = lf.edited_document_fingerprints(spark, f"{tmp_path}/one").first()
    assert alone.near_edited == alone.near_next == 1


def test_lexicon_keeps_the_band(spark):
    docs = spark.createDataFrame([(i, f"all {'some' if i % 20 == 0 else ''} only{i}") for i in range(200)], "doc_id long, text string")
    kept = docs.limit(1).select(*(lf.lexicon_terms(F.lit(w), lf.build_lexicon(docs)).alias(w.replace(" ", "_")) for w in ("some all only7", "some"))).first()
    assert kept[0] == kept[1] and len(kept[1]) == 1
