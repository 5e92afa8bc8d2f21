import corpus_pipeline

PROSE = "Quiet water ran under the old bridge while children counted boats and gulls circled above harbour walls near dusk."


def test_stages_take_effect(spark, tmp_path):
    """Made-up documents, one credential among them."""
    passage = " ".join(f"passage{i}" for i in range(60))
    texts = {
        1: PROSE, 2: PROSE, 3: "junk### " * 40, 4: None, 5: "Letters from home arrived late. password=hunter2222 was written on the last page of one.",
        6: " ".join(f"alpha{i}" for i in range(90)) + " " + passage, 7: passage + " " + " ".join(f"beta{i}" for i in range(90)),
    }
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "here", len(t or "")) for i, t in texts.items()], columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        seen[name] = {r.doc_id: r for r in docs.collect()}
    assert sorted(seen["quality rules"]) == [1, 2, 5, 6, 7] and sorted(seen["near duplicates"]) == [1, 5, 6, 7]
    last = seen["secrets"]
    assert last[1].text == PROSE and "[secret] was written" in last[5].text and "hunter" not in last[5].text
    assert "passage30" not in last[6].text + last[7].text and "alpha89" in last[6].text and "beta0" in last[7].text
    assert all(r.n_chars == len(r.text) for r in last.values())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [1, 5, 6, 7] and len({r.sequence_id for r in packed}) == 1


def test_columns_of_any_name_come_through(spark):
    """Made-up documents that share a passage of 55 short words."""
    passage = " ".join(a + b + "e" for a in "bdfgklmnprs" for b in "aeiou")
    names = ["kept", "starts", "secrets", "kept_id", "text_bytes", "document", "n_removed"]
    texts = [" ".join(f"{w}{i}" for i in range(40)) + " " + passage + " end " + w for w in ("alpha", "beta")]
    docs = spark.createDataFrame([(i, t, len(t), *[f"{n} {i}" for n in names]) for i, t in enumerate(texts)], ", ".join(["doc_id long, text string, n_chars long", *(f"{n} string" for n in names)]))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        schema, docs = docs.schema, stage(spark, docs, "")
        assert docs.schema.names == schema.names and [f.dataType for f in docs.schema] == [f.dataType for f in schema]
    rows = docs.collect()
    assert [tuple(r)[3:] for r in sorted(rows)] == [tuple(f"{n} {i}" for n in names) for i in range(2)]
    assert all(passage[20:-20] not in r.text and "a38" in r.text and r.n_chars == len(r.text) for r in rows)
