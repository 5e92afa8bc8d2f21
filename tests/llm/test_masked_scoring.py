import numpy as np
from pyspark.sql import functions as F

from tarmac.llm import masked_scoring
from tarmac.llm.masked_scoring import LEAVES, UNSEEN, Network, _neighbours, build_vocabulary, document_scores, score, train
from tarmac.session import Scratch


def test_held_out_text_is_predicted_better_than_by_frequency(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text").where("lang = 'en'").repartition(4, "doc_id")
    seen, unseen, scratch = docs.where("doc_id % 5 > 0"), docs.where("doc_id % 5 = 0"), Scratch(spark)
    vocabulary = build_vocabulary(seen, scratch)
    weights = Network.start(vocabulary.reader.leaf_logs), train(seen, vocabulary)
    total = [score(unseen, vocabulary, w, scratch).agg(F.sum("log_likelihood") / F.sum("n_words")).first()[0] for w in weights]
    assert total[1] > total[0] + 0.05, total


def test_untrained_scores_are_word_frequencies(spark, monkeypatch):
    monkeypatch.setattr(masked_scoring, "KNOWN", 50)  # leaves "c" and "zebra" to the join
    texts = ["a b a c", "b a " * 50 + "zebra", None, "a zebra unheard"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, rare_words string")
    scratch = Scratch(spark)
    vocabulary = build_vocabulary(docs.where("doc_id < 3"), scratch)
    counts = {r.word: r.n for r in vocabulary.counts.collect()}
    assert counts == {"a": 52, "b": 51, "c": 1, "zebra": 1}
    out = {r.doc_id: r.log_likelihood for r in score(docs, vocabulary, Network.start(vocabulary.reader.leaf_logs), scratch).collect()}
    total = 105 + UNSEEN * LEAVES
    for i, text in enumerate(texts):
        assert np.isclose(out[i], sum(np.log(counts.get(w, UNSEEN) / total) for w in (text or "").split()), rtol=1e-5), i


def test_probabilities_of_all_leaves_add_up_to_one():
    rng = np.random.default_rng(3)
    network = Network(Network.start(np.log(rng.integers(1, 50, LEAVES))))
    network.tree[:] += rng.normal(0, 0.5, network.tree.shape)
    near = _neighbours(np.array([5, 9, 2, 7, 1]))[:, 2:3]
    assert np.isclose(np.exp(network.log_probabilities(near.repeat(LEAVES, axis=1), np.arange(LEAVES))).sum(), 1, atol=1e-4)


def test_order_matters_and_odd_rows(spark, tmp_path):
    sentence = "the cat sat on the mat and the dog lay by the door "
    rows = [(i, sentence * 40) for i in range(60)] + [(100, " ".join(sorted((sentence * 40).split()))), (101, None), (102, " \n"), (103, "unseen"), (None, "the")]
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int").write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in document_scores(spark, str(tmp_path)).collect()}
    assert out[0].per_word > out[100].per_word
    assert (out[101].n_words, out[101].log_likelihood, out[101].per_word) == (0, 0.0, None) == tuple(out[102][1:])
    assert out[103].n_words == 1 and np.isfinite(out[103].per_word)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_scores(spark, f"{tmp_path}/none").count() == 0
