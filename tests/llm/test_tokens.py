"""Encoding, counting and packing against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tarmac.llm import byte_bpe, packing, pretokens, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
#: Made-up texts with odd white space, scripts, long runs and special strings.
TEXTS = [None, "", " ", "\n\n  x \t\r\n", "It's 12345 o'clock, isn't it?", "日本語のテスト 🎉🎉 ñandú é", "a" * 3000, "<|endoftext|>x <|endoftext|>", "!!!'s  'S", "  á ΑΣ Σ", "word " * 6000, "0" * 50, "a\x01b \x01 don't \x01c \x01\x01"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], None)], "doc_id long, text string, ids string")


def test_byte_pairs_match_library_and_decode(docs):
    content = pretokens.vocabulary_bytes("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=pretokens.PATTERN, mergeable_ranks=byte_bpe.read_ranks(content), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, content), content).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")
    assert byte_bpe.encode(docs.limit(0), content).count() == 0


def test_long_words_match_library():
    content = pretokens.vocabulary_bytes("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=pretokens.PATTERN, mergeable_ranks=byte_bpe.read_ranks(content), special_tokens={})
    encoder, rng = byte_bpe.Encoder(content), random.Random(4)
    words = ["".join(rng.choices(letters, k=n)) for letters in ("ab", "etaoinshrdlu", "\u00e9\u65e5x") for n in (1023, 1024, 1025, 5000)]
    words += ["a" * 100_000, "".join(rng.choices("etaoinshrdlucmfwyp", k=200_000))]
    for word, ids in zip(words, encoder.encode(words)):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode_ordinary(word), (word[:20], len(word))


def test_counts_match_library(docs):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for r in token_counts.count_tokens(docs, pretokens.vocabulary_bytes("byte_bpe_50k.json")).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids), r.doc_id


def test_packing_places_every_token_once(spark, docs):
    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    rows = packing.pack_documents(docs, pretokens.vocabulary_bytes("word_bpe_49k.json")).collect()
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want = [(k, at, len(p), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in p))) for k, at in enumerate(range(0, len(ids), 4096)) if (p := ids[at : at + 4096])]
        assert sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i}) == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 4096
    assert packing.pack_documents(docs.limit(0), pretokens.vocabulary_bytes("word_bpe_49k.json")).count() == 0


def test_bin_completion_improves_on_best_fit():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # capacity 15: best fit needs 3 bins, the sum allows 2
    assert sum(lengths) == 30 and len(packing.pack(lengths, 15)) == 2
    rng = random.Random(2)
    for _ in range(30):
        lengths = [rng.randint(1, 4096) for _ in range(rng.randint(1, 300))]
        bins = packing.pack(lengths)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 4096 for b in bins)
        assert len(bins) <= len(packing.best_fit(lengths))


def test_search_goes_back_to_earlier_bins():
    lengths = [2856, 2244, 1632, 1632, 1428, 816, 612, 612, 408]  # the fullest filling around 2856 leaves no packing into 3
    assert len(packing.best_fit(lengths)) == 4
    bins, settled = packing.search(lengths)
    assert len(bins) == 3 and settled and all(sum(lengths[i] for i in b) <= 4096 for b in bins)
    assert packing.search(lengths, steps=1) == (packing.best_fit(lengths), False)
    assert packing.least_bins([9, 9, 9, 7, 7], 15) == len(packing.pack([9, 9, 9, 7, 7], 15)) == 4


def test_least_filled_sequences_are_packed_together(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "'' AS text")
    rows = packing.pack_documents(docs, pretokens.vocabulary_bytes("word_bpe_49k.json"), cell_docs=10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300)) and sorted(r.offset for r in rows) == list(range(300))
    assert len({r.sequence_id for r in rows}) == 1


def test_forgetting_keeps_what_the_slice_needs(monkeypatch):
    monkeypatch.setattr(pretokens, "REMEMBERED", 3)
    memory = pretokens.Memory(lambda keys: [k * 2 for k in keys])
    for some in ([1, 2], [2, 3, 4], [1, 5, 6, 7, 8]):
        memory.learn(iter(some))
        assert [memory[k] for k in some] == [k * 2 for k in some]
