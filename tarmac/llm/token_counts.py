"""Token counts without token ids.

A text's count is the sum over its distinct pre-tokens of frequency times
pieces. The pieces of a pre-token are counted once per distinct pre-token that
a worker meets, and joined to each document's frequencies in the same task, so
that nothing is shuffled.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import pretokens


def _count_batches(content: bytes):
    def run(batches):
        tokenizer = Tokenizer.from_str(content.decode())
        special = [t["content"] for t in json.loads(content)["added_tokens"]]
        apart = regex.compile("|".join(map(regex.escape, special))) if special else None
        memory = pretokens.Memory(lambda tokens: [len(e.ids) for e in tokenizer.encode_batch_fast(tokens, add_special_tokens=False)])
        for batch in batches:
            texts, counts = batch.column("text").to_pylist(), []
            for a, b in pretokens.slices(texts):
                frequencies, marks = [], []
                for text in texts[a:b]:
                    parts = apart.split(text or "") if apart else [text or ""]
                    marks.append(len(parts) - 1)  # a special string counts as one token
                    frequencies.append(Counter(t for part in parts for t in pretokens.split(part)) if len(parts) > 1 else Counter(pretokens.split(parts[0])))
                memory.learn(t for f in frequencies for t in f)
                counts += [m + sum(n * memory[t] for t, n in f.items()) for m, f in zip(marks, frequencies)]
            others = [c for c in batch.schema.names if c != "n_tokens"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(counts, pa.int64())], names=[*others, "n_tokens"])

    return run


def count_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with ``n_tokens`` of the whole ``text`` for a byte-level tokenizer file; 0 for NULL and empty texts."""
    docs = docs.drop("n_tokens")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_count_batches(vocabulary), f"{fields}, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more tokens than ``limit``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(docs, pretokens.vocabulary_bytes("byte_bpe_50k.json", tokenizer_dir)).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
