"""Prepares a folder's documents for training, stage by stage.

Each stage works on all that the one before it kept, and is written as Parquet
and read again in between. All but the last return the columns of
``documents``; the last returns the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import near_dedup, packing, pretokens, quality_rules, secret_scan, suffix_dedup
from tarmac.session import Scratch

#: Percent of their word shingles that two documents share to count as copies.
COPY_SIMILARITY = 80
#: Bytes of a passage that may stand only once; about 50 short words.
PASSAGE_BYTES = 200


def _change(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``stage`` to ids and texts. All other columns pass by it unchanged, whatever their names, but ``n_chars`` follows the text."""
    fresh = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text")}
    others = F.struct("doc_id", *[c for c in docs.columns if c not in fresh]).alias("document")
    after = stage(docs.select("doc_id", "text", others))
    return after.select(*[(fresh[f.name] if f.name in fresh else F.col("document")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return _change(docs, lambda d: quality_rules.judge(d).where("kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id from each group of near copies; a row without an id stays if it has no copy."""
    kept = near_dedup.near_duplicates(docs, Scratch(spark), COPY_SIMILARITY).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that also stand elsewhere."""
    rest = F.when(F.col("text").isNotNull(), F.col("kept_bytes").cast("string"))
    return _change(docs, lambda d: suffix_dedup.remove_repeats(d, Scratch(spark), PASSAGE_BYTES, whole_characters=True).withColumn("text", rest))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a mark in place of every secret."""
    return _change(docs, lambda d: secret_scan.redact(secret_scan.find_secrets(d)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(docs.select("doc_id", "text"), pretokens.vocabulary_bytes("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("repeated passages", remove_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        before, docs = docs, scratch.store(stage(spark, docs, folder), name.replace(" ", "-"))
        if name != STAGES[0][0]:
            scratch.drop(before)
    return docs
