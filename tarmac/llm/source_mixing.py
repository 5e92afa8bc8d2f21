"""Mixing of sources to target weights by repeating and dropping whole documents.

Words are added up per source, and the corpus size is shared out among the
sources by weight, none getting more than ``MOST`` times its own size. That
gives each source a repetition rate. A document comes ``floor(rate)`` times,
plus once more with a probability of the remaining fraction, drawn from a hash
of its id, so that reruns agree.

Long documents make one draw stray far from the target where a source is small.
So ``SEEDS`` draws are added up per source, and the one that comes nearest is
taken. That needs sums only: no sorting, and a source of any size is combined
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.numbering import number_rows
from tarmac.session import Scratch

#: Weights of the sources in order, repeating.
WEIGHTS = (1, 2, 3)
#: Times its own size that a source gives at most.
MOST = 3
#: Draws to choose from per source.
SEEDS = 32

_WORD = r"[^\x20\x09-\x0D]+"
_ADDED = ("size", "source_size", "target", "copies")


def count_words(docs: DataFrame) -> DataFrame:
    """``docs`` with the words of ``text`` as ``size`` (0 for NULL)."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long"))


def _draw(seed: int | Column) -> Column:
    """A number from 0 to below 1 for each document and seed."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed) if isinstance(seed, int) else seed), 11) / F.lit(float(1 << 53))


def _fraction(rate: Column) -> Column:
    return rate - F.floor(rate)


def _level(totals: DataFrame) -> float:
    """Words per unit of weight that use up the whole corpus size when no source gives more than ``MOST`` times its own."""
    level, full = 0.0, -1
    while True:
        above = F.col("source_size") * MOST < F.lit(level) * F.col("weight")
        row = totals.agg(
            F.count_if(above).alias("full"), F.sum("source_size").alias("all"),
            F.sum(F.when(above, F.col("source_size") * MOST)).alias("fixed"), F.sum(F.when(~above, F.col("weight"))).alias("weight"),
        ).first()
        if row["full"] == full or not row["weight"]:
            return level
        level, full = (row["all"] - (row["fixed"] or 0)) / row["weight"], row["full"]


def source_rates(sized: DataFrame, scratch: Scratch, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per ``source`` (by code point, NULL last): ``source_size``, ``target`` words, repetition ``rate`` and the ``seed`` of its draw."""
    totals = number_rows(sized.groupBy("source").agg(F.sum("size").alias("source_size")), [F.col("source").asc_nulls_last()], name="place")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    totals = scratch.store(totals.select("source", "source_size", weight.cast("double").alias("weight")), "sources")
    target = F.least(F.col("source_size") * F.lit(float(MOST)), F.lit(_level(totals)) * F.col("weight"))
    rates = totals.select("source", "source_size", target.alias("target"), F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)).alias("rate"))

    drawn = _join_sources(sized.select("doc_id", "source", "size"), rates).groupBy("source").agg(
        F.array(*[F.sum(F.when(_draw(seed) < _fraction(F.col("rate")), F.col("size")).otherwise(0)) for seed in range(SEEDS)]).alias("extra"),
        F.first(_fraction(F.col("rate")) * F.col("source_size")).alias("wanted"),
    )
    away = F.transform("extra", lambda words: F.abs(words - F.col("wanted")))
    seeds = drawn.select("source", (F.array_position(away, F.array_min(away)) - 1).cast("int").alias("seed"))
    return scratch.store(_join_sources(rates, seeds), "rates")


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source; a NULL source is one of its own."""
    sources = sources.withColumnRenamed("source", "__source")
    return rows.join(sources, rows["source"].eqNullSafe(sources["__source"])).drop("__source")


def add_copies(sized: DataFrame, rates: DataFrame) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` (both of the row's source) and ``copies``, how often the mix takes the row.

    Rows with the same id get the same number of copies.
    """
    rated = _join_sources(sized.drop(*_ADDED[1:]), rates.withColumnsRenamed({"rate": "__rate", "seed": "__seed"}))
    copies = F.floor("__rate") + (_draw(F.col("__seed")) < _fraction(F.col("__rate"))).cast("int")
    return rated.withColumn("copies", copies.cast("int")).drop("__rate", "__seed")


def mix_sources(docs: DataFrame, scratch: Scratch, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: each row of ``docs`` (``doc_id``, ``source``, ``text`` and any others) as often as its source's rate asks.

    Texts without words have size 0 and follow their source's rate. A source without any words gives nothing.
    """
    slim = scratch.store(count_words(docs.select("doc_id", "source", "text")).drop("text"), "sizes")
    rows = docs.select("doc_id", "source", F.struct("*").alias("__row"))
    repeated = add_copies(rows, source_rates(slim, scratch, weights)).select("__row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("__copy"))
    return repeated.select("__row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    sized = scratch.store(count_words(docs).drop("text"), "sizes")
    return add_copies(sized, source_rates(sized, scratch)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
