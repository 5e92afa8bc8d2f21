"""Document fingerprints from the words of a mid-frequency lexicon (I-Match).

The lexicon holds the terms whose share of documents lies in a chosen band:
too rare terms carry typing errors, too common ones no content. A text's
distinct lexicon terms are sorted and hashed once for each of several random
subsets of the lexicon. A small edit changes only the subsets that hold the
edited terms, so the share of equal hashes measures likeness. Subsets come in
several densities, so that short and long texts both have some that tell.

Terms are counted by hash slot, so the lexicon is a bitmap of fixed size,
whatever the size of the corpus. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Hash slots of the lexicon.
SLOTS = 1 << 18
#: Least and greatest share of documents that hold a lexicon term.
BAND = (0.001, 0.2)
#: One subset in each place keeps a random 1 / n of the lexicon.
SUBSETS = (4, 32, 128, 512) * 4
#: Documents that are put in order together, about, and the most parts that the order is cut into.
PART_DOCS, MOST_PARTS = 2000, 20_000


def terms(text: Column) -> Column:
    """Sorted hashes of the distinct words."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def _slot(term: Column) -> Column:
    return term.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def _longs(values: list[int]) -> Column:
    """A constant array."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def build_lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> list[int]:
    """Bitmap of the slots whose share of documents lies in ``band``, as SLOTS / 64 numbers; counts cover all documents."""
    n = docs.count()
    slots = docs.select(F.explode(F.array_distinct(F.transform(terms(F.coalesce("text", F.lit(""))), _slot))).alias("slot"))
    inside = slots.groupBy("slot").agg(F.count("*").alias("n")).where(F.col("n").between(max(2, band[0] * n), band[1] * n))
    words = inside.groupBy(F.expr("slot DIV 64").alias("i")).agg(F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("bits"))
    bitmap = [0] * (SLOTS // 64)
    for row in words.collect():
        bitmap[row.i] = row.bits
    return bitmap


def fingerprint(text_terms: Column) -> Column:
    """One hash for each subset, NULL where no term is in it."""

    def subset(k: int, n: int) -> Column:
        return F.filter(text_terms, lambda t: F.xxhash64(t, F.lit(k)).bitwiseAND(F.lit(n - 1)) == 0)

    parts = [subset(k, n) for k, n in enumerate(SUBSETS)]
    return F.transform(F.array(*parts), lambda p: F.when(F.size(p) > 0, F.xxhash64(p)))


def lexicon_terms(text: Column, lexicon: list[int]) -> Column:
    """Terms of the text that are in the lexicon; all of its terms if none is."""
    bitmap, own = _longs(lexicon), terms(text)
    inside = F.filter(own, lambda t: F.getbit(F.get(bitmap, F.shiftright(_slot(t), 6)), _slot(t).bitwiseAND(F.lit(63))) == 1)
    return F.when(F.size(inside) > 0, inside).otherwise(own)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms in; 1 for two texts without terms."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e))
    either = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.isNotNull() | y.isNotNull()), lambda e: e))
    return F.when(either == 0, F.lit(1.0)).otherwise(equal / either)


def with_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Documents in parts by descending ``doc_id``, each part followed by a copy (``guest``) of the document after it.

    The first document follows the last. Returns the frame and the window that puts each part in order, so that
    ``lead`` finds the next document without bringing all of them into one task.
    """
    parts = min(MOST_PARTS, -(-docs.count() // PART_DOCS) or 1)
    ranges = docs.select("doc_id").where("doc_id IS NOT NULL").repartitionByRange(parts, "doc_id").withColumn("p", F.spark_partition_id())
    last = sorted(r.last for r in ranges.groupBy("p").agg(F.max("doc_id").alias("last")).collect()) or [0]
    cuts, steps = _longs(last), _longs([1 << k for k in reversed(range(len(last).bit_length()))])
    # binary search: how many parts end before this id
    part = F.aggregate(steps, F.lit(0).cast("long"), lambda at, step: F.when(F.get(cuts, (at + step - 1).cast("int")) < F.col("doc_id"), at + step).otherwise(at))
    placed = docs.withColumn("part", part.cast("int"))
    follows = F.when(F.get(cuts, F.col("part")) == F.col("doc_id"), F.array("part", (F.col("part") + 1) % len(last))).otherwise(F.array("part"))
    rows = placed.select(*docs.columns, F.posexplode(follows).alias("guest", "part"))
    return rows, Window.partitionBy("part").orderBy("guest", F.col("doc_id").desc(), F.col("text").desc())


def edited_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how like they are to each other and to the next document.

    The edited copy has its last half replaced by the beginning of the next document, by descending ``doc_id``.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = build_lexicon(docs)
    rows, order = with_next(docs)
    half = F.expr("n_chars DIV 2").cast("int")
    texts = (
        rows.withColumns({"n_chars": F.length("text"), "next_text": F.lead("text").over(order)})
        .withColumn("edited", F.concat(F.left("text", F.col("n_chars") - half), F.left("next_text", half)))
        .select("part", "guest", "doc_id", "text", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), lexicon_terms(F.col("text"), lexicon).alias("own"), lexicon_terms(F.col("edited"), lexicon).alias("other"))
        .withColumns({"own": fingerprint(F.col("own")), "other": fingerprint(F.col("other"))})
        .withColumn("next", F.lead("own").over(order))
    )

    def shown(hashes: str) -> Column:
        return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.hex(h), F.lit("-"))), ".")

    return texts.where("guest = 0").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", shown("own").alias("fingerprint"), shown("other").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
