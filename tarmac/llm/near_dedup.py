"""Near-duplicate documents by an inverted join of MinHash signatures.

Each distinct set of word shingles gets a signature of ``COORDINATES`` values.
Documents are posted under their (coordinate, value) pairs, and two that agree
on enough of them (``least_matches``) are compared on their full sets.

Prefix and skip merging keep the posting lists short: two documents with
enough matches must share one of their ``COORDINATES - least_matches + 1`` rarest
pairs, so the common pairs of each document are skipped when lists are merged
and only count when two signatures are held against each other.

Documents whose lists meet form a cluster. Only components are wanted, so the
first step holds every member of a cluster against up to ``BLOCK_DOCS`` of its
documents, which settles small clusters and large groups of copies.

Documents that are still apart from a cluster's main component may have copies
that the first step didn't see, or just share a long passage with the others.
Longer, coarser signatures (*sketches*) tell the two apart without the texts:
a text is read again only for the blocks in which its sketch finds a likely copy of
another component. Blocks hold documents that are alike, so there are few of them.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.bytestext import BLOCK, Prefixes, byte_arrays, mix
from tarmac.operators.components import linked_components
from tarmac.session import Scratch

WORDS = 5
#: Percent of the union that two sets must share.
SIMILARITY = 85
COORDINATES = 32
#: Greatest chance that two sets at the least similarity agree on too few coordinates to be compared.
MISSED = 1e-5
#: Bytes of a sketch, one for each of its coordinates.
SKETCH = 128
#: Documents that others are held against at once.
BLOCK_DOCS = 256
#: Blocks whose sketches are held against others at once.
SKETCH_BLOCKS = 16
#: Members that go to one task with a copy of a block.
PART_DOCS = 512

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FACTORS = np.random.default_rng(11).integers(1, 2**63, (COORDINATES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH_FACTORS = np.random.default_rng(12).integers(1, 2**63, (SKETCH, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: np.ndarray, words: int = WORDS) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``words`` words; of the whole sequence if it is shorter."""
    text = _LOWER[data]
    space = _SPACE[text]
    text = np.append(np.where(space, np.uint8(32), text)[~(space & np.concatenate([[True], space[:-1]]))], np.uint8(32))
    if len(text) > 1 and text[-2] == 32:
        text = text[:-1]
    ends = np.flatnonzero(text == 32)
    if len(text) == 1:
        return np.zeros(0, np.uint64)
    starts = np.concatenate([[0], ends[:-1] + 1])
    starts, ends = (starts[: len(starts) - words + 1], ends[words - 1 :]) if len(ends) >= words else (starts[:1], ends[-1:])
    out, at = [], 0
    while at < len(starts):  # one block of bytes after the other
        upto = int(np.searchsorted(ends, starts[at] + BLOCK, side="right"))
        if upto <= at:  # a run longer than a block
            out.append(np.frombuffer(hashlib.blake2b(text[starts[at] : ends[at]].tobytes(), digest_size=8).digest(), np.uint64))
            at += 1
            continue
        base = starts[at]
        out.append(Prefixes(text[base : ends[upto - 1]]).slices(starts[at:upto] - base, ends[at:upto] - base))
        at = upto
    return np.unique(np.concatenate(out))


def signature(own: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    parts = [((own[i : i + 8192] * _FACTORS) >> np.uint64(33)).min(axis=1) for i in range(0, len(own), 8192)]
    return np.min(parts, axis=0).astype(np.int32)


def sketch(own: np.ndarray) -> bytes:
    """The last byte of the least value of each of many hash functions over a set."""
    parts = [(own[i : i + 2048] * _SKETCH_FACTORS).min(axis=1) for i in range(0, len(own), 2048)]
    return mix(np.min(parts, axis=0)).astype(np.uint8).tobytes()


@lru_cache
def least_matches(similarity: int, coordinates: int = COORDINATES) -> int:
    """Coordinates that two signatures must agree on: as many as miss a pair of exactly this similarity with a chance of at most ``MISSED``."""
    share, missed = similarity / 100, 0.0
    for k in range(coordinates + 1):
        missed += comb(coordinates, k) * share**k * (1 - share) ** (coordinates - k)
        if missed > MISSED:
            break
    if k == 0:
        raise ValueError(f"{coordinates} coordinates are too few to find sets that share {similarity} %")
    return k


class Block:
    """Documents of one cluster, indexed by shingle and by signature, and how they are connected."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], signatures: np.ndarray, similarity: int):
        self.ids, self._signatures, self._similarity, self._matches = ids, signatures, similarity, least_matches(similarity)
        self._sizes = np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self._sorted, self._owner = every[order], np.repeat(np.arange(len(sets)), self._sizes)[order]
        self._root = list(range(len(ids)))

    def _find(self, x: int) -> int:
        while self._root[x] != x:
            self._root[x] = x = self._root[self._root[x]]
        return x

    def links(self, doc: int, own: np.ndarray, signature: np.ndarray) -> list[tuple[int, int]]:
        """Links that connect ``doc`` with all documents of the block that are alike, as few as suffice."""
        if not (close := (self._signatures == signature).sum(axis=1) >= self._matches).any():
            return []
        low, high = np.searchsorted(self._sorted, own), np.searchsorted(self._sorted, own, side="right")
        sizes = high - low
        places = np.repeat(high - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        shared = np.bincount(self._owner[places], minlength=len(self.ids))
        alike = np.flatnonzero(close & (100 * shared >= self._similarity * (self._sizes + len(own) - shared))).tolist()
        out = [(doc, self.ids[alike[0]])] if alike else []
        for k in alike[1:]:
            one, other = self._find(alike[0]), self._find(k)
            if one != other:
                self._root[other] = one
                out.append((self.ids[alike[0]], self.ids[k]))
        return out


def _describe(batches):
    """Size, fingerprints and signature of each text's set."""
    for batch in batches:
        sizes, first, second, signatures, sketches = [], [], [], [], []
        for data in byte_arrays(batch.column("text")):
            own = shingles(data)
            sizes.append(len(own))
            first.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
            second.append(int(mix(own ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).view(np.int64)))
            signatures.append(signature(own) if len(own) else None)
            sketches.append(sketch(own) if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(signatures, pa.list_(pa.int32())), pa.array(sketches, pa.binary())],
            names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "sketch"],
        )


def _compare(similarity: int):
    """Rows come by cluster, block and part, the documents of the block (``inside``) first."""

    def run(batches):
        key, waiting, block = None, [], None
        for batch in batches:
            found = []
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("cluster", "block", "part"))))
            signatures = batch.column("signature").flatten().to_numpy().reshape(-1, COORDINATES)
            rows = zip(keys, batch.column("inside").to_pylist(), batch.column("doc").to_pylist(), signatures, byte_arrays(batch.column("text")))
            for at, inside, doc, own_signature, data in rows:
                if at != key:
                    found += _close(waiting, similarity)[1] if waiting else []
                    key, waiting, block = at, [], None
                own = shingles(data)
                if inside:
                    waiting.append((doc, own, own_signature))
                    continue
                if waiting:
                    block, links = _close(waiting, similarity)
                    found, waiting = found + links, []
                found += block.links(doc, own, own_signature) if block else []
            yield _pairs(found)
        if waiting:
            yield _pairs(_close(waiting, similarity)[1])

    return run


def _close(waiting: list, similarity: int) -> tuple[Block, list[tuple[int, int]]]:
    """The block of the documents that came first, and the links among them."""
    ids, sets, signatures = zip(*waiting)
    block = Block(list(ids), list(sets), np.stack(signatures), similarity)
    return block, [link for row in waiting for link in block.links(*row)]


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _likely(similarity: int):
    """Which documents of a group have a likely copy of another component in which block, among those ``inside``."""
    least = least_matches(similarity, SKETCH)

    def run(group: pa.Table) -> pa.Table:
        inside = group.column("inside").to_numpy()
        doc, block, component = (group.column(c).to_numpy() for c in ("doc", "block", "component"))
        sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
        own, own_doc, own_block, own_component = sketches[inside], doc[inside], block[inside], component[inside]
        found, taken = [], np.zeros(len(own), bool)
        for i in np.flatnonzero(~inside):
            alike = np.flatnonzero((np.count_nonzero(own == sketches[i], axis=1) >= least) & (own_component != component[i]))
            if len(alike):
                taken[alike] = True
                found += [(doc[i], b, False) for b in np.unique(own_block[alike])]
        found += list(zip(own_doc[taken], own_block[taken], [True] * int(taken.sum())))
        docs, blocks, sides = zip(*found) if found else ((), (), ())
        return pa.table({"doc": pa.array(docs, pa.int64()), "block": pa.array(blocks, pa.int32()), "inside": pa.array(sides, pa.bool_())})

    return run


def _likely_blocks(members: DataFrame, similarity: int) -> DataFrame:
    """``doc``, ``block`` and ``inside`` of the documents to compare, from members of large clusters, their ``component`` and the ``main`` one.

    Documents outside the main component are dealt into blocks of about ``BLOCK_DOCS`` by a coordinate that copies
    mostly share; a value that many of them share is spread over several blocks.
    """
    size = BLOCK_DOCS * SKETCH_BLOCKS
    members = members.select("cluster", "doc", "component", "sketch", F.col("signature")[0].alias("value"), (F.col("component") != F.col("main")).alias("apart"), F.ceil(F.col("n") / size).cast("int").alias("parts"))
    apart = members.where("apart")
    counts = apart.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    spread = apart.groupBy("cluster", "value").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("spread"))
    inside = apart.join(counts, "cluster").join(spread, ["cluster", "value"]).withColumn("inside", F.lit(True))
    inside = inside.withColumn("block", F.pmod(F.xxhash64("value", F.pmod(F.xxhash64("doc"), "spread")), "blocks").cast("int"))
    inside = inside.withColumn("broad", F.floor(F.col("block") / SKETCH_BLOCKS).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    others = members.join(counts, "cluster").withColumns({"inside": F.lit(False), "block": F.lit(0), "part": F.pmod(F.xxhash64("doc"), "parts").cast("int")})
    others = others.withColumn("broad", F.explode(F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / SKETCH_BLOCKS).cast("int"))))
    columns = ["cluster", "broad", "part", "inside", "doc", "block", "component", "sketch"]
    groups = inside.select(columns).unionByName(others.select(columns)).groupBy("cluster", "broad", "part")
    return groups.applyInArrow(_likely(similarity), "doc long, block int, inside boolean").distinct()


def _links(placed: DataFrame, similarity: int, scratch: Scratch) -> DataFrame:
    """Links that connect all documents that are alike in each cluster and block."""
    keys = ["cluster", "block", "part"]
    rows = placed.select(*keys, "inside", "doc", "signature", "text").repartition(*keys).sortWithinPartitions(*keys, F.desc("inside"))
    return scratch.store(rows.mapInArrow(_compare(similarity), "a long, b long").where("a <> b").distinct(), "links")


def near_duplicates(docs: DataFrame, scratch: Scratch, similarity: int = SIMILARITY) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id that links reach) and ``kept`` (whether that is itself).

    Texts without words, NULL and empty ones are linked with nothing. Repeated rows get the same result each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = scratch.store(docs.mapInArrow(_describe, "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>, sketch binary"), "sets")
    classes = sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc"))
    signed = classes.select("doc").join(sets.select(F.col("doc_id").alias("doc"), "signature", "sketch"), "doc")

    posted = signed.select("doc", F.posexplode("signature").alias("coordinate", "value")).select("doc", F.xxhash64("coordinate", "value").alias("pair"))
    common = posted.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("doc")
    ranked = posted.join(common, "pair").withColumns({"rank": F.row_number().over(own.orderBy("n", "pair")), "shared": F.count("*").over(own)})
    postings = scratch.store(ranked.where(F.col("rank") <= F.col("shared") - least_matches(similarity) + 1).select("pair", "doc"), "postings")
    heads = postings.groupBy("pair").agg(F.min("doc").alias("b"))
    clusters = linked_components(postings.join(heads, "pair").select(F.col("doc").alias("a"), "b"), scratch).select(F.col("id").alias("doc"), F.col("component").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    clustered = scratch.store(clusters.select("doc"), "clustered")  # short enough, as a rule, to leave other documents' texts where they are
    texts = docs.withColumnRenamed("doc_id", "doc").join(clustered, "doc", "left_semi").dropDuplicates(["doc"])
    texts = texts.join(clusters.join(sizes, "cluster"), "doc").join(signed, "doc")
    texts = scratch.store(texts.withColumns({"draw": F.xxhash64("doc"), "parts": F.ceil(F.col("n") / PART_DOCS).cast("int")}), "texts")
    every_part, own_part = F.sequence(F.lit(0), F.col("parts") - 1), F.array(F.pmod(F.xxhash64("draw"), "parts").cast("int"))

    chosen = F.pmod("draw", F.lit(1 << 30)) * F.col("n") < F.lit(BLOCK_DOCS << 30)  # all, in clusters of that size
    first = texts.withColumns({"inside": chosen, "block": F.lit(0)}).withColumn("part", F.explode(F.when(F.col("inside"), every_part).otherwise(own_part)))
    links = _links(first, similarity, scratch)
    labels = linked_components(links, scratch)

    large = texts.where(F.col("n") > BLOCK_DOCS)
    members = large.drop("text").join(labels.withColumnRenamed("id", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    main = members.groupBy("cluster", "component").agg(F.count("*").alias("size")).groupBy("cluster").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    again = scratch.store(_likely_blocks(members.join(main, "cluster"), similarity), "again")
    if not again.isEmpty():
        rows = large.drop("inside", "block").join(again, "doc")
        others = rows.where("NOT inside").withColumn("part", F.explode(own_part))
        inside = rows.where("inside").withColumn("part", F.explode(every_part))
        labels = linked_components(links.unionByName(_links(inside.unionByName(others), similarity, scratch)), scratch)
    scratch.drop(texts)

    result = sets.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
    result = result.join(labels.withColumnRenamed("id", "doc"), "doc", "left")
    component = F.coalesce("component", "doc", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), Scratch(spark))
