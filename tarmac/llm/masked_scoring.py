"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it,
and a document's score is the sum of the log-probabilities. The corpus itself
is the training set: all tasks train the same starting network on their own
documents, and Spark averages the results.

Words are the leaves of a binary tree, and the network gives the probability
of going left or right at each node on a word's path, so that the
probabilities of all words add up to one without visiting them all. Every word
that makes up at least one in ``LEAVES`` of the corpus has a leaf of its own;
there can't be more of them than leaves. The others share leaves by hash, and
each counts within its leaf by its frequency in the whole corpus. Spark keeps
these frequencies, so the vocabulary grows with the corpus; tasks get those of
words that make up at least one in ``KNOWN``, the rest are joined.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.bytestext import byte_arrays
from tarmac.session import Scratch

DEPTH, INPUTS, HIDDEN, SIDE = 13, 2048, 8, 2
LEAVES = 1 << DEPTH
#: Bounds the words whose frequency every task gets; a higher bound leaves fewer words to join.
KNOWN = 1 << 18
#: Words between two updates of the network, and words that are scored at once.
STEP = 8192
#: Words that go through the network at once: few enough for the processor's cache, and for numpy not to start threads.
ROWS = 256
#: Levels of the tree whose nodes are all computed for every word, which is faster than picking them.
UPPER = 7
RATE = 0.1
#: Weights that travel in one row when the tasks' networks are averaged.
BLOCK = 4096
#: A word that the corpus doesn't hold counts as half an occurrence.
UNSEEN = 0.5

#: Nodes on the way to each leaf, from the root, and the side taken at each.
_PATHS = (np.arange(LEAVES)[:, None] + LEAVES) >> np.arange(DEPTH, -1, -1)
_SIDES = (_PATHS[:, 1:] % 2 * 2 - 1).astype(np.float32)
_UPPER, _LOWER = _PATHS[:, :UPPER].copy(), _PATHS[:, UPPER:-1].copy()
_ROWS = np.arange(ROWS)[:, None] << UPPER


@dataclass(frozen=True)
class Reader:
    """Frequent words, each one's leaf and log-count, and the log-counts of leaves; bounded for any corpus."""

    words: dict[bytes, int]
    leaves: np.ndarray
    logs: np.ndarray
    leaf_logs: np.ndarray

    def read(self, data: np.ndarray) -> tuple[np.ndarray, float, list[bytes]]:
        """A text's words as leaves, the log-counts of the frequent ones summed, and the other words."""
        words = data.tobytes().split()
        numbers = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        frequent = numbers >= 0
        rare = list(compress(words, (~frequent).tolist()))
        leaves = np.empty(len(words), np.int64)
        leaves[frequent] = self.leaves[numbers[frequent]]
        leaves[~frequent] = np.fromiter(map(zlib.crc32, rare), np.int64, len(rare)) % LEAVES
        return leaves, float(self.logs[numbers[frequent]].sum()), rare


@dataclass(frozen=True)
class Vocabulary:
    """All words with their counts (``word``, ``n``), and the part that tasks need."""

    counts: DataFrame
    reader: Reader


def build_vocabulary(docs: DataFrame, scratch: Scratch) -> Vocabulary:
    """Word counts over all documents; the driver gets the frequent words and one number for each leaf."""
    word = F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")
    counts = scratch.store(docs.select(word).where("word <> ''").groupBy("word").agg(F.count("*").alias("n")), "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * KNOWN >= total
    top = counts.where(frequent).orderBy(F.desc("n"), "word").collect()
    words, n = [r.word.encode() for r in top], np.array([r.n for r in top], np.float64)
    own = np.array([i if r.n * LEAVES >= total else zlib.crc32(w) % LEAVES for i, (w, r) in enumerate(zip(words, top))], np.int64)
    leaves = np.bincount(own, n, LEAVES)
    for r in counts.where(~frequent).groupBy((F.crc32("word") % LEAVES).cast("int").alias("leaf")).agg(F.sum("n").alias("n")).collect():
        leaves[r.leaf] += r.n
    return Vocabulary(counts, Reader({w: i for i, w in enumerate(words)}, own, np.log(n), np.log(leaves + UNSEEN)))


class Network:
    """Sum of one vector per neighbour, a bounded hidden layer, and a choice between two sides at each node of the tree."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.astype(np.float32)
        cut = 2 * SIDE * (INPUTS + 1) * HIDDEN
        self.near = self.weights[:cut].reshape(-1, HIDDEN)
        self.tree = self.weights[cut:].reshape(LEAVES, HIDDEN + 1)

    @staticmethod
    def start(leaf_logs: np.ndarray) -> np.ndarray:
        """Small random weights for the neighbours; until it is trained, the network predicts each leaf by its frequency."""
        near = np.random.default_rng(5).normal(0, 0.3, 2 * SIDE * (INPUTS + 1) * HIDDEN)
        sums = np.concatenate([np.zeros(LEAVES), np.exp(leaf_logs)])
        for level in range(DEPTH - 1, -1, -1):
            nodes = np.arange(1 << level, 2 << level)
            sums[nodes] = sums[2 * nodes] + sums[2 * nodes + 1]
        nodes = np.arange(1, LEAVES)
        tree = np.zeros((LEAVES, HIDDEN + 1))
        tree[1:, HIDDEN] = np.log(sums[2 * nodes + 1] / sums[2 * nodes])
        return np.concatenate([near, tree.ravel()]).astype(np.float32)

    def _forward(self, near: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hidden layer, weights of the lower nodes on each word's path, and the scores for the sides that it takes, from the root."""
        hidden = np.ones((len(leaves), HIDDEN + 1), np.float32)
        np.tanh(self.near.take(near, axis=0).sum(axis=0), out=hidden[:, :HIDDEN])
        lower = self.tree.take(_LOWER.take(leaves, axis=0), axis=0)
        scores = np.empty((len(leaves), DEPTH), np.float32)
        scores[:, :UPPER] = (hidden @ self.tree[: 1 << UPPER].T).ravel().take(_UPPER.take(leaves, axis=0) + _ROWS[: len(leaves)])
        scores[:, UPPER:] = np.einsum("ndh,nh->nd", lower, hidden)
        scores *= _SIDES.take(leaves, axis=0)
        return hidden, lower, scores

    def log_probabilities(self, near: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Log-probability of each word's leaf."""
        out = np.empty(len(leaves))
        for at in range(0, len(leaves), ROWS):
            rows = slice(at, at + ROWS)
            scores = self._forward(near[:, rows], leaves[rows])[2]
            out[rows] = (1 + np.exp(-np.maximum(scores, -50))).prod(axis=1, dtype=np.float64)
        return -np.log(out)

    def train(self, near: np.ndarray, leaves: np.ndarray, seen: np.ndarray) -> None:
        """One step up the gradient over all the words, scaled by the squares ``seen`` so far."""
        back, deep = np.empty((HIDDEN, len(leaves))), np.empty((HIDDEN + 1, len(leaves), DEPTH - UPPER))
        gradient = np.zeros_like(self.weights)
        tree = gradient[self.near.size :].reshape(self.tree.shape)
        for at in range(0, len(leaves), ROWS):
            rows, own = slice(at, at + ROWS), leaves[at : at + ROWS]
            hidden, lower, scores = self._forward(near[:, rows], own)
            error = _SIDES.take(own, axis=0) / (1 + np.exp(np.minimum(scores, 50)))
            upper = np.zeros((len(own), 1 << UPPER), np.float32)
            upper.ravel()[_UPPER.take(own, axis=0) + _ROWS[: len(own)]] = error[:, :UPPER]
            error = error[:, UPPER:]
            slope = upper @ self.tree[: 1 << UPPER] + np.einsum("nd,ndh->nh", error, lower)
            back[:, rows] = (slope * (1 - hidden * hidden)).T[:HIDDEN]
            tree[: 1 << UPPER] += upper.T @ hidden
            np.multiply(hidden.T[:, :, None], error, out=deep[:, rows])
        nodes = _LOWER.take(leaves, axis=0).ravel()
        for h in range(HIDDEN + 1):
            tree[:, h] += np.bincount(nodes, deep[h].ravel(), LEAVES)
        inputs = gradient[: self.near.size].reshape(2 * SIDE, INPUTS + 1, HIDDEN)
        for s in range(2 * SIDE):
            for h in range(HIDDEN):
                inputs[s, :, h] = np.bincount(near[s] - s * (INPUTS + 1), back[h], INPUTS + 1)
        seen += gradient * gradient
        self.weights += RATE * gradient / np.sqrt(seen)


def _neighbours(leaves: np.ndarray) -> np.ndarray:
    """Inputs for the words on either side of each word; beyond the text's ends, one of its own."""
    padded = np.full(len(leaves) + 2 * SIDE, INPUTS)
    padded[SIDE : SIDE + len(leaves)] = leaves % INPUTS
    sides = np.stack([padded[SIDE + s : SIDE + s + len(leaves)] for s in (*range(-SIDE, 0), *range(1, SIDE + 1))])
    return sides + np.arange(2 * SIDE)[:, None] * (INPUTS + 1)


def _train_batches(reader: Reader, weights: np.ndarray):
    def run(batches):
        network, seen = Network(weights.copy()), np.ones(len(weights), np.float32)
        near, words, held = [], [], 0
        for batch in batches:
            for data in byte_arrays(batch.column("text")):
                leaves = reader.read(data)[0]
                near.append(_neighbours(leaves)), words.append(leaves)
                held += len(leaves)
                if held >= STEP:
                    sides, every = np.concatenate(near, axis=1), np.concatenate(words)
                    full = held - held % STEP
                    for at in range(0, full, STEP):
                        network.train(sides[:, at : at + STEP], every[at : at + STEP], seen)
                    near, words, held = [sides[:, full:]], [every[full:]], held - full
        if held:
            network.train(np.concatenate(near, axis=1), np.concatenate(words), seen)
        change, weight = (network.weights - weights).astype(np.float16), np.sqrt(seen - 1).astype(np.float16)
        blocks = [i for i in range(0, len(weights), BLOCK) if weight[i : i + BLOCK].any()]
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), *(pa.array([x[i : i + BLOCK].tobytes() for i in blocks], pa.binary()) for x in (change, weight))], names=["i", "change", "weight"])

    return run


def _average_batches(batches):
    """Mean change of each weight; a task counts by how much it learnt about the weight."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, change, weight in zip(*(c.to_pylist() for c in batch.columns)):
            weight = np.frombuffer(weight, np.float16).astype(np.float64) ** 2
            part = np.stack([np.frombuffer(change, np.float16) * weight, weight])
            sums[i] = sums[i] + part if i in sums else part
    means = [(s[0] / np.maximum(s[1], 1e-9)).astype(np.float32).tobytes() for s in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(means, pa.binary())], names=["i", "change"])


def train(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Network weights, averaged over what the tasks learnt from all documents."""
    weights = Network.start(vocabulary.reader.leaf_logs)
    learnt = docs.select("text").mapInArrow(_train_batches(vocabulary.reader, weights), "i long, change binary, weight binary")
    for row in learnt.repartition("i").mapInArrow(_average_batches, "i long, change binary").collect():
        change = np.frombuffer(row.change, np.float32)
        weights[row.i : row.i + len(change)] += change
    return weights


def _score_texts(network: Network, reader: Reader, texts: list[np.ndarray]) -> tuple[list[int], list[float], list[list[bytes]]]:
    """For each text the number of words, their log-probabilities summed, and the words whose log-counts are still to be added."""
    counts, sums, rare = [], [], []
    near, words, held = [], [], 0
    for i, data in enumerate(texts):
        leaves, known, others = reader.read(data)
        counts.append(len(leaves)), sums.append(known - float(reader.leaf_logs[leaves].sum())), rare.append(others)
        near.append(_neighbours(leaves)), words.append(leaves)
        held += len(leaves)
        if held >= STEP or i == len(texts) - 1:
            scores = network.log_probabilities(np.concatenate(near, axis=1), np.concatenate(words))
            ends = np.cumsum([len(w) for w in words])
            for k, part in enumerate(np.split(scores, ends[:-1]), i + 1 - len(words)):
                sums[k] += float(part.sum())
            near, words, held = [], [], 0
    return counts, sums, rare


def _score_batches(reader: Reader, weights: np.ndarray):
    def run(batches):
        network = Network(weights)
        for batch in batches:
            counts, sums, rare = _score_texts(network, reader, byte_arrays(batch.column("text")))
            others = [c for c in batch.schema.names if c != "text"]
            made = [pa.array(counts, pa.int64()), pa.array(sums, pa.float64()), pa.array(rare, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *made], names=[*others, "n_words", "log_likelihood", "rare_words"])

    return run


def score(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, scratch: Scratch) -> DataFrame:
    """``docs`` without ``text``, with ``n_words`` and ``log_likelihood``, the sum over the whole text's words; 0 without words.

    Columns of the names ``n_words``, ``log_likelihood``, ``rare_words`` and ``row_number`` are replaced or left out.
    """
    docs = docs.drop("n_words", "log_likelihood", "rare_words", "row_number")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    scored = docs.mapInArrow(_score_batches(vocabulary.reader, weights), f"{fields}n_words long, log_likelihood double, rare_words array<string>")
    # stored, so that row numbers stay the same when an executor is lost
    scored = scratch.store(scored.withColumn("row_number", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row_number", F.explode("rare_words").alias("word")).join(vocabulary.counts, "word", "left")  # no hot keys: none of them is frequent
    sums = rare.groupBy("row_number").agg(F.sum(F.log(F.coalesce("n", F.lit(UNSEEN)))).alias("rare_sum"))
    whole = F.col("log_likelihood") + F.coalesce("rare_sum", F.lit(0.0))
    return scored.drop("rare_words").join(sums, "row_number", "left").withColumn("log_likelihood", whole).drop("row_number", "rare_sum")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole table, in all and per word (NULL without words)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scratch = Scratch(spark)
    vocabulary = build_vocabulary(docs, scratch)
    scored = score(docs, vocabulary, train(docs, vocabulary), scratch)
    return scored.select("doc_id", "n_words", "log_likelihood", F.try_divide("log_likelihood", "n_words").alias("per_word"))
