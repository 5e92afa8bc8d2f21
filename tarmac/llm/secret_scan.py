"""Finding secrets in texts with regular expressions behind a trigram index.

From each expression a Boolean trigram query is derived: every match must hold
all trigrams of at least one literal alternative. A task indexes the texts of
a batch by the trigrams that some query asks for, intersects the postings, and
runs an expression only on its candidates. An expression without mandatory
trigrams scans every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.bytestext import byte_arrays

#: Bytes of text that are indexed at once.
INDEXED_BYTES = 4 << 20


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
#: A private key up to its END line. If that is missing: header fields, long runs of base64, and a shorter run that ends its line.
#: Line ends may be written as escapes, and lines may be quoted.
_PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    r"""|(?:(?:\\[nr]|[\s\\"'+,>#*])*+(?:Proc-Type|DEK-Info):\x20*[^\s\\]++)*+"""
    r"""(?:(?:\\[nr]|[\s\\"'+,>#*])*+[A-Za-z0-9+/]{40,}+=*+)*+"""
    r"""(?:(?:\\[nr]|[\s\\"'+,>#*])*+[A-Za-z0-9+/]++=*+(?=["',\x20]*(?:[\r\n\\]|\Z)))?)"""
)
#: Formats of well-known keys, beyond the base rules.
KEY_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + KEY_RULES


def _literals(node) -> set[str] | None:
    """All strings that a small part of an expression can match, or None if there are many."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and len(value) <= 4 and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(c).lower() for _, c in value}
    if kind == "SUBPATTERN":
        return _sequence(value[-1])
    if kind == "BRANCH":
        options = [_sequence(b) for b in value[1]]
        return None if None in options else set().union(*options)
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        inner = _sequence(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequence(nodes) -> set[str] | None:
    parts = [_literals(n) for n in nodes]
    return None if None in parts else {"".join(p) for p in product(*parts)}


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """AND of ORs of trigram sets, over lower-cased text; empty if no trigram is mandatory."""
    query, found = [], {""}
    for node in [*re._parser.parse(pattern), None]:
        more = _literals(node) if node else None
        if more is not None and len(found) * len(more) <= 64:
            found = {a + b for a in found for b in more}
            continue
        if all(len(s) >= 3 for s in found):
            query.append([{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(found)])
        found = more if more is not None else {""}
    return query


class Scanner:
    """Finds the spans of all rules in a batch of texts."""

    def __init__(self, rules=RULES):
        self._rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        wanted = sorted({t for _, _, query in self._rules for options in query for s in options for t in s})
        self._wanted = {t: i + 1 for i, t in enumerate(wanted)}
        self._table = np.zeros(1 << 24, np.int16)
        for t, i in self._wanted.items():
            self._table[int.from_bytes(t.encode("latin-1"), "big")] = i
        self._lower = np.arange(256, dtype=np.uint8)
        self._lower[65:91] += 32

    def _postings(self, texts: list[np.ndarray]) -> dict[int, set[int]]:
        """Number of a wanted trigram -> texts that hold it."""
        ends = np.cumsum([len(t) + 2 for t in texts])  # two zero bytes keep trigrams inside a text
        data = np.zeros(int(ends[-1]) + 2, np.int32)
        for end, text in zip(ends.tolist(), texts):
            data[end - 2 - len(text) : end - 2] = self._lower[text]
        found = self._table[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
        at = np.flatnonzero(found)
        pairs = np.unique(found[at].astype(np.int64) * len(texts) + np.searchsorted(ends, at, side="right"))
        out: dict[int, set[int]] = {}
        for pair in pairs.tolist():
            out.setdefault(pair // len(texts), set()).add(pair % len(texts))
        return out

    def candidates(self, texts: list[np.ndarray]) -> list[set[int] | range]:
        """For each rule, the texts that may match."""
        postings, every = self._postings(texts), range(len(texts))
        return [
            set.intersection(*(set().union(*(set.intersection(*(postings.get(self._wanted[t], set()) for t in s)) for s in options)) for options in query)) if query else every
            for _, _, query in self._rules
        ]

    def scan(self, texts: list[np.ndarray]) -> list[list[tuple[int, int, str]]]:
        """(start, end, kind) of each text in code points, by start, then in the order of the rules."""
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        strings: dict[int, str] = {}
        for k, ((rule, regex, _), rows) in enumerate(zip(self._rules, self.candidates(texts))):
            for i in rows:
                text = strings.get(i) or strings.setdefault(i, texts[i].tobytes().decode())
                out[i] += [(m.start(), k, m.end()) for m in regex.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [[(a, b, self._rules[k][0].kind) for a, k, b in sorted(spans)] for spans in out]


def _scan_batches(rules):
    def run(batches):
        scanner = Scanner(rules)
        for batch in batches:
            texts, found, part, held = byte_arrays(batch.column("text")), [], [], 0
            for text in texts:
                part.append(text)
                held += len(text)
                if held > INDEXED_BYTES:
                    found += scanner.scan(part)
                    part, held = [], 0
            found += scanner.scan(part) if part else []
            spans = [[{"start": a, "end": b, "kind": kind} for a, b, kind in spans] for spans in found]
            others = [c for c in batch.schema.names if c != "secrets"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))], names=[*others, "secrets"]
            )

    return run


def find_secrets(docs: DataFrame, rules=RULES) -> DataFrame:
    """``docs`` with ``secrets``: start, end (code points, end exclusive) and kind of every match in the whole ``text``.

    Matches of one kind don't overlap; those of different kinds may. NULL and empty texts have none.
    """
    docs = docs.drop("secrets")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_scan_batches(rules), f"{fields}, secrets array<struct<start:int,end:int,kind:string>>")


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The frame of ``find_secrets`` with every secret in ``text`` replaced by ``mark``; overlapping ones become one."""
    joined = F.aggregate(
        "secrets",
        F.struct(F.lit("").alias("done"), F.lit(0).alias("upto")),
        lambda state, s: F.when(
            s["end"] > state["upto"],
            F.struct(
                F.concat(
                    state["done"],
                    F.when((s["start"] >= state["upto"]) | (state["upto"] == 0), F.concat(F.substring(F.col("text"), state["upto"] + 1, s["start"] - state["upto"]), F.lit(mark))).otherwise(F.lit("")),
                ).alias("done"),
                s["end"].alias("upto"),
            ),
        ).otherwise(state),
        lambda state: F.concat(state["done"], F.substring(F.col("text"), state["upto"] + 1, F.length("text"))),
    )
    return found.withColumn("text", F.when(F.size("secrets") > 0, joined).otherwise(F.col("text"))).drop("secrets")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: matches of each base rule, a digest of their places, and the places of all matches."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = [r.kind for r in BASE_RULES]
    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )
