"""Secrets in texts: a trigram index picks the documents on which each rule's expression has to run.

From a rule's regular expression follows which texts a match must contain, and so a Boolean query
over trigrams: every clause needs one of its alternatives, an alternative needs all its trigrams. A
task indexes a few megabytes of documents at a time (only trigrams that some rule asks for),
intersects their postings, and runs the expression on the candidates. Rules without a mandatory
trigram, such as long hexadecimal runs, scan every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import product
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What follows a private key's first line: the headers of an encrypted key, then base64 up to the END line or,
# where that is missing, up to the last base64 line. Line ends can be escaped, and lines quoted or indented.
KEY_BODY = (
    r"""(?:(?:\s|\\[nr])*(?:Proc-Type|DEK-Info):[^\\\n]*)*"""
    r"""(?:[\w+/=\s\\"'>#|,]*-----END [A-Z ]*PRIVATE KEY-----"""
    r"""|(?:(?:(?:\s|\\[nr]|["'>#|,])+[A-Za-z0-9+/]{16,}={0,2})+(?:(?:\r?\n|\\n)[ \t>#|]*[A-Za-z0-9+/]+={0,2}(?=["',]*[ \t\r]*(?:\n|\\|\Z)))?)?)"""
)
# Kind, expression, group that holds the secret, least length of that group. The order settles ties.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    ("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    ("google", r"AIza[A-Za-z0-9_-]{35}", 0, 39),
    ("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY, 0, 0),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:int,end:int>>"
BYTES_AT_ONCE = 4 << 20
MAX_TEXTS = 64


def _texts(item: tuple) -> set[str] | None:
    """All texts that one parsed part can match, lower-cased; None if they are not a short list."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN":
        parts = [_texts(x) if str(x[0]) == "LITERAL" else None for x in value]
        return None if None in parts or len(parts) > 8 else set().union(*parts)
    if kind == "SUBPATTERN":
        return _joined(value[-1])
    if kind == "BRANCH":
        parts = [_joined(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind == "MAX_REPEAT" and value[1] <= 3:
        once = _joined(value[2])
        return None if once is None else {"".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)}
    return None


def _joined(items: list) -> set[str] | None:
    out: set[str] = {""}
    for item in items:
        more = _texts(item)
        if more is None or len(out) * len(more) > MAX_TEXTS:
            return None
        out = {a + b for a in out for b in more}
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What any match must contain: for each clause at least one alternative with all its trigrams.

    An empty query means that no trigram is mandatory.
    """
    clauses, run = [], {""}
    for item in [*_parser.parse(pattern), None]:
        more = _texts(item) if item else None
        if more is not None and len(run) * len(more) <= MAX_TEXTS:
            run = {a + b for a in run for b in more}
            continue
        if min(map(len, run)) >= 3:
            clauses.append([frozenset(x[i : i + 3] for i in range(len(x) - 2)) for x in sorted(run)])
        run = more or {""}
    return clauses


class TrigramIndex:
    """Postings of a fixed set of trigrams over a block of UTF-8 texts, A-Z lower-cased."""

    def __init__(self, trigrams: set[str]) -> None:
        self.names = sorted(x for x in trigrams if x.isascii())
        self.table = np.zeros(1 << 24, np.uint16)
        for k, x in enumerate(self.names):
            self.table[int.from_bytes(x.encode(), "big")] = k + 1
        self.lower = np.array([x + 32 if 65 <= x <= 90 else x for x in range(256)], np.uint32)

    def postings(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        starts = np.cumsum([0, *map(len, texts)])
        data = self.lower[np.frombuffer(b"".join(texts), np.uint8)]
        found = self.table[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]] if len(data) > 2 else np.zeros(0, np.uint16)
        at = np.flatnonzero(found)
        doc = np.searchsorted(starts, at, "right") - 1
        inside = at + 2 < starts[doc + 1]
        pairs = np.unique(found[at[inside]].astype(np.int64) * len(texts) + doc[inside])
        names, docs = np.divmod(pairs, max(1, len(texts)))
        return {x: docs[names == k + 1] for k, x in enumerate(self.names)}


def candidates(query: list[list[frozenset[str]]], postings: dict[str, np.ndarray], count: int) -> np.ndarray:
    """The documents that satisfy the query; all ``count`` of them if it is empty."""
    out = np.arange(count)
    everything = out
    for clause in query:
        options = [reduce(np.intersect1d, (postings.get(x, everything) for x in sorted(option))) for option in clause]
        out = np.intersect1d(out, reduce(np.union1d, options))
    return out


def _scanner():
    """A function from a block of UTF-8 texts to the spans of each."""
    rules = [(k, kind, re.compile(p, re.ASCII), group, least, trigram_query(p)) for k, (kind, p, group, least) in enumerate(RULES)]
    index = TrigramIndex({x for *_, query in rules for clause in query for option in clause for x in option})

    def scan(texts: list[bytes]) -> list[list[dict]]:
        postings, read = index.postings(texts), {}
        found: list[list[tuple]] = [[] for _ in texts]
        for k, kind, pattern, group, least, query in rules:
            for i in candidates(query, postings, len(texts)).tolist():
                text = read.get(i) or read.setdefault(i, texts[i].decode("utf-8", "replace"))
                found[i] += [(m.start(), k, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
        return [[{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(x)] for x in found]

    return scan


def _blocks(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch in runs of a few megabytes; null is empty."""
    at, held, size = 0, [], 0
    for x in column:
        held.append(x.as_buffer().to_pybytes() if x.is_valid else b"")
        size += len(held[-1])
        if size >= BYTES_AT_ONCE:
            yield at, held
            at, held, size = at + len(held), [], 0
    yield at, held


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive) of every row.

    Spans are in order of start, then of ``RULES``; spans of different kinds may overlap. A null or
    empty text has none. Repeated rows and rows without an id are returned like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner()
        for batch in batches:
            for at, texts in _blocks(batch["text"]):
                spans = pa.array(scan(texts), pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(texts)), spans], ["doc_id", "spans"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(run, f"doc_id long, spans {SPANS}")


def _masked(text: str, spans: list[dict], mask: str) -> str:
    out, at = [], 0
    for span in spans:
        if span["end"] > at:
            if span["start"] >= at:
                out += [text[at : span["start"]], mask]
            at = span["end"]
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; overlapping spans give one mask.

    Texts without a secret, null texts and all other columns stay as they are. ``n_chars``, if there
    is such a column, follows the new text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner()
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for at, texts in _blocks(batch["text"].cast(pa.binary())):
                part = batch.slice(at, len(texts))
                spans = scan(texts)
                new = [
                    (_masked(x.decode("utf-8", "replace"), s, mask) if s else x) if known else None
                    for x, s, known in zip(texts, spans, part["text"].is_valid().to_pylist(), strict=True)
                ]
                text = pa.array([x.encode() if isinstance(x, str) else x for x in new], pa.binary()).cast(batch.schema.field(place).type)
                yield part.set_column(place, batch.schema.field(place), text)

    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
