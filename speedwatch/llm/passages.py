"""Passages that repeat across documents: every run of consecutive sentences is hashed and joined.

From each sentence one run goes on, and to each sentence one leads up, until it holds enough words. So
the same passage gives the same runs wherever it stands, and they cover it from its first sentence to
its last. Of all places where a run occurs the first (smallest document, then earliest sentence) keeps
it; sentences that any other place covers are removed.

Runs are narrow rows of a hash and a position. Repeats are found by a pre-aggregated group, so a
passage that a third of all documents share is counted in the tasks that read it. Nor are its places
gathered afterwards: the commonest runs, fewer than a thousand, are sent to all tasks instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedwatch.session import run_folder

BREAK = re.compile(r"(?<=[.!?])(?=\s)|(?<=\n)")
MIN_WORDS = 20
# A single sentence makes a run only from this length on.
LONE_WORDS = 40
# A run is common if it has more than this part of all places; so there are fewer common runs than its inverse.
COMMON_PART = 0.001


def sentences(text: str) -> list[str]:
    """The text cut after sentence marks and line ends; the parts joined give the text again."""
    return BREAK.split(text)


def runs(parts: list[str]) -> Iterator[tuple[int, int, int]]:
    """Hash, first and end position of the shortest runs that start, and that end, at each sentence with a word."""
    words = [p.lower().split() for p in parts]
    spoken = [i for i, w in enumerate(words) if w]
    hashes = [xxhash.xxh64_digest(" ".join(words[i])) for i in spoken]
    before = list(accumulate((len(words[i]) for i in spoken), initial=0))
    ends, end = [], 1
    for k in range(len(spoken)):
        end = max(end, k + 1)
        while end <= len(spoken) and before[end] - before[k] < (LONE_WORDS if end == k + 1 else MIN_WORDS):
            end += 1
        ends.append(end)
    # Up to where the next sentence has a run of its own, sentence k starts the shortest run to each end.
    for k, (end, following) in enumerate(pairwise([*ends, len(spoken) + 1])):
        for stop in range(end, min(max(end, following - 1), len(spoken)) + 1):
            yield xxhash.xxh64_intdigest(b"".join(hashes[k:stop])), spoken[k], spoken[stop - 1] + 1


def _all_runs(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [(h, i, first, end) for i, text in enumerate(part["text"]) for h, first, end in runs(sentences(text.as_py() or ""))]
                table = np.array(found, np.uint64).reshape(-1, 4)
                owner = pa.array(table[:, 1].astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table[:, 0].copy().view(np.int64)), part["doc_id"].take(owner), part["version"].take(owner), *(pa.array(table[:, k].astype(np.int32)) for k in (2, 3))],
                    ["run", "doc_id", "version", "first", "end"],
                )

    return docs.mapInArrow(run, "run long, doc_id long, version long, first int, end int")


def _with_kept(found: DataFrame, common_part: float) -> DataFrame:
    """The places of every run that occurs more than once, each with the first of them as ``kept``."""
    place = F.struct("doc_id", "version", "first")
    repeated = found.groupBy("run").agg(F.min(place).alias("kept"), F.count("*").alias("places")).where("places > 1")
    is_common = F.col("places") > F.lit(common_part * found.count())
    common, others = F.broadcast(repeated.where(is_common).drop("places")), repeated.where(~is_common).drop("places")
    return found.join(common, "run").unionByName(found.join(common, "run", "left_anti").join(others, "run"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``text`` after removal and ``removed``, its lost sentences.

    Repeats inside one document count too. Rows that agree in id and text are one document, and are
    cut alike. Null texts stay null. A text can become empty if it holds nothing of its own.
    """
    keyed = docs.select(F.struct("*").alias("row")).select("row", F.col("row.doc_id").cast("long").alias("doc_id"), F.xxhash64("row.text").alias("version"), F.col("row.text").alias("text"))
    folder = run_folder(docs.sparkSession, "passages")
    _all_runs(keyed.select("doc_id", "version", "text")).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    lost = (
        _with_kept(found, COMMON_PART).where(~F.struct("doc_id", "version", "first").eqNullSafe(F.col("kept")))
        .groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    )
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.version") == F.col("b.version"))
    joined = keyed.drop("text").alias("a").join(lost.alias("b"), same, "left").select("a.row", "spans")

    @F.pandas_udf("text string, removed int")
    def cut(texts, spans):
        import pandas as pd

        out = []
        for text, gone in zip(texts, spans, strict=True):
            if text is None or gone is None or not len(gone):
                out.append((text, 0))
                continue
            parts = sentences(text)
            lost = {i for s in gone for i in range(s["first"], s["end"])}
            out.append(("".join(p for i, p in enumerate(parts) if i not in lost), len(lost)))
        return pd.DataFrame(out, columns=["text", "removed"])

    return joined.select("row", cut("row.text", "spans").alias("cut")).select("row", "cut.text", "cut.removed")
