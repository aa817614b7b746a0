"""Near-duplicates by SimHash, found with a hierarchical index over Gray-ordered fingerprints.

Documents become 64-bit fingerprints; equal fingerprints become one node. Two fingerprints that
differ in at most ``blocks - 2`` of 64 bits agree on at least two of the equal blocks, so each one is
dealt out once per pair of blocks, with that pair moved to the front. Every task then sorts its share
by Gray rank, where neighbours differ in few bits, and builds an index over it: an upper node keeps
the bits that all fingerprints below it share. Node pairs whose shared bits already differ too often
are pruned with everything below them.

A text's copies meet only in a pre-aggregated group, and the links between distinct fingerprints are
bounded by the number of ways to flip a few bits, so busy groups stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedwatch.llm.components import connected_components

SEED = 42
# Hashes summed, and index pairs compared, at a time: bounds a task's memory.
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of a UTF-8 text: bit b is set if it is set in over half the shingle hashes.

    Shingles are ``width`` consecutive words joined by spaces, repeats included, A-Z lower-cased. A
    shorter text is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = words[at : min(at + SHINGLES_AT_ONCE, count) + width - 1]
        runs = zip(*(part[k:] for k in range(width)), strict=False) if len(words) >= width else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text) and ``print`` (the fingerprint's bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", width) for x in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["version"], pa.array(found.view(np.int64))], ["doc_id", "version", "print"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, version long, print long")


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    for step in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(step))
    return codes


def _deal_out(nodes: DataFrame, blocks: int) -> DataFrame:
    """Each fingerprint once per pair of blocks: the Gray rank with that pair moved to the front.

    ``shared`` is the part of the rank that two fingerprints have in common if they agree on the pair.
    """
    size = 64 // blocks
    part = np.uint64((1 << size) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["print"].to_numpy().view(np.uint64)
            for k, pair in enumerate(combinations(range(blocks), 2)):
                moved = np.zeros_like(bits)
                for block in [*pair, *(b for b in range(blocks) if b not in pair)]:
                    moved = (moved << np.uint64(size)) | ((bits >> np.uint64(size * block)) & part)
                rank = _gray_rank(moved)
                columns = [batch["node"], pa.array(np.full(len(bits), k, np.int32))]
                columns += [pa.array(x.view(np.int64)) for x in (rank >> np.uint64(64 - 2 * size), rank)]
                yield pa.RecordBatch.from_arrays(columns, ["node", "pair", "shared", "rank"])

    return nodes.select("node", "print").mapInArrow(run, "node long, pair int, shared long, rank long")


def link_group(codes: np.ndarray, most: int, front: int) -> np.ndarray:
    """For Gray-ordered ``codes``, the position of the first code that each one is linked to by chains.

    Codes link if they agree on the first ``front`` bits and differ in at most ``most`` others.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        code, shared = levels[-1]
        last = np.arange(1, len(code) + 1, 2).clip(max=len(code) - 1)
        levels.append((code[::2], shared[::2] & shared[last] & ~(code[::2] ^ code[last])))
    first = np.arange(len(codes))
    zero = np.zeros(1, np.int64)
    waiting = [(len(levels) - 1, zero, zero)] if len(codes) else []
    while waiting:
        level, left, right = waiting.pop()
        if len(left) > PAIRS_AT_ONCE:
            half = len(left) // 2
            waiting += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
            continue
        code, shared = levels[level]
        apart = (code[left] ^ code[right]) & shared[left] & shared[right]
        near = (np.bitwise_count(apart) <= most) & (apart >> np.uint64(64 - front) == 0)
        left, right = left[near], right[near]
        if level:
            below = len(levels[level - 1][0])
            left, right = (np.concatenate(x) for x in zip(*((2 * left + i, 2 * right + j) for i in (0, 1) for j in (0, 1)), strict=True))
            inside = (left <= right) & (right < below)
            waiting.append((level - 1, left[inside], right[inside]))
            continue
        while True:
            left, right = first[left], first[right]
            if (left == right).all():
                break
            np.minimum.at(first, np.maximum(left, right), np.minimum(left, right))
            while (first != first[first]).any():
                first = first[first]
    return first


def link_fingerprints(nodes: DataFrame, most: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes whose fingerprints differ in at most ``most`` bits.

    ``nodes`` has one row per distinct ``print`` with a ``node`` id. The links span each connected
    group instead of listing its pairs.
    """
    blocks = 1 << (most + 1).bit_length()
    front = 2 * 64 // blocks
    dealt = _deal_out(nodes, blocks).repartition("pair", "shared").sortWithinPartitions("pair", "shared", "rank")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            now = np.stack([np.asarray(batch[c]).astype(np.int64) for c in ("node", "pair", "shared", "rank")])
            now = now if kept is None else np.concatenate([kept, now], axis=1)
            ends = np.flatnonzero((now[1:3, 1:] != now[1:3, :-1]).any(0))
            cut = int(ends[-1]) + 1 if len(ends) else 0
            yield from links(now[:, :cut])
            kept = now[:, cut:]
        if kept is not None:
            yield from links(kept)

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for pair in np.unique(rows[1]):
            node, _, _, rank = rows[:, rows[1] == pair]
            rank = rank.view(np.uint64)
            first = link_group(rank ^ (rank >> np.uint64(1)), most, front)
            own = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[first[own]])], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def _grouped(docs: DataFrame, width: int, most: int) -> DataFrame:
    """``fingerprints`` with ``first``: the smallest id in the row's group, and the version it has there.

    Fingerprints are their own nodes, as one id can stand for texts of several groups.
    """
    prints = fingerprints(docs, width).checkpoint()
    nodes = prints.where("doc_id is not null").groupBy("print").agg(F.min(F.struct("doc_id", "version")).alias("least")).withColumn("node", F.col("print"))
    roots = connected_components(link_fingerprints(nodes, most))
    rooted = nodes.join(roots, "node", "left").select("print", "least", F.coalesce("root", "node").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("first")), "root").select("print", "first")
    return prints.join(named, "print", "left")


def near_duplicates(docs: DataFrame, width: int = 3, most: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents belong together if a chain of fingerprints, each at most ``most`` bits from the next,
    joins them; ``component_id`` is the smallest ``doc_id`` among them. Null and empty texts have
    fingerprint 0 and link like any other. A row without ``doc_id`` takes its group's id, or null if
    no row with its fingerprint has one. Repeated rows are each returned.
    """
    return _grouped(docs, width, most).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, width: int = 3, most: int = 2) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with the smallest id.

    Rows that agree in id and text are one document, of which one row stays. Rows without an id cannot
    be named by a group; of those one per distinct text stays.
    """
    extra = _grouped(docs, width, most).where("doc_id is not null and struct(doc_id, version) != first").select("doc_id", "version").distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")).join(extra, ["doc_id", "version"], "left_anti")
    return rows.dropDuplicates(["doc_id", "version"]).select("row.*")
