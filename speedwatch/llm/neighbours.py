"""Approximate nearest neighbours by cosine, on a robust-pruned directed graph per shard.

Vectors are dealt into shards of bounded size. In each, equal vectors become one node, and nodes are
added in growing batches: a greedy beam search from the centre proposes neighbours, and pruning drops
a proposal when a kept neighbour is clearly closer to it, which leaves short and long edges. Queries
run in blocks against every shard's stored graph; the best of all shards win.

Distances on the graph are single precision; returned scores are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 10_000
QUERY_ROWS = 20_000
DEGREE = 24
BEAM = 64
# A proposal is dropped if a kept neighbour is closer to it by this factor (squared distances).
SLACK = 1.4


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def beam_search(queries: np.ndarray, points: np.ndarray, edges: np.ndarray, start: int, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that a greedy search reaches for each query, and their distances.

    Places that stay empty have distance infinity.
    """
    rows = np.arange(len(queries))
    found = np.zeros((len(queries), beam), np.int64)
    found[:, 0] = start
    away = np.full((len(queries), beam), np.inf, np.float32)
    away[:, 0] = 1 - queries @ points[start]
    open_, seen = np.isfinite(away), np.zeros((len(queries), len(points)), bool)
    seen[:, start] = True
    while len(active := np.flatnonzero(open_.any(1))):
        best = np.where(open_[active], away[active], np.inf).argmin(1)
        open_[active, best] = False
        near = edges[found[active, best]]
        new = (near >= 0) & ~seen[active[:, None], near]
        seen[active[:, None], np.where(new, near, start)] = True
        far = np.where(new, 1 - np.einsum("bd,brd->br", queries[active], points[near]), np.inf)
        all_away = np.concatenate([away[active], far], 1)
        best = np.argpartition(all_away, beam - 1, axis=1)[:, :beam]
        pick = lambda a, b, best=best: np.take_along_axis(np.concatenate([a, b], 1), best, 1)
        found[active], away[active] = pick(found[active], near), np.take_along_axis(all_away, best, 1)
        open_[active] = pick(open_[active], new) & np.isfinite(away[active])
    order = np.argsort(away[rows], axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(away, order, 1)


def prune(own: np.ndarray, near: np.ndarray, points: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each node in ``own`` out of its row in ``near`` (-1: none)."""
    near = np.where(near == own[:, None], -1, near)
    away = np.where(near >= 0, 1 - np.einsum("bd,bcd->bc", points[own], points[near]), np.inf)
    order = np.argsort(away, axis=1, kind="stable")
    near, away = np.take_along_axis(near, order, 1), np.take_along_axis(away, order, 1)
    between = 1 - points[near] @ points[near].transpose(0, 2, 1)
    left, rows = np.isfinite(away), np.arange(len(own))
    kept = np.full((len(own), degree), -1, np.int64)
    for k in range(degree):
        first = left.argmax(1)
        some = left[rows, first]
        if not some.any():
            break
        kept[some, k] = near[rows, first][some]
        left &= ~(some[:, None] & (SLACK * between[rows, first] <= away))
        left[rows, first] = False
        left &= near != near[rows, first][:, None]
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, seed: int = 3) -> tuple[np.ndarray, int]:
    """Edges (-1: none) of the graph over unit vectors, and the node where searches start."""
    start = int((points @ points.mean(0)).argmax())
    edges = np.full((len(points), degree), -1, np.int64)
    order = np.random.default_rng(seed).permutation(len(points))
    order = np.concatenate([[start], order[order != start]])
    at = 1
    while at < len(order):
        new = order[at : at + min(512, max(1, at // 2))]
        near, away = beam_search(points[new], points, edges, start)
        edges[new] = prune(new, np.where(np.isfinite(away), near, -1), points, degree)
        source, place = np.nonzero(edges[new] >= 0)
        target, source = edges[new][source, place], new[source]
        by = np.lexsort((-(points[target] * points[source]).sum(1), target))
        target, source = target[by], source[by]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, count)
        back = np.full((len(nodes), degree), -1, np.int64)
        fits = rank < degree
        back[np.repeat(np.arange(len(nodes)), count)[fits], rank[fits]] = source[fits]
        edges[nodes] = prune(nodes, np.concatenate([edges[nodes], back], 1), points, degree)
        at += len(new)
    return edges, start


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` and its length ``size``, without rows that have no direction.

    Left out are null ids, null and zero vectors and those with a null, infinite or undefined part.
    """
    part = F.col("vector")
    return (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.forall(part, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(part, lambda x: x != 0))
        .withColumn("size", F.size("vector"))
    )


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def index_vectors(vectors: DataFrame, most: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The graph of every shard: one row per distinct vector, with its edges and smallest ids.

    A node keeps ``most + 1`` ids: no query can return more of it, as ties go to smaller ids.
    """
    shards = max(1, -(-vectors.count() // shard_rows))

    def build(table: pa.Table) -> pa.Table:
        ids, raw = table["vec_id"].to_numpy(), _matrix(table, "vector")
        order = np.argsort(ids, kind="stable")
        ids, raw = ids[order], raw[order] + 0.0
        _, first, node = np.unique(raw.view(np.dtype((np.void, raw.itemsize * raw.shape[1]))).ravel(), return_index=True, return_inverse=True)
        by = np.argsort(node, kind="stable")
        members = [list(dict.fromkeys(x.tolist()))[: most + 1] for x in np.split(ids[by], np.cumsum(np.bincount(node))[:-1])]
        edges, start = build_graph(_unit(raw[first]))
        key = {c: pa.array([table[c][0].as_py()] * len(first), pa.int32()) for c in ("size", "shard")}
        return pa.table(key | {
            "node": pa.array(np.arange(len(first))), "start": pa.array(np.arange(len(first)) == start),
            "vector": pa.array(list(raw[first])), "edges": pa.array(list(edges)), "ids": pa.array(members, pa.list_(pa.int64())),
        })

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    schema = "size int, shard int, node long, start boolean, vector array<double>, edges array<long>, ids array<long>"
    return dealt.groupBy("size", "shard").applyInArrow(build, schema)


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 5, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``most`` nearest rows of ``vectors`` found for each of ``queries``, itself excluded.

    Both have ``vec_id`` and ``embedding``; see ``usable_vectors`` for the rows left out. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine; ties go to the smaller id.
    Only vectors of equal length are compared. Repeated ids count once.
    """
    graph = index_vectors(usable_vectors(vectors), most, shard_rows).checkpoint()
    asked = usable_vectors(queries).dropDuplicates(["vec_id"])
    blocks = max(1, -(-asked.count() // query_rows))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shards = graph.select("size", "shard").distinct().toDF("size", "shard")
    keys = ["size", "shard", "block"]

    def search(nodes: pa.Table, asked: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not len(nodes) or not len(asked):
            return schema.empty_table()
        nodes = nodes.sort_by("node")
        raw, wanted, query_ids = _matrix(nodes, "vector"), _matrix(asked, "vector"), asked["vec_id"].to_pylist()
        edges, ids, start = _matrix(nodes, "edges"), nodes["ids"].to_pylist(), int(np.flatnonzero(nodes["start"].to_numpy())[0])
        points, out = _unit(raw), []
        raw, wanted = (x / np.abs(x).max(1, keepdims=True) for x in (raw, wanted))
        for at in range(0, len(asked), 512):
            part = wanted[at : at + 512]
            found, away = beam_search(_unit(part), points, edges, start)
            found = found[:, : most + 8]
            score = (part[:, None] * raw[found]).sum(2) / (np.sqrt((part * part).sum(1))[:, None] * np.sqrt((raw * raw).sum(1))[found])
            for query, row, scores, far in zip(query_ids[at : at + 512], found.tolist(), score.tolist(), away, strict=False):
                best = sorted((-s, i) for n, s, d in zip(row, scores, far, strict=False) if np.isfinite(d) for i in ids[n] if i != query)
                out += [(query, i, -s) for s, i in best[:most]]
        return pa.table([pa.array(c) for c in zip(*out, strict=True)], schema=schema) if out else schema.empty_table()

    found = (
        graph.withColumn("block", every(blocks)).groupBy(*keys)
        .cogroup(asked.join(F.broadcast(shards) if shards.count() <= 100_000 else shards, "size").groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
