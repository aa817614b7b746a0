"""Clusters of vectors around exact integer centroids, assigned by a tournament of bisectors.

Vectors become integers, so every comparison and every mean is exact and the result does not depend
on how rows are spread. The points nearer to centroid b than to a lie on one side of a plane: with
the pair's normal 2(b - a) and threshold b·b - a·a, both integers, the sign of one product decides a
match. A vector meets the centroids in turn, the winner of each match stays, and only the winner's
distance is ever computed. A sign of zero is a tie, which the smaller number wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 4096
# Beyond these, 64-bit sums over a vector's components could overflow.
MOST_SCALED = 2**27
MOST_DIMENSIONS = 64


def whole_vectors(vectors: DataFrame, column: str, scale: int, dimensions: int) -> DataFrame:
    """The rows whose vector has ``dimensions`` finite components, with ``point``: floor(scale * x) of each.

    A component too large for exact distances in 64 bits raises an error.
    """
    if dimensions > MOST_DIMENSIONS:
        raise ValueError(f"at most {MOST_DIMENSIONS} dimensions")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    fits = lambda x: F.when(F.abs(x) < MOST_SCALED, x.cast("long")).otherwise(F.raise_error(F.lit("a component is too large to cluster")).cast("long"))
    kept = vectors.where(F.coalesce(F.size(column) == dimensions, F.lit(False)) & F.coalesce(F.forall(column, finite), F.lit(False)))
    return kept.withColumn("point", F.transform(column, lambda x: fits(F.floor(x.cast("double") * scale).cast("double"))))


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``normals[a, b]`` and ``thresholds[a, b]``: a point x is nearer to b than to a if x·normal > threshold."""
    squares = (centroids * centroids).sum(1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def win_tournament(points: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid of every point, by one sign test per further centroid."""
    winner = np.zeros(len(points), np.int64)
    for other in range(1, len(normals)):
        side = np.einsum("ij,ij->i", points, normals[winner, other]) - thresholds[winner, other]
        winner[side > 0] = other
    return winner


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part, pc.list_flatten(part["point"]).to_numpy().reshape(len(part), -1)


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every row of ``points``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = bisectors(centroids)
        for batch, values in _batches(batches):
            cluster = win_tournament(values, *planes)
            apart = values - centroids[cluster]
            columns = [batch["vec_id"], pa.array(cluster, pa.int32()), pa.array((apart * apart).sum(1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return points.select(F.col("vec_id").cast("long"), "point").mapInArrow(run, "vec_id long, cluster int, distance long")


def _sums(points: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Per non-empty cluster its number of vectors and the sum of each component.

    Every task adds up its own vectors first, so one row per task and cluster is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = bisectors(centroids)
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, object)
        for _, values in _batches(batches):
            cluster = win_tournament(values, *planes)
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            count[found] += np.diff(first, append=len(order))
            total[found] += np.add.reduceat(values[order], first).astype(object)
        some = np.flatnonzero(count)
        columns = [pa.array(some, pa.int32()), pa.array(count[some]), pa.array([[str(x) for x in total[k]] for k in some], pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "members", "total"])

    parts = points.select("point").mapInArrow(run, "cluster int, members long, total array<string>")
    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(centroids.shape[1])]
    rows = parts.groupBy("cluster").agg(F.sum("members").alias("members"), *exact).collect()  # one row per centroid
    return {r[0]: (r[1], [int(x) for x in r[2:]]) for r in rows}


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points whose ``seed:vec_id`` has the smallest SHA-256, in that order; rows without an id come last."""
    rank = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id").cast("binary"), 256)
    order = [F.col("vec_id").isNull(), rank, "vec_id", "point"]
    return np.array([r.point for r in points.orderBy(*order).limit(clusters).select("point").collect()], np.int64)


def cluster_vectors(
    vectors: DataFrame, column: str = "embedding", clusters: int = 40, rounds: int = 5, seed: int = 2, scale: int = 256, dimensions: int = 64
) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` of every vector.

    Each round assigns all vectors to their nearest centroid and moves every centroid to the floor of
    its vectors' mean; one that has none stays. ``distance`` is squared, the inertias are its sum over
    the cluster and over all. Vectors that are null, of another length or with a null or non-finite
    component take no part. Repeated rows count as often as they occur, rows without an id are
    clustered too, and with fewer vectors than ``clusters`` each is a centroid of its own. Other columns
    do not matter.
    """
    points = whole_vectors(vectors, column, scale, dimensions).select("vec_id", "point")
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    centroids = first_centroids(points, clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], result)
    for _ in range(rounds):
        for cluster, (members, total) in _sums(points, centroids).items():
            centroids[cluster] = [x // members for x in total]
    assigned = assign(points, centroids)
    spread = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}  # one row per centroid
    about = [(k, spread[k], sum(spread.values()), centroids[k].tolist()) for k in sorted(spread)]
    table = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(table), "cluster").select(*(x.split()[0] for x in result.split(", ")))
