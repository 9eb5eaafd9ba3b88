"""Exact k-means on integer vectors, with most centroids ruled out in a few rotated dimensions.

The vectors are rotated onto their principal axes.  Each keeps its leading
coordinates and the length of the rest.  For a vector and a centroid, the
distance between the leading coordinates plus the squared difference of the
two lengths is never above their distance.  So only centroids whose bound is
not above the best distance so far are compared in full, in integers.  The
rotation changes the speed alone, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.storage import Workspace
from basketflow.llm.vectors import SCALE, is_finite, lists, matrix, to_integers


class Clustering(NamedTuple):
    """``members`` has the columns ``id``, ``cluster`` and ``distance``; ``centroids`` one list of integers each."""

    members: DataFrame
    centroids: list[list[int]]


class Rotation(NamedTuple):
    """Leading principal axes of the vectors, as columns, and their mean."""

    mean: np.ndarray
    axes: np.ndarray

    def reduce(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the length of what they leave out."""
        centred = vectors - self.mean
        leading = centred @ self.axes
        rest = np.einsum("ij,ij->i", centred, centred) - np.einsum("ij,ij->i", leading, leading)
        return leading, np.sqrt(np.maximum(rest, 0))


def principal_axes(vectors: DataFrame, dimensions: int, leading: int) -> Rotation:
    """From the sums of products over all vectors, added up within tasks first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            rows = matrix(batch["values"]).astype(float)
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "part": total.ravel()})

    cells = vectors.select("values").mapInArrow(products, "cell long, part double").groupBy("cell").agg(F.sum("part"))
    total = np.zeros((dimensions + 1) ** 2)
    for cell, value in cells.collect():
        total[cell] = value
    total = total.reshape(dimensions + 1, dimensions + 1) / max(total[-1], 1)
    mean = total[-1, :-1]
    _, axes = np.linalg.eigh(total[:-1, :-1] - np.outer(mean, mean))
    return Rotation(mean, axes[:, ::-1][:, :leading])


def nearest(
    vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number on a tie, and the squared distance."""
    near, far = rotation.reduce(centroids)
    size = (leading**2).sum(1)[:, None] + (near**2).sum(1)
    bound = size - 2 * leading @ near.T + (rest[:, None] - far) ** 2
    bound -= 1e-9 * (size + rest[:, None] ** 2 + far**2) + 1e-6  # more than the rounding errors of the rotation
    cluster = bound.argmin(1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= distance) & (cluster != number))
        exact = ((vectors[rows] - centroid) ** 2).sum(1)
        closer = (exact < distance[rows]) | ((exact == distance[rows]) & (number < cluster[rows]))
        cluster[rows[closer]], distance[rows[closer]] = number, exact[closer]
    return cluster, distance


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    seed: int = 2,
    scale: int = SCALE,
    leading: int = 16,
) -> Clustering:
    """Lloyd's algorithm on ``floor(scale * x)``, with centroids rounded down after each round.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:id``.  Vectors of another length, null vectors and those with null or
    non-finite components are left out.  Fewer vectors than ``clusters`` give
    as many centroids; an empty table gives none.  Repeated rows count each
    time, a cluster without vectors keeps its centroid, and other columns are
    not read.
    """
    work = Workspace(vectors.sparkSession)
    kept = vectors.where((F.size(vector_col) == dimensions) & is_finite(F.col(vector_col))).select(
        F.col(id_col).alias("id"), to_integers(F.col(vector_col), scale).alias("values")
    )
    draw = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id")).cast("binary"), 256)
    first = kept.orderBy(draw, "values").limit(clusters).select("values").collect()
    centroids = np.array([row[0] for row in first], np.int64).reshape(-1, dimensions)
    rotation = principal_axes(kept, dimensions, leading)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, rest = rotation.reduce(matrix(batch["values"]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["values"], lists(near), pa.array(rest)], names=["id", "values", "leading", "rest"]
            )

    kind = kept.schema["id"].dataType.simpleString()
    rotated = kept.mapInArrow(rotate, f"id {kind}, values array<long>, leading array<double>, rest double")
    rotated = work.store(rotated, "rotated")

    def assign(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = matrix(batch["values"])
        near = batch["leading"].flatten().to_numpy().reshape(len(rows), -1)
        return rows, *nearest(rows, near, batch["rest"].to_numpy(), centres, rotation)

    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(rotated, assign, centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assign(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"]
            )

    members = work.store(rotated.mapInArrow(place, f"id {kind}, cluster int, distance long"), "members")
    work.drop("rotated")
    return Clustering(members, centroids.tolist())


def _means(rotated: DataFrame, assign, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; one partial sum for each cluster leaves a task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            rows, cluster, _ = assign(batch, centroids)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            if len(found):
                total[found] += np.add.reduceat(rows[order], starts)
                count += np.bincount(cluster, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(count)), pa.int32()), pa.array(count), lists(total)], names=["cluster", "n", "total"]
        )

    parts = rotated.mapInArrow(sums, "cluster int, n long, total array<long>")
    cells = parts.where("n > 0").select("cluster", "n", F.posexplode("total").alias("axis", "part"))
    exact = F.sum(F.col("part").cast("decimal(38,0)"))
    moved = centroids.copy()
    for cluster, axis, count, total in cells.groupBy("cluster", "axis").agg(F.sum("n"), exact).collect():
        moved[cluster, axis] = int(total) // count
    return moved
