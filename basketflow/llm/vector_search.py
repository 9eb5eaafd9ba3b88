"""Exact search for the vectors with the highest inner products, a block of vectors at a time.

Vectors lie in blocks, each with the largest and the smallest value of every
component.  These bound the product of a query with any vector of the block.
A query takes the blocks in order of this bound, scores all vectors of a
block at once, and stops when the next bound is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.storage import Workspace
from basketflow.llm.vectors import SCALE, is_finite, lists, matrix, to_integers

BLOCK_ROWS = 256
PIVOTS = 64
# Queries that travel to all tasks at once, and those that a task scores at once.
QUERY_BYTES = 32 << 20
QUERY_ROWS = 2048
NONE = -np.iinfo(np.int64).max


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, exact: in floating point where every sum fits."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors that are nearest to the same of some pivots, which keeps the bounds low."""
    for batch in batches:
        rows, ids = matrix(batch["values"]), batch["id"]
        pivots = rows[np.linspace(0, len(rows) - 1, min(PIVOTS, len(rows)), dtype=int)]
        order = np.argsort(product(rows, pivots).argmax(1), kind="stable") if rows.size else np.arange(len(rows))
        for start in range(0, len(order), BLOCK_ROWS):
            part = order[start : start + BLOCK_ROWS]
            block = rows[part]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays([0, len(part)], ids.take(pa.array(part))),
                    lists(block.reshape(1, -1)),
                    lists(block.max(0)[None]),
                    lists(block.min(0)[None]),
                ],
                names=["ids", "values", "most", "least"],
            )


class _Best:
    """The k best scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), NONE)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of a block for some queries."""
        k = self.scores.shape[1]
        floor = self.scores[rows, -1]
        if scores.shape[1] > k:
            floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
        hit = (scores >= floor[:, None]) & (scores > NONE)
        changed = hit.any(1)
        rows, scores, hit = rows[changed], scores[changed], hit[changed]
        query, column = np.nonzero(hit)
        query = np.concatenate([np.repeat(np.arange(len(rows)), k), query])
        score = np.concatenate([self.scores[rows].ravel(), scores[hit]])
        found = np.concatenate([self.ids[rows].ravel(), ids[column]])
        order = np.lexsort((found, -score, query))
        starts = np.searchsorted(query[order], np.arange(len(rows)))
        top = order[starts[:, None] + np.arange(k)]
        self.scores[rows], self.ids[rows] = score[top], found[top]


def _search_blocks(blocks: pa.RecordBatch, query_ids: np.ndarray, queries: np.ndarray, best: _Best, first: int) -> None:
    """Score blocks for the queries from ``first`` on, in rounds that take twice as many blocks each."""
    most, least = matrix(blocks["most"]), matrix(blocks["least"])
    bound = product(np.maximum(queries, 0), most) + product(np.minimum(queries, 0), least)
    ranked = np.argsort(-bound, axis=1, kind="stable")
    bound = np.take_along_axis(bound, ranked, 1)
    start, end = 0, 1
    while start < len(most):
        open_ = bound[:, start:end] >= best.scores[first : first + len(queries), -1:]
        query, place = np.nonzero(open_)
        if not len(query):
            break  # bounds only fall from here on
        block = ranked[query, start + place]
        order = np.argsort(block, kind="stable")
        edges = np.flatnonzero(np.diff(block[order])) + 1
        for part in np.split(order, edges):
            number, rows = int(block[part[0]]), query[part]
            ids = blocks["ids"][number].values.to_numpy()
            values = blocks["values"][number].values.to_numpy().reshape(len(ids), -1)
            scores = product(queries[rows], values)
            scores[query_ids[rows][:, None] == ids] = NONE
            best.add(first + rows, scores, ids)
        start, end = end, 2 * end + 1


def search_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = SCALE,
) -> DataFrame:
    """Columns ``query_id``, ``rank`` from 1, the found row's id and ``score``, for each query's k best rows.

    Both frames have an integer id and a vector; scores are inner products of
    ``floor(scale * x)``.  Ties go to the smaller id.  A query finds no row of its own
    id.  Null vectors and those with null or non-finite components take no
    part, nor do rows without an id.  Vectors of unlike length are compared
    over the components that both have.  Repeated rows are found each time;
    of several queries with one id, that with the least vector counts.  Other
    columns are not read.
    """
    spark = vectors.sparkSession
    work = Workspace(spark)

    def usable(rows: DataFrame) -> DataFrame:
        finite = rows.where(F.col(id_col).isNotNull() & is_finite(F.col(vector_col)))
        return finite.select(F.col(id_col).cast("long").alias("id"), to_integers(F.col(vector_col), scale).alias("values"))

    packed = usable(vectors).mapInArrow(_pack, "ids array<long>, values array<long>, most array<long>, least array<long>")
    blocks = work.store(packed, "blocks")
    asked = work.store(usable(queries).groupBy("id").agg(F.min("values").alias("values")), "queries")
    total = asked.agg(F.sum(F.size("values").cast("long") + 1)).first()[0] or 0
    chunks = int(-(-total * 8 // QUERY_BYTES))
    found = spark.createDataFrame([], "query_id long, id long, score long")
    for chunk in range(chunks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk).toArrow().combine_chunks()
        if part.num_rows:
            shared = spark.sparkContext.broadcast((part["id"].to_numpy(), matrix(part["values"].combine_chunks())))
            found = found.union(work.store(_best_of_tasks(blocks, shared, k), f"found-{chunk}"))
            shared.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _best_of_tasks(blocks: DataFrame, shared, k: int) -> DataFrame:
    """The k best rows of each query among the blocks of each task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        best = _Best(len(ids), k)
        for batch in batches:
            for first in range(0, len(ids), QUERY_ROWS):
                part = slice(first, first + QUERY_ROWS)
                _search_blocks(batch, ids[part], queries[part], best, first)
        query, place = np.nonzero(best.scores > NONE)
        yield pa.RecordBatch.from_pydict(
            {"query_id": ids[query], "id": best.ids[query, place], "score": best.scores[query, place]}
        )

    return blocks.mapInArrow(search, "query_id long, id long, score long")
