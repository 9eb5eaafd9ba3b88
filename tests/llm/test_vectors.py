"""Clustering and search on vectors against plain versions (all vectors are made up for the tests)."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import vector_search
from basketflow.llm.centroids import cluster_vectors
from basketflow.llm.vector_search import search_vectors

SCHEMA = "vec_id long, embedding array<double>"


def _vectors(count: int, width: int, seed: int) -> list[tuple[int, list[float]]]:
    """Some groups of similar vectors, with copies and ties."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.1, width)).tolist()) for i in range(count)]
    return [*rows, *((count + i, rows[3][1]) for i in range(20))]


def _odd(width: int) -> list[tuple[int, list[float] | None]]:
    return [(9001, None), (9002, [1.0, None, *[0.0] * (width - 2)]), (9003, [float("nan")] * width),
            (9004, [float("-inf")] * width)]


def _clashing(frame):
    return frame.withColumns({"id": F.lit(1), "values": F.lit("x"), "cluster": F.lit(2), "score": F.lit(3)})


def _plain_clusters(rows, clusters, rounds):
    ids = [i for i, _ in rows]
    v = np.floor(256 * np.array([x for _, x in rows])).astype(int)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:clusters]
    centres = v[first]
    for step in range(rounds + 1):
        distance = ((v[:, None] - centres) ** 2).sum(2)
        near = distance.argmin(1)
        if step < rounds:
            centres = np.array([v[near == c].sum(0) // max((near == c).sum(), 1) if (near == c).any() else centres[c]
                                for c in range(len(centres))])
    return {i: (int(c), int(d)) for i, c, d in zip(ids, near, distance.min(1))}, centres.tolist()


@pytest.mark.parametrize(("count", "clusters"), [(300, 12), (5, 40)])
def test_clusters_match_a_plain_version(spark, count, clusters):
    rows = _vectors(count, 8, 1)
    frame = _clashing(spark.createDataFrame([*rows, *_odd(8), (9005, [0.5])], SCHEMA).repartition(3))
    found = cluster_vectors(frame, dimensions=8, clusters=clusters, rounds=4, leading=3)
    members, centroids = _plain_clusters(rows, clusters, 4)
    assert found.centroids == centroids
    assert {r["id"]: (r["cluster"], r["distance"]) for r in found.members.collect()} == members


def test_clusters_of_no_vectors(spark):
    found = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.centroids == [] and found.members.count() == 0


def test_repeated_rows_count_each_time(spark):
    frame = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0])] + [(2, [1.0, 0.0])] * 2, SCHEMA)
    found = cluster_vectors(frame, dimensions=2, clusters=1, rounds=1, leading=1)
    assert found.centroids == [[192, 0]]
    assert found.members.count() == 4


def test_components_too_large_for_exact_sums_are_named(spark):
    frame = spark.createDataFrame([(1, [1e30, 0.0])], SCHEMA)
    with pytest.raises(Exception, match="would not fit"):
        cluster_vectors(frame, dimensions=2, leading=1)


def _plain_search(rows, queries, k):
    scaled = [(i, np.floor(256 * np.array(x)).astype(int)) for i, x in rows]
    out = []
    for q, x in queries:
        x = np.floor(256 * np.array(x)).astype(int)
        scores = sorted((-int(v[: len(x)] @ x[: len(v)]), i) for i, v in scaled if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 7)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 5)
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 1000)
    rows = [*_vectors(400, 8, 2), (8000, [0.3, -2.0]), (8001, [])]
    frame = _clashing(spark.createDataFrame([*rows, *_odd(8)], SCHEMA).repartition(3))
    queries = [r for r in rows if r[0] % 50 == 0]
    found = search_vectors(frame, frame.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == _plain_search(rows, queries, 5)


def test_search_with_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (2, [2.0])], SCHEMA)
    found = search_vectors(frame, frame)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 131072), (1, 2, 2, 131072), (2, 1, 1, 131072)]
    assert search_vectors(frame.limit(0), frame).count() == 0
    assert search_vectors(frame, frame.limit(0)).count() == 0


def test_blocks_below_the_bound_are_not_scored(monkeypatch):
    scored = []
    rng = np.random.default_rng(3)
    values = np.repeat(np.eye(8, dtype=int) * 100, 50, axis=0) + rng.integers(0, 3, (400, 8))
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(400)), vector_search.lists(values)], names=["id", "values"])
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    blocks = pa.Table.from_batches(vector_search._pack(iter([batch]))).combine_chunks().to_batches()[0]
    best = vector_search._Best(1, 5)
    add = best.add
    monkeypatch.setattr(best, "add", lambda rows, scores, ids: (scored.append(ids), add(rows, scores, ids)))
    vector_search._search_blocks(blocks, np.array([-1]), values[:1], best, 0)
    assert blocks.num_rows == 8 and len(scored) == 1
