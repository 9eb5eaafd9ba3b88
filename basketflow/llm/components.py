"""Connected components of a large edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.storage import Workspace


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Columns ``node``, ``root``: the smallest node reachable from each node that has an edge.

    ``edges`` has the columns ``a`` and ``b`` of one type.  Every round hangs
    the larger neighbours of each node, then the node and its smaller
    neighbours, on the smallest of them, until only stars are left (about the
    logarithm of the longest path in rounds).  Minima are aggregated before the
    shuffle and the joins that follow can be split, so a node with very many
    neighbours does not end in one task.  The edges are written first: a round
    reads them several times, and a frame that chooses its edges by row order
    would give others each time.
    """
    edges = work.store(edges.where("a <> b"), f"{name}-edges")
    current = work.store(_contract(edges), f"{name}-0")
    state, step = _fingerprint(current), 0
    while True:
        step += 1
        following = work.store(_contract(current), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
        current, before, state = following, state, _fingerprint(following)
        if state == before:
            break
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _contract(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    down = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    down = down.distinct()
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    hung = down.join(least, "a")
    return (
        hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(least.select("a", F.col("m").alias("b")))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    wide = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(wide)).first())
