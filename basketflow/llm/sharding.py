"""Globally shuffled training shards by a two-pass external shuffle.

First pass: a seeded hash scatters the records of each shard uniformly over
buckets that fit in memory.  Second pass: each bucket is put in random order
by a seeded Fisher-Yates shuffle and written.  Buckets one after the other
are then a uniformly random order of the shard.

A record's shard depends on its key and the number of shards alone: every
shard draws a hash for the key and the highest wins, so one more shard takes
records into itself and moves no other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from basketflow.llm.storage import Workspace, release_memory, small_side

BUCKET_BYTES = 8 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, that draws the highest hash for ``key``."""
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.xxhash64(F.lit(seed), s, key).alias("draw"), s.alias("shard")),
    )
    return F.array_max(draws)["shard"]


def write_shards(
    records: DataFrame,
    path: str,
    key_col: str = "doc_id",
    text_col: str = "text",
    shards: int = 40,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all records to ``path``, one folder ``shard=N`` for each shard, and return the written rows.

    The files hold ``record`` (the input row), ``bucket`` and ``slot``, the
    record's place in its shard from 0 without gaps.  Records with a null key
    share one shard.  Records that repeat a key lie in its shard, in buckets
    by their text.  The input's own columns stay inside ``record``, whatever
    their names.  A rerun over the same records gives the same places.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 64
    total = records.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = int(max(1, -(-total // (shards * bucket_bytes))))
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key_col), F.col(text_col)), F.lit(buckets))
    placed = records.select(
        shard_of(F.col(key_col), shards, seed).alias("shard"),
        bucket.alias("bucket"),
        F.xxhash64(F.lit(seed + 2), F.col(key_col), F.col(text_col)).alias("tie"),
        F.struct("*").alias("record"),
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )

    def shuffle(bucket: pa.Table) -> pa.Table:
        """Seeded Fisher-Yates shuffle; the order before it depends on the records alone."""
        bucket = bucket.take(pa.compute.sort_indices(bucket["tie"]))
        shard, number = bucket["shard"][0].as_py(), bucket["bucket"][0].as_py()
        order = np.random.default_rng([seed, shard, number]).permutation(bucket.num_rows)
        bucket = bucket.take(pa.array(order))
        release_memory()
        return pa.table([bucket["shard"], bucket["bucket"], pa.array(np.arange(len(order))), bucket["record"]],
                        names=["shard", "bucket", "place", "record"])

    schema = StructType().add("shard", IntegerType())
    schema = schema.add("bucket", LongType()).add("place", LongType()).add("record", placed.schema["record"].dataType)
    shuffled = placed.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
    # One row for each bucket: written, so that its size is known, and sent to the records.
    starts = small_side(Workspace(records.sparkSession).store(starts, "bucket-starts"))
    out = shuffled.join(starts, ["shard", "bucket"]).select(
        "shard", "bucket", (F.col("start") + F.col("place")).alias("slot"), "record"
    )
    out.write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(out.schema).parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """All records of the shards below ``path`` with their ``shard``, ``bucket`` and ``slot``."""
    return spark.read.parquet(path)
