"""Shared scratch tables for multi-step operators.

Intermediate results are written as Parquet below the cluster's checkpoint
folder, so a lost executor costs a re-read, not a recomputation, and the
planner knows their true size.
"""

from __future__ import annotations

import ctypes
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.session import ensure_checkpoint_dir

# A long key costs about 50 bytes in a broadcast hash table: 50 MB at most.
MAX_BROADCAST_ROWS = 1_000_000


class Workspace:
    """A new folder of scratch tables; ``drop`` removes tables that are no longer read."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark)}/work-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return a frame that reads the written table."""
        df.write.parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete tables written by this workspace."""
        for name in names:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow frame for broadcast if it has at most ``max_rows`` rows; else it is shuffled."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def release_memory() -> None:
    """Give back what Arrow and the C library keep for later: Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
