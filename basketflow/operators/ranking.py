"""Global row numbers over a total order, without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
Here rows are range-partitioned on the order keys and sorted inside each
partition; a partition's offset is the number of rows in the partitions
before it.  The per-partition counts form a table with one row per
partition, so the broadcast of the offsets has a proven size bound.

The range-partitioned frame is checkpointed before counting: the range
bounds come from sampling, and a recomputation must not see different
partition boundaries from the one the offsets were counted on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import materialise


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_row_number(
    df: DataFrame, order: list[Column], name: str, num_partitions: int | None = None
) -> DataFrame:
    """Add column ``name`` = 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.
    """
    n = _partitions(df, num_partitions)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rn_pid", F.spark_partition_id())
        .withColumn("_rn_mid", F.monotonically_increasing_id())
    )
    tagged = materialise(tagged)
    counts = tagged.groupBy("_rn_pid").agg(F.count(F.lit(1)).alias("_rn_n"))
    offsets = counts.select(
        "_rn_pid",
        (F.sum("_rn_n").over(Window.orderBy("_rn_pid")) - F.col("_rn_n")).alias("_rn_offset"),
    )
    local = F.col("_rn_mid") - F.shiftleft(F.col("_rn_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_rn_pid")
        .withColumn(name, F.col("_rn_offset") + local + F.lit(1))
        .drop("_rn_pid", "_rn_mid", "_rn_offset")
    )
