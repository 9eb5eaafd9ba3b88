"""Writers for tables and one-row records.

Every write replaces the earlier version at the same path, so re-running a
job, also after it stopped part-way, leaves the same outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.session import output_root


def table_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return f"{output_root(spark, out_dir)}/{name}"


def write_table(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet table ``name`` (replacing it) and return the written table."""
    spark = df.sparkSession
    path = table_path(spark, name, out_dir)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_record(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write a small record (one or a few rows) as a single JSON file, replacing it."""
    spark = df.sparkSession
    path = table_path(spark, name, out_dir)
    df.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(df.schema).json(path)
