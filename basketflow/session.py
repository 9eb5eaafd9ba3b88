"""Session settings the jobs expect, and shared storage locations.

Jobs never create their own session; they take the caller's.  The helpers
here read the locations a cluster names in its configuration:

* ``spark.checkpoint.dir`` for lineage cuts (``DataFrame.checkpoint``);
* ``spark.basketflow.output.dir`` for written tables and artifacts, falling
  back to ``<spark.sql.warehouse.dir>/basketflow``.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.basketflow.output.dir"

# Settings every job relies on: zone-free dates, strict casts, runtime re-planning.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files once the checkpointed frames are unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def builder(app_name: str = "basketflow", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    return b


def _warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return root.rstrip("/")


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where jobs write their tables: the argument, the session setting, or the warehouse."""
    if out_dir:
        return out_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return posixpath.join(_warehouse_root(spark), "basketflow")


def run_root(spark: SparkSession, job: str, source: str, out_dir: str | None = None) -> str:
    """``out_dir``, or the folder of ``job`` for the input folder ``source``: a rerun replaces or continues what is there."""
    digest = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return out_dir or posixpath.join(output_root(spark), f"{job}-{digest}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable.

    Uses the directory already set on the context, else ``spark.checkpoint.dir``
    from the session, else a folder under the shared warehouse location.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or posixpath.join(_warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` once to the reliable checkpoint folder and read it back."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
