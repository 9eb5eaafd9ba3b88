"""Sessions and daily session counts maintained from the clickstream as a stream.

The clickstream is read with Structured Streaming.  Each micro-batch is
collapsed into sessions like the whole table would be, after leaving out the
events that an earlier batch has delivered, and merged with the standing
version of the same sessions.  Late events of any age count.

The sink (``foreachBatch``) writes, per batch and replacing the batch's own
folder if it is replayed after a restart:

* ``seen_events/batch=<id>``: the ids of the batch's events;
* ``session_versions/batch=<id>``: the new session versions, each with the
  start and purchase flag of the version it replaces; the sessions table is
  the latest version of every session;
* ``daily_deltas/batch=<id>``: per day, +1 for each new version and -1 for
  the version it replaces; the daily table is the sum of all deltas.

A batch looks only at what earlier batches wrote, so a stop at any point never
double counts, and nothing is held in memory between batches.  Of the earlier
folders it reads the parts whose session ids overlap its own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.plans.marts import FUNNEL_STAGES, fct_sessions
from basketflow.plans.staging import stg_events
from basketflow.session import output_root, run_root
from basketflow.sources.raw import RAW_SCHEMAS, raw_path

SESSION_COLUMNS = (
    "session_id",
    "user_id",
    "session_start",
    "session_end",
    "device",
    "channel",
    *[f"has_{s}" for s in FUNNEL_STAGES],
    "event_count",
)

SEEN_SCHEMA = "session_id long, event_id long"
VERSION_SCHEMA = (
    "session_id long, user_id long, session_start timestamp_ntz, session_end timestamp_ntz, "
    "device string, channel string, " + ", ".join(f"has_{s} int" for s in FUNNEL_STAGES)
    + ", event_count long, prev_session_start timestamp_ntz, prev_has_purchase int"
)


def unseen_events(events: DataFrame, seen: DataFrame) -> DataFrame:
    """``events`` without those that were delivered before."""
    again = F.col("e.session_id").eqNullSafe(F.col("s.session_id")) & F.col("e.event_id").eqNullSafe(F.col("s.event_id"))
    return events.alias("e").join(seen.alias("s"), again, "left_anti")


def session_versions(sessions: DataFrame, standing: DataFrame) -> DataFrame:
    """``sessions`` of new events merged into their standing versions, with the start and flag these had."""
    smallest = ("user_id", "session_start", "device", "channel")
    merged = [
        (F.least if c in smallest else F.greatest)(f"n.{c}", f"o.{c}").alias(c) for c in SESSION_COLUMNS[1:-1]
    ]
    return sessions.alias("n").join(
        standing.alias("o"), F.col("n.session_id").eqNullSafe(F.col("o.session_id")), "left"
    ).select(
        "n.session_id",
        *merged,
        (F.col("n.event_count") + F.coalesce("o.event_count", F.lit(0))).alias("event_count"),
        F.col("o.session_start").alias("prev_session_start"),
        F.col("o.has_purchase").alias("prev_has_purchase"),
    )


def latest_sessions(updates: DataFrame) -> DataFrame:
    """Newest version of each session among those written by the batches."""
    latest = updates.groupBy("session_id").agg(
        F.max_by(F.struct(*SESSION_COLUMNS[1:]), F.col("batch")).alias("s")
    )
    return latest.select("session_id", *[F.col(f"s.{c}").alias(c) for c in SESSION_COLUMNS[1:]])


def daily_deltas(versions: DataFrame) -> DataFrame:
    """Per day: sessions and purchase sessions gained minus those of replaced versions."""
    added = versions.select(
        F.to_date("session_start").alias("metric_date"),
        F.lit(1).alias("d_sessions"),
        F.col("has_purchase").alias("d_purchases"),
    )
    removed = versions.filter(F.col("prev_session_start").isNotNull()).select(
        F.to_date("prev_session_start").alias("metric_date"),
        F.lit(-1).alias("d_sessions"),
        (-F.col("prev_has_purchase")).alias("d_purchases"),
    )
    return (
        added.unionByName(removed)
        .groupBy("metric_date")
        .agg(
            F.sum("d_sessions").cast("bigint").alias("sessions"),
            F.sum("d_purchases").cast("bigint").alias("purchase_sessions"),
        )
    )


def daily_from_deltas(deltas: DataFrame) -> DataFrame:
    """Daily sessions, purchase sessions and conversion from all written deltas."""
    totals = deltas.groupBy("metric_date").agg(
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("purchase_sessions").cast("bigint").alias("purchase_sessions"),
    )
    return totals.filter(F.col("sessions") > 0).withColumn(
        "conversion_rate", F.col("purchase_sessions") / F.col("sessions").cast("double")
    )


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jvm_path).isDirectory()


def _stream_source(spark: SparkSession, reader, path: str) -> DataFrame:
    """Stream a table stored as a folder of files, or as a single file inside a folder."""
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


class SessionStream:
    """One streaming job over one clickstream location, with its own state and outputs."""

    def __init__(self, spark: SparkSession, raw_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.source = raw_path(raw_dir, "web_events")
        tag = hashlib.sha1(self.source.encode()).hexdigest()[:12]
        base = f"{output_root(spark, out_dir)}/streams/session-versions-{tag}"
        self.checkpoint = f"{base}/checkpoint"
        self.seen_path = f"{base}/seen_events"
        self.versions_path = f"{base}/session_versions"
        self.deltas_path = f"{base}/daily_deltas"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"batch={batch_id}"
        batch.select("session_id", "event_id").write.mode("overwrite").parquet(f"{self.seen_path}/{folder}")
        events = stg_events(batch)
        if batch_id == 0:
            versions = session_versions(fct_sessions(events), spark.createDataFrame([], VERSION_SCHEMA))
        else:
            ids = spark.read.schema(SEEN_SCHEMA).parquet(f"{self.seen_path}/{folder}")
            low, high = ids.agg(F.min("session_id"), F.max("session_id")).first()
            session = F.col("session_id")
            earlier = (F.col("batch") < batch_id) & (session.isNull() | session.between(low, high))
            seen = spark.read.schema(SEEN_SCHEMA).parquet(self.seen_path).where(earlier)
            standing = latest_sessions(spark.read.schema(VERSION_SCHEMA).parquet(self.versions_path).where(earlier))
            versions = session_versions(fct_sessions(unseen_events(events, seen)), standing)
        versions.write.mode("overwrite").parquet(f"{self.versions_path}/{folder}")
        written = spark.read.schema(VERSION_SCHEMA).parquet(f"{self.versions_path}/{folder}")
        daily_deltas(written).write.mode("overwrite").parquet(f"{self.deltas_path}/{folder}")

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Consume everything available now, then stop (restartable from the checkpoint)."""
        reader = self.spark.readStream.schema(RAW_SCHEMAS["web_events"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        events = _stream_source(self.spark, reader, self.source)
        query = (
            events.writeStream
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._write_batch)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def sessions(self) -> DataFrame:
        return latest_sessions(self.spark.read.schema(VERSION_SCHEMA).parquet(self.versions_path))

    def daily(self) -> DataFrame:
        return daily_from_deltas(self.spark.read.parquet(self.deltas_path)).select(
            "metric_date", "sessions", "purchase_sessions", "conversion_rate"
        )


# Query entry points: each takes a session and the folder of raw tables.
def sessions_stream_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    job = SessionStream(spark, raw_dir, run_root(spark, "sessions", raw_dir, out_dir))
    job.run()
    return job.sessions()


def daily_sessions_stream_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    job = SessionStream(spark, raw_dir, run_root(spark, "daily-sessions", raw_dir, out_dir))
    job.run()
    return job.daily()
