"""How late events arrive, to size the state and the watermark of the session stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.sources import read_raw_table

IDLE_MINUTES = 30


def late_events(web_events: DataFrame, deliveries: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Late events by whole hours after their session was first emitted.

    A session is emitted once ``idle_minutes`` have passed without a further
    arrival; events count from their first delivery.  ``lost_events`` is what a job
    would lose that forgets sessions so many hours after the emission.
    """
    events = web_events.select("event_id", "session_id").dropDuplicates(["event_id"])
    first = deliveries.groupBy("event_id").agg(F.min("received_at").alias("arrived"))
    arrivals = events.join(first, "event_id").select("session_id", "arrived")
    idle = F.make_dt_interval(mins=F.lit(idle_minutes))
    in_order = Window.partitionBy("session_id").orderBy("arrived")
    following = F.lead("arrived").over(in_order)
    quiet = F.when(following.isNull() | (following > F.col("arrived") + idle), F.col("arrived") + idle)
    emitted = F.min("quiet").over(Window.partitionBy("session_id")).alias("emitted")
    late = arrivals.withColumn("quiet", quiet).select("arrived", emitted).where("arrived > emitted")
    hours = F.timestamp_diff("HOUR", F.col("emitted"), F.col("arrived")).cast("int").alias("hours_after")
    counts = late.groupBy(hours).agg(F.count(F.lit(1)).alias("late_events"))
    from_here = Window.orderBy(F.desc("hours_after"))  # one row for each hour of delay
    return counts.withColumn("lost_events", F.sum("late_events").over(from_here))


# Query entry points: each takes a session and the folder of raw tables.
def sessions_late_events_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return late_events(*(read_raw_table(spark, raw_dir, t) for t in ("web_events", "event_deliveries")))
