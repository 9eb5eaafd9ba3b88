"""Abandoned carts and the purchases that followed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.columns import days_between, ratio, week_monday
from basketflow.plans.warehouse import Warehouse
from basketflow.session import run_root
from basketflow.sources import write_table


def cart_recovery(fct_sessions: DataFrame) -> DataFrame:
    """Each visit that left a cart or checkout behind, with the shopper's next visit that bought.

    One account can have a tenth of all visits, so visits are matched within
    weeks; a visit that no purchase follows in its week takes the first
    purchase of the weeks after, of which a shopper has one row each.
    Anonymous visits have no next purchase.
    """
    bought = F.col("has_purchase") == 1
    left_something = (F.col("has_add_to_cart") == 1) | (F.col("has_checkout_start") == 1)
    purchase = F.when(bought & F.col("user_id").isNotNull(), F.struct("session_start", "session_id"))
    visits = fct_sessions.where(bought | left_something).select(
        "session_id", "user_id", "device", "channel", "session_start",
        F.when(F.col("has_checkout_start") == 1, "checkout_start").otherwise("add_to_cart").alias("left_at"),
        bought.alias("bought"),
        purchase.alias("purchase"),
        week_monday(F.to_date("session_start")).alias("week"),
    )
    # Latest first; of visits at one time those that bought come last, so that only later purchases are seen.
    later = Window.partitionBy("user_id", "week").orderBy(F.desc("session_start"), "bought")
    matched = visits.withColumn("purchase", F.min("purchase").over(later)).where("not bought")

    weeks = visits.where("user_id is not null").groupBy("user_id", "week").agg(F.min("purchase").alias("first"))
    after = Window.partitionBy("user_id").orderBy(F.desc("week")).rowsBetween(Window.unboundedPreceding, -1)
    following = weeks.select("user_id", "week", F.min("first").over(after).alias("following"))
    found = F.coalesce("purchase", "following")
    return matched.join(following, ["user_id", "week"], "left").select(
        "session_id", "user_id", "device", "channel", "session_start", "left_at",
        found["session_id"].alias("purchase_session_id"),
        days_between(F.to_date("session_start"), F.to_date(found["session_start"])).alias("days_to_purchase"),
    )


def recovery_by_segment(recovered: DataFrame) -> DataFrame:
    """Abandoned and recovered visits per device and channel of the abandoned visit."""
    counts = recovered.groupBy("device", "channel").agg(
        F.count(F.lit(1)).alias("abandoned"), F.count("purchase_session_id").alias("recovered")
    )
    return counts.withColumn("recovery_rate", ratio("recovered", "abandoned"))


# Query entry points: each takes a session and the folder of raw tables.
def cart_recovery_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every abandoned visit with its recovery, and the counts per device and channel."""
    out_dir = run_root(spark, "carts", raw_dir, out_dir)
    recovered = write_table(cart_recovery(Warehouse.from_raw_dir(spark, raw_dir).fct_sessions), "cart_recovery", out_dir)
    write_table(recovery_by_segment(recovered), "cart_recovery_by_segment", out_dir)
    return recovered
