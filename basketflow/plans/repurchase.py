"""Time until customers buy again, with those still waiting taken into account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.columns import days_between, is_kept
from basketflow.plans.warehouse import Warehouse


def repurchase_timing(stg_users: DataFrame, stg_orders: DataFrame, as_of: Column) -> DataFrame:
    """Share of each traffic source's customers who still wait after so many days (Kaplan-Meier estimate).

    Every date with a kept order starts a wait that ends on the customer's
    next such date, or is still open on ``as_of``.  A customer's dates are
    bounded by the calendar, so even the largest account is one small set, and
    customers without a stored source form one group with unknown ones.
    """
    dates = (
        stg_orders.where(is_kept("status"))
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("order_date")).alias("dates"))
    )
    waits = dates.join(stg_users.select("user_id", "traffic_source"), "user_id", "left").select(
        "traffic_source", "dates", F.posexplode("dates").alias("place", "start")
    )
    following = F.get("dates", F.col("place") + 1)
    lengths = (
        waits.select(
            "traffic_source",
            days_between("start", F.coalesce(following, as_of)).alias("days"),
            following.isNotNull().cast("long").alias("ended"),
        )
        .groupBy("traffic_source", "days")
        .agg(F.count(F.lit(1)).alias("waits"), F.sum("ended").alias("bought"))
    )
    # One row for each source and length from here on.
    source = Window.partitionBy("traffic_source")
    waiting = F.sum("waits").over(source.orderBy(F.desc("days")))
    left = F.product(1 - F.col("bought") / F.col("waiting")).over(source.orderBy("days"))
    return (
        lengths.withColumn("waiting", waiting)
        .where("bought > 0")
        .select("traffic_source", "days", "waiting", "bought", left.alias("still_waiting"))
    )


# Query entry points: each takes a session and the folder of raw tables.
def repurchase_timing_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    return repurchase_timing(wh.stg_users, wh.stg_orders, wh.latest_order_date())
