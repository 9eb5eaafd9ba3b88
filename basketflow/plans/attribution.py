"""Orders credited to the visit that came before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.columns import days_between, is_kept, week_monday
from basketflow.plans.warehouse import Warehouse
from basketflow.session import run_root
from basketflow.sources import write_table


def order_attribution(fct_orders: DataFrame, fct_sessions: DataFrame) -> DataFrame:
    """Each kept order with its customer's latest visit at or before it, however long ago.

    One account can have a tenth of all visits, so visits and orders are
    matched within weeks.  An order that no visit precedes in its week takes
    the last visit of the weeks before, of which a customer has one row each.
    Of visits that start at the same time the smallest session counts.
    """
    orders = fct_orders.where(is_kept("status")).select(
        "order_id", "user_id", "order_revenue", "order_date", F.col("created_at").alias("at")
    )
    visits = fct_sessions.where("user_id is not null").select(
        "user_id",
        F.col("session_start").alias("at"),
        F.struct("session_start", (-F.col("session_id")).alias("rank"), "session_id", "channel").alias("visit"),
    )
    week = week_monday(F.to_date("at")).alias("week")
    order = F.struct("order_id", "order_revenue", "order_date").alias("order")
    no_order = F.lit(None).cast(orders.select(order).schema["order"].dataType)
    no_visit = F.lit(None).cast(visits.schema["visit"].dataType)
    rows = visits.select("user_id", week, "at", "visit", no_order.alias("order")).unionByName(
        orders.select("user_id", week, "at", no_visit.alias("visit"), order)
    )
    # In a week: the largest visit up to and including the order's time.
    so_far = Window.partitionBy("user_id", "week").orderBy("at")
    matched = rows.withColumn("visit", F.max("visit").over(so_far)).where("order is not null")

    weeks = rows.groupBy("user_id", "week").agg(F.max("visit").alias("last"))
    before = Window.partitionBy("user_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    earlier = weeks.select("user_id", "week", F.max("last").over(before).alias("earlier"))
    visit = F.coalesce("visit", "earlier")
    return matched.join(earlier, ["user_id", "week"]).select(
        "order.order_id",
        "user_id",
        "order.order_revenue",
        visit["session_id"].alias("session_id"),
        visit["session_start"].alias("session_start"),
        visit["channel"].alias("session_channel"),
        days_between(F.to_date(visit["session_start"]), "order.order_date").alias("days_since_visit"),
    )


def revenue_by_channel(attributed: DataFrame) -> DataFrame:
    """Orders and revenue per channel of the credited visit; null stands for none."""
    return attributed.groupBy("session_channel").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("order_revenue"), F.lit(0.0)).alias("revenue")
    )


# Query entry points: each takes a session and the folder of raw tables.
def order_attribution_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the credited visit of every order, and orders and revenue per channel."""
    out_dir = run_root(spark, "attribution", raw_dir, out_dir)
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    attributed = write_table(order_attribution(wh.fct_orders, wh.fct_sessions), "order_attribution", out_dir)
    write_table(revenue_by_channel(attributed), "revenue_by_session_channel", out_dir)
    return attributed
