"""Marts: one row per order, customer, product and session.

Line measures are pre-aggregated per order before the join, so the join sees
one row per order on both sides and the heavy buyer (one account places ~1 %
of orders) never becomes a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.columns import flag_max, is_kept, lost_flag

# Funnel stages in order; a session carries a flag per stage.
FUNNEL_STAGES = ("session_start", "product_view", "add_to_cart", "checkout_start", "purchase")


def fct_orders(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Orders with line totals (null when the order has no lines) and the lost flag."""
    lines = stg_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("sale_price").alias("order_revenue"),
        F.sum("cost").alias("order_cost"),
        F.sum(F.col("sale_price") - F.col("cost")).alias("order_margin"),
        F.avg("discount_pct").alias("avg_discount_pct"),
    )
    return stg_orders.join(lines, "order_id", "left").select(
        "order_id",
        "user_id",
        "status",
        "created_at",
        "order_date",
        "order_week",
        "order_month",
        "device",
        "channel",
        "item_count",
        "order_revenue",
        "order_cost",
        "order_margin",
        "avg_discount_pct",
        lost_flag("status").alias("is_lost"),
    )


def customer_segment(kept_orders: str = "lifetime_orders"):
    n = F.col(kept_orders)
    return (
        F.when(n.isNull() | (n == 0), "prospect")
        .when(n == 1, "one_time")
        .when(n <= 4, "repeat")
        .otherwise("loyal")
    )


def dim_customers(stg_users: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Users with lifetime totals over kept orders and a customer segment."""
    stats = (
        fct_orders.filter(is_kept("status"))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("lifetime_orders"),
            F.sum("order_revenue").alias("lifetime_revenue"),
            F.sum("order_margin").alias("lifetime_margin"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("is_lost").cast("bigint").alias("cancelled_or_returned_orders"),
        )
    )
    return (
        stg_users.join(stats, "user_id", "left")
        .select(
            "user_id",
            "email",
            "gender",
            "age",
            "country",
            "traffic_source",
            F.col("created_at").alias("signed_up_at"),
            F.coalesce("lifetime_orders", F.lit(0).cast("bigint")).alias("lifetime_orders"),
            F.coalesce("lifetime_revenue", F.lit(0.0)).alias("lifetime_revenue"),
            F.coalesce("lifetime_margin", F.lit(0.0)).alias("lifetime_margin"),
            "first_order_date",
            "last_order_date",
            F.coalesce("cancelled_or_returned_orders", F.lit(0).cast("bigint")).alias(
                "cancelled_or_returned_orders"
            ),
        )
        .withColumn("customer_segment", customer_segment())
    )


def dim_products(stg_products: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Catalog products with lifetime units, revenue and margin over kept lines."""
    sales = (
        stg_order_items.filter(is_kept("status"))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("units_sold"),
            F.sum("sale_price").alias("lifetime_revenue"),
            F.sum(F.col("sale_price") - F.col("cost")).alias("lifetime_margin"),
        )
    )
    return stg_products.join(sales, "product_id", "left").select(
        "product_id",
        "name",
        "category",
        "brand",
        "cost",
        "retail_price",
        F.coalesce("units_sold", F.lit(0).cast("bigint")).alias("units_sold"),
        F.coalesce("lifetime_revenue", F.lit(0.0)).alias("lifetime_revenue"),
        F.coalesce("lifetime_margin", F.lit(0.0)).alias("lifetime_margin"),
    )


def fct_sessions(stg_events: DataFrame) -> DataFrame:
    """One row per session: smallest non-null user/device/channel, time span, stage flags.

    ``stg_events`` is already hash-partitioned on session_id, so this
    aggregation adds no shuffle.
    """
    flags = [
        flag_max(F.col("event_type") == F.lit(stage)).alias(f"has_{stage}")
        for stage in FUNNEL_STAGES
    ]
    return stg_events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("occurred_at").alias("session_start"),
        F.max("occurred_at").alias("session_end"),
        F.min("device").alias("device"),
        F.min("channel").alias("channel"),
        *flags,
        F.count(F.lit(1)).alias("event_count"),
    )
