"""Staging: typed copies of the raw tables, each raw row once.

Repeated raw rows are exact copies that share their key (order_id,
order_item_id, event_id...), so deduplicating on the key equals a
whole-row DISTINCT but hashes one column.  Order lines and events are
deduplicated after hash-partitioning on the key their marts group by
(order_id, session_id): the mart aggregation then reuses that partitioning
and the whole build needs one shuffle per large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.columns import month_first, week_monday


def stg_users(users: DataFrame) -> DataFrame:
    """Users with e-mail lower-cased (Unicode rules); blanks and nulls kept as stored."""
    return users.dropDuplicates(["user_id"]).select(
        "user_id",
        F.lower("email").alias("email"),
        "first_name",
        "last_name",
        "gender",
        "age",
        "country",
        "traffic_source",
        "created_at",
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Catalog rows as stored, each product once."""
    return products.dropDuplicates(["product_id"]).select(
        "product_id", "name", "category", "brand", "cost", "retail_price"
    )


def stg_orders(shop_orders: DataFrame) -> DataFrame:
    """Order headers with calendar date, Monday week and first-of-month."""
    order_date = F.to_date("created_at")
    return shop_orders.dropDuplicates(["order_id"]).select(
        "order_id",
        "user_id",
        "status",
        "created_at",
        "device",
        "channel",
        order_date.alias("order_date"),
        week_monday(order_date).alias("order_week"),
        month_first(order_date).alias("order_month"),
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """Order lines once each, with gross margin and line date; orphans kept."""
    return (
        order_items.repartition("order_id")
        .dropDuplicates(["order_id", "order_item_id"])
        .select(
            "order_item_id",
            "order_id",
            "user_id",
            "product_id",
            "category",
            "status",
            "retail_price",
            "sale_price",
            "cost",
            "discount_pct",
            (F.col("sale_price") - F.col("cost")).alias("gross_margin"),
            "created_at",
            F.to_date("created_at").alias("item_date"),
        )
    )


def stg_events(web_events: DataFrame) -> DataFrame:
    """Clickstream events, each delivered event once (late rows kept), with event date."""
    return (
        web_events.repartition("session_id")
        .dropDuplicates(["session_id", "event_id"])
        .select(
            "event_id",
            "user_id",
            "session_id",
            "event_type",
            "device",
            "channel",
            "occurred_at",
            F.to_date("occurred_at").alias("event_date"),
        )
    )
