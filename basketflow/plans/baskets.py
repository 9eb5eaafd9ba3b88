"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.columns import is_kept
from basketflow.plans.warehouse import Warehouse


def product_affinity(stg_order_items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the lift over what chance would give.

    Pairs are built inside each order's set of products, so lines are neither
    joined with each other nor moved again: they lie together by order.
    """
    baskets = (
        stg_order_items.where(is_kept("status"))
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    )
    others = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = others.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b")
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    orders = baskets.agg(F.count(F.lit(1)).alias("orders"))
    return (
        pairs.agg(F.count(F.lit(1)).alias("orders_together"))
        .join(single.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(orders))  # one row
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * F.col("orders") / F.col("orders_a") / F.col("orders_b")).alias("lift"),
        )
    )


# Query entry points: each takes a session and the folder of raw tables.
def product_affinity_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return product_affinity(Warehouse.from_raw_dir(spark, raw_dir).stg_order_items)
