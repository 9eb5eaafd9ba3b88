"""Customer and catalog summaries over the marts: segment mix and category leaders.

Both read one-row-per-entity marts (customers, catalog products) and group
them into a handful of rows, so no step grows beyond the segment or catalog
size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.columns import ratio
from basketflow.plans.warehouse import Warehouse

LEADERS_PER_CATEGORY = 5


def customer_segment_mix(dim_customers: DataFrame) -> DataFrame:
    """Per customer segment: customers, their share, lifetime revenue and margin, revenue per customer."""
    per = dim_customers.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_revenue").alias("revenue"),
        F.sum("lifetime_margin").alias("margin"),
    )
    total = F.sum("customers").over(Window.partitionBy())
    return per.select(
        "customer_segment",
        "customers",
        ratio("customers", total).alias("customer_share"),
        "revenue",
        "margin",
        ratio("revenue", "customers").alias("revenue_per_customer"),
    )


def category_product_leaders(dim_products: DataFrame, top: int = LEADERS_PER_CATEGORY) -> DataFrame:
    """The ``top`` catalog products of each category by lifetime revenue (ties: smaller id)."""
    by_category = Window.partitionBy("category").orderBy(F.col("lifetime_revenue").desc(), "product_id")
    return (
        dim_products.select(
            "category",
            F.row_number().over(by_category).cast("int").alias("rank"),
            "product_id",
            "name",
            "units_sold",
            "lifetime_revenue",
            "lifetime_margin",
        )
        .filter(F.col("rank") <= top)
    )


# Query entry points: each takes a session and the folder of raw tables.
def customer_segment_mix_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customer_segment_mix(Warehouse.from_raw_dir(spark, raw_dir).dim_customers)


def category_product_leaders_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return category_product_leaders(Warehouse.from_raw_dir(spark, raw_dir).dim_products)
