"""Weekly revenue of the health figures against that of the demand figures, with the causes of the gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.columns import is_kept, week_monday
from basketflow.plans.warehouse import Warehouse
from basketflow.session import run_root
from basketflow.sources import write_table

CAUSES = ("unknown_order", "status_differs", "week_differs")


def counted_lines(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Where each order line counts: ``by_order`` in its kept order's week, else as a kept line in its own.

    A line that both figures count has two rows.  ``cause`` says why the other
    figure does not have it in that week, and is null if it does.  A kept
    order without lines has one row without an amount.
    """
    orders = stg_orders.select("order_id", is_kept("status").alias("order_kept"), "order_week")
    lines = stg_order_items.select(
        "order_id", "order_item_id", "sale_price", is_kept("status").alias("line_kept"),
        week_monday("item_date").alias("line_week"),
    )
    both = F.col("order_kept") & F.col("line_kept")
    cause = (
        F.when(F.col("order_item_id").isNull() | (both & (F.col("order_week") == F.col("line_week"))), None)
        .when(F.col("order_kept").isNull(), "unknown_order")
        .when(both, "week_differs")
        .otherwise("status_differs")
    )
    as_order = F.when(F.col("order_kept"), F.struct(F.col("order_week").alias("week_start"), F.lit(True).alias("by_order")))
    as_line = F.when(F.col("line_kept"), F.struct(F.col("line_week").alias("week_start"), F.lit(False).alias("by_order")))
    return (
        lines.join(orders, "order_id", "full")
        .select("order_id", "order_item_id", "sale_price", cause.alias("cause"),
                F.explode(F.array_compact(F.array(as_order, as_line))).alias("counted"))
        .select("counted.*", "order_id", "order_item_id", "sale_price", "cause")
    )


def revenue_reconciliation(counted: DataFrame) -> DataFrame:
    """Both revenues per week and the amount of each cause: plus where only orders count it, minus where only lines do."""
    amount, by_order = F.col("sale_price"), F.col("by_order")
    signed = F.when(by_order, amount).otherwise(-amount)

    def cents(value, name: str):
        return F.round(F.coalesce(F.sum(value), F.lit(0.0)), 2).alias(name)

    return counted.groupBy("week_start").agg(
        cents(F.when(by_order, amount), "order_revenue"),
        cents(F.when(~by_order, amount), "line_revenue"),
        *[cents(F.when(F.col("cause") == cause, signed), cause) for cause in CAUSES],
    )


# Query entry points: each takes a session and the folder of raw tables.
def revenue_reconciliation_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the gap of every week, and the lines behind it with their cause."""
    out_dir = run_root(spark, "reconciliation", raw_dir, out_dir)
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    counted = counted_lines(wh.stg_orders, wh.stg_order_items)
    write_table(counted.where("cause is not null"), "revenue_gap_lines", out_dir)
    return write_table(revenue_reconciliation(counted), "revenue_reconciliation", out_dir)
