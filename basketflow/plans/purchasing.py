"""Purchase plan: each category's demand forecast shared out to its products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.columns import is_kept, ratio, week_monday
from basketflow.plans.forecast import Forecaster
from basketflow.plans.warehouse import Warehouse
from basketflow.session import run_root
from basketflow.sources import write_table

PLAN_WEEKS = 26


def purchase_plan(stg_order_items: DataFrame, forecast: DataFrame, last_weeks: DataFrame, weeks: int = PLAN_WEEKS) -> DataFrame:
    """Revenue, units and cost to plan for each product that sold in the last ``weeks`` weeks.

    ``forecast`` has the rows ``category``, ``yhat`` and ``last_weeks`` each category's
    last week with sales.  A product's share is that of its recent revenue, so
    the products add up to their category.
    """
    plans = last_weeks.join(forecast.groupBy("category").agg(F.sum("yhat").alias("plan")), "category")
    week = week_monday("item_date")
    recent = (
        stg_order_items.where(is_kept("status"))
        .join(F.broadcast(plans), "category")  # one row for each category
        .where((week <= F.col("last_week")) & (week > F.date_sub("last_week", 7 * weeks)))
    )
    products = recent.groupBy("category", "product_id", "plan").agg(
        F.count(F.lit(1)).alias("recent_units"), F.sum("sale_price").alias("revenue"), F.avg("cost").alias("unit_cost")
    )
    totals = products.groupBy("category").agg(F.sum("revenue").alias("total"))
    units = F.when(F.col("total") != 0, F.col("recent_units") * F.col("plan") / F.col("total"))
    return products.join(F.broadcast(totals), "category").select(
        "category",
        "product_id",
        "recent_units",
        ratio("revenue", "total").alias("revenue_share"),
        (ratio("revenue", "total") * F.col("plan")).alias("planned_revenue"),
        units.alias("planned_units"),
        (units * F.col("unit_cost")).alias("planned_cost"),
    )


# Query entry points: each takes a session and the folder of raw tables.
def purchase_plan_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the half-year forecast of every category; categories with too little history are logged."""
    out_dir = run_root(spark, "purchasing", raw_dir, out_dir)
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    forecaster = Forecaster(wh.weekly_category, horizon=PLAN_WEEKS)
    forecast = write_table(forecaster.chosen(), "category_plan", out_dir)
    last_weeks = forecaster.s.select("category", "last_week").distinct()
    return purchase_plan(wh.stg_order_items, forecast, last_weeks)
