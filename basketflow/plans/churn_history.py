"""Churn features, labels and retention as of the end of every month, in one pass over the orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.columns import days_between, is_kept, month_first
from basketflow.plans.churn import INACTIVITY_DAYS, cohort_retention
from basketflow.plans.warehouse import Warehouse
from basketflow.session import run_root
from basketflow.sources import write_table


def month_ends(fct_orders: DataFrame) -> DataFrame:
    """The latest order date (any status) of each month that has one: column ``snapshot``."""
    latest = fct_orders.groupBy(month_first("order_date").alias("month")).agg(F.max("order_date").alias("snapshot"))
    return latest.select("snapshot")


def churn_history(
    users: DataFrame,
    fct_orders: DataFrame,
    stg_order_items: DataFrame,
    snapshots: DataFrame,
    inactivity_days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """``churn_features`` of every snapshot, without a pass over the orders for each.

    Orders and lines are summed once per customer and period, a period being
    the days between two cutoffs.  Running totals over a customer's periods
    are the features at each cutoff; they hold for all snapshots up to the
    customer's next period, whose first kept order decides the label.
    """
    calendar = F.broadcast(  # one row: an entry for each month
        snapshots.agg(F.array_sort(F.collect_set("snapshot")).alias("snapshots"))
    )

    def period(day: str) -> Column:
        """Place of the first snapshot whose cutoff is not before ``day``; their number if there is none."""
        return F.size(F.filter("snapshots", lambda s: F.date_sub(s, inactivity_days) < F.col(day)))

    kept = is_kept("status")
    orders = fct_orders.crossJoin(calendar).select(
        "user_id", period("order_date").alias("period"), F.lit(1).alias("placed"), "is_lost",
        F.when(kept, F.col("order_date")).alias("kept_date"), F.when(kept, F.col("order_revenue")).alias("revenue"),
    )
    first_bought = stg_order_items.where(kept & F.col("category").isNotNull()).groupBy("user_id", "category").agg(
        F.min("item_date").alias("item_date")
    )
    categories = first_bought.crossJoin(calendar).select(
        "user_id", period("item_date").alias("period"), F.lit(1).alias("new_category")
    )
    periods = orders.unionByName(categories, allowMissingColumns=True).groupBy("user_id", "period").agg(
        F.sum("placed").alias("placed"),
        F.sum("is_lost").alias("lost"),
        F.count("kept_date").alias("kept"),
        F.min("kept_date").alias("first_kept"),
        F.max("kept_date").alias("last_kept"),
        F.sum("revenue").alias("revenue"),
        F.count("revenue").alias("priced"),
        F.count("new_category").alias("new_categories"),
    )

    in_order = Window.partitionBy("user_id").orderBy("period")  # at most one row for each month
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    totals = periods.select(
        "user_id",
        "period",
        F.lead("period").over(in_order).alias("next_period"),
        F.sum("kept").over(so_far).alias("frequency"),
        F.min("first_kept").over(so_far).alias("first_order_date"),
        F.max("last_kept").over(so_far).alias("last_order_date"),
        F.sum("revenue").over(so_far).alias("monetary"),
        F.sum("priced").over(so_far).alias("priced"),
        F.sum("new_categories").over(so_far).alias("distinct_categories"),
        F.sum("lost").over(so_far).alias("lost"),
        F.sum("placed").over(so_far).alias("placed"),
        F.min("first_kept").over(later).alias("next_order_date"),
    ).where("frequency > 0")

    known = users.select("user_id", "age", "country", "traffic_source", F.to_date("created_at").alias("signed_up"))
    last_period = F.coalesce("next_period", F.size("snapshots")) - 1
    held = F.slice("snapshots", F.col("period") + 1, last_period - F.col("period") + 1)
    cutoff = F.date_sub("snapshot", inactivity_days)
    tenure = days_between("signed_up", cutoff)
    bought_again = F.coalesce(F.col("next_order_date") <= F.col("snapshot"), F.lit(False))
    return (
        totals.join(known, "user_id")
        .crossJoin(calendar)
        .where(F.col("period") < F.size("snapshots"))
        .select("*", F.explode(held).alias("snapshot"))
        .select(
            "snapshot",
            "user_id",
            "age",
            "country",
            "traffic_source",
            tenure.alias("tenure_days"),
            "last_order_date",
            "frequency",
            "monetary",
            F.when(F.col("priced") > 0, F.col("monetary") / F.col("priced")).alias("avg_order_value"),
            F.when(
                F.col("frequency") > 1,
                days_between("first_order_date", "last_order_date") / (F.col("frequency") - 1).cast("double"),
            )
            .otherwise(tenure.cast("double"))
            .alias("days_between_orders"),
            "distinct_categories",
            (F.col("lost") / F.col("placed")).alias("cancel_rate"),
            days_between("last_order_date", cutoff).alias("recency_days"),
            F.when(bought_again, 0).otherwise(1).alias("churned"),
        )
    )


def retention_history(fct_orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``cohort_retention`` as known on every snapshot.

    A snapshot is its month's last order date, so what was known then are the
    cells of the months up to it.
    """
    cells = cohort_retention(fct_orders)
    month = F.add_months("cohort_month", F.col("month_number"))
    return cells.join(F.broadcast(snapshots), month <= F.col("snapshot")).select("snapshot", *cells.columns)


# Query entry points: each takes a session and the folder of raw tables.
def churn_history_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write features and labels of every month's end, and the retention known then."""
    out_dir = run_root(spark, "churn-history", raw_dir, out_dir)
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    snapshots = month_ends(wh.stg_orders)
    write_table(retention_history(wh.stg_orders, snapshots), "retention_history", out_dir)
    rows = churn_history(wh.stg_users, wh.fct_orders, wh.stg_order_items, snapshots)
    return write_table(rows, "churn_history", out_dir)
