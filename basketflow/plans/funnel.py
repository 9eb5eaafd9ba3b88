"""Funnel: five-stage conversion over sessions, per-segment comparison, lost revenue.

All inputs are aggregated first (one row for the overall funnel, one row per
device x channel segment), so the windows and arg-max picks below run over a
handful of rows whatever the clickstream volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketflow.functions.columns import is_kept
from basketflow.plans.marts import FUNNEL_STAGES
from basketflow.plans.warehouse import Warehouse
from basketflow.session import run_root
from basketflow.sources import write_record, write_table

# Segments need this many sessions to be compared (unless none has).
MIN_SEGMENT_SESSIONS = 50

SEGMENT_TYPE = "struct<device:string,channel:string,overall_conversion:double,sessions:bigint>"


def funnel_overall(fct_sessions: DataFrame) -> DataFrame:
    """Stage counts over all sessions with stage-to-stage conversion and drop-off."""
    sums = fct_sessions.agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(f"has_{s}").cast("bigint").alias(s) for s in FUNNEL_STAGES],
    )
    stages = F.array(
        *[
            F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"), F.col(s).alias("n"))
            for i, s in enumerate(FUNNEL_STAGES)
        ]
    )
    rows = sums.select("sessions", F.inline(stages))
    count = (
        F.when(F.col("stage_no") == 1, F.greatest(F.coalesce("n", F.lit(0)), F.col("sessions")))
        .otherwise(F.coalesce("n", F.lit(0)))
        .cast("bigint")
    )
    by_stage = Window.orderBy("stage_no")
    prev = F.lag("count").over(by_stage)
    conv = (
        F.when(F.col("stage_no") == 1, F.lit(1.0))
        .when(prev == 0, F.lit(0.0))
        .otherwise(F.col("count") / prev)
    )
    label = F.initcap(F.regexp_replace("stage", "_", " "))
    return (
        rows.select(F.col("stage_no").cast("int"), "stage", count.alias("count"))
        .select("stage_no", "stage", label.alias("label"), "count", conv.alias("stage_conversion_rate"))
        .withColumn(
            "drop_off_rate",
            F.when(F.col("stage_no") == 1, F.lit(0.0)).otherwise(1.0 - F.col("stage_conversion_rate")),
        )
    )


def kept_order_aov(fct_orders: DataFrame) -> DataFrame:
    """One row: mean order revenue over kept orders that have lines, 0 when none."""
    return fct_orders.filter(is_kept("status")).agg(
        F.coalesce(F.avg("order_revenue"), F.lit(0.0)).alias("aov")
    )


def funnel_insights(overall: DataFrame, segmented: DataFrame, aov: DataFrame) -> DataFrame:
    """Biggest drop, worst and best segment, and revenue lost to the conversion gap."""
    drop = overall.filter(F.col("stage_no") >= 2).agg(
        F.max_by(
            F.struct("stage", "drop_off_rate"),
            F.struct(F.col("drop_off_rate"), F.negative("stage_no")),
        ).alias("d")
    )
    any_big = F.max((F.col("sessions") >= MIN_SEGMENT_SESSIONS).cast("int")).over(Window.partitionBy())
    eligible = (
        segmented.withColumn("_any_big", any_big)
        .filter(((F.col("_any_big") == 0) | (F.col("sessions") >= MIN_SEGMENT_SESSIONS)))
        .filter(F.col("overall_conversion").isNotNull())
    )
    seg = F.struct("device", "channel", "overall_conversion", "sessions")
    picks = eligible.agg(
        F.min_by(
            seg, F.struct(F.col("overall_conversion"), F.negative("sessions"), "device", "channel")
        ).alias("worst"),
        F.min_by(
            seg,
            F.struct(F.negative("overall_conversion"), F.negative("sessions"), "device", "channel"),
        ).alias("best"),
    )
    gap = (
        (F.col("best.overall_conversion") - F.col("worst.overall_conversion"))
        * F.col("worst.sessions")
        * F.col("aov")
    )
    return (
        drop.crossJoin(picks)
        .crossJoin(aov)
        .select(
            F.col("d.stage").alias("biggest_drop_stage"),
            F.col("d.drop_off_rate").alias("biggest_drop_rate"),
            F.col("worst").cast(SEGMENT_TYPE).alias("worst_segment"),
            F.col("best").cast(SEGMENT_TYPE).alias("best_segment"),
            "aov",
            F.coalesce(F.greatest(gap, F.lit(0.0)), F.lit(0.0)).alias("estimated_lost_revenue"),
        )
    )


def funnel_report(wh: Warehouse, out_dir: str | None = None) -> DataFrame:
    """Write the overall funnel, the segmented funnel (largest first) and the insight record."""
    overall = write_table(funnel_overall(wh.fct_sessions), "funnel_overall", out_dir)
    segmented = write_table(
        wh.funnel_segmented.orderBy(F.col("sessions").desc()), "funnel_segmented", out_dir
    )
    insights = funnel_insights(overall, segmented, kept_order_aov(wh.fct_orders))
    return write_record(insights, "funnel_insights", out_dir)


# Query entry points: each takes a session and the folder of raw tables.
def funnel_overall_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return funnel_overall(Warehouse.from_raw_dir(spark, raw_dir).fct_sessions)


def funnel_segmented_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).funnel_segmented


def funnel_insights_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    return funnel_insights(
        funnel_overall(wh.fct_sessions), wh.funnel_segmented, kept_order_aov(wh.fct_orders)
    )


def funnel_report_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = run_root(spark, "funnel", raw_dir, out_dir)
    return funnel_report(Warehouse.from_raw_dir(spark, raw_dir), out_dir)
