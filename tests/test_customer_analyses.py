"""Churn features, retention and forecast features on rows worked out by hand (all made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketflow.plans import forecast, funnel, health
from basketflow.plans.marts import FUNNEL_STAGES

START = dt.date(2025, 1, 1)


def _orders(spark):
    """Days after the start: 1 buys at 0, 10 and 120; 2 at 5; 3 only cancels; 4 buys after the cutoff."""
    rows = [(1, 0, "Complete", 10.0), (1, 10, "Shipped", None), (1, 12, "Returned", 99.0), (1, 120, "Complete", 5.0),
            (2, 5, "Complete", 7.0), (3, 5, "Cancelled", 7.0), (4, 119, "Complete", 7.0)]
    frame = spark.createDataFrame(
        [(u, START + dt.timedelta(days=d), s, r) for u, d, s, r in rows],
        "user_id long, order_date date, status string, order_revenue double",
    )
    return frame.withColumn("is_lost", F.col("status").isin("Cancelled", "Returned").cast("int"))


def test_forecast_features_look_back_only(spark):
    weeks = [("Toys", dt.date(2025, 1, 6) + dt.timedelta(days=7 * i), float(i), 1) for i in range(10)]
    weekly = spark.createDataFrame(weeks, "category string, week_start date, revenue double, units_sold long")
    row = forecast.forecast_features(forecast.series(weekly)).where("t = 9").first()
    assert (row["y"], row["lag_1"], row["lag_8"], row["lag_13"]) == (9.0, 8.0, 1.0, None)
    assert (row["roll4_mean"], row["roll8_mean"], row["week_of_year"]) == (6.5, 4.5, 11)


def test_channel_mix_of_the_current_window(spark):
    as_of = START + dt.timedelta(days=32)
    win = health.Windows(spark.range(1).select(F.lit(as_of).alias("as_of")), 28, as_of)  # from day 5 on
    mix = health.health_by_channel(_orders(spark).withColumn("channel", F.lit("Email")), win)
    assert [tuple(r) for r in mix.collect()] == [("Email", 2, 7.0, 7.0)]


def test_funnel_compares_each_stage_with_the_one_before(spark):
    flags = [(1, 1, 1, 0, 0), (1, 1, 0, 0, 0), (0, 1, 1, 1, 0), (1, 1, 0, 0, 0)]
    sessions = spark.createDataFrame(flags, ", ".join(f"has_{s} int" for s in FUNNEL_STAGES))
    found = funnel.funnel_overall(sessions).collect()
    assert [(r["stage"], r["count"]) for r in found] == list(zip(FUNNEL_STAGES, (4, 4, 2, 1, 0)))
