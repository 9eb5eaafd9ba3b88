"""Attribution, baskets, late events, drivers and purchasing on rows worked out by hand (all made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketflow.plans import arrivals, attribution, baskets, health, purchasing

DAY = dt.datetime(2025, 3, 3, 12, 0)  # a Monday


def _rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def _orders(spark, rows):
    """(order, user, status, days after the first Monday, revenue, channel)."""
    frame = spark.createDataFrame(
        [(o, u, s, DAY + dt.timedelta(days=d), r, c) for o, u, s, d, r, c in rows],
        "order_id long, user_id long, status string, created_at timestamp_ntz, order_revenue double, channel string",
    )
    return frame.withColumns({"order_date": F.to_date("created_at"), "device": F.lit("mobile")})


def test_orders_take_the_latest_visit_before_them(spark):
    orders = _orders(spark, [
        (1, 1, "Complete", 0, 5.0, "x"), (2, 1, "Complete", 30, None, "x"), (3, 2, "Shipped", 0, 1.0, "x"),
        (4, 1, "Cancelled", 0, 9.0, "x"), (5, 1, "Complete", -1, 2.0, "x"),
    ])
    visits = spark.createDataFrame([
        (12, 1, DAY, "Email"), (11, 1, DAY, "Social"),  # at the order's time: the smaller session counts
        (13, 1, DAY + dt.timedelta(seconds=1), "Direct"), (14, 2, DAY + dt.timedelta(days=1), "Email"), (15, None, DAY, "Email"),
    ], "session_id long, user_id long, session_start timestamp_ntz, channel string")
    found = attribution.order_attribution(orders, visits)
    assert _rows(found, "order_id", "session_id", "session_channel", "days_since_visit") == [
        (1, 11, "Social", 0), (2, 13, "Direct", 30), (3, None, None, None), (5, None, None, None)
    ]
    assert _rows(attribution.revenue_by_channel(found)) == [("Direct", 1, 0.0), ("Social", 1, 5.0), (None, 2, 3.0)]


def test_account_with_most_visits_is_matched_within_weeks(spark):
    """The answer is the same as that of a walk through all visits."""
    times = [(i, DAY + dt.timedelta(hours=7 * i)) for i in range(300)]
    visits = spark.createDataFrame([(i, 1, at, "c") for i, at in times], "session_id long, user_id long, session_start timestamp_ntz, channel string")
    orders = _orders(spark, [(i, 1, "Complete", 3 * i, 1.0, "x") for i in range(-2, 40)])
    expected = {i: max((s for s, at in times if at <= DAY + dt.timedelta(days=3 * i)), default=None) for i in range(-2, 40)}
    assert {r["order_id"]: r["session_id"] for r in attribution.order_attribution(orders, visits).collect()} == expected


def test_pairs_count_orders_not_units(spark):
    lines = spark.createDataFrame([
        (1, 7, "Complete"), (1, 7, "Complete"), (1, 8, "Complete"), (2, 8, "Complete"), (2, 7, "Complete"),
        (3, 7, "Complete"), (3, 9, "Returned"), (4, 9, None), (5, 9, "Shipped"),
    ], "order_id long, product_id long, status string")
    assert _rows(baskets.product_affinity(lines)) == [(7, 8, 2, 3, 2, 2 * 4 / 6)]


def test_events_after_the_first_emission_are_late(spark):
    events = spark.createDataFrame([(i, 1 if i < 9 else 2) for i in (1, 2, 2, 3, 4, 5, 9)], "event_id long, session_id long")
    minutes = {1: 0, 2: 30, 3: 60, 4: 91, 5: 60 + 30 + 180, 9: 500}  # session 1 is emitted at minute 90
    rows = [(e, DAY + dt.timedelta(minutes=m)) for e, m in minutes.items()]
    rows += [(4, DAY + dt.timedelta(minutes=900)), (77, DAY)]  # a second delivery, and an unknown event
    deliveries = spark.createDataFrame(rows, "event_id long, received_at timestamp_ntz")
    assert _rows(arrivals.late_events(events, deliveries)) == [(0, 1, 2), (3, 1, 1)]


def test_change_of_revenue_splits_into_orders_and_baskets(spark):
    orders = _orders(spark, [
        (1, 1, "Complete", 0, 10.0, "A"), (2, 1, "Complete", 30, 30.0, "A"), (3, 2, "Complete", 31, 20.0, "A"),
        (4, 2, "Complete", 31, None, None), (5, 3, "Returned", 31, 99.0, "A"),
    ])
    users = spark.createDataFrame([(1, "DE")], "user_id long, country string")
    as_of = (DAY + dt.timedelta(days=31)).date()
    win = health.Windows(spark.range(1).select(F.lit(as_of).alias("as_of")), 28, as_of)
    found = health.revenue_drivers(orders, users, win)
    assert _rows(found.where("dimension <> 'device'")) == [
        ("buyer", "new", 2, 1, 20.0, 10.0, 10.0, 0.0),
        ("buyer", "returning", 1, 0, 30.0, 0.0, 30.0, 0.0),
        ("channel", "A", 2, 1, 50.0, 10.0, 10.0, 30.0),
        ("channel", None, 1, 0, 0.0, 0.0, 0.0, 0.0),
        ("country", "DE", 1, 1, 30.0, 10.0, 0.0, 20.0),
        ("country", None, 2, 0, 20.0, 0.0, 20.0, 0.0),
    ]


def test_history_of_cards_sums_windows_of_every_day(spark):
    days = [(dt.date(2025, 1, 1) + dt.timedelta(days=i), i, 1, 10.0 * i, 1.0, 0, 0.5) for i in (0, 1, 40)]
    daily = spark.createDataFrame(
        days, "metric_date date, sessions long, orders long, revenue double, margin double, cancelled_orders long, conversion_rate double"
    )
    found = health.health_history(daily).where("label in ('Revenue', 'Conversion Rate')")
    assert _rows(found, "as_of", "label", "value", "delta_abs", "delta_pct") == [
        (dt.date(2025, 1, 1), "Conversion Rate", 0.5, None, 0.0), (dt.date(2025, 1, 1), "Revenue", 0.0, 0.0, 0.0),
        (dt.date(2025, 1, 2), "Conversion Rate", 0.5, None, 0.0), (dt.date(2025, 1, 2), "Revenue", 10.0, 10.0, 0.0),
        (dt.date(2025, 2, 10), "Conversion Rate", 0.5, 0.0, 0.0), (dt.date(2025, 2, 10), "Revenue", 400.0, 390.0, 39.0),
    ]


def test_products_share_the_plan_of_their_category(spark):
    monday = DAY.date()
    lines = spark.createDataFrame([
        ("Toys", 1, "Complete", monday, 30.0, 10.0), ("Toys", 1, "Complete", monday - dt.timedelta(days=7), 30.0, 20.0),
        ("Toys", 2, "Complete", monday + dt.timedelta(days=6), 40.0, 5.0), ("Toys", 3, "Returned", monday, 50.0, 5.0),
        ("Toys", 4, "Complete", monday - dt.timedelta(days=8), 50.0, 5.0), ("Bags", 5, "Complete", monday, 0.0, 5.0),
    ], "category string, product_id long, status string, item_date date, sale_price double, cost double")
    forecast = spark.createDataFrame([("Toys", 150.0), ("Toys", 50.0), ("Bags", 9.0)], "category string, yhat double")
    weeks = spark.createDataFrame([("Toys", monday), ("Bags", monday)], "category string, last_week date")
    assert _rows(purchasing.purchase_plan(lines, forecast, weeks, weeks=2)) == [
        ("Bags", 5, 1, None, None, None, None),
        ("Toys", 1, 2, 0.6, 120.0, 4.0, 60.0),
        ("Toys", 2, 1, 0.4, 80.0, 2.0, 10.0),
    ]
