"""Values of the health, funnel, forecast, experiment and churn reports on rows worked out by hand (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketflow.plans import customers, forecast, funnel, health, staging

DAY = dt.date(2025, 3, 3)  # a Monday


def _day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def _rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def _windows(spark, as_of: dt.date) -> health.Windows:
    return health.Windows(spark.range(1).select(F.lit(as_of).alias("as_of")), 28, as_of)


def _daily(spark, rows):
    """(day, sessions, purchase sessions, orders, revenue)."""
    return spark.createDataFrame(
        [(_day(d), *rest) for d, *rest in rows],
        "metric_date date, sessions long, purchase_sessions long, orders long, revenue double",
    )


def test_insights_compare_large_segments_unless_all_are_small(spark):
    overall = spark.createDataFrame(
        [(1, "session_start", 0.0), (2, "product_view", 0.5), (3, "add_to_cart", 0.5)], "stage_no int, stage string, drop_off_rate double"
    )
    segments = spark.createDataFrame(
        [("mobile", "Email", 0.1, 100), ("desktop", "Direct", 0.3, 60), ("tablet", None, 0.9, 49), ("mobile", "Direct", None, 70)],
        "device string, channel string, overall_conversion double, sessions long",
    )
    orders = spark.createDataFrame(
        [("Complete", 10.0), ("Shipped", 30.0), ("Complete", None), ("Returned", 99.0)], "status string, order_revenue double"
    )
    aov = funnel.kept_order_aov(orders)
    found = funnel.funnel_insights(overall, segments, aov).first()
    assert (found["biggest_drop_stage"], found["aov"]) == ("product_view", 20.0)
    assert tuple(found["worst_segment"]) == ("mobile", "Email", 0.1, 100)
    assert tuple(found["best_segment"]) == ("desktop", "Direct", 0.3, 60)
    assert found["estimated_lost_revenue"] == pytest.approx(400.0)
    small = funnel.funnel_insights(overall, segments.where("sessions < 50"), aov).first()
    assert small["worst_segment"] == small["best_segment"] and small["estimated_lost_revenue"] == 0.0


def test_rolling_sums_cover_calendar_days(spark):
    daily = _daily(spark, [(0, 10, 0, 1, 1.0), (1, 10, 1, 1, 2.0), (6, 10, 2, 1, 4.0), (7, 10, 3, 1, 8.0), (27, 10, 4, 1, 16.0), (28, 10, 5, 1, 32.0)])
    found = health.daily_rolling(daily).where(F.col("metric_date").isin(_day(7), _day(28)))
    assert _rows(found, "revenue_7d", "orders_7d", "revenue_28d", "sessions_28d", "conversion_7d") == [
        (14.0, 3, 15.0, 40, 0.2), (48.0, 2, 62.0, 50, 0.45)
    ]


def test_best_days_prefer_the_earlier_of_equals(spark):
    daily = _daily(spark, [(0, 1, 0, 1, 5.0), (1, 1, 0, 1, 9.0), (2, 1, 0, 1, 9.0), (3, 1, 0, 1, 1.0), (4, 1, 0, 1, 5.0)])
    assert _rows(health.peak_day(daily)) == [(_day(1), 9.0)]
    assert health.peak_day(daily.where("false")).count() == 0
    days = [tuple(r) for r in health.top_days(daily, 3).collect()]
    assert days == [(_day(2), 9.0, True), (_day(1), 9.0, True), (_day(0), 5.0, True)]
    assert [r["above_median"] for r in health.top_days(daily).collect()] == [True, False, True, True, True]


def test_categories_of_the_window_share_its_revenue(spark):
    lines = spark.createDataFrame(
        [("Toys", "Complete", _day(0), 30.0, 10.0), ("Bags", "Shipped", _day(-27), 10.0, 4.0),
         ("Bags", "Complete", _day(-28), 50.0, 4.0), ("Toys", "Returned", _day(0), 50.0, 4.0)],
        "category string, status string, item_date date, sale_price double, cost double",
    )
    mix = health.health_by_category(lines, _windows(spark, DAY))
    assert _rows(mix) == [("Bags", 10.0, 6.0, 1), ("Toys", 30.0, 20.0, 1)]
    assert _rows(health.category_share(mix)) == [("Bags", 10.0, 0.25), ("Toys", 30.0, 0.75)]


def test_documented_rates_have_both_windows(spark):
    orders = spark.createDataFrame(
        [(s, _day(0)) for s in ("Complete", "Shipped", "Cancelled", None)], "status string, order_date date"
    )
    win = _windows(spark, DAY)
    assert _rows(health.cancel_rate_documented(orders, win)) == [("current", 1, 2, 0.5), ("prior", 0, 0, 0.0)]
    daily = _daily(spark, [(0, 30, 3, 0, 0.0), (-1, 10, 5, 0, 0.0)])
    assert _rows(health.conversion_pooled_documented(daily, win)) == [("current", 40, 8, 0.2), ("prior", 0, 0, None)]


def _weekly(spark, category: str, revenues: dict[int, float]):
    rows = [(category, _day(7 * week), revenue, 1) for week, revenue in revenues.items()]
    return spark.createDataFrame(rows, "category string, week_start date, revenue double, units_sold long")


def test_weeks_of_history_decide_on_forecasts_and_folds(spark):
    lengths = {"a": 25, "b": 26, "c": 39, "d": 63}
    weekly = None
    for category, n in lengths.items():
        part = _weekly(spark, category, {i: 1.0 for i in range(n)})
        weekly = part if weekly is None else weekly.unionByName(part)
    found = forecast.forecast_eligibility(weekly)
    assert _rows(found, "category", "weeks", "eligible", "folds_used") == [
        ("a", 25, False, 0), ("b", 26, True, 0), ("c", 39, True, 1), ("d", 63, True, 3)
    ]


def test_gaps_in_the_weekly_grid_carry_the_last_revenue(spark):
    found = forecast.weekly_grid_ffill(_weekly(spark, "a", {0: 5.0, 3: 7.0}))
    assert _rows(found, "revenue", "filled") == [(5.0, False), (5.0, True), (5.0, True), (7.0, False)]


def test_straight_series_goes_on_and_has_an_interval(spark):
    straight = _weekly(spark, "a", {i: 10.0 + 2 * i for i in range(26)})
    ahead = {r["step"]: (r["week_start"], r["yhat"]) for r in forecast.holt_linear_forecast(straight).collect()}
    assert len(ahead) == 12 and ahead[12] == (_day(7 * 37), pytest.approx(84.0))
    # Steps do not vary, so the spread of the revenue itself counts; a flat series has 1.
    sigma = forecast.forecast_interval(forecast.series(straight)).first()["sigma"]
    assert sigma == pytest.approx(2 * (26 * 27 / 12) ** 0.5)
    flat = forecast.series(_weekly(spark, "b", {i: 3.0 for i in range(26)}))
    assert forecast.forecast_interval(flat).first()["sigma"] == 1.0
    jumps = forecast.series(_weekly(spark, "c", {i: float(i % 2) for i in range(27)}))
    assert forecast.forecast_interval(jumps).first()["sigma"] == pytest.approx((26 / 25) ** 0.5)


def test_segment_mix_and_leaders(spark):
    shoppers = spark.createDataFrame(
        [("repeat", 30.0, 3.0), ("repeat", 10.0, 1.0), ("prospect", 0.0, 0.0), ("loyal", 60.0, 6.0)],
        "customer_segment string, lifetime_revenue double, lifetime_margin double",
    )
    assert _rows(customers.customer_segment_mix(shoppers)) == [
        ("loyal", 1, 0.25, 60.0, 6.0, 60.0), ("prospect", 1, 0.25, 0.0, 0.0, 0.0), ("repeat", 2, 0.5, 40.0, 4.0, 20.0)
    ]
    products = spark.createDataFrame(
        [("Toys", 3, 5.0), ("Toys", 2, 5.0), ("Toys", 1, 1.0), ("Bags", 4, 0.0)], "category string, product_id long, lifetime_revenue double"
    ).withColumns({"name": F.lit("n"), "units_sold": F.lit(1), "lifetime_margin": F.lit(0.0)})
    assert _rows(customers.category_product_leaders(products, top=2), "category", "rank", "product_id") == [
        ("Bags", 1, 4), ("Toys", 1, 2), ("Toys", 2, 3)
    ]


def test_staged_users_and_products_appear_once(spark):
    user = (1, " Ann.Été@Mail.example ", "Ann", "Été", None, None, None, None, dt.datetime(2025, 1, 1))
    users = spark.createDataFrame([user, user], "user_id long, email string, first_name string, last_name string, gender string, "
                                  "age int, country string, traffic_source string, created_at timestamp_ntz")
    assert _rows(staging.stg_users(users)) == [(1, " ann.été@mail.example ", *user[2:])]
    product = (7, "Cup", "Kitchen", None, 1.0, 2.5)
    products = spark.createDataFrame([product, product], "product_id long, name string, category string, brand string, cost double, retail_price double")
    assert _rows(staging.stg_products(products)) == [product]
