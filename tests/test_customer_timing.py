"""Revenue gaps, waits, carts, monthly churn history and expected spend on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from basketflow.plans import carts, customer_value, reconciliation, repurchase, staging
from basketflow.plans.warehouse import Warehouse

MONDAY = dt.datetime(2025, 3, 3, 12, 0)


def _at(days: float) -> dt.datetime:
    return MONDAY + dt.timedelta(days=days)


def _rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def _orders(spark, rows):
    """(order, user, status, days after the first Monday)."""
    frame = spark.createDataFrame(
        [(o, u, s, _at(d)) for o, u, s, d in rows], "order_id long, user_id long, status string, created_at timestamp_ntz"
    )
    return staging.stg_orders(frame.withColumns({"device": F.lit("mobile"), "channel": F.lit("Email")}))


def test_each_gap_in_weekly_revenue_has_its_cause(spark):
    orders = _orders(spark, [(1, 1, "Complete", 0), (2, 1, "Returned", 0), (3, 1, "Complete", 7), (4, 1, "Shipped", 21), (5, 1, None, 28)])
    lines = spark.createDataFrame([
        (1, 11, 10.0, "Complete", _at(0)), (1, 12, 5.0, "Returned", _at(0)), (1, 13, 1.1, "Complete", _at(7)),
        (2, 21, 3.0, "Complete", _at(1)), (9, 91, 7.0, "Complete", _at(14)), (9, 92, 7.0, "Cancelled", _at(14)),
        (3, 31, None, "Complete", _at(7)), (5, 51, 4.0, None, _at(28)),
    ], "order_id long, order_item_id long, sale_price double, status string, created_at timestamp_ntz")
    counted = reconciliation.counted_lines(orders, lines.withColumn("item_date", F.to_date("created_at")))
    assert [tuple(r) for r in reconciliation.revenue_reconciliation(counted).orderBy("week_start").collect()] == [
        (_at(0).date(), 16.1, 13.0, 0.0, 2.0, 1.1),
        (_at(7).date(), 0.0, 1.1, 0.0, 0.0, -1.1),
        (_at(14).date(), 0.0, 7.0, -7.0, 0.0, 0.0),
        (_at(21).date(), 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert _rows(counted.where("cause is not null"), "order_item_id", "by_order", "cause") == [
        (12, True, "status_differs"), (13, False, "week_differs"), (13, True, "week_differs"),
        (21, False, "status_differs"), (91, False, "unknown_order"),
    ]


def test_open_waits_count_until_today(spark):
    orders = _orders(spark, [
        (1, 1, "Complete", 0), (2, 1, "Shipped", 0.1), (3, 1, "Complete", 5), (4, 2, "Complete", 0), (5, 2, "Complete", 3),
        (6, 2, "Cancelled", 4), (7, 3, "Complete", 8), (8, 4, "Complete", 9), (9, 4, "Complete", 10),
    ])
    users = spark.createDataFrame([(1, "Email"), (2, "Email"), (3, None)], "user_id long, traffic_source string")
    found = repurchase.repurchase_timing(users, orders, F.lit(_at(10).date()))
    # Email waits: 5 and 3 days that ended, 5 and 7 still open.
    assert _rows(found) == [("Email", 3, 4, 1, 0.75), ("Email", 5, 3, 1, pytest.approx(0.5)), (None, 1, 2, 1, 0.5)]


def test_abandoned_carts_find_the_next_purchase(spark):
    """The answer is the same as that of a search through all visits."""
    rng = random.Random(3)
    visits = [
        (i, rng.choice((1, 1, 1, 2, None)), _at(rng.randrange(60) / 2), *(rng.randrange(2) for _ in range(2)), int(rng.random() < 0.2))
        for i in range(400)
    ]
    frame = spark.createDataFrame(
        visits, "session_id long, user_id long, session_start timestamp_ntz, has_add_to_cart int, has_checkout_start int, has_purchase int"
    ).withColumns({"device": F.lit("mobile"), "channel": F.lit("Email")})
    expected = []
    for session, user, start, cart, checkout, bought in visits:
        if bought or not (cart or checkout):
            continue
        after = [(v[2], v[0]) for v in visits if user and v[1] == user and v[5] and v[2] > start]
        at, purchase = min(after, default=(None, None))
        days = (at.date() - start.date()).days if at else None
        expected.append((session, "checkout_start" if checkout else "add_to_cart", purchase, days))
    found = carts.cart_recovery(frame)
    assert _rows(found, "session_id", "left_at", "purchase_session_id", "days_to_purchase") == sorted(expected, key=str)
    counts = carts.recovery_by_segment(found).first()
    assert (counts["abandoned"], counts["recovered"]) == (len(expected), sum(e[2] is not None for e in expected))


def _close(found: list[tuple], expected: list[tuple]) -> bool:
    return len(found) == len(expected) and all(
        a == b or (isinstance(a, float) and a == pytest.approx(b)) for x, y in zip(found, expected) for a, b in zip(x, y, strict=True)
    )


def test_expected_spend_ranks_and_adds_up(spark, sf001, tmp_path):
    params = customer_value.ForestParams(trees=10)
    found = customer_value.customer_value_job(spark, sf001, str(tmp_path), params).toPandas()
    trial = spark.read.parquet(str(tmp_path / "customer_value_trial")).toPandas()
    for rows, spend in ((found, "recent_spend"), (trial, "actual_spend")):
        assert rows["user_id"].is_unique and (rows["expected_spend"] >= 0).all()
        top = rows.sort_values("expected_spend", ascending=False).head(len(rows) // 10)
        assert top[spend].sum() > 0.1 * rows[spend].sum()
        assert 0.5 < rows["expected_spend"].sum() / rows[spend].sum() < 2


def test_value_needs_customers_to_learn_from(spark, odd_dir):
    wh = Warehouse.from_raw_dir(spark, odd_dir)
    with pytest.raises(ValueError, match="nothing to learn from"):
        customer_value.expected_spend(wh, dt.date(2000, 1, 1))
