"""Operators on small frames built here, checked against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from basketflow.operators.classification import average_precision, roc_auc, score_deciles, top_k
from basketflow.operators.ranking import with_row_number
from basketflow.operators.sampling import SingleClassSplitError, assert_two_classes, stratified_split
from basketflow.plans import health


def _scored_rows(n: int, seed: int, distinct_scores: int):
    rng = random.Random(seed)
    return [(i, rng.randint(0, distinct_scores) / distinct_scores, rng.randint(0, 1)) for i in range(n)]


def test_row_number_is_a_dense_total_order(spark):
    rows = _scored_rows(500, 1, 7)
    df = spark.createDataFrame(rows, "user_id long, score double, label int")
    got = with_row_number(df, [F.col("score").asc(), F.col("user_id").asc()], "rn", 6).toPandas()
    expected = {uid: r + 1 for r, (uid, _, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert sorted(got.rn) == list(range(1, 501))
    assert all(expected[u] == r for u, r in zip(got.user_id, got.rn))


def _brute_auc(rows):
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def _brute_ap(rows):
    total_pos = sum(y for _, _, y in rows)
    ap, prev = 0.0, 0.0
    for s in sorted({s for _, s, _ in rows}, reverse=True):
        sel = [y for _, t, y in rows if t >= s]
        precision, recall = sum(sel) / len(sel), sum(sel) / total_pos
        ap += precision * (recall - prev)
        prev = recall
    return ap


@pytest.mark.parametrize("distinct", [3, 50, 1000])
def test_auc_and_average_precision_match_brute_force_with_ties(spark, distinct):
    rows = _scored_rows(300, distinct, distinct)
    df = spark.createDataFrame(rows, "user_id long, score double, label int")
    auc = roc_auc(df, "label", "score", "user_id").first()
    ap = average_precision(df, "label", "score", "user_id").first()
    assert auc["positives"] == sum(r[2] for r in rows)
    assert math.isclose(auc["roc_auc"], _brute_auc(rows), rel_tol=1e-12)
    assert math.isclose(ap["average_precision"], _brute_ap(rows), rel_tol=1e-12)


def test_auc_and_precision_are_null_without_both_classes(spark):
    df = spark.createDataFrame([(1, 0.3, 0), (2, 0.5, 0)], "user_id long, score double, label int")
    assert roc_auc(df, "label", "score", "user_id").first()["roc_auc"] is None
    assert average_precision(df, "label", "score", "user_id").first()["average_precision"] is None


@pytest.mark.parametrize("n", [1, 7, 10, 37, 123])
def test_deciles_follow_rank_rule(spark, n):
    rows = [(i, float(i % 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "user_id long, churn_risk double")
    got = score_deciles(df, "churn_risk", "user_id").toPandas().sort_values("risk_rank")
    for r, d in zip(got.risk_rank, got.risk_decile):
        want = 1 if n == 1 else max(1, math.ceil((r - 1) * 10 / (n - 1)))
        assert d == want
    assert list(got.churn_risk) == sorted(got.churn_risk)


def test_top_k_takes_share_with_floor_and_ties_by_key(spark):
    rows = [(i, 1.0 if i < 900 else 0.5) for i in range(2000)]
    df = spark.createDataFrame(rows, "user_id long, churn_risk double")
    got = sorted(r.user_id for r in top_k(df, "churn_risk", "user_id", share=0.3, min_k=500).collect())
    assert got == list(range(600))
    small = spark.createDataFrame(rows[:40], "user_id long, churn_risk double")
    assert top_k(small, "churn_risk", "user_id", share=0.3, min_k=500).count() == 40


def test_stratified_split_counts_and_reproducibility(spark):
    rows = [(i, 1 if i % 3 else 0) for i in range(1001)]
    df = spark.createDataFrame(rows, "user_id long, churned int")
    split = stratified_split(df, "churned", "user_id", 0.25, 42).toPandas()
    test = split[split.split == "test"]
    assert len(test) == math.ceil(0.25 * 1001)
    for cls, n_c in ((0, 334), (1, 667)):
        share = len(test) * n_c / 1001
        assert len(test[test.churned == cls]) in (math.floor(share), math.ceil(share))
    again = stratified_split(df, "churned", "user_id", 0.25, 42).toPandas()
    assert split.sort_values("user_id").split.tolist() == again.sort_values("user_id").split.tolist()


def test_single_class_split_fails_naming_classes(spark):
    df = spark.createDataFrame([(i, 1) for i in range(20)], "user_id long, churned int")
    with pytest.raises(SingleClassSplitError, match="training has \\[1\\]"):
        assert_two_classes(stratified_split(df, "churned", "user_id"), "churned")


def _welch_input(spark, control, treatment):
    rows = [(i, v) for i, v in enumerate(control + treatment)]
    panel = spark.createDataFrame(
        [(i, 1, v, v, v, 1) for i, v in rows],
        "user_id long, converted int, avg_order_value double, items_per_order double, "
        "refund_rate_proxy double, orders long",
    )
    arms = spark.createDataFrame(
        [(i, "control" if i < len(control) else "treatment") for i, _ in rows], "user_id long, arm string"
    )
    return panel, arms


def test_card_display_formats(spark):
    cards = spark.createDataFrame(
        [("Revenue", 12345.4, "currency"), ("Loss", -1234.2, "currency"), ("Conversion", 0.04371, "percent"),
         ("Orders", 2.5, "number"), ("Sessions", 3.5, "number")],
        "label string, value double, format string",
    )
    got = {r.label: r.display for r in health.kpi_card_display(cards).collect()}
    assert got == {"Revenue": "$12,345", "Loss": "$-1,234", "Conversion": "4.37%", "Orders": "2", "Sessions": "4"}


def test_window_tag_splits_current_and_prior(spark):
    as_of = dt.date(2025, 3, 31)
    days = [(as_of - dt.timedelta(days=k),) for k in range(0, 70)]
    df = spark.createDataFrame(days, "metric_date date")
    bounds = spark.createDataFrame([(as_of,)], "as_of date")
    tagged = health.Windows(bounds, 28).tag(df, "metric_date").toPandas()
    assert len(tagged) == 56
    assert tagged._days_back.min() == 0 and tagged._days_back.max() == 55


def test_tree_forecast_falls_back_without_complete_rows(spark):
    from basketflow.plans import forecast

    # Made-up weekly history: 30 weeks per category, too short for the 52-week lag.
    start = dt.date(2024, 1, 1)
    rows = [
        (start + dt.timedelta(weeks=w), cat, 100.0 + w + (5.0 if cat == "B" else 0.0), 3)
        for w in range(30)
        for cat in ("A", "B")
    ]
    weekly = spark.createDataFrame(rows, "week_start date, category string, revenue double, units_sold long")
    fc = forecast.Forecaster(weekly)
    out = fc.final("xgboost").toPandas()
    assert len(out) == 24
    last = {"A": 129.0, "B": 134.0}
    assert all(out.yhat == out.category.map(last))
    assert len(fc.final("holt_winters").toPandas()) == 24


def test_cards_with_empty_prior_window(spark):
    # Made-up daily rows: only the current window has data.
    as_of = dt.date(2025, 6, 30)
    schema = (
        "metric_date date, sessions long, purchase_sessions long, orders long, revenue double, "
        "margin double, items_sold long, cancelled_orders long, avg_order_value double, conversion_rate double"
    )
    rows = [(as_of - dt.timedelta(days=k), 10, 1, 2, 50.0, 20.0, 3, 0, 25.0, 0.1) for k in range(3)]
    daily = spark.createDataFrame(rows, schema)
    bounds = spark.createDataFrame([(as_of,)], "as_of date")
    cards = {r.label: r for r in health.health_cards(daily, health.Windows(bounds, 28)).collect()}
    assert cards["Revenue"].value == 150.0 and cards["Revenue"].delta_pct == 0.0
    assert cards["Revenue"].delta_abs == 150.0
    assert cards["AOV"].value == 25.0
    assert math.isclose(cards["Conversion Rate"].value, 0.1)
    assert cards["Conversion Rate"].delta_abs is None and cards["Conversion Rate"].delta_pct == 0.0


def _weekly_rows(spec):
    start = dt.date(2023, 1, 2)
    return [
        (start + dt.timedelta(weeks=w), cat, float(value(w)), 1)
        for cat, (weeks, value) in spec.items()
        for w in range(weeks)
    ]


def test_seasonal_naive_rules_by_history_length(spark):
    from basketflow.plans import forecast

    # Made-up series: 60 weeks (yearly rule reaches before the start), 30 weeks, 25 weeks.
    rows = _weekly_rows({"long": (60, lambda w: w + 1), "mid": (30, lambda w: w + 1), "short": (25, lambda w: 1)})
    weekly = spark.createDataFrame(rows, "week_start date, category string, revenue double, units_sold long")
    s = forecast.series(weekly)
    plan = forecast.fold_plan(s)
    got = forecast.naive_forecasts(s, plan).filter("fold = 0").toPandas()
    long = got[got.category == "long"].sort_values("step")
    # n = 60: position 60 - 12 - 52 + s - 1 is negative for s <= 4
    assert long.yhat.isna().tolist() == [True] * 4 + [False] * 8
    assert long.yhat.tolist()[4:] == [float(p + 1) for p in range(0, 8)]
    mid = got[got.category == "mid"].sort_values("step")
    assert mid.yhat.tolist() == [float(30 - 12 + k - 1 + 1) for k in range(1, 13)]
    assert "short" not in set(got.category)


def test_fold_mape_skips_zero_actuals_and_nulls(spark):
    from basketflow.plans import forecast

    # Made-up series of 40 weeks with a zero in the first test window.
    rows = _weekly_rows({"c": (40, lambda w: 0.0 if w == 30 else 10.0)})
    weekly = spark.createDataFrame(rows, "week_start date, category string, revenue double, units_sold long")
    s = forecast.series(weekly)
    plan = forecast.fold_plan(s)
    assert sorted(r.fold for r in plan.collect()) == [0, 1]
    fc = spark.createDataFrame([("c", 1, k, 12.0) for k in range(1, 13)], "category string, fold int, step int, yhat double")
    got = forecast.fold_mape(fc, s, plan).first()
    assert got.folds_used == 1 and math.isclose(got.mape, 0.2)
    # step 3 is the zero week: its forecast may be missing; step 4's may not
    assert math.isclose(forecast.fold_mape(fc.filter("step != 3"), s, plan).first().mape, 0.2)
    assert forecast.fold_mape(fc.filter("step != 4"), s, plan).first().mape is None
