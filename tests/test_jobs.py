"""Jobs over small raw tables written by the tests (all rows below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketflow.plans import churn_model, jobs
from basketflow.plans.warehouse import Warehouse, warehouse_build
from basketflow.sources import RAW_SCHEMAS, MissingInputError, read_raw
from basketflow.streaming import sessions as stream_sessions


def _write_raw(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        frame = spark.createDataFrame(rows, RAW_SCHEMAS[name])
        frame.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def tiny_raw(spark):
    """Every shopper buys again after the cutoff, so the churn label has one class."""
    folder = tempfile.mkdtemp(prefix="basketflow-raw-")
    t0 = dt.datetime(2025, 1, 6, 10, 0)
    users = [(u, f"User{u}@Example.COM", "A", "B", "F", 30, "US", "Email", t0 - dt.timedelta(days=400))
             for u in range(1, 6)]
    products = [(1, "Mug", "Kitchen", None, 2.0, 5.0)]
    orders, items, events = [], [], []
    oid = 0
    for u in range(1, 6):
        for day in (0, 120):
            oid += 1
            ts = t0 + dt.timedelta(days=day, hours=u)
            orders.append((oid, u, "Complete", ts, "mobile", "Email"))
            items.append((oid * 10, oid, u, 1, "Kitchen", ts, "Complete", 5.0, 4.75, 2.0, 0.05))
            sid = oid * 100
            events.append((sid, u, sid, "session_start", "mobile", "Email", ts))
            events.append((sid + 1, u, sid, "purchase", "mobile", "Email", ts + dt.timedelta(minutes=3)))
            events.append((sid + 1, u, sid, "purchase", "mobile", "Email", ts + dt.timedelta(minutes=3)))
    # an order with no lines and a null status, a line pointing at no order
    orders.append((999, 1, None, t0 + dt.timedelta(days=5), None, None))
    items.append((5000, 4242, 1, 1, "Kitchen", t0, "Complete", 5.0, 5.0, 2.0, 0.0))
    tables = {
        "users": users,
        "products": products,
        "shop_orders": orders,
        "order_items": items,
        "web_events": events,
    }
    return _write_raw(spark, folder, tables)


def test_missing_input_names_the_file(spark):
    empty = tempfile.mkdtemp(prefix="basketflow-empty-")
    with pytest.raises(MissingInputError, match="users"):
        read_raw(spark, empty)


def test_build_twice_gives_same_tables(spark, tiny_raw):
    out = tempfile.mkdtemp(prefix="basketflow-out-")
    first = {r.table_name: r.row_count for r in warehouse_build(spark, tiny_raw, out).collect()}
    second = {r.table_name: r.row_count for r in warehouse_build(spark, tiny_raw, out).collect()}
    assert first == second
    assert first["fct_orders"] == 11 and first["stg_events"] == 20
    checks = {r.check: r.passed for r in jobs.warehouse_validation(spark, out).collect()}
    assert all(checks.values()) and len(checks) == 16


def test_integrity_counts(spark, tiny_raw):
    got = {r.check: r.failing_rows for r in jobs.raw_integrity_check(spark, tiny_raw).collect()}
    assert got["repeated_rows:web_events"] == 10
    assert got["lines_unknown_order"] == 1
    assert got["orders_null_status"] == 1
    assert got["orders_unknown_user"] == 0


def test_single_class_churn_is_skipped_and_run_continues(spark, tiny_raw):
    out = tempfile.mkdtemp(prefix="basketflow-run-")
    artifacts = {r.artifact: r.row_count for r in jobs.analytics_run(spark, tiny_raw, out).collect()}
    assert "churn_scores" not in artifacts
    assert artifacts["churn_metrics"] == 1 and artifacts["experiment"] == 1
    metrics = spark.read.json(os.path.join(out, "churn_metrics")).first()
    assert metrics.skipped is True and "two values" in metrics.reason


def test_stream_equals_batch_and_survives_restart(spark, tiny_raw):
    out = tempfile.mkdtemp(prefix="basketflow-stream-")
    first = stream_sessions.sessions_stream_job(spark, tiny_raw, out).orderBy("session_id").collect()
    again = stream_sessions.sessions_stream_job(spark, tiny_raw, out).orderBy("session_id").collect()
    batch = Warehouse.from_raw_dir(spark, tiny_raw).fct_sessions.orderBy("session_id").collect()
    assert first == again == batch
    daily = stream_sessions.daily_sessions_stream_job(spark, tiny_raw, out)
    assert daily.agg(F.sum("sessions")).first()[0] == len(batch)


def test_churn_models_skip_cleanly(spark, tiny_raw):
    wh = Warehouse.from_raw_dir(spark, tiny_raw)
    record, scores = churn_model.churn_report(wh, lambda: churn_model.fit_churn_models(wh))
    assert scores is None and record.first().skipped


def test_stream_over_several_batches_with_restart(spark, odd_dir):
    """Feed the clickstream in arrival order as several files, stopping half-way once."""
    events = spark.read.schema(RAW_SCHEMAS["web_events"]).parquet(os.path.join(odd_dir, "web_events.parquet"))
    ordered = events.withColumn("_arrival", F.monotonically_increasing_id())
    chunks = 6
    bounds = ordered.agg(F.min("_arrival"), F.max("_arrival")).first()
    step = (bounds[1] - bounds[0]) // chunks + 1
    raw = tempfile.mkdtemp(prefix="basketflow-stream-src-")
    source = os.path.join(raw, "web_events.parquet")
    out = tempfile.mkdtemp(prefix="basketflow-stream-out-")
    for i in range(chunks):
        part = ordered.filter(
            (F.col("_arrival") >= bounds[0] + i * step) & (F.col("_arrival") < bounds[0] + (i + 1) * step)
        ).drop("_arrival")
        part.coalesce(1).write.mode("append").parquet(source)
        if i == chunks // 2:
            stream_sessions.SessionStream(spark, raw, out).run(max_files_per_trigger=1)
    job = stream_sessions.SessionStream(spark, raw, out)
    job.run(max_files_per_trigger=1)
    batch = Warehouse.from_raw_dir(spark, odd_dir)
    got = job.sessions().orderBy("session_id").collect()
    want = batch.fct_sessions.orderBy("session_id").collect()
    assert got == want
    daily_want = {
        r.metric_date: (r.sessions, r.purchase_sessions) for r in batch.daily_kpis.filter("sessions > 0").collect()
    }
    daily_got = {r.metric_date: (r.sessions, r.purchase_sessions) for r in job.daily().collect()}
    assert daily_got == daily_want


def test_stream_moves_a_session_to_an_earlier_day(spark):
    """A late event moves a session's start to the previous day; the old day must disappear."""
    folder = tempfile.mkdtemp(prefix="basketflow-late-")
    source = os.path.join(folder, "web_events.parquet")
    out = tempfile.mkdtemp(prefix="basketflow-late-out-")
    day2 = dt.datetime(2025, 5, 2, 0, 30)
    first = [(1, 7, 70, "session_start", "web", "Email", day2)]
    late = [(2, 7, 70, "product_view", "web", "Email", day2 - dt.timedelta(hours=1))]
    spark.createDataFrame(first, RAW_SCHEMAS["web_events"]).write.mode("append").parquet(source)
    stream_sessions.SessionStream(spark, folder, out).run(max_files_per_trigger=1)
    spark.createDataFrame(late, RAW_SCHEMAS["web_events"]).write.mode("append").parquet(source)
    job = stream_sessions.SessionStream(spark, folder, out)
    job.run(max_files_per_trigger=1)
    daily = {r.metric_date: r.sessions for r in job.daily().collect()}
    assert daily == {dt.date(2025, 5, 1): 1}
    session = job.sessions().first()
    assert session.event_count == 2 and session.has_product_view == 1


def test_stream_leaves_out_a_redelivery_in_a_later_batch_and_keeps_no_state(spark):
    folder = tempfile.mkdtemp(prefix="basketflow-again-")
    out = tempfile.mkdtemp(prefix="basketflow-again-out-")
    start = dt.datetime(2025, 5, 2, 9, 0)
    view = (1, None, 70, "product_view", "web", None, start)
    other = (2, 8, 71, "session_start", "web", "Email", start)
    buy = (3, 7, 70, "purchase", "app", "Email", start + dt.timedelta(minutes=5))
    for rows in ([view, other], [view, buy], [buy, other]):
        frame = spark.createDataFrame(rows, RAW_SCHEMAS["web_events"]).coalesce(1)
        frame.write.mode("append").parquet(os.path.join(folder, "web_events.parquet"))
        job = stream_sessions.SessionStream(spark, folder, out)
        job.run()
    assert [tuple(r) for r in job.sessions().orderBy("session_id").collect()] == [
        (70, 7, start, start + dt.timedelta(minutes=5), "app", "Email", 0, 1, 0, 0, 1, 2),
        (71, 8, start, start, "web", "Email", 1, 0, 0, 0, 0, 1),
    ]
    assert [tuple(r) for r in job.daily().collect()] == [(start.date(), 2, 1, 0.5)]
    assert not os.path.exists(os.path.join(job.checkpoint, "state"))


def test_layer_reports_write_their_outputs(spark, sf001):
    from basketflow.plans import forecast, funnel, health

    out = tempfile.mkdtemp(prefix="basketflow-reports-")
    cards = health.health_report_job(spark, sf001, out)
    assert cards.count() == 7 and cards.columns[:2] == ["as_of", "window_days"]
    assert spark.read.parquet(os.path.join(out, "kpi_daily")).count() == 56
    for name in ("kpi_channel", "kpi_category", "kpi_cards"):
        assert spark.read.parquet(os.path.join(out, name)).count() > 0
    insight = funnel.funnel_report_job(spark, sf001, out).first()
    assert insight.biggest_drop_stage in {"product_view", "add_to_cart", "checkout_start", "purchase"}
    assert spark.read.parquet(os.path.join(out, "funnel_overall")).count() == 5
    mape = forecast.demand_forecast_job(spark, sf001, out)
    chosen = mape.filter("chosen").groupBy("category").count().collect()
    assert chosen and all(r["count"] == 1 for r in chosen)
    output = spark.read.parquet(os.path.join(out, "forecast"))
    assert output.filter("kind = 'forecast'").count() == 12 * len(chosen)


def test_health_report_for_a_chosen_day(spark, sf001, tmp_path):
    from basketflow.plans import health

    wh = Warehouse.from_raw_dir(spark, sf001)
    cards = health.health_report(wh, 7, str(tmp_path), as_of=dt.date(2025, 6, 30)).collect()
    days = spark.read.parquet(f"{sf001}/shop_orders.parquet").where("status not in ('Cancelled', 'Returned')")
    days = days.distinct().groupBy(F.to_date("created_at").alias("day")).count()
    expected = days.where("day between '2025-06-24' and '2025-06-30'").agg(F.sum("count")).first()[0]
    assert {r.as_of for r in cards} == {dt.date(2025, 6, 30)}
    assert next(r.value for r in cards if r.label == "Orders") == expected > 0
