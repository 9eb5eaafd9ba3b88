"""Warehouse tables over a few raw rows, with expected rows worked out by hand (all rows made up)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from basketflow.plans import churn_model, health, jobs
from basketflow.plans.warehouse import Warehouse, warehouse_build
from basketflow.sources import RAW_SCHEMAS
from basketflow.sources.raw import input_version
from basketflow.streaming.sessions import daily_sessions_stream_job, sessions_stream_job

NIGHT = dt.datetime(2025, 3, 2, 23, 50)  # a Sunday
NOON = dt.datetime(2025, 3, 3, 12, 0)

RAW = {
    "users": [
        (1, " Ann@Example.com", "Ann", "A", "F", 30, "US", "Email", NIGHT),
        (2, "BOB@example.com", "Bob", "B", None, None, None, None, NIGHT),
    ],
    "products": [(7, "Mug", "Kitchen", None, 2.0, 5.0), (8, "Pan", "Kitchen", "X", 9.0, 20.0)],
    "shop_orders": [
        (10, 1, "Complete", NIGHT, "mobile", "Email"),
        (10, 1, "Complete", NIGHT, "mobile", "Email"),  # a repeated row
        (11, 1, "Cancelled", NOON, "mobile", "Email"),
        (12, 1, None, NOON, None, None),
        (13, 1, "Shipped", NOON, "desktop", "Direct"),  # without lines
    ],
    "order_items": [
        (100, 10, 1, 7, "Kitchen", NIGHT, "Complete", 5.0, 4.0, 2.0, 0.2),
        (100, 10, 1, 7, "Kitchen", NIGHT, "Complete", 5.0, 4.0, 2.0, 0.2),  # a repeated row
        (101, 10, 1, 7, "Kitchen", NIGHT, "Complete", 5.0, 5.0, 2.0, 0.0),
        (102, 11, 1, 8, "Kitchen", NOON, "Cancelled", 20.0, 20.0, 9.0, 0.0),
        (103, 12, 1, 8, "Kitchen", NOON, None, 20.0, 20.0, 9.0, 0.0),
    ],
    "web_events": [
        (1000, 1, 50, "session_start", "mobile", "Email", NIGHT),
        (1001, 1, 50, "purchase", "mobile", "Email", NIGHT + dt.timedelta(minutes=20)),  # after midnight
        (1001, 1, 50, "purchase", "mobile", "Email", NIGHT + dt.timedelta(minutes=20)),  # delivered again
        (1002, None, 51, "product_view", None, None, NOON),
    ],
}


def _write(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        frame = spark.createDataFrame(rows, RAW_SCHEMAS[name])
        frame.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def raw(spark):
    return _write(spark, tempfile.mkdtemp(prefix="basketflow-marts-"), RAW)


@pytest.fixture(scope="module")
def wh(spark, raw):
    return Warehouse.from_raw_dir(spark, raw)


def _rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_orders_count_each_line_once(wh):
    got = _rows(wh.fct_orders, "order_id", "item_count", "order_revenue", "order_margin", "is_lost")
    assert got == [(10, 2, 9.0, 5.0, 0), (11, 1, 20.0, 11.0, 1), (12, 1, 20.0, 11.0, 0), (13, None, None, None, 0)]


def test_customers_and_products_add_up_kept_orders(wh):
    got = _rows(wh.dim_customers, "user_id", "lifetime_orders", "lifetime_revenue", "customer_segment")
    assert got == [(1, 2, 9.0, "repeat"), (2, 0, 0.0, "prospect")]
    assert _rows(wh.dim_products, "product_id", "units_sold", "lifetime_revenue") == [(7, 2, 9.0), (8, 0, 0.0)]


def test_session_across_midnight_belongs_to_its_first_day(wh):
    got = _rows(wh.fct_sessions, "session_id", "user_id", "has_purchase", "event_count")
    assert got == [(50, 1, 1, 2), (51, None, 0, 1)]
    days = _rows(wh.daily_kpis, "metric_date", "sessions", "purchase_sessions", "orders", "revenue")
    assert days == [(dt.date(2025, 3, 2), 1, 1, 1, 9.0), (dt.date(2025, 3, 3), 1, 0, 1, 0.0)]


def test_weeks_begin_on_monday(wh):
    assert _rows(wh.weekly_category, "week_start", "category", "revenue", "units_sold") == [
        (dt.date(2025, 2, 24), "Kitchen", 9.0, 2)
    ]


def test_recency_counts_kept_orders_only(wh):
    assert _rows(wh.customer_rfm, "user_id", "frequency", "monetary") == [(1, 2, 9.0)]


def test_jobs_side_by_side_do_not_share_files(spark, raw):
    work = [warehouse_build, jobs.warehouse_validation_job, sessions_stream_job, daily_sessions_stream_job]
    with ThreadPoolExecutor(len(work)) as pool:
        built, checked, sessions, daily = pool.map(lambda job: job(spark, raw).collect(), work)
    assert len(built) == 13
    assert all(r.passed for r in checked)
    assert len(sessions) == 2 and len(daily) == 2


def test_rewritten_input_is_noticed(spark):
    folder = _write(spark, tempfile.mkdtemp(prefix="basketflow-change-"), RAW)
    before = input_version(spark, folder)
    assert input_version(spark, folder) == before
    _write(spark, folder, {"products": [(7, "Mug", "Kitchen", None, 2.0, 500.0)]})
    assert input_version(spark, folder) != before


def test_sql_parameters_keep_their_type(wh):
    got = jobs.run_sql(wh, "SELECT typeof(?) AS a, ? AS b FROM dim_products LIMIT 1", ("2024-01-01", "ABCD-12-34")).first()
    assert tuple(got) == ("string", "ABCD-12-34")


def test_card_without_a_value_has_no_text(spark):
    cards = spark.createDataFrame([("Conversion", None, "percent")], "label string, value double, format string")
    assert health.kpi_card_display(cards).first().display is None


def test_training_partitions_grow_with_the_rows():
    params = churn_model.GbtParams()
    assert [churn_model.training_partitions(n, params) for n in (0, 1_000_000, 2_517_000)] == [8, 8, 24]
