"""Physical-plan guards: shuffle counts of the large-table plans and filter pushdown."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

import pytest

from basketflow.plans import health
from basketflow.plans.warehouse import Warehouse


def _physical(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture()
def static_plans(spark):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", previous)


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


def test_sessions_use_one_shuffle(spark, sf001, static_plans):
    plan = _physical(Warehouse.from_raw_dir(spark, sf001).fct_sessions)
    assert _exchanges(plan) == 1
    assert "hashpartitioning(session_id" in plan


def test_orders_use_one_shuffle_per_input(spark, sf001, static_plans):
    plan = _physical(Warehouse.from_raw_dir(spark, sf001).fct_orders)
    assert _exchanges(plan) == 2
    assert "CartesianProduct" not in plan


def test_window_reaches_the_scan_on_a_written_warehouse(spark, sf001):
    out = tempfile.mkdtemp(prefix="basketflow-plan-")
    Warehouse.from_raw_dir(spark, sf001).build(out)
    wh = Warehouse.from_written(spark, out)
    plan = _physical(health.health_by_category(wh.stg_order_items, health.windows_for(wh)), "formatted")
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any("GreaterThanOrEqual(item_date" in line and "LessThanOrEqual(item_date" in line for line in pushed)
