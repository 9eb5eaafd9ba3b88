"""The reference date of the analyses is found without deduplicating the clickstream."""

from __future__ import annotations

import datetime as dt

import pytest

from basketflow.plans import health
from basketflow.plans.warehouse import Warehouse, date_bounds_table
from basketflow.sources.raw import RAW_SCHEMAS

# Each query with the number of times it needs whole, deduplicated events.
QUERIES = (
    (date_bounds_table, 0),
    (health.health_by_category_query, 0),
    (health.cancel_rate_documented_query, 0),
    (health.category_share_query, 0),
    (health.conversion_pooled_documented_query, 0),
    (health.health_cards_query, 0),
    (health.health_daily_query, 0),
    (health.kpi_card_display_query, 0),
    (health.peak_day_query, 0),
    (health.conversion_gauge_query, 0),
    (health.top_days_query, 0),
    (health.health_by_channel_query, 0),
    (health.revenue_drivers_query, 0),
)


@pytest.fixture
def shop(spark, tmp_path):
    """A visit past midnight on the 2nd, delivered twice, and a kept and a cancelled order."""
    late, next_day = dt.datetime(2025, 5, 2, 23, 50), dt.datetime(2025, 5, 3, 0, 10)
    rows = {
        "shop_orders": [(1, 1, "Complete", dt.datetime(2025, 5, 1), None, None), (2, 1, "Cancelled", next_day, None, None)],
        "web_events": [(1, 1, 7, "session_start", None, None, late)] + 2 * [(2, 1, 7, "purchase", None, None, next_day)],
    }
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(("query", "times"), QUERIES, ids=lambda v: getattr(v, "__name__", None))
def test_reference_date_reads_no_event_ids(spark, shop, query, times):
    plan = query(spark, shop)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<event_id") == times


def test_latest_metric_date_is_that_of_the_daily_table(spark, shop):
    wh = Warehouse.from_raw_dir(spark, shop)
    days = [r["metric_date"] for r in wh.daily_kpis.collect()]
    assert wh.latest_metric_date().first()[0] == max(days) == dt.date(2025, 5, 2)


def test_daily_table_counts_a_repeated_event_once(spark, shop):
    wh = Warehouse.from_raw_dir(spark, shop)
    day = wh.daily_kpis.where("metric_date = DATE'2025-05-02'").first()
    assert (day["sessions"], day["purchase_sessions"], day["conversion_rate"]) == (1, 1, 1.0)
