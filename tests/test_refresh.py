"""A refreshed warehouse equals one that is built anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketflow.plans import refresh
from basketflow.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from basketflow.sources import TableVersions, read_raw


@pytest.fixture(scope="module")
def written(spark, odd_dir, tmp_path_factory):
    """The odd tables, refreshed with their newest day."""
    folder = str(tmp_path_factory.mktemp("refresh"))
    report = {r["table_name"]: r for r in refresh.warehouse_refresh_job(spark, odd_dir, folder).collect()}
    return folder, report


def test_refreshed_tables_equal_a_full_build(spark, odd_dir, written):
    folder, report = written
    full = Warehouse.from_raw_dir(spark, odd_dir)
    updated = Warehouse.from_written(spark, folder)
    assert report.keys() == set(WAREHOUSE_TABLES)
    for name in WAREHOUSE_TABLES:
        found = refresh.row_changes(full.table(name), updated.table(name), refresh.KEYS[name]).first()
        assert tuple(found) == (0, 0, 0), name


def test_report_counts_new_and_changed_rows(spark, odd_dir, written):
    _, report = written
    before, since = refresh.split_newest_day(read_raw(spark, odd_dir))
    old, new = before.shop_orders, since.shop_orders
    assert new.count() > 0
    assert report["stg_orders"]["rows_added"] == new.select("order_id").distinct().count()
    assert report["stg_users"]["rows_added"] == report["stg_users"]["rows_changed"] == 0
    assert report["fct_orders"]["rows_added"] == new.join(old, "order_id", "left_anti").select("order_id").distinct().count()
    assert all(r["rows_removed"] == 0 for name, r in report.items() if name.startswith("stg"))


def test_second_refresh_changes_nothing(spark, odd_dir, written):
    _, since = refresh.split_newest_day(read_raw(spark, odd_dir))
    again = refresh.refresh_warehouse(spark, since, written[0]).drop("table_name").distinct().collect()
    assert [tuple(r) for r in again] == [(0, 0, 0)]


def test_refresh_looks_up_touched_keys_without_shuffling_standing_rows(spark, odd_dir, written):
    _, since = refresh.split_newest_day(read_raw(spark, odd_dir))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to be broadcast by their size
    try:
        declare = refresh.refreshed_tables(Warehouse.from_written(spark, written[0]), since, {})
        plan = declare({})("stg_events")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_unpublished_tables_are_not_seen(spark, tmp_path):
    first = TableVersions(spark, str(tmp_path))
    assert "t" not in first
    first.write(spark.range(3), "t")
    assert "t" not in TableVersions(spark, str(tmp_path))
    first.publish()
    stopped = TableVersions(spark, str(tmp_path))
    stopped.write(spark.range(5), "t")  # never published
    again = TableVersions(spark, str(tmp_path))
    assert "T" in again and again.read("t").count() == 3
    again.write(again.read("t").union(spark.range(1)), "t")
    again.publish()
    assert TableVersions(spark, str(tmp_path)).read("t").count() == 4
    with pytest.raises(FileNotFoundError, match="other"):
        again.read("other")


def test_row_changes_treat_nulls_as_equal(spark):
    before = spark.createDataFrame([(None, 1.0), ("a", None), ("b", 2.0), ("c", 1.0)], "k string, v double")
    after = before.where("k is null or k <> 'c'").withColumn("v", F.when(F.col("k") == "b", 3.0).otherwise(F.col("v") + 1e-12))
    after = after.union(spark.createDataFrame([("d", 1.0)], "k string, v double"))
    assert tuple(refresh.row_changes(before, after, ["k"]).first()) == (1, 1, 1)
