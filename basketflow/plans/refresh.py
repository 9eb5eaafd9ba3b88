"""Bring the written warehouse up to date with new raw rows, without building it anew.

New rows touch some orders, customers, products, sessions, days and weeks.
Only their rows are computed again, from the updated tables below them; all
others are copied.  The new versions are published together, so a refresh that
stops half-way is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from basketflow.functions.columns import week_monday
from basketflow.plans import marts, metrics, staging
from basketflow.plans.warehouse import WAREHOUSE_TABLES, Warehouse, write_in_order
from basketflow.session import materialise, output_root, run_root
from basketflow.sources import RawTables, TableVersions, read_raw

KEYS = {
    "stg_users": ["user_id"],
    "stg_products": ["product_id"],
    "stg_orders": ["order_id"],
    "stg_order_items": ["order_item_id"],
    "stg_events": ["event_id"],
    "fct_orders": ["order_id"],
    "dim_customers": ["user_id"],
    "dim_products": ["product_id"],
    "fct_sessions": ["session_id"],
    "daily_kpis": ["metric_date"],
    "weekly_category": ["week_start", "category"],
    "funnel_segmented": ["device", "channel"],
    "customer_rfm": ["user_id"],
}
TOLERANCE = 1e-9
MAX_BROADCAST_KEYS = 1_000_000


def _touched(keys: DataFrame) -> DataFrame:
    """``keys`` once each, computed now; few of them are broadcast, so that looking them up shuffles no table."""
    held = materialise(keys.distinct())
    return F.broadcast(held) if held.count() <= MAX_BROADCAST_KEYS else held


def _match(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows with (``left_semi``) or without (``left_anti``) one of ``keys``; null is a key like others."""
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in keys.columns]
    return rows.alias("r").join(keys.alias("k"), reduce(lambda a, b: a & b, same), how)


def _replaced(standing: DataFrame, keys: DataFrame, rows: DataFrame) -> DataFrame:
    """``standing`` with all rows of ``keys`` replaced by ``rows``."""
    return _match(standing, keys, "left_anti").unionByName(rows)


def _changed(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys of the rows that only one of the tables has, or has more often."""
    both = before.withColumn("surplus", F.lit(1)).unionByName(after.withColumn("surplus", F.lit(-1)))
    return both.groupBy(*before.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0").select(key)


def refreshed_tables(
    standing: Warehouse, new: RawTables, touched: dict[str, DataFrame]
) -> Callable[[dict[str, DataFrame]], Callable[[str], DataFrame]]:
    """Declares the updated tables step by step, for ``write_in_order``.

    ``new`` has the new orders, order lines and events, and the whole users
    and products tables.  A row whose key is known replaces the standing one.
    ``touched`` receives, for each table that is not made anew as a whole, the
    keys whose rows are replaced.
    """
    orders = staging.stg_orders(new.shop_orders)
    lines = staging.stg_order_items(new.order_items)
    events = staging.stg_events(new.web_events)
    order_ids = _touched(orders.select("order_id").union(lines.select("order_id")))
    session_ids = _touched(events.select("session_id"))

    def replaced(name: str, keys: DataFrame, rows: DataFrame) -> DataFrame:
        touched[name] = keys
        return _replaced(standing.table(name), keys, rows)

    def products(done: dict[str, DataFrame]) -> DataFrame:
        ids = lines.select("product_id").union(_changed(standing.stg_products, done["stg_products"], "product_id"))
        ids = _touched(ids)
        stock, sold = (_match(done[t], ids, "left_semi") for t in ("stg_products", "stg_order_items"))
        return replaced("dim_products", ids, marts.dim_products(stock, sold))

    def customers(done: dict[str, DataFrame]) -> DataFrame:
        ids = _match(done["fct_orders"], order_ids, "left_semi").select("user_id")
        ids = _touched(ids.union(_changed(standing.stg_users, done["stg_users"], "user_id")))
        users, bought = (_match(done[t], ids, "left_semi") for t in ("stg_users", "fct_orders"))
        return replaced("dim_customers", ids, marts.dim_customers(users, bought))

    def orders_with_lines(done: dict[str, DataFrame]) -> DataFrame:
        headers, sold = (_match(done[t], order_ids, "left_semi") for t in ("stg_orders", "stg_order_items"))
        return replaced("fct_orders", order_ids, marts.fct_orders(headers, sold))

    def weeks(done: dict[str, DataFrame]) -> DataFrame:
        mondays = _touched(lines.select(week_monday("item_date").alias("week_start")))
        sold = done["stg_order_items"].withColumn("week_start", week_monday("item_date"))
        sold = _match(sold, mondays, "left_semi").drop("week_start")
        return replaced("weekly_category", mondays, metrics.weekly_category(sold))

    def days(done: dict[str, DataFrame]) -> DataFrame:
        """A late event can move a session to an earlier day, so its old day counts too."""
        started = F.to_date("session_start").alias("metric_date")
        ordered = F.col("order_date").alias("metric_date")
        moved = [
            _match(table, ids, "left_semi").select(date)
            for ids, date, tables in (
                (session_ids, started, (standing.fct_sessions, done["fct_sessions"])),
                (order_ids, ordered, (standing.fct_orders, done["fct_orders"])),
            )
            for table in tables
        ]
        dates = _touched(reduce(DataFrame.union, moved))
        visits = _match(done["fct_sessions"].select("*", started), dates, "left_semi")
        bought = _match(done["fct_orders"].select("*", ordered), dates, "left_semi")
        return replaced("daily_kpis", dates, metrics.daily_kpis(visits.drop("metric_date"), bought.drop("metric_date")))

    def declare(done: dict[str, DataFrame]) -> Callable[[str], DataFrame]:
        tables = {
            "stg_users": lambda: staging.stg_users(new.users),
            "stg_products": lambda: staging.stg_products(new.products),
            "stg_orders": lambda: replaced("stg_orders", _touched(orders.select("order_id")), orders),
            "stg_order_items": lambda: replaced("stg_order_items", _touched(lines.select("order_item_id")), lines),
            "stg_events": lambda: replaced("stg_events", _touched(events.select("event_id")), events),
            "fct_orders": lambda: orders_with_lines(done),
            "dim_products": lambda: products(done),
            "fct_sessions": lambda: replaced(
                "fct_sessions", session_ids,
                marts.fct_sessions(_match(done["stg_events"], session_ids, "left_semi")),
            ),
            "weekly_category": lambda: weeks(done),
            "dim_customers": lambda: customers(done),
            "daily_kpis": lambda: days(done),
            # Few segments, and recency that counts from the newest order: these change as a whole.
            "funnel_segmented": lambda: metrics.funnel_segmented(done["fct_sessions"]),
            "customer_rfm": lambda: metrics.customer_rfm(done["dim_customers"], done["fct_orders"]),
        }
        return lambda name: tables[name]()

    return declare


def row_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row: ``rows_added``, ``rows_removed``, ``rows_changed`` by key.

    Nulls are equal to each other, doubles if they differ by less than a billionth.
    """

    def differs(field) -> F.Column:
        a, b = F.col(f"a.{field.name}"), F.col(f"b.{field.name}")
        if isinstance(field.dataType, DoubleType):
            near = F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
            return ~(a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))
        return ~a.eqNullSafe(b)

    both = F.col("a.here") & F.col("b.here")
    same = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in keys])
    other = reduce(lambda x, y: x | y, [differs(f) for f in before.schema if f.name not in keys])
    joined = before.withColumn("here", F.lit(True)).alias("b").join(
        after.withColumn("here", F.lit(True)).alias("a"), same, "full"
    )
    return joined.agg(
        F.count_if(F.col("b.here").isNull()).alias("rows_added"),
        F.count_if(F.col("a.here").isNull()).alias("rows_removed"),
        F.count_if(both & other).alias("rows_changed"),
    )


def refresh_warehouse(spark: SparkSession, new: RawTables, out_dir: str | None = None) -> DataFrame:
    """Update the warehouse written below ``out_dir``; one row per table with what that changed."""
    versions = TableVersions(spark, output_root(spark, out_dir))
    before = {name: versions.read(name) for name in WAREHOUSE_TABLES}
    touched: dict[str, DataFrame] = {}
    after = write_in_order(versions, refreshed_tables(Warehouse(spark, written=before), new, touched))
    versions.publish()

    def changes(name: str) -> DataFrame:
        """All other rows were copied, so only those of touched keys are compared."""
        tables = [before[name], after[name]]
        if name in touched:
            tables = [_match(table, touched[name], "left_semi") for table in tables]
        return row_changes(*tables, KEYS[name]).select(F.lit(name).alias("table_name"), "*")

    parts = [changes(name) for name in WAREHOUSE_TABLES]
    # The next refresh writes over the old versions, so the comparison is made now.
    return materialise(reduce(DataFrame.unionByName, parts))


def split_newest_day(raw: RawTables) -> tuple[RawTables, RawTables]:
    """The raw tables as they stood before the day of the latest order, and what came since."""
    day = raw.shop_orders.agg(F.max(F.to_date("created_at"))).first()[0]
    if day is None:
        raise ValueError("shop_orders has no rows, so there is no newest day")
    dated = {"shop_orders": "created_at", "order_items": "created_at", "web_events": "occurred_at"}
    start = F.lit(day).cast("timestamp_ntz")
    tables = raw.as_dict()
    before = {t: tables[t].where(F.col(c) < start) for t, c in dated.items()}
    since = {t: tables[t].where(F.col(c) >= start) for t, c in dated.items()}
    return RawTables(**(tables | before)), RawTables(**(tables | since))


# Query entry points: each takes a session and the folder of raw tables.
def warehouse_refresh_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the warehouse as it stood before the newest day, then bring that day in."""
    out_dir = run_root(spark, "refresh", raw_dir, out_dir)
    before, since = split_newest_day(read_raw(spark, raw_dir))
    Warehouse(spark, raw=before).build(out_dir)
    return refresh_warehouse(spark, since, out_dir)
