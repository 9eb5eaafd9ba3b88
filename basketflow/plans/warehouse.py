"""The warehouse: staging, mart and metric tables as lazy DataFrames.

``Warehouse.from_raw_dir`` declares every table over the raw Parquet files;
nothing runs until a table is used.  ``Warehouse.from_written`` reads the
tables a previous ``build`` wrote, so analysis layers start from materialised
marts instead of re-deriving them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.columns import is_kept
from basketflow.plans import marts, metrics, staging
from basketflow.session import output_root, run_root
from basketflow.sources import RawTables, TableVersions, raw_row_counts, read_raw

# Tables a build writes: each step needs those before it.
BUILD_STEPS = (
    ("stg_users", "stg_products", "stg_orders", "stg_order_items", "stg_events"),
    ("fct_orders", "dim_products", "fct_sessions", "weekly_category"),
    ("dim_customers", "daily_kpis", "funnel_segmented"),
    ("customer_rfm",),
)
WAREHOUSE_TABLES = tuple(name for step in BUILD_STEPS for name in step)


# Date column each written fact table is sorted by inside its files, so that
# Parquet row-group statistics let date-window filters skip most of a table.
DATE_CLUSTER = {
    "stg_orders": "order_date",
    "stg_order_items": "item_date",
    "stg_events": "event_date",
    "fct_orders": "order_date",
    "fct_sessions": "session_start",
    "daily_kpis": "metric_date",
}


class Warehouse:
    """Lazily declared warehouse tables over one set of inputs."""

    def __init__(
        self,
        spark: SparkSession,
        raw: RawTables | None = None,
        written: dict[str, DataFrame] | None = None,
    ):
        if raw is None and written is None:
            raise ValueError("a warehouse needs raw tables or written tables")
        self.spark = spark
        self.raw = raw
        self._written = written or {}

    @classmethod
    def from_raw_dir(cls, spark: SparkSession, raw_dir: str) -> Warehouse:
        return cls(spark, raw=read_raw(spark, raw_dir))

    @classmethod
    def from_written(cls, spark: SparkSession, out_dir: str | None = None) -> Warehouse:
        versions = TableVersions(spark, output_root(spark, out_dir))
        tables = {name: versions.read(name) for name in WAREHOUSE_TABLES}
        return cls(spark, written=tables)

    def _get(self, name: str, build) -> DataFrame:
        if name in self._written:
            return self._written[name]
        return build()

    def is_written(self, name: str) -> bool:
        """True when ``name`` is read from a written table rather than declared over raw input."""
        return name in self._written

    def table(self, name: str) -> DataFrame:
        if name not in WAREHOUSE_TABLES:
            raise KeyError(f"unknown warehouse table {name!r}")
        return getattr(self, name)

    # staging
    @cached_property
    def stg_users(self) -> DataFrame:
        return self._get("stg_users", lambda: staging.stg_users(self.raw.users))

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._get("stg_products", lambda: staging.stg_products(self.raw.products))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._get("stg_orders", lambda: staging.stg_orders(self.raw.shop_orders))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._get(
            "stg_order_items", lambda: staging.stg_order_items(self.raw.order_items)
        )

    @cached_property
    def stg_events(self) -> DataFrame:
        return self._get("stg_events", lambda: staging.stg_events(self.raw.web_events))

    # marts
    @cached_property
    def fct_orders(self) -> DataFrame:
        return self._get(
            "fct_orders", lambda: marts.fct_orders(self.stg_orders, self.stg_order_items)
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._get(
            "dim_customers", lambda: marts.dim_customers(self.stg_users, self.fct_orders)
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._get(
            "dim_products", lambda: marts.dim_products(self.stg_products, self.stg_order_items)
        )

    @cached_property
    def fct_sessions(self) -> DataFrame:
        return self._get("fct_sessions", lambda: marts.fct_sessions(self.stg_events))

    # metrics
    @cached_property
    def daily_kpis(self) -> DataFrame:
        """From raw input the sessions are not deduplicated: repeated events change neither start nor purchase flag."""

        def build() -> DataFrame:
            from_raw = self.raw is not None and not self._written
            sessions = marts.fct_sessions(self.raw.web_events) if from_raw else self.fct_sessions
            return metrics.daily_kpis(sessions, self.fct_orders)

        return self._get("daily_kpis", build)

    @cached_property
    def weekly_category(self) -> DataFrame:
        return self._get(
            "weekly_category", lambda: metrics.weekly_category(self.stg_order_items)
        )

    @cached_property
    def funnel_segmented(self) -> DataFrame:
        return self._get(
            "funnel_segmented", lambda: metrics.funnel_segmented(self.fct_sessions)
        )

    @cached_property
    def customer_rfm(self) -> DataFrame:
        return self._get(
            "customer_rfm", lambda: metrics.customer_rfm(self.dim_customers, self.fct_orders)
        )

    # anchor dates used by the analyses
    def latest_order_date(self) -> Column:
        """Scalar subquery: latest order date over all orders, any status.

        From raw input it reads one column of the order file: the maximum is
        the same with or without repeated rows, so no deduplication is needed.
        """
        if self.raw is not None and "fct_orders" not in self._written:
            return self.raw.shop_orders.select(F.max(F.to_date("created_at"))).scalar()
        return self.fct_orders.select(F.max("order_date")).scalar()

    def dated_order_items(self) -> DataFrame:
        """Order lines with their ``item_date``, for measures that repeated lines do not change.

        From raw input nothing is deduplicated, which saves sorting every line.
        """
        if self.raw is None or "stg_order_items" in self._written:
            return self.stg_order_items
        return self.raw.order_items.withColumn("item_date", F.to_date("created_at"))

    def latest_metric_date(self) -> DataFrame:
        """One row with ``metric_date``: the latest day of the daily KPIs.

        From raw input it needs each session's first event and the kept orders'
        dates only: repeated rows change neither, so nothing is deduplicated.
        """
        if self.raw is None or self._written:
            return self.daily_kpis.agg(F.max("metric_date").alias("metric_date"))
        starts = self.raw.web_events.groupBy("session_id").agg(F.min("occurred_at").alias("started"))
        kept = self.raw.shop_orders.where(is_kept("status"))
        latest = starts.agg(F.max("started").alias("at")).union(kept.agg(F.max("created_at")))
        return latest.agg(F.to_date(F.max("at")).alias("metric_date"))

    def date_bounds(self) -> DataFrame:
        orders = self.fct_orders
        if self.raw is not None and not self._written:  # repeated rows change no minimum or maximum
            orders = self.raw.shop_orders.select(F.to_date("created_at").alias("order_date"))
        return metrics.date_bounds(orders, self.latest_metric_date())

    def raw_row_counts(self) -> DataFrame:
        return raw_row_counts(self.raw)

    def build(self, out_dir: str | None = None) -> DataFrame:
        """Write all 13 tables (replacing older ones together); return (table_name, row_count).

        Each later table is declared over the ones already written, so every
        table is computed once; those that do not need each other are written
        at the same time.
        """
        versions = TableVersions(self.spark, output_root(self.spark, out_dir))
        written = write_in_order(versions, lambda done: Warehouse(self.spark, raw=self.raw, written=done).table)
        versions.publish()
        counts = [
            written[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in WAREHOUSE_TABLES
        ]
        return reduce(DataFrame.unionByName, counts)


def write_in_order(
    versions: TableVersions, declare: Callable[[dict[str, DataFrame]], Callable[[str], DataFrame]]
) -> dict[str, DataFrame]:
    """Write the warehouse tables step by step; ``declare`` takes those written so far and gives the next by name."""
    written: dict[str, DataFrame] = {}

    def write(name: str, frame: DataFrame) -> DataFrame:
        if name in DATE_CLUSTER:
            frame = frame.sortWithinPartitions(DATE_CLUSTER[name])
        return versions.write(frame, name)

    for step in BUILD_STEPS:
        table = declare(dict(written))
        with ThreadPoolExecutor(len(step)) as pool:
            jobs = {name: pool.submit(write, name, table(name)) for name in step}
        written |= {name: job.result() for name, job in jobs.items()}
    return written


# Query entry points: each takes a session and the folder of raw tables.
def stg_users_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).stg_users


def stg_products_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).stg_products


def stg_orders_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).stg_orders


def stg_order_items_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).stg_order_items


def stg_events_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).stg_events


def fct_orders_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).fct_orders


def dim_customers_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).dim_customers


def dim_products_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).dim_products


def fct_sessions_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).fct_sessions


def daily_kpis_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).daily_kpis


def weekly_category_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).weekly_category


def funnel_segmented_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).funnel_segmented


def customer_rfm_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).customer_rfm


def date_bounds_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).date_bounds()


def raw_row_counts_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_row_counts(read_raw(spark, raw_dir))


def warehouse_build(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write all warehouse tables; one row per written table with its row count."""
    return Warehouse.from_raw_dir(spark, raw_dir).build(run_root(spark, "warehouse", raw_dir, out_dir))
