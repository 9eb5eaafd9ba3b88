"""Whole jobs: input checks, warehouse validation, ad-hoc SQL and the full analytics run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.sampling import SingleClassSplitError
from basketflow.plans import churn_model, experiment, forecast, funnel, health
from basketflow.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from basketflow.session import output_root, run_root
from basketflow.sources import RAW_TABLES, TableVersions, read_raw, table_path


def _result(name: str, failing: DataFrame) -> DataFrame:
    """(check, failing_rows, passed) from a one-row frame holding ``failing_rows``."""
    return failing.select(
        F.lit(name).alias("check"),
        F.coalesce(F.col("failing_rows"), F.lit(0)).cast("bigint").alias("failing_rows"),
    ).withColumn("passed", F.col("failing_rows") == 0)


def _rows_with_unknown_key(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Count rows whose ``key`` is absent from ``known``.

    Rows are first counted per key (partial aggregation map-side), so a key
    holding a large share of the rows reaches the anti-join as one row.
    """
    per_key = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.join(known.select(key).distinct(), key, "left_anti").agg(F.sum("n").alias("failing_rows"))


def raw_integrity_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated rows per raw table and referential gaps, as offending row counts (never fails).

    Each table is made distinct once (whole rows); every check of that
    table reads the distinct rows.
    """
    raw = read_raw(spark, raw_dir).as_dict()
    distinct = {t: raw[t].distinct() for t in RAW_TABLES}
    repeats = [
        _result(
            f"repeated_rows:{t}",
            raw[t].agg(F.count(F.lit(1)).alias("stored")).crossJoin(
                distinct[t].agg(F.count(F.lit(1)).alias("kept"))
            ).select((F.col("stored") - F.col("kept")).alias("failing_rows")),
        )
        for t in RAW_TABLES
    ]
    orders, items, events = distinct["shop_orders"], distinct["order_items"], distinct["web_events"]
    refs = [
        _result("lines_unknown_order", _rows_with_unknown_key(items, "order_id", orders)),
        _result("lines_unknown_product", _rows_with_unknown_key(items, "product_id", distinct["products"])),
        _result("orders_unknown_user", _rows_with_unknown_key(orders, "user_id", distinct["users"])),
        _result("events_unknown_user", _rows_with_unknown_key(events, "user_id", distinct["users"])),
        _result(
            "orders_null_status",
            orders.filter(F.col("status").isNull()).agg(F.count(F.lit(1)).alias("failing_rows")),
        ),
    ]
    return reduce(DataFrame.unionByName, repeats + refs)


def warehouse_validation(spark: SparkSession, out_dir: str | None = None) -> DataFrame:
    """Checks over written warehouse tables: each exists, fct_orders sane, daily_kpis sane."""
    versions = TableVersions(spark, output_root(spark, out_dir))
    readable = {name: versions.read(name) if name in versions else None for name in WAREHOUSE_TABLES}
    exists = spark.createDataFrame(
        [(f"exists:{n}", readable[n] is not None) for n in WAREHOUSE_TABLES], "check string, passed boolean"
    )
    checks = [exists]
    orders = readable.get("fct_orders")
    needed = {"order_id", "user_id", "order_revenue", "order_margin"}
    if orders is not None and needed <= set(orders.columns):
        checks.append(
            orders.agg((F.count(F.lit(1)) > 0).alias("passed")).select(
                F.lit("fct_orders_has_rows").alias("check"), "passed"
            )
        )
    else:
        checks.append(spark.createDataFrame([("fct_orders_has_rows", False)], "check string, passed boolean"))
    daily = readable.get("daily_kpis")
    if daily is not None:
        checks.append(
            daily.agg(
                (F.count(F.lit(1)) == F.countDistinct("metric_date")).alias("unique"),
                F.coalesce(F.min((F.col("sessions") >= 0) & (F.col("orders") >= 0)), F.lit(True)).alias("nonneg"),
            ).select(
                F.inline(
                    F.array(
                        F.struct(F.lit("daily_kpis_dates_unique").alias("check"), F.col("unique").alias("passed")),
                        F.struct(F.lit("daily_kpis_counts_nonnegative").alias("check"), F.col("nonneg").alias("passed")),
                    )
                )
            )
        )
    else:
        checks.append(
            spark.createDataFrame(
                [("daily_kpis_dates_unique", False), ("daily_kpis_counts_nonnegative", False)],
                "check string, passed boolean",
            )
        )
    return reduce(DataFrame.unionByName, checks)


# The statement that runs when none is given: how much products of a price range earn.
EXAMPLE_SQL = """
SELECT category, brand, sum(lifetime_margin) / nullif(sum(lifetime_revenue), 0) AS margin_share
FROM dim_products
WHERE retail_price BETWEEN ? AND ?
GROUP BY ALL
"""
EXAMPLE_PARAMS = (10.0, 100.0)


def register_views(wh: Warehouse) -> None:
    """Expose every warehouse table as a temporary view under its own name."""
    for name in WAREHOUSE_TABLES:
        wh.table(name).createOrReplaceTempView(name)


def run_sql(wh: Warehouse, sql: str, params: list | tuple = ()) -> DataFrame:
    """Run ``sql`` with positional ``?`` parameters over the warehouse tables."""
    register_views(wh)
    return wh.spark.sql(sql, args=list(params))


def analytics_run(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the warehouse, then the health, funnel, forecast, churn and experiment layers.

    Layers read the written warehouse tables.  The experiment targets the
    top churn-risk audience, or everyone when the churn layer is skipped.
    Returns one row per written artifact with its row count.
    """
    Warehouse.from_raw_dir(spark, raw_dir).build(out_dir)
    wh = Warehouse.from_written(spark, out_dir)
    # The churn models train on one small table through many short jobs; fit
    # them concurrently with the health, funnel and forecast layers.
    with ThreadPoolExecutor(max_workers=1) as pool:
        churn_fit = pool.submit(_fit_or_skip, lambda: churn_model.churn_models_for(spark, raw_dir))
        written = ["kpi_cards", "kpi_daily", "kpi_channel", "kpi_category"]
        health.health_report(wh, out_dir=out_dir)
        funnel.funnel_report(wh, out_dir)
        written += ["funnel_overall", "funnel_segmented", "funnel_insights"]
        forecast.demand_forecast(forecast.Forecaster(wh.weekly_category), out_dir)
        written += ["forecast", "forecast_mape"]
        fitted = churn_fit.result()
    _, scores = churn_model.churn_report(wh, fitted, out_dir)
    if scores is not None:
        written += ["churn_scores", "cohort_retention", "churn_importance"]
    written.append("churn_metrics")
    audience = churn_model.experiment_audience(scores) if scores is not None else None
    experiment.experiment_report(wh, audience, out_dir=out_dir)
    written.append("experiment")
    records = {"funnel_insights", "churn_metrics", "experiment"}
    counts = []
    for name in written:
        path = table_path(spark, name, out_dir)
        frame = spark.read.json(path) if name in records else spark.read.parquet(path)
        counts.append(
            frame.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("artifact"), "row_count")
        )
    return reduce(DataFrame.unionByName, counts)


def _fit_or_skip(fit):
    """Fit the churn models now; return a callable that yields them or re-raises the skip.

    The fit is shared with the churn queries of the same application and
    input folder, so a run after them does not train again.
    """
    try:
        models = fit()
    except SingleClassSplitError as exc:
        error = exc

        def skipped():
            raise error

        return skipped
    return lambda: models


# Query entry points: each takes a session and the folder of raw tables.
def raw_integrity_check_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_integrity_check(spark, raw_dir)


def warehouse_validation_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = run_root(spark, "validation", raw_dir, out_dir)
    Warehouse.from_raw_dir(spark, raw_dir).build(out_dir)
    return warehouse_validation(spark, out_dir)


def sql_parameterised_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return run_sql(Warehouse.from_raw_dir(spark, raw_dir), EXAMPLE_SQL, EXAMPLE_PARAMS)


def analytics_run_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return analytics_run(spark, raw_dir, run_root(spark, "analytics", raw_dir, out_dir))
