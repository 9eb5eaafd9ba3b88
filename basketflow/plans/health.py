"""Business health: KPI cards for a trailing window against the window before it,
the daily slice behind them, channel and category mix, and the overview-page
figures derived from them.

The window end ``as_of`` is the latest daily-KPI date.  It is a scalar
subquery, so each query stays one lazy plan and Spark evaluates it once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketflow.functions.columns import is_kept, is_lost, ratio
from basketflow.plans.warehouse import Warehouse
from basketflow.session import run_root
from basketflow.sources import write_table

DEFAULT_WINDOW_DAYS = 28

# Conversion gauge target, in percent.
CONVERSION_TARGET_PCT = 3.5


@dataclass(frozen=True)
class Windows:
    """Current window [as_of - (w-1), as_of] and prior window [as_of - (2w-1), as_of - w].

    ``bounds`` is a one-row frame with column ``as_of``.  Without a known
    ``as_of_value``, ``tag`` joins the bounds to the rows as a broadcast (one
    row: a proven size bound) and computes each row's distance to ``as_of``
    once.  With ``as_of_value`` (resolved from a written daily table, a cheap
    one-row read), the window becomes a literal date range that Spark pushes
    into the Parquet scan.
    """

    bounds: DataFrame
    window_days: int = DEFAULT_WINDOW_DAYS
    as_of_value: dt.date | None = None

    def tag(self, df: DataFrame, date_col: str, span: str = "both") -> DataFrame:
        """Rows of ``df`` dated in the chosen window(s), with ``_days_back`` added."""
        w = self.window_days
        lo, hi = {"both": (0, 2 * w - 1), "current": (0, w - 1), "prior": (w, 2 * w - 1)}[span]
        if self.as_of_value is not None:
            first = self.as_of_value - dt.timedelta(days=hi)
            last = self.as_of_value - dt.timedelta(days=lo)
            d = F.col(date_col)
            return df.filter((d >= F.lit(first)) & (d <= F.lit(last))).withColumn(
                "_days_back", F.datediff(F.lit(self.as_of_value), d)
            )
        as_of = F.broadcast(self.bounds.select(F.col("as_of").alias("_as_of")))
        return (
            df.crossJoin(as_of)
            .withColumn("_days_back", F.datediff(F.col("_as_of"), F.col(date_col)))
            .filter(F.col("_days_back").between(lo, hi))
            .drop("_as_of")
        )

    @property
    def current(self) -> Column:
        return F.col("_days_back") <= self.window_days - 1

    @property
    def prior(self) -> Column:
        return F.col("_days_back") >= self.window_days

    @property
    def period(self) -> Column:
        return F.when(self.current, "current").otherwise("prior")


def windows_for(
    wh: Warehouse, window_days: int = DEFAULT_WINDOW_DAYS, as_of: dt.date | None = None
) -> Windows:
    """Windows ending at ``as_of``, or at the latest daily-KPI date.

    On a written warehouse the date is read once (one small table) and used
    as a literal; on raw input it stays a lazy one-row frame, so the query
    remains a single plan.
    """
    if as_of is not None:
        return Windows(_one_date(wh, as_of), window_days, as_of)
    bounds = wh.latest_metric_date().withColumnRenamed("metric_date", "as_of")
    if wh.is_written("daily_kpis"):
        return Windows(bounds, window_days, bounds.first()["as_of"])
    return Windows(bounds, window_days)


def _one_date(wh: Warehouse, as_of: dt.date) -> DataFrame:
    return wh.daily_kpis.sparkSession.range(1).select(F.lit(as_of).alias("as_of"))


# Card label, value expression over (current|prior) sums, display format.
CARD_FORMATS = (
    ("Revenue", "currency"),
    ("Gross Margin", "currency"),
    ("Orders", "number"),
    ("Sessions", "number"),
    ("AOV", "currency"),
    ("Conversion Rate", "percent"),
    ("Cancel Rate", "percent"),
)


def _values(total: Callable[[str], Column], mean: Callable[[str], Column], p: str) -> list[Column]:
    """The cards' values over one window, from its sums and means of daily figures."""

    def s(col: str) -> Column:
        return F.coalesce(total(col), F.lit(0)).cast("double")

    orders_floor = F.greatest(s("orders"), F.lit(1.0))
    return [
        s("revenue").alias(f"{p}_Revenue"),
        s("margin").alias(f"{p}_Gross Margin"),
        s("orders").alias(f"{p}_Orders"),
        s("sessions").alias(f"{p}_Sessions"),
        (s("revenue") / orders_floor).alias(f"{p}_AOV"),
        mean("conversion_rate").alias(f"{p}_Conversion Rate"),
        (s("cancelled_orders") / orders_floor).alias(f"{p}_Cancel Rate"),
    ]


def _period_values(in_period: Column, p: str) -> list[Column]:
    return _values(
        lambda c: F.sum(F.when(in_period, F.col(c))), lambda c: F.avg(F.when(in_period, F.col(c))), p
    )


def health_cards(daily_kpis: DataFrame, win: Windows) -> DataFrame:
    """Seven KPI cards: current value, absolute and relative change against the prior window."""
    sums = win.tag(daily_kpis, "metric_date").agg(
        *_period_values(win.current, "cur"),
        *_period_values(win.prior, "pri"),
    )
    return _cards(sums)


def _cards(sums: DataFrame, *keys: str) -> DataFrame:
    """One row per card from rows with the values of both windows; ``keys`` are carried along."""
    cards = F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                F.col(f"`cur_{label}`").alias("current"),
                F.col(f"`pri_{label}`").alias("prior"),
                F.lit(fmt).alias("format"),
                F.lit(i).alias("position"),
            )
            for i, (label, fmt) in enumerate(CARD_FORMATS)
        ]
    )
    rows = sums.select(*keys, F.inline(cards))
    cur, pri = F.col("current"), F.col("prior")
    delta = cur - pri
    return rows.select(
        *keys,
        "label",
        cur.alias("value"),
        delta.alias("delta_abs"),
        F.when(pri.isNull() | (pri == 0), F.lit(0.0)).otherwise(delta / pri).alias("delta_pct"),
        "format",
    )


def health_history(daily_kpis: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """The KPI cards as of every day of the daily table, in one pass over it.

    The table has one row per calendar day, so one window over all of it stays small.
    """
    day = F.unix_date("metric_date")
    values = []
    for prefix, first, last in (("cur", window_days - 1, 0), ("pri", 2 * window_days - 1, window_days)):
        frame = Window.orderBy(day).rangeBetween(-first, -last)
        values += _values(lambda c, w=frame: F.sum(c).over(w), lambda c, w=frame: F.avg(c).over(w), prefix)
    return _cards(daily_kpis.select(F.col("metric_date").alias("as_of"), *values), "as_of")


def revenue_drivers(fct_orders: DataFrame, stg_users: DataFrame, win: Windows) -> DataFrame:
    """Change of revenue against the prior window, by channel, device, country and new or returning buyers.

    ``volume_effect`` is what the change in orders explains at the prior basket size, and
    ``basket_effect`` the rest.  Each order counts once in every dimension, in a single aggregation.
    """
    kept = fct_orders.where(is_kept("status"))
    first = kept.groupBy("user_id").agg(F.min("order_date").alias("first_date"))
    orders = (
        win.tag(kept.select("user_id", "order_date", "order_revenue", "channel", "device"), "order_date")
        .join(first, "user_id", "left")
        .join(stg_users.select("user_id", "country"), "user_id", "left")
    )
    buyer = F.when(F.col("order_date") == F.col("first_date"), "new").otherwise("returning")
    groups = F.array(*[
        F.struct(F.lit(name).alias("dimension"), value.alias("value"))
        for name, value in (
            ("channel", F.col("channel")), ("device", F.col("device")), ("country", F.col("country")), ("buyer", buyer)
        )
    ])
    sums = orders.select("order_revenue", "_days_back", F.inline(groups)).groupBy("dimension", "value").agg(*[
        measure.alias(f"{name}_{period}")
        for period, inside in (("current", win.current), ("prior", win.prior))
        for name, measure in (
            ("orders", F.count_if(inside)),
            ("revenue", F.coalesce(F.sum(F.when(inside, F.col("order_revenue"))), F.lit(0.0))),
        )
    ])
    now, then = F.col("orders_current"), F.col("orders_prior")
    volume = F.when(then == 0, F.col("revenue_current")).otherwise((now - then) * F.col("revenue_prior") / then)
    rest = F.col("revenue_current") - F.col("revenue_prior") - F.col("volume_effect")
    return sums.select(
        "dimension", "value", "orders_current", "orders_prior", "revenue_current", "revenue_prior",
        volume.alias("volume_effect"),
    ).withColumn("basket_effect", F.when((now == 0) | (then == 0), 0.0).otherwise(rest))


CARD_COLUMNS = ("label", "value", "delta_abs", "delta_pct", "format")

DAILY_COLUMNS = (
    "metric_date",
    "sessions",
    "orders",
    "revenue",
    "margin",
    "avg_order_value",
    "conversion_rate",
    "items_sold",
    "cancelled_orders",
)


def health_daily(daily_kpis: DataFrame, win: Windows) -> DataFrame:
    """Daily KPI rows of both windows (prior start to as_of)."""
    return win.tag(daily_kpis, "metric_date").select(*DAILY_COLUMNS)


def health_by_channel(fct_orders: DataFrame, win: Windows) -> DataFrame:
    """Kept orders of the current window per channel: count, revenue, mean order value."""
    return (
        win.tag(fct_orders.filter(is_kept("status")), "order_date", "current")
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_revenue").alias("revenue"),
            F.avg("order_revenue").alias("avg_order_value"),
        )
    )


def health_by_category(stg_order_items: DataFrame, win: Windows) -> DataFrame:
    """Kept lines of the current window per category: revenue, margin, units."""
    return (
        win.tag(stg_order_items.filter(is_kept("status")), "item_date", "current")
        .groupBy("category")
        .agg(
            F.sum("sale_price").alias("revenue"),
            F.sum(F.col("sale_price") - F.col("cost")).alias("margin"),
            F.count(F.lit(1)).alias("units"),
        )
    )


def daily_rolling(daily_kpis: DataFrame) -> DataFrame:
    """Trailing 7- and 28-calendar-day sums per daily-KPI date.

    The frame is one row per calendar day, so its size is bounded by the
    time span, not by data volume; the range window orders days by number.
    """
    day = F.unix_date("metric_date")
    w7 = Window.orderBy(day).rangeBetween(-6, 0)
    w28 = Window.orderBy(day).rangeBetween(-27, 0)
    sessions_7 = F.sum("sessions").over(w7)
    return daily_kpis.select(
        "metric_date",
        F.sum("revenue").over(w7).alias("revenue_7d"),
        F.sum("orders").over(w7).alias("orders_7d"),
        sessions_7.alias("sessions_7d"),
        F.sum("revenue").over(w28).alias("revenue_28d"),
        F.sum("orders").over(w28).alias("orders_28d"),
        F.sum("sessions").over(w28).alias("sessions_28d"),
        ratio(F.sum("purchase_sessions").over(w7), sessions_7).alias("conversion_7d"),
    )


def _both_periods(df: DataFrame, spark: SparkSession) -> DataFrame:
    labels = spark.createDataFrame([("current",), ("prior",)], "period string")
    return labels.join(df, "period", "left")


def cancel_rate_documented(stg_orders: DataFrame, win: Windows) -> DataFrame:
    """Lost orders over kept orders per window (null-status orders are neither)."""
    counts = (
        win.tag(stg_orders, "order_date")
        .groupBy(win.period.alias("period"))
        .agg(
            F.count(F.when(is_lost("status"), 1)).alias("lost_orders"),
            F.count(F.when(is_kept("status"), 1)).alias("kept_orders"),
        )
    )
    zero = F.lit(0).cast("bigint")
    lost, kept = F.coalesce("lost_orders", zero), F.coalesce("kept_orders", zero)
    return _both_periods(counts, stg_orders.sparkSession).select(
        "period",
        lost.alias("lost_orders"),
        kept.alias("kept_orders"),
        (lost / F.greatest(kept, F.lit(1))).cast("double").alias("cancel_rate"),
    )


def conversion_pooled_documented(daily_kpis: DataFrame, win: Windows) -> DataFrame:
    """Purchase sessions over sessions, pooled over each window."""
    sums = (
        win.tag(daily_kpis, "metric_date")
        .groupBy(win.period.alias("period"))
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("purchase_sessions").alias("purchase_sessions"),
        )
    )
    zero = F.lit(0).cast("bigint")
    sessions = F.coalesce("sessions", zero)
    purchases = F.coalesce("purchase_sessions", zero)
    return _both_periods(sums, daily_kpis.sparkSession).select(
        "period",
        sessions.alias("sessions"),
        purchases.alias("purchase_sessions"),
        ratio(purchases, sessions).alias("conversion_rate"),
    )


def category_share(by_category: DataFrame) -> DataFrame:
    """Each category's share of current-window revenue (one row per category: tiny)."""
    total = F.sum("revenue").over(Window.partitionBy())
    return by_category.select("category", "revenue", ratio("revenue", total).alias("share"))


def peak_day(daily: DataFrame) -> DataFrame:
    """Day with the largest revenue, earliest date on ties; no row when empty."""
    best = F.max_by(
        F.struct("metric_date", "revenue"),
        F.struct(F.col("revenue"), F.negative(F.unix_date("metric_date"))),
    )
    return (
        daily.agg(best.alias("best"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 0)
        .select("best.metric_date", "best.revenue")
    )


def top_days(daily: DataFrame, k: int = 7) -> DataFrame:
    """The k highest-revenue days (earlier dates win ties), newest first, flagged against the median."""
    median = daily.select(F.median("revenue")).scalar()
    ranked = Window.orderBy(F.col("revenue").desc(), F.col("metric_date").asc())
    return (
        daily.select("metric_date", "revenue", F.row_number().over(ranked).alias("rn"))
        .filter(F.col("rn") <= k)
        .select("metric_date", "revenue", (F.col("revenue") >= median).alias("above_median"))
        .orderBy(F.col("metric_date").desc())
    )


def conversion_gauge(cards: DataFrame) -> DataFrame:
    """Gauge fill of the current conversion card against the target (one row)."""
    conv = cards.filter(F.col("label") == "Conversion Rate").select(
        F.col("value").alias("conversion_rate")
    )
    fill = F.least(F.lit(100.0) * F.col("conversion_rate") / F.lit(CONVERSION_TARGET_PCT), F.lit(1.0))
    return conv.select("conversion_rate", F.coalesce(fill, F.lit(0.0)).alias("gauge_fill"))


def kpi_card_display(cards: DataFrame) -> DataFrame:
    """Display text per card: '$12,345', '4.37%' or '12,345' (halves round to even)."""
    v = F.col("value")
    whole = F.format_number(F.bround(v, 0), 0)
    display = (
        F.when(F.col("format") == "currency", F.concat(F.lit("$"), whole))
        .when(
            F.col("format") == "percent",
            F.when(v.isNotNull(), F.format_string("%.2f%%", F.bround(v * 100, 2))),
        )
        .otherwise(whole)
    )
    return cards.select("label", "format", display.alias("display"))


def health_report(
    wh: Warehouse,
    window_days: int = DEFAULT_WINDOW_DAYS,
    out_dir: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Write daily slice, channel and category mix and the cards; return cards with as_of.

    The daily slice is written first and the cards are computed from it (it
    holds exactly the two windows), so the daily KPIs are computed once.
    ``as_of`` is the last day of the current window, by default the latest one.
    """
    win = windows_for(wh, window_days, as_of)
    daily = write_table(health_daily(wh.daily_kpis, win), "kpi_daily", out_dir)
    if as_of is None:
        bounds = daily.agg(F.max("metric_date").alias("as_of"))
        local = Windows(bounds, window_days, bounds.first()["as_of"])
    else:
        bounds, local = win.bounds, win
    write_table(health_by_channel(wh.fct_orders, local), "kpi_channel", out_dir)
    write_table(health_by_category(wh.stg_order_items, local), "kpi_category", out_dir)
    cards = (
        health_cards(daily, local)
        .crossJoin(bounds)
        .select("as_of", F.lit(window_days).alias("window_days"), *CARD_COLUMNS)
    )
    return write_table(cards, "kpi_cards", out_dir)


# Query entry points: each takes a session and the folder of raw tables.
def health_cards_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    return health_cards(wh.daily_kpis, windows_for(wh))


def health_daily_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    return health_daily(wh.daily_kpis, windows_for(wh))


def health_by_channel_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    return health_by_channel(wh.fct_orders, windows_for(wh))


def health_by_category_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    return health_by_category(wh.stg_order_items, windows_for(wh))


def daily_rolling_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return daily_rolling(Warehouse.from_raw_dir(spark, raw_dir).daily_kpis)


def cancel_rate_documented_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    return cancel_rate_documented(wh.stg_orders, windows_for(wh))


def conversion_pooled_documented_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    return conversion_pooled_documented(wh.daily_kpis, windows_for(wh))


def category_share_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return category_share(health_by_category_query(spark, raw_dir))


def peak_day_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return peak_day(health_daily_query(spark, raw_dir))


def top_days_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_days(health_daily_query(spark, raw_dir))


def conversion_gauge_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return conversion_gauge(health_cards_query(spark, raw_dir))


def kpi_card_display_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpi_card_display(health_cards_query(spark, raw_dir))


def health_report_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = run_root(spark, "health", raw_dir, out_dir)
    return health_report(Warehouse.from_raw_dir(spark, raw_dir), out_dir=out_dir)


def revenue_drivers_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    return revenue_drivers(wh.fct_orders, wh.stg_users, windows_for(wh))


def health_history_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cards of every day."""
    cards = health_history(Warehouse.from_raw_dir(spark, raw_dir).daily_kpis)
    return write_table(cards, "kpi_history", run_root(spark, "health-history", raw_dir, out_dir))
