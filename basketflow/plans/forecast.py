"""Demand forecast: weekly revenue per category, three forecasters, walk-forward
backtest, model choice and a 12-week forecast with a 95 % interval.

Series positions count rows (missing weeks are skipped, not filled), as the
models consume them.  The weekly table has one row per category and week,
so every window here is partitioned by category and bounded by the number of
weeks; nothing grows with order volume.

Backtest folds: fold i = 1..3 trains on the first ``n - 12 i`` rows (used when
that exceeds 26) and scores the next 12; fold 0 is the final fit on all rows.
All forecasters emit rows (category, fold, step, yhat).
"""

from __future__ import annotations

import logging
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.operators.holt_winters import SEASON, forecast_groups
from basketflow.plans.warehouse import Warehouse
from basketflow.session import materialise, run_root
from basketflow.sources.raw import input_version
from basketflow.sources import write_table

logger = logging.getLogger(__name__)

HORIZON = 12
MIN_HISTORY = 26
FOLDS = 3
FOLD_SIZE = max(4, HORIZON)
LAGS = (1, 2, 4, 8, 13, 26, 52)
INTERVAL_Z = 1.96
# Forecasters in tie-break order; the first is the default choice.
MODELS = ("seasonal_naive", "holt_winters", "xgboost")

FEATURE_COLUMNS = (
    "week_of_year",
    "month",
    "quarter",
    "t",
    *[f"lag_{k}" for k in LAGS],
    "roll4_mean",
    "roll8_mean",
    "roll4_std",
)


def series(weekly_category: DataFrame) -> DataFrame:
    """Per category: week_start, y, units_sold, position t, row count n, last week."""
    ordered = Window.partitionBy("category").orderBy("week_start")
    whole = Window.partitionBy("category")
    return weekly_category.select(
        "category",
        "week_start",
        F.col("revenue").alias("y"),
        "units_sold",
        (F.row_number().over(ordered) - 1).cast("int").alias("t"),
        F.count(F.lit(1)).over(whole).alias("n"),
        F.max("week_start").over(whole).alias("last_week"),
    )


def _fold_count(weeks: Column) -> Column:
    return sum(F.when(weeks - FOLD_SIZE * i > MIN_HISTORY, 1).otherwise(0) for i in range(1, FOLDS + 1))


def forecast_eligibility(weekly_category: DataFrame) -> DataFrame:
    """Per category: weeks of history, eligibility (>= 26) and backtest folds available."""
    per = weekly_category.groupBy("category").agg(
        F.count(F.lit(1)).alias("weeks"), F.max("week_start").alias("last_week")
    )
    return per.select(
        "category",
        "weeks",
        (F.col("weeks") >= MIN_HISTORY).alias("eligible"),
        _fold_count(F.col("weeks")).cast("int").alias("folds_used"),
        "last_week",
    )


def fold_plan(s: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """(category, fold, split, last_train_week) for eligible categories; fold 0 = all rows.

    Backtest folds are as long as the horizon, four weeks at least.
    """
    fold_size = max(4, horizon)
    cats = s.filter(F.col("n") >= MIN_HISTORY).groupBy("category").agg(F.first("n").alias("n"))
    fold_ids = F.explode(F.sequence(F.lit(0), F.lit(FOLDS))).alias("fold")
    folds = (
        cats.select("category", "n", fold_ids)
        .withColumn(
            "split",
            F.when(F.col("fold") == 0, F.col("n")).otherwise(F.col("n") - fold_size * F.col("fold")),
        )
        .filter((F.col("fold") == 0) | (F.col("split") > MIN_HISTORY))
    )
    ends = s.select("category", F.col("t").alias("_t"), F.col("week_start").alias("last_train_week"))
    return (
        folds.join(ends, (folds.category == ends.category) & (ends._t == folds.split - 1))
        .select(folds.category, "fold", F.col("split").cast("int").alias("split"), "last_train_week")
    )


def _with_steps(plan: DataFrame, horizon: int) -> DataFrame:
    return plan.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))


def naive_forecasts(
    s: DataFrame, plan: DataFrame, documented: bool = False, horizon: int = HORIZON
) -> DataFrame:
    """Seasonal naive on each fold's training rows.

    With m training rows and m >= 52, step s of a horizon of h takes the row at
    position m - h - 52 + s - 1 (``documented``: m - 52 + s - 1, the same week a
    year earlier); with fewer rows it repeats the last h rows (m - h + s - 1).
    """
    m, step = F.col("split"), F.col("step")
    yearly = (m - 52 + step - 1) if documented else (m - horizon - 52 + step - 1)
    pos = F.when(m >= 52, yearly).otherwise(m - horizon + step - 1)
    x = _with_steps(plan, horizon).withColumn("_pos", pos)
    ys = s.select(F.col("category").alias("_c"), F.col("t").alias("_t"), F.col("y").alias("yhat"))
    return x.join(ys, (x.category == ys._c) & (x._pos == ys._t), "left").select(
        "category", "fold", "step", "yhat"
    )


def holt_winters_forecasts(s: DataFrame, plan: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Additive Holt-Winters per (category, fold) on a gap-free weekly grid of the training rows.

    The yearly season is used when the training part has at least 104 rows.
    """
    train = s.join(plan, "category").filter(F.col("t") < F.col("split"))
    spans = train.groupBy("category", "fold").agg(
        F.min("week_start").alias("first"),
        F.first("last_train_week").alias("last"),
        F.first("split").alias("split"),
    )
    grid = spans.select(
        "category",
        "fold",
        (F.col("split") >= 2 * SEASON).alias("seasonal"),
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    filled = grid.join(train.select("category", "fold", "week_start", "y"), ["category", "fold", "week_start"], "left")
    ffill = Window.partitionBy("category", "fold").orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled = filled.withColumn("y", F.last("y", ignorenulls=True).over(ffill))
    return filled.groupBy("category", "fold").applyInPandas(
        forecast_groups(horizon), "category string, fold int, step int, yhat double"
    )


def forecast_features(s: DataFrame) -> DataFrame:
    """Lag, rolling and calendar features per category-week (positions count rows)."""
    ordered = Window.partitionBy("category").orderBy("t")
    prev4 = ordered.rowsBetween(-4, -1)
    prev8 = ordered.rowsBetween(-8, -1)
    full4 = F.count("y").over(prev4) == 4
    full8 = F.count("y").over(prev8) == 8
    return s.select(
        "category",
        "week_start",
        "y",
        F.weekofyear("week_start").alias("week_of_year"),
        F.month("week_start").alias("month"),
        F.quarter("week_start").alias("quarter"),
        "t",
        *[F.lag("y", k).over(ordered).alias(f"lag_{k}") for k in LAGS],
        F.when(full4, F.avg("y").over(prev4)).alias("roll4_mean"),
        F.when(full8, F.avg("y").over(prev8)).alias("roll8_mean"),
        F.when(full4, F.stddev_samp("y").over(prev4)).alias("roll4_std"),
    )


@dataclass(frozen=True)
class TreeParams:
    trees: int = 60
    max_depth: int = 4
    learning_rate: float = 0.15
    row_subsample: float = 0.9
    feature_subsample: float = 0.9
    seed: int = 42


def _array_features(hist: str, week: Column) -> list[Column]:
    """Features of the next position from the history array (1-based element_at)."""
    h = F.col(hist)
    p = F.size(h)

    def window_slice(k: int) -> Column:
        return F.slice(h, F.greatest(p - k + 1, F.lit(1)), k)

    def mean_of(k: int) -> Column:
        return F.when(p >= k, F.aggregate(window_slice(k), F.lit(0.0), lambda a, x: a + x) / k)

    mean4 = mean_of(4)
    var4 = F.aggregate(window_slice(4), F.lit(0.0), lambda a, x: a + (x - mean4) * (x - mean4)) / 3
    return [
        F.weekofyear(week).alias("week_of_year"),
        F.month(week).alias("month"),
        F.quarter(week).alias("quarter"),
        p.alias("t"),
        *[F.when(p >= k, F.element_at(h, p - k + 1)).alias(f"lag_{k}") for k in LAGS],
        mean4.alias("roll4_mean"),
        mean_of(8).alias("roll8_mean"),
        F.when(p >= 4, F.sqrt(var4)).alias("roll4_std"),
    ]


def _tree_preprocessing(categories: DataFrame):
    indexer = StringIndexer(inputCol="category", outputCol="category_idx", handleInvalid="keep")
    encoder = OneHotEncoder(inputCol="category_idx", outputCol="category_vec", handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[*FEATURE_COLUMNS, "category_vec"], outputCol="features", handleInvalid="keep"
    )
    return Pipeline(stages=[indexer, encoder, assembler]).fit(categories)


def gbt_forecasts(
    s: DataFrame, plan: DataFrame, params: TreeParams = TreeParams(), horizon: int = HORIZON
) -> DataFrame:
    """Pooled boosted-tree regressor per fold, predicting step by step.

    One model per fold learns from every category's training rows with a
    complete feature vector (category one-hot included).  Each step builds the
    next position's features from the history array, so predictions feed the
    later lags; a position without a complete feature vector repeats the last
    value.  The folds' models are fitted concurrently.
    """
    feats = forecast_features(s).filter(
        F.greatest(*[F.col(c).isNull().cast("int") for c in FEATURE_COLUMNS]) == 0
    )
    prep = _tree_preprocessing(s.filter(F.col("n") >= MIN_HISTORY).select("category").distinct())
    train = prep.transform(feats.join(plan, "category").filter(F.col("t") < F.col("split")))
    # Row subsampling follows row order: fix it so the same seed gives the same models.
    # The training rows are categories x weeks (bounded by the calendar): one partition.
    train = materialise(
        train.select("category", "fold", "t", "features", F.col("y").alias("label"))
        .repartition(1)
        .sortWithinPartitions("fold", "category", "t")
    )
    folds = sorted(r["fold"] for r in plan.select("fold").distinct().collect())
    if not folds:
        return s.sparkSession.createDataFrame([], "category string, fold int, step int, yhat double")

    def fit(fold: int):
        rows = train.filter(F.col("fold") == fold)
        if rows.isEmpty():
            return fold, None
        model = GBTRegressor(
            maxIter=params.trees,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate,
            subsamplingRate=params.row_subsample,
            featureSubsetStrategy=str(params.feature_subsample),
            seed=params.seed,
        ).fit(rows)
        return fold, model.setPredictionCol(f"pred_{fold}").setFeaturesCol("features")

    with ThreadPoolExecutor(max_workers=max(1, len(folds))) as pool:
        models = {f: m for f, m in pool.map(fit, folds) if m is not None}

    ordered_y = F.sort_array(F.collect_list(F.struct("t", "y")))
    history = (
        s.join(plan, "category")
        .filter(F.col("t") < F.col("split"))
        .groupBy("category", "fold", "last_train_week")
        .agg(F.transform(ordered_y, lambda e: e["y"]).alias("hist"))
    )
    state = materialise(history)
    outputs = []
    for step in range(1, horizon + 1):
        week = F.date_add(F.col("last_train_week"), 7 * step)
        x = prep.transform(state.select("*", *_array_features("hist", week)))
        for fold, model in models.items():
            x = model.transform(x)
        complete = F.greatest(*[F.col(c).isNull().cast("int") for c in FEATURE_COLUMNS]) == 0
        last = F.element_at(F.col("hist"), -1)
        preds = [F.when(F.col("fold") == f, F.col(f"pred_{f}")) for f in models]
        pred = F.coalesce(*preds) if preds else F.lit(None).cast("double")
        yhat = F.coalesce(F.when(complete, pred), last)
        stepped = x.select("category", "fold", "last_train_week", "hist", yhat.alias("yhat"))
        stepped = materialise(stepped)
        outputs.append(stepped.select("category", "fold", F.lit(step).alias("step"), "yhat"))
        state = stepped.select(
            "category", "fold", "last_train_week", F.concat("hist", F.array("yhat")).alias("hist")
        )
    result = outputs[0]
    for part in outputs[1:]:
        result = result.unionByName(part)
    return materialise(result)


def fold_mape(forecasts: DataFrame, s: DataFrame, plan: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per category: backtest folds used and mean of per-fold MAPE (null-skipping).

    A fold's MAPE is the mean of |y - yhat| / |y| over test weeks with y != 0;
    null when there is no such week or one of them lacks a forecast.
    """
    tests = _with_steps(plan.filter(F.col("fold") > 0), horizon).withColumn(
        "_pos", F.col("split") + F.col("step") - 1
    )
    ys = s.select(F.col("category").alias("_c"), F.col("t").alias("_t"), "y")
    scored = (
        tests.join(ys, (tests.category == ys._c) & (tests._pos == ys._t))
        .join(forecasts, ["category", "fold", "step"], "left")
    )
    valid = F.col("y") != 0
    per_fold = scored.groupBy("category", "fold").agg(
        F.when(
            F.count(F.when(valid & F.col("yhat").isNull(), 1)) == 0,
            F.avg(F.when(valid, F.abs(F.col("y") - F.col("yhat")) / F.abs(F.col("y")))),
        ).alias("fold_mape")
    )
    cats = plan.select("category").distinct()
    summary = per_fold.groupBy("category").agg(
        F.count(F.lit(1)).cast("int").alias("folds_used"), F.avg("fold_mape").alias("mape")
    )
    return cats.join(summary, "category", "left").select(
        "category",
        F.coalesce("folds_used", F.lit(0)).alias("folds_used"),
        "mape",
    )


def forecast_interval(s: DataFrame) -> DataFrame:
    """Per eligible category: sigma of first differences (falling back to sigma of y, then 1)."""
    ordered = Window.partitionBy("category").orderBy("t")
    stats = (
        s.filter(F.col("n") >= MIN_HISTORY)
        .withColumn("d", F.col("y") - F.lag("y").over(ordered))
        .groupBy("category")
        .agg(F.stddev_samp("d").alias("sd_d"), F.stddev_samp("y").alias("sd_y"))
    )
    sigma = (
        F.when(F.col("sd_d") == 0, F.when(F.col("sd_y") == 0, F.lit(1.0)).otherwise(F.col("sd_y")))
        .otherwise(F.col("sd_d"))
    )
    return stats.select("category", sigma.alias("sigma"), (F.lit(INTERVAL_Z) * sigma).alias("half_width"))


def with_week(forecasts: DataFrame, plan: DataFrame) -> DataFrame:
    """Add week_start = the fold's last training week + 7 x step days."""
    return forecasts.join(plan.select("category", "fold", "last_train_week"), ["category", "fold"]).select(
        "category",
        "fold",
        F.col("step").cast("int").alias("step"),
        F.date_add("last_train_week", 7 * F.col("step")).alias("week_start"),
        "yhat",
    )


class Forecaster:
    """All forecasts and backtests for one weekly series table, each computed once."""

    def __init__(
        self, weekly_category: DataFrame, tree_params: TreeParams = TreeParams(), horizon: int = HORIZON
    ):
        self.weekly = weekly_category
        self.horizon = horizon
        # The weekly series is small (categories x weeks) and read by every
        # forecaster and backtest: materialise it once so later plans start
        # from it instead of re-aggregating the order lines.
        self.s = materialise(series(weekly_category))
        self.plan = materialise(fold_plan(self.s, horizon))
        self.tree_params = tree_params
        self._cache: dict[tuple[str, bool], DataFrame] = {}
        self._lock = threading.Lock()
        for category, weeks in self.s.filter(F.col("n") < MIN_HISTORY).select("category", "n").distinct().collect():
            logger.warning("%s is not forecast: %d weeks with sales, at least %d needed", category, weeks, MIN_HISTORY)

    def forecasts(self, model: str, backtest: bool) -> DataFrame:
        """The forecasts of the backtest folds, or those from all rows (fold 0)."""
        folds = self.plan.filter(F.col("fold") > 0 if backtest else F.col("fold") == 0)
        with self._lock:
            if (model, backtest) not in self._cache:
                if model == "seasonal_naive":
                    out = naive_forecasts(self.s, folds, horizon=self.horizon)
                elif model == "holt_winters":
                    out = materialise(holt_winters_forecasts(self.s, folds, self.horizon))
                elif model == "xgboost":
                    out = gbt_forecasts(self.s, folds, self.tree_params, self.horizon)
                else:
                    raise KeyError(model)
                self._cache[model, backtest] = out
            return self._cache[model, backtest]

    def final(self, model: str) -> DataFrame:
        """The forecast from all rows: category, step, week_start, yhat."""
        rows = with_week(self.forecasts(model, backtest=False), self.plan)
        return rows.select("category", "step", "week_start", "yhat")

    def backtest(self, models: tuple[str, ...] = MODELS) -> DataFrame:
        parts = [
            fold_mape(self.forecasts(m, backtest=True), self.s, self.plan, self.horizon).select(
                "category", F.lit(m).alias("model"), "folds_used", "mape"
            )
            for m in models
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def selection(self) -> DataFrame:
        """Per category: the model with the lowest mean MAPE (null skipped), seasonal naive by default."""
        order = F.array_position(F.array(*[F.lit(m) for m in MODELS]), F.col("model"))
        scored = self.backtest().withColumn("_order", order)
        best = scored.filter(F.col("mape").isNotNull()).groupBy("category").agg(
            F.min_by(F.struct("model", "mape"), F.struct("mape", "_order")).alias("best")
        )
        cats = self.plan.select("category").distinct()
        return cats.join(best, "category", "left").select(
            "category",
            F.coalesce(F.col("best.model"), F.lit(MODELS[0])).alias("model"),
            F.col("best.mape").alias("mape"),
        )

    def chosen(self) -> DataFrame:
        """The forecast of each category's chosen model."""
        chosen = self.selection().select("category", F.col("model").alias("chosen"))
        finals = [
            self.final(m).join(chosen.filter(F.col("chosen") == m), "category").withColumn("model", F.lit(m))
            for m in MODELS
        ]
        return reduce(DataFrame.unionByName, finals)

    def output(self) -> DataFrame:
        """History rows plus the forecast rows of each eligible category from its chosen model."""
        eligible = self.s.filter(F.col("n") >= MIN_HISTORY)
        history = eligible.select(
            "category",
            "week_start",
            F.lit("history").alias("kind"),
            F.col("y").alias("yhat"),
            "units_sold",
            F.lit(None).cast("double").alias("yhat_lower"),
            F.lit(None).cast("double").alias("yhat_upper"),
            F.lit(None).cast("string").alias("model"),
        )
        widths = forecast_interval(self.s)
        future = self.chosen().join(widths, "category").select(
            "category",
            "week_start",
            F.lit("forecast").alias("kind"),
            "yhat",
            F.lit(None).cast("bigint").alias("units_sold"),
            (F.col("yhat") - F.col("half_width")).alias("yhat_lower"),
            (F.col("yhat") + F.col("half_width")).alias("yhat_upper"),
            "model",
        )
        return history.unionByName(future)


_FORECASTERS: dict[tuple, Forecaster] = {}
_FORECASTERS_LOCK = threading.Lock()


def forecaster_for(spark: SparkSession, raw_dir: str) -> Forecaster:
    """One ``Forecaster`` per Spark application and state of the input files (models are fitted once)."""
    key = (spark.sparkContext.applicationId, input_version(spark, raw_dir))
    with _FORECASTERS_LOCK:
        if key not in _FORECASTERS:
            _FORECASTERS[key] = Forecaster(Warehouse.from_raw_dir(spark, raw_dir).weekly_category)
        return _FORECASTERS[key]


def weekly_grid_ffill(weekly_category: DataFrame) -> DataFrame:
    """Per category, every Monday from first to last week; gaps carry the previous revenue."""
    spans = weekly_category.groupBy("category").agg(
        F.min("week_start").alias("first"), F.max("week_start").alias("last")
    )
    grid = spans.select(
        "category", F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    joined = grid.join(
        weekly_category.select("category", "week_start", "revenue"), ["category", "week_start"], "left"
    )
    ffill = Window.partitionBy("category").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "category",
        "week_start",
        F.last("revenue", ignorenulls=True).over(ffill).alias("revenue"),
        F.col("revenue").isNull().alias("filled"),
    )


# Fixed smoothing weights of the Holt linear-trend baseline forecast.
HOLT_ALPHA = 0.5
HOLT_BETA = 0.1


def holt_linear_forecast(
    weekly_category: DataFrame, alpha: float = HOLT_ALPHA, beta: float = HOLT_BETA
) -> DataFrame:
    """Holt linear trend with fixed weights on each eligible category's gap-free weekly grid.

    The series (one array per category, bounded by its weeks) is folded with
    Spark's ``aggregate``: level and trend start at y0 and y1 - y0, then
    level = alpha y + (1 - alpha)(level + trend) and
    trend = beta (new level - level) + (1 - beta) trend; step s forecasts
    level + s trend from the last grid week.
    """
    eligible = weekly_category.groupBy("category").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") >= MIN_HISTORY
    )
    grid = weekly_grid_ffill(weekly_category).join(eligible.select("category"), "category")
    series_arr = grid.groupBy("category").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("week_start", "revenue"))), lambda p: p["revenue"]).alias("ys"),
        F.max("week_start").alias("last_week"),
    )
    ys = F.col("ys")
    start = F.struct(F.element_at(ys, 1).alias("level"), (F.element_at(ys, 2) - F.element_at(ys, 1)).alias("trend"))

    def step(state: Column, y: Column) -> Column:
        level = F.lit(alpha) * y + F.lit(1 - alpha) * (state["level"] + state["trend"])
        trend = F.lit(beta) * (level - state["level"]) + F.lit(1 - beta) * state["trend"]
        return F.struct(level.alias("level"), trend.alias("trend"))

    final = F.aggregate(F.slice(ys, 2, F.size(ys) - 1), start, step)
    return series_arr.select(
        "category",
        "last_week",
        final.alias("state"),
        F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("step"),
    ).select(
        "category",
        "step",
        F.date_add("last_week", 7 * F.col("step")).alias("week_start"),
        (F.col("state.level") + F.col("step") * F.col("state.trend")).alias("yhat"),
    )


def demand_forecast(fc: Forecaster, out_dir: str | None = None) -> DataFrame:
    """Write the forecast artifact and the per-model backtest MAPE table; return the MAPE table."""
    write_table(fc.output(), "forecast", out_dir)
    chosen = fc.selection().select("category", F.col("model").alias("chosen_model"))
    mape = fc.backtest().join(chosen, "category").withColumn(
        "chosen", F.col("model") == F.col("chosen_model")
    ).drop("chosen_model")
    return write_table(mape, "forecast_mape", out_dir)


# Query entry points: each takes a session and the folder of raw tables.
def _weekly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse.from_raw_dir(spark, raw_dir).weekly_category


def forecast_eligibility_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return forecast_eligibility(_weekly(spark, raw_dir))


def weekly_grid_ffill_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return weekly_grid_ffill(_weekly(spark, raw_dir))


def forecast_features_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return forecast_features(series(_weekly(spark, raw_dir)))


def forecast_naive_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = series(_weekly(spark, raw_dir))
    plan = fold_plan(s)
    return with_week(naive_forecasts(s, plan).filter(F.col("fold") == 0), plan).drop("fold")


def forecast_naive_documented_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = series(_weekly(spark, raw_dir))
    plan = fold_plan(s)
    rows = naive_forecasts(s, plan, documented=True).filter(F.col("fold") == 0)
    return with_week(rows, plan).drop("fold")


def forecast_backtest_naive_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = series(_weekly(spark, raw_dir))
    plan = fold_plan(s)
    return fold_mape(naive_forecasts(s, plan), s, plan)


def forecast_interval_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return forecast_interval(series(_weekly(spark, raw_dir)))


def forecast_holt_winters_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return forecaster_for(spark, raw_dir).final("holt_winters")


def forecast_gbt_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return forecaster_for(spark, raw_dir).final("xgboost")


def forecast_backtest_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return forecaster_for(spark, raw_dir).backtest()


def forecast_selection_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return forecaster_for(spark, raw_dir).selection()


def forecast_output_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return forecaster_for(spark, raw_dir).output()


def forecast_holt_linear_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return holt_linear_forecast(_weekly(spark, raw_dir))


def demand_forecast_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = run_root(spark, "forecast", raw_dir, out_dir)
    return demand_forecast(forecaster_for(spark, raw_dir), out_dir)
