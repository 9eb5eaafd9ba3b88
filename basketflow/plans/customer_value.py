"""What each customer will probably spend in the coming quarter."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.columns import is_kept
from basketflow.plans import churn
from basketflow.plans.warehouse import Warehouse
from basketflow.session import materialise, run_root
from basketflow.sources import write_table

HORIZON_DAYS = 90
MISSING = -1.0  # trees can split it off


@dataclass(frozen=True)
class ForestParams:
    trees: int = 60
    max_depth: int = 7
    min_leaf: int = 10
    seed: int = churn.SEED
    # Rows are sampled within partitions, so their number is part of the model.
    partitions: int = 8


def spend_between(fct_orders: DataFrame, after: dt.date, until: dt.date) -> DataFrame:
    """Revenue of each customer's kept orders dated after ``after`` and up to ``until``."""
    dated = (F.col("order_date") > F.lit(after)) & (F.col("order_date") <= F.lit(until))
    spent = fct_orders.where(is_kept("status") & dated).groupBy("user_id")
    return spent.agg(F.coalesce(F.sum("order_revenue"), F.lit(0.0)).alias("spend"))


def _inputs(features: DataFrame) -> DataFrame:
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in churn.NUMERIC_FEATURES]
    return features.select("user_id", *numbers, *churn.CATEGORICAL_FEATURES)


def _with_spend(rows: DataFrame, spend: DataFrame, name: str) -> DataFrame:
    return rows.join(spend, "user_id", "left").withColumn(name, F.coalesce("spend", F.lit(0.0))).drop("spend")


def expected_spend(wh: Warehouse, as_of: dt.date, params: ForestParams = ForestParams()) -> DataFrame:
    """Forecast of each customer's mean spend in the ``HORIZON_DAYS`` after ``as_of``, from orders up to then only.

    A forest learns the last such period's spend from the features at its
    start.  It averages past spends, so forecasts are never negative and add up
    to about what customers spend together.  Raises ``ValueError`` if no
    customer had ordered by then.
    """
    start = as_of - dt.timedelta(days=HORIZON_DAYS)
    learned = _inputs(churn.features_for(wh, start, inactivity_days=0))
    learned = _with_spend(learned, spend_between(wh.fct_orders, start, as_of), "label")
    learned = materialise(learned.repartition(params.partitions, "user_id").sortWithinPartitions("user_id"))
    if learned.isEmpty():
        raise ValueError(f"nothing to learn from: no customer had a kept order by {start}")
    groups = churn.CATEGORICAL_FEATURES
    codes, flags = [f"{c}_code" for c in groups], [f"{c}_flags" for c in groups]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(groups), outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=codes, outputCols=flags),
        VectorAssembler(inputCols=[*churn.NUMERIC_FEATURES, *flags], outputCol="features"),
        RandomForestRegressor(
            numTrees=params.trees, maxDepth=params.max_depth, minInstancesPerNode=params.min_leaf, seed=params.seed
        ),
    ]).fit(learned)
    today = _inputs(churn.features_for(wh, as_of, inactivity_days=0))
    return model.transform(today).select("user_id", F.col("prediction").alias("expected_spend"))


# Query entry points: each takes a session and the folder of raw tables.
def customer_value_job(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, params: ForestParams = ForestParams()
) -> DataFrame:
    """Write the coming quarter's expected spend, and a trial: the past quarter's forecast beside what was spent."""
    out_dir = run_root(spark, "customer-value", raw_dir, out_dir)
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    today: dt.date = wh.stg_orders.agg(F.max("order_date")).first()[0]
    if today is None:
        raise ValueError("nothing to learn from: there are no orders")
    before = today - dt.timedelta(days=HORIZON_DAYS)
    recent = materialise(spend_between(wh.fct_orders, before, today))
    values = _with_spend(expected_spend(wh, today, params), recent, "recent_spend")
    values = write_table(values, "customer_value", out_dir)
    trial = _with_spend(expected_spend(wh, before, params), recent, "actual_spend")
    write_table(trial, "customer_value_trial", out_dir)
    return values
