"""The churn model at work: a trial on a past date, and the customers to write to today."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.classification import average_precision, roc_auc, score_deciles
from basketflow.plans import churn
from basketflow.plans.churn_model import ChurnModels, GbtParams, churn_models_for, fit_trees, predict_churn
from basketflow.plans.warehouse import Warehouse
from basketflow.session import materialise, run_root
from basketflow.sources import write_record, write_table

CONTACT_DECILE = 9


def out_of_time_scores(wh: Warehouse, params: GbtParams = GbtParams()) -> DataFrame:
    """Scores at the latest snapshot by a model that was trained one label window earlier.

    The trees, encodings and scaling come from features and labels as of the
    earlier date alone, so no later order reaches the training.
    """
    latest: dt.date = wh.fct_orders.agg(F.max("order_date")).first()[0]
    earlier = latest - dt.timedelta(days=churn.INACTIVITY_DAYS)
    learned = materialise(churn.features_for(wh, earlier))
    model, category_map = fit_trees(learned, params)
    scored = predict_churn(churn.features_for(wh, latest), model, category_map)
    known = learned.select("user_id", F.lit(True).alias("known"))
    return scored.join(known, "user_id", "left").select(
        "user_id", "churn_risk", "actual_churn", F.coalesce("known", F.lit(False)).alias("seen_in_training")
    )


def churn_watchlist(wh: Warehouse, models: ChurnModels) -> DataFrame:
    """Every customer's risk as of today, and whether to contact them.

    Contacts are the two highest risk deciles, once for each address: its
    customer with the highest risk, then the smallest id.
    """
    features = materialise(churn.features_for(wh, inactivity_days=0))
    scored = predict_churn(features, models.gbt, models.category_map).select("user_id", "churn_risk")
    ranked = score_deciles(scored, "churn_risk", "user_id").select("user_id", "churn_risk", "risk_decile")
    emails = wh.dim_customers.select("user_id", F.trim(F.lower("email")).alias("email"))
    rows = ranked.join(features.select("user_id", "recency_days", "frequency", "monetary"), "user_id")
    rows = rows.join(emails, "user_id")
    at_risk = rows.where((F.col("risk_decile") >= CONTACT_DECILE) & (F.col("email") != ""))
    first = F.min(F.struct((-F.col("churn_risk")).alias("risk"), "user_id"))["user_id"]
    chosen = at_risk.groupBy("email").agg(first.alias("user_id")).select("user_id", F.lit(True).alias("chosen"))
    return rows.join(chosen, "user_id", "left").select(
        "user_id", "email", "churn_risk", "risk_decile", "recency_days", "frequency", "monetary",
        F.coalesce("chosen", F.lit(False)).alias("contact"),
    )


# Query entry points: each takes a session and the folder of raw tables.
def churn_out_of_time_job(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, params: GbtParams = GbtParams()
) -> DataFrame:
    """Write the trial's scores and how well they rank those who left."""
    out_dir = run_root(spark, "churn-trial", raw_dir, out_dir)
    scores = out_of_time_scores(Warehouse.from_raw_dir(spark, raw_dir), params)
    scores = write_table(scores, "churn_trial", out_dir)
    judged = [f(scores, "actual_churn", "churn_risk", "user_id") for f in (roc_auc, average_precision)]
    write_record(judged[0].select("roc_auc").crossJoin(judged[1]), "churn_trial_metrics", out_dir)
    return scores


def churn_watchlist_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all scores and the list of customers to contact."""
    out_dir = run_root(spark, "watchlist", raw_dir, out_dir)
    rows = churn_watchlist(Warehouse.from_raw_dir(spark, raw_dir), churn_models_for(spark, raw_dir))
    rows = write_table(rows, "churn_watchlist", out_dir)
    write_table(rows.where("contact"), "reactivation_list", out_dir)
    return rows
