"""Score-quality measures and score bucketing, computed from global ranks.

Every measure first ranks rows with ``with_row_number`` (distributed) and
then aggregates per distinct score, so tied scores collapse map-side and a
score shared by a third of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.ranking import with_row_number


def roc_auc(df: DataFrame, label: str, score: str, key: str) -> DataFrame:
    """One row: positives, negatives, roc_auc (tied pairs count one half).

    Mann-Whitney form: rows take ranks 1..n by score; tied scores share the
    mean of their ranks; AUC = (sum of positive ranks - P(P+1)/2) / (P N).
    """
    ranked = with_row_number(
        df.select(key, label, score), [F.col(score).asc(), F.col(key).asc()], "_r"
    )
    per_score = ranked.groupBy(score).agg(
        F.min("_r").alias("lo"),
        F.max("_r").alias("hi"),
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.count(F.lit(1)).alias("cnt"),
    )
    totals = per_score.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        (F.coalesce(F.sum("cnt"), F.lit(0)) - F.coalesce(F.sum("pos"), F.lit(0)))
        .cast("bigint")
        .alias("negatives"),
        F.sum(F.col("pos") * (F.col("lo") + F.col("hi")) / 2.0).alias("rank_sum"),
    )
    p, n = F.col("positives").cast("double"), F.col("negatives").cast("double")
    auc = F.when((p > 0) & (n > 0), (F.col("rank_sum") - p * (p + 1) / 2.0) / (p * n))
    return totals.select("positives", "negatives", auc.alias("roc_auc"))


def average_precision(df: DataFrame, label: str, score: str, key: str) -> DataFrame:
    """One row: sum over distinct scores (high to low) of precision x recall increase.

    With ranks ascending, rows scoring at least s number n - lo(s) + 1, and
    positives scoring at least s number P - lo_pos(s) + 1, where lo and lo_pos
    are the smallest ranks of score s among all rows and among positives.
    """
    base = df.select(key, label, score)
    ranked = with_row_number(base, [F.col(score).asc(), F.col(key).asc()], "_r")
    ranked_pos = with_row_number(
        base.filter(F.col(label) == 1), [F.col(score).asc(), F.col(key).asc()], "_rp"
    )
    per_score = ranked.groupBy(score).agg(
        F.min("_r").alias("lo"), F.sum(F.col(label).cast("long")).alias("pos")
    )
    per_score_pos = ranked_pos.groupBy(score).agg(F.min("_rp").alias("lo_pos"))
    totals = ranked.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("tp")
    )
    terms = (
        per_score.join(per_score_pos, score)
        .crossJoin(F.broadcast(totals))
        .select(
            (
                F.col("pos")
                * (F.col("tp") - F.col("lo_pos") + 1)
                / (F.col("n") - F.col("lo") + 1)
            ).alias("term"),
            "tp",
        )
    )
    ap = totals.crossJoin(terms.agg(F.sum("term").alias("s"))).select(
        F.when(F.col("tp") > 0, F.col("s") / F.col("tp")).alias("average_precision")
    )
    return ap


def decile_of_rank(rank: str, n: str):
    """Equal-frequency decile 1..10 from a 1-based rank among n rows (1 when n = 1)."""
    r, total = F.col(rank), F.col(n)
    return (
        F.when(total <= 1, F.lit(1))
        .otherwise(F.greatest(F.lit(1), F.ceil((r - 1) * 10 / (total - 1))))
        .cast("int")
    )


def score_deciles(df: DataFrame, score: str, key: str) -> DataFrame:
    """Rows with ``<score>`` rank ascending (ties by key) and equal-frequency decile."""
    ranked = with_row_number(df, [F.col(score).asc(), F.col(key).asc()], "risk_rank")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    return (
        ranked.crossJoin(F.broadcast(n))
        .withColumn("risk_decile", decile_of_rank("risk_rank", "_n"))
        .drop("_n")
    )


def top_k(
    df: DataFrame,
    score: str,
    key: str,
    k: int | None = None,
    share: float | None = None,
    min_k: int = 0,
) -> DataFrame:
    """Rows with the largest ``score`` (ties by smaller key).

    Either a fixed ``k`` or k = max(floor(share x n), min_k) from the row count n.
    """
    ranked = with_row_number(df, [F.col(score).desc(), F.col(key).asc()], "_rank")
    if k is not None:
        return ranked.filter(F.col("_rank") <= k).drop("_rank")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    limit = F.greatest(F.floor(F.col("_n") * F.lit(share)), F.lit(min_k))
    return (
        ranked.crossJoin(F.broadcast(n))
        .filter(F.col("_rank") <= limit)
        .drop("_rank", "_n")
    )
