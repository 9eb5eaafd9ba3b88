"""Reproducible train/test splits.

Membership follows a seeded 64-bit hash of the row key, so the same seed and
key always give the same side, whatever the partitioning or retries.  Exact
per-class test counts come from global ranks within each class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.ranking import with_row_number


class SingleClassSplitError(ValueError):
    """A side of a split holds one class only, so no classifier can be trained."""


def split_plan(df: DataFrame, label: str, test_share: float) -> DataFrame:
    """Per stratum: rows, test rows and rows in earlier strata (a few rows).

    Stratified by ``label`` when every class has at least 2 rows; otherwise
    one stratum (label -1) drawn at random.  Test rows total ceil(share x n);
    each class gets the floor or ceiling of its proportional share (largest
    remainders take the spare rows, ties to the smaller label).
    """
    classes = df.groupBy(F.col(label).alias("cls")).agg(F.count(F.lit(1)).alias("n_c"))
    everything = Window.partitionBy()
    with_totals = classes.select(
        "cls",
        "n_c",
        F.sum("n_c").over(everything).alias("n"),
        (F.min("n_c").over(everything) >= 2).alias("stratified"),
    )
    strata = with_totals.groupBy(
        F.when(F.col("stratified"), F.col("cls")).otherwise(F.lit(-1)).alias("stratum")
    ).agg(F.sum("n_c").alias("n_s"), F.first("n").alias("n"))
    t_total = F.ceil(F.col("n") * F.lit(test_share))
    exact = t_total * F.col("n_s") / F.col("n")
    base = F.floor(exact)
    alloc = strata.select(
        "stratum", "n_s", "n", t_total.alias("t_total"), base.alias("base"), (exact - base).alias("rem")
    )
    spare = F.col("t_total") - F.sum("base").over(everything)
    order = Window.orderBy(F.col("rem").desc(), F.col("stratum").asc())
    return alloc.select(
        "stratum",
        "n_s",
        (F.col("base") + F.when(F.row_number().over(order) <= spare, 1).otherwise(0))
        .cast("bigint")
        .alias("t_s"),
        (F.sum("n_s").over(Window.orderBy("stratum")) - F.col("n_s")).alias("before_s"),
    )


def stratified_split(
    df: DataFrame, label: str, key: str, test_share: float = 0.25, seed: int = 42
) -> DataFrame:
    """``df`` with column ``split`` = 'train' or 'test' (see ``split_plan``)."""
    plan = split_plan(df, label, test_share)
    is_stratified = plan.agg(F.max((F.col("stratum") >= 0).cast("int")).alias("_strat"))
    keyed = (
        df.crossJoin(F.broadcast(is_stratified))
        .withColumn(
            "stratum", F.when(F.col("_strat") == 1, F.col(label)).otherwise(F.lit(-1)).cast("long")
        )
        .withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
        .drop("_strat")
    )
    ranked = with_row_number(
        keyed, [F.col("stratum").asc(), F.col("_h").asc(), F.col(key).asc()], "_pos"
    )
    pos_in_stratum = F.col("_pos") - F.col("before_s")
    return (
        ranked.join(F.broadcast(plan.withColumn("stratum", F.col("stratum").cast("long"))), "stratum")
        .withColumn("split", F.when(pos_in_stratum <= F.col("t_s"), "test").otherwise("train"))
        .drop("_h", "_pos", "stratum", "n_s", "t_s", "before_s")
    )


def assert_two_classes(split: DataFrame, label: str) -> None:
    """Raise ``SingleClassSplitError`` naming the classes when a side holds fewer than two."""
    sides = {
        row["split"]: sorted(row["classes"])
        for row in split.groupBy("split")
        .agg(F.collect_set(F.col(label)).alias("classes"))
        .collect()
    }
    train, test = sides.get("train", []), sides.get("test", [])
    if len(train) < 2 or len(test) < 2:
        raise SingleClassSplitError(f"a model needs two values of {label!r}; training has {train}, testing has {test}")
