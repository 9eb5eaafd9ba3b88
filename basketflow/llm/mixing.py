"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of times that the mix takes
it.  Among all rates that give every source its target size, those closest to
one (in relative entropy) are wanted.  They are exponentially tilted,
``exp(multiplier of the source * size)`` up to a highest rate, and the
multipliers solve a convex problem whose Newton steps need only sums over the
documents.  Rates depend on source and size alone, so the sums run over one
row for each pair of these.

Rates are rounded to copies along the documents in order of size, carrying
the rest on.  A source then misses its target by about the size of its
longest document at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.storage import Workspace
from basketflow.operators.ranking import with_row_number

WHITE_SPACE = " \t\n\x0b\f\r"
MAX_STEPS = 60
TOLERANCE = 1e-9
PHASES = 32


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.size(F.split(trimmed, r"[\x20\x09-\x0D]+")).cast("long")
    return F.when(F.length(trimmed) > 0, words).otherwise(F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Columns ``source``, ``source_size``, ``target`` from rows ``source``, ``size``, ``n``.

    Sources in code point order, null last, have the given weights in turn and
    share the size of all.  No target is above ``max_copies`` times its
    source's size; what is above goes to the others by weight, until none is.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    name = F.col("source").asc_nulls_last()
    turn = (F.row_number().over(Window.orderBy(name)) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.get(F.array([F.lit(float(w)) for w in weights]), turn))
    # Sources reach their limit in order of limit by weight.  What the others get by
    # weight rises with each source that is at its limit, and falls after the last one.
    limit = F.col("source_size") * max_copies
    order = Window.orderBy(limit / F.col("weight"), name)
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    every = Window.partitionBy()
    levels = weighed.withColumn("level", (F.sum("source_size").over(every) - full) / open_weight)
    share = F.max("level").over(every) * F.col("weight")
    return levels.select("source", "source_size", F.least(limit.cast("double"), share).alias("target"))


def _multipliers(sizes: DataFrame, targets: DataFrame, max_copies: int, work: Workspace) -> DataFrame:
    """Columns ``source_id``, ``multiplier``: Newton steps, halving the bounds where a step leaves them."""
    top = math.log(max_copies)
    share = F.col("target") / F.col("source_size")
    least = sizes.groupBy("source_id").agg(F.min("size").alias("least"))
    state = targets.join(least, "source_id").select(
        "source_id",
        "target",
        (F.least(F.log(share), F.lit(0.0)) / F.col("least")).alias("low"),
        (F.lit(top) / F.col("least")).alias("high"),
        F.when(share >= max_copies, F.lit(top) / F.col("least")).otherwise(F.lit(0.0)).alias("multiplier"),
    )
    state = work.store(state, "multipliers-0")
    for step in range(1, MAX_STEPS + 1):
        tilt = F.col("multiplier") * F.col("size")
        words = F.col("n") * F.col("size") * F.exp(F.least(tilt, F.lit(top)))
        sums = (
            sizes.join(state, "source_id")
            .groupBy("source_id", "target", "low", "high", "multiplier")
            .agg(
                F.sum(words).alias("words"),
                F.sum(F.when(tilt < top, words * F.col("size")).otherwise(0.0)).alias("slope"),
            )
        )
        above = F.col("words") > F.col("target")
        bounded = sums.withColumns({
            "low": F.when(above, F.col("low")).otherwise(F.col("multiplier")),
            "high": F.when(above, F.col("multiplier")).otherwise(F.col("high")),
            "missed": F.abs(F.col("words") / F.col("target") - 1),
            "newton": F.col("multiplier")
            + F.log(F.col("target") / F.col("words")) * F.col("words") / F.nullif(F.col("slope"), F.lit(0.0)),
        })
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        following = (
            F.when(F.col("missed") < TOLERANCE, F.col("multiplier"))
            .when(inside, F.col("newton"))
            .otherwise((F.col("low") + F.col("high")) / 2)
        )
        state = work.store(
            bounded.select("source_id", "target", "low", "high", following.alias("multiplier"), "missed"),
            f"multipliers-{step}",
        )
        work.drop(f"multipliers-{step - 1}")
        if (state.agg(F.max("missed")).first()[0] or 0.0) < TOLERANCE:
            break
    return state.select("source_id", "multiplier")


def mix_sources(
    records: DataFrame,
    source_col: str = "source",
    size_col: str = "size",
    key_col: str = "doc_id",
    weights: tuple[float, ...] = (1, 2, 3),
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Columns ``record`` (the input row), ``source_size``, ``target``, ``rate`` and ``copies``.

    ``size_col`` is what the targets count, for instance words.  Records of
    size 0 or null add nothing and are taken once.  A null source is a source
    like others.  Repeated rows are rounded one by one.  The same records and
    seed give the same copies.  The input's own columns stay inside
    ``record``, whatever their names.
    """
    work = Workspace(records.sparkSession)
    rows = records.select(
        F.col(source_col).alias("source"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key_col)).alias("draw"),
        F.struct("*").alias("record"),
    )
    sizes = work.store(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    numbered = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    targets = work.store(source_targets(sizes, weights, max_copies).withColumn("source_id", numbered), "targets")
    by_source = F.col("d.source").eqNullSafe(F.col("t.source"))
    counted = sizes.where("size > 0").alias("d").join(targets.alias("t"), by_source).select("source_id", "size", "n")
    counted = work.store(counted, "counted")
    solved = targets.join(_multipliers(counted, targets, max_copies, work), "source_id", "left")

    tilt = F.col("multiplier") * F.col("size")
    rate = F.when(F.col("size") == 0, 1.0).when(tilt >= math.log(max_copies), float(max_copies)).otherwise(F.exp(tilt))
    # The sum of the rates of a source's smaller records, and the place of the first record of each size.
    smaller = Window.partitionBy("source_id").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        counted.join(solved, "source_id")
        .withColumn("before", F.coalesce(F.sum(F.col("n") * rate).over(smaller), F.lit(0.0)))
        .select("source", "size", "source_size", "target", rate.alias("rate"), "before")
    )
    empty = sizes.where("size = 0").alias("d").join(targets.alias("t"), by_source)
    cells = cells.unionByName(
        empty.select("d.source", "size", "source_size", "target", F.lit(1.0).alias("rate"), F.lit(0.0).alias("before"))
    )
    order = [F.col("source"), F.col("size"), F.col("draw")]
    placed = with_row_number(rows, order, "place")
    firsts = placed.groupBy("source", "size").agg(F.min("place").alias("first")).alias("f")
    same = F.col("c.source").eqNullSafe(F.col("f.source")) & (F.col("c.size") == F.col("f.size"))
    cells = work.store(cells.alias("c").join(firsts, same).select("c.*", "first"), "cells")

    same = F.col("p.source").eqNullSafe(F.col("c.source")) & (F.col("p.size") == F.col("c.size"))
    joined = placed.alias("p").join(cells.alias("c"), same)
    carried = F.col("before") + (F.col("place") - F.col("first")) * F.col("rate")

    def copies(phase: Column) -> Column:
        taken = F.floor(carried + F.col("rate") + phase) - F.floor(carried + phase)
        return F.least(taken, F.lit(max_copies)).cast("int")

    # Of some fractions to start from, each source has the one that ends closest to its target.
    phases = [(i + 0.5) / PHASES for i in range(PHASES)]
    sums = [F.sum(F.col("p.size") * copies(F.lit(x))).alias(f"taken{i}") for i, x in enumerate(phases)]
    missed = F.array([F.struct(F.abs(F.col(f"taken{i}") - F.col("target")), F.lit(x)) for i, x in enumerate(phases)])
    best = joined.groupBy("p.source", "target").agg(*sums)
    best = work.store(best.select("source", F.array_min(missed)["col2"].alias("phase")), "phases")
    return joined.join(best.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source"))).select(
        "record", "source_size", "target", "rate", copies(F.col("phase")).alias("copies")
    )
