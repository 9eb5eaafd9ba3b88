"""From raw documents to shuffled training shards, in stages that are written one by one.

Toxic documents, near duplicates and documents with benchmark items go; the
rest is mixed to target weights by source and dealt into shuffled shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.decontamination import find_leaks
from basketflow.llm.mixing import mix_sources, word_count
from basketflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from basketflow.llm.queries import SHARDS, TOXIC_SCORE
from basketflow.llm.sharding import write_shards
from basketflow.llm.storage import Workspace, small_side
from basketflow.llm.toxicity import score_toxicity, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; null and empty texts score 0 and stay."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).where(F.col("score") < TOXIC_SCORE).select("document.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Null and empty texts are in no group and stay.  Of rows that are equal in all columns one stays.
    """
    groups = Workspace(spark).store(near_duplicate_groups(docs), "near-duplicates")
    return drop_near_duplicates(docs, groups)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items; null and empty texts stay."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = Workspace(spark).store(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(small_side(found), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; texts without words once."""
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = mix_sources(sized).where("copies > 0")
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return taken.select("record.doc", times).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in shuffled shards, with the shard and the place in it.

    These take the place of columns ``shard`` and ``slot`` that the documents have already.
    """
    written = write_shards(docs.drop("shard", "slot"), Workspace(spark).path("shards"), shards=SHARDS)
    return written.select("record.*", "shard", "slot")


STAGES = [
    ("remove toxic documents", remove_toxic),
    ("remove near duplicates", remove_near_duplicates),
    ("remove benchmark leaks", remove_leaks),
    ("mix sources", mix),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``; the result reads the written shards."""
    work = Workspace(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filters, (_, last) = STAGES
    for number, (_, stage) in enumerate(filters):
        docs = work.store(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            work.drop(f"stage-{number - 1}")
    out = last(spark, docs, sf_dir)
    work.drop(f"stage-{len(filters) - 1}")
    return out
