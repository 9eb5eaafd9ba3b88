"""The corpus pipeline on a small folder (all texts are made up for the tests)."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

WORDS = [f"word{i}" for i in range(400)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Clean texts, copies, a leaked item, toxic texts and odd rows, with columns that clash."""
    rng = random.Random(9)
    item = " ".join(rng.choice(WORDS) for _ in range(30))

    def text(*more: str) -> str:
        return " ".join([*(rng.choice(WORDS) for _ in range(40)), *more]) + "."

    rows = [(i, text()) for i in range(300)]
    rows += [(i, text() + " You are a vile grobnik.") for i in range(300, 400)]  # a made-up slur
    rows += [(500, rows[3][1]), (501, rows[3][1]), (502, text(item)), (503, None), (504, ""), (505, "tiny")]
    rows += [(506, " ".join(rng.choice(WORDS) for _ in range(200_000)))]
    docs = spark.createDataFrame([*rows, rows[5], rows[5]], "doc_id long, text string").withColumns(
        {"source": F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 3)), "lang": F.lit("en"),
         "shard": F.lit("x"), "slot": F.lit(1), "size": F.lit("y"), "score": F.lit(None).cast("int")}
    )
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    docs.limit(0).write.parquet(f"{path}/none/documents.parquet")
    labels = spark.createDataFrame([(i, int(300 <= i < 400)) for i in range(400)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    for root in (path, f"{path}/none"):
        labels.write.parquet(f"{root}/labels.parquet")
        items.write.parquet(f"{root}/benchmark.parquet")
    return path


def test_stages_take_out_what_they_name_and_keep_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        left[name] = sorted(r["doc_id"] for r in docs.select("doc_id").collect())
    clean = [*range(300), 500, 501, 502, 503, 504, 505, 506]
    assert left["remove toxic documents"] == sorted([*clean, 5, 5])
    assert left["remove near duplicates"] == sorted({*clean} - {500, 501})
    assert left["remove benchmark leaks"] == sorted({*clean} - {500, 501, 502})


def test_all_stages_together(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns[-2:] == ["shard", "slot"] and len(set(out.columns)) == len(out.columns)
    rows = out.select("doc_id", "shard", "slot").collect()
    assert {r["doc_id"] for r in rows} <= {*range(300), 503, 504, 505, 506}
    places = sorted((r["shard"], r["slot"]) for r in rows)
    assert all(slot == (before[1] + 1 if before[0] == shard else 0) for before, (shard, slot) in zip([(-1, 0), *places], places))


def test_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0
