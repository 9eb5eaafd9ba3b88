"""The operators applied to the corpus tables below a folder.

Each function takes a session and a folder with one Parquet table for each of
documents, embeddings, pages, conversations, benchmark and labels, and returns
one row per document, vector, page, message, leak or search result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.centroids import cluster_vectors
from basketflow.llm.chat_format import format_chats
from basketflow.llm.decontamination import find_leaks
from basketflow.llm.main_text import extract_main_text
from basketflow.llm.mixing import mix_sources, word_count
from basketflow.llm.near_duplicates import near_duplicate_groups
from basketflow.llm.personal_data import BASE_KINDS, find_personal_data
from basketflow.llm.quality_rules import judge_quality
from basketflow.llm.sharding import shard_of, write_shards
from basketflow.llm.storage import Workspace
from basketflow.llm.toxicity import score_toxicity, train_toxicity
from basketflow.llm.vector_search import search_vectors
from basketflow.llm.warc import RECORD_PREFIX, read_warc, write_warc

SHARDS = 40
TOXIC_SCORE = 0.3


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    found = extract_main_text(_read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to shuffled shards and read back: place, size and checksum of each.

    ``grown_shard`` is the shard that a document would have with one shard more.
    """
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    written = write_shards(documents, Workspace(spark).path("shards"), shards=SHARDS)
    text = F.coalesce("record.text", F.lit(""))
    return written.select(
        "record.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        shard_of(F.col("record.doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with repaired roles, as rendered pieces in order."""
    return format_chats(_read(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document, with sources weighing 1, 2, 3 in turn."""
    documents = _read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(documents).select(
        "record.doc_id",
        "record.size",
        "source_size",
        "target",
        (F.col("record.size") * F.col("copies")).alias("taken"),
        "copies",
        "rate",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the rules' verdict for every document."""
    return judge_quality(_read(spark, folder, "documents").select("doc_id", "text", "lang"), lang_col="lang").select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back: payload and type of each record."""
    path = Workspace(spark).path("archive")
    write_warc(_read(spark, folder, "pages"), path)

    def page(record: str) -> Column:
        return F.regexp_replace(record, f"^{RECORD_PREFIX}", "").cast("long")

    return read_warc(spark, path, keep_payload=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the ids is held out from training."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_toxicity(documents, _read(spark, folder, "labels").where(~held_out))
    return score_toxicity(documents, model).select(
        "document.doc_id", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "offending"
    ).select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""

    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(_read(spark, folder, "documents")).select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(places("fixed").cast("binary"), 256).alias("base_sha256"),
        places("spans").alias("spans"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 85 % of shingles of four words in common."""
    return near_duplicate_groups(_read(spark, folder, "documents"), shingle_words=4, similarity=(85, 100))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 components, with the spread and a digest of its centroid."""
    members, centroids = cluster_vectors(_read(spark, folder, "embeddings"))
    digests = spark.createDataFrame(
        [(number, ",".join(map(str, values))) for number, values in enumerate(centroids)], "cluster int, centroid string"
    ).withColumn("centroid_sha256", F.sha2(F.col("centroid").cast("binary"), 256))
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = F.sum("cluster_inertia").over(Window.partitionBy())  # one row for each cluster
    totals = inertia.withColumn("inertia", whole).join(digests, "cluster")
    return members.join(F.broadcast(totals), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every 50th id, among all vectors."""
    vectors = _read(spark, folder, "embeddings")
    return search_vectors(vectors, vectors.where("vec_id % 50 = 0"))
