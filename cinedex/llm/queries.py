"""Ready-to-run corpus jobs: each takes a session and a folder of Parquet tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm import (
    backoff_scores as backoff, decontamination, jaccard_join, language_id, license_scan, main_text, mixing,
    nearest_neighbours, quality_rules, sharding, toxicity)
from cinedex.session import materialize, new_workspace

SHARDS = 16


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(count: int) -> Column:
    """A fixed fold of each document, from 0 to count - 1."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(count))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(_read(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = _read(spark, folder, "documents").select("doc_id", "lang", "text")
    counted = materialize(quality_rules.text_statistics(docs).drop("text"))
    return quality_rules.judge(counted, _read(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *quality_rules.SIGNALS)


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable every document is to a trigram model of the whole corpus."""
    return backoff.backoff_scores(_read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    models = language_id.train(docs.where("not held_out"))
    scored = materialize(language_id.identify(docs, models))
    return language_id.accept(scored, "not held_out").select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "accepted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or slightly changed, with the item and its place."""
    return decontamination.benchmark_matches(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles, directly or through others."""
    return jaccard_join.similar_groups(_read(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its place."""
    return license_scan.scan(_read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 16 with near-equal bytes, and its position there."""
    docs = _read(spark, folder, "documents").select(
        "doc_id", sharding.text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    docs = materialize(docs)
    mapping = sharding.new_map(sharding.slot_bytes(docs, "doc_id", F.col("size")), SHARDS)
    slot_map = sharding.save_map(spark, mapping, 1, new_workspace(spark, "slot-map"))
    placed = sharding.shard_positions(sharding.assign_shards(docs, slot_map, "doc_id"), ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = materialize(_read(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count().alias("size"), mixing.text_quality().alias("quality")))
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target",
                                   (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labelled ones."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", (_fold(3) == 1).alias("held_out"))
    model = toxicity.train(docs.where("not held_out"), _read(spark, folder, "labels"))
    return toxicity.score(docs, model).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest_neighbours.nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10)
