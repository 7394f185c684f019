"""Prepare the documents table for training: five stages, each a Spark job whose result is stored as Parquet.

Documents in no known language go, one document of each near-duplicate group stays, documents with benchmark items
go, sources are mixed to their target weights, and what remains is dealt to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm import decontamination, jaccard_join, language_id, mixing, sharding
from cinedex.session import materialize, new_workspace

SHARDS = 16
# Ids that may be broadcast, in rows; a longer list takes a shuffle join.
BROADCAST_IDS = 2_000_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; null and letterless texts go with the rejected ones.

    Without a single labelled text there is nothing to learn from, and all documents with text stay.
    """
    texts = docs.select("doc_id", "text", "lang", _text_key().alias("text_key"))
    if texts.where("lang is not null and text is not null").isEmpty():
        return docs.where("text is not null")
    models = language_id.train(texts)
    scored = materialize(language_id.identify(texts, models))
    return _without(docs, language_id.accept(scored).where("not accepted"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group linked by 80 % common 5-word shingles.

    Different texts stay apart even if they share an id or have none. Texts without words are in no group.
    """
    groups = jaccard_join.similar_groups(docs.select(_row_key().alias("doc_id"), "text"), n=5, percent=80)
    linked = materialize(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_key"), "component_id").distinct())
    members = linked.union(linked.select("component_id", "component_id").distinct())
    ids = docs.select(_row_key().alias("_key"), "doc_id").join(_small(members), "_key")
    ids = materialize(ids.distinct())
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"]
    kept = ids.groupBy("component_id").agg(first.alias("_key"))
    docs = _without_rows(docs, ids.join(kept, "_key", "left_anti").select("_key"))
    # What is left of a group are rows with the same id and text.
    worded = docs.where(r"text rlike '[^ \\t-\\r]'")
    repeated = materialize(worded.groupBy(_row_key().alias("_key")).count().where("count > 1").select("_key"))
    if repeated.isEmpty():
        return docs
    copies = docs.join(repeated, _row_key() == F.col("_key"), "left_semi")
    return _without_rows(docs, repeated).unionByName(copies.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.benchmark_matches(docs.select(_row_key().alias("doc_id"), "text"), items)
    return _without_rows(docs, materialize(leaks.select(F.col("doc_id").alias("_key")).distinct()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for: a row for each time a document is taken."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", mixing.word_count().alias("size"),
                       mixing.text_quality().alias("quality"))
    taken = mixing.mix(rows).where("copies > 0")
    return taken.select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their virtual slot and their shard, one of 16 with near-equal bytes."""
    mapping = sharding.new_map(sharding.slot_bytes(docs, "doc_id", sharding.text_size()), SHARDS)
    slot_map = sharding.save_map(spark, mapping, 1, new_workspace(spark, "slot-map"))
    return sharding.assign_shards(docs, slot_map, "doc_id")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing each result before the next stage reads it."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def _text_key():
    return F.xxhash64("text")


def _row_key():
    """Tells rows apart by id and text, as ids may be missing or repeated."""
    return F.xxhash64("doc_id", "text")


def _small(ids: DataFrame) -> DataFrame:
    """Broadcast the ids if they are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """docs less the rows whose key is among `dropped`."""
    return docs.join(_small(dropped), _row_key() == F.col("_key"), "left_anti")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """docs less the rows whose doc_id and text key are among `dropped`."""
    ids = materialize(dropped.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (_text_key() == F.col("_text_key"))
    return docs.join(_small(ids), same, "left_anti")
