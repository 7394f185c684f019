"""Genre suggestions for films without genres, learned from films that have them.

A multinomial naive Bayes model over two kinds of features: analyzed terms of
title and description, and credited people. Training counts features by genre;
scoring looks up an unlabelled film's features in one row of counts per feature.
Widespread features are looked up where the film is, so that a film leaves a task
with one sum per genre, not with a row for each of its words and their genres.
Laplace smoothing keeps unseen feature/genre pairs finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.operators.joins import bounded_broadcast, lookup_join
from cinedex.operators.many_searches import by_document
from cinedex.operators.ranking import top_k_per_group
from cinedex.session import materialize

TEXT_FIELDS = ("title", "description")
# Up to so many features are broadcast with their counts; of more, those that at least so many unlabelled films hold.
FEATURE_LIMIT, WIDESPREAD = 50_000, 1_000


def film_features(docs: DataFrame, postings: DataFrame) -> DataFrame:
    """(id, labels, feature, weight): lists of a film's genre ids, its features and their weights, in one or more rows.

    Features are the terms of title and description, weighted by their counts, and each credited person.
    """
    films = docs.select("id", F.transform("genres", lambda g: g["id"]).alias("labels"), F.array_distinct(F.transform(
        F.concat("directors", "actors", "writers"), lambda e: F.concat(F.lit("p:"), e["id"]))).alias("feature"))
    people = films.withColumn("weight", F.transform("feature", lambda _: F.lit(1.0)))
    text = by_document(postings.where(F.col("field").isin(*TEXT_FIELDS)).select(
        "id", F.concat(F.lit("t:"), "term").alias("feature"), F.col("tf").cast("double").alias("weight")))
    return text.join(films.select("id", "labels"), "id").unionByName(people)


def suggest_genres(docs: DataFrame, postings: DataFrame, k: int = 3, alpha: float = 1.0) -> DataFrame:
    """(id, genre_id, genre_name, score, rank): the k most likely genres per film that has none."""
    films = materialize(film_features(docs, postings))
    features = films.select("id", "labels", F.explode(F.arrays_zip("feature", "weight")).alias("f")).select("id", "labels", "f.*")
    asked = features.where(F.size("labels") == 0).select("id", "feature", "weight")
    labels = docs.where(F.size("genres") > 0).select("id", F.explode("genres").alias("g")).select(
        "id", F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name"))
    labelled_films = labels.select("id").distinct().count()
    genres = bounded_broadcast(labels.groupBy("genre_id", "genre_name").agg(
        F.count(F.lit(1)).alias("films")).withColumn("prior", F.log(F.col("films") / F.lit(max(labelled_films, 1)))))
    pair = materialize(features.select("feature", "weight", F.explode("labels").alias("genre_id"))
                       .groupBy("feature", "genre_id").agg(F.sum("weight").alias("c")))
    vocab = features.select("feature").distinct().count()
    totals = pair.groupBy("genre_id").agg(F.sum("c").alias("total"))
    totals = bounded_broadcast(totals.withColumn("denominator", F.col("total") + F.lit(alpha * vocab)))
    # Score = prior + sum over features of weight * log((c + alpha) / denominator). The unseen part,
    # weight * log(alpha / denominator), is summed once per film and corrected by the seen pairs.
    # A film without any feature has weight 0 and gets the most common genres.
    total = F.aggregate("weight", F.lit(0.0), lambda a, w: a + w)
    film_weight = films.where(F.size("labels") == 0).groupBy("id").agg(F.coalesce(F.sum(total), F.lit(0.0)).alias("w"))
    # One row per genre on the broadcast side, bounded by the genre table.
    base = film_weight.withColumn("_j", F.lit(1)).join(
        F.broadcast(totals.join(genres, "genre_id").withColumn("_j", F.lit(1))), "_j")
    base = base.select("id", "genre_id", "genre_name",
                       (F.col("prior") + F.col("w") * F.log(F.lit(alpha) / F.col("denominator"))).alias("s0"),
                       "denominator")
    gain = F.log((F.col("c") + alpha) / F.col("denominator")) - F.log(alpha / F.col("denominator"))
    gains = pair.join(totals.select("genre_id", "denominator"), "genre_id").groupBy(F.col("feature").alias("_feature")).agg(
        F.collect_list(F.struct("genre_id", gain.alias("gain"))).alias("gains"))
    seen = (lookup_join(asked, materialize(gains), "feature", "_feature", limit=FEATURE_LIMIT, hot_rows=WIDESPREAD)
            .select("id", "weight", F.explode("gains").alias("g"))
            .groupBy("id", "g.genre_id").agg(F.sum(F.col("weight") * F.col("g.gain")).alias("s1")))
    scored = base.join(seen, ["id", "genre_id"], "left").select(
        "id", "genre_id", "genre_name", (F.col("s0") + F.coalesce("s1", F.lit(0.0))).alias("score"))
    ranked = top_k_per_group(scored, ["id"], [F.desc("score"), F.asc("genre_id")], k, name="rank")
    return ranked.select("id", "genre_id", "genre_name", "score", "rank")
