"""People as search documents of their own, from the film documents that list them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.session import materialize


def person_documents(people: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per named person: the films that list them by role, those films' genres and their mean rating.

    `docs` are valid film documents. Each film counts once for a person, whatever their roles in it; unrated films do not enter the mean.
    """
    ids = {role: F.transform(role, lambda e: e["id"]) for role in ("directors", "actors", "writers")}
    listed = docs.select("imdb_rating", "genres_names", *[column.alias(role) for role, column in ids.items()])
    # One row per film and person, made within the film's row.
    credits = materialize(listed.select("*", F.explode(F.array_union(F.array_union("directors", "actors"), "writers")).alias("person_id"))
                          .select("person_id", "imdb_rating", "genres_names", *[
                              F.array_contains(role, F.col("person_id")).cast("long").alias(role) for role in ids]))
    counts = credits.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("films"), F.sum("directors").alias("directed"), F.sum("actors").alias("acted"),
        F.sum("writers").alias("written"), F.avg("imdb_rating").alias("mean_rating"))
    genres = credits.select("person_id", F.explode("genres_names").alias("genre")).distinct().groupBy(
        "person_id").agg(F.array_sort(F.collect_list("genre")).alias("genres_names"))
    known = people.where(F.col("full_name").isNotNull()).select("id", F.col("full_name").alias("name"), F.col("id").alias("person_id"))
    return known.join(counts, "person_id", "left").join(genres, "person_id", "left").select(
        "id", "name", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("films", "directed", "acted", "written")],
        F.coalesce("genres_names", F.array().cast("array<string>")).alias("genres_names"), "mean_rating")
