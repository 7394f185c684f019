"""Repair what the quality reports find in the source rows, without changing the tables themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.operators.joins import bounded_broadcast
from cinedex.operators.quality import MARKER
from cinedex.session import materialize
from cinedex.sources.tables import Catalogue

_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def clean_text(text: Column) -> Column:
    """The text without white space at its ends; null if nothing or only the placeholder is left."""
    kept = F.regexp_replace(text, _EDGE_SPACE, "")
    return F.when(~kept.isin("", MARKER), kept)


def _genre_keepers(genre: DataFrame) -> DataFrame:
    """(id, name, keeper): for each genre with a name, the one with the smallest id among those that differ at most by case."""
    named = genre.select("id", clean_text(F.col("name")).alias("name")).where(F.col("name").isNotNull())
    keepers = named.groupBy(F.lower("name").alias("key")).agg(F.min("id").alias("keeper"))
    return named.join(keepers, F.lower("name") == F.col("key")).drop("key")


def clean_catalogue(cat: Catalogue) -> Catalogue:
    """The catalogue with texts trimmed, placeholders nulled, types and roles in lower case, decimal points in ratings, and
    genres merged whose names differ at most by case.

    People and genres without a name are left out. Ids and inner white space never change; cleaning clean tables changes nothing.
    """
    genres = materialize(_genre_keepers(cat.genre))
    films = cat.film_work.withColumns({c: clean_text(F.col(c)) for c in ("title", "description", "rating", "type")}).withColumns(
        {"type": F.lower("type"), "rating": F.translate("rating", ",", ".")})
    people = cat.person.withColumn("full_name", clean_text(F.col("full_name"))).where(F.col("full_name").isNotNull())
    kept = genres.where(F.col("id") == F.col("keeper")).select("id", F.col("name").alias("_name"))
    links = cat.genre_film_work.join(bounded_broadcast(genres.select(F.col("id").alias("genre_id"), "keeper")), "genre_id")
    return Catalogue(
        films, people,
        cat.genre.join(kept, "id").withColumn("name", F.col("_name")).select(*cat.genre.columns),
        cat.person_film_work.withColumn("role", F.lower(clean_text(F.col("role")))),
        links.withColumn("genre_id", F.col("keeper")).select(*cat.genre_film_work.columns))
