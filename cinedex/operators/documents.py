"""Denormalize the catalogue into one nested search document per film.

Plan: both link tables are reduced to (film, list, {id, name}) entries and
aggregated by film in a single shuffle; the aggregate, already partitioned by
film id, is then left-joined onto the films. Aggregating before the join keeps
the people x genres product that a five-table join would build from ever
existing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.functions.rating import rating_valid, rating_value
from cinedex.operators.joins import bounded_broadcast, lookup_join
from cinedex.schema import DOCUMENT_FIELDS, ENTITY_LISTS, ENTRY_LIST, ROLE_LISTS
from cinedex.sources.tables import Catalogue


def normalize_ratings(film_work: DataFrame) -> DataFrame:
    """id, imdb_rating and valid for every film row."""
    return film_work.select("id", rating_value(F.col("rating")).alias("imdb_rating"),
                            rating_valid(F.col("rating")).alias("valid"))


def id_set_filter(df: DataFrame, key: str, ids: DataFrame | None) -> DataFrame:
    """Rows of df whose `key` is in the id set (column `id`); a semi-join, the ids are never collected."""
    if ids is None:
        return df
    return df.join(bounded_broadcast(ids.select(F.col("id").alias("_rid"))), F.col(key) == F.col("_rid"), "left_semi")


def entity_struct(id_col: Column, name_col: Column) -> Column:
    """A nested {id, name} entry."""
    return F.struct(id_col.alias("id"), name_col.alias("name"))


def empty_array_default(col: str) -> Column:
    """The entry list, or [] for a film with no entries."""
    return F.coalesce(F.col(col), F.array().cast(ENTRY_LIST)).alias(col)


def name_arrays(col: str) -> Column:
    """The names of an entry list, in its order; namesakes stay repeated."""
    return F.transform(F.col(col), lambda e: e["name"]).alias(f"{col}_names")


def distinct_films(films: DataFrame) -> DataFrame:
    """One (id, updated_at) row per film, however many links reached it."""
    return films.select("id", "updated_at").distinct()


def document_projection(built: DataFrame) -> DataFrame:
    """The 13 document fields in index order (rating as imdb_rating, type as filmwork_type)."""
    return built.select(*DOCUMENT_FIELDS)


def _credit_entries(person_film_work: DataFrame, person: DataFrame, ids: DataFrame | None) -> DataFrame:
    links = (person_film_work
             .where(F.col("role").isin(*ROLE_LISTS) & F.col("person_id").isNotNull())
             .select("film_work_id", "person_id", "role"))
    links = id_set_filter(links, "film_work_id", ids)
    people = person.select(F.col("id").alias("pid"), F.col("full_name"))
    role_list = F.create_map(*[F.lit(x) for kv in ROLE_LISTS.items() for x in kv])
    # A placeholder person may hold a large share of all credits: hot keys are split off.
    return (lookup_join(links, people, "person_id", "pid")
            .select("film_work_id", role_list[F.col("role")].alias("list"),
                    entity_struct(F.col("pid"), F.col("full_name")).alias("entry")))


def _genre_entries(genre_film_work: DataFrame, genre: DataFrame, ids: DataFrame | None) -> DataFrame:
    links = id_set_filter(genre_film_work.select("film_work_id", "genre_id"), "film_work_id", ids)
    genres = bounded_broadcast(genre.select(F.col("id").alias("gid"), F.col("name")))
    return (links.join(genres, links.genre_id == genres.gid)
            .select("film_work_id", F.lit("genres").alias("list"),
                    entity_struct(F.col("gid"), F.col("name")).alias("entry")))


def _entry_lists(entries: DataFrame, lists: list[str]) -> DataFrame:
    """Distinct entries per film and list, sorted by (id, name)."""
    return entries.groupBy("film_work_id").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("list") == name, F.col("entry")))).alias(name)
        for name in lists])


def build_documents(cat: Catalogue, ids: DataFrame | None = None, with_rating_flag: bool = False) -> DataFrame:
    """One document per film (restricted to `ids` when given).

    With `with_rating_flag`, a `rating_valid` column is kept for validation.
    """
    films = id_set_filter(cat.film_work, "id", ids)
    entries = _credit_entries(cat.person_film_work, cat.person, ids).unionByName(
        _genre_entries(cat.genre_film_work, cat.genre, ids))
    lists = _entry_lists(entries, ENTITY_LISTS)
    joined = films.join(lists, films.id == lists.film_work_id, "left").select(
        films.id, films.title, films.description, films.type, films.rating,
        *[empty_array_default(name) for name in ENTITY_LISTS])
    docs = joined.select(
        "id",
        rating_value(F.col("rating")).alias("imdb_rating"),
        "title", "description",
        F.col("type").alias("filmwork_type"),
        name_arrays("genres"), "genres",
        name_arrays("directors"), name_arrays("actors"), name_arrays("writers"),
        "directors", "actors", "writers",
        *([rating_valid(F.col("rating")).alias("rating_valid")] if with_rating_flag else []))
    return docs


def film_documents(cat: Catalogue) -> DataFrame:
    return document_projection(build_documents(cat))


def documents_for_ids(cat: Catalogue, ids: DataFrame) -> DataFrame:
    """Documents for a set of film ids (column `id`, repeats allowed), equal to the full build filtered."""
    return document_projection(build_documents(cat, ids=ids))


def genres_per_film(cat: Catalogue) -> DataFrame:
    lists = _entry_lists(_genre_entries(cat.genre_film_work, cat.genre, None), ["genres"])
    films = cat.film_work.select("id")
    return (films.join(lists, films.id == lists.film_work_id, "left")
            .select(films.id, empty_array_default("genres"))
            .select("id", "genres", name_arrays("genres")))


def people_by_role(cat: Catalogue) -> DataFrame:
    roles = list(ROLE_LISTS.values())
    lists = _entry_lists(_credit_entries(cat.person_film_work, cat.person, None), roles)
    films = cat.film_work.select("id")
    return (films.join(lists, films.id == lists.film_work_id, "left")
            .select(films.id, *[empty_array_default(r) for r in roles]))


def film_person_join(cat: Catalogue) -> DataFrame:
    """Films to credit links to people, outer on both steps (a bag)."""
    films = cat.film_work.select(F.col("id").alias("film_id"))
    links = cat.person_film_work.select("film_work_id", "person_id", "role")
    people = cat.person.select(F.col("id").alias("pid"), "full_name")
    credited = films.join(links, films.film_id == links.film_work_id, "left")
    return (lookup_join(credited, people, "person_id", "pid", how="left")
            .select("film_id", "person_id", "role", "full_name"))


def film_genre_join(cat: Catalogue) -> DataFrame:
    """Films to genre links to genres, outer on both steps (a bag)."""
    films = cat.film_work.select(F.col("id").alias("film_id"))
    links = cat.genre_film_work.select("film_work_id", "genre_id")
    genres = bounded_broadcast(cat.genre.select(F.col("id").alias("gid"), F.col("name").alias("genre_name")))
    return (films.join(links, films.film_id == links.film_work_id, "left")
            .join(genres, F.col("genre_id") == F.col("gid"), "left")
            .select("film_id", "genre_id", "genre_name"))
