"""Catalogue and change-feed reports: data quality, hot keys and sizing figures.

All are aggregations with partial (map-side) combining; the few that need a
distinct count run Spark's two-phase distinct plan, so a hot key never ships
its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.functions.rating import trimmed
from cinedex.operators.joins import bounded_broadcast
from cinedex.operators.ranking import top_k
from cinedex.schema import FEEDS, FEED_OF_TABLE, ROLE_LISTS
from cinedex.sources.tables import Catalogue

QUANTILE_ACCURACY = 10_000  # rank error at most 1/10000 of the group size


def _name_key(col: Column, squeeze: bool) -> Column:
    text = trimmed(col)
    if squeeze:
        text = F.regexp_replace(text, r"[\s\p{Z}]+", " ")
    return F.lower(text)


# ---------------------------------------------------------------- links

def dangling_link_report(cat: Catalogue) -> DataFrame:
    checks = [
        ("person_film_work", "film_work_id", cat.person_film_work, cat.film_work),
        ("genre_film_work", "film_work_id", cat.genre_film_work, cat.film_work),
        ("person_film_work", "person_id", cat.person_film_work, cat.person),
        ("genre_film_work", "genre_id", cat.genre_film_work, cat.genre),
    ]
    out = None
    for table, column, links, target in checks:
        ids = target.select(F.col("id").alias("_id"))
        if table == "genre_film_work" and column == "genre_id":
            ids = bounded_broadcast(ids)
        # Counted before the join: one placeholder person may hold a large share of the links.
        missing = (links.groupBy(F.col(column).alias("missing_id")).agg(F.count(F.lit(1)).alias("links"))
                   .join(ids, F.col("missing_id") == F.col("_id"), "left_anti")
                   .select(F.lit(table).alias("link_table"), F.lit(column).alias("link_column"),
                           "missing_id", "links"))
        out = missing if out is None else out.unionByName(missing)
    return out


def duplicate_link_report(cat: Catalogue) -> DataFrame:
    people = (cat.person_film_work.groupBy("film_work_id", F.col("person_id").alias("other_id"), "role")
              .agg(F.count(F.lit(1)).alias("copies")).withColumn("link_table", F.lit("person_film_work")))
    genres = (cat.genre_film_work.groupBy("film_work_id", F.col("genre_id").alias("other_id"))
              .agg(F.count(F.lit(1)).alias("copies"))
              .withColumn("role", F.lit(None).cast("string")).withColumn("link_table", F.lit("genre_film_work")))
    return (people.unionByName(genres).where(F.col("copies") >= 2)
            .select("link_table", "film_work_id", "other_id", "role", "copies"))


def role_vocabulary_audit(cat: Catalogue) -> DataFrame:
    return (cat.person_film_work.groupBy("role").agg(F.count(F.lit(1)).alias("links"))
            .select("role", "links", F.coalesce(F.col("role").isin(*ROLE_LISTS), F.lit(False)).alias("kept")))


def fanout_size_profile(cat: Catalogue) -> DataFrame:
    films = cat.film_work.select(F.col("id").alias("_f"))
    out = None
    for feed, links, key, target in (("person", cat.person_film_work, "person_id", cat.person),
                                     ("genre", cat.genre_film_work, "genre_id", cat.genre)):
        ids = target.select(F.col("id").alias("_e"))
        if feed == "genre":
            ids = bounded_broadcast(ids)
        # Counted per film and then per entity before the join, so that no entity's links meet in one task.
        per_film = (links.groupBy("film_work_id", F.col(key).alias("entity_id")).agg(F.count(F.lit(1)).alias("links"))
                    .join(films, F.col("film_work_id") == F.col("_f"), "left_semi"))
        part = (per_film.groupBy("entity_id").agg(F.count(F.lit(1)).alias("films"), F.sum("links").alias("links"))
                .join(ids, F.col("entity_id") == F.col("_e"), "left_semi")
                .select(F.lit(feed).alias("feed"), "entity_id", "films", "links"))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- names

def namesake_report(person: DataFrame) -> DataFrame:
    keyed = person.where(F.col("full_name").isNotNull()).select(
        _name_key(F.col("full_name"), squeeze=True).alias("name_key"), "id")
    return (keyed.groupBy("name_key")
            .agg(F.countDistinct("id").alias("persons"), F.array_sort(F.collect_set("id")).alias("ids"))
            .where(F.col("persons") >= 2))


def genre_name_collisions(genre: DataFrame) -> DataFrame:
    keyed = genre.select(_name_key(F.col("name"), squeeze=False).alias("name_key"), "name", "id")
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_set("name")).alias("names"),
                 F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("_n") >= 2).drop("_n"))


# ---------------------------------------------------------------- documents

def completeness_checks() -> dict[str, Column]:
    return {
        "no_description": F.col("description").isNull() | (F.col("description") == ""),
        "no_rating": F.col("imdb_rating").isNull(),
        "zero_rating": F.coalesce(F.col("imdb_rating") == 0.0, F.lit(False)),
        "no_genres": F.size("genres") == 0,
        "no_directors": F.size("directors") == 0,
        "no_actors": F.size("actors") == 0,
        "no_writers": F.size("writers") == 0,
    }


def document_completeness(docs: DataFrame) -> DataFrame:
    COMPLETENESS_CHECKS = completeness_checks()
    sums = docs.agg(F.count(F.lit(1)).alias("_total"), *[
        F.count_if(cond).alias(name) for name, cond in COMPLETENESS_CHECKS.items()])
    stacked = sums.select("_total", F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).alias("documents")) for name in COMPLETENESS_CHECKS
    ])).alias("c"))
    return stacked.select("c.check", "c.documents",
                          (F.col("c.documents") / F.when(F.col("_total") > 0, F.col("_total"))).alias("share"))


def document_count(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count(F.lit(1)).alias("documents"))


def _quantile_rows(df: DataFrame, group: str, value: str, qs: list[float], out_value: str, count_name: str):
    agg = df.groupBy(group).agg(
        F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("_v"), F.count(F.lit(1)).alias(count_name))
    return agg.select(group, F.posexplode("_v").alias("_i", out_value), count_name).select(
        group, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), out_value, count_name)


RATING_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def rating_quantiles(docs: DataFrame, qs=RATING_QUANTILES) -> DataFrame:
    rated = docs.where(F.col("imdb_rating").isNotNull())
    return _quantile_rows(rated, "filmwork_type", "imdb_rating", qs, "rating", "documents")


def terms_facet(docs: DataFrame, size: int = 100, field: str = "genres_names") -> DataFrame:
    """Top exact values of an array field by document count (a document counts once per value)."""
    buckets = (docs.select(F.explode(F.array_distinct(F.col(field))).alias("key"))
               .groupBy("key").agg(F.count(F.lit(1)).alias("doc_count")))
    return top_k(buckets, [F.desc("doc_count"), F.asc("key")], size)


def sort_by_title(docs: DataFrame, k: int = 10, ascending: bool = True) -> DataFrame:
    title = F.asc("title") if ascending else F.desc("title")
    return top_k(docs.select("id", "title"), [title, F.asc("id")], k)


EXACT_FIELDS = ("id", "title", "genres_names")


def term_lookup(docs: DataFrame, field: str, value: str) -> DataFrame:
    if field not in EXACT_FIELDS:
        raise ValueError(f"{field} is not an exact-value field")
    cond = F.array_contains(F.col(field), value) if field == "genres_names" else F.col(field) == F.lit(value)
    return docs.where(cond)


# ---------------------------------------------------------------- change feed

def _seconds(later: Column, earlier: Column) -> Column:
    """Microsecond-exact difference in seconds, as a double."""
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / 1e6


def _records(row_changes: DataFrame) -> DataFrame:
    """One row per delivered change record; redeliveries repeat a whole row, so they fold away."""
    return row_changes.dropDuplicates(["change_id"])


def change_feed_latest(row_changes: DataFrame) -> DataFrame:
    rows = row_changes.where(F.col("updated_at").isNotNull())
    return rows.groupBy("feed", "entity_id").agg(
        F.max("updated_at").alias("updated_at"),
        F.countDistinct("change_id").alias("records"),
        F.min("committed_at").alias("first_committed_at"),
        F.max("committed_at").alias("last_committed_at"))


def late_change_report(row_changes: DataFrame, cursors: DataFrame) -> DataFrame:
    feed_map = F.create_map(*[F.lit(x) for kv in FEED_OF_TABLE.items() for x in kv])
    records = _records(row_changes.where(F.col("updated_at").isNotNull())).withColumn("_cf", feed_map[F.col("feed")])
    cur = F.broadcast(cursors.select(F.col("feed").alias("_cf"), F.col("updated_at").alias("_cursor")))
    late = records.join(cur, "_cf").where(
        (F.col("updated_at") <= F.col("_cursor")) & (F.col("committed_at") > F.col("_cursor")))
    return late.select("change_id", "feed", "entity_id", "updated_at", "committed_at",
                       F.floor(_seconds(F.col("committed_at"), F.col("updated_at"))).cast("long").alias("lag_seconds"))


LAG_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def change_lag_quantiles(row_changes: DataFrame, qs=LAG_QUANTILES) -> DataFrame:
    records = _records(row_changes.where(F.col("updated_at").isNotNull())).select(
        "feed", _seconds(F.col("committed_at"), F.col("updated_at")).alias("lag"))
    return _quantile_rows(records, "feed", "lag", qs, "lag_seconds", "records")


def change_volume_by_day(cat: Catalogue) -> DataFrame:
    out = None
    for table in FEEDS.values():
        stamps = (getattr(cat, table).where(F.col("updated_at").isNotNull())
                  .groupBy(F.to_date("updated_at").alias("day"), "updated_at").agg(F.count(F.lit(1)).alias("_c")))
        part = stamps.groupBy("day").agg(
            F.sum("_c").alias("rows"), F.coalesce(F.sum(F.when(F.col("_c") >= 2, F.col("_c"))), F.lit(0)).alias("ties")
        ).select(F.lit(table).alias("feed"), "day", F.col("rows").cast("long"), F.col("ties").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out
