"""Change detection against saved cursors, and fan-out of changes to films.

Cursors are the only values that reach the driver: each is one timestamp per
feed, turned into a literal so that the comparison is pushed into the Parquet
scan. Everything else stays a DataFrame; id sets are never collected.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.operators.joins import lookup_join
from cinedex.schema import FEEDS
from cinedex.sources.tables import Catalogue


@dataclass(frozen=True)
class Feed:
    """A source table whose changed rows trigger document rebuilds.

    `table` is the attribute of the catalogue (or any DataFrame given to `rows`);
    `link` names the link table and its film and feed-key columns. A feed with no
    link is the film table itself.
    """

    cursor: str
    table: str
    key: str = "id"
    timestamp: str = "updated_at"
    link: str | None = None
    link_film: str = "film_work_id"
    link_key: str | None = None
    route: str = "film"


FILM_FEED = Feed("film_work_data", "film_work", route="film")
PERSON_FEED = Feed("person_data", "person", link="person_film_work", link_key="person_id", route="person")
GENRE_FEED = Feed("genre_data", "genre", link="genre_film_work", link_key="genre_id", route="genre")
STANDARD_FEEDS = (FILM_FEED, PERSON_FEED, GENRE_FEED)


def read_cursors(cursors: DataFrame) -> dict[str, dt.datetime]:
    """Saved cursor per feed name (a handful of rows)."""
    return {r["feed"]: r["updated_at"] for r in cursors.select("feed", "updated_at").collect()}


def changed_after(ts: Column, cursor: dt.datetime | None, lookback: dt.timedelta | None = None) -> Column:
    """Strictly after the cursor (minus lookback); with no cursor, any non-null time."""
    if cursor is None:
        return ts.isNotNull()
    bound = cursor - lookback if lookback else cursor
    return ts > F.lit(bound).cast("timestamp_ntz")


def _table(cat: Catalogue, name: str) -> DataFrame:
    return getattr(cat, name)


def feed_changes(cat: Catalogue, feed: Feed, cursor: dt.datetime | None,
                 lookback: dt.timedelta | None = None, source: DataFrame | None = None) -> DataFrame:
    """(feed, id, updated_at) of the feed's rows changed after its cursor."""
    rows = source if source is not None else _table(cat, feed.table)
    return rows.where(changed_after(F.col(feed.timestamp), cursor, lookback)).select(
        F.lit(feed.cursor).alias("feed"), F.col(feed.key).alias("id"), F.col(feed.timestamp).alias("updated_at"))


def changed_rows(cat: Catalogue, cursors: dict, feeds=STANDARD_FEEDS,
                 lookback: dt.timedelta | None = None) -> DataFrame:
    out = None
    for feed in feeds:
        part = feed_changes(cat, feed, cursors.get(feed.cursor), lookback)
        out = part if out is None else out.unionByName(part)
    return out


def batch_bound(changes: DataFrame, n: int):
    """updated_at of the n-th oldest change, or None when there are at most n (a distributed take-ordered)."""
    first = changes.where(F.col("updated_at").isNotNull()).orderBy("updated_at").limit(n)
    row = first.agg(F.count(F.lit(1)).alias("c"), F.max("updated_at").alias("m")).first()
    if row["c"] < n:
        return None
    return row["m"]


def next_change_batch(cat: Catalogue, cursors: dict, n: int = 500, feeds=STANDARD_FEEDS) -> DataFrame:
    """Per feed, the oldest n changes plus every change tied with the n-th."""
    out = None
    for feed in feeds:
        changes = feed_changes(cat, feed, cursors.get(feed.cursor))
        bound = batch_bound(changes, n)
        part = changes if bound is None else changes.where(F.col("updated_at") <= F.lit(bound).cast("timestamp_ntz"))
        out = part if out is None else out.unionByName(part)
    return out


def high_water_mark(changes: DataFrame) -> DataFrame:
    """Newest updated_at per feed among changed rows."""
    return changes.groupBy("feed").agg(F.max("updated_at").alias("updated_at"))


def cursor_advance(cursors: DataFrame, marks: DataFrame) -> DataFrame:
    """Later of the saved cursor and the high-water mark, per feed; never moves backwards."""
    old = cursors.select("feed", F.col("updated_at").alias("old"))
    new = marks.select("feed", F.col("updated_at").alias("new"))
    return (old.join(new, "feed", "full_outer")
            .where(F.col("feed").isin(*FEEDS))
            .select("feed", F.greatest("old", "new").alias("updated_at")))


def reached_ids(cat: Catalogue, feed: Feed, changed_keys: DataFrame) -> DataFrame:
    """Ids of the films that the changed keys of a feed reach, with repeats, whether or not the films exist.

    The changed keys are broadcast when provably small; otherwise hot keys (one
    genre or placeholder person linked to a large share of films) are split off,
    so a hot key never lands in one task.
    """
    if feed.link is None:
        return changed_keys.select("id")
    keys = changed_keys.select(F.col("id").alias("_k"))
    links = _table(cat, feed.link).select(feed.link_film, feed.link_key)
    return lookup_join(links, keys, feed.link_key, "_k", "left_semi").select(F.col(feed.link_film).alias("id"))


def films_reached(cat: Catalogue, feed: Feed, changed_keys: DataFrame) -> DataFrame:
    """Films (id, updated_at) present in film_work and reached by the changed keys of a feed."""
    hit = reached_ids(cat, feed, changed_keys).select(F.col("id").alias("_hit"))
    return cat.film_work.join(hit, F.col("id") == F.col("_hit"), "left_semi").select("id", "updated_at")


def fanout(cat: Catalogue, feed: Feed, cursor: dt.datetime | None, lookback: dt.timedelta | None = None,
           source: DataFrame | None = None) -> DataFrame:
    """Distinct films reached by the feed's rows changed after its cursor."""
    return films_reached(cat, feed, feed_changes(cat, feed, cursor, lookback, source))


def affected_films(cat: Catalogue, cursors: dict, feeds=STANDARD_FEEDS,
                   lookback: dt.timedelta | None = None) -> DataFrame:
    """Each film reached by any feed once, with the sorted routes that reached it."""
    parts = None
    for feed in feeds:
        part = fanout(cat, feed, cursors.get(feed.cursor), lookback).withColumn("via", F.lit(feed.route))
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("id").agg(F.first("updated_at").alias("updated_at"),
                                   F.array_sort(F.collect_set("via")).alias("via"))


def custom_feed(feed_rows: DataFrame, key: str, timestamp: str, links: DataFrame, link_film: str,
                link_key: str, film_work: DataFrame, cursor: dt.datetime | None) -> DataFrame:
    """Films linked to rows of any further table changed after a cursor."""
    changed = feed_rows.where(changed_after(F.col(timestamp), cursor)).select(F.col(key).alias("_k"))
    hit = lookup_join(links.select(link_film, link_key), changed, link_key, "_k", "left_semi")
    return film_work.join(hit, film_work.id == hit[link_film], "left_semi").select("id", "updated_at")
