"""Sync cycles: detect changes, fan out, rebuild, validate, upsert, advance cursors.

One cycle is one batch job over all requested feeds. Several cycles, of the same or of different feeds,
may run on one store at the same time. Each feed's upper
bound (its high-water mark) is fixed before anything is built, so lazy
re-evaluation cannot move a cursor past rows that were not written. Cursors are
written only after the documents; a restart resumes from the last committed
cursors and rewrites an unfinished cycle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.operators.batches import batch_times, films_of_batches
from cinedex.operators.changes import STANDARD_FEEDS, batch_bound, changed_rows, feed_changes, reached_ids
from cinedex.operators.quality import checked_documents
from cinedex.plans.store import DocumentStore
from cinedex.session import materialize
from cinedex.sources.tables import Catalogue

# Cycles of a catch-up whose documents are built together; a stop in between repeats at most so many.
CYCLES_AT_ONCE = 1_000


@dataclass
class CycleResult:
    cycle: int | None          # committed cycle number, None when nothing changed
    marks: dict                # new high-water mark per feed that had changes
    documents: DataFrame | None


def _bounded_changes(cat: Catalogue, feed, cursor, lookback, batch_size, until=None):
    changes = feed_changes(cat, feed, cursor, lookback)
    if until is not None:
        return changes.where(F.col("updated_at") <= F.lit(until).cast("timestamp_ntz"))
    if batch_size is not None:
        bound = batch_bound(changes, batch_size)
        if bound is not None:
            changes = changes.where(F.col("updated_at") <= F.lit(bound).cast("timestamp_ntz"))
    return changes


def run_cycle(cat: Catalogue, store: DocumentStore, feeds=STANDARD_FEEDS, lookback: dt.timedelta | None = None,
              batch_size: int | None = None, cursors: dict | None = None, writer: str | None = None,
              reload: Callable[[], Catalogue] | None = None, until: dict | None = None) -> CycleResult:
    """Run one sync cycle against the store; returns the cycle's valid documents.

    A cycle takes all changes after the cursors, or for each feed the oldest `batch_size` with their ties, or those up to
    the feed's time in `until`.

    `writer` names the cycle's writer in the store. If another writer sends some of the same films meanwhile, they are built
    again, from the catalogue that `reload` gives (without it, from `cat`, whose files must then not be replaced).
    """
    seen = store.attempts()
    saved = store.cursor_values() if cursors is None else dict(cursors)
    per_feed = {f.cursor: _bounded_changes(cat, f, saved.get(f.cursor), lookback, batch_size, (until or {}).get(f.cursor)) for f in feeds}
    union = None
    for changes in per_feed.values():
        union = changes if union is None else union.unionByName(changes)
    marks = {r["feed"]: r["m"] for r in union.groupBy("feed").agg(F.max("updated_at").alias("m")).collect()}
    if not marks:
        return CycleResult(None, {}, None)
    affected = None
    for feed in feeds:
        if feed.cursor not in marks:
            continue
        fixed = per_feed[feed.cursor].where(F.col("updated_at") <= F.lit(marks[feed.cursor]).cast("timestamp_ntz"))
        ids = reached_ids(cat, feed, fixed)
        affected = ids if affected is None else affected.unionByName(ids)
    moved = {feed: mark if saved.get(feed) is None else max(mark, saved[feed]) for feed, mark in marks.items()}
    # The build joins these ids to several tables; films that do not exist drop out there.
    affected = materialize(affected.distinct())
    cycle = store.commit(checked_documents(cat, ids=affected), moved, writer=writer, seen=seen,
                         rebuild=lambda ids: checked_documents(reload() if reload else cat, ids=ids))
    return CycleResult(cycle, marks, store.cycle_documents(cycle, writer))


def run_feeds_at_once(cat: Catalogue, store: DocumentStore, feeds=STANDARD_FEEDS) -> None:
    """One cycle for each feed, by as many writers at the same time; each is named in the store after its feed's cursor."""
    with ThreadPoolExecutor(len(feeds)) as pool:
        for done in [pool.submit(run_cycle, cat, store, feeds=(feed,), writer=feed.cursor) for feed in feeds]:
            done.result()


def missed_changes(cat: Catalogue, row_changes: DataFrame, feeds=STANDARD_FEEDS) -> DataFrame:
    """(feed, id, updated_at, delivered): rows whose latest change the change feed has not delivered, with the newest that it has."""
    delivered = row_changes.where(F.col("updated_at").isNotNull()).groupBy(F.col("feed").alias("_feed"), "entity_id").agg(
        F.max("updated_at").alias("delivered"))
    parts = [feed_changes(cat, feed, None).withColumn("_table", F.lit(feed.table)) for feed in feeds]
    rows = reduce(DataFrame.unionByName, parts)
    late = F.col("delivered").isNull() | (F.col("delivered") < F.col("updated_at"))
    return rows.join(delivered, (F.col("_table") == F.col("_feed")) & (F.col("id") == F.col("entity_id")), "left").where(
        late).select("feed", "id", "updated_at", "delivered")


def resync_missed(cat: Catalogue, store: DocumentStore, missed: DataFrame, feeds=STANDARD_FEEDS) -> int:
    """Rebuild and upsert the films that missed changes reach; cursors stay as they are. Returns the cycle."""
    seen = store.attempts()
    reached = [reached_ids(cat, feed, missed.where(F.col("feed") == feed.cursor)) for feed in feeds]
    ids = materialize(reduce(DataFrame.unionByName, reached).distinct())
    return store.commit(checked_documents(cat, ids=ids), {}, seen=seen, rebuild=lambda shared: checked_documents(cat, ids=shared))


def newest_per_table(cat: Catalogue, feeds=STANDARD_FEEDS) -> dict:
    union = None
    for feed in feeds:
        part = getattr(cat, feed.table).select(F.lit(feed.cursor).alias("feed"), F.col(feed.timestamp).alias("t"))
        union = part if union is None else union.unionByName(part)
    return {r["feed"]: r["m"] for r in union.groupBy("feed").agg(F.max("t").alias("m")).collect()
            if r["m"] is not None}


def full_build(cat: Catalogue, store: DocumentStore) -> int:
    """Build and write every film's document; quarantine rejects; set cursors to each table's newest time."""
    store.bootstrap()
    return store.commit(checked_documents(cat), newest_per_table(cat))


def catch_up(cat: Catalogue, store: DocumentStore, batch_size: int = 500, feeds=STANDARD_FEEDS,
             max_cycles: int | None = None) -> tuple[int, int]:
    """Repeat bounded cycles until no feed has changes after its cursor.

    All batches are planned at once, from one count of the times of change. The films of up to `CYCLES_AT_ONCE` cycles are built
    in one job, as a job for each cycle would read the sources as often; every cycle still stores all documents that it reaches.
    What changes meanwhile is planned after them. Returns (first cycle written, number of cycles). Cursors are committed after the
    documents of their cycles, so a stop loses nothing.
    """
    first = store.committed_cycle() + 1
    cycles = 0
    while max_cycles is None or cycles < max_cycles:
        seen = store.attempts()
        changes = changed_rows(cat, store.cursor_values(), feeds)
        times = materialize(batch_times(changes, batch_size))
        ends = times.groupBy("feed", "cycle").agg(F.max("updated_at").alias("end")).orderBy("cycle").collect()
        if not ends:
            break
        planned = [{r["feed"]: r["end"] for r in batch} for _, batch in groupby(ends, key=lambda r: r["cycle"])]
        planned = planned[:None if max_cycles is None else max_cycles - cycles]
        for start in range(0, len(planned), CYCLES_AT_ONCE):
            some = planned[start:start + CYCLES_AT_ONCE]
            batches = times.where(F.col("cycle").between(start + 1, start + len(some)))
            reached = materialize(reduce(DataFrame.unionByName, [films_of_batches(cat, feed, changes, batches) for feed in feeds])
                                  .select("id", (F.col("cycle") - start - 1).alias("turn")).distinct())
            documents = checked_documents(cat, ids=materialize(reached.select("id").distinct()))
            store.commit_cycles(documents.join(reached, "id"), some, seen, lambda ids: checked_documents(cat, ids=ids))
            seen = store.attempts()
            cycles += len(some)
    return first, cycles
