"""Keep the document store in step with a change feed read as a stream.

`readStream` picks up change files as they land; each micro-batch, inside
`foreachBatch`, folds redeliveries, maps records to the films they reach using
the source tables as they are at that moment, rebuilds and validates those
films, and commits them as the store's next cycle, under the stream's name and
batch number. The stream's checkpoint records which files each batch consumed; a
batch that is replayed after its commit is skipped, so nothing is lost or doubled.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.operators.changes import FILM_FEED, GENRE_FEED, PERSON_FEED, reached_ids
from cinedex.operators.joins import bounded_broadcast
from cinedex.operators.quality import checked_documents
from cinedex.plans.store import DocumentStore
from cinedex.schema import ROW_CHANGES
from cinedex.session import materialize
from cinedex.sources.tables import Catalogue

POLL_INTERVAL = "2.5 seconds"
_FEED_BY_RECORD = {"film_work": FILM_FEED, "person": PERSON_FEED, "genre": GENRE_FEED}


def films_for_records(cat: Catalogue, records: DataFrame) -> DataFrame:
    """Distinct film ids reached by change records (feed, entity_id); missing rows reach nothing."""
    live = materialize(records.where(F.col("updated_at").isNotNull()).select("feed", "entity_id").distinct())
    out = None
    for feed_name, feed in _FEED_BY_RECORD.items():
        keys = live.where(F.col("feed") == feed_name).select(F.col("entity_id").alias("id"))
        if feed.link is not None:  # a link to a missing row reaches nothing
            keys = getattr(cat, feed.table).select("id").join(bounded_broadcast(keys), "id", "left_semi")
        films = reached_ids(cat, feed, keys)
        out = films if out is None else out.unionByName(films)
    return materialize(out.distinct())


def change_stream(spark: SparkSession, changes_path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ROW_CHANGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(changes_path)


def start_sync_stream(spark: SparkSession, changes: DataFrame, catalogue: Callable[[], Catalogue],
                      store: DocumentStore, checkpoint: str, available_now: bool = False):
    """Start the sync query. `catalogue` is called per micro-batch, so each batch sees current rows."""
    store.bootstrap()

    def process(batch: DataFrame, batch_id: int) -> None:
        seen, cat = store.attempts(), catalogue()
        ids = films_for_records(cat, batch)
        store.commit(checked_documents(cat, ids=ids), {}, writer=checkpoint, batch=batch_id, seen=seen,
                     rebuild=lambda shared: checked_documents(catalogue(), ids=shared))

    writer = changes.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_INTERVAL)
    return writer.start()
