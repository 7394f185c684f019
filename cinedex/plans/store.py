"""A restartable, versioned document target on plain Parquet that several writers can share.

Layout under one root folder:

    documents/cycle=N/attempt=A/status=valid|quarantine/   documents and rejects that one writer sent
    cursors/cycle=N/R/   a record: that an attempt counts, or how far a feed is synced

Every attempt writes a new folder, then a record that names it. Readers follow the records only, so what a stopped or
repeated attempt has left behind is never served. Current documents are the newest valid row per id; a delete is a row
flagged `deleted`. No step overwrites a path that another writer or the same job reads.

Writers need no lock. Each record has a folder of its own, so two writers that start from the same cycle both keep
their documents. If both sent one film, either document may lack the other's change. Each therefore looks, once its documents
count, for attempts that it had not seen when it began, and builds the films they share again from the current sources.
Only then does it move its cursors, and only its own: a writer that stops before that point starts over and loses nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinedex.operators.joins import bounded_broadcast
from cinedex.schema import CURSORS, DOCUMENT, DOCUMENT_FIELDS
from cinedex.session import materialize

STORED = T.StructType(DOCUMENT.fields + [
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("cycle", T.IntegerType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("status", T.StringType()),
])
# A record names an attempt that counts, or a feed with its new cursor, or only the `batch` of a stream that is done.
# `writer` names who sent it. `answers` lists the attempts whose films were built again after they had been seen.
RECORD = T.StructType(CURSORS.fields + [
    T.StructField("cycle", T.IntegerType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("writer", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("answers", T.ArrayType(T.StringType())),
])


class DocumentStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.documents_path = f"{self.root}/documents"
        self.cursors_path = f"{self.root}/cursors"

    # ------------------------------------------------------------ set-up
    def bootstrap(self) -> "DocumentStore":
        """Create empty tables with the fixed schemas if absent; an existing target is left alone."""
        empty_docs = self.spark.createDataFrame([], STORED)
        empty_docs.write.mode("ignore").partitionBy("cycle", "attempt", "status").parquet(self.documents_path)
        self.spark.createDataFrame([], RECORD).write.mode("ignore").parquet(self.cursors_path)
        return self

    # ------------------------------------------------------------ reads
    def _records(self) -> DataFrame:
        return self.spark.read.schema(RECORD).option("recursiveFileLookup", "true").parquet(self.cursors_path)

    def attempts(self) -> set[str]:
        """The attempts that count, which a writer notes before it reads the sources."""
        return {r["attempt"] for r in self._records().where("attempt is not null").select("attempt").collect()}

    def _rows_of(self, attempts: set[str] | list[str]) -> DataFrame:
        """What these attempts wrote; their folders are named in the filter, so no others are read."""
        return self.spark.read.schema(STORED).parquet(self.documents_path).where(F.col("attempt").isin(sorted(attempts)))

    def _committed(self, since: int = 0, writer: str | None = None) -> DataFrame:
        records = self._records().where(F.col("attempt").isNotNull() & (F.col("cycle") >= since))
        if writer is not None:
            records = records.where(F.col("writer") == writer)
        return self._rows_of([r["attempt"] for r in records.select("attempt").collect()])

    def committed_cycle(self) -> int:
        row = self._records().agg(F.max("cycle").alias("c")).first()
        return -1 if row["c"] is None else int(row["c"])

    def cursors(self) -> DataFrame:
        """How far each feed is synced; a cursor never moves back."""
        return self._records().where("feed is not null").groupBy("feed").agg(F.max("updated_at").alias("updated_at"))

    def cursor_values(self) -> dict[str, dt.datetime]:
        return {r["feed"]: r["updated_at"] for r in self.cursors().collect()}

    def documents(self) -> DataFrame:
        """Current documents: the newest valid row per id, deletes dropped.

        The first attempt that counts (a full build, a seed or a compaction) is usually
        the bulk of the store and later ones are small. Only the later ones are
        resolved with a shuffle; the first is anti-joined with their ids, which are
        broadcast when provably small, so it is read without being shuffled.
        """
        valid = self._committed().where(F.col("status") == "valid")
        order = F.struct("cycle", "attempt")
        first = valid.agg(F.min(order).alias("o")).first()["o"]
        if first is None:
            return valid.select(*DOCUMENT_FIELDS)
        base = valid.where(F.col("attempt") == first["attempt"])
        later = valid.where(F.col("attempt") != first["attempt"])
        newest = later.groupBy("id").agg(F.max_by(F.struct(*DOCUMENT_FIELDS, "deleted"), order).alias("d")).select(
            *[F.col(f"d.{f}").alias(f) for f in DOCUMENT_FIELDS], F.col("d.deleted").alias("deleted"))
        touched = bounded_broadcast(later.select(F.col("id").alias("_t")).distinct())
        kept = base.join(touched, F.col("id") == F.col("_t"), "left_anti").select(*DOCUMENT_FIELDS, "deleted")
        return kept.unionByName(newest).where(~F.col("deleted")).select(*DOCUMENT_FIELDS)

    def written_since(self, cycle: int) -> DataFrame:
        """Current documents of the ids written (not deleted) in any cycle from `cycle` on."""
        ids = (self._committed(since=cycle).where((F.col("status") == "valid") & ~F.col("deleted"))
               .select("id").distinct())
        return self.documents().join(ids, "id", "left_semi")

    def cycle_documents(self, cycle: int, writer: str | None = None) -> DataFrame:
        """The valid documents of one cycle; with `writer`, only those that it sent."""
        rows = self._committed(since=cycle, writer=writer).where((F.col("cycle") == cycle) & (F.col("status") == "valid") & ~F.col("deleted"))
        return rows.select(*DOCUMENT_FIELDS)

    def sent_ids(self, writer: str) -> DataFrame:
        """The distinct ids of the valid documents that a writer has sent."""
        return self._committed(writer=writer).where("status = 'valid' and not deleted").select("id").distinct()

    def quarantine(self) -> DataFrame:
        return (self._committed().where(F.col("status") == "quarantine")
                .select("id", "reasons", "cycle"))

    # ------------------------------------------------------------ writes
    def commit(self, checked: DataFrame | None, cursors: dict[str, dt.datetime],
               deletes: DataFrame | None = None, writer: str | None = None, batch: int | None = None,
               seen: set[str] | None = None, rebuild: Callable[[DataFrame], DataFrame] | None = None) -> int:
        """Write documents (with `reasons`; empty means valid) and deletes, record them, then move the cursors; returns the cycle.

        A stream names itself and its micro-batch. If that batch is done already, nothing is written, so a replay
        after a restart adds nothing.

        A writer that shares the store gives the `attempts()` it had `seen` before it read the sources, and `rebuild`, which
        builds checked documents for ids from the current sources.
        """
        if batch is not None:
            done = self._records().where((F.col("writer") == writer) & (F.col("batch") == batch)).first()
            if done is not None:
                return done["cycle"]
        seen = self.attempts() if seen is None else set(seen)
        cycle = self.committed_cycle() + 1
        own = self._write(cycle, checked, deletes)
        self._record(cycle, [(None, None, own, writer, None, [])])
        if rebuild is not None:
            self._settle({own}, seen, writer, rebuild)
        moved = [(feed, ts, None, writer, None, []) for feed, ts in sorted(cursors.items()) if ts is not None]
        if moved or batch is not None:
            self._record(cycle, moved + [(None, None, None, writer, batch, [])])
        return cycle

    def commit_cycles(self, checked: DataFrame, cursors: list[dict[str, dt.datetime]], seen: set[str],
                      rebuild: Callable[[DataFrame], DataFrame]) -> int:
        """Write the documents of several cycles at once, record them, then move each cycle's cursors; returns the first cycle.

        `checked` has a column `turn`: the place of its cycle in `cursors`, from 0. For the rest see `commit`.
        """
        first, name = self.committed_cycle() + 1, f"a{uuid.uuid4().hex}"
        rows = self._sent(checked, (F.col("turn") + first).cast("int").alias("cycle"), F.concat(F.lit(f"{name}-"), "turn").alias("attempt"))
        # A dynamic overwrite prepares its files in a folder of its own, so writers that share the store do not meet.
        rows.hint("rebalance", "cycle").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "cycle", "attempt", "status").parquet(self.documents_path)
        own = [f"{name}-{turn}" for turn in range(len(cursors))]
        self._record_cycles(first, [(None, None, first + turn, attempt, None, None, []) for turn, attempt in enumerate(own)])
        self._settle(set(own), set(seen), None, rebuild)
        self._record_cycles(first, [(feed, ts, first + turn, None, None, None, []) for turn, moved in enumerate(cursors)
                                    for feed, ts in sorted(moved.items())])
        return first

    def _settle(self, own: set[str], seen: set[str], writer: str | None, rebuild: Callable[[DataFrame], DataFrame]) -> None:
        """Build the films again that attempts unseen so far have sent, too, until there are no further ones."""
        mine = set(own)
        while True:
            others = self._records().where(F.col("attempt").isNotNull() & ~F.col("attempt").isin(sorted(seen | mine))).collect()
            if not others:
                return
            seen |= {r["attempt"] for r in others}
            # What was built after its writer had seen these attempts holds their changes already.
            unaware = {r["attempt"] for r in others if not own <= set(r["answers"] or [])}
            shared = materialize(self._rows_of(own).select("id").join(
                self._rows_of(unaware).select("id"), "id", "left_semi").distinct())
            if not shared.isEmpty():
                cycle = self.committed_cycle() + 1
                again = self._write(cycle, rebuild(shared), None)
                self._record(cycle, [(None, None, again, writer, None, sorted(unaware))])
                mine.add(again)

    def _write(self, cycle: int, checked: DataFrame | None, deletes: DataFrame | None) -> str:
        """Write documents and deletes as a new attempt, which does not count yet."""
        attempt, parts = f"a{uuid.uuid4().hex}", []
        if checked is not None:
            parts.append(self._sent(checked))
        if deletes is not None:
            parts.append(deletes.select(
                F.col("id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in DOCUMENT.fields[1:]],
                F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("deleted"),
                F.lit("valid").alias("status")))
        if parts:
            reduce(DataFrame.unionByName, parts).write.partitionBy("status").parquet(
                f"{self.documents_path}/cycle={cycle}/attempt={attempt}")
        return attempt

    @staticmethod
    def _sent(checked: DataFrame, *further: Column) -> DataFrame:
        """Checked documents as they are stored."""
        return checked.select(
            *DOCUMENT_FIELDS, "reasons", F.lit(False).alias("deleted"),
            F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"), *further)

    def _record(self, cycle: int, rows: list[tuple]) -> None:
        self._record_cycles(cycle, [(feed, ts, cycle, *rest) for feed, ts, *rest in rows])

    def _record_cycles(self, cycle: int, rows: list[tuple]) -> None:
        """Write one record file, in a folder of its own, so that writers never touch each other's."""
        self.spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(f"{self.cursors_path}/cycle={cycle}/{uuid.uuid4().hex}")

    def seed(self, documents: DataFrame | None, cursors: dict[str, dt.datetime]) -> int:
        """Load an existing index (already validated documents) and cursors as one committed cycle."""
        checked = None
        if documents is not None:
            checked = documents.select(*DOCUMENT_FIELDS, F.array().cast("array<string>").alias("reasons"))
        return self.commit(checked, cursors)

    def compact(self, new_root: str) -> "DocumentStore":
        """Write the current documents and cursors as cycle 0 of a new store and return it."""
        target = DocumentStore(self.spark, new_root).bootstrap()
        target.seed(self.documents(), self.cursor_values())
        return target
