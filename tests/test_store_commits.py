"""Commits that are interrupted, repeated or mixed with other writers, on the golden catalogue."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinedex import session
from cinedex.operators import reports
from cinedex.operators.drift import index_drift
from cinedex.operators.joins import bounded_broadcast
from cinedex.operators.quality import checked_documents
from cinedex.plans import sync
from cinedex.plans.store import DocumentStore
from cinedex.schema import ROW_CHANGES
from cinedex.session import new_workspace
from cinedex.sources.tables import read_table
from cinedex.streaming.sync_stream import change_stream, start_sync_stream
from golden import CREDITS, FILMS, catalogue, day


def _titles(store):
    return {r["id"]: r["title"] for r in store.documents().collect()}


def test_stream_on_a_filled_store_keeps_its_documents(spark):
    cat, root = catalogue(spark), new_workspace(spark, "test-filled")
    store = DocumentStore(spark, f"{root}/target")
    sync.full_build(cat, store)
    rows = [(1, "film_work", "f1", day(1), dt.datetime(2021, 2, 1))]  # a made-up change record
    spark.createDataFrame(rows, ROW_CHANGES).write.parquet(f"{root}/changes")
    start_sync_stream(spark, change_stream(spark, f"{root}/changes"), lambda: cat, store, f"{root}/checkpoint",
                      available_now=True).awaitTermination()
    assert set(_titles(store)) == {"f1", "f2", "f3", "f4"}
    assert store.committed_cycle() == 1


def test_replayed_batch_adds_nothing(spark):
    cat = catalogue(spark)
    store = DocumentStore(spark, new_workspace(spark, "test-replay")).bootstrap()
    docs = checked_documents(cat)
    assert [store.commit(docs, {}, writer="s", batch=7) for _ in range(2)] == [0, 0]
    assert store.commit(docs, {}, writer="other", batch=7) == 1


def test_film_rejected_on_the_rerun_is_not_served(spark):
    store = DocumentStore(spark, new_workspace(spark, "test-stop")).bootstrap()
    store.commit(checked_documents(catalogue(spark)), {})
    # The commit record of the attempt is lost, as if the job had stopped before writing it.
    record = spark.createDataFrame([], "feed string, updated_at timestamp_ntz, attempt string, writer string, batch long")
    record.write.mode("overwrite").parquet(f"{store.cursors_path}/cycle=0")
    assert _titles(store) == {}
    untitled = [(f[0], None if f[0] == "f1" else f[1], *f[2:]) for f in FILMS]
    assert store.commit(checked_documents(catalogue(spark, films=untitled)), {}) == 0
    assert set(_titles(store)) == {"f2", "f3", "f4"}
    assert [(r["id"], r["reasons"]) for r in store.quarantine().collect()] == [("f1", ["title_null"])]


def test_compaction_keeps_documents_and_deletes(spark):
    store = DocumentStore(spark, new_workspace(spark, "test-compact")).bootstrap()
    store.commit(checked_documents(catalogue(spark)), {"film_work_data": day(1)})
    renamed = [(f[0], "New", *f[2:]) if f[0] == "f2" else f for f in FILMS]
    ids = spark.createDataFrame([("f2",)], "id string")
    store.commit(checked_documents(catalogue(spark, films=renamed), ids=ids), {"film_work_data": day(3)},
                 deletes=spark.createDataFrame([("f4",)], "id string"))
    compact = store.compact(new_workspace(spark, "test-compacted"))
    assert _titles(compact) == _titles(store) == {"f1": "Summer Camp", "f2": "New", "f3": "Новые фильмы"}
    assert compact.cursor_values() == {"film_work_data": day(3)} and compact.committed_cycle() == 0


def test_size_check_moves_no_rows(spark):
    marked = bounded_broadcast(spark.range(10), 9)
    assert "Limit" not in marked._jdf.queryExecution().toString()
    assert "broadcast" not in marked._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" in bounded_broadcast(spark.range(10), 10)._jdf.queryExecution().logical().toString().lower()


def test_cluster_without_a_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context

        class conf:
            get = staticmethod(lambda key, default: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session)


def test_table_without_a_column_is_refused(spark):
    root = new_workspace(spark, "test-drifted")
    catalogue(spark).person_film_work.drop("role").write.parquet(f"{root}/person_film_work.parquet")
    with pytest.raises(ValueError, match="role string"):
        read_table(spark, root, "person_film_work")


def test_wrong_id_in_a_stored_body_is_stale(spark):
    cat = catalogue(spark)
    docs = checked_documents(cat).where("id = 'f4'").drop("reasons", "rating_valid")
    body = F.to_json(F.struct(*[
        F.lit("other").alias(c) if c == "id" else F.col(c) for c in docs.columns]), {"ignoreNullFields": "false"})
    stored = docs.select(F.col("id").alias("doc_id"), body.alias("body"), F.lit(day(1)).cast("timestamp_ntz").alias("indexed_at"))
    row = index_drift(cat, stored).where("id = 'f4'").first()
    assert (row["status"], row["differs"]) == ("stale", ["id"])


def test_link_reports_with_one_person_on_most_credits(spark):
    credits = CREDITS + [("f1", "p8", "actor")] * 500 + [("f2", "p2", "writer")] * 300
    cat = catalogue(spark, credits=credits)
    missing = {r["missing_id"]: r["links"] for r in reports.dangling_link_report(cat).where("link_column = 'person_id'").collect()}
    assert missing == {"p8": 500, "p9": 1}
    sizes = {r["entity_id"]: (r["films"], r["links"]) for r in reports.fanout_size_profile(cat).where("feed = 'person'").collect()}
    assert sizes["p2"] == (2, 302) and "p8" not in sizes
