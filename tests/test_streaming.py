import datetime as dt

from cinedex.plans.store import DocumentStore
from cinedex.schema import ROW_CHANGES
from cinedex.session import new_workspace
from cinedex.streaming.sync_stream import change_stream, start_sync_stream
from golden import catalogue, day


def _write_changes(spark, folder, rows):
    spark.createDataFrame(rows, ROW_CHANGES).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, folder, cat, store, checkpoint):
    query = start_sync_stream(spark, change_stream(spark, folder, files_per_batch=1), lambda: cat, store,
                              checkpoint, available_now=True)
    query.awaitTermination()
    return query


def test_stream_restart_neither_repeats_nor_loses(spark):
    cat = catalogue(spark)
    root = new_workspace(spark, "test-stream")
    folder, checkpoint = f"{root}/changes", f"{root}/checkpoint"
    store = DocumentStore(spark, f"{root}/target")
    t = dt.datetime(2021, 2, 1)
    # Made-up change records: a film edit, its redelivery, and a record with no timestamp.
    _write_changes(spark, folder, [(1, "film_work", "f1", day(1), t), (1, "film_work", "f1", day(1), t),
                                   (2, "genre", "g3", None, t)])
    _run(spark, folder, cat, store, checkpoint)
    assert sorted(r["id"] for r in store.documents().collect()) == ["f1"]
    first_cycles = store.committed_cycle()

    _run(spark, folder, cat, store, checkpoint)
    assert store.committed_cycle() == first_cycles

    _write_changes(spark, folder, [(3, "person", "p2", day(1), t), (4, "person", "p404", day(1), t)])
    _run(spark, folder, cat, store, checkpoint)
    assert store.committed_cycle() == first_cycles + 1
    assert sorted(r["id"] for r in store.documents().collect()) == ["f1", "f2", "f3"]
