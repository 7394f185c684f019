"""Several writers on one store, and repair of a stored index, on the golden catalogue and made-up edits of it."""

import datetime as dt

from pyspark.sql import functions as F

from cinedex.operators.drift import index_repair
from cinedex.operators.quality import checked_documents, valid_documents
from cinedex.plans import sync
from cinedex.plans.store import DocumentStore
from cinedex.schema import DOCUMENT_FIELDS
from cinedex.session import new_workspace
from golden import CREDITS, FILMS, GENRE_LINKS, PEOPLE, catalogue, day


def _store(spark, name):
    return DocumentStore(spark, new_workspace(spark, name)).bootstrap()


def _documents(store):
    return {r["id"]: r for r in store.documents().collect()}


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id string")


def test_writers_that_start_from_the_same_cycle_both_keep_their_documents(spark):
    cat, store = catalogue(spark), _store(spark, "test-two-writers")
    seen = store.attempts()
    for film in ("f1", "f2"):  # the second has not seen the first's commit
        store.commit(checked_documents(cat, ids=_ids(spark, film)), {}, writer=film, seen=seen)
    assert _documents(store).keys() == {"f1", "f2"}


def test_a_document_that_two_writers_send_holds_the_changes_of_both(spark):
    store = _store(spark, "test-overlap")
    store.seed(valid_documents(catalogue(spark)), {})
    seen = store.attempts()
    # One writer read the sources when only the title had changed, the other when only the person had.
    films = [(f[0], "New title", *f[2:]) if f[0] == "f2" else f for f in FILMS]
    people = [(p[0], "New name", *p[2:]) if p[0] == "p2" else p for p in PEOPLE]
    current = catalogue(spark, films=films, people=people)
    rebuild = lambda ids: checked_documents(current, ids=ids)
    for old in (catalogue(spark, films=films), catalogue(spark, people=people)):
        store.commit(checked_documents(old, ids=_ids(spark, "f2", "f4")), {}, seen=seen, rebuild=rebuild)
    film = _documents(store)["f2"]
    assert (film["title"], film["actors_names"]) == ("New title", ["New name"])


def test_a_writer_that_stops_before_it_is_done_keeps_its_cursor(spark):
    cat, store = catalogue(spark), _store(spark, "test-stopped")
    store.seed(None, {"film_work_data": day(2)})
    seen = store.attempts()
    store.commit(checked_documents(cat, ids=_ids(spark, "f4")), {"person_data": day(5)})

    def stop(ids):
        raise RuntimeError("stopped")

    try:
        store.commit(checked_documents(cat, ids=_ids(spark, "f4")), {"film_work_data": day(3)}, seen=seen, rebuild=stop)
    except RuntimeError:
        pass
    assert store.cursor_values() == {"film_work_data": day(2), "person_data": day(5)}
    assert sync.run_cycle(cat, store).marks["film_work_data"] == day(3)


def test_three_feeds_at_once_equal_one_cycle(spark):
    cat = catalogue(spark)
    alone, together = _store(spark, "test-alone"), _store(spark, "test-together")
    for store in (alone, together):
        store.seed(valid_documents(cat).where("id = 'f4'").withColumn("title", F.lit("old")), {"film_work_data": day(1)})
    sync.run_cycle(cat, alone)
    sync.run_feeds_at_once(cat, together)
    assert _documents(together) == _documents(alone)
    assert together.cursor_values() == alone.cursor_values() == {"film_work_data": day(3), "person_data": day(5), "genre_data": day(4)}
    sent = {f: sorted(r["id"] for r in together.sent_ids(f).collect()) for f in together.cursor_values()}
    assert sent == {"film_work_data": ["f2", "f3", "f4"], "person_data": ["f1", "f2", "f3"], "genre_data": ["f1", "f2", "f3"]}


def _stored(docs):
    body = F.to_json(F.struct(*DOCUMENT_FIELDS), {"ignoreNullFields": "false"})
    return docs.select(F.col("id").alias("doc_id"), body.alias("body"), F.lit(dt.datetime(2021, 1, 1)).cast("timestamp_ntz").alias("indexed_at"))


def test_repair_finds_links_and_deletes_without_times_of_change(spark):
    stored = _stored(valid_documents(catalogue(spark)))
    # A credit is gone, a genre link is new and a film is deleted; no row has another time of change. One film has lost its title.
    films = [(f[0], None, *f[2:]) if f[0] == "f3" else f for f in FILMS if f[0] != "f4"]
    now = catalogue(spark, films=films, credits=[c for c in CREDITS if c[:2] != ("f2", "p2")], genre_links=GENRE_LINKS + [("f1", "g3")])
    changes = index_repair(now, stored)
    assert {(r["id"], r["action"], *r["reasons"]) for r in changes.collect()} == {
        ("f1", "upsert"), ("f2", "upsert"), ("f3", "reject", "title_null"), ("f4", "delete")}
    store = _store(spark, "test-repair")
    store.seed(valid_documents(catalogue(spark)), {})
    store.commit(changes.where("action != 'delete'"), {}, deletes=changes.where("action = 'delete'").select("id"))
    assert _documents(store).keys() == {"f1", "f2", "f3"} and [r["id"] for r in store.quarantine().collect()] == ["f3"]
    again = index_repair(now, _stored(store.documents())).where("action != 'reject'")
    assert again.isEmpty()


def test_null_lists_are_repaired(spark):
    cat = catalogue(spark)
    broken = valid_documents(cat).withColumn("writers", F.when(F.col("id") != "f4", F.col("writers")))
    assert [(r["id"], r["writers"]) for r in index_repair(cat, _stored(broken)).collect()] == [("f4", [])]
