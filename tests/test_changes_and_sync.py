import datetime as dt

from pyspark.sql import functions as F

from cinedex.operators import changes as ch
from cinedex.plans import sync
from cinedex.plans.store import DocumentStore
from cinedex.session import new_workspace
from golden import FILMS, catalogue, day


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_strict_film_cursor(spark):
    cat = catalogue(spark)
    assert ids(ch.fanout(cat, ch.FILM_FEED, day(2))) == ["f4"]


def test_batch_never_splits_a_tie(spark):
    cat = catalogue(spark)
    batch = ch.next_change_batch(cat, {}, n=2, feeds=(ch.FILM_FEED,))
    assert ids(batch) == ["f1", "f2", "f3"]


def test_fanout_ignores_role_and_cursor_moves_without_films(spark):
    cat = catalogue(spark)
    assert ids(ch.fanout(cat, ch.PERSON_FEED, day(2))) == []
    store = DocumentStore(spark, new_workspace(spark, "test-person")).bootstrap()
    store.seed(None, {"person_data": day(2)})
    result = sync.run_cycle(cat, store, feeds=(ch.PERSON_FEED,))
    assert result.documents.count() == 0
    assert store.cursor_values()["person_data"] == day(5)
    genre = ch.fanout(cat, ch.GENRE_FEED, day(1))
    assert ids(genre) == ["f1", "f3"]


def test_person_change_reaches_all_its_films(spark):
    people = [("p2", "Greg Stone", day(1), day(9))]
    cat = catalogue(spark, people=people)
    assert ids(ch.fanout(cat, ch.PERSON_FEED, day(5))) == ["f2", "f3"]


def test_incremental_equals_full_rebuild_and_replay_changes_nothing(spark):
    cat = catalogue(spark)
    store = DocumentStore(spark, new_workspace(spark, "test-sync")).bootstrap()
    store.seed(None, {})
    first = sync.run_cycle(cat, store)
    assert ids(first.documents) == ["f1", "f2", "f3", "f4"]
    again = sync.run_cycle(cat, store)
    assert again.cycle is None
    edited = [f if f[0] != "f1" else ("f1", "Summer Camp", None, "8.5", "movie", day(1), day(9)) for f in FILMS]
    cat2 = catalogue(spark, films=edited)
    second = sync.run_cycle(cat2, store)
    assert ids(second.documents) == ["f1"]
    current = {r["id"]: r for r in store.documents().collect()}
    assert current["f1"]["description"] is None
    full = {r["id"]: r for r in cat2_full(spark, cat2)}
    assert current == full


def cat2_full(spark, cat):
    from cinedex.operators.quality import valid_documents
    return valid_documents(cat).collect()


def test_stop_between_write_and_cursor_loses_nothing(spark):
    cat = catalogue(spark)
    store = DocumentStore(spark, new_workspace(spark, "test-crash")).bootstrap()
    store.seed(None, {})
    # A cycle that stopped after writing a (wrong) document but before its cursors.
    from cinedex.operators.quality import checked_documents
    from cinedex.schema import DOCUMENT_FIELDS
    half = (checked_documents(cat).where(F.col("id") == "f1").withColumn("title", F.lit("half-written"))
            .select(*DOCUMENT_FIELDS, "reasons", F.lit(False).alias("deleted"), F.lit("valid").alias("status")))
    half.write.mode("overwrite").partitionBy("status").parquet(f"{store.documents_path}/cycle=1/attempt=stopped")
    assert store.committed_cycle() == 0
    assert store.documents().count() == 0
    result = sync.run_cycle(cat, store)
    assert result.cycle == 1
    titles = {r["id"]: r["title"] for r in store.documents().collect()}
    assert titles["f1"] == "Summer Camp" and len(titles) == 4


def test_catch_up_drains_in_bounded_cycles(spark):
    cat = catalogue(spark)
    store = DocumentStore(spark, new_workspace(spark, "test-catch")).bootstrap()
    store.seed(None, {})
    first, cycles = sync.catch_up(cat, store, batch_size=1)
    assert cycles >= 3
    assert ids(store.written_since(first)) == ["f1", "f2", "f3", "f4"]
    assert store.cursor_values()["film_work_data"] == day(3)
    assert store.cursor_values()["person_data"] == day(5)


def test_catch_up_builds_the_films_of_many_cycles_in_one_job(spark, monkeypatch):
    built = []
    checked = sync.checked_documents
    monkeypatch.setattr(sync, "checked_documents", lambda *args, **named: built.append(1) or checked(*args, **named))
    store = DocumentStore(spark, new_workspace(spark, "test-catch-once")).bootstrap()
    store.seed(None, {})
    first, cycles = sync.catch_up(catalogue(spark), store, batch_size=1)
    assert cycles == 3 and len(built) == 1
    # By cycle: films of day 1, 2, 3; those of people of day 1, 2 and 5; those of genres of day 1 and 4.
    assert [ids(store.cycle_documents(first + i)) for i in range(cycles)] == [["f1", "f2", "f3"], ["f1", "f2", "f3"], ["f4"]]
    moved = store._records().where(f"feed = 'film_work_data' and cycle >= {first}").orderBy("cycle").collect()
    assert [(r["cycle"], r["updated_at"]) for r in moved] == [(first + i, day(1 + i)) for i in range(3)]


def test_lookback_returns_a_superset(spark):
    cat = catalogue(spark)
    plain = ch.affected_films(cat, {"film_work_data": day(2), "person_data": day(5), "genre_data": day(4)})
    wide = ch.affected_films(cat, {"film_work_data": day(2), "person_data": day(5), "genre_data": day(4)},
                             lookback=dt.timedelta(days=1))
    assert set(ids(plain)) <= set(ids(wide))
    assert ids(plain) == ["f4"]
    assert ids(wide) == ["f1", "f2", "f3", "f4"]
