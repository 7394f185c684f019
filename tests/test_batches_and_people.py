"""Catch-up plans, resync of feed gaps, cleaned catalogues and people, on rows that are made up here."""

import datetime as dt
import random

import pytest
from cinedex.operators.cleaning import clean_catalogue
from cinedex.operators.people import person_documents
from cinedex.operators.quality import valid_documents
from cinedex.plans import sync
from cinedex.plans.store import DocumentStore
from cinedex.schema import ROW_CHANGES
from cinedex.session import new_workspace
from golden import CREDITS, FILMS, GENRES, PEOPLE, catalogue, day


def test_missed_changes_rebuild_their_films(spark):
    at = dt.datetime(2021, 2, 1)
    # Made-up change records: p2's change came twice, f4's only in an older version, g2's without a time, the rest not at all.
    records = [(1, "person", "p2", day(1), at), (1, "person", "p2", day(1), at), (2, "film_work", "f4", day(2), at), (3, "genre", "g2", None, at)]
    others = [("film_work", "f1"), ("film_work", "f2"), ("film_work", "f3"), ("person", "p1"), ("person", "p3"), ("person", "p4"),
              ("person", "p5"), ("genre", "g1"), ("genre", "g3")]
    records += [(10 + i, feed, key, day(20), at) for i, (feed, key) in enumerate(others)]
    cat = catalogue(spark)
    missed = sync.missed_changes(cat, spark.createDataFrame(records, ROW_CHANGES))
    assert {tuple(r) for r in missed.collect()} == {("film_work_data", "f4", day(3), day(2)), ("genre_data", "g2", day(4), None)}
    store = DocumentStore(spark, new_workspace(spark, "test-gaps")).bootstrap()
    cycle = sync.resync_missed(cat, store, missed)
    assert {r["id"] for r in store.cycle_documents(cycle).collect()} == {"f1", "f3", "f4"} and store.cursor_values() == {}


def test_cleaned_catalogue(spark):
    # Deliberately untidy rows.
    films = [("f1", " Summer  Camp \n", " N/A", " 7,5 ", " Movie", day(1), day(1)), ("f2", "N/A", "", "N/A", "movie", day(1), day(1)),
             ("f3", "n/a", "N/A.", "", "tv_show", day(1), day(1))]
    people = [("p1", " Greg Camp\x85", day(1), day(1)), ("p2", " ", day(1), day(1))]
    genres = [("g2", " Sci-Fi", None, day(1), day(1)), ("g1", "sci-fi ", None, day(1), day(1)), ("g3", "N/A", None, day(1), day(1))]
    cat = catalogue(spark, films, people, genres, [("f1", "p1", " Actor"), ("f1", "p2", "actor"), ("f3", "p1", None)],
                    [("f1", "g1"), ("f1", "g2"), ("f1", "g3"), ("f3", "g2")])
    clean = clean_catalogue(cat)
    docs = {r["id"]: r for r in valid_documents(clean).collect()}
    assert docs.keys() == {"f1", "f3"}  # f2 has no title left
    assert tuple(docs["f1"])[:5] == ("f1", 7.5, "Summer  Camp", None, "movie")
    assert [tuple(g) for g in docs["f1"]["genres"]] == [tuple(g) for g in docs["f3"]["genres"]] == [("g1", "sci-fi")]
    assert docs["f1"]["actors_names"] == ["Greg Camp"] and docs["f3"]["title"] == "n/a" and docs["f3"]["description"] == "N/A."
    again = clean_catalogue(clean)
    for name in ("film_work", "person", "genre", "person_film_work", "genre_film_work"):
        one, two = getattr(clean, name), getattr(again, name)
        assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def test_people(spark):
    cat = catalogue(spark, credits=CREDITS + [("f4", "p1", "writer"), ("f3", "p1", "actor")], people=PEOPLE + [("p0", None, day(1), day(1))],
                    films=FILMS, genres=GENRES)
    got = {r["id"]: tuple(r)[1:] for r in person_documents(cat.person, valid_documents(cat)).collect()}
    assert got == {
        "p1": ("Greg Camp", 3, 1, 2, 1, ["Comedy", "Sci-Fi"], pytest.approx(6.75)),  # the unrated film is not in the mean
        "p2": ("Greg Stone", 1, 0, 1, 0, ["Comedy"], 0.0),
        "p3": ("Ann Lee", 2, 0, 0, 2, ["Comedy", "Sci-Fi"], 4.25),
        "p4": ("Ann Lee", 1, 0, 0, 1, ["Comedy", "Sci-Fi"], 8.5),
        "p5": ("Max Idle", 0, 0, 0, 0, [], None)}
