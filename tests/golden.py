"""A four-film catalogue whose documents, changes and searches are worked out by hand."""

from __future__ import annotations

import datetime as dt

from cinedex.schema import FILM_WORK, GENRE, GENRE_FILM_WORK, PERSON, PERSON_FILM_WORK
from cinedex.sources.tables import Catalogue


def day(d: int) -> dt.datetime:
    return dt.datetime(2021, 1, d)


FILMS = [
    ("f1", "Summer Camp", "Two friends go camping", "8.5", "movie", day(1), day(1)),
    ("f2", "The Lamp", None, "0.0", "movie", day(1), day(2)),
    ("f3", "Новые фильмы", "Rock n roll", None, "tv_show", day(1), day(2)),
    ("f4", "Alone", "Nobody is credited", "5.0", "movie", day(1), day(3)),
]
PEOPLE = [
    ("p1", "Greg Camp", day(1), day(1)),
    ("p2", "Greg Stone", day(1), day(1)),
    ("p3", "Ann Lee", day(1), day(2)),
    ("p4", "Ann Lee", day(1), day(2)),
    ("p5", "Max Idle", day(1), day(5)),
]
GENRES = [
    ("g1", "Comedy", None, day(1), day(1)),
    ("g2", "Sci-Fi", None, day(1), day(4)),
    ("g3", "Western", None, day(1), day(1)),
]
CREDITS = [
    ("f1", "p1", "actor"), ("f1", "p1", "actor"), ("f1", "p1", "director"), ("f1", "p3", "writer"),
    ("f1", "p4", "writer"), ("f2", "p2", "actor"), ("f2", "p3", "writer"), ("f3", "p2", "producer"),
    ("f3", "p9", "actor"),
]
GENRE_LINKS = [("f1", "g1"), ("f1", "g2"), ("f2", "g1"), ("f3", "g2")]


def catalogue(spark, films=FILMS, people=PEOPLE, genres=GENRES, credits=CREDITS, genre_links=GENRE_LINKS) -> Catalogue:
    return Catalogue(
        spark.createDataFrame(films, FILM_WORK),
        spark.createDataFrame(people, PERSON),
        spark.createDataFrame(genres, GENRE),
        spark.createDataFrame([c + (day(1),) for c in credits], PERSON_FILM_WORK),
        spark.createDataFrame([g + (day(1),) for g in genre_links], GENRE_FILM_WORK),
    )
