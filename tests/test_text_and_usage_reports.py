"""Token, term, search and usage reports on the four-film catalogue, with results worked out by hand."""

import datetime as dt
import json

import pytest

from cinedex.operators import analysis, reports, search
from cinedex.operators.joins import bounded_broadcast
from cinedex.operators.quality import valid_documents
from cinedex.plans.export import bulk_actions
from cinedex.session import materialize
from golden import catalogue


@pytest.fixture(scope="module")
def index(spark):
    docs = materialize(valid_documents(catalogue(spark)))
    return docs, materialize(analysis.term_postings(docs, ["title", "description", "genres_names"]))


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_tokens_and_stop_words(spark, index):
    tokens = analysis.corpus_tokens(index[0], ["title"])
    assert _rows(tokens.where("id = 'f2'")) == [("f2", "title", 0, 0, "the"), ("f2", "title", 0, 1, "lamp")]
    mixed = spark.createDataFrame([("title", "the"), ("title", "lamp"), ("title", "и"), ("actors.name", "the")],
                                  "field string, token string")
    assert _rows(analysis.stopword_filter(mixed)) == [("actors.name", "the"), ("title", "lamp")]


def test_term_and_field_statistics(index):
    stats = analysis.term_statistics(index[1])
    assert _rows(stats.where("field = 'genres_names'")) == [
        ("genres_names", "comedi", 2), ("genres_names", "fi", 2), ("genres_names", "sci", 2)]
    assert _rows(analysis.top_terms_per_field(stats, 1).where("field = 'genres_names'")) == [("genres_names", "comedi", 2, 1)]
    assert _rows(analysis.field_statistics(index[1]).where("field = 'title'")) == [("title", 4, 1.5)]
    assert _rows(analysis.distinct_terms_estimate(index[1]).where("field = 'title'")) == [("title", 6, 4)]


def _plan(df, capfd):
    capfd.readouterr()
    df.explain()
    return capfd.readouterr().out


def test_postings_count_terms_without_a_shuffle(spark, capfd):
    docs = spark.createDataFrame([("a", "Lamps and a lamp", [("1", "Lamps Lamp lamps")]), ("b", None, [])],
                                 "id string, title string, actors array<struct<id: string, name: string>>")
    postings = analysis.term_postings(docs, ["title", "actors.name"], materialize=False)
    assert _rows(postings) == [("actors.name", "lamp", "a", 0, 1, 3), ("actors.name", "lamps", "a", 0, 2, 3), ("title", "lamp", "a", 0, 2, 2)]
    assert "Exchange" not in _plan(postings, capfd)


def test_units_are_counted_from_few_rows(spark, index, capfd):
    """Document ids are not sent through an exchange to count units; thirds add up to whole units."""
    rows = [("title", term, str(i), 0, 1, 3) for i in range(1000) for term in "abc"] + [("title", "d", "x", 0, 5, 5)]
    postings = spark.createDataFrame(rows, "field string, term string, id string, element int, tf int, length int")
    for report, expected in ((analysis.field_statistics, ("title", 1001, 3005 / 1001)), (analysis.distinct_terms_estimate, ("title", 4, 1001))):
        assert _rows(report(postings)) == [expected]
        assert not any("Exchange" in line and " id#" in line for line in _plan(report(index[1]), capfd).splitlines())


def test_large_sides_are_not_sent_to_the_driver(spark):
    rows = spark.range(300_000)
    assert bounded_broadcast(rows) is rows


def test_all_clauses_must_match_and_scores_add(spark, index):
    clauses = [("title", "camp"), ("description", "friends")]
    single = [search.bm25_ranking(spark, index[1], *clause).first()["score"] for clause in clauses]
    (hit,) = search.bool_must(spark, index[1], clauses).collect()
    assert hit["id"] == "f1" and hit["score"] == pytest.approx(sum(single))


def test_field_listed_twice_scores_once(spark, index):
    once, twice = (search.multi_match(spark, index[1], fields, "lamp") for fields in (["title"], ["title", "title"]))
    assert _rows(once) == _rows(twice) != []


def test_facet_over_hits(spark, index):
    hits = search.match_query(spark, index[1], "description", "camping")
    facet = reports.terms_facet(index[0].join(hits, "id", "left_semi"), 100)
    assert _rows(facet.select("key", "doc_count")) == [("Comedy", 1), ("Sci-Fi", 1)]


def test_bulk_actions_carry_whole_documents(index):
    rows = bulk_actions(index[0].coalesce(1), 3).collect()
    assert sorted(sum(r["chunk"] == c for r in rows) for c in {r["chunk"] for r in rows}) == [1, 3]
    body = {r["id"]: json.loads(r["body"]) for r in rows}["f2"]
    assert body["doc_as_upsert"] and body["doc"]["title"] == "The Lamp" and body["doc"]["description"] is None
    assert all(json.loads(r["action"])["update"]["_id"] == r["id"] for r in rows)


def test_quantiles(spark, index):
    (movies,) = reports.rating_quantiles(index[0], (0.5,)).where("filmwork_type = 'movie'").collect()
    assert (movies["rating"], movies["documents"]) == (5.0, 3)
    start = dt.datetime(2021, 1, 1)
    # Made-up change records; the last one was delivered twice.
    records = [(i, "genre", "g1", start, start + dt.timedelta(seconds=lag)) for i, lag in [(1, 1), (2, 2), (3, 9), (3, 9)]]
    changes = spark.createDataFrame(records, "change_id long, feed string, entity_id string, "
                                             "updated_at timestamp_ntz, committed_at timestamp_ntz")
    (lag,) = reports.change_lag_quantiles(changes, (0.5,)).collect()
    assert (lag["lag_seconds"], lag["records"]) == (2, 3)
