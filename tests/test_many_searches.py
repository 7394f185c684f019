"""Batches of searches over many slices give the hits of single searches, and only a slice's best hits leave it."""

from collections import defaultdict

import pytest

from cinedex.operators import many_searches

WORDS = ["camp", "lamp", "lake", "snow"]


@pytest.fixture
def small_cells(monkeypatch):
    """Slices and blocks so small that a few rows fill many."""
    monkeypatch.setattr(many_searches, "SLICE_POSTINGS", 100)
    monkeypatch.setattr(many_searches, "LEAST_TERMS", 10)


@pytest.fixture(scope="module")
def postings(spark):
    """Made-up postings: every third document holds a word twice, in two entries of a field."""
    rows = [("title", w, f"d{i:03d}", 0, 1.0 + i % 7) for i in range(150) for j, w in enumerate(WORDS) if i % (j + 1) == 0]
    rows += [("actors.name", "camp", f"d{i:03d}", e, 10.0 + i * e) for i in range(0, 150, 3) for e in (1, 2)]
    return spark.createDataFrame(rows, "field string, term string, id string, element int, impact double")


def test_only_the_best_hits_of_each_slice_are_ranked(spark, postings, small_cells, monkeypatch):
    ranked = []
    rank = many_searches.top_k_per_group
    monkeypatch.setattr(many_searches, "top_k_per_group", lambda df, *args, **kw: ranked.append(df.count()) or rank(df, *args, **kw))
    asked = [(q, f, WORDS[(q + n) % 4], 1.0 + n) for q in range(40) for n in range(2) for f in ("title", "actors.name")]
    terms = spark.createDataFrame(asked, "qkey long, field string, term string, weight double")
    sizes = spark.createDataFrame([(q, 3) for q in range(40)], "qkey long, k int")
    got = defaultdict(list)
    for r in many_searches.best_hits(terms, postings, sizes).orderBy("qkey", "position").collect():
        got[r["qkey"]].append((r["id"], round(r["score"], 9), r["total"]))

    units = defaultdict(float)
    held = postings.collect()
    for q, field, term, weight in asked:
        for p in held:
            if (p["field"], p["term"]) == (field, term):
                units[q, p["id"], field, p["element"]] += weight * p["impact"]
    fields = defaultdict(list)
    for (q, id_, field, _), score in units.items():
        fields[q, id_, field].append(score)
    best = defaultdict(dict)
    for (q, id_, _), scores in fields.items():
        best[q][id_] = max(best[q].get(id_, 0.0), sum(scores) / len(scores))
    for q in range(40):
        first = sorted(best[q].items(), key=lambda hit: (-hit[1], hit[0]))[:3]
        assert got[q] == [(id_, round(score, 9), len(best[q])) for id_, score in first]
    slices = -(-len(held) // 100)
    assert ranked[0] <= 40 * 3 * slices < sum(map(len, best.values()))


def test_equal_rounded_scores_are_ordered_by_id(spark, small_cells):
    rows = [("title", "camp", f"d{i}", 0, 1.0 + i * 1e-9) for i in range(9)]
    postings = spark.createDataFrame(rows, "field string, term string, id string, element int, impact double")
    terms = spark.createDataFrame([(1, "title", "camp", 1.0)], "qkey long, field string, term string, weight double")
    sizes = spark.createDataFrame([(1, 2)], "qkey long, k int")
    hits = many_searches.best_hits(terms, postings, sizes, digits=6).orderBy("position").collect()
    assert [tuple(h) for h in hits] == [(1, "d0", 1.0, 1, 9), (1, "d1", 1.0, 2, 9)]


def test_hits_of_two_sides_are_countedby_document(spark, postings, small_cells):
    terms = spark.createDataFrame([(q, "title", w) for q, w in enumerate(WORDS)] + [(0, "title", "snow")],
                                  "qkey long, field string, term string")
    got = many_searches.compare_hits((terms, postings.where("id < 'd100'")), (terms, postings.where("id >= 'd050'"))).collect()
    assert {r["qkey"]: tuple(r)[1:] for r in got} == {0: (100, 100, 50, 50), 1: (50, 50, 25, 25), 2: (34, 33, 17, 16), 3: (25, 25, 13, 13)}


def test_many_postings_are_sent_once():
    slices, blocks = many_searches._cells(postings=7_600_000, terms=400_000, busy=24)
    assert blocks == 1 and slices >= 24
    assert many_searches._cells(postings=40_000, terms=400_000, busy=24) == (1, 20)


def test_a_document_is_sent_as_one_row(spark):
    rows = [(f"d{i}", t, 0.5 * t) for i in range(3) for t in range(100)]
    held = spark.createDataFrame(rows, "id string, t long, impact double").coalesce(1)
    packed = many_searches.by_document(held)
    assert packed.count() == 3
    flat = many_searches._flat(packed.toArrow())
    assert sorted(tuple(r.values()) for r in flat.to_pylist()) == rows
