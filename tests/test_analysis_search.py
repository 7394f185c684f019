import pytest
from pyspark.sql import functions as F

from cinedex.functions.stemmers import english_stem, osa_distance, porter_stem, russian_stem
from cinedex.functions.text import words
from cinedex.operators import analysis, search
from cinedex.operators.quality import valid_documents
from cinedex.operators.ranking import global_position, top_k_per_group
from golden import catalogue, day


def tokens_of(spark, text):
    return spark.createDataFrame([(text,)], "t string").select(words(F.col("t")).alias("w")).first()["w"]


def test_word_segmentation(spark):
    assert tokens_of(spark, "Greg's 3.14 sci-fi N//A") == ["greg's", "3.14", "sci", "fi", "n", "a"]
    assert tokens_of(spark, "Новые ФИЛЬМЫ, e.g. U.S.A!") == ["новые", "фильмы", "e.g", "u.s.a"]
    assert tokens_of(spark, "1,000,000 a_b ___ ") == ["1,000,000", "a_b"]
    assert tokens_of(spark, None) == []
    assert tokens_of(spark, "ABCカタカナー日本 ひら3") == ["abc", "カタカナー", "日", "本", "ひ", "ら", "3"]
    assert tokens_of(spark, "สวัสดี ๑๒ ລາວ") == ["ส", "วั", "ส", "ดี", "๑๒", "ລ", "າ", "ວ"]
    long = "x" * 600
    assert tokens_of(spark, long) == ["x" * 255, "x" * 255, "x" * 90]


def test_porter_vectors():
    pairs = {"caresses": "caress", "ponies": "poni", "agreed": "agre", "motoring": "motor", "hopping": "hop",
             "happy": "happi", "relational": "relat", "generalizations": "gener", "oscillators": "oscil",
             "adjustment": "adjust", "adoption": "adopt", "controll": "control", "camping": "camp"}
    assert {w: porter_stem(w) for w in pairs} == pairs
    assert english_stem("greg's") == "greg'"
    assert english_stem("фильмы") == "фильмы"


def test_russian_vectors():
    pairs = {"красивая": "красив", "книгами": "книг", "подумавши": "подума", "осторожность": "осторожн",
             "ёлка": "елк", "фильмы": "фильм", "фильм": "фильм"}
    assert {w: russian_stem(w) for w in pairs} == pairs


def test_osa_distance():
    assert osa_distance("camp", "cmap") == 1
    assert osa_distance("camp", "lamp") == 1
    assert osa_distance("kitten", "sitting") == 3
    assert osa_distance("ca", "abc") == 3


def _postings(spark, fields=None):
    docs = valid_documents(catalogue(spark))
    return docs, analysis.term_postings(docs, fields)


def test_postings_counts(spark):
    _, postings = _postings(spark)
    rows = {(r["field"], r["term"], r["id"], r["element"]): (r["tf"], r["length"]) for r in postings.collect()}
    assert rows[("description", "camp", "f1", 0)] == (1, 4)
    assert rows[("writers_names", "ann", "f1", 0)] == (2, 4)
    assert rows[("writers.name", "ann", "f1", 1)] == (1, 2)
    assert rows[("title", "фильм", "f3", 0)] == (1, 2)
    assert ("description", "n", "f3", 0) in rows


def test_fuzzy_expansion_equals_brute_force(spark):
    _, postings = _postings(spark)
    vocab = [r["term"] for r in postings.where(F.col("field") == "title").select("term").distinct().collect()]
    for text in ("camp", "cmap", "sumer", "lamps", "a"):
        got = {(r["query_term"], r["term"], r["edits"])
               for r in search.fuzzy_expansion(spark, postings, "title", text).collect()}
        q = english_stem(text)
        allow = 0 if len(q) <= 2 else 1 if len(q) <= 5 else 2
        want = {(q, t, osa_distance(q, t)) for t in vocab if osa_distance(q, t) <= allow}
        assert got == want, text


def test_hand_computed_searches(spark):
    docs, postings = _postings(spark)
    fields = ["actors_names", "writers_names", "title", "description", "genres_names"]
    camp = {r["id"]: round(r["score"], 6) for r in search.multi_match(spark, postings, fields, "camp", True).collect()}
    assert camp == {"f1": 1.059496, "f2": 1.045555}
    cmap = {r["id"] for r in search.multi_match(spark, postings, fields, "cmap", True).collect()}
    assert cmap == {"f1"}
    nested = search.top_hits(search.nested_match(spark, postings, "actors", "Greg Camp"), 10)
    assert [r["id"] for r in nested.orderBy("position").collect()] == ["f1", "f2"]
    assert [r["id"] for r in search.match_query(spark, postings, "title", "фильм").collect()] == ["f3"]
    hits = {r["id"]: r["fields"] for r in search.all_fields_search(spark, docs, postings, "N//A").collect()}
    assert hits == {"f3": ["description"]}
    assert search.bool_must(spark, postings, [("title", "camp"), ("description", "")]).count() == 0


def test_ranking_helpers_equal_brute_force(spark):
    rows = [(g, i, (i * 7919) % 13) for g in ("hot", "cold") for i in range(200 if g == "hot" else 5)]
    df = spark.createDataFrame(rows, "g string, i int, v int")
    got = {(r["g"], r["i"], r["position"]) for r in
           top_k_per_group(df, ["g"], [F.desc("v"), F.asc("i")], 3, salt_key="i").collect()}
    want = set()
    for g in ("hot", "cold"):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        want |= {(g, r[1], p + 1) for p, r in enumerate(ordered)}
    assert got == want
    pos = {r["i"]: r["position"] for r in global_position(df.repartition(4), [F.asc("v"), F.asc("i"),
                                                                               F.asc("g")]).collect()
           if r["g"] == "hot"}
    ordered = sorted(rows, key=lambda r: (r[2], r[1], r[0]))
    expect = {r[1]: p + 1 for p, r in enumerate(ordered) if r[0] == "hot"}
    assert pos == expect


def test_lookup_join_splits_hot_keys_without_changing_the_result(spark):
    from cinedex.operators.joins import lookup_join
    # Made-up facts: key k0 holds a third of all rows.
    facts = spark.createDataFrame([(f"k{0 if i % 3 == 0 else i % 50}", i) for i in range(600)] + [(None, -1)],
                                  "k string, v int")
    dim = spark.createDataFrame([(f"k{i}", f"name{i}") for i in range(40)], "dk string, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = facts.join(dim, facts.k == dim.dk, how)
        split = lookup_join(facts, dim, "k", "dk", how, limit=10, hot_rows=100, max_hot=5)
        assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr), how


def test_clauses_must_meet_in_one_entry(spark):
    people = [("p1", "Greg Camp", day(1), day(1)), ("p2", "Greg Stone", day(1), day(1)), ("p3", "Ann Camp", day(1), day(1))]
    credits = [("f1", "p1", "actor"), ("f1", "p3", "actor"), ("f2", "p2", "actor"), ("f2", "p3", "actor")]
    postings = analysis.term_postings(valid_documents(catalogue(spark, people=people, credits=credits)), ["actors.name"])
    match = lambda *texts: {r["id"]: (round(r["score"], 9), r["entries"]) for r in
                            search.same_entry_match(spark, postings, "actors", list(texts)).collect()}
    nested = {r["id"]: (round(r["score"], 9), r["entries"]) for r in search.nested_match(spark, postings, "actors", "greg camp").collect()}
    assert match("greg camp") == nested and set(nested) == {"f1", "f2"}
    both = match("CAMP", "greg")
    assert both.keys() == {"f1"} and both["f1"][1] == 1 and both == match("greg", "camp")
    assert match("greg", "greg")["f2"][0] == pytest.approx(2 * match("greg")["f2"][0])
    assert match("greg", "...") == {} and match("stone", "ann") == {}


def test_few_and_many_fuzzy_terms_find_the_same(spark, monkeypatch):
    vocabulary = spark.createDataFrame([("title", t) for t in (
        "camp", "cmap", "acmp", "lamp", "amp", "cramps", "summer", "smumer", "smumre", "sumer", "mmuser", "xx", "xy", "", "лампа")], "field string, term string")
    asked = spark.createDataFrame([("q", "title", t) for t in ("camp", "summer", "xx", "лмапа", "summre")] + [("r", "other", "camp")],
                                  "qkey string, field string, qterm string")
    find = lambda: {tuple(r) for r in search.fuzzy_expansions(asked, vocabulary).collect()}
    direct = find()
    monkeypatch.setattr(search, "DIRECT_TERMS", 0)
    assert direct == find()
    assert ("q", "title", "summer", "smumre", 2) in direct and ("q", "title", "camp", "cmap", 1) in direct
