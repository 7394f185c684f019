from pyspark.sql import functions as F

from cinedex.operators import analysis
from cinedex.operators.quality import valid_documents
from cinedex.plans import suggest
from cinedex.plans.suggest import suggest_genres
from golden import catalogue, day

# Made-up catalogue: comedies and westerns use different words and people.
WORDS = {"g1": ["laugh", "joke", "party", "prank"], "g3": ["horse", "desert", "sheriff", "saloon"]}
STAFF = {"g1": "p1", "g3": "p2"}


def test_held_out_films_get_their_genre_back(spark):
    films, credits, links, held_out = [], [], [], {}
    for n in range(40):
        g = "g1" if n % 2 == 0 else "g3"
        fid = f"f{n:02d}"
        w = WORDS[g]
        films.append((fid, f"{w[n % 4]} story", f"{w[(n + 1) % 4]} and {w[(n + 2) % 4]}", "5.0", "movie",
                      day(1), day(1)))
        credits.append((fid, STAFF[g], "actor"))
        if n % 5 == 0:
            held_out[fid] = g
        else:
            links.append((fid, g))
    cat = catalogue(spark, films=films, credits=credits, genre_links=links)
    docs = valid_documents(cat)
    postings = analysis.term_postings(docs, ["title", "description"])
    top = suggest_genres(docs, postings, 1).where(F.col("rank") == 1)
    predicted = {r["id"]: r["genre_id"] for r in top.collect()}
    assert set(predicted) == set(held_out)
    accuracy = sum(predicted[f] == g for f, g in held_out.items()) / len(held_out)
    assert accuracy >= 0.75


def test_widespread_and_rare_features_score_alike(spark, monkeypatch):
    docs = valid_documents(catalogue(spark, genre_links=[("f1", "g1"), ("f2", "g3")]))
    postings = analysis.term_postings(docs, ["title", "description"])
    features = suggest.film_features(docs, postings)
    assert features.count() < postings.count()  # terms of a film travel together
    expected = sorted(map(tuple, suggest_genres(docs, postings, 2).collect()))
    monkeypatch.setattr(suggest, "FEATURE_LIMIT", 0)
    monkeypatch.setattr(suggest, "WIDESPREAD", 2)
    got = sorted(map(tuple, suggest_genres(docs, postings, 2).collect()))
    assert expected and [(*r[:3], round(r[3], 9), r[4]) for r in got] == [(*r[:3], round(r[3], 9), r[4]) for r in expected]
