from pyspark.sql import functions as F

from cinedex.operators import documents, quality, reports
from golden import catalogue


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_documents_follow_the_document_model(spark):
    docs = by_id(documents.film_documents(catalogue(spark)))
    assert docs["f1"]["imdb_rating"] == 8.5
    assert docs["f1"]["genres_names"] == ["Comedy", "Sci-Fi"]
    assert docs["f1"]["directors_names"] == ["Greg Camp"]
    assert docs["f1"]["actors_names"] == ["Greg Camp"]
    assert docs["f1"]["writers_names"] == ["Ann Lee", "Ann Lee"]
    assert docs["f2"]["imdb_rating"] == 0.0
    assert docs["f2"]["directors"] == [] and docs["f2"]["writers_names"] == ["Ann Lee"]
    assert docs["f3"]["imdb_rating"] is None
    assert docs["f3"]["genres_names"] == ["Sci-Fi"] and docs["f3"]["actors"] == []
    assert all(docs["f4"][c] == [] for c in ("genres", "directors", "actors", "writers"))


def test_ratings_and_rejects(spark):
    # Made-up rows: each exercises one validation rule.
    films = [
        ("r1", None, None, "7", "movie", None, None),
        ("r2", "T", None, "N/A", None, None, None),
        ("r3", "T", None, " 6.1", "movie", None, None),
        ("r4", "T", None, "", "movie", None, None),
        ("r5", "T", None, "7,5", "movie", None, None),
        ("r6", "T", None, "0.0", "movie", None, None),
    ]
    cat = catalogue(spark, films=films, people=[("px", None, None, None)], credits=[("r6", "px", "actor")],
                    genre_links=[])
    ratings = {r["id"]: (r["imdb_rating"], r["valid"]) for r in documents.normalize_ratings(cat.film_work).collect()}
    assert ratings == {"r1": (7.0, True), "r2": (None, False), "r3": (6.1, True), "r4": (None, True),
                       "r5": (None, False), "r6": (0.0, True)}
    rejected = {r["id"]: r["reasons"] for r in quality.record_validation(cat).collect()}
    assert rejected == {"r1": ["title_null"], "r2": ["type_null", "rating_invalid"], "r5": ["rating_invalid"],
                        "r6": ["person_name_null"]}


def test_documents_for_ids_equal_the_full_build_filtered(spark):
    cat = catalogue(spark)
    ids = spark.createDataFrame([("f2",), ("f2",), ("zz",), ("f3",)], "id string")
    part = documents.documents_for_ids(cat, ids)
    full = documents.film_documents(cat).where(F.col("id").isin("f2", "f3"))
    assert sorted(part.collect()) == sorted(full.collect())


def test_facet_sort_and_lookup(spark):
    docs = quality.valid_documents(catalogue(spark))
    facet = [(r["key"], r["doc_count"], r["position"]) for r in reports.terms_facet(docs).collect()]
    assert facet == [("Comedy", 2, 1), ("Sci-Fi", 2, 2)]
    titles = [r["id"] for r in reports.sort_by_title(docs, 3).orderBy("position").collect()]
    assert titles == ["f4", "f1", "f2"]
    assert [r["id"] for r in reports.term_lookup(docs, "genres_names", "Sci-Fi").collect()] in (["f1", "f3"],
                                                                                                 ["f3", "f1"])


def test_strict_mapping_and_placeholders(spark):
    # Made-up stored bodies, one per malformation.
    bodies = [
        ("ok", '{"id": "ok", "title": "T", "imdb_rating": 7.5, "actors": [{"id": "a", "name": "N"}]}'),
        ("top", '{"id": "top", "extra": 1}'),
        ("nested", '{"id": "nested", "actors": [{"id": "a", "name": "N", "age": 3}]}'),
        ("rating", '{"id": "rating", "imdb_rating": "N/A"}'),
        ("text_rating", '{"id": "text_rating", "imdb_rating": "7.5", "description": "N/A"}'),
        ("broken", '{"id": '),
        ("list", '[1, 2]'),
    ]
    index_docs = spark.createDataFrame([(d, b, None) for d, b in bodies], "doc_id string, body string, indexed_at timestamp_ntz")
    reasons = {r["doc_id"]: r["reasons"] for r in quality.strict_mapping(index_docs).collect()}
    assert reasons == {"top": ["unknown_field"], "nested": ["unknown_nested_field"], "rating": ["wrong_type"],
                       "broken": ["not_json"], "list": ["not_json"]}
    parsed = {r["doc_id"]: r for r in quality.parse_documents(index_docs).collect()}
    assert parsed["text_rating"]["imdb_rating"] == 7.5 and parsed["ok"]["actors"][0]["name"] == "N"
    audit = {r["field"]: r["documents"] for r in quality.placeholder_audit(index_docs).collect()}
    assert audit == {"imdb_rating": 1, "description": 1}
