"""Fixed schemas of the source tables and of the search document."""

from __future__ import annotations

from pyspark.sql import types as T

ENTRY = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
ENTRY_LIST = T.ArrayType(ENTRY)
NAME_LIST = T.ArrayType(T.StringType())

FILM_WORK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
PERSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
GENRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
PERSON_FILM_WORK = T.StructType([
    T.StructField("film_work_id", T.StringType()),
    T.StructField("person_id", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
GENRE_FILM_WORK = T.StructType([
    T.StructField("film_work_id", T.StringType()),
    T.StructField("genre_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
CURSORS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
ROW_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])
INDEX_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("indexed_at", T.TimestampNTZType()),
])
SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("query_text", T.StringType()),
    T.StructField("fuzziness", T.StringType()),
    T.StructField("size", T.IntegerType()),
])

SOURCE_SCHEMAS = {
    "film_work": FILM_WORK,
    "person": PERSON,
    "genre": GENRE,
    "person_film_work": PERSON_FILM_WORK,
    "genre_film_work": GENRE_FILM_WORK,
    "cursors": CURSORS,
    "row_changes": ROW_CHANGES,
    "index_docs": INDEX_DOCS,
    "search_requests": SEARCH_REQUESTS,
}

# The search document, fields in the order the index receives them.
DOCUMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("imdb_rating", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("filmwork_type", T.StringType()),
    T.StructField("genres_names", NAME_LIST),
    T.StructField("genres", ENTRY_LIST),
    T.StructField("directors_names", NAME_LIST),
    T.StructField("actors_names", NAME_LIST),
    T.StructField("writers_names", NAME_LIST),
    T.StructField("directors", ENTRY_LIST),
    T.StructField("actors", ENTRY_LIST),
    T.StructField("writers", ENTRY_LIST),
])
DOCUMENT_FIELDS = [f.name for f in DOCUMENT.fields]

# Roles that documents keep, each with the list it fills.
ROLE_LISTS = {"director": "directors", "actor": "actors", "writer": "writers"}
ENTITY_LISTS = ["genres", "directors", "actors", "writers"]

# Sync feeds: cursor name, source table.
FEEDS = {"film_work_data": "film_work", "person_data": "person", "genre_data": "genre"}
FEED_OF_TABLE = {table: feed for feed, table in FEEDS.items()}
