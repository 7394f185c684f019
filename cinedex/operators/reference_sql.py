"""Reference SQL (DuckDB dialect) stating what the relational jobs return.

Each constant reads the catalogue tables as views under their own names and is
written independently of the Spark plans (joins and aggregates in plain SQL),
so tests can compare the two. Cursor-based statements read the `cursors` table.
"""

from __future__ import annotations

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_NUMBER = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"
RATING_VALUE = (f"CASE WHEN regexp_full_match({_TRIM.format(c='rating')}, {_NUMBER}) "
                f"THEN CAST({_TRIM.format(c='rating')} AS DOUBLE) END")
RATING_VALID = (f"(rating IS NULL OR {_TRIM.format(c='rating')} = '' "
                f"OR regexp_full_match({_TRIM.format(c='rating')}, {_NUMBER}))")
_EMPTY = "[]::STRUCT(id VARCHAR, name VARCHAR)[]"

RATING_NORMALIZE_SQL = f"SELECT id, {RATING_VALUE} AS imdb_rating, {RATING_VALID} AS valid FROM film_work"

_LISTS = f"""
genre_lists AS (
    SELECT l.film_work_id AS fid, list_sort(list(DISTINCT {{'id': g.id, 'name': g.name}})) AS genres
    FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
    GROUP BY l.film_work_id),
credit_lists AS (
    SELECT l.film_work_id AS fid,
           list_sort(list(DISTINCT {{'id': p.id, 'name': p.full_name}}) FILTER (WHERE l.role = 'director')) AS directors,
           list_sort(list(DISTINCT {{'id': p.id, 'name': p.full_name}}) FILTER (WHERE l.role = 'actor')) AS actors,
           list_sort(list(DISTINCT {{'id': p.id, 'name': p.full_name}}) FILTER (WHERE l.role = 'writer')) AS writers
    FROM person_film_work l JOIN person p ON p.id = l.person_id
    GROUP BY l.film_work_id),
built AS (
    SELECT f.id, {RATING_VALUE} AS imdb_rating, f.title, f.description, f.type AS filmwork_type,
           coalesce(g.genres, {_EMPTY}) AS genres,
           coalesce(c.directors, {_EMPTY}) AS directors,
           coalesce(c.actors, {_EMPTY}) AS actors,
           coalesce(c.writers, {_EMPTY}) AS writers,
           {RATING_VALID} AS rating_valid
    FROM film_work f LEFT JOIN genre_lists g ON g.fid = f.id LEFT JOIN credit_lists c ON c.fid = f.id),
checked AS (
    SELECT *, list_filter([
        CASE WHEN title IS NULL THEN 'title_null' END,
        CASE WHEN filmwork_type IS NULL THEN 'type_null' END,
        CASE WHEN NOT rating_valid THEN 'rating_invalid' END,
        CASE WHEN list_bool_or(list_transform(directors || actors || writers, lambda e: e.name IS NULL))
             THEN 'person_name_null' END], lambda x: x IS NOT NULL) AS reasons
    FROM built),
docs AS (
    SELECT id, imdb_rating, title, description, filmwork_type,
           list_transform(genres, lambda e: e.name) AS genres_names, genres,
           list_transform(directors, lambda e: e.name) AS directors_names,
           list_transform(actors, lambda e: e.name) AS actors_names,
           list_transform(writers, lambda e: e.name) AS writers_names,
           directors, actors, writers, reasons
    FROM checked)"""

_DOC_COLUMNS = ("id, imdb_rating, title, description, filmwork_type, genres_names, genres, directors_names, "
                "actors_names, writers_names, directors, actors, writers")

FILM_DOCUMENTS_SQL = f"WITH {_LISTS}\nSELECT {_DOC_COLUMNS} FROM docs"
VALID_DOCUMENTS_SQL = f"WITH {_LISTS}\nSELECT {_DOC_COLUMNS} FROM docs WHERE len(reasons) = 0"
RECORD_VALIDATION_SQL = f"WITH {_LISTS}\nSELECT id, reasons FROM docs WHERE len(reasons) > 0"
DOCUMENT_COUNT_SQL = f"WITH {_LISTS}\nSELECT count(*) AS documents FROM docs WHERE len(reasons) = 0"
TERMS_FACET_SQL = f"""WITH {_LISTS},
buckets AS (
    SELECT g AS key, count(*) AS doc_count
    FROM (SELECT DISTINCT id, unnest(genres_names) AS g FROM docs WHERE len(reasons) = 0)
    GROUP BY g)
SELECT key, doc_count, CAST(row_number() OVER (ORDER BY doc_count DESC, key) AS INT) AS position
FROM buckets ORDER BY doc_count DESC, key LIMIT 100"""
SORT_BY_TITLE_SQL = f"""WITH {_LISTS}
SELECT id, title, CAST(row_number() OVER (ORDER BY title, id) AS INT) AS position
FROM docs WHERE len(reasons) = 0 ORDER BY title, id LIMIT 10"""
TERM_LOOKUP_SQL = (f"WITH {_LISTS}\nSELECT {_DOC_COLUMNS} FROM docs "
                   "WHERE len(reasons) = 0 AND list_contains(genres_names, 'Comedy')")
DOCUMENT_COMPLETENESS_SQL = f"""WITH {_LISTS},
valid AS (SELECT * FROM docs WHERE len(reasons) = 0),
counts AS (
    SELECT 'no_description' AS "check", count(*) FILTER (WHERE description IS NULL OR description = '') AS documents FROM valid
    UNION ALL SELECT 'no_rating', count(*) FILTER (WHERE imdb_rating IS NULL) FROM valid
    UNION ALL SELECT 'zero_rating', count(*) FILTER (WHERE imdb_rating = 0.0) FROM valid
    UNION ALL SELECT 'no_genres', count(*) FILTER (WHERE len(genres) = 0) FROM valid
    UNION ALL SELECT 'no_directors', count(*) FILTER (WHERE len(directors) = 0) FROM valid
    UNION ALL SELECT 'no_actors', count(*) FILTER (WHERE len(actors) = 0) FROM valid
    UNION ALL SELECT 'no_writers', count(*) FILTER (WHERE len(writers) = 0) FROM valid)
SELECT "check", documents, documents / (SELECT count(*) FROM valid) AS share FROM counts"""

GENRES_PER_FILM_SQL = f"""WITH {_LISTS}
SELECT id, genres, list_transform(genres, lambda e: e.name) AS genres_names FROM built"""
PEOPLE_BY_ROLE_SQL = f"WITH {_LISTS}\nSELECT id, directors, actors, writers FROM built"

FILM_PERSON_JOIN_SQL = """
SELECT f.id AS film_id, l.person_id, l.role, p.full_name
FROM film_work f LEFT JOIN person_film_work l ON l.film_work_id = f.id LEFT JOIN person p ON p.id = l.person_id"""
FILM_GENRE_JOIN_SQL = """
SELECT f.id AS film_id, l.genre_id, g.name AS genre_name
FROM film_work f LEFT JOIN genre_film_work l ON l.film_work_id = f.id LEFT JOIN genre g ON g.id = l.genre_id"""

DANGLING_LINK_REPORT_SQL = """
SELECT 'person_film_work' AS link_table, 'film_work_id' AS link_column, film_work_id AS missing_id, count(*) AS links
FROM person_film_work WHERE film_work_id IS NULL OR film_work_id NOT IN (SELECT id FROM film_work WHERE id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'genre_film_work', 'film_work_id', film_work_id, count(*)
FROM genre_film_work WHERE film_work_id IS NULL OR film_work_id NOT IN (SELECT id FROM film_work WHERE id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'person_film_work', 'person_id', person_id, count(*)
FROM person_film_work WHERE person_id IS NULL OR person_id NOT IN (SELECT id FROM person WHERE id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'genre_film_work', 'genre_id', genre_id, count(*)
FROM genre_film_work WHERE genre_id IS NULL OR genre_id NOT IN (SELECT id FROM genre WHERE id IS NOT NULL) GROUP BY 3"""
DUPLICATE_LINK_REPORT_SQL = """
SELECT 'person_film_work' AS link_table, film_work_id, person_id AS other_id, role, count(*) AS copies
FROM person_film_work GROUP BY film_work_id, person_id, role HAVING count(*) >= 2
UNION ALL
SELECT 'genre_film_work', film_work_id, genre_id, NULL, count(*)
FROM genre_film_work GROUP BY film_work_id, genre_id HAVING count(*) >= 2"""
ROLE_VOCABULARY_AUDIT_SQL = """
SELECT role, count(*) AS links, coalesce(role IN ('director', 'actor', 'writer'), false) AS kept
FROM person_film_work GROUP BY role"""
NAMESAKE_REPORT_SQL = f"""
SELECT lower(regexp_replace({_TRIM.format(c='full_name')}, '\\s+', ' ', 'g')) AS name_key,
       count(DISTINCT id) AS persons, list_sort(list(DISTINCT id)) AS ids
FROM person WHERE full_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2"""
GENRE_NAME_COLLISIONS_SQL = f"""
SELECT lower({_TRIM.format(c='name')}) AS name_key, list_sort(list(DISTINCT name)) AS names, list_sort(list(id)) AS ids
FROM genre GROUP BY 1 HAVING count(*) >= 2"""
FANOUT_SIZE_PROFILE_SQL = """
SELECT 'person' AS feed, l.person_id AS entity_id, count(DISTINCT l.film_work_id) AS films, count(*) AS links
FROM person_film_work l
WHERE l.film_work_id IN (SELECT id FROM film_work) AND l.person_id IN (SELECT id FROM person)
GROUP BY l.person_id
UNION ALL
SELECT 'genre', l.genre_id, count(DISTINCT l.film_work_id), count(*)
FROM genre_film_work l
WHERE l.film_work_id IN (SELECT id FROM film_work) AND l.genre_id IN (SELECT id FROM genre)
GROUP BY l.genre_id"""
CHANGE_VOLUME_BY_DAY_SQL = """
WITH stamps AS (
    SELECT 'film_work' AS feed, updated_at FROM film_work WHERE updated_at IS NOT NULL
    UNION ALL SELECT 'person', updated_at FROM person WHERE updated_at IS NOT NULL
    UNION ALL SELECT 'genre', updated_at FROM genre WHERE updated_at IS NOT NULL),
per_stamp AS (SELECT feed, CAST(updated_at AS DATE) AS day, updated_at, count(*) AS c FROM stamps GROUP BY 1, 2, 3)
SELECT feed, day, sum(c)::BIGINT AS rows, coalesce(sum(c) FILTER (WHERE c >= 2), 0)::BIGINT AS ties
FROM per_stamp GROUP BY feed, day"""
CHANGE_FEED_LATEST_SQL = """
SELECT feed, entity_id, max(updated_at) AS updated_at, count(DISTINCT change_id) AS records,
       min(committed_at) AS first_committed_at, max(committed_at) AS last_committed_at
FROM row_changes WHERE updated_at IS NOT NULL GROUP BY feed, entity_id"""
LATE_CHANGE_REPORT_SQL = """
WITH records AS (SELECT DISTINCT change_id, feed, entity_id, updated_at, committed_at FROM row_changes
                 WHERE updated_at IS NOT NULL),
mapped AS (SELECT r.*, c.updated_at AS cursor_at FROM records r JOIN cursors c
           ON c.feed = CASE r.feed WHEN 'film_work' THEN 'film_work_data' WHEN 'person' THEN 'person_data'
                                   WHEN 'genre' THEN 'genre_data' END)
SELECT change_id, feed, entity_id, updated_at, committed_at,
       CAST(floor((epoch_us(committed_at) - epoch_us(updated_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM mapped WHERE updated_at <= cursor_at AND committed_at > cursor_at"""

_CHANGED = """
changed AS (
    SELECT 'film_work_data' AS feed, t.id, t.updated_at FROM film_work t
    WHERE t.updated_at > coalesce((SELECT updated_at FROM cursors WHERE feed = 'film_work_data'), TIMESTAMP '0001-01-01')
    UNION ALL
    SELECT 'person_data', t.id, t.updated_at FROM person t
    WHERE t.updated_at > coalesce((SELECT updated_at FROM cursors WHERE feed = 'person_data'), TIMESTAMP '0001-01-01')
    UNION ALL
    SELECT 'genre_data', t.id, t.updated_at FROM genre t
    WHERE t.updated_at > coalesce((SELECT updated_at FROM cursors WHERE feed = 'genre_data'), TIMESTAMP '0001-01-01'))"""
CHANGED_ROWS_SQL = f"WITH {_CHANGED}\nSELECT feed, id, updated_at FROM changed"
HIGH_WATER_MARK_SQL = f"WITH {_CHANGED}\nSELECT feed, max(updated_at) AS updated_at FROM changed GROUP BY feed"
NEXT_CHANGE_BATCH_SQL = f"""WITH {_CHANGED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY updated_at) AS r FROM changed),
bounds AS (SELECT feed, max(updated_at) FILTER (WHERE r = 500) AS b FROM ranked GROUP BY feed)
SELECT c.feed, c.id, c.updated_at FROM changed c JOIN bounds USING (feed)
WHERE b IS NULL OR c.updated_at <= b"""
CURSOR_ADVANCE_SQL = f"""WITH {_CHANGED},
marks AS (SELECT feed, max(updated_at) AS m FROM changed GROUP BY feed)
SELECT coalesce(c.feed, m.feed) AS feed, greatest(c.updated_at, m.m) AS updated_at
FROM cursors c FULL OUTER JOIN marks m ON m.feed = c.feed"""

_FANOUT = """
person_films AS (
    SELECT f.id, f.updated_at FROM film_work f WHERE f.id IN (
        SELECT l.film_work_id FROM person_film_work l JOIN changed c ON c.feed = 'person_data' AND c.id = l.person_id)),
genre_films AS (
    SELECT f.id, f.updated_at FROM film_work f WHERE f.id IN (
        SELECT l.film_work_id FROM genre_film_work l JOIN changed c ON c.feed = 'genre_data' AND c.id = l.genre_id)),
film_films AS (SELECT id, updated_at FROM film_work WHERE id IN (SELECT id FROM changed WHERE feed = 'film_work_data'))"""
PERSON_FANOUT_SQL = f"WITH {_CHANGED},{_FANOUT}\nSELECT id, updated_at FROM person_films"
CUSTOM_FEED_SQL = PERSON_FANOUT_SQL
GENRE_FANOUT_SQL = f"WITH {_CHANGED},{_FANOUT}\nSELECT id, updated_at FROM genre_films"
AFFECTED_FILMS_SQL = f"""WITH {_CHANGED},{_FANOUT},
routes AS (SELECT id, updated_at, 'film' AS via FROM film_films
           UNION ALL SELECT id, updated_at, 'person' FROM person_films
           UNION ALL SELECT id, updated_at, 'genre' FROM genre_films)
SELECT id, any_value(updated_at) AS updated_at, list_sort(list(DISTINCT via)) AS via FROM routes GROUP BY id"""
FILMS_BY_UPDATE_TIME_SQL = f"""WITH {_CHANGED},{_FANOUT},
films AS (SELECT * FROM person_films UNION SELECT * FROM genre_films)
SELECT id, updated_at, row_number() OVER (ORDER BY updated_at ASC NULLS LAST, id) AS position FROM films"""
ORPHAN_DOCUMENT_PURGE_SQL = """
SELECT doc_id, indexed_at FROM index_docs WHERE doc_id NOT IN (SELECT id FROM film_work WHERE id IS NOT NULL)"""

_SYNCED = f"""WITH {_LISTS},{_CHANGED},{_FANOUT},
affected AS (SELECT id FROM film_films UNION SELECT id FROM person_films UNION SELECT id FROM genre_films)
SELECT {_DOC_COLUMNS} FROM docs WHERE len(reasons) = 0 AND id IN (SELECT id FROM @source)"""
INCREMENTAL_SYNC_SQL = _SYNCED.replace("@source", "affected")
FILM_FEED_SYNC_SQL = _SYNCED.replace("@source", "film_films")
PERSON_FEED_SYNC_SQL = _SYNCED.replace("@source", "person_films")
GENRE_FEED_SYNC_SQL = _SYNCED.replace("@source", "genre_films")
CATCH_UP_SYNC_SQL = INCREMENTAL_SYNC_SQL
DOCUMENTS_FOR_IDS_SQL = f"""WITH {_LISTS},{_CHANGED}
SELECT {_DOC_COLUMNS} FROM docs WHERE id IN (SELECT id FROM changed WHERE feed = 'film_work_data')"""
INITIAL_BACKFILL_SQL = f"""WITH {_LISTS}
SELECT {_DOC_COLUMNS} FROM docs WHERE len(reasons) = 0 AND id IN (
    SELECT id FROM film_work WHERE updated_at IS NOT NULL
    UNION SELECT l.film_work_id FROM person_film_work l JOIN person p ON p.id = l.person_id WHERE p.updated_at IS NOT NULL
    UNION SELECT l.film_work_id FROM genre_film_work l JOIN genre g ON g.id = l.genre_id WHERE g.updated_at IS NOT NULL)"""
FULL_DOCUMENT_BUILD_SQL = VALID_DOCUMENTS_SQL


SOURCE_SCAN_SQL = """
SELECT 'film_work' AS "table", count(*) AS rows FROM film_work
UNION ALL SELECT 'person', count(*) FROM person
UNION ALL SELECT 'genre', count(*) FROM genre
UNION ALL SELECT 'person_film_work', count(*) FROM person_film_work
UNION ALL SELECT 'genre_film_work', count(*) FROM genre_film_work"""


def reference_sql() -> dict[str, str]:
    """Reference SQL keyed by job name."""
    return {
        "source_scan": SOURCE_SCAN_SQL,
        "film_documents": FILM_DOCUMENTS_SQL,
        "full_document_build": FULL_DOCUMENT_BUILD_SQL,
        "record_validation": RECORD_VALIDATION_SQL,
        "rating_normalize": RATING_NORMALIZE_SQL,
        "genres_per_film": GENRES_PER_FILM_SQL,
        "people_by_role": PEOPLE_BY_ROLE_SQL,
        "film_person_join": FILM_PERSON_JOIN_SQL,
        "film_genre_join": FILM_GENRE_JOIN_SQL,
        "document_count": DOCUMENT_COUNT_SQL,
        "terms_facet": TERMS_FACET_SQL,
        "sort_by_title": SORT_BY_TITLE_SQL,
        "term_lookup": TERM_LOOKUP_SQL,
        "document_completeness": DOCUMENT_COMPLETENESS_SQL,
        "dangling_link_report": DANGLING_LINK_REPORT_SQL,
        "duplicate_link_report": DUPLICATE_LINK_REPORT_SQL,
        "role_vocabulary_audit": ROLE_VOCABULARY_AUDIT_SQL,
        "namesake_report": NAMESAKE_REPORT_SQL,
        "genre_name_collisions": GENRE_NAME_COLLISIONS_SQL,
        "fanout_size_profile": FANOUT_SIZE_PROFILE_SQL,
        "change_volume_by_day": CHANGE_VOLUME_BY_DAY_SQL,
        "change_feed_latest": CHANGE_FEED_LATEST_SQL,
        "late_change_report": LATE_CHANGE_REPORT_SQL,
        "changed_rows": CHANGED_ROWS_SQL,
        "high_water_mark": HIGH_WATER_MARK_SQL,
        "next_change_batch": NEXT_CHANGE_BATCH_SQL,
        "cursor_advance": CURSOR_ADVANCE_SQL,
        "person_fanout": PERSON_FANOUT_SQL,
        "genre_fanout": GENRE_FANOUT_SQL,
        "custom_feed": CUSTOM_FEED_SQL,
        "affected_films": AFFECTED_FILMS_SQL,
        "films_by_update_time": FILMS_BY_UPDATE_TIME_SQL,
        "orphan_document_purge": ORPHAN_DOCUMENT_PURGE_SQL,
        "incremental_sync": INCREMENTAL_SYNC_SQL,
        "film_feed_sync": FILM_FEED_SYNC_SQL,
        "person_feed_sync": PERSON_FEED_SYNC_SQL,
        "genre_feed_sync": GENRE_FEED_SYNC_SQL,
        "catch_up_sync": CATCH_UP_SYNC_SQL,
        "documents_for_ids": DOCUMENTS_FOR_IDS_SQL,
        "initial_backfill": INITIAL_BACKFILL_SQL,
    }
