"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
catalogue's Parquet tables, and returns the job's result as a DataFrame.

Jobs that write (document builds, sync cycles, exports, postings) write into a
fresh folder under the cluster's shared checkpoint folder and return what they
read back from it. Parameters that a search or report needs take the defaults
listed with each job; the operator modules take any value.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.operators import changes as ch
from cinedex.operators import documents as docs_op
from cinedex.operators import analysis, batches, cleaning, drift, people, quality, reports, search, similar
from cinedex.operators.ranking import global_position
from cinedex.plans import requests as request_jobs
from cinedex.plans import stored_search, sync
from cinedex.plans.export import bulk_actions, write_bulk
from cinedex.plans.postings_store import PostingsStore
from cinedex.plans.suggest import suggest_genres
from cinedex.plans.store import DocumentStore
from cinedex.schema import DOCUMENT_FIELDS
from cinedex.session import apply_conf, materialize, new_workspace
from cinedex.sources.database import write_snapshot
from cinedex.sources.tables import load_catalogue, read_table
from cinedex.streaming.sync_stream import change_stream, start_sync_stream


def _cat(spark: SparkSession, path: str):
    apply_conf(spark)
    return load_catalogue(spark, path)


def _cursors(spark: SparkSession, path: str) -> dict:
    return ch.read_cursors(read_table(spark, path, "cursors"))


def _store(spark: SparkSession, name: str) -> DocumentStore:
    return DocumentStore(spark, new_workspace(spark, name)).bootstrap()


def _seeded_store(spark: SparkSession, path: str, name: str, with_index: bool = False) -> DocumentStore:
    store = _store(spark, name)
    seeded = None
    if with_index:
        seeded = quality.parse_documents(read_table(spark, path, "index_docs")).select(*DOCUMENT_FIELDS)
    store.seed(seeded, _cursors(spark, path))
    return store


# ---------------------------------------------------------------- sources

def database_load(spark: SparkSession, path: str) -> DataFrame:
    """Stores a snapshot of the source tables; returns the key ranges by which a database can be read in parallel."""
    return write_snapshot(_cat(spark, path), new_workspace(spark, "snapshot"))


def source_scan(spark: SparkSession, path: str) -> DataFrame:
    """Rows read from each catalogue table with its fixed schema."""
    cat = _cat(spark, path)
    out = None
    for name in ("film_work", "person", "genre", "person_film_work", "genre_film_work"):
        part = getattr(cat, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- documents

def film_documents(spark: SparkSession, path: str) -> DataFrame:
    return docs_op.film_documents(_cat(spark, path))


def genres_per_film(spark: SparkSession, path: str) -> DataFrame:
    return docs_op.genres_per_film(_cat(spark, path))


def people_by_role(spark: SparkSession, path: str) -> DataFrame:
    return docs_op.people_by_role(_cat(spark, path))


def film_person_join(spark: SparkSession, path: str) -> DataFrame:
    return docs_op.film_person_join(_cat(spark, path))


def film_genre_join(spark: SparkSession, path: str) -> DataFrame:
    return docs_op.film_genre_join(_cat(spark, path))


def rating_normalize(spark: SparkSession, path: str) -> DataFrame:
    return docs_op.normalize_ratings(_cat(spark, path).film_work)


def documents_for_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents for the films changed after the saved film cursor (a cycle's id set)."""
    cat = _cat(spark, path)
    ids = ch.fanout(cat, ch.FILM_FEED, _cursors(spark, path).get("film_work_data")).select("id")
    return docs_op.documents_for_ids(cat, ids)


def record_validation(spark: SparkSession, path: str) -> DataFrame:
    """Rejected films with their reasons, as read from the quarantine table; valid ones go to the target."""
    store = _store(spark, "validation")
    store.commit(quality.checked_documents(_cat(spark, path)), {})
    return store.quarantine().select("id", "reasons")


def strict_mapping(spark: SparkSession, path: str) -> DataFrame:
    return quality.strict_mapping(read_table(spark, path, "index_docs"))


def placeholder_audit(spark: SparkSession, path: str) -> DataFrame:
    return quality.placeholder_audit(read_table(spark, path, "index_docs"))


def _valid_docs(spark: SparkSession, path: str) -> DataFrame:
    return quality.valid_documents(_cat(spark, path))


def document_count(spark: SparkSession, path: str) -> DataFrame:
    return reports.document_count(_valid_docs(spark, path))


def terms_facet(spark: SparkSession, path: str) -> DataFrame:
    """Genre facet, 100 buckets."""
    return reports.terms_facet(_valid_docs(spark, path), 100)


def person_documents(spark: SparkSession, path: str) -> DataFrame:
    """One document per named person, written to a target of its own and read back."""
    cat = _cat(spark, path)
    out = new_workspace(spark, "people")
    people.person_documents(cat.person, quality.valid_documents(cat)).write.parquet(out)
    return spark.read.parquet(out)


def sort_by_title(spark: SparkSession, path: str) -> DataFrame:
    """First 10 documents by raw title, ascending."""
    return reports.sort_by_title(_valid_docs(spark, path), 10, True)


def term_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Documents whose genres_names holds exactly 'Comedy'."""
    return reports.term_lookup(_valid_docs(spark, path), "genres_names", "Comedy")


def document_completeness(spark: SparkSession, path: str) -> DataFrame:
    return reports.document_completeness(_valid_docs(spark, path))


def rating_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return reports.rating_quantiles(_valid_docs(spark, path))


# ---------------------------------------------------------------- reports

def dangling_link_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.dangling_link_report(_cat(spark, path))


def duplicate_link_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.duplicate_link_report(_cat(spark, path))


def namesake_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.namesake_report(_cat(spark, path).person)


def genre_name_collisions(spark: SparkSession, path: str) -> DataFrame:
    return reports.genre_name_collisions(_cat(spark, path).genre)


def role_vocabulary_audit(spark: SparkSession, path: str) -> DataFrame:
    return reports.role_vocabulary_audit(_cat(spark, path))


def fanout_size_profile(spark: SparkSession, path: str) -> DataFrame:
    return reports.fanout_size_profile(_cat(spark, path))


def change_volume_by_day(spark: SparkSession, path: str) -> DataFrame:
    return reports.change_volume_by_day(_cat(spark, path))


def change_feed_latest(spark: SparkSession, path: str) -> DataFrame:
    apply_conf(spark)
    return reports.change_feed_latest(read_table(spark, path, "row_changes"))


def late_change_report(spark: SparkSession, path: str) -> DataFrame:
    apply_conf(spark)
    return reports.late_change_report(read_table(spark, path, "row_changes"), read_table(spark, path, "cursors"))


def change_lag_quantiles(spark: SparkSession, path: str) -> DataFrame:
    apply_conf(spark)
    return reports.change_lag_quantiles(read_table(spark, path, "row_changes"))


def orphan_document_purge(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents whose film is gone; they are deleted from a target seeded with the stored index."""
    cat = _cat(spark, path)
    index_docs = read_table(spark, path, "index_docs")
    orphans = index_docs.join(cat.film_work.select(F.col("id").alias("_f")),
                              F.col("doc_id") == F.col("_f"), "left_anti").select("doc_id", "indexed_at")
    store = _seeded_store(spark, path, "orphan-purge", with_index=True)
    store.commit(None, store.cursor_values(), deletes=orphans.select(F.col("doc_id").alias("id")))
    return orphans


# ---------------------------------------------------------------- changes

def changed_rows(spark: SparkSession, path: str) -> DataFrame:
    return ch.changed_rows(_cat(spark, path), _cursors(spark, path))


def next_change_batch(spark: SparkSession, path: str) -> DataFrame:
    return ch.next_change_batch(_cat(spark, path), _cursors(spark, path), 500)


def high_water_mark(spark: SparkSession, path: str) -> DataFrame:
    return ch.high_water_mark(ch.changed_rows(_cat(spark, path), _cursors(spark, path)))


def cursor_advance(spark: SparkSession, path: str) -> DataFrame:
    """The cursors that a sync cycle commits once its documents are written."""
    store = _seeded_store(spark, path, "cursor-advance")
    sync.run_cycle(_cat(spark, path), store)
    return store.cursors()


def person_fanout(spark: SparkSession, path: str) -> DataFrame:
    return ch.fanout(_cat(spark, path), ch.PERSON_FEED, _cursors(spark, path).get("person_data"))


def genre_fanout(spark: SparkSession, path: str) -> DataFrame:
    return ch.fanout(_cat(spark, path), ch.GENRE_FEED, _cursors(spark, path).get("genre_data"))


def affected_films(spark: SparkSession, path: str) -> DataFrame:
    return ch.affected_films(_cat(spark, path), _cursors(spark, path))


def films_by_update_time(spark: SparkSession, path: str) -> DataFrame:
    cat = _cat(spark, path)
    cursors = _cursors(spark, path)
    films = docs_op.distinct_films(ch.fanout(cat, ch.PERSON_FEED, cursors.get("person_data"))
                                   .unionByName(ch.fanout(cat, ch.GENRE_FEED, cursors.get("genre_data"))))
    return global_position(films, [F.asc_nulls_last("updated_at"), F.asc("id")]).withColumn(
        "position", F.col("position").cast("long"))


def custom_feed(spark: SparkSession, path: str) -> DataFrame:
    """The person feed declared as a further source table: person via person_film_work."""
    cat = _cat(spark, path)
    return ch.custom_feed(cat.person, "id", "updated_at", cat.person_film_work, "film_work_id", "person_id",
                          cat.film_work, _cursors(spark, path).get("person_data"))


# ---------------------------------------------------------------- sync

def full_document_build(spark: SparkSession, path: str) -> DataFrame:
    cat = _cat(spark, path)
    store = _store(spark, "full-build")
    cycle = sync.full_build(cat, store)
    return store.cycle_documents(cycle)


def _cycle_job(spark, path, name, feeds=ch.STANDARD_FEEDS, lookback=None, seeded=True):
    cat = _cat(spark, path)
    store = _seeded_store(spark, path, name) if seeded else _store(spark, name)
    result = sync.run_cycle(cat, store, feeds=feeds, lookback=lookback)
    if result.documents is None:
        return spark.createDataFrame([], quality_document_schema())
    return result.documents


def quality_document_schema():
    from cinedex.schema import DOCUMENT
    return DOCUMENT


def incremental_sync(spark: SparkSession, path: str) -> DataFrame:
    return _cycle_job(spark, path, "incremental")


def initial_backfill(spark: SparkSession, path: str) -> DataFrame:
    return _cycle_job(spark, path, "backfill", seeded=False)


def film_feed_sync(spark: SparkSession, path: str) -> DataFrame:
    return _cycle_job(spark, path, "film-feed", feeds=(ch.FILM_FEED,))


def person_feed_sync(spark: SparkSession, path: str) -> DataFrame:
    return _cycle_job(spark, path, "person-feed", feeds=(ch.PERSON_FEED,))


def genre_feed_sync(spark: SparkSession, path: str) -> DataFrame:
    return _cycle_job(spark, path, "genre-feed", feeds=(ch.GENRE_FEED,))


def lookback_resync(spark: SparkSession, path: str) -> DataFrame:
    """A cycle that re-reads one day before each cursor."""
    return _cycle_job(spark, path, "lookback", lookback=dt.timedelta(days=1))


def catch_up_sync(spark: SparkSession, path: str) -> DataFrame:
    cat = _cat(spark, path)
    store = _seeded_store(spark, path, "catch-up")
    first, _ = sync.catch_up(cat, store, batch_size=500)
    return store.written_since(first)


def parallel_feed_sync(spark: SparkSession, path: str) -> DataFrame:
    """The stored index after the film, person and genre feeds were synced by three writers at once, with who sent what."""
    cat = _cat(spark, path)
    store = _seeded_store(spark, path, "parallel-feeds", with_index=True)
    sync.run_feeds_at_once(cat, store)
    sent = reduce(DataFrame.unionByName, [
        store.sent_ids(feed.cursor).select("id", F.lit(feed.cursor).alias("feed")) for feed in ch.STANDARD_FEEDS])
    sent = sent.groupBy("id").agg(F.array_sort(F.collect_list("feed")).alias("sent_by"))
    return store.documents().join(sent, "id", "left").select(
        *DOCUMENT_FIELDS, F.coalesce("sent_by", F.array().cast("array<string>")).alias("sent_by"))


def catch_up_plan(spark: SparkSession, path: str) -> DataFrame:
    """Every cycle that `catch_up_sync` will run, with its time range, changed rows and films."""
    return batches.catch_up_plan(_cat(spark, path), _cursors(spark, path), 500)


def feed_gap_resync(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the films reached by changes that the change feed never delivered; the missed rows are stored as a table."""
    cat = _cat(spark, path)
    root = new_workspace(spark, "feed-gaps")
    sync.missed_changes(cat, read_table(spark, path, "row_changes")).write.parquet(f"{root}/missed")
    store = DocumentStore(spark, f"{root}/target").bootstrap()
    return store.cycle_documents(sync.resync_missed(cat, store, spark.read.parquet(f"{root}/missed")))


def clean_catalogue_build(spark: SparkSession, path: str) -> DataFrame:
    """Documents built from the cleaned catalogue, upserted into a target that holds the stored index."""
    store = _seeded_store(spark, path, "clean-build", with_index=True)
    return store.cycle_documents(store.commit(quality.checked_documents(cleaning.clean_catalogue(_cat(spark, path))), {}))


def document_upsert(spark: SparkSession, path: str) -> DataFrame:
    """The stored index (valid bodies) after upserting one incremental cycle."""
    cat = _cat(spark, path)
    store = _seeded_store(spark, path, "upsert", with_index=True)
    sync.run_cycle(cat, store)
    return store.documents()


# ---------------------------------------------------------------- analysis



def corpus_tokens(spark: SparkSession, path: str) -> DataFrame:
    return analysis.corpus_tokens(_valid_docs(spark, path))


def stopword_filter(spark: SparkSession, path: str) -> DataFrame:
    return analysis.stopword_filter(analysis.corpus_tokens(_valid_docs(spark, path)))


def english_stems(spark: SparkSession, path: str) -> DataFrame:
    """Stems of every token that analysis keeps, names of nested entries included."""
    tokens = analysis.stopword_filter(analysis.corpus_tokens(_valid_docs(spark, path)))
    return analysis.english_stems(tokens.select("token").distinct())


def russian_stems(spark: SparkSession, path: str) -> DataFrame:
    return analysis.russian_stems(english_stems(spark, path).select(F.col("term").alias("term_in")).distinct())


def _postings(spark: SparkSession, path: str, fields=None) -> DataFrame:
    """Postings for a single scan, which are not stored."""
    return analysis.term_postings(_valid_docs(spark, path), fields, keep=False)


def term_postings(spark: SparkSession, path: str) -> DataFrame:
    """Builds the inverted index, writes it partitioned by field and returns it as read back."""
    out = new_workspace(spark, "postings")
    analysis.write_postings(analysis.term_postings(_valid_docs(spark, path), keep=False), out)
    return spark.read.parquet(out).select("field", "term", "id", "element", "tf", "length")


def term_statistics(spark: SparkSession, path: str) -> DataFrame:
    return analysis.term_statistics(_postings(spark, path))


def field_statistics(spark: SparkSession, path: str) -> DataFrame:
    return analysis.field_statistics(_postings(spark, path))


def top_terms_per_field(spark: SparkSession, path: str) -> DataFrame:
    return analysis.top_terms_per_field(analysis.term_statistics(_postings(spark, path)), 100)


def distinct_terms_estimate(spark: SparkSession, path: str) -> DataFrame:
    return analysis.distinct_terms_estimate(_postings(spark, path))


# ---------------------------------------------------------------- search


PEOPLE_TITLE_FIELDS = ["actors_names", "writers_names", "title", "description", "genres_names"]


def _search_index(spark: SparkSession, path: str, fields=None):
    """Validated documents (materialized once, as later steps read them again) and their postings."""
    docs = materialize(_valid_docs(spark, path))
    return docs, analysis.term_postings(docs, fields)


def match_query(spark: SparkSession, path: str) -> DataFrame:
    """Description match for 'anbelsabel anankane'."""
    _, postings = _search_index(spark, path, ["description"])
    return search.match_query(spark, postings, "description", "anbelsabel anankane")


def bm25_ranking(spark: SparkSession, path: str) -> DataFrame:
    """BM25 scores of description hits for 'anbelsabel anankane'."""
    _, postings = _search_index(spark, path, ["description"])
    return search.bm25_ranking(spark, postings, "description", "anbelsabel anankane")


def fuzzy_expansion(spark: SparkSession, path: str) -> DataFrame:
    """Description vocabulary within the automatic edit distance of 'anbelsabl ankane'."""
    _, postings = _search_index(spark, path, ["description"])
    return search.fuzzy_expansion(spark, postings, "description", "anbelsabl ankane")


def fuzzy_match(spark: SparkSession, path: str) -> DataFrame:
    _, postings = _search_index(spark, path, ["description"])
    return search.fuzzy_match(spark, postings, "description", "anbelsabl ankane")


def multi_match(spark: SparkSession, path: str) -> DataFrame:
    """Fuzzy 'anbelsabl' over names, title, description and genres."""
    _, postings = _search_index(spark, path, PEOPLE_TITLE_FIELDS)
    return search.multi_match(spark, postings, PEOPLE_TITLE_FIELDS, "anbelsabl", fuzzy=True)


def bool_must(spark: SparkSession, path: str) -> DataFrame:
    """Description must hold 'anankane' and actors_names must hold 'anast'."""
    _, postings = _search_index(spark, path, ["description", "actors_names"])
    return search.bool_must(spark, postings, [("description", "anankane"), ("actors_names", "anast")])


def nested_match(spark: SparkSession, path: str) -> DataFrame:
    """Actor entries holding 'anast' or 'anlo'."""
    _, postings = _search_index(spark, path, ["actors.name"])
    return search.nested_match(spark, postings, "actors", "Anast Anlo")


def same_entry_match(spark: SparkSession, path: str) -> DataFrame:
    """Films in which one and the same actor is called both 'Anast' and 'Anlo'."""
    _, postings = _search_index(spark, path, ["actors.name"])
    return search.same_entry_match(spark, postings, "actors", ["Anast", "Anlo"])


def all_fields_search(spark: SparkSession, path: str) -> DataFrame:
    """Free text 'N//A' against every field."""
    docs, postings = _search_index(spark, path, analysis.FLAT_TEXT_FIELDS)
    return search.all_fields_search(spark, docs, postings, "N//A")


def top_hits(spark: SparkSession, path: str) -> DataFrame:
    """Top 10 of the description BM25 hits for 'anbelsabel anankane'."""
    return search.top_hits(bm25_ranking(spark, path), 10)


def similar_films(spark: SparkSession, path: str) -> DataFrame:
    """The ten most similar films of every film."""
    docs, postings = _search_index(spark, path, analysis.FLAT_TEXT_FIELDS)
    return similar.similar_documents(docs, postings, 10)


def fuzzy_people_title_search(spark: SparkSession, path: str) -> DataFrame:
    """Typo-tolerant 'anbelsbael' (a swapped pair) over names, title, description and genres; best ten."""
    _, postings = _search_index(spark, path, PEOPLE_TITLE_FIELDS)
    return search.top_hits(search.multi_match(spark, postings, PEOPLE_TITLE_FIELDS, "anbelsbael", fuzzy=True), 10)


def actor_name_search(spark: SparkSession, path: str) -> DataFrame:
    """Films by actor name 'Anast Anlo' within single actor entries; best ten."""
    _, postings = _search_index(spark, path, ["actors.name"])
    return search.top_hits(search.nested_match(spark, postings, "actors", "Anast Anlo"), 10)


def hits_terms_facet(spark: SparkSession, path: str) -> DataFrame:
    """Genre facet over description hits of 'anankane'."""
    docs, postings = _search_index(spark, path, ["description"])
    hits = search.match_query(spark, postings, "description", "anankane")
    return reports.terms_facet(docs.join(hits, "id", "left_semi"), 100)


# ---------------------------------------------------------------- exports, refresh and audits


BULK_CHUNK = 500


def bulk_export(spark: SparkSession, path: str) -> DataFrame:
    """Valid documents as bulk actions in chunks of at most 500, written as one folder."""
    actions = materialize(bulk_actions(_valid_docs(spark, path), BULK_CHUNK))
    write_bulk(actions, new_workspace(spark, "bulk"), BULK_CHUNK)
    return actions


def document_store_compaction(spark: SparkSession, path: str) -> DataFrame:
    """The stored index after one cycle per feed, rewritten as the first cycle of a new store."""
    cat = _cat(spark, path)
    store = _seeded_store(spark, path, "compaction", with_index=True)
    for feed in ch.STANDARD_FEEDS:
        sync.run_cycle(cat, store, feeds=(feed,))
    return store.compact(new_workspace(spark, "compacted")).documents()


def postings_compaction(spark: SparkSession, path: str) -> DataFrame:
    """The refreshed postings, rewritten as the first cycle of a new store."""
    return _refreshed_postings(spark, path).compact(new_workspace(spark, "compacted-postings")).postings()


def postings_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Postings of the stored index, refreshed for the documents one incremental cycle sends."""
    return _refreshed_postings(spark, path).postings()


def _refreshed_postings(spark: SparkSession, path: str) -> PostingsStore:
    cat = _cat(spark, path)
    store = _seeded_store(spark, path, "refresh-docs", with_index=True)
    postings = PostingsStore(spark, new_workspace(spark, "refresh-postings"))
    postings.write_cycle(store.documents(), 0)
    result = sync.run_cycle(cat, store)
    if result.cycle is not None:
        postings.write_cycle(store.cycle_documents(result.cycle), result.cycle)
    return postings


def index_drift_audit(spark: SparkSession, path: str) -> DataFrame:
    return drift.index_drift(_cat(spark, path), read_table(spark, path, "index_docs"))


def index_repair(spark: SparkSession, path: str) -> DataFrame:
    """The upserts and deletes that mend the stored index; they are applied to it, and rejected films are quarantined."""
    changes = materialize(drift.index_repair(_cat(spark, path), read_table(spark, path, "index_docs")))
    store = _seeded_store(spark, path, "index-repair", with_index=True)
    store.commit(changes.where("action != 'delete'"), {}, deletes=changes.where("action = 'delete'").select("id"))
    return changes.where("action != 'reject'").select("id", "action", *[f for f in DOCUMENT_FIELDS if f != "id"])


def streaming_sync(spark: SparkSession, path: str) -> DataFrame:
    """Process the whole change feed as a stream into a new store; return the documents written."""
    apply_conf(spark)
    root = new_workspace(spark, "stream")
    store = DocumentStore(spark, f"{root}/target")
    changes = change_stream(spark, f"{path.rstrip('/')}/row_changes*.parquet")
    query = start_sync_stream(spark, changes, lambda: load_catalogue(spark, path), store,
                              f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return store.documents()


# ---------------------------------------------------------------- request log and suggestions



def search_request_batch(spark: SparkSession, path: str) -> DataFrame:
    docs, postings = _search_index(spark, path)
    return request_jobs.search_request_batch(spark, read_table(spark, path, "search_requests"), docs, postings)


def zero_hit_requests(spark: SparkSession, path: str) -> DataFrame:
    docs = materialize(_valid_docs(spark, path))
    postings = analysis.term_postings(docs, keep=False)  # read once, for their vocabulary
    return request_jobs.zero_hit_requests(spark, read_table(spark, path, "search_requests"), docs, postings)


def stored_index_search(spark: SparkSession, path: str) -> DataFrame:
    """Logged searches on the standing index that a first load and one sync cycle have left on disk."""
    return stored_search.stored_index_search(read_table(spark, path, "search_requests"), _refreshed_postings(spark, path))


def search_impact_report(spark: SparkSession, path: str) -> DataFrame:
    """Hits that each logged search gains and loses when documents rebuilt from the sources replace the stored index."""
    cat = _cat(spark, path)
    old = quality.parse_documents(read_table(spark, path, "index_docs")).select(*DOCUMENT_FIELDS)
    return request_jobs.search_impact(read_table(spark, path, "search_requests"), materialize(old),
                                      materialize(quality.valid_documents(cat)))


def popular_query_terms(spark: SparkSession, path: str) -> DataFrame:
    apply_conf(spark)
    return request_jobs.popular_query_terms(read_table(spark, path, "search_requests"), 50)


def genre_suggestion(spark: SparkSession, path: str) -> DataFrame:
    docs, postings = _search_index(spark, path, ["title", "description"])
    return suggest_genres(docs, postings, 3)
