import os

from pyspark.sql import functions as F

from cinedex.operators import changes as ch
from cinedex.operators.quality import parse_documents
from cinedex.plans import sync
from cinedex.plans.store import DocumentStore
from cinedex.schema import DOCUMENT_FIELDS
from cinedex.session import new_workspace
from cinedex.sources.tables import load_catalogue, read_table
from helpers import norm


def test_upsert_replaces_sent_documents_and_keeps_the_rest(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    cat = load_catalogue(spark, path)
    stored = {r["id"]: norm(r) for r in parse_documents(read_table(spark, path, "index_docs"))
              .select(*DOCUMENT_FIELDS).collect()}
    store = DocumentStore(spark, new_workspace(spark, "test-upsert")).bootstrap()
    cursors = ch.read_cursors(read_table(spark, path, "cursors"))
    store.seed(parse_documents(read_table(spark, path, "index_docs")).select(*DOCUMENT_FIELDS), cursors)
    result = sync.run_cycle(cat, store)
    sent = {r["id"]: norm(r) for r in result.documents.collect()}
    expected = dict(stored)
    expected.update(sent)
    after = {r["id"]: norm(r) for r in store.documents().collect()}
    assert after == expected
    # The same documents sent again leave the same target.
    replay = DocumentStore(spark, store.root)
    replay.commit(result.documents.select(*DOCUMENT_FIELDS, F.array().cast("array<string>").alias("reasons")),
                  replay.cursor_values())
    assert {r["id"]: norm(r) for r in replay.documents().collect()} == expected


def test_purge_removes_orphans(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    index_docs = read_table(spark, path, "index_docs")
    films = read_table(spark, path, "film_work").select(F.col("id").alias("_f"))
    orphans = index_docs.join(films, F.col("doc_id") == F.col("_f"), "left_anti").select(F.col("doc_id").alias("id"))
    store = DocumentStore(spark, new_workspace(spark, "test-purge")).bootstrap()
    store.seed(parse_documents(index_docs).select(*DOCUMENT_FIELDS), {})
    before = store.documents().count()
    store.commit(None, store.cursor_values(), deletes=orphans)
    after = store.documents()
    assert after.join(orphans, "id", "left_semi").count() == 0
    assert after.count() == before - parse_documents(index_docs).join(orphans.withColumnRenamed("id", "doc_id"),
                                                                      "doc_id", "left_semi").count()
