"""Record validation of built documents and checks of stored JSON documents.

Stored bodies are parsed once into Spark's VARIANT type, so key sets, value
kinds and nested entries are inspected JVM-side without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.functions.rating import PLAIN_NUMBER, trimmed
from cinedex.operators.documents import build_documents
from cinedex.schema import DOCUMENT_FIELDS, ENTITY_LISTS, ENTRY_LIST, NAME_LIST
from cinedex.sources.tables import Catalogue

SCALAR_TEXT_FIELDS = ["id", "title", "description", "filmwork_type"]
NAME_FIELDS = ["genres_names", "directors_names", "actors_names", "writers_names"]


# ---------------------------------------------------------------- built records

def rejection_reasons() -> Column:
    """Every reason a built record fails the document model, in a fixed order."""
    name_missing = None
    for lst in ("directors", "actors", "writers"):
        cond = F.exists(F.col(lst), lambda e: e["name"].isNull())
        name_missing = cond if name_missing is None else name_missing | cond
    return F.array_compact(F.array(
        F.when(F.col("title").isNull(), F.lit("title_null")),
        F.when(F.col("filmwork_type").isNull(), F.lit("type_null")),
        F.when(~F.col("rating_valid"), F.lit("rating_invalid")),
        F.when(name_missing, F.lit("person_name_null")),
    ))


def checked_documents(cat: Catalogue, ids: DataFrame | None = None) -> DataFrame:
    """Built documents with a `reasons` column; an empty array means valid."""
    return build_documents(cat, ids=ids, with_rating_flag=True).select(
        *DOCUMENT_FIELDS, rejection_reasons().alias("reasons"))


def record_validation(cat: Catalogue) -> DataFrame:
    return checked_documents(cat).where(F.size("reasons") > 0).select("id", "reasons")


def valid_documents(cat: Catalogue, ids: DataFrame | None = None) -> DataFrame:
    return checked_documents(cat, ids).where(F.size("reasons") == 0).select(*DOCUMENT_FIELDS)


# ---------------------------------------------------------------- stored JSON

def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _path(v: Column, field: str) -> Column:
    return F.variant_get(v, f"$.{field}", "variant")


def parsed_bodies(index_docs: DataFrame) -> DataFrame:
    """index_docs with the body parsed once into a VARIANT column `v` (null when not JSON)."""
    return index_docs.withColumn("v", F.try_parse_json(F.col("body")))


def strict_mapping_reasons(v: Column) -> Column:
    """Sorted distinct reasons a parsed body breaks the strict index mapping (empty if none)."""
    is_object = v.isNotNull() & _kind(v).startswith("OBJECT")
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    allowed = F.array(*[F.lit(f) for f in DOCUMENT_FIELDS])
    unknown = F.size(F.array_except(keys, allowed)) > 0

    nested_unknown = F.lit(False)
    rating = _path(v, "imdb_rating")
    rating_kind = _kind(rating)
    rating_ok = (rating.isNull() | rating_kind.isin("VOID", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                 | rating_kind.startswith("DECIMAL")
                 | ((rating_kind == "STRING") & trimmed(F.variant_get(rating, "$", "string")).rlike(PLAIN_NUMBER)))
    wrong = ~rating_ok
    for f in SCALAR_TEXT_FIELDS:
        val = _path(v, f)
        wrong = wrong | ~(val.isNull() | _kind(val).isin("VOID", "STRING"))
    for f in NAME_FIELDS:
        val = _path(v, f)
        wrong = wrong | ~(val.isNull() | _kind(val).isin("VOID", "ARRAY<STRING>", "ARRAY<VOID>"))
    entry_keys = F.array(F.lit("id"), F.lit("name"))

    def bad_entry(e):
        inner_bad = ~_kind(e).startswith("OBJECT")
        for k in ("id", "name"):
            iv = F.variant_get(e, f"$.{k}", "variant")
            inner_bad = inner_bad | ~(iv.isNull() | _kind(iv).isin("VOID", "STRING"))
        return inner_bad

    def extra_keys(e):
        m = F.try_variant_get(e, "$", "map<string,variant>")
        return F.coalesce(F.size(F.array_except(F.map_keys(m), entry_keys)) > 0, F.lit(False))

    for f in ENTITY_LISTS:
        val = _path(v, f)
        kind = _kind(val)
        entries = F.try_variant_get(v, f"$.{f}", "array<variant>")
        is_array = kind.startswith("ARRAY")
        wrong = wrong | ~(val.isNull() | (kind == "VOID") | (is_array & ~F.exists(entries, bad_entry)))
        nested_unknown = nested_unknown | (is_array & F.exists(entries, extra_keys))
    reasons = F.array_compact(F.array(
        F.when(unknown, F.lit("unknown_field")),
        F.when(nested_unknown, F.lit("unknown_nested_field")),
        F.when(wrong, F.lit("wrong_type")),
    ))
    return F.when(~is_object, F.array(F.lit("not_json"))).otherwise(F.array_sort(reasons))


def strict_mapping(index_docs: DataFrame) -> DataFrame:
    return (parsed_bodies(index_docs)
            .select("doc_id", strict_mapping_reasons(F.col("v")).alias("reasons"))
            .where(F.size("reasons") > 0))


def typed_fields(v: Column) -> list[Column]:
    cols = []
    for f in DOCUMENT_FIELDS:
        if f == "imdb_rating":
            cols.append(F.try_variant_get(v, "$.imdb_rating", "double").alias(f))
        elif f in NAME_FIELDS:
            cols.append(F.try_variant_get(v, f"$.{f}", "array<string>").cast(NAME_LIST).alias(f))
        elif f in ENTITY_LISTS:
            cols.append(F.try_variant_get(v, f"$.{f}", "array<struct<id:string,name:string>>")
                        .cast(ENTRY_LIST).alias(f))
        else:
            cols.append(F.try_variant_get(v, f"$.{f}", "string").alias(f))
    return cols


def parse_documents(index_docs: DataFrame) -> DataFrame:
    """Stored bodies that pass the strict mapping, as typed documents (absent fields null).

    Columns: doc_id, indexed_at, then the 13 document fields.
    """
    v = F.col("v")
    checked = parsed_bodies(index_docs).select(
        "doc_id", "indexed_at", strict_mapping_reasons(v).alias("_r"), *typed_fields(v))
    return checked.where(F.size("_r") == 0).drop("_r")


MARKER = "N/A"


def _holds(text: Column, marker: str) -> Column:
    return F.coalesce(text.contains(marker), F.lit(False))


def placeholder_audit(index_docs: DataFrame, marker: str = MARKER) -> DataFrame:
    """Per field, the stored documents whose text still holds the literal placeholder."""
    v = F.col("v")
    flags = []
    for f in DOCUMENT_FIELDS:
        if f in NAME_FIELDS:
            arr = F.try_variant_get(v, f"$.{f}", "array<variant>")
            hit = F.exists(arr, lambda e: (_kind(e) == "STRING") & _holds(F.variant_get(e, "$", "string"), marker))
        elif f in ENTITY_LISTS:
            arr = F.try_variant_get(v, f"$.{f}", "array<variant>")
            hit = F.exists(arr, lambda e: F.coalesce(_kind(F.variant_get(e, "$.name", "variant")) == "STRING", F.lit(False))
                           & _holds(F.variant_get(e, "$.name", "string"), marker))
        else:
            val = _path(v, f)
            hit = F.coalesce(_kind(val) == "STRING", F.lit(False)) & _holds(F.variant_get(val, "$", "string"), marker)
        flags.append(F.struct(F.lit(f).alias("field"), F.coalesce(hit, F.lit(False)).alias("hit")))
    objects = parsed_bodies(index_docs).where(F.col("v").isNotNull() & _kind(F.col("v")).startswith("OBJECT"))
    exploded = objects.select("doc_id", F.explode(F.array(*flags)).alias("f"))
    return (exploded.where("f.hit").groupBy(F.col("f.field").alias("field"))
            .agg(F.countDistinct("doc_id").alias("documents")))
