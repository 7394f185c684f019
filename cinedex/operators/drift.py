"""Compare the stored index with documents rebuilt from current rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.operators.quality import NAME_FIELDS, checked_documents, parsed_bodies, strict_mapping_reasons, typed_fields
from cinedex.schema import DOCUMENT_FIELDS, ENTITY_LISTS
from cinedex.sources.tables import Catalogue


def _same(a: Column, b: Column, field: str) -> Column:
    if field in NAME_FIELDS or field in ENTITY_LISTS:
        return F.array_sort(a).eqNullSafe(F.array_sort(b))
    return a.eqNullSafe(b)


def _compared(cat: Catalogue, index_docs: DataFrame) -> DataFrame:
    """Every film and stored document with its `status` and differing fields; the rebuilt document's fields begin with b_."""
    built = checked_documents(cat).select(*[F.col(f).alias(f"b_{f}") for f in DOCUMENT_FIELDS], "reasons")
    stored = parsed_bodies(index_docs).select(
        F.col("doc_id").alias("s_key"), strict_mapping_reasons(F.col("v")).alias("s_reasons"),
        *[c.alias(f"s_{f}") for c, f in zip(typed_fields(F.col("v")), DOCUMENT_FIELDS)])
    both = built.join(stored, F.col("b_id") == F.col("s_key"), "full_outer")
    differs = F.array_compact(F.array(*[
        F.when(~_same(F.col(f"b_{f}"), F.col(f"s_{f}"), f), F.lit(f)) for f in DOCUMENT_FIELDS]))
    status = (F.when(F.col("b_id").isNull(), "orphan")
              .when(F.size("reasons") > 0, "rejected")
              .when(F.col("s_key").isNotNull() & (F.size("s_reasons") > 0), "malformed")
              .when(F.col("s_key").isNull(), "missing")
              .when(F.size(differs) > 0, "stale")
              .otherwise("current"))
    return both.select(F.coalesce("b_id", "s_key").alias("id"), status.alias("status"), differs.alias("_d"), "reasons",
                       *[f"b_{f}" for f in DOCUMENT_FIELDS])


def index_drift(cat: Catalogue, index_docs: DataFrame) -> DataFrame:
    """(id, status, differs): orphan, rejected, malformed, missing, stale or current; first match wins."""
    return _compared(cat, index_docs).select("id", "status", F.when(F.col("status") == "stale", F.array_sort("_d"))
                                             .otherwise(F.array().cast("array<string>")).alias("differs"))


def index_repair(cat: Catalogue, index_docs: DataFrame) -> DataFrame:
    """(id, action, reasons, document fields): what brings the stored index back in line with the sources.

    The states are compared, not times of change, so added and removed links and deleted films are found, too. 'upsert'
    replaces a missing, stale or malformed document whole; 'delete' removes a document whose film is gone; 'reject' names a film
    that fails validation, whose stored document stays as it is. Documents that are current give no row.
    """
    action = (F.when(F.col("status") == "orphan", "delete").when(F.col("status") == "rejected", "reject").otherwise("upsert"))
    return _compared(cat, index_docs).where(F.col("status") != "current").select(
        "id", action.alias("action"), F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"),
        *[F.col(f"b_{f}").alias(f) for f in DOCUMENT_FIELDS if f != "id"])
