"""Bulk export of documents as search-index update actions.

Each record is the action line and the body line together, so that
`maxRecordsPerFile` bounds documents (not lines) per file; the chunk number of
a row names the file-sized block it falls in within its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.schema import DOCUMENT_FIELDS

INDEX_NAME = "movies"
_BLOCK = 1 << 31


def bulk_actions(docs: DataFrame, chunk_size: int, index: str = INDEX_NAME) -> DataFrame:
    """(id, action, body, chunk): update-with-upsert actions; nulls written as null, arrays kept."""
    if chunk_size <= 0:
        raise ValueError("chunk_size must be positive")
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("id").alias("_id")).alias("update")))
    body = F.to_json(F.struct(F.struct(*DOCUMENT_FIELDS).alias("doc"), F.lit(True).alias("doc_as_upsert")),
                     {"ignoreNullFields": "false"})
    row_in_task = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    chunk = F.spark_partition_id().cast("long") * _BLOCK + F.floor(row_in_task / chunk_size)
    return docs.select("id", action.alias("action"), body.alias("body"), chunk.cast("long").alias("chunk"))


def write_bulk(actions: DataFrame, path: str, chunk_size: int) -> None:
    """One folder of newline-delimited action/body records, at most chunk_size documents per file."""
    (actions.select(F.concat_ws("\n", "action", "body").alias("value"))
     .write.mode("overwrite").option("maxRecordsPerFile", chunk_size).text(path))
