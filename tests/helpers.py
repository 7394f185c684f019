"""Normalizing rows from Spark and DuckDB so results compare as multisets."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Row


def norm(value):
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> list:
    return sorted((norm(r) for r in rows), key=repr)


def duckdb_views(path: str):
    import duckdb

    con = duckdb.connect()
    for t in ("film_work", "person", "genre", "person_film_work", "genre_film_work", "row_changes", "index_docs",
              "search_requests", "cursors"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return con
