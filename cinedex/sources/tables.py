"""Read the catalogue tables with their fixed schemas.

Tables are Parquet (one file or folder per table under a root path). Schemas are
fixed: an export that lacks a column, or has it with another type, is refused. Spark prunes columns and pushes filters into these scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinedex.schema import SOURCE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    table = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = SOURCE_SCHEMAS.get(name)
    return table if schema is None else checked_columns(table, schema, name)


def checked_columns(table: DataFrame, schema: StructType, name: str) -> DataFrame:
    """The table's columns of the fixed schema; an error names those that are missing or of another type."""
    found = {field.name: field.dataType.simpleString() for field in table.schema}
    wrong = [f"{field.name} {field.dataType.simpleString()} (found {found.get(field.name, 'nothing')})"
             for field in schema if found.get(field.name) != field.dataType.simpleString()]
    if wrong:
        raise ValueError(f"table {name} lacks columns of its schema: {', '.join(wrong)}")
    return table.select(*schema.fieldNames())


@dataclass(frozen=True)
class Catalogue:
    """The five source tables of the film catalogue."""

    film_work: DataFrame
    person: DataFrame
    genre: DataFrame
    person_film_work: DataFrame
    genre_film_work: DataFrame


def load_catalogue(spark: SparkSession, root: str) -> Catalogue:
    return Catalogue(*(read_table(spark, root, n) for n in
                       ("film_work", "person", "genre", "person_film_work", "genre_film_work")))
