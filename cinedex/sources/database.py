"""Read the catalogue from a live database in parallel, and keep snapshots of it.

A database hands a table to Spark in one stream unless the read is split. Keys here are texts, so a table is split
into key ranges. They are taken from the last snapshot; as the outer ranges are open, they also hold every row that
was added since. A first snapshot can be read without ranges, in one stream a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinedex.operators.joins import lookup_join
from cinedex.operators.ranking import global_position
from cinedex.schema import SOURCE_SCHEMAS
from cinedex.session import materialize
from cinedex.sources.tables import Catalogue, checked_columns

# The column that each table is split on.
SPLIT_KEYS = {"film_work": "id", "person": "id", "genre": "id", "person_film_work": "film_work_id",
              "genre_film_work": "film_work_id"}
MAX_ROWS = 10_000


def _blocks(table: DataFrame, key: str, max_rows: int) -> DataFrame:
    """(key, n, first, last): every key with its rows, and the blocks of max_rows rows that its first and last row fall in.

    Keys of equal (first, last) form a range: those that lie whole in one block, or a key across blocks alone.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    counts = table.groupBy(F.coalesce(F.col(key), F.lit("")).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    placed = materialize(counts.orderBy("key")).withColumn("part", F.spark_partition_id())
    # One row per partition: what all partitions before it hold.
    parts = placed.groupBy("part").agg(F.sum("n").alias("held"))
    parts = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    so_far = F.sum("n").over(Window.partitionBy("part").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    ends = placed.withColumn("end", so_far).join(F.broadcast(parts), "part").withColumn("end", F.col("end") + F.col("before"))
    return ends.select("key", "n", F.expr(f"(end - n) div {max_rows}").alias("first"), F.expr(f"(end - 1) div {max_rows}").alias("last"))


def _ranges(blocks: DataFrame) -> DataFrame:
    ranges = materialize(blocks.groupBy("first", "last").agg(F.min("key").alias("start"), F.sum("n").alias("rows")))
    if ranges.isEmpty():
        return blocks.sparkSession.sql("select cast(null as string) lower, cast(null as string) upper, 0L rows")
    # Ranges are in the order of their blocks, so each one's neighbours are found by number, not by sorting all in one task.
    numbered = global_position(ranges, [F.asc("start")], "number")
    following = numbered.select((F.col("number") - 1).alias("number"), F.col("start").alias("upper"))
    return numbered.join(following, "number", "left").select(
        F.when(F.col("number") > 1, F.col("start")).alias("lower"), "upper", "rows")


def key_ranges(table: DataFrame, key: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """(lower, upper, rows): disjoint ranges of a text key that together hold every row, null keys in the first.

    lower is inclusive and upper exclusive, in binary order; null means open. A range has more than `max_rows` rows
    only if they share one key. An empty table has one open range.
    """
    return _ranges(_blocks(table, key, max_rows))


def range_predicate(key: str, lower: str | None, upper: str | None) -> str:
    """The SQL condition for one range; the open first range takes null keys too."""
    quoted = lambda value: "'" + value.replace("'", "''") + "'"
    if lower is None:
        return "1 = 1" if upper is None else f"({key} < {quoted(upper)} OR {key} IS NULL)"
    return f"{key} >= {quoted(lower)}" + ("" if upper is None else f" AND {key} < {quoted(upper)}")


def write_snapshot(catalogue: Catalogue, folder: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Load all tables range by range into Parquet in a new folder; returns (source, lower, upper, rows).

    The ranges are worked out from the keys first. Every row is then sent to its range, and the snapshot is stored in the order
    of the ranges, so that a later read of one touches few files. A snapshot whose ranges do not hold what was planned, as rows came
    or went meanwhile, is refused.
    """
    found = []
    for name, key in SPLIT_KEYS.items():
        table = getattr(catalogue, name)
        blocks = materialize(_blocks(table, key, max_rows))
        # One film may hold a large share of the links: its rows are then not gathered by the join.
        rows = lookup_join(table.withColumn("_key", F.coalesce(F.col(key), F.lit(""))), blocks, "_key", "key")
        rows.repartitionByRange("first", "last", "_key").select(*table.columns).write.parquet(f"{folder}/{name}.parquet")
        stored = table.sparkSession.read.parquet(f"{folder}/{name}.parquet").groupBy(
            F.coalesce(F.col(key), F.lit("")).alias("key")).agg(F.count(F.lit(1)).alias("stored"))
        if not blocks.join(stored, "key", "full").where(~F.col("n").eqNullSafe(F.col("stored"))).isEmpty():
            raise ValueError(f"table {name} changed while it was loaded")
        found.append(_ranges(blocks).select(F.lit(name).alias("source"), "lower", "upper", "rows"))
    return reduce(DataFrame.unionByName, found)


def load_database(spark: SparkSession, url: str, ranges: DataFrame | None = None,
                  properties: dict[str, str] | None = None) -> Catalogue:
    """The catalogue's tables over JDBC, one parallel read for each row of `ranges(source, lower, upper)`.

    The database must compare keys as bytes or as UUIDs. A table that lacks a column of its schema, or has it with
    another type, is refused.
    """
    predicates = {name: [] for name in SPLIT_KEYS}
    for row in ranges.collect() if ranges is not None else []:
        predicates[row["source"]].append(range_predicate(SPLIT_KEYS[row["source"]], row["lower"], row["upper"]))
    reader = spark.read.option("preferTimestampNTZ", "true")
    return Catalogue(**{name: checked_columns(
        reader.jdbc(url, name, predicates=predicates[name] or ["1 = 1"], properties=properties or {}),
        SOURCE_SCHEMAS[name], name) for name in SPLIT_KEYS})
