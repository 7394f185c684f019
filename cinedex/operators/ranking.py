"""Ordering helpers that never pull a whole table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinedex.session import materialize


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in a total order over the whole DataFrame.

    The frame is range-partitioned and sorted, then checkpointed so that row
    placement is fixed; each partition's size is counted (one small row per
    partition) and turned into an offset. No step gathers all rows in one task.
    """
    ordered = materialize(df.orderBy(*order))
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mono"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    # One row per partition: bounded by the partition count.
    placed = tagged.join(F.broadcast(offsets), "_pid")
    row_in_part = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return placed.select("*", (F.col("_off") + row_in_part + 1).alias(name)).drop("_pid", "_mono", "_off")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first k rows in a total order, with a 1-based position.

    `limit` after `orderBy` runs as a distributed take-ordered; only k rows are ranked.
    """
    first = df.orderBy(*order).limit(k)
    return first.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: Column | int,
                    name: str = "position", salt_buckets: int = 32, salt_key: str | None = None,
                    slice_col: str | None = None) -> DataFrame:
    """The first k rows of each group, with a 1-based position.

    A hot group is first cut to k rows inside each of `salt_buckets` slices (hashed
    on `salt_key`), so no task ever sorts more than one slice of a group; the
    survivors (at most salt_buckets * k per group) are then ranked per group.
    `slice_col` names a slice column the frame already carries (and is usually
    partitioned by, together with the group), so the first cut needs no shuffle.
    """
    k_col = F.lit(k) if isinstance(k, int) else k
    if slice_col is not None:
        w1 = Window.partitionBy(*group, slice_col).orderBy(*order)
        df = df.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k_col).drop("_r", slice_col)
    elif salt_key is not None and salt_buckets > 1:
        sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt_buckets)))
        w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
        df = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k_col).drop("_r", "_slice")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k_col)
