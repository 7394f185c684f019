"""Balanced shards over fixed virtual slots.

A record's slot is a hash of its key and never changes. A small versioned table maps slots to shards; it is
built from the bytes each slot holds and edited, a few slots at a time, when shards are added or drift apart.
Only the moved slots' records change shard. The table's size is the number of slots, whatever the data's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, shard int"


def slot_of(key: str, slots: int = SLOTS) -> Column:
    """The fixed virtual slot of a record's key; null keys share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) plus one for the record's end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def slot_bytes(records: DataFrame, key: str, size: Column, slots: int = SLOTS) -> dict[int, int]:
    """Bytes in every slot, empty ones included: at most `slots` numbers reach the driver."""
    sums = records.groupBy(slot_of(key, slots).alias("slot")).agg(F.sum(size).alias("bytes")).collect()
    return dict.fromkeys(range(slots), 0) | {row["slot"]: row["bytes"] or 0 for row in sums}


def new_map(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Slot-to-shard map with near-equal bytes: the largest slots first, each to the lightest shard."""
    return rebalanced(dict.fromkeys(sizes), sizes, shards)


def rebalanced(current: dict[int, int | None], sizes: dict[int, int], shards: int,
               tolerance: float = 0.01) -> dict[int, int]:
    """The map edited until every shard is within `tolerance` of the mean, or no single move helps.

    Slots without a shard, or with one that no longer exists, are placed first; then the heaviest shard
    repeatedly gives the lightest the slot that evens the two best.
    """
    result = {slot: shard for slot, shard in current.items() if shard is not None and shard < shards}
    loads = [0] * shards
    for slot, shard in result.items():
        loads[shard] += sizes[slot]
    for slot in sorted(sizes.keys() - result.keys(), key=lambda s: (-sizes[s], s)):
        result[slot] = min(range(shards), key=lambda shard: (loads[shard], shard))
        loads[result[slot]] += sizes[slot]
    mean = sum(loads) / shards
    while True:
        high, low = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[high] - loads[low]
        movable = [slot for slot, shard in result.items() if shard == high and 0 < sizes[slot] < gap]
        if gap <= tolerance * mean or not movable:
            return result
        slot = min(movable, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        result[slot] = low
        loads[high] -= sizes[slot]
        loads[low] += sizes[slot]


def save_map(spark: SparkSession, mapping: dict[int, int], version: int, path: str) -> DataFrame:
    """Write the map as one version of the table at `path`; earlier versions stay. Writing it again replaces it."""
    rows = [(version, slot, shard) for slot, shard in sorted(mapping.items())]
    frame = spark.createDataFrame(rows, MAP_SCHEMA)
    frame.drop("version").coalesce(1).write.mode("overwrite").parquet(f"{path}/version={version}")
    return load_map(spark, path, version)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """(slot, shard) of one version of the map."""
    return spark.read.schema("slot int, shard int").parquet(f"{path}/version={version}")


def assign_shards(records: DataFrame, slot_map: DataFrame, key: str, slots: int = SLOTS) -> DataFrame:
    """The records with the columns virtual_slot and shard added, or replaced where they exist.

    The map has one row per slot, so it is broadcast; the records are not shuffled. Null and repeated keys
    have a slot like any other.
    """
    places = slot_map.select(F.col("slot").alias("virtual_slot"), "shard")
    return (records.drop("shard").withColumn("virtual_slot", slot_of(key, slots))
            .join(F.broadcast(places), "virtual_slot"))


def shard_positions(assigned: DataFrame, order: list[str]) -> DataFrame:
    """Number the records of each shard from 0 without gaps, in the new column position.

    Records are numbered inside their virtual slot, then shifted by the size of the shard's earlier slots, so
    no task sorts a whole shard.
    """
    counts = assigned.groupBy("shard", "virtual_slot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("virtual_slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return (assigned.withColumn("position", inside).join(F.broadcast(shifts), "virtual_slot")
            .withColumn("position", (F.col("position") + F.col("shift")).cast("long")).drop("shift"))
