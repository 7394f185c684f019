"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a share of the token budget. A source smaller than its share is repeated: complete epochs
first, so no document is taken a second time before all were taken once. What is left is filled by
Efraimidis-Spirakis sampling: every document draws an exponential waiting time divided by its quality weight,
and documents are taken in the order of these times until their running token total meets the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cinedex.session import materialize

# Slices of the waiting times for which running totals are kept, per source. They are equally wide in the logarithm of the time,
# from -LOGARITHM to LOGARITHM: whatever the weight, at most 0.3 % of the documents that have it fall into one.
SLICES = 4096
LOGARITHM = 12.0
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def text_quality(text: str = "text") -> Column:
    """A weight from 0.1 to 1: the share of the text's bytes outside runs of digits and symbols."""
    odd = F.length(F.regexp_replace(F.col(text), r"[^!-@\[-`{-~]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - F.try_divide(odd, F.length(text))), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), budget: float = 1.0,
                   max_epochs: int = 3) -> DataFrame:
    """(source, source_size, target) from `sizes(source, source_size)`, one row per source.

    Sources in code-point order, null last, weigh `weights` in turn and share `budget` times all tokens. No
    target exceeds `max_epochs` times its source; the excess is shared among the others by weight until none
    is above. Runs on the driver's side of the plan as window functions over one row per source.
    """
    order = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_epochs
    # Filled in the order of limit / weight: a source is at its limit if the level that the rest would get,
    # with all sources before it at their limits, is not below its own.
    weighed = sizes.withColumn("weight", turn.cast("double")).withColumn("full_at", limit / F.col("weight"))
    filled = Window.orderBy("full_at", F.col("source").cast("binary").asc_nulls_last())
    rest = filled.rowsBetween(0, Window.unboundedFollowing)
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (budget * F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum(
        "weight").over(rest)
    levels = weighed.withColumn("level", level).withColumn("open", F.col("full_at") > F.col("level"))
    final = F.min(F.when(F.col("open"), F.struct("full_at", "level"))).over(every)["level"]
    return levels.withColumn("final", final).select(
        "source", "source_size",
        F.coalesce(F.least(limit.cast("double"), F.col("final") * F.col("weight")), limit.cast("double")).alias("target"))


def waiting_time(key: str = "doc_id", seed: int = 17) -> Column:
    """The exponential draw of a row of (key, size, quality), divided by its weight."""
    draw = (F.pmod(F.xxhash64(F.lit(seed), key, "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(draw) / F.greatest(F.coalesce("quality", F.lit(0.0)), F.lit(1e-3))


def waiting_slice(key: str = "doc_id", seed: int = 17) -> Column:
    """The slice of a row's waiting time, from 0; it never decreases with the time."""
    place = F.floor((F.log(waiting_time(key, seed)) / LOGARITHM + 1) * (SLICES / 2))
    return F.greatest(F.lit(0), F.least(place, F.lit(SLICES - 1))).cast("int")


def mix(docs: DataFrame, key: str = "doc_id", seed: int = 17, **shares) -> DataFrame:
    """Add source_size, target and copies (how often to take the row) to `docs(key, source, size, quality)`.

    Each source's taken tokens miss its target by at most half of one document. Equal waiting times are
    settled by key and size; rows that repeat both have independent draws only as far as their size differs,
    and are then taken or left in an arbitrary but repeatable order. A null or non-positive quality counts as
    the smallest weight. Documents without tokens are taken with every complete epoch, once at least.
    Waiting times depend on the seed, key and size alone, so reruns agree.
    """
    docs = docs.withColumn("_wait", waiting_time(key, seed)).withColumn("_slice", waiting_slice(key, seed))
    rank = materialize(docs.select(F.col(key).alias("_key"), "source", "size", "_wait", "_slice"))
    slices = materialize(rank.groupBy("source", "_slice").agg(F.sum("size").alias("tokens")))
    targets = source_targets(slices.groupBy("source").agg(F.sum("tokens").alias("source_size")), **shares)
    targets = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("int"))
    targets = targets.withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size"))
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    running = slices.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    same = running.source.eqNullSafe(targets.source)
    # The slice in which the source's budget runs out, and what is left of the budget there.
    cut = (running.join(targets.select("source", "left"), same).where("before < left")
           .groupBy(running.source).agg(F.max(F.struct("_slice", (F.col("left") - F.col("before")).alias("room"))).alias("cut")))
    targets = materialize(targets.join(cut, targets.source.eqNullSafe(cut.source), "left").select(
        targets.source.alias("_source"), "source_size", "target", "epochs", "cut._slice", "cut.room")
        .withColumnRenamed("_slice", "_cut"))
    # Only the slices at the cut are put in order; they hold a few thousandths of their source.
    at_cut = rank.join(_small(targets), rank.source.eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_cut")))
    total = F.sum("size").over(Window.partitionBy("source").orderBy("_wait", "_key", "size").rowsBetween(
        Window.unboundedPreceding, 0))
    taken = (at_cut.withColumn("total", total).where(F.col("total") - F.col("size") / 2 <= F.col("room"))
             .groupBy("source").agg(F.max(F.struct("_wait", "_key", "size")).alias("last")))
    limits = materialize(targets.join(taken, targets._source.eqNullSafe(taken.source), "left").drop("source"))
    own = F.struct(F.col("_wait"), F.col(key).alias("_key"), F.col("size"))
    extra = (F.col("_slice") < F.col("_cut")) | ((F.col("_slice") == F.col("_cut")) & (own <= F.col("last")))
    return (docs.drop("source_size", "target").join(_small(limits), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("epochs") + F.coalesce(extra.cast("int"), F.lit(0)))
            .drop("_wait", "_slice", "_source", "epochs", "_cut", "room", "last"))


def _small(sources: DataFrame, limit: int = 200_000) -> DataFrame:
    """One row per source: broadcast while there are few enough of them."""
    return F.broadcast(sources) if sources.count() <= limit else sources
