"""Find benchmark items, whole or slightly changed, inside training documents.

A window of a document is compared with an item of the same length in words. Both have a 64-bit SimHash
fingerprint over their 5-word shingles. An index over eight blocks of the item fingerprints returns every item
within the Hamming radius: if at most 23 bits differ, some block differs in at most two. Each such pair is then
verified by the exact weighted Jaccard similarity of the shingles, where a shingle weighs as often as it occurs.

Windows are only built where they can match: a window that reaches the similarity holds at least that share of
the item's shingles, and so at least one of the few that fewest other items have. Documents are joined with those
rare shingles first, so a phrase that many items share brings up no items by itself. Everything is DataFrame
functions; no document is cut or sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinedex.session import materialize

RADIUS = 23
BLOCKS = 8
# Rows, or entries of their arrays, that may be broadcast; beyond it, joins shuffle.
BROADCAST_ROWS = 2_000_000

_WORDS = r"array_remove(split(lower(text), '[^\\p{L}\\p{N}]+'), '')"
_SHINGLES = f"""transform(array(transform({_WORDS}, w -> xxhash64(w))), w -> transform(
    slice(w, 1, greatest(size(w) - 4, 0)), (h, i) -> xxhash64(h, w[i + 1], w[i + 2], w[i + 3], w[i + 4])))[0]"""


def benchmark_matches(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start, similarity) for each document and benchmark item found in it.

    start is the word at which the best window begins, counted from 0; of equally good windows the first.
    Words are runs of letters and digits, whatever their case. Null texts match nothing, and so do items of
    fewer than five words, which are too short to tell a leak from chance. Rows that repeat a doc_id count as
    one document, and repeated items as one item. Only doc_id, item_id and text are read. Rows with a null id
    are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id is not null")
    items = materialize(items.where("item_id is not null").selectExpr("item_id", f"{_SHINGLES} as shingles")
                        .where("size(shingles) > 0").distinct()
                        .withColumns({"item": F.xxhash64("item_id", "shingles"), "n": F.size("shingles")}))
    places = items.select("item", "item_id", "n", F.posexplode("shingles").alias("at", "shingle"))
    found = (docs.join(_small(_candidates(docs, places, similarity), "size(items)"), "doc_id")
             .selectExpr("doc_id", "items", f"posexplode({_SHINGLES}) as (pos, shingle)")
             .select("doc_id", "pos", "shingle", F.explode("items").alias("item"))
             .join(_small(places), ["item", "shingle"]))
    spans = materialize(found.groupBy("doc_id", "item_id", "n")
                        .agg(F.collect_set(F.greatest(F.col("pos") - F.col("at"), F.lit(0))).alias("starts"),
                             F.count_distinct("at").alias("held"))
                        .where(F.col("held") >= similarity * F.col("n"))
                        .groupBy("doc_id").agg(F.flatten(F.collect_set(F.transform(
                            "starts", lambda s: F.struct(s.alias("start"), F.col("n"))))).alias("spans")))
    windows = materialize(docs.join(_small(spans, "size(spans)"), "doc_id").selectExpr("doc_id", "spans", f"{_SHINGLES} as shingles")
                          .select("doc_id", "shingles", F.explode(F.array_distinct("spans")).alias("span"))
                          .selectExpr("doc_id", "span.start", "slice(shingles, span.start + 1, span.n) as window"))
    # Passages that many documents share are compared once.
    texts = windows.select("window").distinct().withColumn("print", fingerprint("window"))
    blocks = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: _block("print", b)))
    index = (items.withColumn("item_print", fingerprint("shingles"))
             .select("item", "item_print", F.posexplode(F.transform(
                 F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: _block("item_print", b))).alias("block", "value"))
             .withColumn("value", F.explode(_within_two_bits("value"))))
    near = (texts.select("window", "print", blocks.alias("block", "value")).join(_small(index), ["block", "value"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("window", "item").distinct().join(_small(items, "n"), "item"))
    scored = near.withColumn("similarity", weighted_jaccard("window", "shingles")).where(F.col("similarity") >= similarity)
    best = F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start")))
    return (windows.join(scored.select("window", "item_id", "similarity"), "window").groupBy("doc_id", "item_id")
            .agg(best.alias("best")).select("doc_id", "item_id", "best.start", "best.similarity"))


def _candidates(docs: DataFrame, places: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, items): the items of which a document holds one of the rarest shingles.

    If k of an item's n shingles must be there, one of any n - k + 1 is.
    """
    rarest = Window.partitionBy("item").orderBy("holders", "at")
    holders = places.groupBy("shingle").agg(F.count_distinct("item").alias("holders"))
    heads = (places.join(holders, "shingle").withColumn("rank", F.row_number().over(rarest))
             .where(F.col("rank") <= F.col("n") - F.ceil(similarity * F.col("n")) + 1).select("item", "shingle").distinct())
    return materialize(docs.selectExpr("doc_id", f"explode({_SHINGLES}) as shingle").join(_small(heads), "shingle")
                       .groupBy("doc_id").agg(F.collect_set("item").alias("items")))


def fingerprint(shingles: str) -> Column:
    """64-bit SimHash: each bit is the majority of that bit among the shingle hashes, repeats included."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (print, b) -> print | if(
        2 * aggregate({shingles}, 0L, (n, h) -> n + (shiftrightunsigned(h, b) & 1L)) > size({shingles}),
        shiftleft(1L, b), 0L))""")


def weighted_jaccard(a: str, b: str) -> Column:
    """Sum of the smaller over sum of the larger counts of each shingle."""
    shared = F.expr(f"""aggregate(array_intersect({a}, {b}), 0,
        (n, h) -> n + least(size(filter({a}, x -> x = h)), size(filter({b}, x -> x = h))))""")
    return shared / (F.size(a) + F.size(b) - shared)


def _block(print_: str, b: Column) -> Column:
    return F.call_function("shiftrightunsigned", F.col(print_), (b * 8).cast("int")).bitwiseAND(F.lit(255)).cast("int")


def _within_two_bits(value: str) -> Column:
    """All 8-bit values that differ from this one in at most two bits."""
    masks = [m for m in range(256) if m.bit_count() <= RADIUS // BLOCKS]
    return F.transform(F.array(*map(F.lit, masks)), lambda m: F.col(value).bitwiseXOR(m))


def _small(df: DataFrame, entries: str = "1") -> DataFrame:
    """Broadcast the frame if it has few enough rows, or entries where a row holds several."""
    return F.broadcast(df) if (df.agg(F.sum(F.expr(entries))).first()[0] or 0) <= BROADCAST_ROWS else df
