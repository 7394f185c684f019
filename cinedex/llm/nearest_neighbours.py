"""Approximate nearest neighbours of vectors by cross-polytope hashing, with exact distances.

Every vector is turned by a few pseudo-rotations (random signs, then a fast Hadamard transform, three times each) and
falls into the bucket of its nearest signed axis in each of them. Each vector is stored in one bucket only; a query
visits every bucket whose axes lie nearly as close to it as its own. How much further they may lie is measured: for a sample
of queries the true neighbours are found by comparing them with all rows, and the limit is set so that their buckets are
visited. The candidates so collected are ranked by their exact distance.

Vectors that are null, zero, or hold a null or non-finite component take no part; shorter vectors count as filled up with
zeros. Rows equal in id and vector count once. Ties go to the smaller id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinedex.operators.joins import bounded_broadcast
from cinedex.session import materialize

# Rows that a bucket should hold on average; the number of rotations follows from it.
BUCKET_ROWS = 1000
# A bucket with more rows, or more visiting queries, than this is split among several tasks.
SLICE_ROWS = 10_000
# Queries whose true neighbours are looked up to set the search limit, and the share of them that must be found.
SAMPLE_QUERIES = 256
SAMPLE_RECALL = 0.96

SEED = 20


def nearest(vectors: DataFrame, queries: Column, k: int = 10, vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows of each row for which `queries` holds.

    `vectors` has an integer vec_id and an array of numbers; score is the Euclidean distance in double precision.
    """
    rows = _usable(vectors, queries, vector)
    width, count = rows.agg(F.max(F.size("v")), F.count(F.lit(1))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = 1 << max(int(width) - 1, 1).bit_length()
    turns = 1
    while count / (2 * width) ** turns > BUCKET_ROWS:
        turns += 1
    filled = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    rows = materialize(rows.select("vec_id", "query", filled.alias("v")).mapInArrow(
        _hasher(width, turns), "vec_id long, query boolean, v array<double>, bucket long"))

    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any row.
    copies = Window.partitionBy("v").orderBy("vec_id")
    stored = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "v", "bucket")
    # Equal queries are searched for once, under the smallest id among them.
    asked = materialize(rows.where("query").groupBy("v").agg(F.min("vec_id").alias("key")))
    limit = _search_limit(rows, asked, k, width, turns)
    found, open_queries = None, asked
    while True:
        visits = open_queries.mapInArrow(_prober(width, turns, limit), "key long, v array<double>, bucket long")
        hits = materialize(_compare(stored, visits, k))
        # A query that has met fewer than k others looks further, in the end into every bucket.
        few = hits.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k)
        few = materialize(open_queries.join(few, "key", "left_anti"))
        done = limit >= 2 * turns or few.isEmpty()  # no axis is further from the nearest one than 2
        hits = hits if done else hits.join(few, "key", "left_anti")
        found = hits if found is None else found.unionByName(hits)
        if done:
            break
        open_queries, limit = few, max(4 * limit, 0.5)

    members = rows.where("query").select("v", F.col("vec_id").alias("query_id")).join(asked, "v").select("key", "query_id")
    others = members.join(found, "key").where(F.col("vec_id") != F.col("query_id"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (others.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _usable(vectors: DataFrame, queries: Column, vector: str) -> DataFrame:
    """(vec_id, query, v): the distinct rows whose vectors take part, as doubles."""
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.coalesce(queries, F.lit(False)).alias("query"), F.col(vector).cast("array<double>").alias("v"))
    # Adding zero makes a negative zero positive, so that equal vectors are equal in every bit.
    return (rows.where(F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0))
            .select("vec_id", "query", F.transform(v, lambda x: x + F.lit(0.0)).alias("v")).distinct())


# ------------------------------------------------------------------ hashing

def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def rotations(v: np.ndarray, turns: int) -> np.ndarray:
    """The unit vectors of the rows of v after each pseudo-rotation, followed by their opposites: rows x turns x 2 width."""
    rows, width = v.shape
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (turns, 3, width))
    unit = v / np.abs(v).max(axis=1, keepdims=True)  # first, so that no square is infinite
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    out = np.empty((rows, turns, 2 * width))
    for turn in range(turns):
        turned = unit
        for flips in signs[turn]:
            turned = turned * flips
            half = 1
            while half < width:
                pairs = turned.reshape(rows, -1, 2, half)
                turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, width)
                half *= 2
            turned = turned / np.sqrt(width)
        out[:, turn, :width], out[:, turn, width:] = turned, -turned
    return out


def _hasher(width: int, turns: int):
    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            axes = rotations(_matrix(batch.column("v"), width), turns).argmax(axis=2)
            bucket = axes @ (2 * width) ** np.arange(turns)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bucket, pa.int64())], ["vec_id", "query", "v", "bucket"])
    return hash_rows


def _losses(v: np.ndarray, turns: int) -> np.ndarray:
    """How much further each signed axis lies from the rows of v than their nearest one: rows x turns x 2 width."""
    near = rotations(v, turns)
    return near.max(axis=2, keepdims=True) - near


def _prober(width: int, turns: int, limit: float):
    """For each query, the buckets whose losses add up to at most the limit."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                losses = _losses(_matrix(part.column("v"), width), turns)
                row, bucket, total = np.arange(part.num_rows), np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows)
                for turn in range(turns):
                    sums = total[:, None] + losses[row, turn]
                    kept, axis = np.nonzero(sums <= limit)
                    row, bucket, total = row[kept], bucket[kept] + axis * (2 * width) ** turn, sums[kept, axis]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(row)), part.column("v").take(pa.array(row)), pa.array(bucket)],
                    ["key", "v", "bucket"])
    return probe


# ------------------------------------------------------------------ distances

def closest(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, distance) of the k rows nearest to each query, ties to smaller ids."""
    if len(rows) > k:
        rough = (rows ** 2).sum(axis=1) - 2 * queries @ rows.T
        # The rough values only choose; what lies within their rounding error of the k-th is compared exactly.
        bound = np.partition(rough, k - 1, axis=1)[:, k - 1]
        scale = (queries ** 2).sum(axis=1) + (rows ** 2).sum(axis=1).max()
        query, row = np.nonzero(rough <= (bound + 1e-12 * scale)[:, None])
    else:
        query, row = np.divmod(np.arange(len(queries) * len(rows)), len(rows))
    distance = np.sqrt(((queries[query] - rows[row]) ** 2).sum(axis=1))
    order = np.lexsort((ids[row], distance, query))
    query, row, distance = query[order], row[order], distance[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], row[first], distance[first]


def _search_limit(rows: DataFrame, asked: DataFrame, k: int, width: int, turns: int) -> float:
    """The loss up to which buckets must be visited to find the true neighbours of a sample of queries.

    The sample is compared with every row, so the work grows with the rows alone.
    """
    sample = asked.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_QUERIES).collect()
    if not sample:
        return 0.0
    keys, queries = np.array([r["key"] for r in sample]), np.array([r["v"] for r in sample])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = _losses(queries, turns)
        for batch in batches:
            ids, bucket = batch.column("vec_id").to_numpy(), batch.column("bucket").to_numpy()
            query, row, distance = closest(queries, _matrix(batch.column("v"), width), ids, k + 1)
            loss = sum(losses[query, turn, bucket[row] // (2 * width) ** turn % (2 * width)] for turn in range(turns))
            other = ids[row] != keys[query]
            yield pa.RecordBatch.from_arrays([pa.array(x[other]) for x in (keys[query], ids[row], distance, loss)],
                                             ["key", "vec_id", "distance", "loss"])

    near = rows.select("vec_id", "v", "bucket").mapInArrow(neighbours, "key long, vec_id long, distance double, loss double")
    order = Window.partitionBy("key").orderBy("distance", "vec_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    limit = near.agg(F.percentile("loss", F.lit(SAMPLE_RECALL))).first()[0]  # at most k rows for each query of the sample
    return 0.0 if limit is None else float(limit) + 1e-9


def _compare(stored: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """(key, vec_id, score): for each query, the nearest rows of every bucket it visits.

    A full bucket is cut into slices of its rows, and of its visiting queries, so that no task holds more than one of each.
    """
    visits, stored = materialize(visits), materialize(stored)
    sizes = stored.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.lit(0).alias("visits")).unionByName(
        visits.groupBy("bucket").agg(F.lit(0).alias("rows"), F.count(F.lit(1)).alias("visits")))
    parts = sizes.groupBy("bucket").agg(*[F.ceil(F.sum(c) / SLICE_ROWS).cast("int").alias(f"{c}_parts") for c in ("rows", "visits")])
    parts = bounded_broadcast(materialize(parts.where("rows_parts > 1 or visits_parts > 1")))

    def cut(df: DataFrame, own: str, other: str, key: str) -> DataFrame:
        cuts = df.join(parts, "bucket", "left").na.fill(1, ["rows_parts", "visits_parts"])
        cuts = cuts.withColumn(own, F.pmod(F.xxhash64(key), F.greatest(F.col(f"{own}_parts"), F.lit(1))).cast("int"))
        return cuts.withColumn(other, F.explode(F.sequence(F.lit(0), F.greatest(F.col(f"{other}_parts"), F.lit(1)) - 1))).select(
            "bucket", "rows", "visits", key, "v")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"key": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        width = len(left.column("v")[0])
        ids, rows = left.column("vec_id").to_numpy(), _matrix(left.column("v"), width)
        keys, queries = right.column("key").to_numpy(), _matrix(right.column("v"), width)
        out = []
        for at in range(0, len(keys), 256):
            query, row, distance = closest(queries[at:at + 256], rows, ids, k + 1)
            out.append((keys[at + query], ids[row], distance))
        return pa.table(dict(zip(("key", "vec_id", "score"), (np.concatenate(x) for x in zip(*out)))))

    grouped = [cut(stored, "rows", "visits", "vec_id"), cut(visits, "visits", "rows", "key")]
    grouped = [df.groupBy("bucket", "rows", "visits") for df in grouped]
    return grouped[0].cogroup(grouped[1]).applyInArrow(compare, "key long, vec_id long, score double")
