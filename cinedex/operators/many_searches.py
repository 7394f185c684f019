"""Thousands of searches at once, without a row for every hit.

Searches and documents both grow, and their hits with the product of the two. So documents are dealt into slices and
searches into blocks, and each task scores one block on one slice. Only a slice's best hits, or its counts, leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedex.operators.joins import bounded_broadcast
from cinedex.operators.ranking import top_k_per_group
from cinedex.session import materialize

# Largest slice, in postings, and largest block, in terms of searches, that one task holds.
SLICE_POSTINGS, BLOCK_TERMS = 3_000_000, 3_000_000
# Slices and blocks are not made smaller than this only to keep more cores busy.
LEAST_POSTINGS, LEAST_TERMS = 50_000, 20_000
# Largest table of asked terms that is broadcast to the postings; its join would else send every posting through an exchange.
NUMBERED_TERMS = 2_000_000


def best_hits(terms: DataFrame, postings: DataFrame, sizes: DataFrame, digits: int | None = None) -> DataFrame:
    """(qkey, id, score, position, total): the best hits of each search, as many as `sizes` (qkey, k) says, and how many it has.

    `terms` holds (qkey, field, term, weight) and `postings` (field, term, id, element, impact). A term adds weight * impact to
    each unit that holds it. A field's score is the mean over the units found, a document's that of its best field, rounded
    to `digits` places if given. Equal scores are ordered by id.
    """
    def best(held: pa.Table, asked: pa.Table) -> pa.Table:
        return _best_of_slice(held, asked, digits)

    qkey, id_ = (df.schema[c].dataType.simpleString() for df, c in ((terms, "qkey"), (postings, "id")))
    schema = f"qkey {qkey}, id {id_}, score double, found long"
    hits = _in_cells(terms.join(sizes, "qkey"), postings, best, schema)
    hits = materialize(hits.withColumn("total", F.sum("found").over(Window.partitionBy("qkey"))).drop("found"))
    ranked = top_k_per_group(hits.join(sizes, "qkey"), ["qkey"], [F.desc("score"), F.asc("id")], F.col("k"))
    return ranked.select("qkey", "id", "score", "position", "total")


def compare_hits(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """(qkey, hits_before, hits_after, lost, gained): the documents that each search finds on two sides.

    A side is its terms (qkey, field, term) and its postings (field, term, id).
    """
    # Each side has fields of its own, as its terms find its own postings only.
    own = [[df.withColumn("field", F.concat(F.lit(name), "field")) for df in side] for name, side in (("old ", before), ("new ", after))]
    terms = own[0][0].select("qkey", "field", "term").unionByName(own[1][0].select("qkey", "field", "term")).distinct()
    postings = own[0][1].select("field", "term", "id").unionByName(own[1][1].select("field", "term", "id"))
    counts = ["hits_before", "hits_after", "lost", "gained"]
    schema = f"qkey {terms.schema['qkey'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in counts)
    return _in_cells(terms, postings, _compare_slice, schema).groupBy("qkey").agg(*[F.sum(c).alias(c) for c in counts])


def _in_cells(terms: DataFrame, postings: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What `task` makes of every slice of documents with every block of searches.

    Each slice is sent once for every block, and postings outweigh searches. So cores are kept busy by more slices, and there are
    several blocks only where the searches are too many for one task or the postings few.
    """
    terms = materialize(terms)
    numbers = materialize(terms.select("field", "term").distinct().withColumn("t", F.monotonically_increasing_id()))
    numbers = bounded_broadcast(numbers, NUMBERED_TERMS)
    asked = terms.join(numbers, ["field", "term"]).drop("term")
    held = postings.join(numbers, ["field", "term"]).drop("field", "term")
    slices, blocks = _cells(held.count(), terms.count(), 2 * terms.sparkSession.sparkContext.defaultParallelism)

    def place(column, n):
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = by_document(held).withColumn("_slice", place("id", slices)).withColumn("_block", every(blocks))
    asked = asked.withColumn("_block", place("qkey", blocks)).withColumn("_slice", every(slices))
    # Cells are few and costly, so they get more partitions than there are cells, and seldom share one.
    held, asked = (df.repartition(4 * slices * blocks, "_slice", "_block").groupBy("_slice", "_block") for df in (held, asked))
    return held.cogroup(asked).applyInArrow(task, schema)


def _cells(postings: int, terms: int, busy: int) -> tuple[int, int]:
    """How many slices and blocks there are, to keep so many tasks busy."""
    slices = max(math.ceil(postings / SLICE_POSTINGS), min(busy, math.ceil(postings / LEAST_POSTINGS)), 1)
    blocks = max(math.ceil(terms / BLOCK_TERMS), min(math.ceil(busy / slices), math.ceil(terms / LEAST_TERMS)), 1)
    return slices, blocks


def by_document(held: DataFrame) -> DataFrame:
    """Postings that lie together and are of one document as one row, with a list for each column, so that its id is sent once."""
    columns = [f for f in held.schema if f.name != "id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch]).group_by("id").aggregate([(f.name, "list") for f in columns])
            yield from rows.select(["id", *[f"{f.name}_list" for f in columns]]).rename_columns(["id", *[f.name for f in columns]]).to_batches()

    lists = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in columns)
    return held.mapInArrow(pack, f"id {held.schema['id'].dataType.simpleString()}, {lists}")


def _flat(held: pa.Table) -> pa.Table:
    """The rows of `by_document` as one row for each posting again."""
    row = pc.list_parent_indices(held["t"].combine_chunks())
    lists = [c for c in held.column_names if pa.types.is_list(held.schema.field(c).type)]
    return pa.table({"id": held["id"].combine_chunks().take(row), **{c: pc.list_flatten(held[c].combine_chunks()) for c in lists}})


class _Slice:
    """The postings of a slice in order of their terms, its documents numbered in order of their ids, and the terms asked of it."""

    def __init__(self, held: pa.Table, asked: pa.Table):
        ids = held["id"].combine_chunks().dictionary_encode()
        order = pc.sort_indices(ids.dictionary).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.ids = ids.dictionary.take(pa.array(order))
        t = held["t"].to_numpy()
        self.by_term = np.argsort(t, kind="stable")
        t = t[self.by_term]
        self.doc = place[ids.indices.to_numpy()[self.by_term]]

        self.asked = asked.sort_by([("qkey", "ascending"), ("field", "ascending")])
        wanted = self.asked["t"].to_numpy()
        self.start, self.end = np.searchsorted(t, wanted, "left"), np.searchsorted(t, wanted, "right")

    def searches(self) -> Iterator[tuple[int, list[list[int]]]]:
        """Each search's first term, and by field the terms of it that the slice holds."""
        query, field = (self.asked[c].combine_chunks().dictionary_encode().indices.to_pylist() for c in ("qkey", "field"))
        present = np.flatnonzero(self.end > self.start).tolist()
        for _, terms in groupby(present, query.__getitem__):
            fields = [list(same) for _, same in groupby(terms, field.__getitem__)]
            yield fields[0][0], fields


def _best_of_slice(held: pa.Table, asked: pa.Table, digits: int | None) -> pa.Table:
    """(qkey, id, score, found) for the best hits in the slice; the first of a search says how many it has there."""
    held = _flat(held)
    part = _Slice(held, asked)
    doc, docs, start, end = part.doc, len(part.ids), part.start.tolist(), part.end.tolist()
    weight, size = part.asked["weight"].to_numpy().tolist(), part.asked["k"].to_numpy().tolist()
    impact, element = (held[c].to_numpy()[part.by_term] for c in ("impact", "element"))
    entries = int(element.max(initial=0)) + 1
    units, unit = np.unique(doc * entries + element, return_inverse=True) if entries > 1 else (doc, doc)
    doc_of_unit = units // entries
    later = np.concatenate([[0], np.cumsum(element > 0)])
    nested = (later[part.end] > later[part.start]).tolist()

    def field_scores(terms: list[int]) -> np.ndarray:
        values = np.concatenate([impact[start[i]:end[i]] * weight[i] for i in terms])
        if not any(nested[i] for i in terms):
            return np.bincount(np.concatenate([doc[start[i]:end[i]] for i in terms]), values, docs)
        sums = np.bincount(np.concatenate([unit[start[i]:end[i]] for i in terms]), values)
        found = np.flatnonzero(sums)
        of = doc_of_unit[found]
        return np.bincount(of, sums[found], docs) / np.maximum(np.bincount(of, minlength=docs), 1)

    out = [(np.empty(0, np.int64),) * 2 + (np.empty(0),) + (np.empty(0, np.int64),)]
    for row, fields in part.searches():
        scores = field_scores(fields[0])
        for terms in fields[1:]:
            np.maximum(scores, field_scores(terms), out=scores)
        hits = np.flatnonzero(scores)
        total, k, scores = len(hits), max(size[row], 0), scores[hits]
        if total > k > 0:
            # Scores that may be equal once rounded all stay until they are.
            near = scores >= np.partition(scores, total - k)[total - k] - (0 if digits is None else 10.0 ** -digits)
            hits, scores = hits[near], scores[near]
        scores = scores if digits is None else np.round(scores, digits)
        first = np.argsort(-scores, kind="stable")[:k]
        out.append((np.full(len(first), row), hits[first], scores[first], np.where(np.arange(len(first)) == 0, total, 0)))
    rows, hits, scores, found = (np.concatenate(column) for column in zip(*out))
    return pa.table({"qkey": part.asked["qkey"].take(pa.array(rows)), "id": part.ids.take(pa.array(hits)), "score": scores, "found": found})


def _compare_slice(held: pa.Table, asked: pa.Table) -> pa.Table:
    part = _Slice(_flat(held), asked)
    new = pc.starts_with(part.asked["field"], "new ").to_numpy().tolist()
    rows, counts = [], []
    for row, fields in part.searches():
        sides = np.zeros((2, len(part.ids)), bool)
        for i in chain(*fields):
            sides[int(new[i]), part.doc[part.start[i]:part.end[i]]] = True
        before, after, both = (int(np.count_nonzero(side)) for side in (*sides, sides[0] & sides[1]))
        rows.append(row)
        counts.append((before, after, before - both, after - both))
    columns = np.array(counts, np.int64).reshape(-1, 4).T
    return pa.table({"qkey": part.asked["qkey"].take(pa.array(rows, pa.int64())),
                     **dict(zip(("hits_before", "hits_after", "lost", "gained"), columns))})
