"""Groups of documents whose sets of word n-grams have a Jaccard similarity at or above a threshold.

Two sets of sizes m and n can only reach a similarity t if each shares at least t of its n-grams with the
other. So a document's n-grams are put in one global order, rarest first, and only the first
n - ceil(t * n) + 1 of them (its prefix) need to be compared: two similar documents always have an n-gram of
their prefixes in common. The join runs in these steps:

1. Every n-gram of every document is sent, packed, to the partition its hash names, which counts for each
   document the n-grams found elsewhere. A document with too few of them has a prefix of unique n-grams and
   can have no partner. This settles most documents without moving their texts.
2. Documents with the same set become one. For the others, exact document frequencies give the order.
3. Documents that share a prefix n-gram, directly or through others, form a block. Within a block, each pair
   that shares a prefix n-gram passes the length, positional and suffix filters, then is verified once.
   A large block is cut into slices, and each pair of slices is a task of its own.
4. Verified pairs are reduced to a spanning forest where they are found, and connected over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.llm.graph import connected_components
from cinedex.llm.words import chunks, shingle_hashes, word_hashes
from cinedex.session import materialize

# Bytes of text whose n-grams one counting partition receives: about 3 million n-grams.
PARTITION_BYTES = 16 << 20
# Documents of a block that one task compares with one another.
SLICE_DOCUMENTS = 1000
# Ids that may be broadcast, in rows; a longer list takes a shuffle join.
BROADCAST_IDS = 2_000_000


def similar_groups(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs(doc_id, text)`; other columns are ignored.

    n_shingles is the number of distinct n-word shingles of the whole text (a text with fewer words has one,
    its whole sequence). Documents link when 100 * intersection >= percent * union; component_id is the
    smallest doc_id reachable by links. Null, empty and blank texts have no shingles, link with nothing and
    are their own component. Every row is returned: rows that repeat a doc_id are separate texts, each with
    the component of its own text, and so are rows whose doc_id is null. An empty table gives an empty result.
    `docs` must give the same rows in the same order when a lost task is run again, as a table does.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    roster = _roster(docs, n)
    sets = roster.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shared").alias("n_shared"), F.max("n_shingles").alias("n_shingles"))
    # A set can have a partner only if others hold at least `percent` of it.
    able = materialize(sets.where(f"100 * n_shared >= {percent} * n_shingles")
                       .withColumn("node", _node("set_key")).select("node", "set_key", "doc_id"))
    found = connected_components(_links(docs, able, n, percent))
    top = F.coalesce("component", able.node)
    tops = able.join(found, "node", "left").select("set_key", "doc_id", top.alias("top"))
    lowest = tops.groupBy("top").agg(F.min("doc_id").alias("component_id"))
    groups = tops.join(lowest, "top").select("set_key", "component_id")
    # Empty sets have no key; one of their own keeps them from meeting in one task.
    key = F.coalesce("set_key", F.concat(F.lit("-"), F.col("doc_id").cast("string")).cast("binary"))
    return (roster.withColumn("set_key", key).join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _node(key: str) -> Column:
    """A set's number in the graph: the first half of its 128-bit key."""
    return F.conv(F.hex(F.substring(key, 1, 8)), 16, -10).cast("long")


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each chunk of documents, and per document its sorted distinct shingle hashes."""
    for batch in chunks(batches):
        hashes, starts = shingle_hashes(*word_hashes(batch.column("text")), n)
        yield batch, [np.unique(hashes[a:b]) for a, b in zip(starts, starts[1:])]


def _key(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _roster(docs: DataFrame, n: int) -> DataFrame:
    """Per document: its set's size, a 128-bit key of the set, and how many of its shingles others have too."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PARTITION_BYTES + 8

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for chunk, (batch, sets) in enumerate(_sets(batches, n), first):
            lengths = np.array([len(s) for s in sets], np.int32)
            keys = [_key(s) if len(s) else None for s in sets]
            yield pd.DataFrame({"part": [-1 - chunk % parts], "chunk": chunk, "docs": [lengths.tobytes()],
                                "grams": [batch.column("doc_id").fill_null(_NO_ID).to_numpy().tobytes()],
                                "keys": [keys]})
            hashes = np.concatenate(sets)
            if not len(hashes):
                continue
            part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part.astype(np.uint16) if parts < 65536 else part, kind="stable")
            part, places = part[order], np.repeat(np.arange(len(sets), dtype=np.int32), lengths)[order]
            hashes = hashes.astype(np.uint32)[order]
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
            yield pd.DataFrame({
                "part": part[edges[:-1]], "chunk": chunk,
                "docs": [places[a:b].tobytes() for a, b in zip(edges, edges[1:])],
                "grams": [hashes[a:b].tobytes() for a, b in zip(edges, edges[1:])], "keys": None})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in pack(batches):
            yield pa.RecordBatch.from_pandas(frame, schema=_PACKED, preserve_index=False)

    def count_shared(rows: pd.DataFrame) -> pd.DataFrame:
        """Replace the n-grams of each chunk by the number of them, per document, that another document has.

        Of each hash, 32 bits and the partition are compared. A rare false match only lets a document
        through to the exact comparison.
        """
        if rows["part"].iloc[0] < 0:
            return rows
        grams = np.frombuffer(b"".join(rows["grams"]), np.uint32)
        ranked = np.sort(grams)
        common = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        known = np.isin(grams, common)
        start, docs_out, counts_out = 0, [], []
        for places in rows["docs"]:
            places = np.frombuffer(places, np.int32)
            shared = np.bincount(places[known[start:start + len(places)]])
            start += len(places)
            having = np.flatnonzero(shared)
            docs_out.append(having.astype(np.int32).tobytes())
            counts_out.append(shared[having].astype(np.int32).tobytes())
        return rows.assign(docs=docs_out, grams=counts_out)

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        """Add up what the partitions have counted for the documents of one chunk."""
        own = rows[rows["part"] < 0].iloc[0]
        lengths = np.frombuffer(own["docs"], np.int32)
        shared = np.zeros(len(lengths), np.int64)
        for docs_in, counts in rows.loc[rows["part"] >= 0, ["docs", "grams"]].itertuples(index=False):
            shared[np.frombuffer(docs_in, np.int32)] += np.frombuffer(counts, np.int32)
        ids = pd.Series(np.frombuffer(own["grams"], np.int64)).astype("Int64")
        return pd.DataFrame({"doc_id": ids.mask(ids == _NO_ID), "n_shingles": lengths.astype(np.int64),
                             "n_shared": shared, "set_key": list(own["keys"])})

    schema = "part long, chunk long, docs binary, grams binary, keys array<binary>"
    sent = docs.mapInArrow(packed, schema)
    counted = sent.groupBy("part").applyInPandas(count_shared, schema)
    return materialize(counted.groupBy("chunk").applyInPandas(
        gather, "doc_id long, n_shingles long, n_shared long, set_key binary"))


_NO_ID = -(1 << 63)
_PACKED = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("docs", pa.binary()), ("grams", pa.binary()),
                     ("keys", pa.list_(pa.binary()))])


def _links(docs: DataFrame, able: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between documents with different sets: enough of them to connect every group."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, n):
            # Where rows repeat a doc_id, only the text that stands for the set counts.
            pairs = [(node, s) for node, key, s in zip(batch.column("node").to_pylist(),
                                                       batch.column("set_key").to_pylist(), sets) if _key(s) == key]
            lengths = [len(s) for _, s in pairs]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.array([x for x, _ in pairs], np.int64), lengths)),
                pa.array(np.repeat(np.array(lengths, np.int32), lengths)),
                pa.array(np.concatenate([np.empty(0, np.uint64), *(s for _, s in pairs)]).view(np.int64))],
                ["node", "n", "gram"])

    chosen = docs.join(F.broadcast(able) if able.count() <= BROADCAST_IDS else able, "doc_id")
    grams = chosen.select("node", "set_key", "doc_id", "text").mapInArrow(explode, "node long, n int, gram long")
    common = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    ranked = F.array_distinct(F.array_sort(F.collect_list(F.struct("df", "gram")))["gram"])
    # Unique n-grams come first in the order, and only their number matters: n - size(grams).
    sets = materialize(grams.join(common, "gram").groupBy("node").agg(F.first("n").alias("n"), ranked.alias("grams"))
                       .withColumn("prefix", F.expr(f"size(grams) - cast(ceil(n * {percent} / 100) as int) + 1"))
                       .where("prefix > 0"))
    starts = sets.select("node", F.explode(F.slice("grams", F.lit(1), F.col("prefix"))).alias("gram"))
    heads = starts.groupBy("gram").agg(F.min("node").alias("head"), F.count("*").alias("df")).where("df > 1")
    blocks = materialize(connected_components(
        starts.join(heads, "gram").select(F.col("node").alias("a"), F.col("head").alias("b"))))
    slices = blocks.groupBy("component").agg(
        F.ceil(F.count("*") / SLICE_DOCUMENTS).cast("int").alias("slices"))
    placed = (sets.join(blocks, "node").join(slices, "component")
              .withColumn("own", F.expr("cast(pmod(xxhash64(node), slices) as int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
              .select("component", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
                      "own", "node", "n", "prefix", "grams"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_compare(rows, percent), columns=["a", "b"])

    return placed.groupBy("component", "left", "right").applyInPandas(compare, "a long, b long")


def _compare(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over the similar pairs of these documents, each pair verified at most once.

    In a task for two slices, pairs within one slice are left to that slice's own task.
    """
    rows = rows.sort_values(["n", "node"])
    ids, sizes, own = (rows[c].to_numpy() for c in ("node", "n", "own"))
    across = rows["left"].iloc[0] != rows["right"].iloc[0]
    grams = list(rows["grams"])
    lengths = np.array([len(g) for g in grams])
    prefixes = np.minimum(rows["prefix"].to_numpy(), lengths)
    owners = np.repeat(np.arange(len(ids)), lengths)
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    _, tokens = np.unique(np.concatenate(grams), return_inverse=True)
    postings = _Postings(tokens, owners, places, places < prefixes[owners])
    sketches = np.zeros((len(ids), 64), np.int32)
    np.add.at(sketches, (owners, tokens % 64), 1)
    starts = np.cumsum(lengths) - lengths
    member = np.zeros(tokens.max() + 1, bool)
    root = np.arange(len(ids))
    links = []
    for x in range(len(ids)):
        mine = tokens[starts[x]:starts[x] + lengths[x]]
        others, at, mine_at = postings.before(mine[:prefixes[x]], x)
        # Length filter, and positional filter: no more can be shared than follows the first common n-gram.
        need = -(-percent * (sizes[others] + sizes[x]) // (100 + percent))
        fits = (100 * sizes[others] >= percent * sizes[x]) & (root[others] != root[x])
        if across:
            fits &= own[others] != own[x]
        others, first = np.unique(others[fits], return_index=True)
        at, mine_at, need = at[fits][first], mine_at[fits][first], need[fits][first]
        follows = np.minimum(lengths[others] - at, lengths[x] - mine_at)
        keep = follows >= need
        others, need = others[keep], need[keep]
        # Suffix filter: what two sets share in each part of the n-gram space is at most the smaller count.
        keep = np.minimum(sketches[others], sketches[x]).sum(axis=1) >= need
        others, need = others[keep], need[keep]
        member[mine] = True
        for y, least in zip(others.tolist(), need.tolist()):
            if root[y] != root[x] and member[tokens[starts[y]:starts[y] + lengths[y]]].sum() >= least:
                links.append((int(ids[x]), int(ids[y])))
                root[root == root[y]] = root[x]
        member[mine] = False
    return links


class _Postings:
    """For each n-gram, the documents that have it in their prefix, in order, and where."""

    def __init__(self, tokens: np.ndarray, owners: np.ndarray, places: np.ndarray, inside: np.ndarray):
        order = np.argsort(tokens[inside], kind="stable")
        self.owners, self.places = owners[inside][order], places[inside][order]
        self.starts = np.searchsorted(tokens[inside][order], np.arange(tokens.max() + 2))

    def before(self, tokens: np.ndarray, x: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents before x that share one of the tokens: the document, its place of it, and x's place of it.

        The entries follow x's order, so a document's first entry is the first n-gram that both have.
        """
        spans = [(self.starts[t], self.starts[t] + np.searchsorted(self.owners[self.starts[t]:self.starts[t + 1]], x))
                 for t in tokens]
        if not spans:
            return (np.empty(0, np.int64),) * 3
        return (np.concatenate([self.owners[a:b] for a, b in spans]), np.concatenate([self.places[a:b] for a, b in spans]),
                np.repeat(np.arange(len(tokens)), [b - a for a, b in spans]))
