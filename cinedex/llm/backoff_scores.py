"""Stupid-backoff language-model scores of documents, with counts over the whole corpus.

Documents are dealt into groups by a hash of their id. A group sends each of its distinct n-grams once, with its
count, to the partition that holds that range of n-gram hashes. The partition is one piece of the n-gram count
table: it adds up the counts of all groups and returns the totals, in the order they were asked for. Each group then
joins the totals to its documents' n-grams, takes off what each document has counted itself, and sums the scores.

Hashes travel sorted, as compressed differences, so an n-gram costs about five bytes. However frequent a word is, it
travels once per group, so no partition receives more than its share.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.llm.words import mix, word_hashes

ORDER = 3
BACKOFF = 0.4
GROUP_BYTES = 4 << 20
# Bytes of text whose n-grams one piece of the count table holds.
PIECE_BYTES = 16 << 20


def backoff_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for every row of `docs(doc_id, text)`.

    A word's score is its share of what follows the words before it in all other documents. If none of them has the
    n-gram, it is the score with one word less before it, times 0.4; a word that none has scores 0.4 times the share of
    a word found once. A document never vouches for itself, but copies of it do. log_score is the sum of their natural logarithms over the whole
    text, mean_log_score the mean per word. Words are lower-cased and have no punctuation. Null, empty and wordless
    texts have 0 words, a sum of 0 and a null mean. Rows that repeat a doc_id are each scored and counted. Other columns
    are ignored, and an empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, pieces = size // GROUP_BYTES + 8, size // PIECE_BYTES + 8
    # 28 bits more than the corpus has n-grams: one in some hundred million shares its hash with another.
    bits = min(64, 28 + ceil(log2(size + 1024)))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))

    def ask(rows: pa.Table) -> pa.Table:
        grams, counts = np.unique(np.concatenate(_grams(*_words(rows), order, bits)), return_counts=True)
        edges = np.searchsorted(grams, _piece_starts(pieces, bits))
        edges = np.append(edges, len(grams))
        spans = [(piece, a, b) for piece, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        return pa.table([pa.array([piece for piece, *_ in spans], pa.int64()),
                         pa.array([rows["group"][0].as_py()] * len(spans), pa.int64()),
                         pa.array([_pack(np.diff(grams[a:b], prepend=np.uint64(0))) for _, a, b in spans], pa.binary()),
                         pa.array([_pack(counts[a:b]) for _, a, b in spans], pa.binary())], ["piece", "group", "grams", "counts"])

    def add_up(rows: pa.Table) -> pa.Table:
        asked = [np.cumsum(_unpack(grams.as_py()), dtype=np.uint64) for grams in rows["grams"]]
        ranked = np.sort(np.concatenate(asked), kind="stable")  # merges the sorted runs
        known = ranked[np.append(True, ranked[1:] != ranked[:-1])]
        totals, places = np.zeros(len(known), np.int64), []
        for grams, counts in zip(asked, rows["counts"]):
            places.append(np.searchsorted(known, grams).astype(np.int32))
            totals[places[-1]] += _unpack(counts.as_py()).astype(np.int64)
        return pa.table([rows["piece"], rows["group"], pa.array([_pack(totals[p]) for p in places], pa.binary())],
                        ["piece", "group", "totals"])

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        words, bounds = _words(rows)
        answers = answers.sort_by("piece")
        totals = np.concatenate([np.empty(0, np.uint64), *(_unpack(t.as_py()) for t in answers["totals"])]).astype(float)
        grams = _grams(words, bounds, order, bits)
        _, places = np.unique(np.concatenate(grams), return_inverse=True)
        lengths = np.diff(bounds)
        place, owner = np.arange(len(words)) - np.repeat(bounds[:-1], lengths), np.repeat(np.arange(len(lengths)), lengths)
        owners = np.concatenate([owner[place >= n] for n in range(order)])
        _, mine, own = np.unique(places * len(lengths) + owners, return_inverse=True, return_counts=True)
        counts = np.split(totals[places] - own[mine], np.cumsum([len(g) for g in grams])[:-1])
        others = np.maximum(1, tokens - lengths)[owner]
        logs = np.log(np.where(counts[0] > 0, counts[0], BACKOFF) / others)
        below = counts[0]
        for n in range(2, order + 1):
            at = np.flatnonzero(place >= n - 1)  # where n words end
            seen = counts[n - 1] > 0
            known = at[seen]
            logs[at[~seen]] += np.log(BACKOFF)
            logs[known] = np.log(counts[n - 1][seen] / below[known - 1])
            below = np.zeros(len(words))
            below[at] = counts[n - 1]
        sums = np.diff(np.append(0, np.cumsum(logs))[bounds])
        means = pa.array(np.divide(sums, lengths, out=np.zeros(len(sums)), where=lengths > 0), mask=lengths == 0)
        return pa.table([rows["doc_id"], pa.array(lengths), pa.array(np.where(lengths > 0, sums, 0.0)), means],
                        ["doc_id", "n_words", "log_score", "mean_log_score"])

    words_in = F.coalesce(F.regexp_count("text", F.lit(r"[^\x00-/:-@\[-`{-\x7F]+")), F.lit(0))
    tokens = max(1, docs.agg(F.sum(words_in)).first()[0] or 0)
    asked = dealt.groupBy("group").applyInArrow(ask, "piece long, group long, grams binary, counts binary")
    answers = asked.groupBy("piece").applyInArrow(add_up, "piece long, group long, totals binary")
    return dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        score, "doc_id long, n_words long, log_score double, mean_log_score double")


def _words(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string()), punctuation=False)


def _grams(words: np.ndarray, bounds: np.ndarray, order: int, bits: int) -> list[np.ndarray]:
    """Hashes of all n-grams of one text, for n from 1 to order, by the place of their last word."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    found, longer = [words], words
    for n in range(2, order + 1):
        longer = np.append(np.uint64(0), mix(longer[:-1] + np.uint64(n)) + words[1:])[:len(words)]
        found.append(mix(longer[place >= n - 1]))
    return [grams >> np.uint64(64 - bits) for grams in found]


def _piece_starts(pieces: int, bits: int) -> np.ndarray:
    return np.array([(piece << bits) // pieces for piece in range(pieces)], np.uint64)


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: all lowest bytes first, then all second ones, and so on."""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(numbers.astype(np.uint64)).view(np.uint8).reshape(-1, 8)[:, :width].T
    return width.to_bytes(1, "little") + len(numbers).to_bytes(4, "little") + pa.compress(
        np.ascontiguousarray(planes).tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    width, length = data[0], int.from_bytes(data[1:5], "little")
    planes = np.frombuffer(pa.decompress(data[5:], width * length, "zstd", asbytes=True), np.uint8).reshape(width, length)
    numbers = np.zeros((length, 8), np.uint8)
    numbers[:, :width] = planes.T
    return numbers.view(np.uint64).ravel()
