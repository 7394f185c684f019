"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model over character n-grams. All models share one table per order:
n-gram hashes in sorted order, with one probability per language. A text is scored by every model, and the one
with the lowest cross-entropy per character wins. A text that even its best model finds much stranger than
labelled texts of that language usually are is not accepted.

Letters are lower-cased, and every run of other characters is one space, so digits, symbols and punctuation do
not decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cinedex.operators.ranking import top_k_per_group

UNKNOWN = "und"
ORDER = 4
# Labelled documents per language that the models are fitted on.
TRAINING_DOCUMENTS = 400
# A text is too strange if its cross-entropy is above the median of its language by this many median deviations, and by
# this share of the median. Long texts hardly deviate, so one with a foreign passage needs the second allowance.
DEVIATIONS = 8
ALLOWANCE = 0.25
# Labelled texts that a limit rests on, if need be of neighbouring lengths.
LIMIT_TEXTS = 100
# Cross-entropies are counted in steps of this size.
STEP = 0.005
# Characters of text, in sum, that models of one group are fitted on at most.
SAMPLE_CHARACTERS = 50_000_000
CHUNK_CHARACTERS = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = 32


class Sorted:
    """Hashes in sorted order, with the place at which each leading bit pattern begins, so that a search is short."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(hashes, np.uint64(2**64 - 1))  # never looked past
        bits = min(20, max(4, len(hashes).bit_length() + 2))
        self.shift = np.uint64(64 - bits)
        lead = (hashes >> self.shift).astype(np.int64)
        self.starts = np.searchsorted(lead, np.arange(1 << bits)).astype(np.int32)
        self.most = int(np.bincount(lead).max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is, and whether it is there."""
        at = self.starts[(hashes >> self.shift).view(np.int64)]
        late = np.flatnonzero(self.hashes[at] < hashes)
        for _ in range(self.most):
            at[late] += 1
            late = late[self.hashes[at[late]] < hashes[late]]
        return at, self.hashes[at] == hashes


@dataclass
class Models:
    """Interpolated probabilities of all languages, by n-gram order."""

    languages: list[str]
    alphabet: int
    grams: list[Sorted] = field(default_factory=list)  # per order: sorted hashes of the n-grams of any language
    logs: list[np.ndarray] = field(default_factory=list)  # log probability of the last character, a column a language
    contexts: list[Sorted] = field(default_factory=list)  # per order: sorted hashes of the contexts
    backoffs: list[np.ndarray] = field(default_factory=list)  # log weight that a context leaves to the lower order


def _letters() -> np.ndarray:
    """For each code point, itself if a letter, else a space."""
    table = np.full(0x110000, _SPACE, np.uint32)
    points = np.array([c for c in range(0x110000) if chr(c).isalpha()], np.uint32)
    table[points] = points
    return table


_TABLE: list[np.ndarray] = []


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Normalised characters of many texts in a row, each framed by single spaces, and where each text begins."""
    if not _TABLE:
        _TABLE.append(_letters())
    joined = [f" {(text or '').lower()} " for text in texts]
    points = _TABLE[0][np.frombuffer("".join(joined).encode("utf-32-le", "replace"), np.uint32)]
    starts = np.concatenate([[0], np.cumsum([len(text) for text in joined])])
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != _SPACE) | (points[:-1] != _SPACE)
    keep[starts[:-1]] = True
    return points[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def gram_hashes(points: np.ndarray, order: int) -> list[np.ndarray]:
    """For n from 1 to order: the hash of the n characters that end at each place (0 where the row has fewer)."""
    found = [(points.astype(np.uint64) + np.uint64(1)) * _STEP]
    found[0] ^= found[0] >> np.uint64(31)
    for _ in range(1, order):
        longer = np.zeros(len(points), np.uint64)
        # The hash of the characters before, moved on by one place, joined with the last character.
        longer[len(found):] = (found[-1][len(found) - 1:-1] * np.uint64(0xD6E8FEB86659FD93)) ^ found[0][len(found):]
        longer ^= longer >> np.uint64(32)
        found.append(longer * _STEP)
    return found


def fit(texts: dict[str, list[str]], order: int = ORDER, discount: float = 0.75) -> Models:
    """Kneser-Ney models of all languages: the highest order counts occurrences, lower ones distinct left neighbours."""
    languages = sorted(texts)
    tables = []  # per language and order: n-gram, its context, its suffix, count
    alphabet = set()
    for language in languages:
        points, starts = characters(texts[language])
        alphabet.update(np.unique(points).tolist())
        hashes = [np.zeros(len(points), np.uint64), *gram_hashes(points, order)]
        place = np.arange(len(points)) - np.repeat(starts[:-1], np.diff(starts))
        levels, extended = [], None
        for n in range(order, 0, -1):
            inside = np.flatnonzero(place >= n - 1)
            grams, first, counts = np.unique(hashes[n][inside], return_index=True, return_counts=True)
            if extended is not None:  # how many different characters precede the n-gram; one where a text begins
                known, counts = np.unique(np.concatenate([extended, grams]), return_counts=True)
                counts = np.maximum(counts[np.searchsorted(known, grams)] - 1, 1)
            extended = hashes[n - 1][inside[first]]
            levels.append((grams, hashes[n - 1][inside[first] - 1], extended, counts))
        tables.append(levels[::-1])
    models = Models(languages, len(alphabet) + 1)
    for n in range(order):
        grams, first = np.unique(np.concatenate([t[n][0] for t in tables]), return_index=True)
        contexts, context_of = np.unique(np.concatenate([t[n][1] for t in tables])[first], return_inverse=True)
        if not n:
            contexts, context_of = np.zeros(1, np.uint64), np.zeros(len(grams), np.int64)
        counts = np.zeros((len(grams), len(languages)))
        for column, table in enumerate(tables):
            counts[np.searchsorted(grams, table[n][0]), column] = table[n][3]
        totals, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(totals, context_of, counts)
        np.add.at(kinds, context_of, counts > 0)
        backoff = np.where(totals > 0, discount * kinds / np.maximum(totals, 1), 1.0)
        lower = 1 / models.alphabet
        if n:
            suffixes = np.concatenate([t[n][2] for t in tables])[first]
            lower = np.exp(models.logs[n - 1][models.grams[n - 1].find(suffixes)[0]])
        probability = np.maximum(counts - discount, 0) / np.maximum(totals, 1)[context_of] + backoff[context_of] * lower
        models.grams.append(Sorted(grams))
        models.logs.append(np.log(probability).astype(np.float32))
        models.contexts.append(Sorted(contexts))
        models.backoffs.append(np.log(backoff).astype(np.float32))
    return models


def cross_entropies(models: Models, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Mean negative log probability per character, one row a text and one column a language; letters per text."""
    points, starts = characters(texts)
    hashes = [np.zeros(len(points), np.uint64), *gram_hashes(points, len(models.grams))]
    place = np.arange(len(points)) - np.repeat(starts[:-1], np.diff(starts))
    top = len(models.grams)
    # Nearly every n-gram of the highest order is known; the few others are corrected order by order.
    at, known = models.grams[-1].find(hashes[top])
    logs = models.logs[-1][np.minimum(at, len(models.logs[-1]) - 1)]
    rest = np.flatnonzero(~known | (place < top - 1))
    logs[rest] = 0
    for n in range(top, 0, -1):
        long_enough = place[rest] >= n - 1
        tried = rest[long_enough]
        at, known = models.grams[n - 1].find(hashes[n][tried])
        logs[tried[known]] += models.logs[n - 1][at[known]]
        unseen = tried[~known]
        at, known = models.contexts[n - 1].find(hashes[n - 1][unseen - 1] if n > 1 else hashes[0][unseen])
        logs[unseen[known]] += models.backoffs[n - 1][at[known]]
        rest = np.concatenate([unseen, rest[~long_enough]])
    logs[rest] -= np.log(models.alphabet)
    letters = np.add.reduceat(points != _SPACE, starts[:-1], dtype=np.int64)
    return -np.add.reduceat(logs, starts[:-1], axis=0) / np.diff(starts)[:, None], letters


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, order: int = ORDER) -> Models:
    """Models of every language in `labelled(doc_id, text, lang)`; rows with a null language or text are ignored.

    At most `documents` texts per language and SAMPLE_CHARACTERS characters reach the driver, chosen by a hash of their ids. Without any labelled text there are no
    models, and `identify` knows no language.
    """
    known = labelled.where("lang is not null and text is not null")
    chosen = bounded_sample(known.select("doc_id", "lang").distinct(), known.select("doc_id", "lang", "text"), "lang", documents)
    chosen = chosen.select("lang", "text").collect()
    texts: dict[str, list[str]] = {}
    for row in chosen:
        texts.setdefault(row["lang"], []).append(row["text"])
    return fit(texts, order) if texts else Models([], 1)


def bounded_sample(marks: DataFrame, texts: DataFrame, group: str, documents: int, letters: int = SAMPLE_CHARACTERS) -> DataFrame:
    """The texts of at most `documents` ids of each group in `marks(doc_id, group)`, and of at most `letters` characters in sum.

    Ids are taken in the order of a hash. They are cut in slices first, so no task orders a whole group.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = top_k_per_group(marks, [group], order, documents, name="place", salt_key="doc_id").drop("place")
    keys = [column for column in ids.columns if column in texts.columns]
    chosen = texts.join(F.broadcast(ids), keys)
    so_far = Window.partitionBy(group).orderBy(*order, "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return chosen.withColumn("_sum", F.sum(F.char_length("text")).over(so_far)).where(F.col("_sum") <= letters).drop("_sum")


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """The rows of `docs(doc_id, text, ...)` without the text, with lang_pred, score, cross_entropy and letters.

    lang_pred is the language with the lowest cross-entropy, ties going to the first in alphabetical order, or
    `und` where the text is null or has no letter, or there are no models. score is the winner's share of the likelihood over twenty
    characters, 0 for `und`. Columns of these names in `docs` are replaced.
    """
    names = np.array(models.languages, object)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame.pop("text").tolist()
            parts = np.cumsum([len(text or "") for text in texts]) // CHUNK_CHARACTERS
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(texts)]
            if not texts:
                continue
            if not models.languages:
                yield frame.assign(lang_pred=UNKNOWN, score=0.0, cross_entropy=0.0, letters=0)
                continue
            found = [cross_entropies(models, texts[a:b]) for a, b in zip(edges, edges[1:])]
            entropies, letters = (np.concatenate(part) for part in zip(*found))
            best = entropies.argmin(axis=1)
            lowest = entropies[np.arange(len(best)), best]
            share = 1 / np.exp(-20 * (entropies - lowest[:, None])).sum(axis=1)
            yield frame.assign(lang_pred=np.where(letters > 0, names[best], UNKNOWN), score=np.where(letters > 0, share, 0.0),
                               cross_entropy=lowest.astype(float), letters=letters)

    added = {"lang_pred": "string", "score": "double", "cross_entropy": "double", "letters": "bigint"}
    kept = {name: kind for name, kind in docs.dtypes if name not in added}
    fields = [f"`{name}` {kind}" for name, kind in kept.items() if name != "text"]
    return docs.select(*[f"`{name}`" for name in kept]).mapInPandas(
        score, ", ".join(fields + [f"{name} {kind}" for name, kind in added.items()]))


def accept(scored: DataFrame, labelled: str = "lang is not null") -> DataFrame:
    """Add accepted: false for `und`, and for texts much stranger than their language's labelled texts.

    `scored` is the stored result of `identify` with its lang column. Each language and length (in powers of two) has a
    limit, from the median and the median deviation of the rows meeting `labelled`. Strange texts among these hardly move
    it, so they are rejected too. Texts of a language without such a row are accepted.
    """
    scored = scored.withColumn("_size", F.floor(F.log2(F.col("letters") + 1)).cast("int"))
    counts = (scored.where(labelled).where("lang = lang_pred")
              .groupBy("lang_pred", "_size", F.round(F.col("cross_entropy") / STEP).cast("int").alias("step")).count().collect())
    by_language: dict[str, list[tuple[int, int, int]]] = {}
    for language, size, step, count in counts:
        by_language.setdefault(language, []).append((size, step, count))
    limits = [(language, size, limit) for language, rows in by_language.items() for size, limit in enumerate(_limits(np.array(rows)))]
    limits = scored.sparkSession.createDataFrame(limits, "lang_pred string, _size int, _limit double")
    return (scored.join(F.broadcast(limits), ["lang_pred", "_size"], "left")
            .withColumn("accepted", (F.col("lang_pred") != UNKNOWN)
                        & F.coalesce(F.col("cross_entropy") <= F.col("_limit"), F.lit(True))).drop("_size", "_limit"))


def _limits(counts: np.ndarray) -> list[float]:
    """The highest usual cross-entropy for each length, from rows of length, cross-entropy in steps, and texts."""
    sizes, steps, texts = counts.T
    limits = []
    for size in range(32):
        distance = np.abs(sizes - size)
        reach = next((d for d in range(32) if texts[distance <= d].sum() >= LIMIT_TEXTS), 32)
        near = distance <= reach
        middle = _median(steps[near], texts[near])
        # A mean over a text of four times the length deviates half as much.
        deviation = _median(np.abs(steps[near] - middle) * 2.0 ** ((sizes[near] - size) / 2), texts[near])
        limits.append(float(STEP * (middle + max(DEVIATIONS * deviation, ALLOWANCE * middle))))
    return limits


def _median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    total = np.cumsum(counts[order])
    return float(values[order][np.searchsorted(total, total[-1] / 2)])
