"""Toxicity scores from a linear model over subword embeddings.

A word is the bag of its character n-grams and of itself, so a misspelling shares most of its vectors with the word it hides,
and a word that is made of harmless parts can still be told apart. The
vectors of the bag are averaged and go into a linear softmax over clean and toxic; vectors and softmax are trained
together, each word carrying the labels of the documents it occurs in. A document is as toxic as its most toxic
word, because a few insults in a long text would vanish in an average over all of it. A last calibration, on
documents that the vectors were not fitted on, turns that word's margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.llm.language_id import bounded_sample, characters

# Labelled documents per class that the model is fitted on.
TRAINING_DOCUMENTS = 2000
LENGTHS = (3, 4, 5, 6)
BUCKETS = 1 << 18
# How many n-grams the whole word counts as much as in its bag. Whole words have as many buckets of their own.
WHOLE = 2
DIMENSIONS = 8
EPOCHS = 60
# How strongly vectors and softmax are held near zero.
DECAY = 0.02
# Words in fewer of the fitted documents say nothing about either class.
MIN_DOCUMENTS = 2
CHUNK_CHARACTERS = 1 << 20

_SPACE = 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Model:
    """For each subword, the margin of toxic over clean that its vector gives, and the calibration of the maximum."""

    margins: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0


def subwords(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all character n-grams inside words (edges included), the word of each, and each text's first word."""
    points, starts = characters(texts)
    space = points == _SPACE
    word = np.cumsum(space) - 1  # a space counts to the word that it begins
    gaps = np.concatenate([[0], np.cumsum(space)])
    found, owners = [], []
    hashes = points.astype(np.uint64) + np.uint64(1)
    for n in range(2, max(LENGTHS) + 1):
        hashes = (hashes[:-1] * _STEP) ^ (points[n - 1:].astype(np.uint64) + np.uint64(1))
        if n in LENGTHS and len(hashes):
            # No space inside: only the first and the last character may be one.
            inside = np.flatnonzero(gaps[n - 1:n - 1 + len(hashes)] == gaps[1:1 + len(hashes)])
            found.append(((hashes[inside] * _STEP) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32))
            owners.append(word[inside])
    if not found:
        return np.empty(0, np.int32), np.empty(0, np.int64), gaps[starts]
    at = np.flatnonzero(space)
    lengths = np.diff(np.append(at, len(points)))
    letters = (points.astype(np.uint64) + np.uint64(1)) * _STEP
    letters = (letters ^ (letters >> np.uint64(29))) * (2 * (np.arange(len(points)) - np.repeat(at, lengths)) + 3).astype(np.uint64)
    whole = np.add.reduceat(letters ^ (letters >> np.uint64(31)), at) * _STEP
    named = np.flatnonzero(lengths > 1)
    found.append(np.repeat(BUCKETS + (whole[named] >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32), WHOLE))
    owners.append(np.repeat(named, WHOLE))
    return np.concatenate(found), np.concatenate(owners), gaps[starts]


def word_margins(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The margin of every word, and each text's first word; every text has one empty word at its end."""
    buckets, owners, starts = subwords(texts)
    known = ~np.isnan(model.margins[buckets])  # a new word is only the bag of its n-grams
    buckets, owners = buckets[known], owners[known]
    counts = np.bincount(owners, minlength=starts[-1])
    sums = np.bincount(owners, model.margins[buckets], minlength=starts[-1])
    return np.where(counts > 0, sums / np.maximum(counts, 1) + model.bias, -np.inf), starts


def scores(model: Model, texts: list[str | None]) -> np.ndarray:
    """Probability that each text is toxic; a text without letters has no toxic word and scores lowest."""
    if not texts:
        return np.empty(0)
    if not model.slope:
        return np.full(len(texts), 1 / (1 + np.exp(-model.offset)))
    margins, starts = word_margins(model, texts)
    highest = np.maximum.reduceat(margins, starts[:-1])
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-(model.slope * highest + model.offset)))


def fit(texts: list[str], toxic: np.ndarray, seed: int = 7) -> Model:
    """Fit the vectors and the softmax on half of the texts, and the calibration on the others.

    Where these texts teach nothing, as one class has none or no word occurs in two of them, every text gets one score: the share of toxic
    ones, with one more of each class.
    """
    toxic = np.asarray(toxic, float)
    constant = Model(np.zeros(2 * BUCKETS), 0.0, 0.0, float(np.log((toxic.sum() + 1) / ((1 - toxic).sum() + 1))))
    if len(np.unique(toxic)) < 2:
        return constant
    fitted = np.random.default_rng(seed).permutation(len(texts)) % 2 > 0
    model = _fit_vectors([text for text, own in zip(texts, fitted) if own], toxic[fitted], seed)
    if model is None:
        return constant
    margins, starts = word_margins(model, [text for text, own in zip(texts, fitted) if not own])
    highest, truth = np.maximum.reduceat(margins, starts[:-1]), toxic[~fitted]
    known = np.isfinite(highest)
    model.slope, model.offset = _logistic(highest[known], truth[known])
    return model


def _fit_vectors(texts: list[str], toxic: np.ndarray, seed: int) -> Model | None:
    buckets, owners, starts = subwords(texts)
    order = np.argsort(owners, kind="stable")
    buckets, owners = buckets[order], owners[order]
    if not len(owners):
        return None
    # Equal words become one, with the number of clean and of toxic documents that have them.
    with np.errstate(over="ignore"):
        firsts = np.flatnonzero(np.diff(owners, prepend=-1))
        places = np.arange(len(owners)) - np.repeat(firsts, np.diff(np.append(firsts, len(owners))))
        names = np.add.reduceat((buckets.astype(np.uint64) + np.uint64(1)) * _STEP * (places.astype(np.uint64) * np.uint64(2)
                                                                                    + np.uint64(1)), firsts)
    document = np.searchsorted(starts, owners[firsts], side="right") - 1
    _, once = np.unique(names ^ (document.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), return_index=True)
    _, word, counts = np.unique(names[once], return_inverse=True, return_counts=True)
    once = once[counts[word] >= MIN_DOCUMENTS]
    if not len(once):
        return None
    _, first, word = np.unique(names[once], return_index=True, return_inverse=True)
    label = toxic[document[once]]
    # Both classes weigh the same in sum.
    seen = np.stack([np.bincount(word, (1 - label) / max(1, (1 - toxic).sum())), np.bincount(word, label / max(1, toxic.sum()))], 1)
    seen *= len(toxic) / 2
    ends = np.append(firsts, len(owners))
    own = once[first]
    lengths = ends[own + 1] - firsts[own]
    bags = np.repeat(np.arange(len(own)), lengths)
    buckets = buckets[np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(firsts[own], lengths)]
    used, local = np.unique(buckets, return_inverse=True)
    rng = np.random.default_rng(seed)
    vectors, softmax, bias = rng.normal(0, 0.1, (len(used), DIMENSIONS)), rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, bias)]
    total = seen.sum(1, keepdims=True)
    for step in range(1, EPOCHS + 1):
        means = np.stack([np.bincount(bags, vectors[local, d]) for d in range(DIMENSIONS)], 1) / lengths[:, None]
        logits = means @ softmax + bias
        shares = np.exp(logits - logits.max(1, keepdims=True))
        errors = shares / shares.sum(1, keepdims=True) * total - seen
        back = errors @ softmax.T / lengths[:, None]
        slopes = (np.stack([np.bincount(local, back[bags, d], minlength=len(used)) for d in range(DIMENSIONS)], 1) + DECAY * vectors,
                  means.T @ errors + DECAY * softmax, errors.sum(0))
        for x, slope, (m, v) in zip((vectors, softmax, bias), slopes, moments):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            x -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    margins = np.repeat([0.0, np.nan], BUCKETS)
    margins[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return Model(margins, float(bias[1] - bias[0]))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one feature, by Newton steps with a light penalty."""
    features = np.stack([x, np.ones_like(x)], 1)
    weights = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weights))
        hessian = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        weights -= np.linalg.solve(hessian, features.T @ (p - y) + 1e-2 * weights)
    return max(float(weights[0]), 1e-6), float(weights[1])


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model:
    """A model from `docs(doc_id, text)` and `labels(doc_id, toxic)`; rows with a null label or text are ignored.

    At most `documents` texts per class reach the driver (see `bounded_sample`). Without labelled texts of both classes, all
    texts will score alike (see `fit`).
    """
    known = docs.where("text is not null").select("doc_id", "text")
    marks = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    rows = bounded_sample(marks, known, "toxic", documents).select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["toxic"], row["text"]))
    return fit([row["text"] for row in rows], np.array([row["toxic"] for row in rows]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs(text, ...)` without the text, with score (0 to 1) added, or replaced if it exists.

    The whole text is scored. Null, empty and letterless texts score 0.
    """

    def rate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame.pop("text").tolist()
            parts = np.cumsum([len(text or "") for text in texts]) // CHUNK_CHARACTERS
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(texts)]
            yield frame.assign(score=np.concatenate([scores(model, texts[a:b]) for a, b in zip(edges, edges[1:])]))

    kept = {name: kind for name, kind in docs.dtypes if name != "score"}
    fields = [f"`{name}` {kind}" for name, kind in kept.items() if name != "text"]
    return docs.select(*[f"`{name}`" for name in kept]).mapInPandas(rate, ", ".join([*fields, "score double"]))
