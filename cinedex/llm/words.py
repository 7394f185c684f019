"""Words, word hashes and shingles of whole Arrow text columns, as numpy arrays.

Words are runs of characters other than space and the control characters tab to carriage return.
A-Z count as a-z. All functions work on the UTF-8 bytes of many texts at once; no text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: bounds the memory of the arrays below (about 40 bytes for each).
CHUNK_BYTES = 1 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.arange(256, dtype=np.uint8)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


# ASCII characters that are neither letters nor digits, for callers whose words have no punctuation.
_PUNCTUATED = (_BYTES < 128) & ~np.array([chr(b).isalnum() for b in _BYTES])


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches again, cut between rows so that each holds about `size` bytes of text (or one longer text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column in a row, and where each text begins (with the end as last entry)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and at which word each text begins (with the end as last entry).

    Without `punctuation`, ASCII punctuation separates words as white space does.
    """
    gaps = _SPACE if punctuation else _PUNCTUATED
    # A value for each byte; what separates words has none, so it adds nothing to the word before it.
    values = np.where(gaps, np.uint64(0), mix(_LOWER + _PRIME))
    data, offsets = text_bytes(texts)
    starts = _word_starts(gaps[data], offsets)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    # A word is a polynomial of its bytes: a difference of running sums, moved back to the word's beginning.
    powers, inverses = _powers(len(data))
    sums = np.cumsum(values[data] * powers[:len(data)])
    sums = np.diff(sums[np.append(starts[1:], len(data)) - 1], prepend=np.uint64(0))
    return mix(sums * inverses[starts]), np.searchsorted(starts, offsets)


_POWERS: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """The powers of the polynomial's base and of its inverse modulo 2**64, at least `size` of each."""
    if not _POWERS or len(_POWERS[0]) < size:
        _POWERS[:] = []
        for base in (int(_PRIME), pow(int(_PRIME), -1, 1 << 64)):
            powers = np.full(max(size, CHUNK_BYTES), base, np.uint64)
            powers[0] = 1
            _POWERS.append(np.multiply.accumulate(powers, out=powers))
    return _POWERS


def _word_starts(gap: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which words begin; a new text always begins a new word."""
    before = np.ones(len(gap), bool)
    before[1:] = gap[:-1]
    before[offsets[:-1][offsets[:-1] < len(gap)]] = True
    return np.flatnonzero(before & ~gap)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words inside one text, and at which run each text begins.

    A text with fewer than n words, but at least one, has its whole sequence as its only run.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    first = np.arange(starts[-1]) - np.repeat(starts[:-1], runs) + np.repeat(bounds[:-1], runs)
    last = np.repeat(bounds[1:], runs)
    hashes = np.zeros(len(first), np.uint64)
    for k in range(n):
        word = padded[first + k]
        if (counts < n).any():
            word = np.where(first + k < last, word, np.uint64(0))
        hashes = (hashes + word) * _PRIME
        hashes ^= hashes >> np.uint64(29)
    return mix(hashes), starts
