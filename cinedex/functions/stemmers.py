"""Porter (1980) English stemmer and Snowball Russian stemmer.

Both are small pure functions applied to distinct words (never to each token
occurrence) through Arrow-batched UDFs.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf

# ------------------------------------------------------------------ Porter, 1980

_VOWELS = "aeiou"


def _consonant(w: str, i: int) -> bool:
    ch = w[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _consonant(w, i - 1)
    return True


def _measure(stem: str) -> int:
    m = 0
    prev_vowel = False
    for i in range(len(stem)):
        vowel = not _consonant(stem, i)
        if prev_vowel and not vowel:
            m += 1
        prev_vowel = vowel
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _consonant(stem, i) for i in range(len(stem)))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _consonant(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    return (n >= 3 and _consonant(w, n - 3) and not _consonant(w, n - 2) and _consonant(w, n - 1)
            and w[-1] not in "wxy")


# Suffix rules of steps 2, 3 and 4: (suffix, replacement). Where one suffix ends
# another, the longer comes first, so the first match is the longest.
_STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
_STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
          ("ness", "")]
_STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou", "ism",
          "ate", "iti", "ous", "ive", "ize"]


def _replace(w: str, rules, min_measure: int) -> str:
    for suffix, repl in rules:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            return stem + repl if _measure(stem) > min_measure else w
    return w


def porter_stem(word: str) -> str:
    """The suffix-stripping algorithm of Porter (1980), on a lower-case word."""
    w = word
    # Step 1a
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    again = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, again = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, again = w[:-3], True
    if again:
        if w.endswith("at") or w.endswith("bl") or w.endswith("iz"):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    w = _replace(w, _STEP2, 0)
    w = _replace(w, _STEP3, 0)
    # Step 4
    for suffix in _STEP4:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            if _measure(stem) > 1 and (suffix != "ion" or (stem and stem[-1] in "st")):
                w = stem
            break
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


_APOSTROPHES = ("'", "’", "＇")


def strip_possessive(term: str) -> str:
    for a in _APOSTROPHES:
        if term.endswith(a + "s"):
            return term[:-2]
    return term


def english_stem(token: str) -> str:
    """Porter stem, then a trailing possessive 's removed."""
    return strip_possessive(porter_stem(token))


# ------------------------------------------------------------------ Snowball Russian

_RU_VOWELS = "аеиоуыэюя"
# Ending groups of the published Snowball Russian algorithm. Endings marked
# "after а/я" only count when that letter precedes them (it is kept).
PERFECTIVE_GERUND_AFTER_A = ("в", "вши", "вшись")
PERFECTIVE_GERUND = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
ADJECTIVE = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом", "его", "ого",
             "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
PARTICIPLE_AFTER_A = ("ем", "нн", "вш", "ющ", "щ")
PARTICIPLE = ("ивш", "ывш", "ующ")
REFLEXIVE = ("ся", "сь")
VERB_AFTER_A = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть", "ешь",
                "нно")
VERB = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым", "ен", "ило",
        "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю")
NOUN = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой", "ий", "й", "иям",
        "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию", "ью", "ю", "ия", "ья", "я")
SUPERLATIVE = ("ейш", "ейше")
DERIVATIONAL = ("ост", "ость")


def _regions(w: str) -> tuple[int, int]:
    n = len(w)
    rv = next((i + 1 for i, ch in enumerate(w) if ch in _RU_VOWELS), n)

    def after_vc(start: int) -> int:
        for i in range(max(start, 1), n):
            if w[i] not in _RU_VOWELS and w[i - 1] in _RU_VOWELS and i - 1 >= start:
                return i + 1
        return n

    r1 = after_vc(0)
    r2 = after_vc(r1)
    return rv, r2


def _longest(w: str, limit: int, *groups):
    """Longest ending (and its group index) lying wholly at or after `limit`."""
    best = None
    for gi, group in enumerate(groups):
        for s in group:
            if w.endswith(s) and len(w) - len(s) >= limit and (best is None or len(s) > len(best[0])):
                best = (s, gi)
    return best


def _remove_after_a(w: str, limit: int, found) -> str | None:
    """Remove a found ending; group 0 endings need а or я before them, inside the region."""
    s, group = found
    start = len(w) - len(s)
    if group == 0 and not (start - 1 >= limit and w[start - 1] in "ая"):
        return None
    return w[:start]


def russian_stem(word: str) -> str:
    w = word.replace("ё", "е")
    rv, r2 = _regions(w)
    # Step 1
    done = False
    found = _longest(w, rv, PERFECTIVE_GERUND_AFTER_A, PERFECTIVE_GERUND)
    if found:
        cut = _remove_after_a(w, rv, found)
        if cut is not None:
            w, done = cut, True
    if not done:
        found = _longest(w, rv, REFLEXIVE)
        if found:
            w = w[: len(w) - len(found[0])]
        found = _longest(w, rv, ADJECTIVE)
        if found:
            w = w[: len(w) - len(found[0])]
            part = _longest(w, rv, PARTICIPLE_AFTER_A, PARTICIPLE)
            if part:
                cut = _remove_after_a(w, rv, part)
                if cut is not None:
                    w = cut
            done = True
        if not done:
            found = _longest(w, rv, VERB_AFTER_A, VERB)
            if found:
                cut = _remove_after_a(w, rv, found)
                if cut is not None:
                    w, done = cut, True
        if not done:
            found = _longest(w, rv, NOUN)
            if found:
                w = w[: len(w) - len(found[0])]
    # Step 2
    if w.endswith("и") and len(w) - 1 >= rv:
        w = w[:-1]
    # Step 3
    found = _longest(w, rv, DERIVATIONAL)
    if found and len(w) - len(found[0]) >= r2:
        w = w[: len(w) - len(found[0])]
    # Step 4
    found = _longest(w, rv, SUPERLATIVE, ("н", "ь"))
    if found:
        s = found[0]
        if s in SUPERLATIVE:
            w = w[: len(w) - len(s)]
            if w.endswith("нн") and len(w) - 2 >= rv:
                w = w[:-1]
        elif s == "н":
            if w.endswith("нн") and len(w) - 2 >= rv:
                w = w[:-1]
        else:
            w = w[:-1]
    return w


# ------------------------------------------------------------------ edit distance

def osa_distance(a: str, b: str) -> int:
    """Optimal string alignment distance: insert, delete, substitute, swap adjacent; each costs one."""
    la, lb = len(a), len(b)
    prev2 = None
    prev = list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        for j in range(1, lb + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = v
        prev2, prev = prev, cur
    return prev[lb]


# ------------------------------------------------------------------ pandas UDFs

# Ship this module's code with the UDFs, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

@pandas_udf(T.StringType())
def english_stem_udf(tokens: pd.Series) -> pd.Series:
    return tokens.map(english_stem)


@pandas_udf(T.StringType())
def russian_stem_udf(terms: pd.Series) -> pd.Series:
    return terms.map(russian_stem)


@pandas_udf(T.IntegerType())
def osa_distance_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([osa_distance(x, y) for x, y in zip(a, b)], dtype="int32")


def counted_terms_udf(unstemmed: list[str]):
    """A UDF of (tokens, stem): the distinct terms of each array of tokens, as (term, tf) structs.

    Where `stem` is true, a token's term is its English stem, and of that the Russian stem unless it is one of `unstemmed`.
    Each task stems a word once, however often it occurs.
    """
    kept = frozenset(unstemmed)

    def stemmed(token: str) -> str:
        term = english_stem(token) if re.search("[a-z]", token) else token
        return russian_stem(term) if re.search("[а-яё]", term) and term not in kept else term

    @arrow_udf("array<struct<term: string, tf: int>>")
    def counted_terms(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        numbers: dict[tuple[str, bool], int] = {}  # of the term of each token, stemmed or not
        terms: dict[str, int] = {}
        for tokens, stem in batches:
            sizes = np.diff(tokens.offsets.to_numpy())
            found = tokens.flatten().dictionary_encode()
            words = found.dictionary.to_pylist()
            as_stem = np.repeat(stem.to_numpy(zero_copy_only=False).astype(bool), sizes)
            # Twice as many places as words: the first half for words as they are, the second for their stems.
            place = found.indices.to_numpy() + len(words) * as_stem
            number = np.zeros(2 * len(words), dtype=np.int64)
            for at in np.unique(place).tolist():
                key = (words[at % len(words)], at >= len(words))
                if key not in numbers:
                    term = stemmed(key[0]) if key[1] else key[0]
                    numbers[key] = terms.setdefault(term, len(terms))
                number[at] = numbers[key]
            row = np.repeat(np.arange(len(sizes)), sizes)
            each, tf = np.unique(row * (len(terms) + 1) + number[place], return_counts=True)
            row, term = np.divmod(each, len(terms) + 1)
            used, term = np.unique(term, return_inverse=True)
            names = list(terms)
            names = pa.array([names[i] for i in used.tolist()], pa.string()).take(pa.array(term))
            pairs = pa.StructArray.from_arrays([names, pa.array(tf, pa.int32())], ["term", "tf"])
            yield pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(sizes) + 1)), pa.int32()), pairs)

    return counted_terms
