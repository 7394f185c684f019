"""Tokenizer and stop words of the English/Russian analysis chain, as Spark expressions.

Words follow Unicode word segmentation (UAX #29) closely enough for alphabetic
scripts: runs of letters, marks, digits and connectors; a mid-word character
joins two letters (apostrophes, full stop, colon, middle dot) or two digits
(comma, semicolon, full stop, apostrophes). So greg's and 3.14 stay whole,
while sci-fi and N//A split. Han and Hiragana characters, and letters of Thai, Lao, Khmer and
Myanmar with their marks, are single words; Katakana runs are words apart from other letters.
Everything runs inside the JVM: lower-case, regex extraction, then `posexplode`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters joining two letters: UAX #29 MidLetter, MidNumLet and Single_Quote.
_MID_LETTER = r":··՟״‧︓﹕：.‘’․﹒＇．'"
# Characters joining two digits: UAX #29 MidNum, MidNumLet and Single_Quote.
_MID_NUM = (r",;;։،؍٬߸⁄︐︔﹐﹔，；"
            r".‘’․﹒＇．'")
# Scripts written without spaces. A letter of these is a word, with the marks that follow it.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_KATAKANA = r"\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70"
_ATTACHED = r"[\p{M}\p{Cf}]*"
WORD_PATTERN = (
    rf"[{_UNSPACED}&&[\p{{L}}\p{{Nl}}\p{{So}}]]{_ATTACHED}"
    rf"|(?:[{_KATAKANA}]{_ATTACHED})+"
    rf"|(?:[\p{{L}}\p{{M}}\p{{Nd}}\p{{Pc}}\p{{Cf}}&&[^{_UNSPACED}{_KATAKANA}]]|\p{{Nd}}"
    rf"|(?<=[\p{{L}}\p{{M}}])[{_MID_LETTER}](?=\p{{L}})"
    rf"|(?<=\p{{Nd}})[{_MID_NUM}](?=\p{{Nd}}))+"
)
MAX_TOKEN_LENGTH = 255

# The English stop words of the analysis chain (33 words).
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then there "
    "these they this to was will with"
).split()


def russian_stop_words() -> list[str]:
    """The Snowball Russian stop list, as bundled with Spark ML."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("russian"))


def stop_words() -> list[str]:
    return sorted(set(ENGLISH_STOP_WORDS) | set(russian_stop_words()))


def _cut(token: Column) -> Column:
    """Tokens longer than the maximum become consecutive pieces of that length."""
    return F.when(F.length(token) > MAX_TOKEN_LENGTH,
                  F.regexp_extract_all(token, F.lit(rf"(?s).{{1,{MAX_TOKEN_LENGTH}}}"), 0)
                  ).otherwise(F.array(token))


def words(text: Column) -> Column:
    """Lower-cased words of a text as an array (empty for null)."""
    # Lower-casing a whole text treats a final sigma and the dotted capital I as no single letter is treated.
    found = F.regexp_extract_all(F.lower(F.translate(text, "Σİ", "σi")), F.lit(WORD_PATTERN), 0)
    pieces = F.flatten(F.transform(found, _cut))
    kept = F.filter(pieces, lambda t: t.rlike(r"[\p{L}\p{N}]"))
    return F.coalesce(kept, F.array().cast("array<string>"))


def words_of_list(values: Column) -> Column:
    """Words of every element of a text array, elements taken in order."""
    return F.coalesce(F.flatten(F.transform(values, words)), F.array().cast("array<string>"))
