"""Rating text to number, as the document model coerces it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode-aware.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
# A plain decimal number: optional sign, digits, optional dot and fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def trimmed(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def rating_value(rating: Column) -> Column:
    """Double value of a rating text; null for null, empty or unparsable text. Zero stays 0.0."""
    text = trimmed(rating)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def rating_valid(rating: Column) -> Column:
    """False only for non-empty text that is not a plain decimal number."""
    text = trimmed(rating)
    return rating.isNull() | (text == "") | text.rlike(PLAIN_NUMBER)
