"""Text cleaning expressions: missing-value tokens and boolean flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens that mean "missing" in document exports; matched exactly, case and
# white space included.
NULL_TOKENS = ("@NULL@", "NULL", "null", "Null", "", "NaN", "NAN", "nan", "N/A", "n/a", "NA", "na")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_tokens(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null where the text equals one of the tokens exactly; other text unchanged."""
    text = _col(c)
    return F.when(~text.isin(*tokens) | text.isNull(), text)


def text_boolean(c: str | Column) -> Column:
    """``true`` / ``false`` in any case give booleans; other text or null gives null."""
    text = F.lower(_col(c))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def digit_flag_words(c: str | Column) -> Column:
    """``0`` becomes ``false`` and ``1`` becomes ``true``; other values unchanged."""
    text = _col(c)
    return F.when(text == "0", F.lit("false")).when(text == "1", F.lit("true")).otherwise(text)


def is_blank_key(c: str | Column) -> Column:
    """A record key is blank when null or exactly empty; white space is a real key."""
    key = _col(c)
    return key.isNull() | (key == "")
