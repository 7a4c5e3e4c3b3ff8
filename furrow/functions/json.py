"""JSON cleaning expressions for text columns.

Parsers stop after the first value, so ``12 abc`` would pass. A
strict check wraps the text as ``[text,"<end marker>"]``: only a text that is
exactly one JSON value (white space around it allowed) parses into a
two-element array that ends with the marker. Valid text is kept as written, so
long numbers and repeated names lose nothing. Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARKER = "~furrow:end-of-value~"

# The geometry mask written over erased personal data.
MASK = "*****"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Spark's JSON reader accepts these by default; JSON doesn't.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_strict_json(c: str | Column) -> Column:
    """True when the whole text is one JSON value; false otherwise; null for null."""
    text = _col(c)
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')), "array<string>", STRICT)
    return F.when(text.isNotNull(), F.coalesce((F.size(values) == 2) & (values[1] == END_MARKER), F.lit(False)))


def strict_json_variant(c: str | Column) -> Column:
    """The parsed value of text that is exactly one JSON value, else null."""
    text = _col(c)
    return F.when(is_strict_json(text), F.try_parse_json(text))


def strict_json_text(c: str | Column) -> Column:
    """Text that is exactly one JSON value, without white space around it, else null."""
    text = _col(c)
    return F.when(is_strict_json(text), F.trim(text, F.lit(" \t\r\n")))


def ensure_json_text(c: str | Column) -> Column:
    """Valid JSON as it is; any other text written as a JSON string; null stays null."""
    text = _col(c)
    return F.coalesce(strict_json_text(text), F.to_json(text.cast("variant")))


def default_masked_json(c: str | Column, mask: str = MASK, default: str = "{}") -> Column:
    """Null or the mask becomes an empty JSON object; other text is unchanged."""
    text = _col(c)
    return F.when(text.isNull() | (text == F.lit(mask)), F.lit(default)).otherwise(text)


def repair_literal_text(c: str | Column, booleans: bool) -> Column:
    """Rewrite Python-literal text towards JSON.

    Removes one leading and one trailing double quote, replaces every ``None``
    with ``"N/A"`` and every single quote with a double quote, and optionally
    lower-cases ``True`` / ``False``. Replacements also reach text inside values.
    """
    text = _col(c)
    text = F.regexp_replace(text, r'^"', "")
    text = F.regexp_replace(text, r'"$', "")
    text = F.replace(text, F.lit("None"), F.lit('"N/A"'))
    text = F.replace(text, F.lit("'"), F.lit('"'))
    if booleans:
        text = F.replace(text, F.lit("True"), F.lit("true"))
        text = F.replace(text, F.lit("False"), F.lit("false"))
    return text


def repaired_json_text(c: str | Column, booleans: bool) -> Column:
    """The repaired text if it is valid JSON, or null."""
    return strict_json_text(repair_literal_text(c, booleans))


def nested_json_text(c: str | Column) -> Column:
    """Struct, array or map column as JSON text; null members are left out."""
    return F.to_json(_col(c))
