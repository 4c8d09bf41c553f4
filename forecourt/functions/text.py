"""Trim, normalise and split text, using the Unicode definitions of whitespace and letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

from forecourt.functions.columns import null_if

UNKNOWN = "Unknown"

# Unicode whitespace characters, excluding the four separator controls that ``isspace`` accepts.
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalise(text: Column | str) -> Column:
    """Lowercase the text, keep only letters, digits, underscores and whitespace, then strip it.

    Stripping comes last to make the function idempotent. Training and scoring both use it, so
    names are normalised consistently between them. Printable ASCII takes a fast path that gives
    the same result without the Unicode character classes, which are several times slower.
    """
    lower = F.lower(text)
    unicode_result = strip(regexp_replace(lower, r"(?U)[^\p{L}\p{N}_\s]++", ""))
    ascii_result = trim(regexp_replace(lower, "[^a-z0-9_ ]", ""))
    return (
        when(lower.rlike(r"\A[a-z0-9_ ]*+\z"), trim(lower))
        .when(lower.rlike(r"\A[ -~]*+\z"), ascii_result)
        .otherwise(unicode_result)
    )


def matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return the given capture group from every match of ``pattern``, as an array."""
    return regexp_extract_all(text, lit(pattern), group)


def words(text: Column | str, min_length: int = 1) -> Column:
    """Split on whitespace, keeping words with at least ``min_length`` characters."""
    return matches(text, rf"(?U)\S{{{min_length},}}+")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return null_if(text, "")


def fill_unknown(category: Column | str) -> Column:
    """Replace null categories with ``Unknown`` for display in charts."""
    return coalesce(category, lit(UNKNOWN))
