"""Text helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or(col: Column, fallback: str | None) -> Column:
    """Force a value to text; NULL becomes ``fallback`` (NULL kept when None)."""
    as_text = col.cast("string")
    return as_text if fallback is None else F.coalesce(as_text, F.lit(fallback))


def split_keep_empty(col: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty parts."""
    return F.split(col, _regex_quote(separator), -1)


def nth_part(col: Column, separator: str, index: int) -> Column:
    """Zero-based part of a split; NULL when out of range or input NULL."""
    return F.get(split_keep_empty(col, separator), index)


def has_word(col: Column, word: str, separator: str = " ") -> Column:
    """True when one separator-delimited word equals ``word`` exactly."""
    return F.array_contains(split_keep_empty(col, separator), F.lit(word))


def _regex_quote(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
