"""Locale-independent column expressions for text normalisation and tokenization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses `lower`, which gives the same result much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_lowercase_words(text: Column | str, word_pattern: str) -> Column:
    """Return all matches of `word_pattern` in the ASCII-lowercased text. Null is treated as an empty string."""
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(text)), F.lit(word_pattern), 0
    )
