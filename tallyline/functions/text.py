"""Tokenizers that split a line into an array of words. Null input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract_all, rtrim, split, when


def split_at_spaces(column: str) -> Column:
    """Split on every space, preserving case, punctuation and all empty tokens except trailing ones.

    An empty line yields one empty token, while a line containing only spaces yields null.
    """
    trimmed = rtrim(column)
    return when((col(column) == "") | (trimmed != ""), split(trimmed, " "))


def split_at_non_word_runs(column: str) -> Column:
    """Split on runs of characters other than ASCII letters, digits and underscores.

    An empty line yields one empty token. Leading separators also yield an empty token,
    provided that a word follows them.
    """
    return regexp_extract_all(column, lit(r"\w+|\A(?=\z|\W++\w)"), 0)
