"""Tokenization and word counting for the running counts and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, split

MIN_WORD_LENGTH = 3


def explode_words(
    lines: DataFrame, min_length: int = MIN_WORD_LENGTH, text_col: str = "line"
) -> DataFrame:
    """Replace ``text_col`` with one ``word`` row per space-separated token of at least ``min_length`` code points."""
    words = lines.withColumn("word", explode(split(text_col, " "))).drop(text_col)
    return words.where(f"length(word) >= {min_length}")


def count_words(words: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences of each word as ``frequency``, optionally grouped by ``keys``."""
    return words.groupBy(*keys, "word").agg(count("*").alias("frequency"))
