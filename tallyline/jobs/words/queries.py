"""Queries that run the word jobs with standard settings on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.words.frequency import top_words, word_frequency
from tallyline.jobs.words.streams import (
    keep_heavy_words,
    keep_word_totals,
    running_word_counts,
)
from tallyline.operators.user_functions import (
    Record,
    apply_steps,
    filter_step,
    flat_map_step,
    map_step,
)
from tallyline.sources.tables import DOCUMENTS, TEXT_LINES
from tallyline.streaming.run import StreamRun


def job_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, defined as runs of ASCII letters, digits and underscores."""
    return word_frequency(spark, TEXT_LINES.path_in(data_dir), file_format="parquet")


def job_word_frequency_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count space-separated words, preserving case and punctuation."""
    path = TEXT_LINES.path_in(data_dir)
    return word_frequency(
        spark,
        path,
        file_format="parquet",
        at_spaces=True,
        view="spaced_word_occurrences",
    )


def job_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every running count above 5 for each word, excluding short words."""
    return running_word_counts(
        TEXT_LINES.stream_in(spark, data_dir), StreamRun.once(spark, "word-counts")
    ).read()


def stream_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final count and last ``seq`` of each word seen more than 5 times, excluding short words."""
    return keep_word_totals(
        TEXT_LINES.stream_in(spark, data_dir), StreamRun.once(spark, "word-totals")
    ).read()


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for heavy hitters above 0.1% of all occurrences, excluding short words."""
    return keep_heavy_words(
        TEXT_LINES.stream_in(spark, data_dir), StreamRun.once(spark, "heavy-words")
    ).read()


def top_words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per language, excluding short words."""
    return top_words(DOCUMENTS.read_in(spark, data_dir))


def user_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's words of 3+ characters with their index and byte length, using plain Python steps."""

    def split_words(row: Record) -> Iterator[Record]:
        tokens = filter(None, (row["line"] or "").split(" "))
        return (
            {"seq": row["seq"], "word_no": index, "word": word}
            for index, word in enumerate(tokens)
        )

    return apply_steps(
        TEXT_LINES.read_in(spark, data_dir),
        "seq bigint, word_no int, word string, n_bytes int",
        flat_map_step(split_words),
        filter_step(lambda row: len(row["word"]) > 2),
        map_step(lambda row: row | {"n_bytes": len(row["word"].encode())}),
    )
