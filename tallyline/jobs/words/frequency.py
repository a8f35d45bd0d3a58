"""Batch word frequency jobs. Words are compared exactly, without case folding or Unicode normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, expr

from tallyline.functions.text import split_at_non_word_runs, split_at_spaces
from tallyline.jobs import job
from tallyline.operators.ranking import top_per_group
from tallyline.operators.sql import conform_to_schema, register
from tallyline.operators.words import MIN_WORD_LENGTH, count_words, explode_words
from tallyline.sources.tables import DOCUMENTS

WORD_COUNT_SCHEMA = "word string, frequency bigint"


@job()
def word_frequency(
    spark: SparkSession,
    text: str,
    *,
    file_format: str = "text",
    at_spaces: bool = False,
    view: str = "word_occurrences",
) -> DataFrame:
    """Count the words in the files at path ``text`` using Spark SQL.

    Lines are split on runs of non-word characters, or on each space if ``at_spaces`` is set. Formats other
    than text require a ``line`` column. The word occurrences remain registered as the SQL view ``view``.
    """
    lines = spark.read.load(text, file_format, "line string")
    split_fn = split_at_spaces if at_spaces else split_at_non_word_runs
    register(
        lines.select(explode(split_fn("line")).alias("word"), expr("1L AS frequency")),
        view,
    )
    counts = spark.sql(
        "SELECT word, sum(frequency) FROM IDENTIFIER(:view) GROUP BY word",
        {"view": view},
    )
    return conform_to_schema(counts, WORD_COUNT_SCHEMA, by_position=True)


@job(documents=DOCUMENTS)
def top_words(
    documents: DataFrame, *, size: int = 20, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Rank each language's most frequent words that meet ``min_length``, splitting on spaces and line breaks."""
    single_line_expr = "replace(replace(text, chr(10), ' '), chr(13), ' ') AS line"
    lines = documents.selectExpr("lang", single_line_expr)
    counts = count_words(explode_words(lines, min_length), "lang")
    ranked_words = top_per_group(counts, ["lang"], [desc("frequency"), "word"], size)
    return ranked_words.select("lang", "place", "word", "frequency")
