"""Jobs that broadcast a small side input to avoid shuffling the large table."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from tallyline.jobs import job
from tallyline.operators.containment import with_substring_match
from tallyline.operators.words import MIN_WORD_LENGTH, count_words, explode_words
from tallyline.plans.side_data import collect_side_table
from tallyline.sources.literals import literal_table
from tallyline.sources.tables import LOOKUP_PROBES, SIDE_LINES, SIDE_NUMBERS, TEXT_LINES
from tallyline.sources.text import TEXT_FILES

# Message suffix appended to the quoted probe when no line contains it.
_NOT_FOUND = "  not in cache file"


class _NumberSource:
    """Reads side input numbers from a JSON list such as ``[1, 2, 3]`` or from a table path."""

    def read(self, spark: SparkSession, address: str) -> DataFrame:
        if address.startswith("["):
            return literal_table(spark, zip(json.loads(address)), SIDE_NUMBERS.schema)
        return SIDE_NUMBERS.read(spark, address)


@job(probes=LOOKUP_PROBES, numbers=_NumberSource())
def attach_numbers(
    probes: DataFrame, numbers: DataFrame | Iterable[int | None]
) -> DataFrame:
    """Append ``numbers`` to every probe as a sorted list, e.g. ``x: [-4, 9, 10]``.

    ``numbers`` is a DataFrame with a ``num`` column or an iterable of literals. A DataFrame too large
    to embed in every row is rejected.
    """
    if isinstance(numbers, DataFrame):
        numbers = [row.num for row in collect_side_table(numbers.select("num"))]
    numbers_text = ", ".join(
        map(str, sorted(number for number in numbers if number is not None))
    )
    return probes.select(
        "probe_id", concat("probe", lit(f": [{numbers_text}]")).alias("enriched")
    )


@job(probes=LOOKUP_PROBES)
def look_up_in_file(probes: DataFrame, side_file: str) -> DataFrame:
    """Return each probe if any line of ``side_file`` contains it, or a not-found message otherwise."""
    lookup_df = with_substring_match(
        probes, "probe", TEXT_FILES.read(probes.sparkSession, side_file)
    )
    message = concat(lit('"'), "probe", lit(f'"{_NOT_FOUND}'))
    answer = when(col("found"), col("probe")).otherwise(message)
    return lookup_df.select("probe_id", "found", answer.alias("answer"))


@job(lines=TEXT_LINES, side=SIDE_LINES)
def unlisted_words(
    lines: DataFrame,
    side: DataFrame,
    *,
    above: int = 5,
    min_length: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Return frequent words that appear in no line of ``side``. Each distinct word is looked up only once."""
    word_counts = count_words(explode_words(lines.select("line"), min_length))
    frequent_words = word_counts.where(col("frequency") > above)
    return (
        with_substring_match(frequent_words, "word", side)
        .where("NOT found")
        .drop("found")
    )
