"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyline.sources.literals import literal_table

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "score key count group row size version document copies chance block label component leader bucket signature "
    "n_shingles start end name shard lang_pred evidence bits rare_0 length cell place turns layout formatted"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "É é İ ß 漢字 🙂\x00 a\u00a0b\x0bc",
    "<|endoftext|> it's J\u030c, e\u0301. 12!",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, num_words: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate a text of random words from the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def corpus_table(
    spark: SparkSession, records: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text``, any extra columns and ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_conflicting_columns(literal_table(spark, records, schema).coalesce(3))


def label_table(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        literal_table(spark, records, "doc_id bigint, label int")
    )
