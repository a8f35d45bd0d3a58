"""Strict parsers for tokens in delimited text. Each returns null for an invalid token.

Spark's casts alone are too lenient: they accept padded integers, ``NaN``, ``1f`` and dates without a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import lit, signum, when

from tallyline.functions.numbers import is_finite
from tallyline.functions.times import parse_utc_timestamp

TokenParser = Callable[[Column], Column]

# Patterns for an unpadded integer, an optionally space-padded decimal, and a timestamp with second precision.
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_FLOAT32_MAX = (2 - 2**-23) * 2**127


def text(token: Column) -> Column:
    """Return the token unchanged."""
    return token


def integer(data_type: str) -> TokenParser:
    """Return a parser for ASCII digits with an optional sign, within the range of ``data_type``."""
    return lambda token: when(token.rlike(_INTEGER_PATTERN), token.try_cast(data_type))


def decimal(data_type: str, *, empty_is_zero: bool = False) -> TokenParser:
    """Return a parser for decimal or scientific notation in double range, rounding to the nearest ``data_type``."""

    def parse(token: Column) -> Column:
        value = token.try_cast(data_type)
        as_double = token.try_cast("double")
        clamped = when(is_finite(value), value).when(
            is_finite(as_double), signum(as_double) * _FLOAT32_MAX
        )
        parsed = when(token.rlike(_DECIMAL_PATTERN), clamped.cast(data_type))
        return (
            parsed.when(token == "", lit(0).cast(data_type))
            if empty_is_zero
            else parsed
        )

    return parse


def utc_time(token: Column) -> Column:
    """Parse a valid UTC timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return when(token.rlike(_TIMESTAMP_PATTERN), parse_utc_timestamp(token))


def make_boolean_parser(true_text: str, false_text: str) -> TokenParser:
    """Return a boolean parser that accepts only exact matches of ``true_text`` or ``false_text``."""
    return lambda token: when(token == true_text, True).when(token == false_text, False)
