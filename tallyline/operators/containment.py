"""Substring matching against the lines of a side table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyline.plans.python_tasks import register_pickle_by_value
from tallyline.plans.side_data import MAX_SIDE_BYTES, collect_side_table

register_pickle_by_value(__name__)

_PIECE_BYTES = 8

# Checking one candidate position costs about as much as scanning this many bytes for the value.
_BYTES_PER_COMPARISON = 500


def with_substring_match(
    df: DataFrame, column: str, side_df: DataFrame, max_bytes: int = MAX_SIDE_BYTES
) -> DataFrame:
    """Add ``found``: whether any ``line`` of the side table contains the value. Nulls never match.

    The input is scanned once with no shuffle. Every task receives and indexes the side text, which takes about
    25 times its size in memory, so a side table larger than ``max_bytes`` is rejected.
    """
    lines = collect_side_table(
        side_df.where("line IS NOT NULL").select(col("line").cast("binary")), max_bytes
    )
    text = b"".join(line + b"\n" for (line,) in lines)

    @arrow_udf("boolean")
    def is_in_side_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _SubstringIndex(text)
        for values in batches:
            encoded = values.dictionary_encode()
            yield pa.array(index.find(encoded.dictionary.to_pylist())).take(
                encoded.indices
            ).fill_null(False)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it or push it below a step that reduces the row count.
    return df.withColumn(
        "found", is_in_side_text.asNondeterministic()(col(column).cast("binary"))
    )


class _SubstringIndex:
    """An index of text positions, sorted by the 8-byte n-gram that starts at each one.

    A value is compared only where its rarest n-gram occurs, so a prefix shared by many lines adds no cost.
    """

    def __init__(self, text: bytes) -> None:
        self._text, self._pieces = text, _pieces(text)
        self._places = np.argsort(self._pieces)
        self._pieces = self._pieces[self._places]

    def find(self, values: list[bytes]) -> np.ndarray:
        sizes = np.fromiter(map(len, values), np.int64)
        counts = np.maximum(sizes - _PIECE_BYTES, 0) + 1
        starts = np.cumsum(counts) - counts
        value_indices = np.repeat(np.arange(len(values)), counts)
        ngrams = _pieces(b"".join(value.ljust(_PIECE_BYTES, b"\0") for value in values))
        ngrams = ngrams[
            np.arange(len(value_indices)) + value_indices * (_PIECE_BYTES - 1)
        ]
        # A value shorter than an n-gram matches every n-gram that has it as a prefix.
        suffix_masks = ~np.uint64(0) >> (8 * np.minimum(sizes, _PIECE_BYTES)).astype(
            np.uint64
        )
        lower_bounds = np.searchsorted(self._pieces, ngrams)
        occurrences = (
            np.searchsorted(self._pieces, ngrams | suffix_masks[value_indices], "right")
            - lower_bounds
        )

        found = np.zeros(len(values), bool)
        for i in np.flatnonzero(np.minimum.reduceat(occurrences, starts)):
            offset = occurrences[starts[i] :][: counts[i]].argmin()
            rarest = starts[i] + offset
            found[i] = self._stands_at(
                values[i],
                self._places[lower_bounds[rarest] :][: occurrences[rarest]],
                offset,
            )
        return found

    def _stands_at(self, value: bytes, positions: np.ndarray, offset: int) -> bool:
        """Return whether a single line contains the value, given all candidate positions of its byte at ``offset``."""
        if b"\n" in value:
            return False
        if len(positions) * _BYTES_PER_COMPARISON > len(self._text):
            return value in self._text
        return any(
            position >= offset and self._text.startswith(value, position - offset)
            for position in positions
        )


def _pieces(text: bytes) -> np.ndarray:
    """Return the 8-byte n-gram at each position as a uint64, zero-padded past the end of the text."""
    return np.ndarray(
        len(text), ">u8", text + bytes(_PIECE_BYTES), strides=(1,)
    ).astype(np.uint64)
