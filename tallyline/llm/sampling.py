"""Deterministic, size-limited sampling that is independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

# Oversampling to twice the requested size plus this margin keeps the probability of too few rows below 10**-25.
_OVERSAMPLE_ROWS = 64


def sample_order(key: str) -> list[Column | str]:
    """Return sort columns that give a deterministic pseudorandom ordering of a unique key."""
    return [xxhash64(key), key]


def drawn(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the first ``max_rows`` rows in ``sample_order``, or all rows if there are fewer.

    A plain top-k would send ``max_rows`` rows from every partition to one task. Filtering on a hash threshold
    before the shuffle limits that task's input to about twice the sample size, regardless of table size.
    """
    fraction = (2 * max_rows + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    sort_cols = sample_order(key)
    return (
        df.where(sort_cols[0] / 2.0**64 + 0.5 <= fraction)
        .orderBy(*sort_cols)
        .limit(max_rows)
    )
