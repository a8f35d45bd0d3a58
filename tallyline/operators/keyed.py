"""Per-key aggregation and deduplication. Partial aggregation reduces hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct

# An aggregate function that can also merge its own partial results, such as ``F.sum``, ``F.min`` or ``F.max``.
AggregateFn = Callable[[str], Column]


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, AggregateFn]
) -> DataFrame:
    """Group by ``keys`` and aggregate each column in ``aggs``, keeping its name."""
    return df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any ``extra_aggs`` computed over all the key's rows."""
    return _select_row_per_key(df, keys, order, extra_aggs, F.min, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any ``extra_aggs`` computed over all the key's rows."""
    return _select_row_per_key(df, keys, order, extra_aggs, F.max, max_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: Sequence[Column],
    min_or_max: Callable[..., Column],
    min_or_max_by: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if len(order) == 1:
        # Aggregating columns separately keeps numeric types in a hash aggregate and allows column pruning.
        return df.groupBy(*keys).agg(
            *(min_or_max_by(name, order[0]).alias(name) for name in value_cols),
            *extra_aggs,
        )
    row_struct = struct(*order, *(name for name in value_cols if name not in order))
    selected = df.groupBy(*keys).agg(min_or_max(row_struct).alias("_row"), *extra_aggs)
    return selected.selectExpr(
        *keys,
        *(f"_row.{name}" for name in value_cols),
        *selected.columns[len(keys) + 1 :],
    )
