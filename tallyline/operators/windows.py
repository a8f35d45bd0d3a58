"""Pane-based sliding windows and aggregations over overlapping spans.

A pane is the longest time interval that no window boundary splits. Events are pre-aggregated per
pane, so the cost of overlapping windows does not depend on the number of events (Li et al., "No
Pane, No Gain", 2005).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead, unix_seconds

from tallyline.functions.numbers import floor_div
from tallyline.operators.ranking import top_per_group
from tallyline.plans.partitioning import repartition_for_parallelism

_BLOCK_BITS = 8


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open sliding windows, where window ``n`` starts ``n`` slides after the epoch."""

    length_s: int
    slide_s: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.length_s:
            raise ValueError(
                f"the slide must be positive and no longer than the window: {self}"
            )

    @property
    def pane_s(self) -> int:
        return math.gcd(self.length_s, self.slide_s)

    def last_complete(self, pane_start_s: int) -> int:
        """Return the number of the last window that ends at or before the end of the given pane."""
        return (pane_start_s + self.pane_s - self.length_s) // self.slide_s

    def spans(self, panes: DataFrame) -> DataFrame:
        """Add ``span_first`` and ``span_last``, the first and last windows containing the pane at ``pane_start``."""
        pane_start_s = unix_seconds("pane_start")
        first_window = floor_div(pane_start_s - self.length_s, self.slide_s) + 1
        return panes.withColumns(
            {
                "span_first": first_window,
                "span_last": floor_div(pane_start_s, self.slide_s),
            }
        )

    def bounds(self, df: DataFrame) -> DataFrame:
        """Add ``window_start`` and ``window_end``, derived from ``window_no``."""
        return df.selectExpr(
            "*",
            f"timestamp_seconds(window_no * {self.slide_s}) AS window_start",
            f"timestamp_seconds(window_no * {self.slide_s} + {self.length_s}) AS window_end",
        )


def sum_over_spans(
    spans: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Sum the integer ``sum_cols`` per key over the spans covering each index, output as ``index_col``.

    A span runs from ``span_first`` to ``span_last`` inclusive. Its values are added at its start and
    subtracted after its end, so its length adds little cost until the result is exploded. Pre-aggregate
    identical spans to keep the group size bounded.
    """
    return _explode_spans(_to_disjoint_spans(spans, keys, sum_cols), index_col).select(
        *keys, index_col, *sum_cols
    )


def top_over_spans(
    spans: DataFrame,
    keys: Sequence[str],
    item_col: str,
    count_col: str,
    n: int,
    index_col: str,
) -> DataFrame:
    """Return the top ``n`` items by ``sum_over_spans`` per key and index, with their rank as ``place``.

    Ties are broken by item. Among items with the same disjoint span, only the top ``n`` can qualify at
    any of its indices. The rest are pruned before the explode, so the long tail is never expanded.
    """
    order_by = [desc(count_col), item_col]
    disjoint_spans = _to_disjoint_spans(spans, [*keys, item_col], [count_col])
    candidates = top_per_group(
        disjoint_spans, ["span_first", "span_last", *keys], order_by, n
    )
    return top_per_group(
        _explode_spans(candidates, index_col).select(
            index_col, *keys, item_col, count_col
        ),
        [index_col, *keys],
        order_by,
        n,
    )


def aggregate_over_spans(
    spans: DataFrame, agg_exprs: Sequence[str], index_col: str
) -> DataFrame:
    """Apply SQL aggregates to the spans covering each index, output as ``index_col``.

    Use this for non-invertible aggregates, such as sketches. Spans are exploded to one row per index
    only after the shuffle, in the task that merges them.
    """
    exploded_df = _explode_spans(_partition_into_blocks(spans, []), index_col)
    return (
        exploded_df.groupBy("_block", index_col)
        .agg(*map(expr, agg_exprs))
        .drop("_block")
    )


def _to_disjoint_spans(
    spans: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Convert each key's overlapping spans into disjoint spans with constant sums."""
    start_deltas = ", ".join(f"{column} AS {column}" for column in sum_cols)
    end_deltas = ", ".join(f"-{column} AS {column}" for column in sum_cols)
    deltas_df = _partition_into_blocks(spans, keys).selectExpr(
        *keys,
        "_block",
        f"inline(array(struct(span_first AS _at, 1 AS _open, {start_deltas}), "
        f"struct(span_last + 1 AS _at, -1 AS _open, {end_deltas})))",
    )
    ordered_window = Window.partitionBy(*keys, "_block").orderBy("_at")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = deltas_df.select(
        *keys,
        col("_at").alias("span_first"),
        (lead("_at").over(ordered_window) - 1).alias("span_last"),
        *(
            F.sum(column).over(cumulative_window).alias(column)
            for column in ("_open", *sum_cols)
        ),
    )
    return running_totals.where("_open > 0 AND span_first <= span_last").drop("_open")


def _partition_into_blocks(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split spans into fixed-size time blocks and repartition by key and block to reduce skew from hot keys."""
    blocks_expr = f"sequence(shiftright(span_first, {_BLOCK_BITS}), shiftright(span_last, {_BLOCK_BITS}))"
    clipped_bounds = {
        "span_first": expr(f"greatest(span_first, shiftleft(_block, {_BLOCK_BITS}))"),
        "span_last": expr(
            f"least(span_last, shiftleft(_block + 1, {_BLOCK_BITS}) - 1)"
        ),
    }
    block_spans = spans.where("span_first <= span_last").selectExpr(
        "*", f"explode({blocks_expr}) AS _block"
    )
    return repartition_for_parallelism(
        block_spans.withColumns(clipped_bounds), *keys, "_block"
    )


def _explode_spans(spans: DataFrame, index_col: str) -> DataFrame:
    return spans.selectExpr(
        "*", f"explode(sequence(span_first, span_last)) AS {index_col}"
    )
