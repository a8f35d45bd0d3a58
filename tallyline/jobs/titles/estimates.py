"""Approximate sliding-window aggregates for high-cardinality titles, using one fixed-size sketch per pane."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, hll_sketch_agg, xxhash64

from tallyline.functions.sketches import DISTINCT_SKETCH_BITS, get_max_items_tracked
from tallyline.jobs import job
from tallyline.jobs.titles.leaderboard import DELAY_S, SLIDE_S, WINDOW_S, get_top_titles
from tallyline.operators.ranking import validate_top_n
from tallyline.operators.windows import (
    SlidingWindows,
    aggregate_over_spans,
    sum_over_spans,
)
from tallyline.sinks.tables import AppendTable
from tallyline.sources.topics import TITLES
from tallyline.streaming.run import StreamRun
from tallyline.streaming.windows import on_sliding_windows

_TITLES_PER_PLACEHOLDER = 100


@job(feed=TITLES)
def estimate_hot_titles(
    feed: DataFrame,
    run: StreamRun,
    *,
    window_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    size: int = 3,
    error: float = 0.01,
    delay_s: int = DELAY_S,
) -> AppendTable:
    """Append each sliding window's estimated best-selling titles to the ``leaderboard`` table.

    Each count is accurate to within ``error`` times the window's message count. With near-uniform sales,
    the sketch may report too few frequent titles, and any title is an equally valid result. Each pane
    therefore also keeps one placeholder per rank, from separate hash buckets, to pad the list with a count of 1.
    """
    validate_top_n(size)
    windows = SlidingWindows(window_s, slide_s)
    max_items_tracked = max(
        get_max_items_tracked(error / 2), _TITLES_PER_PLACEHOLDER * size
    )
    table = run.append_table(
        "leaderboard",
        "window_start timestamp, place int, title string, messages bigint, window_messages bigint",
    )
    placeholder_exprs = (
        f"min(title) FILTER (WHERE pmod(hash(title), {size}) = {bucket})"
        for bucket in range(size)
    )
    aggregates = [
        count("*").alias("window_messages"),
        expr(
            f"approx_top_k(title, {max_items_tracked}, {max_items_tracked}) AS frequent"
        ),
        expr(f"array_compact(array({', '.join(placeholder_exprs)})) AS stand_ins"),
    ]
    padding_expr = "transform(array_except(stand_ins, frequent.item), item -> struct(item, 1L AS count))"

    def write_batch(panes: DataFrame, batch_id: int) -> None:
        title_counts = panes.selectExpr(
            "*", f"inline(concat(frequent, {padding_expr})) AS (title, messages)"
        )
        totals = sum_over_spans(panes, [], ["window_messages"], "window_no")
        table.append(
            windows.bounds(
                get_top_titles(title_counts, size).join(totals, "window_no")
            ),
            batch_id,
        )

    valid_messages = feed.where("title IS NOT NULL")
    on_sliding_windows(
        run,
        valid_messages,
        write_batch,
        time="received_at",
        windows=windows,
        delay_s=delay_s,
        aggregates=aggregates,
    )
    return table


@job(feed=TITLES)
def estimate_distinct_titles(
    feed: DataFrame,
    run: StreamRun,
    *,
    window_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    delay_s: int = DELAY_S,
) -> AppendTable:
    """Append each sliding window's message count and approximate distinct title count to the ``variety`` table."""
    windows = SlidingWindows(window_s, slide_s)
    table = run.append_table(
        "variety", "window_start timestamp, messages bigint, titles bigint"
    )
    # Hash titles first because the HLL sketch ignores empty strings.
    aggregates = [
        count("*").alias("messages"),
        hll_sketch_agg(xxhash64("title"), DISTINCT_SKETCH_BITS).alias("sketch"),
    ]
    window_aggregates = [
        "sum(messages) AS messages",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS titles",
    ]

    def write_batch(panes: DataFrame, batch_id: int) -> None:
        table.append(
            windows.bounds(aggregate_over_spans(panes, window_aggregates, "window_no")),
            batch_id,
        )

    valid_messages = feed.where("title IS NOT NULL")
    on_sliding_windows(
        run,
        valid_messages,
        write_batch,
        time="received_at",
        windows=windows,
        delay_s=delay_s,
        aggregates=aggregates,
    )
    return table
