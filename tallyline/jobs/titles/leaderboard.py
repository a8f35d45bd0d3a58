"""Exact title counts over sliding windows. Titles are not normalized, and null titles are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    lit,
    timestamp_seconds,
)

from tallyline.functions.times import floor_time, period_index
from tallyline.jobs import job
from tallyline.operators.keyed import aggregate_per_key
from tallyline.operators.ordered import with_running_aggregates
from tallyline.operators.ranking import validate_top_n
from tallyline.operators.windows import SlidingWindows, sum_over_spans, top_over_spans
from tallyline.sinks.tables import AppendTable
from tallyline.sources.tables import Table
from tallyline.sources.topics import TITLES
from tallyline.streaming.run import BatchHandler, StreamRun
from tallyline.streaming.windows import on_sliding_windows

WINDOW_S = 300
SLIDE_S = 5
DELAY_S = 5

LEADERBOARD = Table(
    "leaderboard",
    "window_start timestamp, window_end timestamp, place int, title string, messages bigint",
)


@job(feed=TITLES)
def count_titles(
    feed: DataFrame,
    run: StreamRun,
    *,
    window_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    delay_s: int = DELAY_S,
) -> AppendTable:
    """Append each title's final count per sliding window to the ``counts`` table."""
    windows = SlidingWindows(window_s, slide_s)
    table = run.append_table(
        "counts",
        "window_start timestamp, window_end timestamp, title string, messages bigint",
    )

    def write_batch(panes: DataFrame, batch_id: int) -> None:
        table.append(
            windows.bounds(sum_over_spans(panes, ["title"], ["messages"], "window_no")),
            batch_id,
        )

    _on_title_panes(feed, run, write_batch, windows, delay_s)
    return table


@job(feed=TITLES)
def hot_titles(
    feed: DataFrame,
    run: StreamRun,
    *,
    window_s: int = WINDOW_S,
    slide_s: int = SLIDE_S,
    size: int = 3,
    delay_s: int = DELAY_S,
    wall_clock: bool = False,
) -> AppendTable:
    """Append the best-selling titles of each sliding window to the ``leaderboard`` table.

    Ties are broken by title. Messages are windowed by the time the topic received them. With
    ``wall_clock``, processing time is used instead, and windows close even while the topic is idle.
    """
    validate_top_n(size)
    windows = SlidingWindows(window_s, slide_s)
    table = run.append_table(LEADERBOARD.name, LEADERBOARD.schema)

    def write_batch(panes: DataFrame, batch_id: int) -> None:
        table.append(windows.bounds(get_top_titles(panes, size)), batch_id)

    if wall_clock:
        feed = feed.withColumn("received_at", current_timestamp())
        delay_s = 0
    _on_title_panes(feed, run, write_batch, windows, delay_s, wall_clock)
    return table


@job(feed=TITLES)
def leader_spells(
    feed: DataFrame, *, window_s: int = WINDOW_S, slide_s: int = SLIDE_S
) -> DataFrame:
    """Return one row per streak of consecutive windows in which the same title ranked first."""
    windows = SlidingWindows(window_s, slide_s)
    panes = (
        feed.where("title IS NOT NULL")
        .groupBy(floor_time("received_at", windows.pane_s).alias("pane_start"), "title")
        .agg(count("*").alias("messages"))
    )
    leaders = windows.bounds(get_top_titles(windows.spans(panes), 1)).withColumn(
        "lead_no", lit(1)
    )
    # Gaps and islands: the window number minus the title's running count of leads is constant within a streak.
    return (
        with_running_aggregates(leaders, ["title"], ["window_no"], {"lead_no": F.sum})
        .groupBy("title", col("window_no") - col("lead_no"))
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.max("messages").alias("peak_messages"),
        )
        .select(
            "first_window_end",
            "last_window_end",
            "title",
            "window_count",
            "peak_messages",
        )
    )


@job(feed=TITLES)
def find_surges(
    feed: DataFrame, *, period_s: int = WINDOW_S, threshold: float = 4.0
) -> DataFrame:
    """Find periods in which a title's share of sales rose significantly from the previous period.

    With a constant share, a title's sales would split across the two periods in the same ratio as total sales.
    ``score`` is the z-score against that expectation, so bestsellers and rare titles are comparable and high
    overall volume alone is not flagged. A period is skipped if the previous one had no messages.
    """
    grouped = feed.where("title IS NOT NULL").groupBy(
        period_index("received_at", period_s).alias("no"), "title"
    )
    counts = grouped.agg(count("*").alias("messages"))
    previous_counts = counts.selectExpr(
        "no + 1 AS no", "title", "messages AS messages_before"
    )
    combined_counts = counts.unionByName(
        previous_counts, allowMissingColumns=True
    ).fillna(0)
    agg_funcs = {"messages": F.sum, "messages_before": F.sum}
    period_totals = aggregate_per_key(combined_counts, ["no"], agg_funcs).where(
        "messages > 0 AND messages_before > 0"
    )
    expected_expr = "(messages + messages_before) * share"
    return (
        aggregate_per_key(combined_counts, ["no", "title"], agg_funcs)
        .join(
            period_totals.selectExpr(
                "no", "messages / (messages + messages_before) AS share"
            ),
            "no",
        )
        .withColumn(
            "score",
            expr(f"(messages - {expected_expr}) / sqrt({expected_expr} * (1 - share))"),
        )
        .where(col("score") > threshold)
        .withColumn("period_start", timestamp_seconds(col("no") * period_s))
        .select("period_start", "title", "messages", "messages_before", "score")
    )


@job(leaderboard=LEADERBOARD)
def leaderboard_banners(leaderboard: DataFrame) -> DataFrame:
    """Format each window's ranking as a display string: ``1. Atlas (12) | 2. Bestiary (9)``."""
    entry_expr = "format_string('%d. %s (%d)', place, title, messages)"
    banner = expr(
        f"listagg({entry_expr}, ' | ') WITHIN GROUP (ORDER BY place) AS banner"
    )
    return leaderboard.groupBy("window_end").agg(banner)


def get_top_titles(panes: DataFrame, size: int) -> DataFrame:
    """Return each window's top titles by ``messages``, given per-pane counts with their window spans."""
    return top_over_spans(panes, [], "title", "messages", size, "window_no")


def _on_title_panes(
    feed: DataFrame,
    run: StreamRun,
    batch_handler: BatchHandler,
    windows: SlidingWindows,
    delay_s: int,
    wall_clock: bool = False,
) -> None:
    on_sliding_windows(
        run,
        feed.where("title IS NOT NULL"),
        batch_handler,
        time="received_at",
        windows=windows,
        delay_s=delay_s,
        keys=["title"],
        aggregates=[count("*").alias("messages")],
        wall_clock=wall_clock,
    )
