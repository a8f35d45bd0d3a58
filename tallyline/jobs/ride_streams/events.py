"""Streaming event counts and latest taxi positions from ride events. Resent events are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from tallyline.functions.geo import CITY_GRID, Grid
from tallyline.functions.times import floor_time, seconds_between
from tallyline.jobs import job
from tallyline.operators.ranking import validate_top_n
from tallyline.operators.taxi import (
    FEED_DELAY_S,
    arrival_tick_s,
    latest_per_taxi,
    with_time_and_point,
)
from tallyline.operators.windows import SlidingWindows, top_over_spans
from tallyline.plans.lineage import cached
from tallyline.sinks.tables import AppendTable, KeyedTable
from tallyline.sources.tables import RIDE_EVENTS
from tallyline.streaming.run import StreamRun, validate_delay
from tallyline.streaming.windows import on_sliding_windows


@job(events=RIDE_EVENTS)
def count_timely_events(
    events: DataFrame,
    run: StreamRun,
    *,
    window_s: int = 10,
    delay_s: int = FEED_DELAY_S,
) -> KeyedTable:
    """Upsert on-time and late event counts per window into ``counts`` and append late rows to ``late_events``.

    Windows close on arrival time: every ``delay_s`` seconds, but no more often than every 10, those that
    ended at least ``delay_s`` earlier are closed. Lateness is therefore determined by each row's
    ``received_at``. Spark's watermark would depend on micro-batch boundaries and silently drop late rows.
    """
    validate_delay(delay_s)
    last_close_time = floor_time("received_at", arrival_tick_s(delay_s))
    flagged_events = (
        with_time_and_point(events)
        .withColumn("window_start", floor_time("event_time", window_s))
        .withColumn(
            "is_late",
            seconds_between("window_start", last_close_time) >= window_s + delay_s,
        )
    )
    late_table = run.append_table(
        "late_events", flagged_events.select(*events.columns, "window_start").schema
    )
    schema = "window_start timestamp, events bigint, late_events bigint"
    counts_table = run.keyed_table(
        "counts", schema, ["window_start"], rising="window_start"
    )
    agg_funcs = {"events": F.sum, "late_events": F.sum}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_table.append(batch_df.where("is_late"), batch_id)
        batch_counts = batch_df.groupBy("window_start").agg(
            expr("count_if(NOT is_late) AS events"),
            expr("count_if(is_late) AS late_events"),
        )
        with cached(batch_counts):
            counts_table.upsert(
                counts_table.folded(batch_counts, agg_funcs, before=batch_id), batch_id
            )

    run.each_batch("counts", flagged_events, write_batch)
    return counts_table


@job(events=RIDE_EVENTS)
def popular_cells(
    events: DataFrame,
    run: StreamRun,
    *,
    window_s: int = 900,
    slide_s: int = 300,
    size: int = 3,
    delay_s: int = FEED_DELAY_S,
    grid: Grid = CITY_GRID,
) -> AppendTable:
    """Append each sliding window's busiest pickup cells and drop-off cells to the ``leaderboard`` table."""
    validate_top_n(size)
    windows = SlidingWindows(window_s, slide_s)
    table = run.append_table(
        "leaderboard",
        "window_start timestamp, is_start boolean, place int, cell_id int, events bigint",
    )

    def write_batch(panes: DataFrame, batch_id: int) -> None:
        top_cells = top_over_spans(
            panes, ["is_start"], "cell_id", "events", size, "window_no"
        )
        table.append(windows.bounds(top_cells), batch_id)

    in_bounds_events = with_time_and_point(events).where(grid.contains("lon", "lat"))
    on_sliding_windows(
        run,
        in_bounds_events.withColumn("cell_id", grid.cell("lon", "lat")),
        write_batch,
        time="event_time",
        windows=windows,
        delay_s=delay_s,
        keys=["is_start", "cell_id"],
        aggregates=[count("*").alias("events")],
    )
    return table


@job(events=RIDE_EVENTS)
def keep_taxi_positions(
    events: DataFrame, run: StreamRun, *, grid: Grid = CITY_GRID
) -> KeyedTable:
    """Upsert each taxi's latest state by event time into the ``positions`` table, with its grid cell if in bounds."""
    positions = latest_per_taxi(with_time_and_point(events)).select(
        "taxi_id",
        "ride_id",
        "event_time",
        expr("NOT is_end AS occupied"),
        when(grid.contains("lon", "lat"), grid.cell("lon", "lat")).alias("cell_id"),
    )
    table = run.keyed_table("positions", positions.schema, ["taxi_id"])
    run.each_batch("positions", positions, table.upsert, output_mode="update")
    return table
