"""Event-time windows that are emitted once, when the watermark closes them.

Events are partially aggregated before the shuffle, so a hot key or window does not overload a single task.
Rows that arrive after their window has closed are written to the ``late_rows`` table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    least,
    lit,
    unix_millis,
    unix_seconds,
)
from pyspark.sql.types import StructType

from tallyline.functions.times import floor_time, add_seconds
from tallyline.operators.user_functions import WindowLogic, apply_per_window
from tallyline.operators.windows import SlidingWindows
from tallyline.sinks.tables import AppendTable
from tallyline.streaming.closing import WatermarkBatch, Windowing, WindowStage
from tallyline.streaming.run import BatchHandler, StreamRun

_MIN_WINDOW_SENTINEL = -(2**62)


def on_tumbling_windows(
    run: StreamRun,
    events: DataFrame,
    handler: BatchHandler,
    *,
    time: str,
    length_s: int,
    delay_s: int,
    keys: Sequence[str] = (),
    aggregates: Sequence[Column],
    stage: str = "windows",
) -> None:
    """Aggregate per window and key, and emit the finalized rows with ``window_start`` and ``window_end``."""

    def emit_windows(batch: WatermarkBatch) -> None:
        if batch.has_results:
            handler(
                batch.results.withColumn(
                    "window_end", add_seconds("window_start", length_s)
                ),
                batch.batch,
            )

    keys = [floor_time(time, length_s).alias("window_start"), *keys]
    WindowStage(run, stage, events, time, delay_s).start(
        _tumbling(length_s), keys, aggregates, emit_windows
    )


def on_sliding_windows(
    run: StreamRun,
    events: DataFrame,
    handler: BatchHandler,
    *,
    time: str,
    windows: SlidingWindows,
    delay_s: int,
    keys: Sequence[str] = (),
    aggregates: Sequence[Column],
    wall_clock: bool = False,
    stage: str = "windows",
) -> None:
    """Aggregate per pane and key, and emit the panes of newly finalized windows.

    Each pane has ``span_first`` and ``span_last``, the index range of those windows that contain it,
    for use with ``sum_over_spans`` or ``aggregate_over_spans``. State holds one window length of panes
    between batches, rather than a copy of each pane for every window it belongs to.
    """
    keys = [floor_time(time, windows.pane_s).alias("pane_start"), *keys]
    schema = windows.spans(events.groupBy(*keys).agg(*aggregates)).schema
    pane_table = run.keyed_table(
        f"state/{stage}_panes", schema, schema.names[: len(keys)]
    )

    def get_last_closed_window(watermark_ms: int) -> int:
        open_pane_s = watermark_ms // 1000 // windows.pane_s * windows.pane_s
        return (
            windows.last_complete(open_pane_s - windows.pane_s)
            if open_pane_s
            else _MIN_WINDOW_SENTINEL
        )

    def emit_panes(batch: WatermarkBatch) -> None:
        if batch.from_ms == batch.to_ms:
            return
        panes = windows.spans(batch.results).unionByName(
            pane_table.read(before=batch.batch)
        )
        if batch.has_results or not panes.isEmpty():
            prev_closed = get_last_closed_window(batch.from_ms)
            last_closed = get_last_closed_window(batch.to_ms)
            first = greatest("span_first", lit(prev_closed + 1))
            last = least("span_last", lit(last_closed))
            handler(
                panes.withColumns({"span_first": first, "span_last": last}), batch.batch
            )
            pane_table.replace(panes.where(col("span_last") > last_closed), batch.batch)

    window_stage = WindowStage(run, stage, events, time, delay_s, wall_clock=wall_clock)
    window_stage.start(_tumbling(windows.pane_s), keys, aggregates, emit_panes)


def apply_to_windows(
    run: StreamRun,
    events: DataFrame,
    logic: WindowLogic,
    schema: StructType | str,
    *,
    time: str,
    length_s: int,
    delay_s: int = 0,
) -> AppendTable:
    """Apply user-defined ``logic`` to each closed tumbling window, and append its output to the ``results`` table.

    Rows are buffered in the ``state/rows`` table. Spark's state tracks only the first micro-batch with a row for
    each open window, so closing a window reads only from that batch onward. If the logic can be expressed as
    aggregates, ``on_tumbling_windows`` scales better.
    """
    results_table = run.append_table("results", schema)
    buffer_table = run.append_table("state/rows", events.schema)
    stage = WindowStage(
        run,
        "windows",
        events.withColumn("_batch_time", current_timestamp()),
        time,
        delay_s,
    )
    start = floor_time(time, length_s)

    def process_batch(batch: WatermarkBatch) -> None:
        if batch.admitted is not None:
            buffer_table.append(batch.admitted, stage.clock.began_ms(batch.batch))
        if batch.has_results:
            bounds = ("min(since_ms)", "min(start_s)", f"max(start_s) + {length_s}")
            since_ms, start_s, end_s = batch.results.selectExpr(*bounds).first()
            df = buffer_table.read_batches(
                [name for name in buffer_table.batches() if int(name) >= since_ms]
            )
            df = df.where(
                f"{time} >= timestamp_seconds({start_s}) AND {time} < timestamp_seconds({end_s})"
            )
            df = df.withColumns(
                {"window_start": start, "window_end": add_seconds(start, length_s)}
            )
            results_table.append(
                apply_per_window(df, time, logic, results_table.schema), batch.batch
            )

    keys = [unix_seconds(start).alias("start_s")]
    aggs = [F.min(unix_millis("_batch_time")).alias("since_ms")]
    stage.start(_tumbling(length_s), keys, aggs, process_batch, with_admitted=True)
    return results_table


def _tumbling(length_s: int) -> Windowing:
    if length_s <= 0:
        raise ValueError(f"a window must have a positive length: {length_s}")
    return Windowing.tumbling(length_s * 1000)
