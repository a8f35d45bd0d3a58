"""Jobs that process ride events based on arrival time. Redelivered events are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    timestamp_seconds,
)

from tallyline.functions.times import HOUR_S, floor_time, add_seconds
from tallyline.jobs import job
from tallyline.operators.keyed import aggregate_per_key
from tallyline.operators.taxi import FEED_DELAY_S, arrival_tick_s, with_time_and_point
from tallyline.session import temporary_defaults
from tallyline.sinks.tables import AppendTable
from tallyline.sources.tables import RIDE_EVENTS
from tallyline.streaming.closing import WatermarkBatch, Windowing, WindowStage
from tallyline.streaming.run import StreamRun, validate_delay
from tallyline.streaming.windows import on_tumbling_windows

_DROPPED_EVENT_SCHEMA = (
    "seq bigint, ride_id bigint, event_time timestamp, window_start timestamp, "
    "batch_start timestamp, watermark timestamp"
)
_YEAR_ONE_S = -62_135_596_800
_MERGE_SESSIONS_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


@job(events=RIDE_EVENTS)
def count_in_fixed_batches(
    events: DataFrame,
    run: StreamRun,
    *,
    batch_s: int = 6 * HOUR_S,
    window_s: int = 10,
    delay_s: int = FEED_DELAY_S,
) -> AppendTable:
    """Count events per window as if triggered every ``batch_s`` seconds, writing late events to ``dropped``.

    A batch contains all events received in one interval. Its watermark is the maximum event time of all earlier
    batches minus ``delay_s``, with each event time capped at its arrival time. Rows whose window ends at or before
    the watermark are dropped, and final counts for the rest are written to the ``counts`` table. The stream must
    be ordered by ``received_at``; results do not depend on Spark's micro-batch boundaries.
    """
    validate_delay(delay_s)
    if min(batch_s, window_s) <= 0:
        raise ValueError("batches and windows must have a positive length")
    dropped = run.append_table("dropped", _DROPPED_EVENT_SCHEMA)
    partial_counts = run.append_table(
        "state/counted", "window_start timestamp, received_at timestamp, events bigint"
    )
    progress_table = run.keyed_table(
        "state/reached", "batch_start timestamp, progress timestamp", ["batch_start"]
    )
    counts = run.append_table("counts", "window_start timestamp, events bigint")
    preceding_batches = Window.orderBy("batch_start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def apply_watermark(batch_df: DataFrame, batch_id: int) -> None:
        progress = batch_df.select(
            "batch_start", least("event_time", "received_at").alias("progress")
        )
        # State holds one row per batch interval, regardless of event volume.
        progress_table.replace(
            aggregate_per_key(
                progress.union(progress_table.read(batch_id)),
                ["batch_start"],
                {"progress": F.max},
            ),
            batch_id,
        )
        watermark = add_seconds(F.max("progress").over(preceding_batches), -delay_s)
        watermarked_df = batch_df.join(
            progress_table.read(batch_id + 1).select(
                "batch_start", watermark.alias("watermark")
            ),
            "batch_start",
        )
        is_dropped = (
            add_seconds("window_start", window_s) <= col("watermark")
        ).eqNullSafe(True)
        dropped.append(watermarked_df.where(is_dropped), batch_id)
        # Propagate the watermark as the arrival time so the next stage's watermark cannot advance past it.
        arrival_time = coalesce("watermark", timestamp_seconds(lit(0))).alias(
            "received_at"
        )
        on_time_groups = watermarked_df.where(~is_dropped).groupBy(
            "window_start", arrival_time
        )
        partial_counts.append(on_time_groups.agg(count("*").alias("events")), batch_id)

    timestamped_df = with_time_and_point(events).select(
        "seq", "ride_id", "event_time", "received_at"
    )
    time_buckets = {
        "window_start": floor_time("event_time", window_s),
        "batch_start": floor_time("received_at", batch_s),
    }
    run.each_batch("judge", timestamped_df.withColumns(time_buckets), apply_watermark)
    aggregates = [F.sum("events").alias("events")]
    on_tumbling_windows(
        run,
        partial_counts.stream(),
        counts.append,
        time="window_start",
        length_s=window_s,
        delay_s=0,
        aggregates=aggregates,
    )
    return dropped


@job(events=RIDE_EVENTS)
def alert_silent_taxis(
    events: DataFrame,
    run: StreamRun,
    *,
    silence_s: int = HOUR_S,
    delay_s: int = FEED_DELAY_S,
) -> AppendTable:
    """Append an alert to the ``alerts`` table whenever a taxi has no events for more than ``silence_s`` seconds.

    Arrival time advances in ticks of ``delay_s`` seconds (minimum 10), and the watermark lags it by ``delay_s``.
    Events older than the watermark are written to the ``late_rows`` table. ``alert_at`` is the first tick whose
    watermark passes the inactivity timeout. A taxi is ``occupied`` if all events at its latest timestamp are pickups.
    """
    validate_delay(delay_s)
    if silence_s <= 0:
        raise ValueError(f"a silence must have a positive length: {silence_s}")
    alerts = run.append_table(
        "alerts",
        "taxi_id bigint, last_event timestamp, alert_at timestamp, occupied boolean",
    )
    tick_s = arrival_tick_s(delay_s)
    last_tick = floor_time("received_at", tick_s)
    alert_at = floor_time(
        add_seconds("last_event", silence_s + delay_s + tick_s), tick_s
    )

    def write_alerts(watermark_batch: WatermarkBatch) -> None:
        if watermark_batch.has_results:
            inactive_taxis = watermark_batch.results.selectExpr(
                "*", "last.event_time AS last_event", "NOT last.is_end AS occupied"
            )
            alerts.append(
                inactive_taxis.withColumn("alert_at", alert_at), watermark_batch.batch
            )

    timestamped_df = with_time_and_point(events).select(
        "seq", "ride_id", "taxi_id", "is_end", "event_time", "received_at"
    )
    # Inactivity closes a session. Timestamps are whole seconds, so adding 1 ms keeps it open at a gap of exactly silence_s.
    with temporary_defaults(run.spark, _MERGE_SESSIONS_BEFORE_SHUFFLE):
        WindowStage(
            run,
            "sessions",
            timestamped_df,
            "event_time",
            delay_s,
            progress=last_tick,
            origin_s=_YEAR_ONE_S,
        ).start(
            Windowing.sessions(silence_s * 1000 + 1),
            ["taxi_id"],
            [F.max(struct("event_time", "is_end")).alias("last")],
            write_alerts,
            is_late=col("event_time") < add_seconds(last_tick, -delay_s),
        )
    return alerts
