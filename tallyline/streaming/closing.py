"""Watermarked aggregations that capture late rows.

Spark silently drops late rows. Here a passthrough branch bypasses the aggregation and carries the records into
the same micro-batch, where those excluded by the watermark are written to a side table. That branch has its own
watermark on ``progress``, and Spark uses the minimum of the two. A future-dated record therefore stays in state
until its window closes, without closing other windows early.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    session_window,
    struct,
    unix_millis,
    when,
)

from tallyline.plans.lineage import cached
from tallyline.streaming.run import InputEndedError, Mode, StreamRun

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Windowing:
    """A window expression over ``clock``, and the window end for a single row in epoch milliseconds."""

    window: Column
    end_ms: Column

    @classmethod
    def tumbling(cls, length_ms: int, origin_ms: int = 0) -> Windowing:
        window = F.window(
            "clock",
            f"{length_ms} milliseconds",
            startTime=f"{origin_ms % length_ms} milliseconds",
        )
        clock_ms = unix_millis("clock")
        return cls(window, clock_ms - pmod(clock_ms - origin_ms, length_ms) + length_ms)

    @classmethod
    def sessions(cls, gap_ms: int) -> Windowing:
        return cls(
            session_window("clock", f"{gap_ms} milliseconds"),
            unix_millis("clock") + gap_ms,
        )


@dataclass(frozen=True)
class WatermarkBatch:
    """A micro-batch with its previous (``from_ms``) and current (``to_ms``) watermarks, which may be equal.

    ``results`` holds the aggregates finalized by this batch, and ``admitted`` holds its on-time records.
    """

    batch: int
    from_ms: int
    to_ms: int
    results: DataFrame
    has_results: bool
    admitted: DataFrame | None


class WindowStage:
    """Aggregates ``records`` by ``time`` using an ``EventTimeClock``, and writes late records to ``late_rows``."""

    def __init__(
        self,
        run: StreamRun,
        name: str,
        records: DataFrame,
        time: Column | str,
        delay_s: int,
        *,
        progress: Column | None = None,
        origin_s: int = 0,
        wall_clock: bool = False,
    ) -> None:
        self._run = run
        self._name = name
        self._columns = records.columns
        self._delay_s = run.allowed_delay_s(delay_s)
        self.clock = run.clock(name, wall_clock=wall_clock)
        self._late = run.append_table("late_rows", records.schema)
        self._clocked = self.clock.attach(records, time, progress, origin_s)

    def has_ended(self) -> bool:
        """Return whether a previous run has finished a backlog."""
        return self.clock.has_ended(self._run.latest_batch(self._name))

    def set_aside(self, late_rows: DataFrame, batch_name: str) -> None:
        self._late.append(late_rows, batch_name)
        log.warning(
            "batch %s dropped late rows, which are kept in %s",
            batch_name,
            self._late.folder.path,
        )

    def start(
        self,
        windowing: Windowing,
        keys: Sequence[Column | str],
        aggregates: Sequence[Column],
        handler: Callable[[WatermarkBatch], None],
        *,
        is_late: Column | None = None,
        with_admitted: bool = False,
    ) -> None:
        """Run the stage. ``is_late`` is a custom predicate that marks rows as late regardless of the watermark."""
        delay = f"{self._delay_s} seconds"
        is_record = ~col("tick")
        is_rejected = lit(False) if is_late is None else is_record & is_late
        grouped = (
            self._clocked.where(~is_rejected)
            .withWatermark("clock", delay)
            .groupBy(windowing.window, "tick", *keys)
        )
        results = grouped.agg(*aggregates)
        results = results.select("tick", struct(*results.columns[2:]).alias("result"))
        end_ms = when(is_rejected, 0).otherwise(windowing.end_ms).alias("end_ms")
        passthrough = self._clocked.select(
            "tick", "progress", end_ms, struct(*self._columns).alias("record")
        )
        is_new_backlog = self._run.mode is Mode.BACKLOG and not self._run.has_started(
            self._name
        )
        if with_admitted or is_late is not None or not is_new_backlog:
            passthrough = passthrough.withWatermark("progress", delay)
        else:
            # A new backlog has no late rows. Keep the branch, since the checkpoint tracks each use of a source.
            passthrough = _empty_like(passthrough)

        def process_batch(df: DataFrame, batch_id: int) -> None:
            from_ms = self.clock.watermark_ms(batch_id - 1)
            to_ms = self.clock.watermark_ms(batch_id)
            late_flag = when(is_record, col("end_ms") <= from_ms).alias("late")
            payload = (
                when(is_record, col("result")),
                when(late_flag | lit(with_admitted), col("record")),
            )
            with cached(
                df.select(*payload, late_flag, "progress").toDF(
                    "result", "record", "late", "progress"
                )
            ) as df:
                stat_exprs = (
                    "count(result)",
                    "count(late)",
                    "count_if(late)",
                    "nvl(unix_millis(max(progress)), 0)",
                )
                n_results, n_records, n_late, clock_ms = df.selectExpr(
                    *stat_exprs
                ).first()
                if n_late and self.clock.has_ended(batch_id - 1):
                    raise InputEndedError(self._run.folder)
                if n_late:
                    self.set_aside(
                        df.where("late").select("record.*"), f"{self._name}-{batch_id}"
                    )
                finalized = df.where("result IS NOT NULL").select("result.*")
                on_time = (
                    df.where("NOT late").select("record.*")
                    if with_admitted and n_records > n_late
                    else None
                )
                handler(
                    WatermarkBatch(
                        batch_id, from_ms, to_ms, finalized, n_results > 0, on_time
                    )
                )
            self.clock.keep_moving(
                batch_id,
                max(clock_ms, to_ms and to_ms + 1000 * self._delay_s),
                is_quiet=not n_records,
            )

        self._run.each_batch(
            self._name,
            results.unionByName(passthrough, allowMissingColumns=True),
            process_batch,
        )


def _empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same column names and types, without reading any source column."""
    return df.where("false").select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in df.schema)
    )
