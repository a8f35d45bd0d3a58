"""Streaming job execution: state and checkpoint locations, run modes and allowed lateness."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from enum import Enum

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyline.plans.lineage import new_scratch_path
from tallyline.session import stream_defaults
from tallyline.sinks.tables import AppendTable, KeyedTable, SinkTable, stream_id
from tallyline.storage import Location
from tallyline.streaming.clock import MAX_TIMESTAMP_S, EventTimeClock

BatchHandler = Callable[[DataFrame, int], None]


class Mode(Enum):
    """The run mode, which determines when a run stops and whether more input is expected."""

    BACKLOG = "backlog"
    """Process bounded input. No row is late, and all windows close and deadlines expire at the end."""

    CATCH_UP = "catch-up"
    """Process the available input and stop. Recent windows stay open for the next run."""

    LIVE = "live"
    """Process new input until stopped."""


class InputEndedError(RuntimeError):
    """Raised when input arrives after all windows have closed. None of it is committed, so retries also fail."""

    def __init__(self, folder: str) -> None:
        super().__init__(
            f"the job in {folder} has finished its backlog; give further input a new folder"
        )


class StreamRun:
    """One run of a streaming job. A later run with the same folder resumes where this one stopped.

    The folder holds both the job's tables and its checkpoints to keep them consistent. A job has one
    or more stages, which run concurrently in live mode and sequentially otherwise.

    Set ``one_batch`` if the sources have no rate limit; this saves one micro-batch in backlog mode.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mode: Mode = Mode.BACKLOG,
        *,
        one_batch: bool = False,
        trigger_s: int = 5,
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.mode = mode
        self.queries: dict[str, StreamingQuery] = {}
        self._clocks: dict[str, EventTimeClock] = {}
        self._refusal: InputEndedError | None = None
        self._one_batch = one_batch
        self._trigger_s = trigger_s

    @classmethod
    def once(cls, spark: SparkSession, label: str) -> StreamRun:
        """Create a run over a full backlog, using a new scratch path under the shared folder."""
        return cls(spark, new_scratch_path(spark, label), one_batch=True)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def append_table(self, name: str, schema: StructType | str) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def keyed_table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        keep: Column | None = None,
        rising: str | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, keys, keep, rising)

    def allowed_delay_s(self, delay_s: int) -> int:
        """Return the allowed lateness: ``delay_s``, or effectively unlimited in backlog mode."""
        validate_delay(delay_s)
        return MAX_TIMESTAMP_S if self.mode is Mode.BACKLOG else delay_s

    def clock(self, stage: str, *, wall_clock: bool = False) -> EventTimeClock:
        """Register an ``EventTimeClock`` for a stage, so the run can advance it once the input is exhausted."""
        live = self.mode is Mode.LIVE
        self._clocks[stage] = EventTimeClock(
            self.spark, self._checkpoint(stage), live=live, wall_clock=wall_clock
        )
        return self._clocks[stage]

    def latest_batch(self, stage: str) -> int:
        """Return the ID of the last micro-batch the stage started in any run, or -1 if there is none."""
        return max(
            map(
                int, Location(self.spark, f"{self._checkpoint(stage)}/offsets").names()
            ),
            default=-1,
        )

    def has_started(self, stage: str) -> bool:
        return self.latest_batch(stage) >= 0

    def each_batch(
        self,
        stage: str,
        rows: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        *,
        whole_first_batch: bool = False,
    ) -> None:
        """Run a stage that calls ``handler`` with each micro-batch and its batch ID.

        For aggregations, a batch holds finalized rows ("append"), changed rows ("update") or all rows ("complete").
        With ``whole_first_batch``, batch 0 reads all available input, ignoring the source's rate limit.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                handler(batch_df, batch_id)
            except InputEndedError as error:
                self._refusal = error
                raise

        writer = rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        if whole_first_batch and not (self._one_batch or self.has_started(stage)):
            self._drain(stage, writer, once=True)
        self._run(stage, writer)

    def to_table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> SinkTable:
        """Run a stage that appends each row exactly once. Partition columns must come last."""
        writer = rows.writeStream.format("parquet").option("path", self.path(name))
        self._run(name, writer.partitionBy(*partition_by))
        return SinkTable(self.spark, self.path(name), rows.schema)

    def wait(self) -> None:
        """Block until a live stage stops or fails, then stop the others."""
        try:
            while self.queries and not any(
                query.awaitTermination(self._trigger_s)
                for query in self.queries.values()
            ):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def _checkpoint(self, stage: str) -> str:
        return self.path(f"checkpoints/{stage}")

    def _run(self, stage: str, writer: DataStreamWriter) -> None:
        clock = self._clocks.get(stage)
        start_ms = time.time_ns() // 1_000_000
        if self.mode is Mode.LIVE:
            if clock:
                clock.tick(0)
            self.queries[stage] = self._start(
                stage, writer.trigger(processingTime=f"{self._trigger_s} seconds")
            )
        elif clock and self.mode is Mode.BACKLOG:
            self._run_to_end(stage, writer, clock)
        else:
            self._drain(stage, writer)
            if clock and clock.wall_clock:
                clock.tick(start_ms)
                self._drain(stage, writer)

    def _run_to_end(
        self, stage: str, writer: DataStreamWriter, clock: EventTimeClock
    ) -> None:
        """Process the backlog and close all windows.

        Windows close in the batch after the end-of-input marker. Spark may skip it unless a second marker forces it.
        """
        if not self._one_batch:
            self._drain(stage, writer)
        clock.mark_end()
        last_progress = self._drain(stage, writer).lastProgress
        if "watermark" in last_progress.eventTime and not clock.has_ended(
            self.latest_batch(stage)
        ):
            clock.mark_end()
            self._drain(stage, writer)

    def _drain(
        self, stage: str, writer: DataStreamWriter, once: bool = False
    ) -> StreamingQuery:
        query = self._start(
            stage,
            writer.trigger(once=True) if once else writer.trigger(availableNow=True),
        )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if self._refusal:
                raise self._refusal from None
            raise
        finally:
            query.stop()
        return query

    def _start(self, stage: str, writer: DataStreamWriter) -> StreamingQuery:
        with stream_defaults(self.spark):
            return writer.option("checkpointLocation", self._checkpoint(stage)).start()


def validate_delay(delay_s: int) -> None:
    if delay_s < 0:
        raise ValueError(f"the allowed delay must not be negative: {delay_s}")


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a name for the current micro-batch that is stable on replay and unique across streams."""
    return f"{stream_id(batch_df.sparkSession)}-{batch_id}"
