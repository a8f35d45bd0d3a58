"""Advance event time when a stream is idle, and stop future-dated records from advancing it.

Spark's watermark only advances with new data, so the last windows before an idle period or the end of input
would never close. Each stage with a clock therefore reads a small heartbeat source alongside its records. Each
file in that source is a *tick*: a row containing only a timestamp.
"""

from __future__ import annotations

import json
import uuid
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    greatest,
    isnotnull,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyline.storage import Location, NewLocation

# Seconds from the epoch to the year 10000: an upper bound for any event time or delay.
MAX_TIMESTAMP_S = 253_402_300_800

_RETAINED_TICKS = 10


class EventTimeClock:
    """Tracks and advances event time for the stage with the given checkpoint folder.

    While a ``live`` source is idle, the clock advances by the elapsed processing time. With ``wall_clock``, it is
    instead set to the current processing time whenever the stage has consumed all available input.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, *, live: bool, wall_clock: bool
    ) -> None:
        self.wall_clock = wall_clock
        self._spark, self._live = spark, live
        self._checkpoint = Location(spark, checkpoint)
        self._tick_folder = self._checkpoint / "ticks"
        self._own_ticks: deque[NewLocation] = deque()
        self._last_began_ms: int | None = None

    def attach(
        self,
        records: DataFrame,
        event_time: Column | str,
        progress: Column | None = None,
        origin_s: int = 0,
    ) -> DataFrame:
        """Add the ``clock``, ``progress`` and ``tick`` columns, and union the records with the tick stream.

        ``clock`` is the record's event time, and ``progress`` is the time it advances the clock to. By default,
        ``progress`` is capped at ``received_at``; a null or future value does not advance the clock. Watermarks
        cannot be negative, so both columns are relative to ``origin_s``, and earlier times are clamped to it.
        """

        def to_clock_time(ts: Column | str) -> Column:
            micros = least(
                greatest(unix_micros(ts), lit(origin_s * 10**6)),
                lit(MAX_TIMESTAMP_S * 10**6),
            )
            return timestamp_micros(micros - origin_s * 10**6)

        self._tick_folder.make_folder()
        if progress is None:
            arrival_time = (
                "received_at" if "received_at" in records.columns else event_time
            )
            progress = when(isnotnull(event_time), least(event_time, arrival_time))
        progress = when(progress <= current_timestamp(), progress)
        clock_columns = {
            "clock": to_clock_time(event_time),
            "progress": to_clock_time(progress),
            "tick": lit(False),
        }
        ticks = self._spark.readStream.text(self._tick_folder.path)
        ticks = ticks.selectExpr(
            "timestamp_millis(bigint(value)) AS clock",
            "clock AS progress",
            "true AS tick",
        )
        return records.withColumns(clock_columns).unionByName(
            ticks, allowMissingColumns=True
        )

    def tick(self, time_ms: int) -> None:
        """Advance the clock to at least ``time_ms``. Each tick writes a new file, which forces a micro-batch."""
        self._own_ticks.append(
            NewLocation(self._spark, f"{self._tick_folder.path}/{uuid.uuid4().hex}")
        )
        self._own_ticks[-1].create_text(f"{time_ms}\n")
        if len(self._own_ticks) > _RETAINED_TICKS:
            self._own_ticks.popleft().discard()

    def mark_end(self) -> None:
        self.tick(3 * MAX_TIMESTAMP_S * 1000)

    def keep_moving(self, batch_id: int, clock_ms: int, is_quiet: bool) -> None:
        """In live mode, write the tick that triggers the next micro-batch. ``clock_ms`` is this batch's event time."""
        if not self._live:
            return
        batch_start_ms = self.began_ms(batch_id)
        if is_quiet and self.wall_clock:
            clock_ms = batch_start_ms
        elif is_quiet and clock_ms:
            clock_ms += batch_start_ms - (self._last_began_ms or batch_start_ms)
        self._last_began_ms = batch_start_ms
        self.tick(clock_ms)

    def has_ended(self, batch_id: int) -> bool:
        """Return whether all windows are closed by this micro-batch or an earlier one."""
        return self.watermark_ms(batch_id) > MAX_TIMESTAMP_S * 1000

    def watermark_ms(self, batch_id: int) -> int:
        """Return the batch's watermark. Windows ending at or before it close, and later batches drop their rows."""
        return self._planned(batch_id)["batchWatermarkMs"] if batch_id >= 0 else 0

    def began_ms(self, batch_id: int) -> int:
        return self._planned(batch_id)["batchTimestampMs"]

    def _planned(self, batch_id: int) -> dict:
        """Read the batch's offset log metadata. Spark writes it before the batch runs, so it is stable on replay."""
        return json.loads(
            (self._checkpoint / f"offsets/{batch_id}").read_text().splitlines()[1]
        )
