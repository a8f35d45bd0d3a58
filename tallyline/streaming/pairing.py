"""Match pairs of streaming records by key, with an event-time timeout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis, unix_seconds, when

from tallyline.plans.lineage import cached
from tallyline.streaming.firsts import first_record_per_kind
from tallyline.streaming.run import BatchHandler, StreamRun


def on_paired_or_timed_out(
    run: StreamRun,
    records: DataFrame,
    handler: BatchHandler,
    *,
    key: str,
    time: Column | str,
    opener: Column,
    closer: Column,
    deadline: Column,
    delay_s: int,
    stage: str = "pairs",
) -> None:
    """Match each key's first ``opener`` with its first ``closer``, regardless of arrival order.

    Both are structs that are null in rows of the other kind. ``handler`` receives rows with the key,
    ``opener``, ``closer`` and ``is_correction``. Each opener is emitted once: when it is matched, or with
    a null closer once the ``EventTimeClock`` on ``time`` is more than ``delay_s`` past its ``deadline``.
    If the closer arrives after the timeout, the pair is emitted as a correction.
    """
    delay_s = run.allowed_delay_s(delay_s)
    clock = run.clock(stage)
    with_clock = clock.attach(records, time)
    kinds = {"opener": when(~col("tick"), opener), "closer": when(~col("tick"), closer)}
    updates = first_record_per_kind(
        with_clock, [key], kinds, F.max("progress").alias("progress")
    )
    pending_table = run.keyed_table(
        f"state/{stage}_waiting", updates.select(key, "opener", "closer").schema, [key]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn("progress", unix_millis("progress"))
        ) as changes:
            clock_ms, n_updated_keys = changes.selectExpr(
                "nvl(max(progress), 0)", f"count({key})"
            ).first()
            is_timed_out = (
                unix_seconds(deadline) < clock_ms // 1000 - delay_s
                if clock_ms
                else lit(False)
            )
            new_records = changes.where(
                "opener IS NOT NULL AND (opener_is_new OR closer_is_new)"
            )
            pairs = (
                pending_table.read(before=batch_id)
                .selectExpr(key, "opener AS waiting_opener")
                .join(new_records, key, "full")
                .selectExpr(
                    key,
                    "coalesce(opener, waiting_opener) AS opener",
                    "closer",
                    "waiting_opener IS NULL AND NOT opener_is_new AS is_correction",
                )
            )
            is_resolved = col("closer").isNotNull() | is_timed_out
            if n_updated_keys or not pairs.where(is_resolved).isEmpty():
                handler(pairs.where(is_resolved), batch_id)
                pending_table.replace(pairs.where(~is_resolved), batch_id)
        clock.keep_moving(batch_id, clock_ms, is_quiet=not n_updated_keys)

    run.each_batch(stage, updates, process_batch, output_mode="update")
