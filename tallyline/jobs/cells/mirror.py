"""Replicate a live cell table by reading each time slice once, when the stream clock reaches its end."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    try_add,
    try_multiply,
    when,
)

from tallyline.jobs import job
from tallyline.jobs.cells.reads import ORDER_COLUMNS, SLICE_MS, version_timestamp
from tallyline.operators.cells import (
    CELL_KEY,
    CellColumn,
    TimeSlices,
    cell_column_filter,
    get_latest_versions,
)
from tallyline.operators.ordered import with_running_aggregates
from tallyline.plans.lineage import ScratchSpace
from tallyline.sinks.cell_table import CellTable
from tallyline.sinks.tables import AppendTable
from tallyline.sources.literals import literal_table
from tallyline.sources.tables import ORDER_CELLS
from tallyline.streaming.clock import MAX_TIMESTAMP_S
from tallyline.streaming.run import Mode, StreamRun, batch_name

_STAGE = "mirror"
_MAX_TIMESTAMP_MS = 2**63 - 1
_BATCH_SUMMARY_EXPRS = (
    "count(seq)",
    "nvl(max(ts_ms), 0)",
    "nvl(unix_millis(max(clock) FILTER (WHERE tick)), 0)",
)


@dataclass(frozen=True)
class MirrorResult:
    """The mirrored ``cells`` and the ``missed`` writes that arrived after their slice was read."""

    cells: CellTable
    missed: AppendTable
    slices: TimeSlices

    def read(self) -> DataFrame:
        """Return each written cell's mirrored version, its missed write count, and whether it is stale."""
        missed_df = get_latest_versions(self.missed.read(), count("*").alias("writes"))
        missed_df = missed_df.selectExpr(
            *CELL_KEY, "struct(ts_ms, seq, cell_value, writes) AS missed"
        )
        has_changed = "missed.seq > seq AND NOT missed.cell_value <=> cell_value"
        is_stale = f"missed IS NOT NULL AND (ts_ms IS NULL OR missed.ts_ms > ts_ms OR missed.ts_ms = ts_ms AND {has_changed})"
        report_cols = {
            "read_at_ms": _slice_read_time_ms(self.slices),
            "missed_writes": expr("nvl(missed.writes, 0)"),
            "stale": expr(is_stale),
        }
        joined_df = self.cells.read().join(missed_df, list(CELL_KEY), "full")
        return joined_df.withColumns(report_cols).select(
            *CELL_KEY, "ts_ms", "cell_value", *report_cols
        )


@job(cells=ORDER_CELLS)
def mirror_cells(
    cells: DataFrame,
    run: StreamRun,
    target: str,
    cutoff_ms: int,
    *,
    start_ms: int = 0,
    slice_ms: int = SLICE_MS,
    columns: Sequence[str] = ORDER_COLUMNS,
) -> MirrorResult:
    """Upsert the backfill, then each time slice as it closes, into a target cell table.

    A write's arrival time is the running maximum timestamp in ``seq`` order. Each slice is read at its end, and
    the backfill one slice after ``cutoff_ms``. In live mode, wall-clock time also closes slices. Writes that
    arrive after their slice is read are appended to the ``missed_writes`` table.
    """
    slices = TimeSlices(start_ms, cutoff_ms, slice_ms)
    column_filter = cell_column_filter(columns)
    target_table = CellTable(
        run.spark,
        target,
        sorted({CellColumn.parse(column).family for column in columns}),
        columns,
    )
    missed_table = run.append_table("missed_writes", cells.schema)
    pending_state = run.keyed_table("state/unread", cells.schema, ["seq"])
    clock_state = run.keyed_table("state/clock", "now_ms bigint", [])
    clock = run.clock(_STAGE, wall_clock=run.mode is Mode.LIVE)

    def upsert_closed_slices(
        writes_df: DataFrame, batch_id: int, from_ms: int, to_ms: int
    ) -> None:
        read_at = _slice_read_time_ms(slices)
        is_missed = (greatest("arrived_ms", lit(from_ms)) >= read_at).eqNullSafe(True)
        is_due = (col("ts_ms") < cutoff_ms) | (
            coalesce(read_at, lit(_MAX_TIMESTAMP_MS)) <= to_ms
        )
        with ScratchSpace(run.spark) as scratch:
            writes_df = writes_df.selectExpr(*cells.columns, "ts_ms AS arrived_ms")
            writes_df = with_running_aggregates(
                writes_df, [], ["seq"], {"arrived_ms": F.max}, scratch=scratch
            )
            writes_df = scratch.materialize(
                writes_df.where(column_filter & (col("ts_ms") >= start_ms))
            )
            missed_table.append(writes_df.where(is_missed), batch_id)
            on_time_df = (
                writes_df.where(~is_missed)
                .drop("arrived_ms")
                .unionByName(pending_state.read(batch_id))
            )
            target_table.upsert(
                get_latest_versions(on_time_df.where(is_due)),
                batch_name(writes_df, batch_id),
            )
            pending_state.replace(on_time_df.where(~is_due), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_writes, max_ts_ms, tick_ms = batch_df.selectExpr(
            *_BATCH_SUMMARY_EXPRS
        ).first()
        has_ended = tick_ms > MAX_TIMESTAMP_S * 1000
        from_ms = max(
            [
                0 if has_ended else tick_ms,
                *(row.now_ms for row in clock_state.read(batch_id).collect()),
            ]
        )
        now_ms = max(from_ms, max_ts_ms)
        if n_writes or not pending_state.read(batch_id).isEmpty():
            upsert_closed_slices(
                batch_df.where("NOT tick"),
                batch_id,
                from_ms,
                _MAX_TIMESTAMP_MS if has_ended else now_ms,
            )
        clock_state.replace(
            literal_table(run.spark, [(now_ms,)], clock_state.schema), batch_id
        )
        clock.keep_moving(batch_id, 0, is_quiet=not n_writes)

    run.each_batch(_STAGE, clock.attach(cells, version_timestamp()), process_batch)
    return MirrorResult(target_table, missed_table, slices)


def _slice_read_time_ms(slices: TimeSlices) -> Column:
    """Return the read time of the slice containing ``ts_ms``, or null on overflow."""
    n_slices = when(col("ts_ms").isNotNull(), greatest(slices.number(), lit(1)))
    return try_add(lit(slices.cutoff_ms), try_multiply(n_slices, lit(slices.length_ms)))
