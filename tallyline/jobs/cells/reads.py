"""Read jobs for versioned cell tables. Column and time filters are pushed down to the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, expr, size, struct, when

from tallyline.jobs import job
from tallyline.operators.cells import (
    CELL_KEY,
    VERSION_ORDER,
    CellColumn,
    TimeSlices,
    cell_column_filter,
    get_latest_versions,
)
from tallyline.operators.disorder import CANDIDATE_DELAYS_S, profile_lateness
from tallyline.sinks.tables import AppendTable
from tallyline.sources.tables import ORDER_CELLS
from tallyline.streaming.clock import MAX_TIMESTAMP_S
from tallyline.streaming.closing import WatermarkBatch, Windowing, WindowStage
from tallyline.streaming.run import InputEndedError, StreamRun

# The columns that store order fields.
ORDER_COLUMNS = ("cf1:name", "cf2:amount", "cf3:groupId")
SLICE_MS = 2000


@job(cells=ORDER_CELLS)
def scan_time_range(
    cells: DataFrame,
    start_ms: int,
    end_ms: int,
    *,
    columns: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    """Return the latest version of each cell between ``start_ms`` (inclusive) and ``end_ms`` (exclusive)."""
    in_range = cells.where(cell_column_filter(columns)).where(
        f"ts_ms >= {start_ms} AND ts_ms < {end_ms}"
    )
    return get_latest_versions(in_range).select(*CELL_KEY, "ts_ms", "cell_value")


@job(cells=ORDER_CELLS)
def rows_as_of(
    cells: DataFrame,
    before_ms: int,
    *,
    columns: Sequence[str] = ORDER_COLUMNS,
    names: Sequence[str] = (),
) -> DataFrame:
    """Build a snapshot with one row per row key from the versions written before ``before_ms``.

    Each column's latest value is aliased to the matching entry of ``names``, by default
    ``family_qualifier``. The ``cells`` output column counts the columns that have a version.
    """
    parsed_columns = [CellColumn.parse(column) for column in columns]
    names = names or ["_".join(column) for column in parsed_columns]
    if len(names) != len(columns):
        raise ValueError(f"{len(columns)} columns need as many names, not {len(names)}")
    version = struct(*VERSION_ORDER, "cell_value")
    latest_versions = array(
        *(F.max(when(column.matches(), version)) for column in parsed_columns)
    )
    rows = (
        cells.where(cell_column_filter(columns) & (col("ts_ms") < before_ms))
        .groupBy("row_key")
        .agg(latest_versions.alias("newest"), F.max("ts_ms").alias("last_ts_ms"))
    )
    values = (
        expr(f"newest[{index}].cell_value").alias(name)
        for index, name in enumerate(names)
    )
    return rows.select(
        "row_key", *values, size(array_compact("newest")).alias("cells"), "last_ts_ms"
    )


@job(cells=ORDER_CELLS)
def change_feed(
    cells: DataFrame,
    run: StreamRun,
    cutoff_ms: int,
    *,
    start_ms: int = 0,
    slice_ms: int = SLICE_MS,
    columns: Sequence[str] = ORDER_COLUMNS,
    delay_s: int = 3600,
    wall_clock: bool = True,
) -> AppendTable:
    """Append the latest version of each cell per time slice to the ``changes`` table.

    Slice 0 is the backfill up to ``cutoff_ms``, written immediately from one scan of the existing data. Each later
    slice is written once, in full, ``delay_s`` after it ends, as measured by the latest write timestamp or, with
    ``wall_clock``, by wall-clock time. Versions that arrive after their slice was written go to ``late_rows``.
    """
    slices = TimeSlices(start_ms, cutoff_ms, slice_ms)
    selected_cells = cells.where(cell_column_filter(columns))
    changes = run.append_table(
        "changes",
        "slice_no bigint, row_key string, family string, qualifier string, ts_ms bigint, cell_value string",
    )
    incremental_cells = selected_cells.where(f"ts_ms >= {cutoff_ms}")
    stage = WindowStage(
        run,
        "slices",
        incremental_cells,
        version_timestamp(),
        delay_s,
        wall_clock=wall_clock,
    )

    def process_backfill_batch(versions: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            changes.append(slices.assign(get_latest_versions(versions)), "backfill")
        elif not versions.isEmpty():
            if stage.has_ended():
                raise InputEndedError(run.folder)
            stage.set_aside(versions, f"backfill-{batch_id}")

    def append_closed_slices(watermark_batch: WatermarkBatch) -> None:
        if watermark_batch.has_results:
            changes.append(
                watermark_batch.results.select("slice_no", *CELL_KEY, "newest.*"),
                watermark_batch.batch,
            )

    backfill_cells = selected_cells.where(
        f"ts_ms >= {start_ms} AND ts_ms < {cutoff_ms}"
    )
    run.each_batch(
        "backfill", backfill_cells, process_backfill_batch, whole_first_batch=True
    )
    keys = [slices.number().alias("slice_no"), *CELL_KEY]
    latest_version = F.max(struct(*VERSION_ORDER, "cell_value")).alias("newest")
    stage.start(
        Windowing.tumbling(slice_ms, cutoff_ms),
        keys,
        [latest_version],
        append_closed_slices,
    )
    return changes


def version_timestamp() -> Column:
    """Convert a version's ``ts_ms`` to a timestamp, clamped to the range of the stream clock."""
    return expr(
        f"timestamp_millis(least(greatest(ts_ms, 0), {MAX_TIMESTAMP_S * 1000}))"
    )


@job(cells=ORDER_CELLS)
def profile_cell_disorder(
    cells: DataFrame, *, delays_s: Sequence[int] = CANDIDATE_DELAYS_S
) -> DataFrame:
    """Count the versions whose lateness exceeds each candidate delay, to tune a change feed's watermark.

    Timestamps are compared in whole seconds. Versions with a negative timestamp belong to no slice and are excluded.
    """
    return profile_lateness(cells.where("ts_ms >= 0"), expr("ts_ms div 1000"), delays_s)
