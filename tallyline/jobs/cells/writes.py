"""Bulk load, upsert and compaction jobs for cell tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from tallyline.functions.times import format_utc_timestamp
from tallyline.jobs import job
from tallyline.operators.cells import (
    CELL_KEY,
    get_latest_versions,
    to_cells,
    to_latest_cells,
)
from tallyline.sinks.cell_table import CellTable
from tallyline.sources.records import get_rejected_records
from tallyline.sources.tables import (
    INFERRED_SCHEMA_TABLE,
    ORDER_CELLS,
    RIDE_EVENTS,
    RIDE_FARES,
)
from tallyline.storage import Location
from tallyline.streaming.run import StreamRun, batch_name

COLUMN_FAMILIES = ("cf1", "cf2", "cf3")


@job(fares=RIDE_FARES)
def load_fare_cells(
    fares: DataFrame,
    target: str,
    load_name: str,
    *,
    fields: Sequence[str] = ("taxi_id", "driver_id", "payment_type", "start_time"),
    columns: Sequence[str] = ("cf1:taxi", "cf1:driver", "cf2:payment", "cf3:start"),
    families: Sequence[str] = COLUMN_FAMILIES,
) -> CellTable:
    """Bulk-load fares into a cell table keyed by ride ID, mapping ``fields`` to ``columns`` by position.

    The load is idempotent: it adds nothing if the table already contains ``load_name``.
    """
    column_to_field = dict(zip(columns, fields, strict=True))
    table = CellTable(fares.sparkSession, target, families, columns)
    formatted_fares = fares.withColumn("start_time", format_utc_timestamp("start_time"))
    table.upsert(
        to_cells(formatted_fares, "ride_id", "received_at", column_to_field), load_name
    )
    return table


@job(records=INFERRED_SCHEMA_TABLE)
def upsert_cells(
    records: DataFrame,
    run: StreamRun,
    target: str,
    row_key: str,
    fields: Sequence[str],
    columns: Sequence[str],
    *,
    families: Sequence[str] = (),
    written_at: str = "received_at",
) -> CellTable:
    """Upsert the latest field values from any record stream into a cell table, keyed by ``row_key``.

    ``row_key`` and ``fields`` are SQL expressions. Fields map to the ``family:qualifier`` columns by position
    and are stored as strings, with timestamps in UTC; extra fields are dropped. Writes are ordered by
    ``written_at``, with ``seq`` as the tiebreaker if present. Null fields are skipped, so the cell keeps its
    previous value. Records with a null row key or timestamp go to the ``quarantine`` table. ``families`` is
    only required if the target does not exist yet.
    """
    if not 0 < len(columns) <= len(fields) or len(set(columns)) < len(columns):
        raise ValueError(
            f"need from 1 to {len(fields)} different columns, one for each field, not {list(columns)}"
        )
    column_to_field = {column: f"field_{index}" for index, column in enumerate(columns)}
    value_cols = [
        _field_to_string(records, field).alias(name)
        for field, name in zip(fields, column_to_field.values())
    ]
    tiebreaker = col("seq") if "seq" in records.columns else lit(0)
    metadata_cols = (
        expr(row_key).alias("row_key"),
        col(written_at).alias("written_at"),
        tiebreaker.alias("seq"),
    )
    reject_reason = when(expr(row_key).isNull(), "row_key").when(
        isnull(written_at), written_at
    )
    table = CellTable(run.spark, target, families, columns)
    quarantine = run.append_table(
        "quarantine", records.withColumn("reason", reject_reason).schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(
            get_rejected_records(batch_df.withColumn("reason", reject_reason)), batch_id
        )
        updates = batch_df.where(reject_reason.isNull()).select(
            *metadata_cols, *value_cols
        )
        table.upsert(
            to_latest_cells(updates, "row_key", "written_at", column_to_field),
            batch_name(batch_df, batch_id),
        )

    run.each_batch("cells", records, upsert_batch)
    return table


@job(events=RIDE_EVENTS)
def upsert_ride_cells(
    events: DataFrame,
    run: StreamRun,
    target: str,
    *,
    families: Sequence[str] = COLUMN_FAMILIES,
) -> CellTable:
    """Upsert each ride's last received status, driver and passenger count into a cell table."""
    fields = ("if(is_start, 'START', 'END')", "driver_id", "passenger_cnt")
    columns = ("cf1:status", "cf1:driver", "cf2:passengers")
    return upsert_cells(
        events, run, target, "ride_id", fields, columns, families=families
    )


@job(cells=ORDER_CELLS)
def compact_cells(cells: DataFrame, output: str) -> DataFrame:
    """Atomically write the latest version of each cell to a new table."""
    latest_versions = get_latest_versions(
        cells, (count("*") - 1).alias("versions_dropped")
    )
    compacted = latest_versions.select(
        *CELL_KEY, "seq", "ts_ms", "cell_value", "versions_dropped"
    )
    with Location(cells.sparkSession, output).draft() as staging:
        compacted.write.parquet(staging.path)
    return cells.sparkSession.read.schema(compacted.schema).parquet(output)


def _field_to_string(records: DataFrame, field: str) -> Column:
    ((_, data_type),) = records.selectExpr(field).dtypes
    return (
        format_utc_timestamp(expr(field))
        if data_type == "timestamp"
        else expr(field).cast("string")
    )
