"""Queries that run the cell jobs with standard settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.times import utc_date
from tallyline.jobs.cells.mirror import mirror_cells
from tallyline.jobs.cells.orders import (
    copy_group_totals,
    keep_current_totals,
    load_order_history,
    running_order_totals,
)
from tallyline.jobs.cells.reads import (
    change_feed,
    profile_cell_disorder,
    rows_as_of,
    scan_time_range,
)
from tallyline.jobs.cells.writes import (
    COLUMN_FAMILIES,
    compact_cells,
    load_fare_cells,
    upsert_cells,
    upsert_ride_cells,
)
from tallyline.operators.cells import CELL_KEY
from tallyline.plans.lineage import new_scratch_path
from tallyline.sources.tables import ORDER_CELLS, RIDE_EVENTS, RIDE_FARES
from tallyline.streaming.run import StreamRun

# Timestamps on 2024-03-04 UTC: scan range 00:10 to 00:20, backfill cutoff 00:20:01, snapshot at 00:45.
SCAN_RANGE_MS = (1_709_511_000_000, 1_709_511_600_000)
BACKFILL_CUTOFF_MS = 1_709_511_601_000
AS_OF_MS = 1_709_513_100_000


def job_cell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's running order total, read back from the target cell table."""
    run = StreamRun.once(spark, "cell-totals")
    target = copy_group_totals(
        ORDER_CELLS.stream_in(spark, data_dir),
        run,
        run.path("target"),
        BACKFILL_CUTOFF_MS,
    )
    return (
        target.read()
        .where("cell_value IS NOT NULL")
        .selectExpr(*CELL_KEY, "double(cell_value) AS total")
    )


def ingest_cell_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid version of the order cells into a typed order record."""
    return load_order_history(
        ORDER_CELLS.stream_in(spark, data_dir), StreamRun.once(spark, "order-history")
    ).read()


def running_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running group total after each order, with the customer name from the group's first order."""
    return running_order_totals(
        ORDER_CELLS.stream_in(spark, data_dir), StreamRun.once(spark, "group-totals")
    ).read()


def stream_current_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final count and total amount of current orders per group."""
    totals = keep_current_totals(
        ORDER_CELLS.stream_in(spark, data_dir), StreamRun.once(spark, "current-totals")
    )
    return totals.read().select("group_id", "order_count", "total")


def cells_time_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order cell within a ten-minute time range."""
    return scan_time_range(ORDER_CELLS.read_in(spark, data_dir), *SCAN_RANGE_MS)


def cells_incremental_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of the order cells: a backfill followed by two-second slices."""
    run = StreamRun.once(spark, "change-feed")
    return change_feed(
        ORDER_CELLS.stream_in(spark, data_dir), run, BACKFILL_CUTOFF_MS
    ).read()


def cell_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cell versions that a live change feed could miss, for delays from zero to one hour."""
    return profile_cell_disorder(ORDER_CELLS.read_in(spark, data_dir))


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot a point-in-time snapshot of the order cells into rows."""
    column_names = ("name_cell", "amount_cell", "group_cell")
    return rows_as_of(
        ORDER_CELLS.read_in(spark, data_dir), AS_OF_MS, names=column_names
    )


def cells_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each cell and the number of versions it supersedes."""
    return compact_cells(
        ORDER_CELLS.read_in(spark, data_dir), new_scratch_path(spark, "compacted-cells")
    )


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fares into a cell table and return all cell versions."""
    fares_df = RIDE_FARES.read_in(spark, data_dir)
    return load_fare_cells(
        fares_df, new_scratch_path(spark, "fare-cells"), load_name="fares"
    ).versions.read()


def cells_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ride event stream into a cell table and return its current cells."""
    run = StreamRun.once(spark, "ride-cells")
    return (
        upsert_ride_cells(
            RIDE_EVENTS.stream_in(spark, data_dir), run, run.path("target")
        )
        .read()
        .drop("seq")
    )


def job_cell_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event and fare feeds into one table keyed by driver and day, and return its current cells."""
    target, row_key = (
        StreamRun.once(spark, "driver-days").path("cells"),
        "concat(driver_id, '#', day)",
    )
    for feed, fields, columns in (
        (
            RIDE_EVENTS,
            ("taxi_id", "ride_id", "passenger_cnt"),
            ("cf1:taxi", "cf1:ride"),
        ),
        (RIDE_FARES, ("payment_type", "start_time"), ("cf2:payment", "cf3:start")),
    ):
        records_df = feed.stream_in(spark, data_dir).withColumn(
            "day", utc_date("start_time")
        )
        run = StreamRun.once(spark, f"{feed.name}-cells")
        table = upsert_cells(
            records_df, run, target, row_key, fields, columns, families=COLUMN_FAMILIES
        )
    return table.read().drop("seq")


def job_cell_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the order cells, reading each slice once, and return them with a staleness flag."""
    run = StreamRun.once(spark, "cell-mirror")
    return mirror_cells(
        ORDER_CELLS.stream_in(spark, data_dir),
        run,
        run.path("mirror"),
        BACKFILL_CUTOFF_MS,
    ).read()
