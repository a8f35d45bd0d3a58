"""Parse and aggregate orders stored in a cell table as ``name,channel,amount,group`` values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, unix_millis

from tallyline.functions.numbers import combine_money, split_money
from tallyline.jobs import job
from tallyline.jobs.cells.reads import ORDER_COLUMNS, SLICE_MS
from tallyline.jobs.cells.writes import COLUMN_FAMILIES
from tallyline.operators.cells import (
    CELL_KEY,
    VERSION_ORDER,
    CellColumn,
    TimeSlices,
    cell_column_filter,
)
from tallyline.operators.keyed import last_per_key
from tallyline.plans.lineage import cached
from tallyline.sinks.cell_table import CellTable
from tallyline.sinks.tables import AppendTable, KeyedTable
from tallyline.sources.records import CELL_ORDER_FORMAT, get_rejected_records, valid
from tallyline.sources.tables import ORDER_CELLS
from tallyline.streaming.loading import LoadedRecords, load_records
from tallyline.streaming.run import StreamRun, batch_name
from tallyline.streaming.totals import on_running_totals

_GROUP_TOTALS_SCHEMA = "group_id int, order_count bigint, total double, cents double, rest double, updated_at timestamp"


@job(cells=ORDER_CELLS)
def load_order_history(
    cells: DataFrame,
    run: StreamRun,
    *,
    columns: Sequence[str] = ORDER_COLUMNS,
    strict: bool = False,
) -> LoadedRecords:
    """Parse every version of the order cells into the ``orders`` table.

    Invalid values are quarantined with their cell and a rejection reason, or fail the job in strict mode.
    """
    output_cols = ["seq", "row_key", "ts_ms", "customer_name", "amount", "group_id"]
    order_cells_df = cells.where(cell_column_filter(columns))
    return load_records(
        run,
        "orders",
        order_cells_df,
        CELL_ORDER_FORMAT,
        output_cols,
        strict,
        text="cell_value",
    )


@job(cells=ORDER_CELLS)
def running_order_totals(
    cells: DataFrame, run: StreamRun, *, columns: Sequence[str] = ORDER_COLUMNS
) -> AppendTable:
    """Append each order's running group total and the customer name from the group's first order to ``totals``."""
    totals_table = run.append_table(
        "totals", "seq bigint, group_id int, first_name string, running_total double"
    )
    orders_df = _to_signed_orders(cells.where(cell_column_filter(columns)))
    orders_df = orders_df.selectExpr(
        "seq", "group_id", "struct(seq, customer_name) AS first_order", "cents", "rest"
    )

    def write_batch(totals_df: DataFrame, batch_id: int) -> None:
        output_cols = {
            "first_name": col("first_order.customer_name"),
            "running_total": _total_amount(),
        }
        totals_table.append(totals_df.withColumns(output_cols), batch_id)

    aggregations = {"first_order": F.min, "cents": F.sum, "rest": F.sum}
    on_running_totals(
        run, orders_df, write_batch, keys=["group_id"], folds=aggregations
    )
    return totals_table


@job(cells=ORDER_CELLS)
def keep_current_totals(
    cells: DataFrame, run: StreamRun, *, columns: Sequence[str] = ORDER_COLUMNS
) -> KeyedTable:
    """Maintain the count and total amount of current orders per group in the ``totals`` table.

    Overwriting a cell retracts its previous order. Groups with no remaining orders are deleted.
    """
    return _maintain_latest_totals(
        run, cells.where(cell_column_filter(columns)), CELL_KEY
    )


@job(cells=ORDER_CELLS)
def copy_group_totals(
    cells: DataFrame,
    run: StreamRun,
    target: str,
    cutoff_ms: int,
    *,
    start_ms: int = 0,
    slice_ms: int = SLICE_MS,
    columns: Sequence[str] = ORDER_COLUMNS,
    target_column: str = "cf2:result",
    families: Sequence[str] = COLUMN_FAMILIES,
    strict: bool = False,
) -> CellTable:
    """Upsert each group's running order total into a target cell table, keyed by group.

    The backfill up to ``cutoff_ms`` and each later slice contribute their latest version of every cell.
    Late-arriving versions still correct their slice, and groups with no remaining orders get a null
    value. Every invalid version, even a superseded one, is written once to the ``quarantine`` table
    with a rejection reason, or fails the job in strict mode.
    """
    sliced_df = TimeSlices(start_ms, cutoff_ms, slice_ms).assign(
        cells.where(cell_column_filter(columns))
    )
    target_table = CellTable(run.spark, target, families, [target_column])
    quarantine = run.append_table(
        "quarantine", f"slice_no bigint, {ORDER_CELLS.schema}, reason string"
    )
    family, qualifier = CellColumn.parse(target_column)

    def write_batch(batch_df: DataFrame, totals_df: DataFrame, batch_id: int) -> None:
        quarantine.append(
            get_rejected_records(
                CELL_ORDER_FORMAT.parse(batch_df, "cell_value", strict=strict)
            ),
            batch_id,
        )
        output_cols = {
            "seq": lit(batch_id),
            "row_key": col("group_id").cast("string"),
            "family": lit(family),
            "qualifier": lit(qualifier),
            "ts_ms": unix_millis("updated_at"),
            "cell_value": expr("if(order_count > 0, string(total), NULL)"),
        }
        target_table.upsert(
            totals_df.withColumns(output_cols), batch_name(totals_df, batch_id)
        )

    _maintain_latest_totals(
        run, sliced_df, ("slice_no", *CELL_KEY), write_batch, rising="slice_no"
    )
    return target_table


def _maintain_latest_totals(
    run: StreamRun,
    versions_df: DataFrame,
    key_cols: Sequence[str],
    on_batch: Callable[[DataFrame, DataFrame, int], None] | None = None,
    rising: str | None = None,
) -> KeyedTable:
    """Incrementally maintain group totals over the latest version of each key.

    For each key in a micro-batch, the previous order is retracted and the latest one is added.
    ``on_batch`` receives the incoming versions, the updated totals and the batch id.
    """
    latest_state = run.keyed_table(
        "state/newest", versions_df.schema, key_cols, rising=rising
    )
    totals_table = run.keyed_table(
        "totals", _GROUP_TOTALS_SCHEMA, ["group_id"], keep=col("order_count") > 0
    )
    aggregations = {
        "order_count": F.sum,
        "cents": F.sum,
        "rest": F.sum,
        "updated_at": F.max,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = latest_state.lookup(batch_df, batch_id).selectExpr(
            "*", "cell_value AS stored_value"
        )
        candidates_df = batch_df.unionByName(previous_df, allowMissingColumns=True)
        with cached(
            last_per_key(
                candidates_df,
                key_cols,
                VERSION_ORDER,
                F.max("stored_value").alias("replaced"),
            )
        ) as latest_df:
            replaced_df = latest_df.where("replaced IS NOT NULL").selectExpr(
                "seq", "replaced AS cell_value"
            )
            deltas_df = (
                _to_signed_orders(latest_df)
                .union(_to_signed_orders(replaced_df, sign=-1))
                .withColumn("updated_at", current_timestamp())
            )
            with cached(
                totals_table.folded(
                    deltas_df, aggregations, before=batch_id
                ).withColumn("total", _total_amount())
            ) as updated_df:
                if on_batch:
                    on_batch(batch_df, updated_df, batch_id)
                totals_table.upsert(updated_df, batch_id)
                latest_state.upsert(latest_df, batch_id)

    run.each_batch("totals", versions_df, process_batch)
    return totals_table


def _to_signed_orders(versions_df: DataFrame, sign: int = 1) -> DataFrame:
    """Return valid orders with additive count and amount columns. A negative ``sign`` produces retractions."""
    cents, remainder = split_money(col("amount") * sign)
    orders_df = valid(
        CELL_ORDER_FORMAT.parse(versions_df.select("seq", "cell_value"), "cell_value")
    )
    return orders_df.withColumns(
        {"order_count": lit(sign), "cents": cents, "rest": remainder}
    )


def _total_amount() -> Column:
    return combine_money(col("cents"), col("rest"))
