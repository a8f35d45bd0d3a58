"""Jobs that incrementally ingest daily order files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyline.functions.numbers import money_sum
from tallyline.jobs import job
from tallyline.plans.lineage import cached
from tallyline.sinks.tables import KeyedTable
from tallyline.sources.records import ORDER_FORMAT, get_rejected_records, valid
from tallyline.sources.tables import ORDER_LINES
from tallyline.sources.text import TEXT_FILES
from tallyline.streaming.loading import LoadedRecords, load_records
from tallyline.streaming.run import StreamRun

_SPEND_SCHEMA = (
    "customer_name string, order_count bigint, total double, file_count bigint"
)


@job(lines=ORDER_LINES)
def load_orders(
    lines: DataFrame, run: StreamRun, *, strict: bool = False
) -> LoadedRecords:
    """Validate order lines and load them into the ``orders`` table.

    Invalid lines are quarantined with a reason, or fail the job in strict mode.
    """
    return load_records(
        run, "orders", lines, ORDER_FORMAT, ["seq", *ORDER_FORMAT.names], strict
    )


@job(lines=TEXT_FILES)
def keep_customer_spend(lines: DataFrame, run: StreamRun) -> KeyedTable:
    """Upsert each customer's cumulative order count, spend and file count into the ``spend`` table.

    Each run reads only new data. Order files must be complete on arrival. A file redelivered with
    the same ``file_name`` (its path relative to the input directory) is skipped.
    """
    spend = run.keyed_table("spend", _SPEND_SCHEMA, ["customer_name"])
    loaded_files = run.keyed_table("loaded_files", "file_name string", ["file_name"])
    quarantine = run.append_table(
        "quarantine", "file_name string, line string, reason string"
    )
    aggregations = {"order_count": F.sum, "total": money_sum, "file_count": F.sum}

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = batch_df.join(
            loaded_files.read(before=batch_id), "file_name", "left_anti"
        )
        with cached(ORDER_FORMAT.parse(new_lines)) as parsed_df:
            quarantine.append(get_rejected_records(parsed_df), batch_id)
            file_totals = (
                valid(parsed_df)
                .groupBy("customer_name", "file_name")
                .agg(
                    count("*").alias("order_count"),
                    money_sum("price").alias("total"),
                    lit(1).alias("file_count"),
                )
            )
            spend.upsert(
                spend.folded(file_totals, aggregations, before=batch_id), batch_id
            )
            loaded_files.upsert(parsed_df.select("file_name").distinct(), batch_id)

    run.each_batch("spend", lines, merge_batch)
    return spend
