"""Customer spend report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyline.functions.numbers import money_sum
from tallyline.jobs import job
from tallyline.operators.ordered import repeat_rows, write_sorted
from tallyline.operators.sql import register
from tallyline.plans.lineage import ScratchSpace, cached
from tallyline.sinks.text import overwrite_tab_separated, overwrite_tab_separated_table
from tallyline.sources.records import ORDER_FORMAT, valid
from tallyline.sources.text import TEXT_FILES

log = logging.getLogger(__name__)


@job()
def order_report(
    spark: SparkSession,
    orders: str,
    output: str,
    *,
    orders_view: str = "typed_orders",
    table: str = "customer_spend",
    table_files: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Rank customers by total spend, using the text files at ``orders``.

    Totals are compared to the cent, with ties broken by name. Under ``output``, the job overwrites ``report``
    (sorted TSV of name and total), ``table`` (the same data, registered in the catalog) and
    ``quarantine`` (invalid lines with a reason; in strict mode they fail the job instead). The typed orders
    remain available to SQL as ``orders_view``.
    """
    if table_files < 1:
        raise ValueError(f"the table needs at least one file, not {table_files}")
    parsed_df = ORDER_FORMAT.parse(TEXT_FILES.read(spark, orders), strict=strict)
    typed_orders = register(valid(parsed_df), orders_view, ORDER_FORMAT.names)
    log.info("%s has the schema %s", orders_view, typed_orders.schema.simpleString())

    # Sum valid orders per customer and count occurrences of each invalid line in a single pass.
    name_col = expr("if(reason IS NULL, customer_name, NULL) AS name")
    error_col = expr(
        "if(reason IS NULL, NULL, struct(file_name, line, reason)) AS fault"
    )
    summary = parsed_df.groupBy(name_col, error_col).agg(
        money_sum("price").alias("total"), count("*").alias("copies")
    )
    sort_keys = [F.round("total", 2).desc(), "name"]
    with ScratchSpace(spark) as scratch:
        summary = scratch.materialize(summary)
        totals = summary.where("fault IS NULL").select("name", "total")
        with cached(totals.orderBy(*sort_keys)) as sorted_df:
            overwrite_tab_separated(sorted_df, f"{output}/report")
            repartitioned_df = sorted_df.repartitionByRange(
                table_files, *sort_keys
            ).sortWithinPartitions(*sort_keys)
            overwrite_tab_separated_table(repartitioned_df, table, f"{output}/table")
            ranked_df = write_sorted(
                sorted_df, sort_keys, ScratchSpace(spark).new_path()
            )
        rejected_df = repeat_rows(
            summary.where("fault IS NOT NULL").select("fault.*", "copies"), "copies"
        )
        rejected_df.write.parquet(f"{output}/quarantine", mode="overwrite")
    return ranked_df.withColumnRenamed("name", "customer_name")
