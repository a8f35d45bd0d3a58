"""Row numbers and running aggregates that avoid moving a whole key or table into a single task.

Rows are range-partitioned into roughly equal sizes, so a hot key spans many partitions. Each partition
then needs only a summary of the preceding ones. Spark picks range boundaries by sampling, so the
partitioned data is materialized once before anything depends on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, spark_partition_id

from tallyline.operators.keyed import AggregateFn, aggregate_per_key
from tallyline.plans.lineage import ScratchSpace
from tallyline.plans.partitioning import shuffle_partitions, repartition_for_parallelism

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in numeric order.
_MOST_ORDERED_FILES = 100_000

# Maximum array length when exploding a single row.
_CHUNK_SIZE = 100_000


def write_sorted(
    rows: DataFrame, order: Sequence[Column | str], path: str
) -> DataFrame:
    """Write the rows to a new Parquet directory, globally sorted when the files are read in name order.

    Returns the written rows with their 1-based row number as ``place``.
    """
    if shuffle_partitions(rows) <= _MOST_ORDERED_FILES:
        ordered = rows.orderBy(*order)
    else:
        ordered = rows.repartitionByRange(
            _MOST_ORDERED_FILES, *order
        ).sortWithinPartitions(*order)
    ordered.write.option("maxRecordsPerFile", 0).parquet(path)

    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    written = written.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    rows_before = F.sum("count").over(Window.orderBy("_file")) - col("count")
    # One row per file, so at most _MOST_ORDERED_FILES rows.
    offsets = (
        written.groupBy("_file").count().select("_file", rows_before.alias("_before"))
    )
    return written.join(broadcast(offsets), "_file").selectExpr(
        "_before + _row + 1 AS place", *rows.columns
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, AggregateFn],
    *,
    include_current: bool = True,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Replace each column in ``folds`` with its running aggregate per key.

    If ``include_current`` is false, only preceding rows are aggregated, so each key's first row gets null.
    """
    scratch = scratch or ScratchSpace(rows.sparkSession)
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = scratch.materialize(partitioned)

    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        aggregate_per_key(partitioned, [*keys, "_range"], folds)
        .withColumns(
            {
                name: agg_fn(name).over(preceding_ranges)
                for name, agg_fn in folds.items()
            }
        )
        .withColumn("_carried", count("*").over(preceding_ranges) > 0)
        .where("_carried")
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(desc("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        partitioned.withColumn("_carried", lit(False))
        .unionByName(seed_rows, allowMissingColumns=True)
        .repartitionById(shuffle_partitions(rows), "_range")
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in folds.items()}
        )
        .where("NOT _carried")
        .drop("_range", "_carried")
    )


def expand_ranges(
    rows: DataFrame, start: str, end: str, name: str, chunk: int = _CHUNK_SIZE
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive, added as column ``name``.

    Long ranges are split into chunks that are distributed across tasks.
    """
    chunks = rows.where(f"{start} <= {end}").selectExpr(
        "*", f"explode(sequence({start}, {end}, {chunk})) AS _from"
    )
    explode_expr = (
        f"explode(sequence(_from, least(_from + {chunk - 1}, {end}))) AS {name}"
    )
    return repartition_for_parallelism(chunks, *chunks.columns).selectExpr(
        *rows.columns, explode_expr
    )


def repeat_rows(rows: DataFrame, count_col: str, chunk: int = _CHUNK_SIZE) -> DataFrame:
    """Repeat each row ``count_col`` times without a shuffle and drop that column. Counts must be positive."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence({count_col}, 1, -{chunk})) AS _left"
    )
    repeated = chunks.selectExpr(
        "*", f"explode(sequence(1, least(_left, {chunk}))) AS _copy"
    )
    return repeated.drop(count_col, "_left", "_copy")
