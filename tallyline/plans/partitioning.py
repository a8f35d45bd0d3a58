"""Partitioning helpers for steps whose cost Spark cannot estimate from input size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

ROW_INDEX_BITS = 33

# Minimum and target input size per task, in compressed bytes.
_MIN_TASK_BYTES = 256 * 1024
_TARGET_TASK_BYTES = 16 * 1024 * 1024


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition, from the low bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND((1 << ROW_INDEX_BITS) - 1)


def repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions, optionally by ``keys``, before an expensive step.

    The explicit partition count prevents adaptive query execution (AQE) from coalescing partitions
    that are small now but will grow downstream.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def estimate_partitions(df: DataFrame, bytes_per_task: int = _TARGET_TASK_BYTES) -> int:
    """Estimate a partition count from a stored table's size, for partitioning that AQE will not adjust."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(df)
    return max(
        size_bytes // bytes_per_task, min(size_bytes // _MIN_TASK_BYTES, num_cores), 1
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
