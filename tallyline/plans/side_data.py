"""Size-checked collection of side tables that are sent in full to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length

MAX_SIDE_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 16


class SideTableTooLargeError(ValueError):
    """Raised when a side table is too large to send to every task."""


def measure_side_table_bytes(side_df: DataFrame) -> int:
    """Estimate a side table's size on the executors from the byte length of its values cast to strings."""
    row_text = concat_ws("", *(col(name).cast("string") for name in side_df.columns))
    return (
        side_df.agg(F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )


def collect_side_table(
    side_df: DataFrame, max_bytes: int = MAX_SIDE_BYTES
) -> list[Row]:
    """Collect a side table to the driver after checking that it does not exceed ``max_bytes``."""
    size_bytes = measure_side_table_bytes(side_df)
    if size_bytes > max_bytes:
        raise SideTableTooLargeError(
            f"the side table holds {size_bytes} bytes; the limit is {max_bytes}"
        )
    return side_df.collect()
