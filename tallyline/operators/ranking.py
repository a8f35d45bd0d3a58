"""Top-N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, row_number, xxhash64

from tallyline.plans.partitioning import shuffle_partitions


def validate_top_n(n: int) -> None:
    if n < 1:
        raise ValueError(f"a list needs at least one place, not {n}")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order``, with their 1-based rank as ``place``.

    Spark applies the window group limit in every task before the shuffle, so even a skewed group shuffles only
    ``n`` rows per task. If ``n`` exceeds the threshold for that optimization, a salted top-N pass runs first.
    """
    validate_top_n(n)
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(*df.columns), lit(shuffle_partitions(df)))
        df = _filter_top_n(df, [*keys, salt], order, n)
    return _filter_top_n(df, keys, order, n)


def _filter_top_n(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str], n: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(f"place <= {n}")
