"""Lateness profiling for out-of-order feeds, used to choose watermark delays for streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tallyline.operators.keyed import aggregate_per_key
from tallyline.operators.ordered import with_running_aggregates

CANDIDATE_DELAYS_S = (0, 10, 30, 60, 100, 300, 900, 3600)

_BLOCK_BITS = 16


def profile_lateness(
    df: DataFrame, time_s: Column, delays_s: Sequence[int]
) -> DataFrame:
    """For each delay, count the rows that are more than that far behind the maximum time of any lower ``seq``.

    Rows are shuffled once, in blocks of consecutive ``seq``. Each block starts with a seed row that has a null
    ``seq`` and holds the maximum time of all preceding blocks.
    """
    events = df.select(
        shiftright("seq", _BLOCK_BITS).alias("block"), "seq", time_s.alias("time_s")
    )
    aggs = {"time_s": F.max}
    seed_rows = with_running_aggregates(
        aggregate_per_key(events, ["block"], aggs),
        [],
        ["block"],
        aggs,
        include_current=False,
    )
    lag = F.max("time_s").over(Window.partitionBy("block").orderBy("seq")) - col(
        "time_s"
    )
    lags = (
        events.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("lag", lag)
        .where("seq IS NOT NULL")
    )
    late_counts = (
        f"struct({delay} AS allowed_delay_s, count_if(lag > {delay}) AS behind_events)"
        for delay in delays_s
    )
    return (
        lags.selectExpr(
            "count(*) AS events",
            "nvl(max(lag), 0) AS max_lag_s",
            f"array({', '.join(late_counts)}) AS behind",
        )
        .selectExpr("*", "inline(behind)")
        .select("allowed_delay_s", "events", "behind_events", "max_lag_s")
    )
