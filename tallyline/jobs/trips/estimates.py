"""Approximate trip metrics. Each task builds its sketches locally, so only small summaries are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tallyline.functions.sketches import DISTINCT_SKETCH_BITS
from tallyline.functions.times import DAY_S, HOUR_S, floor_time, utc_hour
from tallyline.jobs import job
from tallyline.operators.taxi import trips, with_time_and_point
from tallyline.sinks.tables import AppendTable
from tallyline.sources.tables import RIDE_EVENTS, Table

TAXI_SUMMARIES = Table(
    "taxi_summaries", "hour_start timestamp, events bigint, taxi_sketch binary"
)

_QUANTILE_ACCURACY = 2000


@job(events=RIDE_EVENTS)
def summarize_taxi_hours(events: DataFrame, output: str, load_name: str) -> AppendTable:
    """Append the event count and an HLL sketch of taxi IDs for each UTC hour to the table at ``output``.

    Later loads may cover the same hours. Writes are idempotent: repeating a ``load_name`` is a no-op.
    """
    table = AppendTable(events.sparkSession, output, TAXI_SUMMARIES.schema)
    per_hour = with_time_and_point(events).groupBy(
        floor_time("event_time", HOUR_S).alias("hour_start")
    )
    sketch = hll_sketch_agg("taxi_id", DISTINCT_SKETCH_BITS)
    table.append(
        per_hour.agg(count("*").alias("events"), sketch.alias("taxi_sketch")), load_name
    )
    return table


@job(summaries=TAXI_SUMMARIES)
def estimate_active_taxis(summaries: DataFrame) -> DataFrame:
    """Estimate distinct taxi counts per hour, per day and overall by rolling up the hourly summaries."""
    return (
        summaries.withColumns(
            {"day": floor_time("hour_start", DAY_S), "hour": col("hour_start")}
        )
        .rollup("day", "hour")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END AS grain"
            ),
            coalesce("hour", floor_time(F.min("hour_start"), DAY_S)).alias(
                "period_start"
            ),
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("taxi_sketch")).alias("taxis"),
        )
        .drop("day", "hour")
    )


@job(events=RIDE_EVENTS)
def estimate_trip_times(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of positive trip durations per UTC hour of the day.

    Each estimate is an observed duration with a relative rank error of at most 1/2000.
    """
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        trips(events)
        .where("seconds > 0")
        .groupBy(utc_hour("start_time").alias("hour_of_day"))
        .agg(
            count("*").alias("trips"),
            *(
                quantiles[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
