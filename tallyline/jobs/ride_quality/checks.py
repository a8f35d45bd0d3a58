"""Checks on the stored feeds for duplicate, missing, conflicting and out-of-order records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, greatest, unix_seconds

from tallyline.jobs import job
from tallyline.operators.disorder import CANDIDATE_DELAYS_S, profile_lateness
from tallyline.operators.keyed import first_per_key
from tallyline.operators.sql import profile_table, register
from tallyline.operators.taxi import with_time_and_point
from tallyline.plans.lineage import ScratchSpace
from tallyline.sources.tables import RIDE_EVENTS, RIDE_FARES


@job(events=RIDE_EVENTS)
def describe_events(events: DataFrame, *, view: str = "rides") -> DataFrame:
    """Register the events as ``view`` and report each column's data type and null count."""
    register(events, view)
    return profile_table(events.sparkSession, view)


@job(events=RIDE_EVENTS)
def earliest_per_ride(events: DataFrame) -> DataFrame:
    """Return each ride's earliest event (START before END on ties) and its record count."""
    columns = (
        "ride_id",
        "seq",
        "is_start",
        "event_time",
        "taxi_id",
        "driver_id",
        "passenger_cnt",
        "is_end",
    )
    timestamped_df = with_time_and_point(events).select(*columns)
    sort_keys = ["event_time", "is_end", "seq"]
    return first_per_key(
        timestamped_df, ["ride_id"], sort_keys, count("*").alias("records")
    ).drop("is_end")


@job(events=RIDE_EVENTS, fares=RIDE_FARES)
def reconcile_rides(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Return rides that do not have exactly one START, END, fare, taxi, driver and start time.

    Comparing min and max shows whether a ride has zero, one or multiple distinct values. Exact distinct counts
    are several times more expensive, so they are computed only for the few rides with conflicting values.
    """
    row_filters = {
        "start_rows": "is_start",
        "end_rows": "NOT is_start",
        "fare_rows": "is_start IS NULL",
    }
    distinct_cols = {
        "taxis": "taxi_id",
        "drivers": "driver_id",
        "start_times": "start_time",
    }
    records = events.unionByName(fares, allowMissingColumns=True)

    rides = records.groupBy("ride_id").agg(
        *(
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in row_filters.items()
        ),
        *(
            expr(f"nvl(1L + int(min({column}) < max({column})), 0) AS {name}")
            for name, column in distinct_cols.items()
        ),
    )
    is_invalid = " OR ".join(f"{name} != 1" for name in (*row_filters, *distinct_cols))
    invalid_rides = ScratchSpace(events.sparkSession).materialize(
        rides.where(is_invalid)
    )

    has_conflict = greatest(*distinct_cols) > 1
    conflicting_rides = invalid_rides.where(has_conflict).drop(*distinct_cols)
    distinct_counts = (
        records.select("ride_id", *distinct_cols.values())
        .distinct()
        .join(conflicting_rides, "ride_id", "left_semi")
        .groupBy("ride_id")
        .agg(
            *(
                count_distinct(column).alias(name)
                for name, column in distinct_cols.items()
            )
        )
    )
    return invalid_rides.where(~has_conflict).unionByName(
        conflicting_rides.join(distinct_counts, "ride_id")
    )


@job(events=RIDE_EVENTS)
def profile_ride_disorder(
    events: DataFrame, *, delays_s: Sequence[int] = CANDIDATE_DELAYS_S
) -> DataFrame:
    """Count events that lag the maximum event time seen so far by more than each candidate watermark delay."""
    return profile_lateness(
        with_time_and_point(events), unix_seconds("event_time"), delays_s
    )
