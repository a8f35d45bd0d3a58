"""Driver earnings, driver shifts and taxi utilisation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from tallyline.functions.geo import CITY_GRID, Grid, Segment
from tallyline.functions.numbers import finite_or_zero
from tallyline.functions.times import HOUR_S, period_index, seconds_between, utc_date
from tallyline.jobs import job
from tallyline.operators.keyed import aggregate_per_key
from tallyline.operators.ordered import with_running_aggregates
from tallyline.operators.taxi import TRIP_LINE, ride_fares, is_trip_in_bounds, trips
from tallyline.sources.tables import RIDE_EVENTS, RIDE_FARES


@job(fares=RIDE_FARES)
def daily_earnings(fares: DataFrame) -> DataFrame:
    """Sum each driver's fares, tips and tolls per UTC day, with the share of rides paid by card."""
    return (
        ride_fares(fares)
        .groupBy("driver_id", utc_date("start_time").alias("ride_date"))
        .agg(
            count("*").alias("fares"),
            count_distinct("taxi_id").alias("taxis"),
            F.sum(finite_or_zero("total_fare")).alias("revenue"),
            F.sum(finite_or_zero("tip")).alias("tips"),
            F.sum(finite_or_zero("tolls")).alias("tolls"),
            expr("count_if(payment_type = 'CRD') / count(*) AS card_share"),
        )
    )


@job(events=RIDE_EVENTS, fares=RIDE_FARES)
def working_shifts(
    events: DataFrame, fares: DataFrame, *, break_s: int = HOUR_S
) -> DataFrame:
    """Sessionise each driver's trips into shifts separated by gaps of more than ``break_s`` seconds.

    Trips that start in the same ``break_s``-second period always belong to the same shift. They are
    pre-aggregated, so the window sees at most one row per driver and period, even for skewed drivers.
    """
    aggs = {
        "shift_start": F.min,
        "shift_end": F.max,
        "trips": F.sum,
        "driven_seconds": F.sum,
        "revenue": F.sum,
    }
    trip_metrics = (
        trips(events)
        .where("driver_id IS NOT NULL AND seconds >= 0")
        .join(ride_fares(fares).select("ride_id", "total_fare"), "ride_id", "left")
        .withColumns({"trips": lit(1), "revenue": finite_or_zero("total_fare")})
        .withColumnsRenamed(
            {
                "start_time": "shift_start",
                "end_time": "shift_end",
                "seconds": "driven_seconds",
            }
        )
        .withColumn("period", period_index("shift_start", break_s))
    )
    period_totals = aggregate_per_key(trip_metrics, ["driver_id", "period"], aggs)

    driver_window = Window.partitionBy("driver_id").orderBy("period")
    previous_end = F.max("shift_end").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_break_flag = period_totals.withColumn(
        "after_break", seconds_between(previous_end, "shift_start") > break_s
    )
    with_shift_no = with_break_flag.withColumn(
        "shift_no", count_if("after_break").over(driver_window)
    )
    return aggregate_per_key(with_shift_no, ["driver_id", "shift_no"], aggs).drop(
        "shift_no"
    )


@job(events=RIDE_EVENTS)
def gaps_between_trips(events: DataFrame, *, break_s: int = HOUR_S) -> DataFrame:
    """Classify the gaps between consecutive trips as overlaps, idle time or breaks, and aggregate per taxi."""
    return (
        _with_previous_trip(trips(events))
        .groupBy("taxi_id")
        .agg(
            count("*").alias("trips"),
            expr("count_if(gap < 0) AS overlap_count"),
            expr(f"count_if(gap BETWEEN 0 AND {break_s}) AS idle_gaps"),
            expr(f"sum(if(gap BETWEEN 0 AND {break_s}, gap, 0)) AS idle_seconds"),
            expr(f"count_if(gap > {break_s}) AS breaks"),
        )
    )


@job(events=RIDE_EVENTS)
def empty_driving(
    events: DataFrame, *, break_s: int = HOUR_S, grid: Grid = CITY_GRID
) -> DataFrame:
    """Sum each taxi's straight-line distance while occupied and while empty (from drop-off to next pickup).

    Only legs with both endpoints in the bounding box count. Empty legs spanning an overlap or a break are excluded.
    """
    coordinate_cols = ("start_lon", "start_lat", "end_lon", "end_lat")
    empty_leg = Segment(
        "previous.end_lon", "previous.end_lat", "start_lon", "start_lat"
    )
    is_empty_leg = (
        col("gap").between(0, break_s)
        & grid.contains("previous.end_lon", "previous.end_lat")
        & grid.contains("start_lon", "start_lat")
    )
    return (
        _with_previous_trip(trips(events), *coordinate_cols)
        .groupBy("taxi_id")
        .agg(
            F.sum(when(is_trip_in_bounds(grid), TRIP_LINE.km()).otherwise(0)).alias(
                "occupied_km"
            ),
            count_if(is_empty_leg).alias("empty_legs"),
            F.sum(when(is_empty_leg, empty_leg.km()).otherwise(0)).alias("empty_km"),
        )
    )


def _with_previous_trip(all_trips: DataFrame, *columns: str) -> DataFrame:
    """Drop negative-duration trips, then add the taxi's ``previous`` trip and the ``gap`` in seconds since it ended."""
    order_cols = ["start_time", "ride_id"]
    trip_struct = struct(*order_cols, "end_time", *columns).alias("previous")
    valid = all_trips.where("seconds >= 0").select(
        "taxi_id", *order_cols, *columns, trip_struct
    )
    with_previous = with_running_aggregates(
        valid, ["taxi_id"], order_cols, {"previous": F.max}, include_current=False
    )
    return with_previous.withColumn(
        "gap", seconds_between("previous.end_time", "start_time")
    )
