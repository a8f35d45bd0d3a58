"""Taxi traffic metrics by location, time and speed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, unix_seconds

from tallyline.functions.geo import CITY_GRID, Grid
from tallyline.functions.numbers import sum_cents, floor_div, is_finite
from tallyline.functions.times import DAY_S, HOUR_S, MINUTE_S, utc_hour
from tallyline.jobs import job
from tallyline.operators.ranking import top_per_group
from tallyline.operators.taxi import (
    MAX_TRIP_DURATION_S,
    TRIP_LINE,
    city_pickups,
    city_trips,
    passenger_total,
    ride_fares,
    trips,
)
from tallyline.operators.windows import sum_over_spans
from tallyline.sources.tables import RIDE_EVENTS, RIDE_FARES


@job(events=RIDE_EVENTS)
def flows_between_cells(events: DataFrame, *, grid: Grid = CITY_GRID) -> DataFrame:
    """Aggregate positive-duration trips by origin and destination cell: count, passengers and mean duration."""
    cell_pairs = (
        city_trips(events, grid).where("seconds > 0").groupBy("from_cell", "to_cell")
    )
    return cell_pairs.agg(
        count("*").alias("trips"),
        passenger_total(),
        avg("seconds").alias("mean_seconds"),
    )


@job(events=RIDE_EVENTS, fares=RIDE_FARES)
def best_pickup_cells(
    events: DataFrame, fares: DataFrame, *, size: int = 3, grid: Grid = CITY_GRID
) -> DataFrame:
    """Rank pickup cells by fare revenue for each UTC hour of the day. Ties are broken by cell ID."""
    pickup_fares = city_pickups(events, grid).join(
        ride_fares(fares)
        .where(is_finite("total_fare"))
        .select("ride_id", "total_fare"),
        "ride_id",
    )
    revenue = pickup_fares.groupBy(
        utc_hour("start_time").alias("hour_of_day"), "cell_id"
    ).agg(
        count("*").alias("rides"), sum_cents(col("total_fare")).alias("revenue_cents")
    )
    top_cells = top_per_group(
        revenue, ["hour_of_day"], [desc("revenue_cents"), "cell_id"], size
    )
    return top_cells.select("hour_of_day", "place", "cell_id", "rides", "revenue_cents")


@job(events=RIDE_EVENTS)
def traffic_speeds(
    events: DataFrame, *, longest_s: int = MAX_TRIP_DURATION_S, grid: Grid = CITY_GRID
) -> DataFrame:
    """Compute the straight-line speed for each UTC hour of the day and cardinal direction."""
    moving_trips = (
        city_trips(events, grid)
        .where(
            f"seconds BETWEEN 1 AND {longest_s} AND (start_lon != end_lon OR start_lat != end_lat)"
        )
        .withColumns({"north": TRIP_LINE.north_km(), "east": TRIP_LINE.east_km()})
    )
    direction = expr(
        "if(abs(north) >= abs(east), if(north > 0, 'N', 'S'), if(east > 0, 'E', 'W')) AS direction"
    )
    km = F.sum(TRIP_LINE.km())
    return moving_trips.groupBy(
        utc_hour("start_time").alias("hour_of_day"), direction
    ).agg(
        count("*").alias("trips"),
        km.alias("total_km"),
        (km * HOUR_S / F.sum("seconds")).alias("speed_kmh"),
    )


@job(events=RIDE_EVENTS)
def rides_under_way(events: DataFrame, *, longest_s: int = DAY_S) -> DataFrame:
    """Count in-progress trips and their passengers at each minute boundary."""
    first_minute = floor_div(unix_seconds("start_time") + (MINUTE_S - 1), MINUTE_S)
    last_minute = floor_div(unix_seconds("end_time") - 1, MINUTE_S)
    spans = (
        trips(events)
        .where(f"seconds BETWEEN 1 AND {longest_s}")
        .groupBy(first_minute.alias("span_first"), last_minute.alias("span_last"))
        .agg(count("*").alias("rides"), passenger_total())
    )
    per_minute = sum_over_spans(spans, [], ["rides", "passengers"], "minute_no")
    return per_minute.selectExpr(
        f"timestamp_seconds(minute_no * {MINUTE_S}) AS minute_start",
        "rides",
        "passengers",
    )
