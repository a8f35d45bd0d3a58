"""Shared definitions of event time and location, trips, pickups and fares for the taxi jobs.

The feeds resend some records, sometimes with different values. Deduplication keeps the first one received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyline.functions.geo import Grid, Segment
from tallyline.functions.times import seconds_between
from tallyline.operators.keyed import first_per_key, last_per_key

TRIP_LINE = Segment("start_lon", "start_lat", "end_lon", "end_lat")

# Nearly all records in the live feeds arrive within this many seconds of their event time.
FEED_DELAY_S = 100

# Rides longer than this are considered outliers.
MAX_TRIP_DURATION_S = 7200

_MIN_TICK_S = 10


def arrival_tick_s(delay_s: int) -> int:
    """Return the arrival-time interval between a feed's watermark updates, given its allowed delay."""
    return max(delay_s, _MIN_TICK_S)


def with_time_and_point(events: DataFrame) -> DataFrame:
    """Add ``event_time``, ``lon`` and ``lat``, taken from the pickup for START events and the drop-off for END events.

    Also adds ``is_end`` as a sort key that orders START before END.
    """
    return events.selectExpr(
        "*",
        "NOT is_start AS is_end",
        "if(is_start, start_time, end_time) AS event_time",
        "if(is_start, start_lon, end_lon) AS lon",
        "if(is_start, start_lat, end_lat) AS lat",
    )


def trips(events: DataFrame) -> DataFrame:
    """Return the first END event per ride, with the ride's duration as ``seconds``."""
    end_events = first_per_key(events.where("NOT is_start"), ["ride_id"], ["seq"])
    return end_events.withColumn("seconds", seconds_between("start_time", "end_time"))


def pickups(events: DataFrame) -> DataFrame:
    """Return the first START event per ride."""
    return first_per_key(events.where("is_start"), ["ride_id"], ["seq"])


def ride_fares(fares: DataFrame) -> DataFrame:
    """Return the first fare per ride."""
    return first_per_key(fares, ["ride_id"], ["seq"])


def is_trip_in_bounds(grid: Grid) -> Column:
    """Return a predicate for rides that both start and end inside the grid's bounding box."""
    return grid.contains("start_lon", "start_lat") & grid.contains("end_lon", "end_lat")


def city_trips(events: DataFrame, grid: Grid) -> DataFrame:
    """Return trips that start and end inside the bounding box, with their ``from_cell`` and ``to_cell``."""
    cell_cols = {
        "from_cell": grid.cell("start_lon", "start_lat"),
        "to_cell": grid.cell("end_lon", "end_lat"),
    }
    return trips(events).where(is_trip_in_bounds(grid)).withColumns(cell_cols)


def city_pickups(events: DataFrame, grid: Grid) -> DataFrame:
    """Return pickups inside the bounding box, with their ``cell_id``."""
    in_bounds = pickups(events).where(grid.contains("start_lon", "start_lat"))
    return in_bounds.withColumn("cell_id", grid.cell("start_lon", "start_lat"))


def latest_per_taxi(events: DataFrame) -> DataFrame:
    """Return the latest event per taxi, ordered by event time, then END after START, then ``seq``.

    Expects the columns added by ``with_time_and_point``.
    """
    states = events.select(
        "taxi_id", "event_time", "is_end", "seq", "ride_id", "lon", "lat"
    )
    return last_per_key(states, ["taxi_id"], ["event_time", "is_end", "seq"])


def passenger_total() -> Column:
    """Sum ``passenger_cnt`` as ``passengers``, treating nulls as 0."""
    return expr("sum(coalesce(passenger_cnt, 0)) AS passengers")
