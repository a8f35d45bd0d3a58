"""Jobs on ride event locations. An event's location is the pickup for a START and the drop-off for an END."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tallyline.functions.geo import CITY_GRID, Grid, Segment
from tallyline.functions.numbers import is_finite
from tallyline.functions.times import timestamp_literal
from tallyline.jobs import job
from tallyline.operators.keyed import first_per_key
from tallyline.operators.ranking import top_per_group
from tallyline.operators.taxi import (
    latest_per_taxi,
    is_trip_in_bounds,
    with_time_and_point,
)
from tallyline.sources.tables import RIDE_EVENTS

# Longitude and latitude of the city's busiest taxi rank.
RANK_LON, RANK_LAT = -73.9857, 40.7484


@job(events=RIDE_EVENTS)
def events_in_city(events: DataFrame, *, grid: Grid = CITY_GRID) -> DataFrame:
    """Filter to events whose ride starts and ends in the bounding box. The filter is pushed down to the scan."""
    return events.where(is_trip_in_bounds(grid))


@job(events=RIDE_EVENTS)
def bin_events(events: DataFrame, *, grid: Grid = CITY_GRID) -> DataFrame:
    """Assign each event to a grid cell, without clamping, and flag whether it is inside the bounding box."""
    in_bounds = grid.contains("lon", "lat")
    cell_id = grid.cell("lon", "lat")
    return with_time_and_point(events).select(
        "seq", "ride_id", in_bounds.alias("inside"), cell_id.alias("cell_id")
    )


@job(events=RIDE_EVENTS)
def cell_heatmap(events: DataFrame, *, grid: Grid = CITY_GRID) -> DataFrame:
    """Count deduplicated pickups and drop-offs per cell, and add the coordinates of the cell's centre."""
    deduplicated = first_per_key(
        with_time_and_point(events), ["ride_id", "is_start"], ["seq"]
    )
    return (
        deduplicated.where(grid.contains("lon", "lat"))
        .groupBy(grid.cell("lon", "lat").alias("cell_id"))
        .agg(
            expr("count_if(is_start) AS pickups"),
            expr("count_if(NOT is_start) AS dropoffs"),
        )
        .withColumn("center", grid.center("cell_id"))
        .selectExpr(
            "cell_id",
            "center.lon AS center_lon",
            "center.lat AS center_lat",
            "pickups",
            "dropoffs",
        )
    )


@job(events=RIDE_EVENTS)
def distances_to_point(
    events: DataFrame, *, lon: float = RANK_LON, lat: float = RANK_LAT
) -> DataFrame:
    """Compute each event's legacy distance from a point, or null if the event's coordinates are not finite."""
    distances = _with_distance(with_time_and_point(events), lon, lat)
    return distances.select("seq", "ride_id", "is_start", "distance_km")


@job(events=RIDE_EVENTS)
def free_taxis_near(
    events: DataFrame,
    at: datetime,
    *,
    lon: float = RANK_LON,
    lat: float = RANK_LAT,
    size: int = 10,
) -> DataFrame:
    """Return the ``size`` nearest taxis, by legacy distance, whose latest event as of ``at`` is a drop-off."""
    latest_events = latest_per_taxi(
        with_time_and_point(events).where(col("event_time") <= timestamp_literal(at))
    )
    free_taxis = _with_distance(latest_events, lon, lat).where(
        "is_end AND distance_km IS NOT NULL"
    )
    nearest_taxis = top_per_group(free_taxis, [], ["distance_km", "taxi_id"], size)
    return nearest_taxis.selectExpr(
        "place", "taxi_id", "event_time AS free_since", "distance_km"
    )


def _with_distance(points: DataFrame, lon: float, lat: float) -> DataFrame:
    """Add ``distance_km`` from a reference point, which is cast to float to match the stored precision."""
    with_reference = points.withColumns(
        {"fixed_lon": lit(lon).cast("float"), "fixed_lat": lit(lat).cast("float")}
    )
    distance = Segment("fixed_lon", "fixed_lat", "lon", "lat").legacy_km()
    return with_reference.withColumn(
        "distance_km", when(is_finite("lon") & is_finite("lat"), distance)
    )
