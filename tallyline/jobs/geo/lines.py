"""Straight-line distances, headings and routes for trips that start and end in the bounding box."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyline.functions.geo import CITY_GRID, Grid
from tallyline.jobs import job
from tallyline.operators.keyed import aggregate_per_key
from tallyline.operators.routes import (
    ROUTE_COLUMNS,
    explode_route_cells,
    explode_ordered_route_cells,
    with_route,
)
from tallyline.operators.taxi import TRIP_LINE, city_trips, passenger_total
from tallyline.sources.tables import RIDE_EVENTS


@job(events=RIDE_EVENTS)
def trip_distances(events: DataFrame, *, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute each trip's distance with both the legacy and the corrected formula."""
    distance_cols = TRIP_LINE.legacy_km().alias("distance_km"), TRIP_LINE.km().alias(
        "corrected_km"
    )
    return city_trips(events, grid).select("ride_id", *distance_cols)


@job(events=RIDE_EVENTS)
def trip_headings(events: DataFrame, *, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute each trip's heading in whole degrees: south is 89, west 179, north 269 and east 359."""
    return city_trips(events, grid).select(
        "ride_id", TRIP_LINE.legacy_heading().alias("heading")
    )


@job(events=RIDE_EVENTS)
def trip_routes(
    events: DataFrame, *, corrected: bool = False, grid: Grid = CITY_GRID
) -> DataFrame:
    """List the grid cells along each trip, numbered from its western endpoint.

    Unless ``corrected`` is set, routes between south-west and north-east skip cells, matching legacy reports.
    """
    routes = with_route(city_trips(events, grid), grid)
    return explode_ordered_route_cells(routes, grid, corrected=corrected).select(
        "ride_id", "step", "cell_id"
    )


@job(events=RIDE_EVENTS)
def traffic_per_cell(events: DataFrame, *, grid: Grid = CITY_GRID) -> DataFrame:
    """Count the trips and passengers crossing each cell. Trips are pre-aggregated so each route is exploded once."""
    trips_by_route = with_route(city_trips(events, grid), grid).groupBy(*ROUTE_COLUMNS)
    route_cells = explode_route_cells(
        trips_by_route.agg(count("*").alias("trips"), passenger_total()), grid
    )
    return aggregate_per_key(
        route_cells, ["cell_id"], {"trips": F.sum, "passengers": F.sum}
    )
