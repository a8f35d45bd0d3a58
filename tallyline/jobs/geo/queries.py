"""Queries that run the geospatial jobs with default settings on the tables in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.geo import CITY_GRID
from tallyline.jobs.geo.lines import (
    traffic_per_cell,
    trip_distances,
    trip_headings,
    trip_routes,
)
from tallyline.jobs.geo.points import (
    bin_events,
    cell_heatmap,
    distances_to_point,
    events_in_city,
    free_taxis_near,
)
from tallyline.sources.tables import RIDE_EVENTS

FRIDAY_RUSH_HOUR = datetime(2024, 3, 8, 18, tzinfo=UTC)

_DROP_OFF_CELLS_SQL = """
    SELECT seq, inside, cell_id, cell_center(cell_id).lon AS center_lon, cell_center(cell_id).lat AS center_lat
    FROM (
        SELECT
            seq,
            in_city(end_lon, end_lat) AS inside,
            if(in_city(end_lon, end_lat), cell_of(end_lon, end_lat), NULL) AS cell_id
        FROM {events}
        WHERE NOT is_start
    )
"""


def geo_fence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events of rides that start and end in the city."""
    city_events = events_in_city(RIDE_EVENTS.read_in(spark, data_dir))
    return city_events.select(
        "seq", "ride_id", "is_start", "start_lon", "start_lat", "end_lon", "end_lat"
    )


def geo_grid_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ride event to a cell of the city grid."""
    return bin_events(RIDE_EVENTS.read_in(spark, data_dir))


def geo_cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup and drop-off counts per cell, with the coordinates of the cell's centre."""
    return cell_heatmap(RIDE_EVENTS.read_in(spark, data_dir))


def geo_distance_to_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride event's distance from the busiest taxi rank."""
    return distances_to_point(RIDE_EVENTS.read_in(spark, data_dir))


def nearest_free_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten free taxis nearest to the busiest taxi rank as of ``FRIDAY_RUSH_HOUR``."""
    return free_taxis_near(RIDE_EVENTS.read_in(spark, data_dir), FRIDAY_RUSH_HOUR)


def geo_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's legacy and corrected distance."""
    return trip_distances(RIDE_EVENTS.read_in(spark, data_dir))


def geo_trip_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's heading in whole degrees."""
    return trip_headings(RIDE_EVENTS.read_in(spark, data_dir))


def geo_route_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells along each trip, using the legacy grid traversal."""
    return trip_routes(RIDE_EVENTS.read_in(spark, data_dir))


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips and passengers crossing each cell."""
    return traffic_per_cell(RIDE_EVENTS.read_in(spark, data_dir))


def sql_geo_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drop-off's cell and that cell's centre, using the grid's SQL functions."""
    CITY_GRID.register_sql_functions(spark)
    return spark.sql(_DROP_OFF_CELLS_SQL, events=RIDE_EVENTS.read_in(spark, data_dir))
