"""Run the trip reports with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.trips.estimates import (
    estimate_active_taxis,
    estimate_trip_times,
    summarize_taxi_hours,
)
from tallyline.jobs.trips.sharing import find_shareable_trips
from tallyline.jobs.trips.traffic import (
    best_pickup_cells,
    flows_between_cells,
    rides_under_way,
    traffic_speeds,
)
from tallyline.jobs.trips.work import (
    daily_earnings,
    empty_driving,
    gaps_between_trips,
    working_shifts,
)
from tallyline.plans.lineage import new_scratch_path
from tallyline.sources.tables import RIDE_EVENTS, RIDE_FARES


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, passenger count and mean travel time for each origin-destination cell pair."""
    return flows_between_cells(RIDE_EVENTS.read_in(spark, data_dir))


def top_revenue_cells_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup cells by revenue for each hour of the day."""
    return best_pickup_cells(
        RIDE_EVENTS.read_in(spark, data_dir), RIDE_FARES.read_in(spark, data_dir)
    )


def speed_by_hour_and_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic speed by hour of the day and compass direction."""
    return traffic_speeds(RIDE_EVENTS.read_in(spark, data_dir))


def active_rides_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active rides and their passengers at each minute boundary."""
    return rides_under_way(RIDE_EVENTS.read_in(spark, data_dir))


def driver_daily_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's daily fares, tips and tolls."""
    return daily_earnings(RIDE_FARES.read_in(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's shifts with driving time and revenue."""
    return working_shifts(
        RIDE_EVENTS.read_in(spark, data_dir), RIDE_FARES.read_in(spark, data_dir)
    )


def taxi_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's overlaps, idle time and breaks between trips."""
    return gaps_between_trips(RIDE_EVENTS.read_in(spark, data_dir))


def taxi_empty_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance each taxi travels with and without passengers."""
    return empty_driving(RIDE_EVENTS.read_in(spark, data_dir))


def approx_distinct_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active taxis per hour, per day and overall from stored hourly summaries."""
    events = RIDE_EVENTS.read_in(spark, data_dir)
    return estimate_active_taxis(
        summarize_taxi_hours(
            events, new_scratch_path(spark, "taxi-hours"), "events"
        ).read()
    )


def approx_trip_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 trip durations for each hour of the day."""
    return estimate_trip_times(RIDE_EVENTS.read_in(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to another taxi's trip with a similar route and a start time within ten minutes."""
    return find_shareable_trips(RIDE_EVENTS.read_in(spark, data_dir))
