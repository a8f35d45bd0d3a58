"""Run the ride streaming jobs with default settings, processing a data directory's tables as a single backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.ride_streams.arrivals import (
    alert_silent_taxis,
    count_in_fixed_batches,
)
from tallyline.jobs.ride_streams.events import (
    count_timely_events,
    keep_taxi_positions,
    popular_cells,
)
from tallyline.jobs.ride_streams.fares import (
    first_fares,
    running_takings,
    top_tip_earners,
)
from tallyline.jobs.ride_streams.pickups import attach_fares, keep_overdue_alerts
from tallyline.sources.tables import RIDE_EVENTS, RIDE_FARES
from tallyline.streaming.run import StreamRun


def drop_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late ride events per 10-second window."""
    return count_timely_events(
        RIDE_EVENTS.stream_in(spark, data_dir), StreamRun.once(spark, "timely")
    ).read()


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ride events that a windowed count drops when the feed is processed in six-hour batches."""
    return count_in_fixed_batches(
        RIDE_EVENTS.stream_in(spark, data_dir), StreamRun.once(spark, "late-rows")
    ).read()


def stream_silent_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a taxi sent no events for an hour."""
    return alert_silent_taxis(
        RIDE_EVENTS.stream_in(spark, data_dir), StreamRun.once(spark, "silent-taxis")
    ).read()


def stream_popular_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest pickup and drop-off cells per 15-minute window, sliding every 5 minutes."""
    return popular_cells(
        RIDE_EVENTS.stream_in(spark, data_dir), StreamRun.once(spark, "popular-cells")
    ).read()


def stream_taxi_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's last known state and grid cell."""
    return keep_taxi_positions(
        RIDE_EVENTS.stream_in(spark, data_dir), StreamRun.once(spark, "positions")
    ).read()


def stream_distinct_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first fare for each ride."""
    columns = (
        "ride_id",
        "seq",
        "taxi_id",
        "driver_id",
        "start_time",
        "payment_type",
        "tip",
        "tolls",
        "total_fare",
    )
    fares = RIDE_FARES.stream_in(spark, data_dir).select(*columns)
    return first_fares(fares, StreamRun.once(spark, "first-fares")).read()


def stream_hourly_top_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three drivers by total tips for each hour."""
    return top_tip_earners(
        RIDE_FARES.stream_in(spark, data_dir), StreamRun.once(spark, "top-tips")
    ).read()


def stream_taxi_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's running fare count and revenue after every fare."""
    return running_takings(
        RIDE_FARES.stream_in(spark, data_dir), StreamRun.once(spark, "takings")
    ).read()


def stream_ride_fare_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each pickup to its ride's fare, matching start times within 100 seconds."""
    events = RIDE_EVENTS.stream_in(spark, data_dir)
    fares = RIDE_FARES.stream_in(spark, data_dir)
    return attach_fares(events, fares, StreamRun.once(spark, "pickup-fares")).read()


def stream_overdue_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that did not end within two hours of pickup."""
    return keep_overdue_alerts(
        RIDE_EVENTS.stream_in(spark, data_dir), StreamRun.once(spark, "overdue")
    ).read()
