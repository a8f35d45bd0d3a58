"""Queries that run the ride and fare file jobs with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.ride_files.export import (
    write_fare_files,
    write_ride_files,
    write_sorted_events,
)
from tallyline.jobs.ride_files.ingest import (
    audit_fare_files,
    audit_ride_files,
    keep_trips,
    load_fares,
    load_rides,
)
from tallyline.jobs.ride_files.totals import count_ride_events, total_fare_revenue
from tallyline.plans.lineage import new_scratch_path
from tallyline.sinks.text import write_lines
from tallyline.sources.tables import FARE_LINES, RIDE_EVENTS, RIDE_FARES, RIDE_LINES
from tallyline.sources.text import TEXT_FILES
from tallyline.streaming.run import StreamRun


def job_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ride lines as gzipped files and count events per 10-second window."""
    run = StreamRun.once(spark, "ride-counts")
    return count_ride_events(
        _stream_from_gzipped_files(RIDE_LINES.read_in(spark, data_dir), run), run
    ).read()


def stream_fare_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the fare lines as gzipped files and aggregate fare count, tips and revenue per minute and payment type."""
    run = StreamRun.once(spark, "fare-revenue")
    return total_fare_revenue(
        _stream_from_gzipped_files(FARE_LINES.read_in(spark, data_dir), run), run
    ).read()


def ingest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ride lines as typed events."""
    return load_rides(
        RIDE_LINES.stream_in(spark, data_dir), StreamRun.once(spark, "rides")
    ).read()


def ingest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid fare lines as typed fares."""
    return load_fares(
        FARE_LINES.stream_in(spark, data_dir), StreamRun.once(spark, "fares")
    ).read()


def ride_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and first sequence number per ride file and validation result."""
    return audit_ride_files(RIDE_LINES.read_in(spark, data_dir))


def fare_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and first sequence number per fare file and validation result."""
    return audit_fare_files(FARE_LINES.read_in(spark, data_dir))


def trips_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed trips from the ride lines, with their fares."""
    rides = RIDE_LINES.stream_in(spark, data_dir)
    fares = FARE_LINES.stream_in(spark, data_dir)
    return keep_trips(rides, fares, StreamRun.once(spark, "trips")).read()


def export_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ride events to gzipped files and read them back."""
    return write_ride_files(
        RIDE_EVENTS.read_in(spark, data_dir), new_scratch_path(spark, "ride-export")
    )


def export_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fares to gzipped files and read them back."""
    return write_fare_files(
        RIDE_FARES.read_in(spark, data_dir), new_scratch_path(spark, "fare-export")
    )


def sort_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ride events sorted by event time and return each event's global row number."""
    sorted_df = write_sorted_events(
        RIDE_EVENTS.read_in(spark, data_dir), new_scratch_path(spark, "sorted-events")
    )
    return sorted_df.select("place", "seq", "ride_id", "is_start", "event_time")


def _stream_from_gzipped_files(lines: DataFrame, run: StreamRun) -> DataFrame:
    write_lines(lines, run.path("input"), gzip=True)
    return TEXT_FILES.stream(run.spark, run.path("input"))
