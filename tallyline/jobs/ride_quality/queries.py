"""Queries that run the data quality checks with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.ride_quality.checks import (
    describe_events,
    earliest_per_ride,
    profile_ride_disorder,
    reconcile_rides,
)
from tallyline.sources.tables import RIDE_EVENTS, RIDE_FARES


def describe_ride_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each ride event column."""
    return describe_events(RIDE_EVENTS.read_in(spark, data_dir))


def distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's earliest event and record count."""
    return earliest_per_ride(RIDE_EVENTS.read_in(spark, data_dir))


def ride_fare_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides with missing, duplicate or conflicting records."""
    return reconcile_rides(
        RIDE_EVENTS.read_in(spark, data_dir), RIDE_FARES.read_in(spark, data_dir)
    )


def ride_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late ride events for watermark delays from zero to one hour."""
    return profile_ride_disorder(RIDE_EVENTS.read_in(spark, data_dir))
