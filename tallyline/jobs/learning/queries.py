"""Queries that run the machine learning jobs with default settings on the tables in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.learning.demand import forecast_pickups
from tallyline.jobs.learning.online import predict_while_learning
from tallyline.jobs.learning.stands import site_taxi_stands
from tallyline.jobs.learning.trip_models import (
    flag_fares,
    learn_fares,
    learn_travel_time,
)
from tallyline.plans.lineage import new_scratch_path
from tallyline.sources.tables import RIDE_EVENTS, RIDE_FARES
from tallyline.streaming.run import StreamRun

TRAINING_CUTOFF = datetime(2024, 3, 9, tzinfo=UTC)


def predict_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of each trip after the training period."""
    return learn_travel_time(
        RIDE_EVENTS.read_in(spark, data_dir),
        TRAINING_CUTOFF,
        new_scratch_path(spark, "travel-time"),
    )


def predict_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted fare of each trip after the training period."""
    events = RIDE_EVENTS.read_in(spark, data_dir)
    fares = RIDE_FARES.read_in(spark, data_dir)
    return learn_fares(
        events, fares, TRAINING_CUTOFF, new_scratch_path(spark, "fare-model")
    )


def suspicious_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier fares with the expected fare, an anomaly score and a reason."""
    return flag_fares(
        RIDE_EVENTS.read_in(spark, data_dir), RIDE_FARES.read_in(spark, data_dir)
    )


def stream_learn_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each started ride's actual duration and the online model's prediction from earlier rides."""
    return predict_while_learning(
        RIDE_EVENTS.stream_in(spark, data_dir), StreamRun.once(spark, "online")
    ).read()


def forecast_cell_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast pickups for the twenty busiest cells in the 48 hours after the training period."""
    return forecast_pickups(
        RIDE_EVENTS.read_in(spark, data_dir),
        TRAINING_CUTOFF,
        new_scratch_path(spark, "forecast"),
    )


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twenty taxi stand sites with the number of pickups nearest to each."""
    return site_taxi_stands(RIDE_EVENTS.read_in(spark, data_dir))
