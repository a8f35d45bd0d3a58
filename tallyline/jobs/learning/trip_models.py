"""Trip duration and fare models, and fare outlier detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx, when

from tallyline.functions.geo import CITY_GRID, Grid
from tallyline.functions.numbers import is_finite
from tallyline.functions.times import timestamp_literal, utc_hour
from tallyline.jobs import job
from tallyline.jobs.learning.evaluation import write_predictions
from tallyline.jobs.learning.regression import LogLinear
from tallyline.operators.taxi import (
    MAX_TRIP_DURATION_S,
    TRIP_LINE,
    city_trips,
    ride_fares,
)
from tallyline.plans.lineage import ScratchSpace
from tallyline.sources.tables import RIDE_EVENTS, RIDE_FARES

# Offsets for the log transforms, since even the shortest trip takes time and costs money.
KM_OFFSET = 0.4
_SECONDS_OFFSET = 120

_STANDARD_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.01

# Distance is treated as missing if a trip ends where it began, and duration if it is out of range.
_DISTANCE_TERMS = ["nvl(log_km, 0)", "nvl(log_km * log_km, 0)", "nvl2(log_km, 0, 1)"]
_TIME_TERMS = [
    "nvl(log_time, 0)",
    "nvl(log_time * log_time, 0)",
    "nvl2(log_time, 0, 1)",
]
_INTERACTION_TERMS = [
    "nvl(log_km * log_time, 0)",
    "nvl2(log_km, 0, nvl(log_time, 0))",
    "nvl2(log_time, 0, nvl(log_km, 0))",
]

TRAVEL_TIME_MODEL = LogLinear("actual_seconds", ["log_km"], _DISTANCE_TERMS)
FARE_MODEL = LogLinear(
    "actual_fare",
    ["log_km", "log_time"],
    _DISTANCE_TERMS + _TIME_TERMS + _INTERACTION_TERMS,
)


@job(events=RIDE_EVENTS)
def learn_travel_time(
    events: DataFrame, cutoff: datetime, output: str, *, grid: Grid = CITY_GRID
) -> DataFrame:
    """Train a duration model on the distance and hour of trips before ``cutoff``, and score the later trips.

    The model, predictions and error report are written to the new directory ``output``.
    """
    trips = _build_trip_features(events, grid).where("log_time IS NOT NULL")
    trips = trips.withColumnRenamed("seconds", "actual_seconds")
    return _train_and_test(
        TRAVEL_TIME_MODEL, trips, cutoff, "predicted_seconds", output
    )


@job(events=RIDE_EVENTS, fares=RIDE_FARES)
def learn_fares(
    events: DataFrame,
    fares: DataFrame,
    cutoff: datetime,
    output: str,
    *,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Train a fare model on the distance, duration and hour of trips before ``cutoff``, and score the later trips.

    Trips without a valid fare are scored too. The model, predictions and error report are written to
    the new directory ``output``.
    """
    trips = _build_trip_features(events, grid).join(
        _get_finite_fares(fares).where("actual_fare > 0"), "ride_id", "left"
    )
    return _train_and_test(FARE_MODEL, trips, cutoff, "predicted_fare", output)


@job(events=RIDE_EVENTS, fares=RIDE_FARES)
def flag_fares(
    events: DataFrame,
    fares: DataFrame,
    *,
    threshold: float = 5.0,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Flag fares that are outliers for their trip's distance, duration and hour.

    ``score`` is a robust z-score of the log ratio of the fare to ``expected_fare``. The standard deviation
    is estimated from the IQR so that outliers do not inflate it. ``reason`` is ``too_high`` or ``too_low``
    for scores beyond ``threshold``, or ``not_positive``, in which case the score is null.
    """
    trip_fares = _build_trip_features(events, grid).join(
        _get_finite_fares(fares), "ride_id"
    )
    trip_fares = ScratchSpace(events.sparkSession).materialize(trip_fares)
    scored = trip_fares.withColumn(
        "expected_fare", FARE_MODEL.prediction(FARE_MODEL.fit(trip_fares))
    )
    scored = scored.withColumn("miss", expr("log(actual_fare / expected_fare)"))
    q1, median, q3 = scored.agg(percentile_approx("miss", [0.25, 0.5, 0.75])).first()[0]
    robust_stddev = max((q3 - q1) / _STANDARD_NORMAL_IQR, _MIN_SPREAD)

    score = (col("miss") - median) / robust_stddev
    reason = (
        when(score.isNull(), "not_positive")
        .when(score > threshold, "too_high")
        .when(score < -threshold, "too_low")
    )
    columns = ("ride_id", "start_time", "km", "seconds", "actual_fare", "expected_fare")
    return scored.select(*columns, score.alias("score"), reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def _build_trip_features(events: DataFrame, grid: Grid) -> DataFrame:
    feature_cols = TRIP_LINE.km().alias("km"), utc_hour("start_time").alias("hour")
    log_time = f"if(seconds BETWEEN 1 AND {MAX_TRIP_DURATION_S}, log1p(seconds / {_SECONDS_OFFSET}), NULL)"
    trips = city_trips(events, grid).select(
        "ride_id", "start_time", "seconds", *feature_cols
    )
    return trips.selectExpr(
        "*",
        f"if(km > 0, log(km + {KM_OFFSET}), NULL) AS log_km",
        f"{log_time} AS log_time",
    )


def _get_finite_fares(fares: DataFrame) -> DataFrame:
    return (
        ride_fares(fares)
        .where(is_finite("total_fare"))
        .selectExpr("ride_id", "total_fare AS actual_fare")
    )


def _train_and_test(
    spec: LogLinear,
    trips: DataFrame,
    cutoff: datetime,
    prediction_col: str,
    output: str,
) -> DataFrame:
    """Train and save a model on trips before ``cutoff``, then score the rest. The baseline is the training median."""
    is_training = col("start_time") < timestamp_literal(cutoff)
    with ScratchSpace(trips.sparkSession) as scratch:
        trips = scratch.materialize(trips)
        training_trips = trips.where(is_training)
        spec.fit(training_trips).save(f"{output}/model")
        median = training_trips.agg(
            percentile_approx(spec.label, 0.5).cast("double")
        ).scalar()

        prediction = spec.prediction(
            LinearRegressionModel.load(f"{output}/model")
        ).alias(prediction_col)
        scored = trips.where(~is_training).select(
            "ride_id", spec.label, prediction, median.alias("baseline")
        )
        return write_predictions(scored, spec.label, prediction_col, output)
