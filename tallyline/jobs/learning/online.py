"""Online learning and prediction of travel times on the ride stream.

Training examples are grouped into generations by stream position, each 5% the size of all earlier ones
combined. Only sufficient statistics per generation and hour of day are stored. Each ride is scored using
the generations that were complete when it arrived. The model therefore keeps learning within a large
micro-batch, never leaks future data into a prediction, and is independent of batch boundaries.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, ifnull, lit, log, struct, when

from tallyline.functions.geo import CITY_GRID, Grid
from tallyline.functions.numbers import count_below
from tallyline.functions.times import seconds_between, utc_hour
from tallyline.jobs import job
from tallyline.jobs.learning.trip_models import KM_OFFSET
from tallyline.operators.ordered import with_running_aggregates
from tallyline.operators.taxi import MAX_TRIP_DURATION_S, TRIP_LINE, is_trip_in_bounds
from tallyline.plans.lineage import ScratchSpace, cached
from tallyline.sinks.tables import AppendTable, KeyedTable
from tallyline.sources.literals import literal_table
from tallyline.sources.tables import RIDE_EVENTS
from tallyline.streaming.firsts import first_record_per_kind
from tallyline.streaming.run import StreamRun

# At this growth rate even 2**63 examples produce fewer than 900 generations, which bounds the model's size.
_GENERATION_GROWTH_FACTOR = 1.05

# The model is y = slope * x + intercept + hour effect, where y = log(seconds) and x = log(km + offset).
# The prior is three minutes per kilometre, with the weight of one example.
_PRIOR = np.array([1.0, math.log(180), *[0.0] * 24])

_SUMS_SCHEMA = "generation int, hour int, first_seq bigint, n bigint, x double, y double, xx double, xy double"
_COEFFICIENTS_SCHEMA = "known int, hour int, slope double, level double"
_MERGE_AGGREGATES = {"first_seq": F.min} | dict.fromkeys(
    ("n", "x", "y", "xx", "xy"), F.sum
)


class OnlinePredictions:
    """Output tables for the predicted and actual ride durations."""

    def __init__(self, run: StreamRun) -> None:
        self.predictions: AppendTable = run.append_table(
            "predictions", "ride_id bigint, predicted_seconds double"
        )
        self.outcomes: AppendTable = run.append_table(
            "outcomes", "ride_id bigint, actual_seconds bigint"
        )

    def read(self) -> DataFrame:
        joined = self.predictions.read().join(self.outcomes.read(), "ride_id", "left")
        return joined.select("ride_id", "actual_seconds", "predicted_seconds")


@job(events=RIDE_EVENTS)
def predict_while_learning(
    events: DataFrame, run: StreamRun, *, grid: Grid = CITY_GRID
) -> OnlinePredictions:
    """Append a predicted duration for each starting ride, from a model trained on the rides that ended before it.

    Only each ride's first START and first END are used, and only if the trip is within the bounding box.
    """
    results = OnlinePredictions(run)
    model_table = run.keyed_table("model", _SUMS_SCHEMA, ["generation", "hour"])
    payload = struct(
        "seq",
        is_trip_in_bounds(grid).alias("inside"),
        utc_hour("start_time").alias("hour"),
        log(TRIP_LINE.km() + KM_OFFSET).alias("x"),
        seconds_between("start_time", "end_time").alias("actual_seconds"),
    )
    event_kinds = {
        "pickup": when(col("is_start"), payload),
        "trip": when(~col("is_start"), payload),
    }
    is_training_example = f"trip_is_new AND trip.inside AND trip.actual_seconds BETWEEN 1 AND {MAX_TRIP_DURATION_S}"

    def train_and_predict(rides: DataFrame, batch_id: int) -> None:
        updates = rides.selectExpr(
            "ride_id",
            f"if({is_training_example}, trip, NULL) AS example",
            "if(pickup_is_new AND pickup.inside, pickup, NULL) AS pickup",
            # Avoid target leakage: if END arrives before START, the ride must not be predicted from its own label.
            "least(pickup.seq, trip.seq) AS first_seen",
        )
        with cached(updates):
            examples = updates.where("example IS NOT NULL").select(
                "ride_id", "example.*"
            )
            pickups = updates.where("pickup IS NOT NULL").select(
                "ride_id", "pickup.*", "first_seen"
            )
            results.outcomes.append(examples, batch_id)
            results.predictions.append(
                _predict(pickups, _update_model(model_table, examples, batch_id)),
                batch_id,
            )

    run.each_batch(
        "model",
        first_record_per_kind(events, ["ride_id"], event_kinds),
        train_and_predict,
        "update",
    )
    return results


def _update_model(
    model_table: KeyedTable, examples: DataFrame, batch_id: int
) -> pd.DataFrame:
    """Merge the examples into the stored sufficient statistics, and return the full updated table."""
    previous_count = ifnull(
        model_table.read(before=batch_id).agg(F.sum("n")).scalar(), lit(0)
    )
    with ScratchSpace(model_table.spark) as scratch:
        observations = examples.selectExpr(
            "seq", "hour", "x", "log(actual_seconds) AS y", "1 AS number"
        )
        increments = (
            with_running_aggregates(
                observations, [], ["seq"], {"number": F.sum}, scratch=scratch
            )
            .withColumn(
                "generation",
                log(_GENERATION_GROWTH_FACTOR, previous_count + col("number")).cast(
                    "int"
                ),
            )
            .selectExpr("*", "seq AS first_seq", "1 AS n", "x * x AS xx", "x * y AS xy")
        )
        model_table.upsert(
            model_table.folded(increments, _MERGE_AGGREGATES, before=batch_id), batch_id
        )
    return model_table.read(before=batch_id + 1).toArrow().to_pandas()


def _predict(pickups: DataFrame, sums: pd.DataFrame) -> DataFrame:
    """Predict each ride's duration from the generations that were complete when its first event arrived."""
    generations = [rows for _, rows in sums.groupby("generation")]
    generation_starts = [rows.first_seq.min() for rows in generations[1:]]
    coefficients = literal_table(
        pickups.sparkSession, _fit_ridge_coefficients(generations), _COEFFICIENTS_SCHEMA
    )
    return (
        pickups.withColumn("known", count_below(generation_starts, "first_seen"))
        .join(broadcast(coefficients), ["known", "hour"])
        .selectExpr(
            "ride_id",
            f"least(greatest(exp(slope * x + level), 1), {MAX_TRIP_DURATION_S}) AS predicted_seconds",
        )
    )


def _fit_ridge_coefficients(
    generations: list[pd.DataFrame],
) -> list[tuple[int, int, float, float]]:
    """Fit a ridge regression on the first n = 0, 1, 2, ... generations and return (n, hour, slope, intercept) rows."""
    slope_basis = np.eye(len(_PRIOR))[0]
    hour_encoding = np.hstack([np.zeros((24, 1)), np.ones((24, 1)), np.eye(24)])
    xtx, xty = np.eye(len(_PRIOR)), _PRIOR.copy()
    fits = [_PRIOR]
    for sums in generations:
        design = hour_encoding[sums.hour]
        cross = np.outer(slope_basis, sums.x.to_numpy() @ design)
        xtx += (
            sums.xx.sum() * np.outer(slope_basis, slope_basis)
            + cross
            + cross.T
            + (design.T * sums.n.to_numpy()) @ design
        )
        xty += sums.xy.sum() * slope_basis + sums.y.to_numpy() @ design
        fits.append(np.linalg.solve(xtx, xty))
    return [
        (n, hour, fit[0], intercept)
        for n, fit in enumerate(fits)
        for hour, intercept in enumerate(hour_encoding @ fit)
    ]
