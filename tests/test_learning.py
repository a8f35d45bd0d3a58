"""Tests that models outperform their baselines on held-out data without target leakage."""

import json

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, when

from tallyline.functions.geo import CITY_GRID
from tallyline.functions.times import timestamp_literal
from tallyline.jobs.learning import queries
from tallyline.jobs.learning.demand import forecast_pickups
from tallyline.jobs.learning.evaluation import REPORT_NAME
from tallyline.jobs.learning.online import predict_while_learning
from tallyline.jobs.learning.queries import TRAINING_CUTOFF
from tallyline.jobs.learning.stands import site_taxi_stands
from tallyline.jobs.learning.trip_models import (
    flag_fares,
    learn_fares,
    learn_travel_time,
)
from tallyline.operators.taxi import city_pickups, city_trips
from tallyline.sources.tables import RIDE_EVENTS, RIDE_FARES
from tallyline.streaming.run import StreamRun
from tests.support import (
    FileFeed,
    make_dataframe,
    delete_last_commits,
    ride_event,
    rows,
)


@pytest.fixture
def events(spark, sample_data):
    return RIDE_EVENTS.read_in(spark, sample_data)


@pytest.fixture
def fares(spark, sample_data):
    return RIDE_FARES.read_in(spark, sample_data)


def is_held_out():
    return col("start_time") >= timestamp_literal(TRAINING_CUTOFF)


def read_report(folder):
    return json.loads((folder / REPORT_NAME).read_text())


def mean_absolute_error(pairs):
    return np.mean(
        [abs(actual - predicted) for actual, predicted in pairs if actual is not None]
    )


def test_travel_time_model_beats_median_baseline(events, tmp_path):
    predictions = rows(learn_travel_time(events, TRAINING_CUTOFF, str(tmp_path)))
    trips = city_trips(events, CITY_GRID).where("seconds BETWEEN 1 AND 7200")
    median = np.median(rows(trips.where(~is_held_out()), "seconds"))
    assert [trip[:2] for trip in predictions] == rows(
        trips.where(is_held_out()), "ride_id", "seconds"
    )

    report = read_report(tmp_path)
    assert report["model_mae"] == pytest.approx(
        mean_absolute_error(trip[1:] for trip in predictions)
    )
    baseline_mae = mean_absolute_error((trip[1], median) for trip in predictions)
    assert report["baseline_mae"] == pytest.approx(baseline_mae, rel=1e-3)
    assert report["model_mae"] <= 0.7 * report["baseline_mae"]


def test_fare_model_beats_median_baseline_without_target_leakage(
    events, fares, tmp_path
):
    predictions = rows(
        learn_fares(events, fares, TRAINING_CUTOFF, str(tmp_path / "all"))
    )
    report = read_report(tmp_path / "all")
    assert report["model_mae"] == pytest.approx(
        mean_absolute_error(trip[1:] for trip in predictions)
    )
    assert report["model_mae"] <= 0.5 * report["baseline_mae"]

    training_fares = fares.join(
        city_trips(events, CITY_GRID).where(is_held_out()), "ride_id", "left_anti"
    )
    unlabeled_predictions = rows(
        learn_fares(events, training_fares, TRAINING_CUTOFF, str(tmp_path / "blind"))
    )
    assert unlabeled_predictions == [
        (ride_id, None, pytest.approx(fare)) for ride_id, _, fare in predictions
    ]


def test_empty_training_set_is_rejected(events, tmp_path):
    with pytest.raises(ValueError, match="no examples"):
        learn_travel_time(events.where(is_held_out()), TRAINING_CUTOFF, str(tmp_path))


def test_inflated_fares_are_flagged_with_few_false_positives(events, fares):
    is_inflated = col("ride_id") % 50 == 0
    tampered = fares.withColumn(
        "total_fare", col("total_fare") * when(is_inflated, 4).otherwise(1)
    )
    flagged = flag_fares(events, tampered).withColumn("inflated", is_inflated)
    counts = dict(rows(flagged.groupBy("inflated").count()))
    paid_trips = city_trips(events, CITY_GRID).join(fares, "ride_id", "left_semi")
    assert counts[True] >= 0.95 * paid_trips.where(is_inflated).count()
    assert counts[False] <= 0.01 * paid_trips.count()


def test_forecasts_beat_mean_baselines_without_lookahead(events, tmp_path):
    forecasts = rows(forecast_pickups(events, TRAINING_CUTOFF, str(tmp_path / "all")))
    training_pickups = city_pickups(events, CITY_GRID).where(~is_held_out())
    top_cells = (
        training_pickups.groupBy("cell_id")
        .count()
        .orderBy(desc("count"), "cell_id")
        .take(20)
    )
    assert [forecast[0] for forecast in forecasts] == sorted(
        [cell for cell, _ in top_cells] * 48
    )

    actual, predicted = np.array([forecast[2:] for forecast in forecasts]).T
    global_mean = sum(count for _, count in top_cells) / 20 / 120
    report = read_report(tmp_path / "all")
    assert report["model_mse"] == pytest.approx(np.mean((actual - predicted) ** 2))
    assert report["model_mse"] <= min(
        0.8 * np.mean((actual - global_mean) ** 2), report["baseline_mse"]
    )

    forecasts_without_holdout = rows(
        forecast_pickups(
            training_pickups.select(*events.columns),
            TRAINING_CUTOFF,
            str(tmp_path / "blind"),
        )
    )
    assert [forecast[3] for forecast in forecasts_without_holdout] == pytest.approx(
        predicted
    )


def test_stand_clusters_are_compact_and_converged(events):
    stands = rows(site_taxi_stands(events))
    centroids = np.array([stand[1:3] for stand in stands])
    assert [stand[0] for stand in stands] == list(
        range(20)
    ) and centroids.tolist() == sorted(centroids.tolist())

    points = np.array(rows(city_pickups(events, CITY_GRID), "start_lon", "start_lat"))
    scale = np.array([0.758, 1])
    squared_distances = (((points[:, None] - centroids) * scale) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    assert [stand[3] for stand in stands] == np.bincount(labels).tolist()

    def compute_inertia(cluster):
        return (((cluster - cluster.mean(axis=0)) * scale) ** 2).sum()

    assert squared_distances.min(axis=1).sum() <= 0.2 * compute_inertia(points)
    assert (
        sum(compute_inertia(points[labels == label]) for label in range(20))
        > 0.95 * squared_distances.min(axis=1).sum()
    )


@pytest.mark.parametrize("places, expected", [(0, 0), (2, 2), (30, 4)])
def test_stand_count_within_one_cell_is_capped_by_distinct_locations(
    spark, places, expected
):
    points = [(-73.9857, 40.7484 - i * 1e-5) for i in range(places)] * 2
    events = make_dataframe(
        spark,
        RIDE_EVENTS,
        [ride_event(i, i, "START", pickup=point) for i, point in enumerate(points)],
    )
    sizes = [size for (size,) in rows(site_taxi_stands(events, stands=4), "pickups")]
    assert len(sizes) == expected and sum(sizes) == len(points)


def test_online_predictions_beat_median_baseline(spark, sample_data, events):
    predictions = queries.stream_learn_travel_time(spark, sample_data)
    starts = city_pickups(events, CITY_GRID).where(
        CITY_GRID.contains("end_lon", "end_lat")
    )
    labels = (
        city_trips(events, CITY_GRID)
        .where("seconds BETWEEN 1 AND 7200")
        .select("ride_id", "seconds")
    )
    expected = starts.join(labels, "ride_id", "left")
    assert rows(predictions, "ride_id", "actual_seconds") == rows(
        expected, "ride_id", "seconds"
    )

    recent = starts.where(col("received_at") >= timestamp_literal(TRAINING_CUTOFF))
    pairs = rows(
        predictions.join(recent, "ride_id", "left_semi").dropna(),
        "actual_seconds",
        "predicted_seconds",
    )
    median = np.median([actual for actual, _ in pairs])
    assert mean_absolute_error(pairs) <= 0.8 * mean_absolute_error(
        (actual, median) for actual, _ in pairs
    )


def test_online_predictions_are_unaffected_by_future_data_or_restarts(
    spark, small_data, tmp_path
):
    single_batch_predictions = dict(
        rows(
            queries.stream_learn_travel_time(spark, small_data),
            "ride_id",
            "predicted_seconds",
        )
    )
    records = pq.read_table(RIDE_EVENTS.path_in(small_data))
    is_early = pc.field("seq") < pc.mean(records["seq"]).as_py()

    feed = FileFeed(spark, RIDE_EVENTS, tmp_path)
    for batch in (records.filter(is_early), records.filter(~is_early)):
        results = predict_while_learning(
            feed.deliver(batch).stream(), StreamRun(spark, tmp_path / "job")
        )
        delete_last_commits(tmp_path / "job")
    predictions = rows(results.predictions.read())
    assert len(predictions) == len(single_batch_predictions) and dict(
        predictions
    ) == pytest.approx(single_batch_predictions)


def test_ride_end_event_does_not_leak_into_its_own_prediction(spark, tmp_path):
    def predict(duration_s):
        ends = [
            ride_event(seq, seq, "END", 0, duration_s if seq == 3 else 600)
            for seq in range(6)
        ]
        feed = FileFeed(spark, RIDE_EVENTS, tmp_path / str(duration_s)).deliver(
            [*ends, ride_event(9, 3, "START")]
        )
        run = StreamRun(spark, tmp_path / f"job{duration_s}")
        return rows(predict_while_learning(feed.stream(), run).predictions.read())

    assert predict(60) == predict(6000) != []


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_travel_time,
        queries.predict_fare,
        queries.stream_learn_travel_time,
    ],
)
def test_predictions_on_edge_case_rows_are_finite_and_positive(
    spark, awkward_data, query
):
    predictions = [row[-1] for row in rows(query(spark, awkward_data))]
    assert predictions and all(0 < prediction < np.inf for prediction in predictions)
