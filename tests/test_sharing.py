"""Test that shareable trip matching is exact and shuffles each trip only a few times. All trips are synthetic."""

import random

import pytest
from pyspark.sql.functions import expr

from tallyline.functions.geo import CITY_GRID
from tallyline.jobs.trips import sharing
from tallyline.jobs.trips.sharing import find_shareable_trips
from tallyline.sources.tables import RIDE_EVENTS
from tests.support import make_dataframe, ride_event, rows


def point(column, row):
    return CITY_GRID.west + CITY_GRID.lon_step * (
        column + 0.5
    ), CITY_GRID.north - CITY_GRID.lat_step * (row + 0.5)


def make_ride_events(spark, trips):
    end_events = (
        ride_event(
            seq,
            ride_id,
            "END",
            start,
            taxi=taxi_id,
            pickup=point(*route[:2]),
            dropoff=point(*route[2:]),
        )
        for seq, (ride_id, taxi_id, start, route) in enumerate(trips)
    )
    return make_dataframe(spark, RIDE_EVENTS, end_events)


def random_trips(count, taxis, starts, cells):
    rng = random.Random(count)
    ride_ids = rng.sample(range(2**62, 2**62 + count), count)
    return [
        (ride_id, rng.choice(taxis), rng.choice(starts), rng.choices(cells, k=4))
        for ride_id in ride_ids
    ]


def brute_force_ride_matches(trips, near_cells, max_gap_s):
    for ride_id, taxi_id, start, route in sorted(trips):
        matches = (
            (abs(start - other_start), other_ride_id)
            for other_ride_id, other_taxi_id, other_start, other_route in trips
            if abs(start - other_start) <= max_gap_s
            and taxi_id != other_taxi_id
            and None not in (taxi_id, other_taxi_id)
            if all(
                abs(coord - other_coord) <= near_cells
                for coord, other_coord in zip(route, other_route)
            )
        )
        gap_s, matched_ride_id = min(matches, default=(None, None))
        yield ride_id, matched_ride_id, gap_s


def test_shuffle_records_per_trip_are_bounded_without_broadcast_joins(
    spark, set_conf, task_metrics_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    events_df = make_ride_events(
        spark, random_trips(5_000, range(100), range(100_000), range(200))
    )
    task_metrics, result_df = task_metrics_of(lambda: find_shareable_trips(events_df))
    assert result_df.count() == 5_000
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )
        < 8 * 5_000
    )


@pytest.mark.parametrize(
    "near_cells, gap_s, taxis, starts, cells",
    [
        pytest.param(
            2, 600, range(50), range(0, 30_000, 100), range(27, 39), id="sparse"
        ),
        pytest.param(
            2,
            600,
            [1] * 30 + [2, None],
            range(30_000),
            range(31, 36),
            id="one busy taxi",
        ),
        pytest.param(1, 2, range(3), range(70), range(14, 20), id="many ties"),
        pytest.param(
            1, 1, [1, 1, 1, 2, 3, None], range(4), [16, 17], id="repeated departures"
        ),
        pytest.param(0, 0, range(3), range(60), range(2), id="no reach"),
        pytest.param(
            30, 10**16, range(3), range(-2 * 10**9, 10**9), range(250), id="long reach"
        ),
    ],
)
def test_shareable_trips_match_brute_force(
    spark, monkeypatch, near_cells, gap_s, taxis, starts, cells
):
    monkeypatch.setattr(sharing, "_BUNDLE_TRIPS", 10)
    trips = random_trips(1_200, taxis, starts, cells)
    result_df = find_shareable_trips(
        make_ride_events(spark, trips), near_cells=near_cells, longest_gap_s=gap_s
    )
    assert rows(result_df) == list(brute_force_ride_matches(trips, near_cells, gap_s))


def test_trip_with_null_start_time_is_never_matched(spark):
    events_df = make_ride_events(
        spark, [(ride_id, ride_id, 0, [5] * 4) for ride_id in range(3)]
    )
    events_df = events_df.withColumn(
        "start_time", expr("if(ride_id > 0, start_time, NULL)")
    )
    assert rows(find_shareable_trips(events_df)) == [
        (0, None, None),
        (1, 2, 0),
        (2, 1, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_shareable_trips(make_ride_events(spark, []))) == []
