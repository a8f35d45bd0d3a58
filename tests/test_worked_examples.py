"""Small test cases with hand-calculated expected results. All rows are synthetic."""

import math

import pytest

from tallyline.functions.geo import KM_PER_DEGREE
from tallyline.jobs.cells.reads import profile_cell_disorder
from tallyline.jobs.orders.sales import related_books
from tallyline.jobs.ride_files.ingest import audit_fare_files
from tallyline.jobs.ride_streams.fares import top_tip_earners
from tallyline.jobs.titles.leaderboard import (
    LEADERBOARD,
    find_surges,
    leaderboard_banners,
)
from tallyline.jobs.titles.topic import find_outages
from tallyline.jobs.trips.sharing import find_shareable_trips
from tallyline.jobs.trips.traffic import best_pickup_cells
from tallyline.jobs.trips.work import empty_driving
from tallyline.sources.tables import (
    BOOK_ORDERS,
    FARE_LINES,
    ORDER_CELLS,
    RIDE_EVENTS,
    RIDE_FARES,
    TITLE_FEED,
)
from tallyline.streaming.run import StreamRun
from tests.support import (
    TAXI_RANK,
    FileFeed,
    at,
    fare,
    make_dataframe,
    ride_event,
    rows,
)


def sales(spark, *counts_per_period):
    messages = (
        (0, 0, 0, at(300 * period_index), title)
        for period_index, counts in enumerate(counts_per_period)
        for title, count in zip("abcde", counts)
        for _ in range(count)
    )
    return make_dataframe(spark, TITLE_FEED, messages)


def test_uniform_growth_is_not_a_surge(spark):
    assert (
        rows(find_surges(sales(spark, [1_000] * 5, [1_300] * 5, [], [9_000, 1]))) == []
    )


def test_surge_is_detected_when_total_sales_decline(spark):
    # The second period has a third of all sales, so 30 of this title's 90 sales are expected there.
    (surge,) = rows(find_surges(sales(spark, [40, 160], [50, 50])))
    assert surge == (at(300), "a", 50, 40, pytest.approx(20 / math.sqrt(20)))


def test_banners_list_titles_in_rank_order(spark):
    rankings = [
        (at(0), at(5), 2, "B", 9),
        (at(0), at(5), 1, "A", 12),
        (at(5), at(10), 1, "", 1),
    ]
    banners_df = leaderboard_banners(make_dataframe(spark, LEADERBOARD, rankings))
    assert rows(banners_df) == [(at(5), "1. A (12) | 2. B (9)"), (at(10), "1.  (1)")]


def test_only_gaps_over_one_minute_are_outages(spark):
    messages = [(0, 0, 0, at(seconds), None) for seconds in (0, 60, 120.5, 130, 1_000)]
    outages_df = find_outages(make_dataframe(spark, TITLE_FEED, messages))
    assert rows(outages_df) == [(at(60), at(120.5), 60.5), (at(130), at(1_000), 870.0)]


def test_lags_are_measured_across_blocks_of_rows(spark, many_partitions):
    seconds_by_seq = {
        -9: 100,
        1: 90,
        2: -5,
        10**6: 89,
        10**6 + 1: 200,
        10**12: 200,
        10**15: 150,
    }
    cells_df = make_dataframe(
        spark,
        ORDER_CELLS,
        [
            (seq, "r", "f", "q", 1000 * seconds, None)
            for seq, seconds in seconds_by_seq.items()
        ],
    )
    assert rows(profile_cell_disorder(cells_df, delays_s=[0, 10, 50])) == [
        (0, 6, 3, 50),
        (10, 6, 2, 50),
        (50, 6, 0, 50),
    ]


def test_fare_file_audit_groups_by_first_validation_error(spark):
    prefix = "1,2,3,2024-01-01 00:00:00,CSH,,,"
    lines = [
        (5, "a", f"{prefix}1e39"),
        (4, "a", f"{prefix}1"),
        (6, "a", prefix),
        (7, "b", f"x{prefix}x"),
        (8, "b", f"{prefix}x"),
    ]
    expected = [
        ("a", "field_count", 1, 6),
        ("a", "valid", 2, 4),
        ("b", "amount", 1, 8),
        ("b", "ride_id", 1, 7),
    ]
    assert rows(audit_fare_files(make_dataframe(spark, FARE_LINES, lines))) == expected


def test_empty_driving_excludes_legs_spanning_a_break(spark):
    legs = [(0, 40.625, 40.75), (700, 40.875, 40.625), (9_000, 40.75, 40.875)]
    trips = [
        ride_event(
            start,
            start,
            "END",
            start,
            start + 600,
            pickup=(-74, pickup_lat),
            dropoff=(-74, dropoff_lat),
        )
        for start, pickup_lat, dropoff_lat in legs
    ]
    expected = (1, KM_PER_DEGREE / 2, 1, KM_PER_DEGREE / 8)
    assert rows(empty_driving(make_dataframe(spark, RIDE_EVENTS, trips))) == [
        pytest.approx(expected)
    ]


def test_overflowing_fare_totals_are_clamped_without_failing_jobs(spark, tmp_path):
    fares = [
        fare(ride_id, ride_id, total=amount, tip=amount, driver=ride_id // 2)
        for ride_id, amount in enumerate([1e20, 3e38, 2])
    ]
    pickups_df = make_dataframe(
        spark,
        RIDE_EVENTS,
        [ride_event(ride_id, ride_id, "START", 1800 * ride_id) for ride_id in range(3)],
    )
    assert rows(
        best_pickup_cells(pickups_df, make_dataframe(spark, RIDE_FARES, fares)),
        "revenue_cents",
    ) == [(200,), (2**63 - 1,)]
    feed = FileFeed(spark, RIDE_FARES, tmp_path).deliver(fares)
    run = StreamRun(spark, tmp_path / "job", one_batch=True)
    assert rows(top_tip_earners(feed.stream(), run).read(), "place", "tip_cents") == [
        (1, 2**63 - 1),
        (2, 200),
    ]


def test_customer_who_buys_every_book_counts_as_shared_buyer(spark):
    baskets = {"library": "ABCD", "ann": "ABA", "bob": "BC", "cy": "BC", "dee": "D"}
    orders = [
        (0, customer, book, 1.0)
        for customer, books in baskets.items()
        for book in books
    ] + [(0, "dee", "A", -1.0)]
    assert rows(related_books(make_dataframe(spark, BOOK_ORDERS, orders))) == [
        ("A", 1, "B", 2, 2 / 4),
        ("B", 1, "C", 3, 3 / 4),
        ("B", 2, "A", 2, 2 / 4),
        ("C", 1, "B", 3, 3 / 4),
    ]


def test_trip_matches_closest_departure_from_another_taxi(spark):
    # Each trip is (taxi ID, start time in seconds, grid columns east of TAXI_RANK).
    trips = [
        (1, 0, 0),
        (1, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
        (3, 600, 2),
        (4, 1201, 2),
        (5, 0, -3),
    ]
    events = [
        ride_event(
            ride_id,
            ride_id,
            "END",
            start,
            taxi=taxi_id,
            pickup=(TAXI_RANK[0] + 0.0014 * columns_east, TAXI_RANK[1]),
        )
        for ride_id, (taxi_id, start, columns_east) in enumerate(trips)
    ]
    expected = [
        (0, 3, 0),
        (1, 3, 0),
        (2, 3, 0),
        (3, 0, 0),
        (4, 0, 600),
        (5, None, None),
        (6, None, None),
    ]
    assert (
        rows(find_shareable_trips(make_dataframe(spark, RIDE_EVENTS, events)))
        == expected
    )
