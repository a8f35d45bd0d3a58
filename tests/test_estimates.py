"""Tests that estimates stay within their documented error bounds of the exact counts."""

import collections

import pyarrow.parquet as pq
import pytest
from tallyline.jobs.titles.estimates import estimate_hot_titles
from tallyline.jobs.titles.queries import (
    approx_hot_titles,
    approx_sliding_distinct_titles,
    job_hot_titles_wall_clock,
)
from tallyline.jobs.trips.estimates import estimate_active_taxis, summarize_taxi_hours
from tallyline.jobs.trips.queries import (
    approx_distinct_taxis,
    approx_trip_time_quantiles,
)
from tallyline.jobs.words.streams import keep_heavy_words
from tallyline.sources.tables import RIDE_EVENTS, TEXT_LINES, TITLE_FEED
from tallyline.streaming.run import StreamRun
from tests.comparison import connect_duckdb
from tests.support import (
    FileFeed,
    at,
    make_dataframe,
    delete_last_commits,
    ride_event,
    rows,
)


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("share, sketches", [(0.001, 8), (0.02, 1)])
def test_finds_heavy_hitters_across_restart(
    spark, sample_data, tmp_path, share, sketches
):
    lines = pq.read_table(TEXT_LINES.path_in(sample_data))
    words = [
        word
        for line in lines["line"].drop_null().to_pylist()
        for word in line.split(" ")
        if len(word) > 2
    ]
    counts = collections.Counter(words)
    threshold = share * len(words)

    feed = FileFeed(spark, TEXT_LINES, tmp_path)
    for batch in (lines[:700], lines[700:]):
        run = StreamRun(spark, tmp_path / "job")
        heavy_hitters = rows(
            keep_heavy_words(
                feed.deliver(batch).stream(), run, share=share, sketches=sketches
            ).read()
        )
        delete_last_commits(tmp_path / "job")

    assert (
        {word for word, _, _ in heavy_hitters}
        >= {word for word, count in counts.items() if count > threshold}
        > set()
    )
    for word, estimate, total in heavy_hitters:
        assert (
            total == len(words)
            and counts[word] >= threshold / 2
            and abs(estimate - counts[word]) <= threshold / 2
        )


def test_saturated_sketch_still_returns_full_top_k(spark, tmp_path):
    titles = ["hit" if seq % 3 == 0 else f"title {seq}" for seq in range(30_000)]
    feed = FileFeed(spark, TITLE_FEED, tmp_path).deliver(
        [(seq, 0, seq, at(0), title) for seq, title in enumerate(titles)]
    )
    table = estimate_hot_titles(
        feed.stream(), StreamRun(spark, tmp_path / "job", one_batch=True), window_s=5
    )
    top_titles = rows(table.read(), "place", "title", "messages")
    counts = collections.Counter(titles)

    assert top_titles[0][1] == "hit" and len({title for _, title, _ in top_titles}) == 3
    assert all(
        title in counts and abs(estimate - counts[title]) <= 300
        for _, title, estimate in top_titles
    )


def test_distinct_taxis_per_hour_day_and_overall(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        WITH timed AS (SELECT taxi_id, epoch(if(is_start, start_time, end_time)) AS s FROM ride_events)
        SELECT 'hour', to_timestamp(floor(s / 3600) * 3600), count(*), count(DISTINCT taxi_id) FROM timed GROUP BY 2
        UNION ALL
        SELECT 'day', to_timestamp(floor(s / 86400) * 86400), count(*), count(DISTINCT taxi_id) FROM timed GROUP BY 2
        UNION ALL
        SELECT 'all', to_timestamp(floor(min(s) / 86400) * 86400), count(*), count(DISTINCT taxi_id) FROM timed
    """)
    for actual, expected in zip(
        rows(approx_distinct_taxis(spark, data_dir)),
        sorted(exact.fetchall()),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and is_within_tolerance(
            actual[3], expected[3]
        )


def test_merges_taxi_summaries_across_loads(spark, tmp_path):
    for load_name, taxis in [
        ("a", range(20_000)),
        ("b", range(10_000, 30_000)),
        ("a", range(5)),
    ]:
        events = make_dataframe(
            spark,
            RIDE_EVENTS,
            [ride_event(taxi, taxi, "START", taxi=taxi) for taxi in taxis],
        )
        summaries = summarize_taxi_hours(events, str(tmp_path), load_name)
    periods = rows(estimate_active_taxis(summaries.read()), "events", "taxis")
    assert len(periods) == 3 and all(
        events == 40_000 and is_within_tolerance(taxis, 30_000)
        for events, taxis in periods
    )


def test_trip_time_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT hour(make_timestamp(epoch_us(start_time))), list(seconds ORDER BY seconds)
        FROM (
            SELECT start_time, epoch(end_time) - epoch(start_time) AS seconds FROM ride_events WHERE NOT is_start
            QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq) = 1
        )
        WHERE seconds > 0
        GROUP BY 1
    """)
    estimated = rows(approx_trip_time_quantiles(spark, data_dir))
    for (hour, trips, *quantiles), (exact_hour, durations) in zip(
        estimated, sorted(exact.fetchall()), strict=True
    ):
        assert (hour, trips) == (exact_hour, len(durations))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, seconds in enumerate(durations, start=1)
                if seconds == estimate
            ]
            assert any(
                abs(rank - probability * trips) <= 0.002 * trips + 1 for rank in ranks
            )


def test_backlog_falls_into_sixty_processing_time_windows(spark, sample_data):
    titles = (
        pq.read_table(TITLE_FEED.path_in(sample_data))["title"].drop_null().to_pylist()
    )
    top_titles = sorted(
        collections.Counter(titles).items(), key=lambda entry: (-entry[1], entry[0])
    )[:3]
    expected = [
        (rank, *entry)
        for rank, entry in enumerate(top_titles, start=1)
        for _ in range(60)
    ]
    assert (
        rows(
            job_hot_titles_wall_clock(spark, sample_data), "place", "title", "messages"
        )
        == expected
    )
