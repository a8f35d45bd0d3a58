"""Tests for streaming jobs on unbounded input. The ride lines are synthetic."""

import gzip
import shutil
import time
from datetime import UTC, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from tallyline.jobs.cells.mirror import mirror_cells
from tallyline.jobs.cells.reads import change_feed
from tallyline.jobs.ride_files.totals import count_ride_events
from tallyline.jobs.ride_streams.arrivals import (
    alert_silent_taxis,
    count_in_fixed_batches,
)
from tallyline.jobs.ride_streams.events import count_timely_events, popular_cells
from tallyline.jobs.ride_streams.fares import top_tip_earners
from tallyline.jobs.ride_streams.pickups import attach_fares, keep_overdue_alerts
from tallyline.jobs.titles.leaderboard import count_titles, hot_titles
from tallyline.jobs.titles.topic import land_messages, publish_titles, stamp_messages
from tallyline.sources.tables import ORDER_CELLS, RIDE_EVENTS, RIDE_FARES, TITLE_FEED
from tallyline.sources.text import TEXT_FILES
from tallyline.sources.topics import TITLES, open_topic
from tallyline.streaming.run import InputEndedError, Mode, StreamRun
from tests.support import (
    FileFeed,
    at,
    fare,
    make_dataframe,
    delete_last_commits,
    ride_event,
    rows,
)

COUNTING_JOBS = [
    count_ride_events,
    count_timely_events,
    top_tip_earners,
    count_in_fixed_batches,
    alert_silent_taxis,
]


def message(seq, title, seconds=0):
    return seq, 0, seq, at(seconds), title


def version(seq, ts_ms, row_key="r", value=None):
    return seq, row_key, "cf1", "name", ts_ms, value


def late_rows(spark, tmp_path, *columns):
    return rows(spark.read.parquet(str(tmp_path / "job/late_rows")), *columns)


def write_ride_file(path, *seconds, extra=""):
    lines = "".join(
        f"1,START,{at(second):%Y-%m-%d %H:%M:%S},1970-01-01 00:00:00,,,,,1,1,1\n"
        for second in seconds
    )
    path.parent.mkdir(exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    staging_path.write_bytes(gzip.compress((lines + extra).encode()))
    staging_path.rename(path)


def wait_for_rows(run, table, min_rows):
    deadline = time.monotonic() + 120
    while table.read().count() < min_rows:
        assert time.monotonic() < deadline and all(
            query.isActive for query in run.queries.values()
        )
        time.sleep(0.5)


def test_windows_close_on_watermark_and_at_end_of_input(spark, tmp_path, caplog):
    def run_job(mode):
        counts = count_ride_events(
            TEXT_FILES.stream(spark, str(input_dir)),
            StreamRun(spark, tmp_path / "job", mode),
        )
        return rows(counts.read(), "window_start", "events")

    input_dir = tmp_path / "inbox"
    write_ride_file(input_dir / "a.gz", 0, 9, 10, 115, extra="broken\n")
    assert run_job(Mode.CATCH_UP) == [(at(0), 2)]
    delete_last_commits(tmp_path / "job")

    write_ride_file(input_dir / "b.gz", 5, 15, 300)
    assert run_job(Mode.CATCH_UP) == [(at(0), 2), (at(10), 2), (at(110), 1)]
    assert caplog.text.count("dropped late rows") == 1
    assert late_rows(spark, tmp_path, "file_name", "event_time") == [("b.gz", at(5))]
    assert (
        run_job(Mode.BACKLOG)
        == run_job(Mode.BACKLOG)
        == [(at(0), 2), (at(10), 2), (at(110), 1), (at(300), 1)]
    )
    loaded = spark.read.parquet(str(tmp_path / "job/rides"))
    assert rows(loaded.where("status = 'quarantined'"), "file_name", "line") == [
        ("a.gz", "broken")
    ]

    write_ride_file(input_dir / "c.gz", 1000)
    for mode in (Mode.BACKLOG, Mode.BACKLOG, Mode.CATCH_UP):
        with pytest.raises(InputEndedError):
            run_job(mode)


@pytest.mark.parametrize(
    "table, windowed_job, first, added",
    [
        (TITLE_FEED, count_titles, message(1, "a"), message(2, "b", 1000)),
        (
            ORDER_CELLS,
            partial(change_feed, cutoff_ms=10),
            version(1, 5),
            version(2, 50_000),
        ),
        (
            ORDER_CELLS,
            partial(change_feed, cutoff_ms=10),
            version(1, 50),
            version(2, 5),
        ),
    ],
)
def test_completed_backlog_rejects_new_input_on_every_rerun(
    spark, tmp_path, table, windowed_job, first, added
):
    feed = FileFeed(spark, table, tmp_path).deliver([first])
    result = windowed_job(
        feed.stream(), StreamRun(spark, tmp_path / "job", one_batch=True)
    )
    initial_rows = rows(result.read())
    feed.deliver([added])
    for _ in range(2):
        with pytest.raises(InputEndedError):
            windowed_job(feed.stream(), StreamRun(spark, tmp_path / "job"))
    assert rows(result.read()) == initial_rows != []


def test_far_future_timestamp_does_not_close_other_windows(spark, tmp_path):
    def run_job(mode):
        run = StreamRun(spark, tmp_path / "job", mode)
        return rows(
            count_ride_events(TEXT_FILES.stream(spark, str(input_dir)), run).read(),
            "window_start",
            "events",
        )

    input_dir = tmp_path / "inbox"
    far_future_s = 10**10
    write_ride_file(input_dir / "a.gz", 0, far_future_s)
    assert run_job(Mode.CATCH_UP) == []
    write_ride_file(input_dir / "b.gz", 1, 2, 200)
    assert run_job(Mode.CATCH_UP) == [(at(0), 3)]
    assert run_job(Mode.BACKLOG) == [(at(0), 3), (at(200), 1), (at(far_future_s), 1)]


def test_event_does_not_advance_watermark_past_its_arrival_time(spark, tmp_path):
    feed = FileFeed(spark, RIDE_EVENTS, tmp_path).deliver(
        [ride_event(1, 1, "START", 86_400, received=0)]
    )
    feed.deliver(
        *(
            [ride_event(seq, seq, "START", start)]
            for seq, start in enumerate([1, 2, 500], 2)
        )
    )
    top_cells = popular_cells(
        feed.stream(), StreamRun(spark, tmp_path / "job", Mode.CATCH_UP), window_s=300
    )
    assert rows(top_cells.read(), "window_start", "events") == [(at(0), 2)]


@pytest.mark.parametrize(
    "store", ["HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"]
)
def test_every_row_is_counted_or_routed_to_late_rows(spark, tmp_path, set_conf, store):
    set_conf(
        "spark.sql.streaming.stateStore.providerClass",
        f"org.apache.spark.sql.execution.streaming.state.{store}",
    )
    feed = FileFeed(spark, TITLE_FEED, tmp_path)
    times = [[0, 30], [1, 29], [2, 24.999, 25, 60], [3, 54, 55], [4, 26, 90]]
    files = [[message(0, str(time), time) for time in file] for file in times]
    for mode, new_files in [
        (Mode.CATCH_UP, files[:3]),
        (Mode.CATCH_UP, files[3:4]),
        (Mode.BACKLOG, files[4:]),
    ]:
        counts = count_titles(
            feed.deliver(*new_files).stream(),
            StreamRun(spark, tmp_path / "job", mode),
            window_s=5,
        )
        delete_last_commits(tmp_path / "job")
    counted = rows(counts.read(), "title")
    late = late_rows(spark, tmp_path, "title")
    assert sorted(counted + late) == sorted(
        (title,) for file in files for *_, title in file
    )
    assert late == [("2",), ("24.999",), ("26",), ("3",), ("4",), ("54",)]
    assert any(
        (tmp_path / "job").glob("checkpoints/windows/state/**/*.zip")
    ) == store.startswith("RocksDB")


def test_backlog_interrupted_before_final_batch_closes_windows_on_restart(
    spark, tmp_path
):
    def run_job():
        return rows(
            change_feed(
                feed.stream(), StreamRun(spark, job_folder, one_batch=True), 0
            ).read(),
            "ts_ms",
        )

    job_folder = tmp_path / "job"
    feed = FileFeed(spark, ORDER_CELLS, tmp_path).deliver(
        [(1, "r", "cf1", "name", 5, None)]
    )
    assert run_job() == [(5,)]
    for log in ("offsets", "commits"):
        (job_folder / f"checkpoints/slices/{log}/1").unlink()
        (job_folder / f"checkpoints/slices/{log}/.1.crc").unlink()
    shutil.rmtree(job_folder / "changes/batch=1")
    assert run_job() == [(5,)]


def test_backlog_closes_windows_when_no_data_micro_batches_are_disabled(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    feed = FileFeed(spark, ORDER_CELLS, tmp_path).deliver(
        [(1, "r", "cf1", "name", 5, None)]
    )
    assert (
        change_feed(feed.stream(), StreamRun(spark, tmp_path / "job"), 0).read().count()
        == 1
    )


def test_rate_limited_backlog_has_no_late_rows(spark, tmp_path):
    feed = FileFeed(spark, TITLE_FEED, tmp_path)
    feed.deliver([message(1, "new", 86_400)], [message(2, "x", 5)], [message(3, "old")])
    counts = count_titles(feed.stream(), StreamRun(spark, tmp_path / "job"), window_s=5)
    assert rows(counts.read(), "window_start", "title") == [
        (at(0), "old"),
        (at(5), "x"),
        (at(86_400), "new"),
    ]


def test_slices_are_written_once_they_are_closed(spark, tmp_path):
    def run_job(mode):
        table = change_feed(
            feed.stream(),
            StreamRun(spark, tmp_path / "job", mode),
            10_500,
            **event_time_options,
        )
        return rows(table.read(), "slice_no", "ts_ms")

    event_time_options = {"delay_s": 1, "wall_clock": False}
    times = [100, 10_499, 10_500, 12_499, 12_500, 13_600]
    feed = FileFeed(spark, ORDER_CELLS, tmp_path).deliver(
        [(ts, "r", "cf1", "name", ts, None) for ts in times]
    )
    assert run_job(Mode.CATCH_UP) == [(0, 10_499), (1, 12_499)]
    assert run_job(Mode.BACKLOG) == [(0, 10_499), (1, 12_499), (2, 13_600)]


@pytest.mark.parametrize("mode", Mode)
def test_change_feed_emits_full_backfill_and_slices_when_source_is_idle(
    spark, tmp_path, mode
):
    feed = FileFeed(spark, ORDER_CELLS, tmp_path).deliver([version(4, 10**9)])
    feed.deliver(*([version(seq, seq, f"r{seq}")] for seq in (3, 2, 1)))
    run = StreamRun(spark, tmp_path / "job", mode, trigger_s=1)
    try:
        changes = change_feed(feed.stream(), run, 1000)
        if mode is Mode.LIVE:
            wait_for_rows(run, changes, 4)
    finally:
        run.stop()
    assert rows(changes.read(), "slice_no", "ts_ms") == [
        (0, 1),
        (0, 2),
        (0, 3),
        (500_000, 10**9),
    ]
    assert not (tmp_path / "job/checkpoints/backfill/state").exists()


def test_versions_arriving_after_backfill_or_slice_closes_are_routed_to_late_rows(
    spark, tmp_path
):
    feed = FileFeed(spark, ORDER_CELLS, tmp_path)
    for versions in (
        [version(1, 5), version(2, 5_000)],
        [version(3, 6), version(4, 5_001)],
    ):
        changes = change_feed(
            feed.deliver(versions).stream(),
            StreamRun(spark, tmp_path / "job", Mode.CATCH_UP),
            10,
        )
    assert (rows(changes.read(), "ts_ms"), late_rows(spark, tmp_path, "seq")) == (
        [(5,), (5_000,)],
        [(3,), (4,)],
    )


def test_overdue_alerts_fire_at_deadline_and_are_corrected_by_late_events(
    spark, tmp_path
):
    def process_events(*events):
        table = keep_overdue_alerts(
            feed.deliver(events).stream(),
            StreamRun(spark, tmp_path / "job", Mode.CATCH_UP),
        )
        return rows(table.read(), "ride_id", "reason")

    feed = FileFeed(spark, RIDE_EVENTS, tmp_path)
    starts = [ride_event(ride_id, ride_id, "START") for ride_id in (1, 2, 3, 4)]
    assert process_events(ride_event(0, 4, "END", 0, 7200), *starts) == []
    assert process_events(ride_event(5, 5, "START", 7301)) == [
        (1, "no_end"),
        (2, "no_end"),
        (3, "no_end"),
    ]
    late_events = (
        ride_event(6, 1, "END", 0, 60),
        ride_event(7, 2, "END", 0, 7400),
        ride_event(8, 3, "START"),
    )
    assert process_events(*late_events) == [(2, "too_long"), (3, "no_end")]


def test_pickup_is_written_once_regardless_of_arrival_order(spark, tmp_path):
    def run_job():
        table = attach_fares(
            events.stream(),
            fares.stream(),
            StreamRun(spark, tmp_path / "job", Mode.CATCH_UP),
        )
        return rows(table.read(), "ride_id", "total_fare")

    events = FileFeed(spark, RIDE_EVENTS, tmp_path).deliver(
        [ride_event(1, 1, "START"), ride_event(2, 3, "START")]
    )
    fares = FileFeed(spark, RIDE_FARES, tmp_path).deliver([fare(1, 2, total=2.0)])
    assert run_job() == []

    events.deliver([ride_event(3, 2, "START"), ride_event(4, 4, "START", 1000)])
    assert run_job() == [(2, 2.0)]

    fares.deliver(
        [fare(2, 1, 100, total=1.0), fare(3, 9, 1000)],
        [fare(4, 3), fare(5, 1, total=9.0)],
    )
    assert run_job() == [(1, 1.0), (2, 2.0), (3, None)]
    assert rows(
        spark.read.parquet(str(tmp_path / "job/late_fares")), "ride_id", "total_fare"
    ) == [(3, 10.0)]

    future_dated_fare = (*fare(6, 8, 86_400)[:-1], at(1000))
    fares.deliver([future_dated_fare], [fare(7, 4, 1000, total=4.0)])
    assert run_job() == [(1, 1.0), (2, 2.0), (3, None), (4, 4.0)]


def test_late_events_are_written_to_side_output(spark, tmp_path):
    arrivals = {1: 100, 2: 199.999, 3: 200}
    events = [
        ride_event(seq, seq, "START", 0, received=received)
        for seq, received in arrivals.items()
    ]
    feed = FileFeed(spark, RIDE_EVENTS, tmp_path).deliver(events)
    assert rows(
        count_timely_events(feed.stream(), StreamRun(spark, tmp_path / "job")).read()
    ) == [(at(0), 2, 1)]
    assert rows(spark.read.parquet(str(tmp_path / "job/late_events")), "seq") == [(3,)]


@pytest.mark.parametrize("counting_job", COUNTING_JOBS)
def test_negative_delay_is_rejected(spark, tmp_path, counting_job):
    with pytest.raises(ValueError, match="must not be negative"):
        counting_job(
            make_dataframe(spark, RIDE_EVENTS, []),
            StreamRun(spark, tmp_path),
            delay_s=-1,
        )


def test_live_stages_run_concurrently_starting_from_empty_input(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    run = StreamRun(spark, tmp_path / "job", Mode.LIVE, trigger_s=1)
    try:
        counts = count_ride_events(
            TEXT_FILES.stream(spark, str(tmp_path / "inbox")), run, rebalance=True
        )
        write_ride_file(tmp_path / "inbox/a.gz", 0, 1, 500)
        wait_for_rows(run, counts, 1)
    finally:
        run.stop()
    assert rows(counts.read()) == [(at(0), at(10), 2)]


def test_last_window_closes_when_source_is_idle(spark, tmp_path):
    feed = FileFeed(spark, TITLE_FEED, tmp_path).deliver([message(1, "a")])
    run = StreamRun(spark, tmp_path / "job", Mode.LIVE, trigger_s=1)
    try:
        counts = count_titles(feed.stream(), run, window_s=2, slide_s=1, delay_s=1)
        wait_for_rows(run, counts, 2)
    finally:
        run.stop()
    assert rows(counts.read(), "window_start", "messages") == [(at(-1), 1), (at(0), 1)]


def test_taxi_inactivity_alert_fires_without_new_input(spark, tmp_path):
    events = [
        ride_event(1, 1, "START", 10),
        ride_event(2, 2, "END", 0, 8, taxi=2, received=10),
    ]
    run = StreamRun(spark, tmp_path / "job", Mode.LIVE, trigger_s=1)
    try:
        feed = FileFeed(spark, RIDE_EVENTS, tmp_path).deliver(events)
        alerts = alert_silent_taxis(feed.stream(), run, silence_s=2, delay_s=1)
        wait_for_rows(run, alerts, 1)
    finally:
        run.stop()
    assert (rows(alerts.read()), late_rows(spark, tmp_path, "seq")) == (
        [(1, at(10), at(20), True)],
        [(2,)],
    )


def test_live_mirror_closes_slices_on_wall_clock_time(spark, tmp_path):
    feed = FileFeed(spark, ORDER_CELLS, tmp_path).deliver(
        [version(1, 5, "old"), version(2, 1_500, "new", "a")]
    )
    run = StreamRun(spark, tmp_path / "job", Mode.LIVE, trigger_s=1)
    try:
        mirror = mirror_cells(feed.stream(), run, str(tmp_path / "mirror"), 1_000)
        wait_for_rows(run, mirror.cells, 2)
        feed.deliver([version(3, 1_501, "new", "b")])
        wait_for_rows(run, mirror.missed, 1)
    finally:
        run.stop()
    columns = ("row_key", "cell_value", "read_at_ms", "missed_writes", "stale")
    assert rows(mirror.read(), *columns) == [
        ("new", "a", 3_000, 1, True),
        ("old", None, 3_000, 0, False),
    ]


def test_fixed_batch_counts_and_dropped_rows_reconcile_with_input(spark, tmp_path):
    times = [(50, 59), (999, 30), (39, 60), (40, 61), (39, 62), (130, 130)]
    events = [
        ride_event(seq, seq, "START", start, received=received)
        for seq, (start, received) in enumerate(times)
    ]
    feed = FileFeed(spark, RIDE_EVENTS, tmp_path)
    for mode, new_events in [(Mode.CATCH_UP, events[:3]), (Mode.BACKLOG, events[3:])]:
        run = StreamRun(spark, tmp_path / "job", mode)
        dropped = count_in_fixed_batches(
            feed.deliver(new_events).stream(), run, batch_s=60, delay_s=10
        )
    assert rows(dropped.read(), "seq", "batch_start", "watermark") == [
        (2, at(60), at(40)),
        (4, at(60), at(40)),
    ]
    counts = rows(spark.read.parquet(run.path("counts")), "window_start", "events")
    assert counts == [(at(40), 1), (at(50), 1), (at(130), 1), (at(990), 1)]


def test_wall_clock_windows_close_when_topic_is_idle(spark, tmp_path):
    feed = FileFeed(spark, TITLE_FEED, tmp_path).deliver(
        [message(seq, title) for seq, title in enumerate("abb")]
    )
    run = StreamRun(spark, tmp_path / "job", Mode.LIVE, trigger_s=1)
    started_at = datetime.now(UTC)
    try:
        leaderboard = hot_titles(
            feed.stream(), run, window_s=2, slide_s=1, size=1, wall_clock=True
        )
        wait_for_rows(run, leaderboard, 2)
    finally:
        run.stop()
    assert rows(leaderboard.read(), "title", "messages") == [("b", 2)] * 2
    assert all(
        started_at < end < datetime.now(UTC)
        for (end,) in rows(leaderboard.read(), "window_end")
    )


def test_processing_timestamps_are_preserved_across_restarts(spark, tmp_path):
    def run_job():
        return rows(
            stamp_messages(feed.stream(), StreamRun(spark, tmp_path / "job")).read(),
            *columns,
        )

    columns = ("seq", "processed_at", "window_start")
    feed = FileFeed(spark, TITLE_FEED, tmp_path).deliver([message(1, None)])
    started_at = datetime.now(UTC)
    (original_row,) = run_job()
    delete_last_commits(tmp_path / "job")
    feed.deliver([message(2, "a")])
    replayed_row, (_, processed_at, window_start) = run_job()
    assert replayed_row == original_row and started_at < original_row[
        1
    ] < processed_at < datetime.now(UTC)
    assert window_start.timestamp() % 5 == 0 and timedelta(
        0
    ) <= processed_at - window_start < timedelta(seconds=5)


def test_published_titles_can_be_consumed(spark, tmp_path):
    topic = f"topic:{tmp_path / 'topic'}"
    feed = FileFeed(spark, TITLE_FEED, tmp_path).deliver(
        [message(1, "é\n"), message(2, None)], [message(3, "")]
    )
    publish_titles(feed.stream(), StreamRun(spark, tmp_path / "publish"), topic)
    assert rows(open_topic(topic).read(spark), "key", "value") == [
        (None, b""),
        (None, "é\n".encode()),
    ]

    ingested = land_messages(
        TITLES.stream(spark, topic), StreamRun(spark, tmp_path / "land")
    )
    assert [title for _, title in rows(ingested.read(), "offset_no", "title")] == [
        "é\n",
        "",
    ]


def test_kafka_uri_is_parsed_into_connector_options():
    topic = open_topic(
        "kafka://a.example:9092,b.example:9092/sales?security.protocol=SSL"
    )
    client_options = {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.reader_options() == client_options | {
        "subscribe": "sales",
        "startingOffsets": "earliest",
    }
    assert topic.writer_options() == client_options | {"topic": "sales"}
    with pytest.raises(ValueError, match="neither"):
        open_topic("kafka://a.example:9092")
