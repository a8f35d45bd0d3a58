"""Tests that a job's read volume scales with its new input rather than its stored data."""

import random

import pytest

from tallyline.jobs.cells.orders import copy_group_totals, keep_current_totals
from tallyline.jobs.orders.files import keep_customer_spend
from tallyline.jobs.orders.report import order_report
from tallyline.jobs.ride_streams.fares import first_fares
from tallyline.jobs.words.streams import running_word_counts
from tallyline.sinks.tables import KeyedTable
from tallyline.sources.tables import ORDER_CELLS, ORDER_LINES, RIDE_FARES, TEXT_LINES
from tallyline.streaming.run import StreamRun
from tests.support import FileFeed, fare, rows

STORED_KEYS = 1_000_000
CELLS = ("id", "string(id)", "'cf1'", "'name'", "0L", "'A,x,1,7'")
ORDERS = ("id", "'old'", "'1 ' || id || ' B 1'")


@pytest.fixture
def rows_read_by(task_metrics_of):
    """Return a helper that runs an action and returns the number of rows read from files and the action's result."""

    def measure(action):
        tasks, result = task_metrics_of(action)
        return sum(task["Input Metrics"]["Records Read"] for task in tasks), result

    return measure


def copy_totals(cells, run):
    return copy_group_totals(cells, run, run.path("target"), 1000)


def count_repeats(lines, run):
    return running_word_counts(lines, run, above=1)


@pytest.mark.parametrize(
    "keeping_job, table, columns, added, condition",
    [
        (
            keep_current_totals,
            ORDER_CELLS,
            CELLS,
            (-1, "5", "cf1", "name", 1, "A,x,3,7"),
            "total = 1000002",
        ),
        (
            copy_totals,
            ORDER_CELLS,
            CELLS,
            (-1, "5", "cf1", "name", 1, "A,x,3,7"),
            "cell_value = '1000002.0'",
        ),
        (keep_customer_spend, ORDER_LINES, ORDERS, (-1, "new", "1 5 B 2"), "total = 3"),
        (
            count_repeats,
            TEXT_LINES,
            ("id", "'word' || id"),
            (-1, "word5"),
            "running_count = 2",
        ),
    ],
)
def test_single_row_batch_reads_small_fraction_of_stored_keys(
    spark, tmp_path, rows_read_by, keeping_job, table, columns, added, condition
):
    def process_new_files():
        return keeping_job(feed.stream(), StreamRun(spark, tmp_path / "job"))

    names = [column.split()[0] for column in table.schema.split(", ")]
    feed = FileFeed(spark, table, tmp_path).deliver(
        spark.range(STORED_KEYS).selectExpr(*columns).toDF(*names).toArrow()
    )
    process_new_files()
    feed.deliver([added])
    rows_read, result = rows_read_by(process_new_files)
    assert 0 < rows_read < STORED_KEYS / 50
    assert result.read().where(condition).count() == 1


def test_lookup_skips_time_range_between_old_and_recent_keys(
    spark, tmp_path, rows_read_by
):
    stored = spark.range(STORED_KEYS).selectExpr(
        "timestamp_seconds(id div 1000) AS time", "id"
    )
    table = KeyedTable(
        spark, str(tmp_path), stored.schema, ["time", "id"], rising="time"
    )
    table.upsert(stored, 0)
    lookup_keys = spark.createDataFrame(
        stored.where(f"id = 7 OR id >= {STORED_KEYS - 5_000}").toArrow()
    )
    rows_read, match_count = rows_read_by(
        lambda: table.lookup(lookup_keys, before=1).count()
    )
    assert match_count == 5_001 and rows_read < STORED_KEYS / 50


def test_order_report_reads_input_once(spark, tmp_path, rows_read_by):
    (tmp_path / "orders.txt").write_text("1 Ada Atlas 1\n" * 10_000 + "broken\n" * 2)
    rows_read, _ = rows_read_by(
        lambda: order_report(
            spark, f"{tmp_path}/orders.txt", str(tmp_path), table="once"
        )
    )
    assert 10_002 <= rows_read < 10_100
    assert (
        rows(spark.read.parquet(str(tmp_path / "quarantine")), "line")
        == [("broken",)] * 2
    )


@pytest.mark.parametrize(
    "store", ["HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"]
)
def test_deduplication_keeps_payloads_out_of_state_store(
    spark, tmp_path, set_conf, store
):
    set_conf(
        "spark.sql.streaming.stateStore.providerClass",
        f"org.apache.spark.sql.execution.streaming.state.{store}",
    )
    # Use 10,000 random bytes per payment type so that compression cannot hide stored payloads.
    originals = [
        fare(ride_id, ride_id, payment=random.Random(ride_id).randbytes(10_000).hex())
        for ride_id in range(200)
    ]
    feed = FileFeed(spark, RIDE_FARES, tmp_path).deliver(
        [fare(200, 0), *originals], [fare(201, 1), fare(202, 202)]
    )
    deduplicated = first_fares(feed.stream(), StreamRun(spark, tmp_path / "job")).read()
    assert rows(deduplicated, "seq") == [(seq,) for seq in (*range(200), 202)]
    state_paths = (tmp_path / "job/checkpoints/first_fares/state").rglob("*")
    assert (
        0 < sum(path.stat().st_size for path in state_paths if path.is_file()) < 200_000
    )
