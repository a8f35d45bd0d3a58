"""Test that a stream split into micro-batches, interrupted and replayed matches a single-batch run."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyline.jobs import load_reference_sql, discover_queries
from tallyline.sources import tables
from tallyline.streaming.run import StreamRun
from tests.comparison import assert_same_table, connect_duckdb
from tests.support import FileFeed, delete_last_commits

INPUTS = {
    "ingest_orders": [tables.ORDER_LINES],
    "job_frequent_words": [tables.TEXT_LINES],
    "stream_word_totals": [tables.TEXT_LINES],
    "job_hot_titles": [tables.TITLE_FEED],
    "job_publish_titles": [tables.TITLE_FEED],
    "consume_title_topic": [tables.TITLE_FEED],
    "user_window_function": [tables.TITLE_FEED],
    "job_cell_totals": [tables.ORDER_CELLS],
    "running_group_totals": [tables.ORDER_CELLS],
    "stream_current_group_totals": [tables.ORDER_CELLS],
    "cells_incremental_read": [tables.ORDER_CELLS],
    "job_cell_mirror": [tables.ORDER_CELLS],
    "job_cell_sink": [tables.RIDE_EVENTS, tables.RIDE_FARES],
    "cells_upsert": [tables.RIDE_EVENTS],
    "trips_from_files": [tables.RIDE_LINES, tables.FARE_LINES],
    "drop_late_events": [tables.RIDE_EVENTS],
    "stream_late_rows": [tables.RIDE_EVENTS],
    "stream_silent_taxis": [tables.RIDE_EVENTS],
    "stream_popular_cells": [tables.RIDE_EVENTS],
    "stream_taxi_positions": [tables.RIDE_EVENTS],
    "stream_overdue_rides": [tables.RIDE_EVENTS],
    "stream_distinct_fares": [tables.RIDE_FARES],
    "stream_hourly_top_tips": [tables.RIDE_FARES],
    "stream_taxi_running_revenue": [tables.RIDE_FARES],
    "stream_ride_fare_join": [tables.RIDE_EVENTS, tables.RIDE_FARES],
}


@pytest.fixture
def with_stops(spark, tmp_path, monkeypatch):
    """Run a job over a backlog, one file per micro-batch, injecting one failure per stage.

    Each stage fails after writing its second batch, before Spark commits that batch to the checkpoint.
    """
    original_each_batch = StreamRun.each_batch
    failed_stages = set()

    def each_batch_with_failure(run, stage, records, handle, *args, **kwargs):
        def handle_and_fail_once(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id == 1 and run.path(stage) not in failed_stages:
                failed_stages.add(run.path(stage))
                raise RuntimeError("stopped by the test")

        original_each_batch(run, stage, records, handle_and_fail_once, *args, **kwargs)

    def resume_until_done(run_job):
        monkeypatch.setattr(StreamRun, "each_batch", each_batch_with_failure)
        monkeypatch.setattr(
            StreamRun,
            "once",
            lambda _, label: StreamRun(spark, tmp_path / "jobs" / label),
        )
        monkeypatch.setattr(
            tables.Table,
            "stream_in",
            lambda table, _, folder: table.stream(spark, table.path_in(folder), 1),
        )
        while True:
            previous_failure_count = len(failed_stages)
            try:
                result_df = run_job()
            except StreamingQueryException:
                if len(failed_stages) == previous_failure_count:
                    raise
                continue
            if not failed_stages:
                # Spark's built-in file sink has no batch handler to inject a failure into.
                delete_last_commits(*(tmp_path / "jobs").iterdir())
                result_df = run_job()
            return result_df.toArrow()

    return resume_until_done


def split_into_two_files(spark, input_tables, source_dir, data_dir, sort_column="seq"):
    for table in input_tables:
        records = pq.read_table(table.path_in(source_dir)).sort_by(sort_column)
        FileFeed(spark, table, data_dir).deliver(
            records[: len(records) // 2], records[len(records) // 2 :]
        )
    return str(data_dir)


def run_reference_sql(name, data_dir):
    return connect_duckdb(data_dir).sql(load_reference_sql()[name]).to_arrow_table()


@pytest.mark.parametrize(
    "name", ["approx_hot_titles", "approx_sliding_distinct_titles"]
)
def test_sketches_recover_after_restart(
    spark, awkward_data, tmp_path, with_stops, name
):
    query = discover_queries()[name]
    data_dir = split_into_two_files(spark, [tables.TITLE_FEED], awkward_data, tmp_path)
    single_batch_result = query(spark, awkward_data).toArrow()
    assert_same_table(with_stops(lambda: query(spark, data_dir)), single_batch_result)
