"""Tests for the outputs of the file and cell jobs. All input lines are synthetic; some are intentionally malformed."""

import gzip
import math

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql.functions import lit, timestamp_seconds

from tallyline.jobs.cells.orders import copy_group_totals, load_order_history
from tallyline.jobs.cells.reads import change_feed, scan_time_range
from tallyline.jobs.cells.writes import (
    compact_cells,
    load_fare_cells,
    upsert_cells,
    upsert_ride_cells,
)
from tallyline.jobs.lookups.side_inputs import attach_numbers
from tallyline.jobs.orders.files import keep_customer_spend
from tallyline.jobs.orders.report import order_report
from tallyline.jobs.ride_files.export import write_fare_files, write_ride_files
from tallyline.jobs.ride_files.ingest import archive_lines, load_fares
from tallyline.jobs.ride_files.totals import total_fare_revenue
from tallyline.sources.literals import literal_table
from tallyline.sources.tables import (
    INFERRED_SCHEMA_TABLE,
    FARE_LINES,
    LOOKUP_PROBES,
    ORDER_CELLS,
    ORDER_LINES,
    RIDE_EVENTS,
    RIDE_FARES,
)
from tallyline.sources.text import TEXT_FILES
from tallyline.streaming.run import Mode, StreamRun
from tests.support import (
    FileFeed,
    at,
    fare,
    make_dataframe,
    delete_last_commits,
    ride_event,
    rows,
)

ORDERS = "1 Ada Atlas 20.0\n2 Bo Bestiary 21.2\n3 Cy Cookbook 23.2\n4 Ada Bestiary 21.2\nid name book price"
FARE_LINE = "1,10,20,2024-01-01 00:00:00,CRD,2.5,0,14.5"


def read_folder_text(folder, opener=open):
    contents = []
    for path in sorted(folder.glob("part-*")):
        with opener(path, "rt") as file:
            contents.append(file.read())
    return "".join(contents)


def test_order_report_is_idempotent(spark, tmp_path):
    (tmp_path / "orders.txt").write_text(ORDERS)
    for table_files in (2, 1):
        order_report(
            spark,
            str(tmp_path / "orders.txt"),
            str(tmp_path),
            table="spend_report",
            table_files=table_files,
        )
        assert len(list((tmp_path / "table").glob("part-*"))) == table_files
        assert (
            read_folder_text(tmp_path / "report")
            == read_folder_text(tmp_path / "table")
            == "Ada\t41.2\nCy\t23.2\nBo\t21.2\n"
        )
    assert rows(spark.table("spend_report"), "name", "total") == [
        ("Ada", 41.2),
        ("Bo", 21.2),
        ("Cy", 23.2),
    ]
    assert rows(spark.sql("SELECT count(*) FROM typed_orders")) == [(4,)]
    assert rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("orders.txt", "id name book price", "order_id")
    ]


def test_strict_order_report_fails_before_writing(spark, tmp_path):
    (tmp_path / "orders.txt").write_text(ORDERS)
    with pytest.raises(SparkRuntimeException, match="id name book price"):
        order_report(
            spark,
            str(tmp_path / "orders.txt"),
            str(tmp_path / "out"),
            table="unwritten",
            strict=True,
        )
    assert not (tmp_path / "out").exists()


def test_order_report_does_not_overwrite_table_at_different_location(spark, tmp_path):
    (tmp_path / "orders.txt").write_text(ORDERS)
    spark.sql("SELECT 'kept' AS name, 1D AS total").write.saveAsTable(
        "taken", path=str(tmp_path / "other")
    )
    with pytest.raises(ValueError, match="another folder"):
        order_report(spark, str(tmp_path / "orders.txt"), str(tmp_path), table="taken")
    assert rows(spark.table("taken")) == [("kept", 1.0)]


def test_archived_lines_are_numbered_in_arrival_order(spark, tmp_path, many_partitions):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for files in [{"c.gz": "z\n\ny\n", "b.gz": "x\nx\n"}, {"a.gz": "w"}]:
        for name, text in files.items():
            (input_dir / name).write_bytes(gzip.compress(text.encode()))
        archive = archive_lines(
            TEXT_FILES.stream(spark, str(input_dir)), StreamRun(spark, tmp_path / "job")
        )
        delete_last_commits(tmp_path / "job")
    expected_lines = [
        ("b.gz", "x"),
        ("b.gz", "x"),
        ("c.gz", "z"),
        ("c.gz", ""),
        ("c.gz", "y"),
        ("a.gz", "w"),
    ]
    assert rows(archive.read()) == [
        (seq, *line) for seq, line in enumerate(expected_lines, start=1)
    ]


def test_load_fares_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    feed = FileFeed(spark, FARE_LINES, tmp_path).deliver(
        [(1, "a.gz", FARE_LINE), (2, "a.gz", None), (3, "b.gz", "x")]
    )
    for _ in range(2):
        result = load_fares(feed.stream(), StreamRun(spark, tmp_path / "job"))
    assert rows(result.read(), "seq", "total_fare") == [(1, 14.5)]
    assert rows(result.quarantined()) == [
        (2, "a.gz", None, "field_count"),
        (3, "b.gz", "x", "field_count"),
    ]
    with pytest.raises(StreamingQueryException, match="invalid record"):
        load_fares(feed.stream(), StreamRun(spark, tmp_path / "strict"), strict=True)


def test_redelivered_order_file_is_not_double_counted(spark, tmp_path):
    monday_lines = [
        (1, "monday", "1 Ada Atlas 0.1"),
        (2, "monday", "1 Ada Atlas 0.1"),
        (3, "monday", "broken"),
    ]
    feed = FileFeed(spark, ORDER_LINES, tmp_path).deliver(monday_lines)
    keep_customer_spend(feed.stream(), StreamRun(spark, tmp_path / "job"))
    delete_last_commits(tmp_path / "job")

    feed.deliver(
        [
            *monday_lines,
            (4, "tuesday", "2 Ada Atlas 0.1"),
            (5, "tuesday", "3 Bo Atlas -5"),
        ]
    )
    spend = keep_customer_spend(feed.stream(), StreamRun(spark, tmp_path / "job"))
    assert rows(spend.read()) == [("Ada", 3, 0.3, 2), ("Bo", 1, -5.0, 1)]
    assert rows(
        spark.read.parquet(str(tmp_path / "job/quarantine")), "line", "reason"
    ) == [("broken", "field_count")]


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_same_named_order_files_in_different_folders_are_counted_in_one_or_multiple_runs(
    spark, tmp_path, pattern
):
    def compute_spend(run_dir):
        return rows(
            keep_customer_spend(
                TEXT_FILES.stream(spark, path), StreamRun(spark, tmp_path / run_dir)
            ).read()
        )

    path = f"{tmp_path}/in box{pattern}"
    for shop, text in [
        ("a", "1 ann Atlas 10"),
        ("b é+%20", "2 ann Atlas 5\n3 bob Atlas 7"),
    ]:
        (tmp_path / "in box" / shop).mkdir(parents=True)
        (tmp_path / "in box" / shop / "monday.txt").write_text(text)
        incremental_spend = compute_spend("two")
    assert (
        incremental_spend
        == compute_spend("one")
        == [("ann", 2, 15.0, 2), ("bob", 1, 7.0, 1)]
    )
    assert set(rows(TEXT_FILES.read(spark, path), "file_name")) == {
        ("a/monday.txt",),
        ("b é+%20/monday.txt",),
    }


def test_fare_revenue_respects_delay_and_quarantines_or_fails_on_invalid_lines(
    spark, tmp_path
):
    def compute_revenue(run_dir, mode, **kwargs):
        lines_df = TEXT_FILES.stream(spark, str(tmp_path / "inbox"))
        run = StreamRun(spark, tmp_path / run_dir, mode)
        return rows(
            total_fare_revenue(lines_df, run, delay_s=30, **kwargs).read(),
            "fares",
            "revenue",
        )

    (tmp_path / "inbox").mkdir()
    for name, times, expected in [
        ("a", ["00:00", "01:29", "xx"], []),
        ("b", ["00:59", "01:30"], [(2, 29.0)]),
    ]:
        lines = "\n".join(FARE_LINE.replace("00:00:00", f"00:{time}") for time in times)
        (tmp_path / f"inbox/{name}.gz").write_bytes(gzip.compress(lines.encode()))
        assert compute_revenue("job", Mode.CATCH_UP) == expected
    fares_df = spark.read.parquet(str(tmp_path / "job/fares"))
    assert rows(fares_df.where("status = 'quarantined'"), "file_name", "reason") == [
        ("a.gz", "time")
    ]
    with pytest.raises(StreamingQueryException, match="invalid record"):
        compute_revenue("strict", Mode.BACKLOG, strict=True)


def test_ride_export_overwrites_previous_export(spark, tmp_path):
    events = [
        ride_event(1, 7, "END", pickup=(None, math.nan), dropoff=(-73.96, 1e-5)),
        ride_event(2, 8, "START", driver=None),
    ]
    write_ride_files(
        make_dataframe(spark, RIDE_EVENTS, [ride_event(0, 1, "START")]), str(tmp_path)
    )
    write_ride_files(make_dataframe(spark, RIDE_EVENTS, events), str(tmp_path))
    expected_line = (
        "7,END,2024-03-04 00:10:00,2024-03-04 00:00:00,,,-73.96,1.0E-5,1,1,1\n"
    )
    assert read_folder_text(tmp_path / "lines", gzip.open) == expected_line
    assert rows(spark.read.parquet(str(tmp_path / "quarantine")), "seq", "reason") == [
        (2, "taxi_or_driver")
    ]


def test_fare_export_quarantines_unserializable_fares(spark, tmp_path):
    fares = [
        fare(1, 1, tip=None, payment=' "CSH"'),
        fare(2, 2, payment="a,b"),
        fare(3, 3, total=math.inf),
    ]
    far_future_df = make_dataframe(spark, RIDE_FARES, [fare(4, 4)]).withColumn(
        "start_time", timestamp_seconds(lit(10**12))
    )
    write_fare_files(
        make_dataframe(spark, RIDE_FARES, fares).union(far_future_df), str(tmp_path)
    )
    assert (
        read_folder_text(tmp_path / "lines", gzip.open)
        == '1,1,1,2024-03-04 00:00:00, "CSH",,0.0,10.0\n'
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(quarantine_df, "seq", "reason") == [
        (2, "payment_type"),
        (3, "amount"),
        (4, "time"),
    ]


@pytest.mark.parametrize(
    "numbers, listed", [([10, None, 9, -4], "[-4, 9, 10]"), ([], "[]")]
)
def test_literal_numbers_are_attached(spark, numbers, listed):
    probes_df = make_dataframe(spark, LOOKUP_PROBES, [(1, "x"), (2, None)])
    assert rows(attach_numbers(probes_df, numbers)) == [(1, f"x: {listed}"), (2, None)]


@pytest.mark.parametrize("column", ["cf1_name", "cf1:", "a:b:c"])
def test_malformed_column_is_rejected_before_any_io(spark, tmp_path, column):
    cells_df = make_dataframe(spark, ORDER_CELLS, [])
    fares_df = make_dataframe(spark, RIDE_FARES, [])
    run = StreamRun(spark, tmp_path / "job")
    job_calls = [
        lambda: scan_time_range(cells_df, 0, 1, columns=[column]),
        lambda: change_feed(cells_df, run, 0, columns=[column]),
        lambda: copy_group_totals(
            cells_df, run, run.path("target"), 0, columns=[column]
        ),
        lambda: load_fare_cells(
            fares_df, run.path("target"), "a", fields=["tip"], columns=[column]
        ),
    ]
    for job_call in job_calls:
        with pytest.raises(ValueError, match="family:qualifier"):
            job_call()
    assert not (tmp_path / "job").exists()


def test_late_cell_version_updates_group_totals(spark, tmp_path):
    def make_order_cell(seq, row_key, ts_ms, value):
        return seq, row_key, "cf1", "name", ts_ms, value

    def copy_and_read_totals(run_dir="job", **kwargs):
        run = StreamRun(spark, tmp_path / run_dir)
        return rows(
            copy_group_totals(
                feed.stream(), run, run.path("target"), 2000, **kwargs
            ).read(),
            *output_cols,
        )

    output_cols = ("row_key", "family", "qualifier", "cell_value")
    initial_cells = [
        make_order_cell(1, "r1", 500, "Ada,x,10,1"),
        make_order_cell(2, "r1", 1500, "Ada,x,12,1"),
        make_order_cell(3, "r2", 2000, "Bo,x,5,1"),
    ]
    feed = FileFeed(spark, ORDER_CELLS, tmp_path)
    feed.deliver(
        [
            *initial_cells,
            make_order_cell(4, "r3", 2500, "Cy,x,7,2"),
            make_order_cell(5, "r1", 4000, "A,x,1,1"),
        ]
    )
    assert copy_and_read_totals() == [
        ("1", "cf2", "result", "18.0"),
        ("2", "cf2", "result", "7.0"),
    ]

    feed.deliver(
        [
            make_order_cell(6, "r3", 2600, "Cy,x,7,1"),
            make_order_cell(7, "r2", 2000, "broken"),
            make_order_cell(8, "r1", 1000, "Ada,x,99,1"),
        ]
    )
    assert copy_and_read_totals() == [
        ("1", "cf2", "result", "20.0"),
        ("2", "cf2", "result", None),
    ]
    assert rows(
        spark.read.parquet(str(tmp_path / "job/quarantine")), "row_key", "reason"
    ) == [("r2", "field_count")]
    with pytest.raises(StreamingQueryException, match="invalid record"):
        copy_and_read_totals("strict", strict=True)


@pytest.mark.parametrize("batch_limit", [None, 1])
def test_each_invalid_version_is_rejected_once_regardless_of_batch_size(
    spark, tmp_path, batch_limit
):
    def copy_and_read_totals(run_dir, **kwargs):
        run = StreamRun(spark, tmp_path / run_dir)
        cells_df = ORDER_CELLS.stream(spark, str(feed.folder), batch_limit)
        return rows(
            copy_group_totals(cells_df, run, run.path("target"), 2000, **kwargs).read(),
            "cell_value",
        )

    writes = [
        (1, "r1", 10, "superseded"),
        (2, "r1", 20, "A,x,5,1"),
        (3, "r2", 20, "newest"),
        (4, "r2", 10, "B,x,7,1"),
    ]
    versions = [
        [(seq, row_key, "cf1", "name", ts_ms, value)]
        for seq, row_key, ts_ms, value in writes
    ]
    feed = FileFeed(spark, ORDER_CELLS, tmp_path).deliver(*versions[:2])
    with pytest.raises(StreamingQueryException, match="superseded"):
        copy_and_read_totals("strict", strict=True)
    feed.deliver(*versions[2:])
    assert copy_and_read_totals("job") == [("5.0",)]
    assert rows(spark.read.parquet(str(tmp_path / "job/quarantine")), "seq") == [
        (1,),
        (3,),
    ]


def test_upsert_cells_supports_arbitrary_schema_and_custom_row_key(spark, tmp_path):
    def upsert_sales(run_dir, fields, columns, **kwargs):
        sales_df = INFERRED_SCHEMA_TABLE.stream(spark, str(tmp_path / "sales"))
        run = StreamRun(spark, tmp_path / run_dir)
        target = str(tmp_path / "cells")
        return upsert_cells(
            sales_df,
            run,
            target,
            "shop || '/' || till",
            fields,
            columns,
            written_at="at",
            **kwargs,
        )

    sales = [
        ("a", 1, at(0), 5, "x"),
        ("a", 1, at(1), None, ""),
        (None, 2, at(0), 7, "y"),
        ("b", 3, None, 8, "z"),
    ]
    schema = "shop string, till int, at timestamp, items int, note string"
    literal_table(spark, sales, schema).write.parquet(str(tmp_path / "sales"))
    for columns in (["f:a", "f:b"], ["f"], ["h:a"], []):
        with pytest.raises(ValueError):
            upsert_sales("refused", ["items"], columns, families=["f", "g"])
    assert not (tmp_path / "cells").exists() and not (tmp_path / "refused").exists()

    upsert_sales(
        "first", ["items", "note", "till"], ["f:items", "f:note"], families=["f", "g"]
    )
    cells = rows(
        upsert_sales("second", ["at"], ["g:at"]).read(),
        "row_key",
        "qualifier",
        "cell_value",
    )
    assert cells == [
        ("a/1", "at", "2024-03-04 00:00:01"),
        ("a/1", "items", "5"),
        ("a/1", "note", ""),
    ]
    assert rows(
        spark.read.parquet(str(tmp_path / "first/quarantine")), "till", "reason"
    ) == [(2, "row_key"), (3, "at")]


def test_invalid_cell_values_are_quarantined_with_source_cell(spark, tmp_path):
    invalid_cell = (1, "r1", "cf2", "amount", 5, "Ada,web,tbd,1")
    feed = FileFeed(spark, ORDER_CELLS, tmp_path).deliver(
        [invalid_cell, (2, "r1", "cf1", "note", 5, "not an order")]
    )
    history = load_order_history(feed.stream(), StreamRun(spark, tmp_path / "job"))
    assert rows(history.quarantined()) == [(*invalid_cell, "amount")]


def test_multiple_jobs_write_to_same_cell_table(spark, tmp_path):
    target = str(tmp_path / "cells")
    for _ in range(2):
        table = load_fare_cells(
            make_dataframe(spark, RIDE_FARES, [fare(1, 7, driver=None, payment="")]),
            target,
            "monday",
        )
    assert table.versions.read().count() == 3
    for name, event in [
        ("a", ride_event(1, 7, "START", driver=4)),
        ("b", ride_event(2, 7, "END", driver=None)),
    ]:
        feed = FileFeed(spark, RIDE_EVENTS, tmp_path / name).deliver([event])
        upsert_ride_cells(
            feed.stream(), StreamRun(spark, tmp_path / name / "job"), target
        )
    assert dict(rows(table.read(), "qualifier", "cell_value")) == {
        "taxi": "1",
        "payment": "",
        "start": "2024-03-04 00:00:00",
        "status": "END",
        "driver": "4",
        "passengers": "1",
    }


def test_recompaction_drops_no_cells_and_does_not_overwrite_existing_output(
    spark, small_data, tmp_path
):
    compacted_df = compact_cells(
        ORDER_CELLS.read_in(spark, small_data), str(tmp_path / "once")
    )
    recompacted_df = compact_cells(
        ORDER_CELLS.read(spark, str(tmp_path / "once")), str(tmp_path / "twice")
    )
    assert rows(recompacted_df) == [(*cell[:-1], 0) for cell in rows(compacted_df)]
    with pytest.raises(FileExistsError):
        compact_cells(
            ORDER_CELLS.read(spark, str(tmp_path / "once")), str(tmp_path / "once")
        )
