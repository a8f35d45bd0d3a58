"""Test record parsing. All input lines are synthetic, and most are deliberately malformed."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tallyline.sources.literals import literal_table
from tallyline.sources.records import (
    CELL_ORDER_FORMAT,
    FARE_FORMAT,
    ORDER_FORMAT,
    RIDE_FORMAT,
    valid,
)
from tests.support import rows

START = (
    "1,START,2024-01-01 00:00:00,2024-01-01 00:10:00,-73.99,40.75,-73.97,40.76,1,10,20"
)
END = "1,END,2024-01-01 00:10:00,2024-01-01 00:00:00,,, 1e1 ,+.5,+1,10,20"


def lines(spark, *raw_lines):
    return literal_table(spark, zip(raw_lines), "line string")


@pytest.mark.parametrize(
    "record_format, reasons",
    [
        (
            RIDE_FORMAT,
            {
                START: None,
                f"{START},,": None,
                None: "field_count",
                f"{START},more": "field_count",
                START.removesuffix("20"): "field_count",
                f" {START}": "ride_id",
                START.replace("START", "start"): "kind",
                START.replace("01-01 00:10", "02-30 00:10"): "time",
                START.replace("40.75", "NaN"): "coordinate",
                START.replace("40.75", " "): "coordinate",
                START.replace("40.75", "-1e39"): None,
                START.replace(",1,10", ",32768,x"): "passengers",
                f"{START}.0": "taxi_or_driver",
            },
        ),
        (
            FARE_FORMAT,
            {
                "2,11,21,2024-01-01 00:10:00,,,,9.0": None,
                "3,12,22,2024-01-01 00:20:00,CSH,1.0,0,": "field_count",
                '3,12,22,2024-01-01 00:20:00,"C,H",1.0,0,5': "field_count",
                "3,12,22,2024-01-01 00:20:00,CSH,1.0,0,1e39": None,
                "3,12,22,2024-01-01 00:20:00,CSH,1.0,0,1e309": "amount",
            },
        ),
        (
            ORDER_FORMAT,
            {
                "1   20": None,
                "1 Ada Atlas 20 paid late": None,
                "1  Ada Atlas 20": "price",
                "1\tAda A 2": "field_count",
            },
        ),
        (
            CELL_ORDER_FORMAT,
            {
                ",, 1.5 ,007,x": None,
                "Ada,web,1.5, 7": "group_id",
                "Ada,web,,7": "amount",
            },
        ),
    ],
)
def test_rejection_reason_is_first_validation_error(spark, record_format, reasons):
    assert (
        dict(rows(record_format.parse(lines(spark, *reasons)), "line", "reason"))
        == reasons
    )


def test_end_event_lists_end_time_before_start_time(spark):
    start = datetime(2024, 1, 1, tzinfo=UTC)
    end = datetime(2024, 1, 1, 0, 10, tzinfo=UTC)
    parsed_df = RIDE_FORMAT.parse(lines(spark, START, END))
    assert rows(parsed_df, "is_start", "start_time", "end_time", "event_time") == [
        (False, start, end, end),
        (True, start, end, start),
    ]


def test_empty_coordinates_default_to_zero(spark):
    parsed_df = RIDE_FORMAT.parse(lines(spark, END))
    assert rows(parsed_df, "start_lon", "start_lat", "end_lon", "end_lat") == [
        (0, 0, 10, 0.5)
    ]


def test_strict_parsing_fails_even_if_only_valid_rows_are_counted(spark):
    with pytest.raises(
        SparkRuntimeException, match=r"invalid record \(field_count\): broken"
    ):
        valid(RIDE_FORMAT.parse(lines(spark, START, "broken"), strict=True)).count()
