"""Jobs that export typed tables to files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, desc, expr, ifnull, isnull, lit, when

from tallyline.functions.numbers import finite_or_null
from tallyline.functions.times import has_four_digit_year, format_utc_timestamp
from tallyline.jobs import job
from tallyline.operators.ordered import write_sorted
from tallyline.operators.taxi import with_time_and_point
from tallyline.sinks.text import write_lines
from tallyline.sources.records import (
    FARE_FORMAT,
    RIDE_FORMAT,
    RecordFormat,
    get_rejected_records,
    valid,
)
from tallyline.sources.tables import RIDE_EVENTS, RIDE_FARES
from tallyline.sources.text import TEXT_FILES

_EVENT_TYPE_EXPR = "if(is_start, 'START', 'END')"


@job(events=RIDE_EVENTS)
def write_ride_files(events: DataFrame, output: str) -> DataFrame:
    """Overwrite ``lines`` under ``output`` with the events as gzipped ride lines, and read them back.

    Null or non-finite coordinates are written as empty fields. Events that cannot be serialized, such as
    those missing a passenger count or driver, are written to ``quarantine``.
    """
    field_exprs = {
        "is_start": expr(_EVENT_TYPE_EXPR),
        "event_time": format_utc_timestamp(expr("if(is_start, start_time, end_time)")),
        "other_time": format_utc_timestamp(expr("if(is_start, end_time, start_time)")),
        **{
            name: finite_or_null(name)
            for name in ("start_lon", "start_lat", "end_lon", "end_lat")
        },
    }
    reason = (
        when(isnull("passenger_cnt"), "passengers")
        .when(isnull("driver_id"), "taxi_or_driver")
        .when(
            ~(has_four_digit_year("start_time") & has_four_digit_year("end_time")),
            "time",
        )
    )
    formatted_cols = {
        "is_start": expr(_EVENT_TYPE_EXPR),
        "event_time": format_utc_timestamp("event_time"),
        "other_time": format_utc_timestamp("other_time"),
    }
    return (
        _write_and_read_back(events, RIDE_FORMAT, field_exprs, reason, output)
        .withColumns(formatted_cols)
        .withColumnsRenamed(
            {
                "is_start": "kind",
                "event_time": "first_time",
                "other_time": "second_time",
            }
        )
    )


@job(fares=RIDE_FARES)
def write_fare_files(fares: DataFrame, output: str) -> DataFrame:
    """Overwrite ``lines`` under ``output`` with the fares as gzipped fare lines, and read them back.

    Null payment types and null or non-finite tips and tolls are written as empty fields. Fares that cannot
    be serialized, such as those missing a driver or a finite total, are written to ``quarantine``.
    """
    field_exprs = {
        "start_time": format_utc_timestamp("start_time"),
        "tip": finite_or_null("tip"),
        "tolls": finite_or_null("tolls"),
    }
    reason = (
        when(isnull("driver_id"), "taxi_or_driver")
        .when(isnull(finite_or_null("total_fare")), "amount")
        .when(col("payment_type").rlike(r"[,\r\n]"), "payment_type")
        .when(~has_four_digit_year("start_time"), "time")
    )
    return _write_and_read_back(
        fares, FARE_FORMAT, field_exprs, reason, output
    ).withColumn("start_time", field_exprs["start_time"])


@job(events=RIDE_EVENTS)
def write_sorted_events(events: DataFrame, output: str) -> DataFrame:
    """Write all events to a new directory, globally sorted by event time when read in file name order.

    Ties are broken by event type (START before END), then by ``ride_id`` and ``seq``.
    """
    sort_keys = ["event_time", desc("is_start"), "ride_id", "seq"]
    return write_sorted(
        with_time_and_point(events).select(*events.columns, "event_time"),
        sort_keys,
        output,
    )


def _write_and_read_back(
    records: DataFrame,
    record_format: RecordFormat,
    field_exprs: Mapping[str, Column],
    reason: Column,
    output: str,
) -> DataFrame:
    """Write and read back records with no rejection ``reason``. ``field_exprs`` overrides per-field formatting."""
    validated_df = records.withColumn("reason", reason)
    fields = (
        ifnull(field_exprs.get(name, col(name)).cast("string"), lit(""))
        for name in record_format.names
    )
    lines = valid(validated_df).select(
        concat_ws(record_format.separator, *fields).alias("line")
    )
    write_lines(lines, f"{output}/lines", gzip=True, mode="overwrite")
    get_rejected_records(validated_df).write.parquet(
        f"{output}/quarantine", mode="overwrite"
    )

    written_lines = TEXT_FILES.read(records.sparkSession, f"{output}/lines")
    return record_format.parse(written_lines, strict=True).select(*record_format.names)
