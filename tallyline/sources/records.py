"""Delimited text formats for rides, fares and orders, supporting both batch and streaming input."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    expr,
    format_string,
    get,
    inline,
    isnull,
    lit,
    rtrim,
    split,
    struct,
    when,
)

from tallyline.functions import tokens

WRONG_FIELD_COUNT = "field_count"


@dataclass(frozen=True)
class Field:
    """A record field and its parser. ``reason`` is reported if parsing fails and defaults to the field name."""

    name: str
    read: tokens.TokenParser
    reason: str | None = None


@dataclass(frozen=True)
class RecordFormat:
    """A record format with unquoted fields and a single-character separator.

    Trailing separators are ignored, as are extra tokens if ``open_ended`` is set.
    ``derive`` adds columns computed from multiple fields.
    """

    separator: str
    fields: tuple[Field, ...]
    open_ended: bool = False
    derive: Callable[[DataFrame], DataFrame] | None = None

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def parse(
        self, df: DataFrame, text_col: str = "line", *, strict: bool = False
    ) -> DataFrame:
        """Parse ``text_col`` into typed columns and add ``reason``: the first validation error, or null if valid.

        If ``strict`` is set, the first invalid record fails the job instead.
        """
        text = col(text_col)
        trimmed = when(
            text.endswith(self.separator), rtrim(text, lit(self.separator))
        ).otherwise(text)
        raw_tokens = split(trimmed, self.separator, len(self.fields) + 1)
        field_count_check = (
            f"size(_tokens) {'>=' if self.open_ended else '='} {len(self.fields)}"
        )
        field_cols = [
            field.read(get("_tokens", i)).alias(field.name)
            for i, field in enumerate(self.fields)
        ]
        error_cases = " ".join(
            f"WHEN {field.name} IS NULL THEN '{field.reason or field.name}'"
            for field in self.fields
        )
        parsed_df = (
            df.withColumn("_tokens", raw_tokens)
            # The generator blocks predicate pushdown, so downstream filters cannot make Spark parse the text twice.
            .select(
                "*",
                inline(
                    array(
                        struct(expr(field_count_check).alias("_complete"), *field_cols)
                    )
                ),
            )
            .withColumn(
                "reason",
                expr(
                    f"CASE WHEN _complete IS NOT TRUE THEN '{WRONG_FIELD_COUNT}' {error_cases} END"
                ),
            )
            .drop("_tokens", "_complete")
        )
        if strict:
            message = format_string("invalid record (%s): %s", "reason", text)
            parsed_df = parsed_df.where(isnull(assert_true(isnull("reason"), message)))
        return self.derive(parsed_df) if self.derive else parsed_df


def valid(parsed_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, without the ``reason`` column."""
    return parsed_df.where("reason IS NULL").drop("reason")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return parsed_df.where("reason IS NOT NULL")


def _derive_ride_times(rides: DataFrame) -> DataFrame:
    """Add ``start_time`` and ``end_time``. The first timestamp is the start for START events and the end for END."""
    return rides.selectExpr(
        "*",
        "if(is_start, event_time, other_time) AS start_time",
        "if(is_start, other_time, event_time) AS end_time",
    )


_ID = tokens.integer("bigint")
_FLOAT_OR_EMPTY = tokens.decimal("float", empty_is_zero=True)

RIDE_FORMAT = RecordFormat(
    ",",
    (
        Field("ride_id", _ID),
        Field("is_start", tokens.make_boolean_parser("START", "END"), "kind"),
        Field("event_time", tokens.utc_time, "time"),
        Field("other_time", tokens.utc_time, "time"),
        Field("start_lon", _FLOAT_OR_EMPTY, "coordinate"),
        Field("start_lat", _FLOAT_OR_EMPTY, "coordinate"),
        Field("end_lon", _FLOAT_OR_EMPTY, "coordinate"),
        Field("end_lat", _FLOAT_OR_EMPTY, "coordinate"),
        Field("passenger_cnt", tokens.integer("smallint"), "passengers"),
        Field("taxi_id", _ID, "taxi_or_driver"),
        Field("driver_id", _ID, "taxi_or_driver"),
    ),
    derive=_derive_ride_times,
)

FARE_FORMAT = RecordFormat(
    ",",
    (
        Field("ride_id", _ID),
        Field("taxi_id", _ID, "taxi_or_driver"),
        Field("driver_id", _ID, "taxi_or_driver"),
        Field("start_time", tokens.utc_time, "time"),
        Field("payment_type", tokens.text),
        Field("tip", _FLOAT_OR_EMPTY, "amount"),
        Field("tolls", _FLOAT_OR_EMPTY, "amount"),
        Field("total_fare", tokens.decimal("float"), "amount"),
    ),
)

ORDER_FORMAT = RecordFormat(
    " ",
    (
        Field("order_id", tokens.integer("int")),
        Field("customer_name", tokens.text),
        Field("book", tokens.text),
        Field("price", tokens.decimal("double")),
    ),
    open_ended=True,
)

CELL_ORDER_FORMAT = RecordFormat(
    ",",
    (
        Field("customer_name", tokens.text),
        Field("channel", tokens.text),
        Field("amount", tokens.decimal("double")),
        Field("group_id", tokens.integer("int")),
    ),
    open_ended=True,
)
