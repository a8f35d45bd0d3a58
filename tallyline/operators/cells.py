"""Operators for reading and building versioned cells.

A cell is identified by ``row_key``, ``family`` and ``qualifier``. Each write creates a version; the
latest has the greatest ``ts_ms``, with ties broken by the greatest ``seq``.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, expr, inline, lit

from tallyline.operators.keyed import last_per_key

CELL_KEY = ("row_key", "family", "qualifier")
VERSION_ORDER = ("ts_ms", "seq")


class CellColumn(NamedTuple):
    family: str
    qualifier: str

    @classmethod
    def parse(cls, text: str) -> CellColumn:
        parts = text.split(":")
        if len(parts) != 2 or not all(parts):
            raise ValueError(f"column {text!r} is not of the form family:qualifier")
        return cls(*parts)

    def matches(self) -> Column:
        return (col("family") == self.family) & (col("qualifier") == self.qualifier)


def cell_column_filter(columns: Iterable[str]) -> Column:
    """A filter, fit for the scan, that keeps the given ``family:qualifier`` columns."""
    predicates = [CellColumn.parse(column).matches() for column in columns]
    if not predicates:
        raise ValueError("name at least one family:qualifier column")
    return functools.reduce(operator.or_, predicates)


def get_latest_versions(cells: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest version of each cell, plus any ``extra_aggs`` computed over all its versions."""
    return last_per_key(cells, CELL_KEY, VERSION_ORDER, *extra_aggs)


@dataclass(frozen=True)
class TimeSlices:
    """Slice 0 is the backfill from ``start_ms`` to ``cutoff_ms``; slices of ``length_ms`` follow it."""

    start_ms: int
    cutoff_ms: int
    length_ms: int

    def __post_init__(self) -> None:
        if self.length_ms <= 0 or self.cutoff_ms < self.start_ms:
            raise ValueError(
                f"slices need a positive length and a cutoff at or after their start: {self}"
            )

    def number(self) -> Column:
        """Return a version's slice number. Assumes ``ts_ms`` is at or after ``start_ms``."""
        return expr(
            f"if(ts_ms < {self.cutoff_ms}, 0, (ts_ms - {self.cutoff_ms}) div {self.length_ms} + 1)"
        )

    def assign(self, cells: DataFrame) -> DataFrame:
        """Filter to versions at or after ``start_ms`` and add their ``slice_no``."""
        return cells.where(f"ts_ms >= {self.start_ms}").withColumn(
            "slice_no", self.number()
        )


def to_cells(
    records: DataFrame, row_key: str, timestamp_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Unpivot each record into one cell per non-null field, each with the record's ``seq`` and timestamp.

    ``fields`` maps ``family:qualifier`` to a source column, whose values are cast to string.
    """
    versions = array(
        *(_version_struct(source_col, timestamp_col) for source_col in fields.values())
    )
    return _explode_cells(
        records.select(row_key, versions.alias("versions")), row_key, fields
    )


def to_latest_cells(
    records: DataFrame, row_key: str, timestamp_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Like ``to_cells``, but keep only each cell's latest version by aggregating before the unpivot."""
    versions = array(
        *(
            F.max(_version_struct(source_col, timestamp_col))
            for source_col in fields.values()
        )
    )
    return _explode_cells(
        records.groupBy(row_key).agg(versions.alias("versions")), row_key, fields
    )


def _version_struct(source_col: str, timestamp_col: str) -> Column:
    version = f"struct(unix_millis({timestamp_col}) AS ts_ms, seq, string({source_col}) AS cell_value)"
    return expr(f"if({source_col} IS NULL, NULL, {version})")


def _explode_cells(df: DataFrame, row_key: str, columns: Iterable[str]) -> DataFrame:
    families, qualifiers = zip(*map(CellColumn.parse, columns), strict=True)
    cells = arrays_zip(lit(list(families)), lit(list(qualifiers)), "versions")
    return (
        df.select(row_key, inline(cells).alias("family", "qualifier", "version"))
        .where("version IS NOT NULL")
        .selectExpr(f"string({row_key}) AS row_key", "family", "qualifier", "version.*")
    )
