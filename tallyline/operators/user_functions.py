"""Operators that apply user-defined Python functions. Rows are transferred as Arrow batches and passed as dicts."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.plans.partitioning import repartition_for_parallelism
from tallyline.plans.python_tasks import register_pickle_by_value
from tallyline.sources.literals import parse_schema

register_pickle_by_value(__name__)

Record = dict[str, Any]
Step = Callable[[Iterable[Record]], Iterable[Record]]
WindowLogic = Callable[[datetime, datetime, Iterator[pa.RecordBatch]], Iterable[Record]]
Resource = TypeVar("Resource")

_RECORDS_PER_BATCH = 10_000


def flat_map_step(func: Callable[[Record], Iterable[Record]]) -> Step:
    """Return a step that maps each record to zero or more records."""
    return lambda records: itertools.chain.from_iterable(map(func, records))


def filter_step(predicate: Callable[[Record], bool]) -> Step:
    """Return a step that keeps the records matching ``predicate``."""
    return lambda records: filter(predicate, records)


def map_step(func: Callable[[Record], Record]) -> Step:
    """Return a step that applies ``func`` to each record."""
    return lambda records: map(func, records)


def with_setup(
    setup: Callable[[], Resource], func: Callable[[Resource, Record], Record]
) -> Step:
    """Return a step that runs ``setup`` once per task and passes its result to ``func`` with each record."""

    def step(records: Iterable[Record]) -> Iterator[Record]:
        resource = setup()
        return (func(resource, record) for record in records)

    return step


def apply_steps(df: DataFrame, schema: StructType | str, *steps: Step) -> DataFrame:
    """Apply the steps in order in a single ``mapInArrow`` pass. Supports batch and streaming DataFrames."""
    output_schema = parse_schema(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records: Iterable[Record] = (
            record for batch in batches for record in batch.to_pylist()
        )
        for step in steps:
            records = step(records)
        return _to_batches(records, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def apply_per_window(
    df: DataFrame, time_col: str, func: WindowLogic, schema: StructType | str
) -> DataFrame:
    """Call ``func(window_start, window_end, batches)`` once per window. ``df`` must include the window bounds.

    ``func`` receives all rows in the window, sorted by ``time_col``, as a lazy iterator of Arrow batches.
    Spark's sort spills to disk, so a window does not have to fit in memory.
    """
    output_schema = parse_schema(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        windows = itertools.groupby(
            _split_batches_by_window(batches), key=_window_bounds
        )
        return _to_batches(
            (record for bounds, slices in windows for record in func(*bounds, slices)),
            arrow_schema,
        )

    return (
        repartition_for_parallelism(df, "window_start")
        .sortWithinPartitions("window_start", time_col)
        .mapInArrow(process_partition, output_schema)
    )


def _split_batches_by_window(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets, lengths = np.unique(
            batch["window_start"].to_numpy(), return_index=True, return_counts=True
        )
        for offset, length in zip(offsets, lengths, strict=True):
            yield batch.slice(offset, length)


def _window_bounds(batch: pa.RecordBatch) -> tuple[datetime, datetime]:
    return batch["window_start"][0].as_py(), batch["window_end"][0].as_py()


def _to_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    record_iter = iter(records)
    while chunk := list(itertools.islice(record_iter, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))
