"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.tables import Table

MIDNIGHT = datetime(2024, 3, 4, tzinfo=UTC)
TAXI_RANK = (-73.9857, 40.7484)
UPTOWN = (-73.96, 40.78)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after midnight of the first day."""
    return MIDNIGHT + timedelta(seconds=seconds)


def ride_event(
    seq,
    ride_id,
    kind,
    start=0,
    end=600,
    *,
    pickup=TAXI_RANK,
    dropoff=UPTOWN,
    passengers=1,
    taxi=1,
    driver=1,
    received=None,
) -> tuple:
    received = (start if kind == "START" else end) if received is None else received
    return (
        seq,
        ride_id,
        kind == "START",
        at(start),
        at(end),
        *pickup,
        *dropoff,
        passengers,
        taxi,
        driver,
        at(received),
    )


def fare(
    seq,
    ride_id,
    start=0,
    total=10.0,
    *,
    tip=1.0,
    tolls=0.0,
    payment="CRD",
    taxi=1,
    driver=1,
) -> tuple:
    return (
        seq,
        ride_id,
        taxi,
        driver,
        at(start),
        payment,
        tip,
        tolls,
        total,
        at(start),
    )


def arrow_table(table: Table, records: Iterable[Sequence]) -> pa.Table:
    columns = (column.split() for column in table.schema.split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )


def make_dataframe(
    spark: SparkSession, table: Table, records: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, records))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    tuples = (tuple(record.values()) for record in records)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


class FileFeed:
    """A file source for tests that writes Parquet files to a table's directory in arrival order."""

    def __init__(self, spark: SparkSession, table: Table, data_dir: Path) -> None:
        self.spark, self.table = spark, table
        self.folder = Path(table.path_in(str(data_dir)))
        self.folder.mkdir(parents=True)

    def deliver(self, *batches: pa.Table | Iterable[Sequence]) -> FileFeed:
        for batch in batches:
            file_index = len(list(self.folder.iterdir()))
            path = self.folder / f"{file_index}.parquet"
            temp_path = path.with_name(f".{path.name}")
            pq.write_table(
                (
                    batch
                    if isinstance(batch, pa.Table)
                    else arrow_table(self.table, batch)
                ),
                temp_path,
            )
            mtime = at(file_index).timestamp()
            os.utime(temp_path, (mtime, mtime))
            temp_path.rename(path)
        return self

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads one file per micro-batch."""
        return self.table.stream(self.spark, str(self.folder), 1)


def delete_last_commits(job_dir: Path) -> None:
    """Delete each stage's latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max((path.name for path in commits_dir.glob("[0-9]*")), key=int)
        (commits_dir / last_batch_id).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
