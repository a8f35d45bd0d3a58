"""Parquet tables with idempotent micro-batch writes.

Spark replays an interrupted batch on restart. The built-in file sink handles this, but can only append
the output of a streaming plan. All other writes are committed as immutable directories with a single
rename, so a replay finds the existing directory and skips the write.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tallyline.operators.keyed import AggregateFn, aggregate_per_key, last_per_key
from tallyline.sources.literals import parse_schema, literal_table
from tallyline.sources.tables import file_stream
from tallyline.storage import Location, NewLocation

_MERGE_FACTOR = 8
_READABLE_BATCHES = 100

# Keyed table files are sorted by hash bucket and use small Parquet pages, so lookups can skip most pages.
_NUM_BUCKETS = 16_384
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_MAX_BUCKET_RANGES = 64


def stream_id(spark: SparkSession) -> str | None:
    """Return the persistent ID of the current streaming query, or None outside a micro-batch."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def _write_idempotent(
    rows: DataFrame, target: Location, partition_by: Sequence[str] = (), **options: str
) -> None:
    if not target.exists():
        with target.draft() as staging_dir:
            rows.write.options(**options).parquet(
                staging_dir.path, partitionBy=list(partition_by)
            )
    elif stream_id(rows.sparkSession):
        # Force evaluation, because a stateful query only commits its state when the batch is computed.
        rows.write.format("noop").mode("append").save()


class SinkTable:
    """A table written by Spark's built-in file sink, which keeps a log of committed files."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        return file_stream(self.spark).schema(self.schema).parquet(self.path)


class AppendTable:
    """An append-only table of named batches, each partitioned by ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = parse_schema(schema).toNullable()
        self.folder = Location(spark, path)
        self._partition_by = partition_by
        self._options = (
            {"basePath": path} if partition_by else {"recursiveFileLookup": True}
        )

    def append(self, rows: DataFrame, batch_id: int | str) -> None:
        """Append the rows, unless ``batch_id`` has already been written."""
        _write_idempotent(
            rows.select(*self.schema.names).to(self.schema),
            self.folder / f"batch={batch_id}",
            self._partition_by,
        )

    def batches(self) -> list[str]:
        return [name.removeprefix("batch=") for name in self.folder.names()]

    def read(self) -> DataFrame:
        return self._scan([self.folder.path] if self.folder.exists() else [])

    def read_batches(self, names: Sequence[str]) -> DataFrame:
        return self._scan([f"{self.folder.path}/batch={name}" for name in names])

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        self.folder.make_folder()
        reader = (
            file_stream(self.spark, batch_limit)
            .schema(self.schema)
            .options(**self._options)
        )
        return reader.parquet(self.folder.path).select(*self.schema.names)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return literal_table(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .options(**self._options)
            .parquet(*paths)
            .select(*self.schema.names)
        )


class _ChangeSet(NamedTuple):
    """A directory with the latest row for each key changed in batches ``first`` through ``last``."""

    first: int
    last: int

    @classmethod
    def parse(cls, name: str) -> _ChangeSet:
        last, first = name.removeprefix("batches=").split("_since_")
        return cls(int(first), int(last))

    @property
    def label(self) -> str:
        """The value of the ``batches`` partition column, zero-padded so that newer change sets sort last."""
        return f"{self.last:012}_since_{self.first}"

    @property
    def name(self) -> str:
        return f"batches={self.label}"


class KeyedTable:
    """A merge-on-read table with one row per non-null key, updated by a single stream's micro-batches.

    Each batch writes only its changed rows, and readers take the latest row per key. Every 8th batch
    is compacted with the previous 7, every 64th with the previous 63, and so on, so read and write
    amplification grow logarithmically with the number of batches. A row that fails the ``keep``
    predicate is a tombstone for its key. ``rising`` optionally names a key column of integers or
    whole-second timestamps that increases over time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        keep: Column | None = None,
        rising: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = parse_schema(schema).toNullable()
        self.folder = Location(spark, path)
        self.keys = list(keys)
        self._keep = lit(True) if keep is None else keep
        self._rising = rising
        self._written: dict[_ChangeSet, NewLocation] = {}

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ``before``."""
        change_sets = self._folders(before)
        return self._newest(self._scan(change_sets), change_sets).where(self._keep)

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the rows for the keys in ``keys_df`` from the snapshot preceding batch ``before``.

        Range predicates on the bucket and ``rising`` columns limit the scan to Parquet pages near those keys.
        """
        change_sets = self._folders(before)
        rows = self._scan(change_sets)
        if not change_sets:
            return rows
        buckets = keys_df.select(self._bucket()).distinct().toArrow()[0].to_numpy()
        rows = rows.where(
            _range_predicate("_bucket", "int", _covering_ranges(np.sort(buckets)))
        )
        if self._rising:
            data_type = self.schema[self._rising].dataType.simpleString()
            rows = rows.where(
                _range_predicate(
                    self._rising, data_type, _ranges_by_age(keys_df, self._rising)
                )
            )
        rows = rows.join(keys_df.select(*self.keys).distinct(), self.keys, "left_semi")
        return self._newest(rows, change_sets).where(self._keep)

    def folded(
        self, rows: DataFrame, folds: Mapping[str, AggregateFn], before: int
    ) -> DataFrame:
        """Aggregate new rows (any number per key) with those stored prior to batch ``before``, ready to upsert."""
        existing_df = self.lookup(rows, before).select(*self.keys, *folds)
        return aggregate_per_key(
            rows.select(*existing_df.columns).union(existing_df), self.keys, folds
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. The input must have one row per key."""
        batches_to_compact = 1
        while (batch_id + 1) % (batches_to_compact * _MERGE_FACTOR) == 0:
            batches_to_compact *= _MERGE_FACTOR
        change_set = _ChangeSet(batch_id + 1 - batches_to_compact, batch_id)
        superseded = [
            existing
            for existing in self._folders(batch_id)
            if existing.last >= change_set.first
        ]
        if superseded:
            change_set = _ChangeSet(
                min(change_set.first, superseded[-1].first), batch_id
            )
            updates_df = rows.select(
                *self.schema.names, lit(change_set.label).alias("batches")
            )
            rows = self._newest(
                self._scan(superseded).drop("_bucket").unionByName(updates_df),
                [*superseded, change_set],
            )
        self._write(rows, change_set)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the entire table with the given rows."""
        self._write(rows, _ChangeSet(0, batch_id))

    def _folders(self, before: int | None) -> list[_ChangeSet]:
        """Return the change sets that make up the snapshot preceding batch ``before``, newest first."""
        change_sets: list[_ChangeSet] = []
        for change_set in map(_ChangeSet.parse, reversed(self.folder.names())):
            if before is None or change_set.last < before:
                change_sets.append(change_set)
                before = change_set.first
        return change_sets

    def _scan(self, change_sets: Sequence[_ChangeSet]) -> DataFrame:
        if not change_sets:
            return literal_table(self.spark, [], self.schema)
        paths = [f"{self.folder.path}/{change_set.name}" for change_set in change_sets]
        file_schema = StructType([*self.schema]).add("_bucket", "integer")
        return (
            self.spark.read.schema(file_schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _bucket(self) -> Column:
        key_cols = (col(key).cast(self.schema[key].dataType) for key in self.keys)
        return pmod(xxhash64(struct(*key_cols)), _NUM_BUCKETS).cast("int")

    def _newest(self, rows: DataFrame, change_sets: Sequence[_ChangeSet]) -> DataFrame:
        if len(change_sets) > 1:
            rows = last_per_key(rows, self.keys, ["batches"])
        return rows.select(*self.schema.names)

    def _write(self, rows: DataFrame, change_set: _ChangeSet) -> None:
        rows = rows.select(*self.schema.names).to(self.schema)
        target = self.folder / change_set.name
        new_location = None if target.exists() else NewLocation(self.spark, target.path)
        rows = rows.where(self._keep) if change_set.first == 0 else rows
        sort_cols = [self._rising, "_bucket"] if self._rising else ["_bucket"]
        _write_idempotent(
            rows.withColumn("_bucket", self._bucket()).sortWithinPartitions(*sort_cols),
            target,
            **_SMALL_PAGE_OPTIONS,
        )
        if new_location:
            self._written[change_set] = new_location
        self._discard_superseded(change_set.last - _READABLE_BATCHES)

    def _discard_superseded(self, before: int) -> None:
        """Delete the change sets written by this run that were superseded prior to batch ``before``."""
        candidates = {
            change_set for change_set in self._written if change_set.last < before
        }
        for change_set in (
            candidates.difference(self._folders(before)) if candidates else ()
        ):
            self._written.pop(change_set).discard()


def _range_predicate(
    column: str, data_type: str, ranges: Iterable[tuple[int, int]]
) -> str:
    """Build a SQL range predicate that enables Parquet page skipping, which a long IN list would not."""
    conditions = (
        f"{column} >= {data_type}({low}) AND {column} <= {data_type}({high})"
        for low, high in ranges
    )
    return " OR ".join(conditions) or "false"


def _covering_ranges(sorted_values: np.ndarray) -> list[tuple[int, int]]:
    """Return up to ``_MAX_BUCKET_RANGES`` ranges covering all values, split at the largest gaps."""
    gaps = np.diff(sorted_values)
    split_indices = sorted(
        i + 1 for i in np.argsort(-gaps)[: _MAX_BUCKET_RANGES - 1] if gaps[i] > 1
    )
    return [
        (chunk[0], chunk[-1])
        for chunk in np.split(sorted_values, split_indices)
        if len(chunk)
    ]


def _ranges_by_age(rows: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return a column's min and max per log2 age bucket, so an old outlier does not widen the other ranges."""
    values_df = rows.select(col(column).cast("bigint").alias("value"))
    age = values_df.agg(F.max("value")).scalar() - col("value").cast("double")
    age_buckets = values_df.withColumn("octave", floor(log2(age + 1))).groupBy("octave")
    return age_buckets.agg(F.min("value"), F.max("value")).drop("octave").collect()
