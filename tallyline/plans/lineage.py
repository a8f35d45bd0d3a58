"""Materialization and caching of intermediate results that tolerate executor loss."""

from __future__ import annotations

import atexit
import itertools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyline.session import is_local, temporary_defaults
from tallyline.storage import NewLocation

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tallyline-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A temporary directory for intermediate tables, deleted when the ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = NewLocation(spark, new_scratch_path(spark, "scratch"))
        self._folder.make_folder()
        self._folder.discard_at_exit()
        self._numbers = itertools.count()
        self._latest_step: NewLocation | None = None

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def new_path(self) -> str:
        return f"{self._folder.path}/{next(self._numbers)}"

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write the rows to Parquet and read them back to truncate their lineage."""
        return _written(rows, self.new_path())

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next step of an iterative computation, then delete the previous step's output."""
        step_location = NewLocation(rows.sparkSession, self.new_path())
        materialized_df = _written(rows, step_location.path)
        if self._latest_step:
            self._latest_step.discard()
        self._latest_step = step_location
        return materialized_df


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space for a multi-step job, cleaning up shuffle files as soon as each step finishes."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with temporary_defaults(spark, cleanup_conf), ScratchSpace(spark) as scratch:
        yield scratch


def lasting(rows: DataFrame) -> DataFrame:
    """Materialize a result so that it stays readable after its source scratch tables are deleted."""
    return ScratchSpace(rows.sparkSession).materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
