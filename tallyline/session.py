"""SparkSession setup with defaults tuned for the jobs, which also run on any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.artifact.isolation.enabled": "false",
}

# The local file system provides atomic renames and its own checksums.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Use RocksDB on a cluster, where streaming state may not fit in the JVM heap.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    name: str = "tallyline", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying defaults for keys not set by ``conf`` or ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=_STARTUP_SETTINGS | dict(conf or {}))
        .getOrCreate()
    )
    _apply_defaults(spark, _SESSION_DEFAULTS | _deployment_defaults(spark))
    return spark


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults to unset config keys for the duration of the ``with`` block."""
    applied_keys = _apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the streaming defaults while a query starts and copies the session config."""
    return temporary_defaults(spark, _deployment_defaults(spark))


def _deployment_defaults(spark: SparkSession) -> dict[str, str]:
    if is_local(spark):
        num_cores = spark.sparkContext.defaultParallelism
        return _LOCAL_DEFAULTS | {"spark.sql.shuffle.partitions": str(num_cores)}
    return _CLUSTER_DEFAULTS


def _apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
