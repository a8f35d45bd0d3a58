"""Deduplicate streams that arrive in ``seq`` order with redeliveries, keeping the first record per key.

``dropDuplicates`` would keep an arbitrary record among duplicates in the same micro-batch, and shuffle
all rows for a key to one task. These aggregations pick the lowest ``seq`` and partially aggregate before
the shuffle. They require update output mode and keep every key in state indefinitely, so a duplicate
is detected no matter how late it arrives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr

from tallyline.operators.keyed import first_per_key
from tallyline.streaming.run import BatchHandler, StreamRun


def on_first_arrivals(
    run: StreamRun,
    stage: str,
    df: DataFrame,
    keys: Sequence[str],
    handler: BatchHandler,
) -> None:
    """Run a stage that passes each key's first record to ``handler`` in the micro-batch where it arrives.

    Records are not stored in state. Each new key is flagged by an extra marker row with a null ``seq``.
    """
    seen_keys = (
        _with_batch_time(df)
        .groupBy(*keys)
        .agg(_single_batch_time("true").isNotNull().alias("_is_new"))
    )
    with_markers = seen_keys.where("_is_new").unionByName(df, allowMissingColumns=True)

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped = first_per_key(
            batch_df.select(*df.columns),
            keys,
            ["seq"],
            expr("any(seq IS NULL) AS _is_new"),
        )
        handler(deduped.where("_is_new").select(*df.columns), batch_id)

    run.each_batch(stage, with_markers, deduplicate_batch, output_mode="update")


def first_record_per_kind(
    df: DataFrame, keys: Sequence[str], kinds: Mapping[str, Column], *aggs: Column
) -> DataFrame:
    """Return the first record seen of each kind, for every key updated in a micro-batch.

    ``kinds`` maps each kind to a record struct that is null in rows of other kinds. The result has one
    column per kind, plus ``<kind>_is_new``, which is true in the batch where that record first arrives.
    """
    firsts = [
        expr(f"min_by({kind}, seq) FILTER (WHERE {kind} IS NOT NULL) AS {kind}")
        for kind in kinds
    ]
    batch_times = [
        _single_batch_time(f"{kind} IS NOT NULL").alias(f"{kind}_is_new")
        for kind in kinds
    ]
    flags = {
        f"{kind}_is_new": expr(f"{kind}_is_new <=> current_timestamp()")
        for kind in kinds
    }
    return (
        _with_batch_time(df)
        .withColumns(dict(kinds))
        .groupBy(*keys)
        .agg(*firsts, *batch_times, *aggs)
        .withColumns(flags)
    )


def _with_batch_time(df: DataFrame) -> DataFrame:
    """Add ``_batch_time``. In a stream, ``current_timestamp`` is the micro-batch timestamp and is stable on replay."""
    return df.withColumn("_batch_time", current_timestamp())


def _single_batch_time(condition: str) -> Column:
    """Aggregate to the batch timestamp if all rows matching ``condition`` share one micro-batch, otherwise null."""
    earliest, latest = (
        f"{agg_fn}(_batch_time) FILTER (WHERE {condition})" for agg_fn in ("min", "max")
    )
    return expr(f"if({earliest} = {latest}, {earliest}, NULL)")
