"""Jobs that publish titles to a message topic, consume them and monitor delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    octet_length,
    unix_micros,
)

from tallyline.functions.times import floor_time
from tallyline.jobs import job
from tallyline.operators.ordered import with_running_aggregates
from tallyline.sinks.tables import SinkTable
from tallyline.sources.topics import TITLES, encode_titles, open_topic
from tallyline.streaming.run import StreamRun, batch_name


@job(feed=TITLES)
def publish_titles(feed: DataFrame, run: StreamRun, topic: str) -> None:
    """Publish each title as a message without a key.

    ``topic`` is either ``kafka://servers/name?setting=value``, with optional client settings, or ``topic:folder``.
    """
    target = open_topic(topic)
    run.each_batch(
        "publish",
        encode_titles(feed),
        lambda df, batch_id: target.send(df, batch_name(df, batch_id)),
    )


@job(feed=TITLES)
def land_messages(feed: DataFrame, run: StreamRun) -> SinkTable:
    """Append every message to the ``messages`` table exactly once, starting from the earliest offset."""
    return run.to_table(
        "messages", feed.select("partition_no", "offset_no", "received_at", "title")
    )


@job(messages=TITLES)
def partition_summary(messages: DataFrame) -> DataFrame:
    """Return the message count, null title count, offset range and total title bytes for each topic partition."""
    return messages.groupBy("partition_no").agg(
        count("*").alias("messages"),
        count_if(isnull("title")).alias("null_titles"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        coalesce(F.sum(octet_length("title")), lit(0)).alias("title_bytes"),
    )


@job(messages=TITLES)
def find_outages(messages: DataFrame, *, silence_s: int = 60) -> DataFrame:
    """Find gaps longer than ``silence_s`` between consecutive messages in the topic.

    Such a gap cannot fit within a period of that length, so only each period's min and max timestamps are sorted.
    """
    periods = messages.groupBy(
        floor_time("received_at", silence_s).alias("period")
    ).agg(
        F.min("received_at").alias("resumed_at"),
        F.max("received_at").alias("silent_since"),
    )
    return (
        with_running_aggregates(
            periods, [], ["period"], {"silent_since": F.max}, include_current=False
        )
        .withColumn(
            "silent_seconds",
            (unix_micros("resumed_at") - unix_micros("silent_since")) / 1e6,
        )
        .where(col("silent_seconds") > silence_s)
        .select("silent_since", "resumed_at", "silent_seconds")
    )


@job(feed=TITLES)
def stamp_messages(feed: DataFrame, run: StreamRun, *, window_s: int = 5) -> SinkTable:
    """Append messages to the ``stamped`` table with their micro-batch timestamp and its window.

    Spark checkpoints the timestamp before running the batch, so it is stable across restarts.
    """
    timestamped = feed.drop("received_at").withColumn(
        "processed_at", current_timestamp()
    )
    return run.to_table(
        "stamped",
        timestamped.withColumn("window_start", floor_time("processed_at", window_s)),
    )
