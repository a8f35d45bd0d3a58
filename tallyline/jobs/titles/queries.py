"""Run the title jobs with default settings on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from tallyline.jobs.titles.estimates import (
    estimate_distinct_titles,
    estimate_hot_titles,
)
from tallyline.jobs.titles.leaderboard import (
    count_titles,
    find_surges,
    hot_titles,
    leader_spells,
    leaderboard_banners,
)
from tallyline.jobs.titles.topic import (
    find_outages,
    land_messages,
    partition_summary,
    publish_titles,
    stamp_messages,
)
from tallyline.operators.user_functions import Record
from tallyline.sources.tables import TITLE_FEED
from tallyline.sources.topics import TITLES
from tallyline.streaming.run import StreamRun
from tallyline.streaming.windows import apply_to_windows


def job_hot_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling titles per 300-second window, sliding every 5 seconds."""
    return hot_titles(
        TITLE_FEED.stream_in(spark, data_dir), StreamRun.once(spark, "hot-titles")
    ).read()


def job_hot_titles_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``job_hot_titles`` leaderboard using processing-time windows."""
    feed = TITLE_FEED.stream_in(spark, data_dir)
    return hot_titles(feed, StreamRun.once(spark, "hot-titles"), wall_clock=True).read()


def hot_title_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's leaderboard as a display string."""
    return leaderboard_banners(job_hot_titles(spark, data_dir))


def job_publish_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed to a topic and return the topic's message and byte counts per title."""
    run = StreamRun.once(spark, "publish")
    topic = f"topic:{run.path('topic')}"
    publish_titles(TITLE_FEED.stream_in(spark, data_dir), run, topic)
    per_title = TITLES.read(spark, topic).groupBy("title")
    return per_title.agg(
        count("*").alias("messages"), F.sum(octet_length("title")).alias("value_bytes")
    )


def consume_title_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a table and return statistics for each topic partition."""
    messages_table = land_messages(
        TITLE_FEED.stream_in(spark, data_dir), StreamRun.once(spark, "messages")
    )
    return partition_summary(messages_table.read())


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its processing time and the corresponding 5-second window."""
    feed = TITLE_FEED.stream_in(spark, data_dir).select("seq", "title")
    return stamp_messages(feed, StreamRun.once(spark, "stamps")).read()


def sliding_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by title per 300-second window, sliding every 5 seconds."""
    return count_titles(
        TITLE_FEED.stream_in(spark, data_dir), StreamRun.once(spark, "title-counts")
    ).read()


def title_leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive sliding windows in which the same title ranked first."""
    return leader_spells(TITLE_FEED.read_in(spark, data_dir))


def title_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute periods in which a title's share of sales spiked."""
    return find_surges(TITLE_FEED.read_in(spark, data_dir))


def title_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than a minute between consecutive messages in the topic."""
    return find_outages(TITLE_FEED.read_in(spark, data_dir))


def approx_hot_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sliding window's top three titles from sketches, with error at most 1% of its message count."""
    return estimate_hot_titles(
        TITLE_FEED.stream_in(spark, data_dir), StreamRun.once(spark, "hot-titles")
    ).read()


def approx_sliding_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles sold per 300-second window, sliding every 5 seconds."""
    return estimate_distinct_titles(
        TITLE_FEED.stream_in(spark, data_dir), StreamRun.once(spark, "variety")
    ).read()


def user_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message count, distinct title count and longest gap per 5-second window with a Python function."""

    def summarize_window(
        start: datetime, end: datetime, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Record]:
        message_count = 0
        titles = set()
        max_gap = 0
        last_timestamp = None
        for batch in batches:
            timestamps = batch["received_at"].cast(pa.int64()).to_numpy()
            gaps = np.diff(
                timestamps,
                prepend=timestamps[0] if last_timestamp is None else last_timestamp,
            )
            message_count = message_count + len(timestamps)
            max_gap = max(max_gap, gaps.max())
            last_timestamp = timestamps[-1]
            titles.update(batch["title"].drop_null().to_pylist())
        gap_us = int(max_gap) if message_count > 1 else None
        yield {
            "window_start": start,
            "messages": message_count,
            "titles": len(titles),
            "longest_gap_us": gap_us,
        }

    feed = TITLE_FEED.stream_in(spark, data_dir).select("received_at", "title")
    schema = (
        "window_start timestamp, messages bigint, titles bigint, longest_gap_us bigint"
    )
    run = StreamRun.once(spark, "window-logic")
    return apply_to_windows(
        run, feed, summarize_window, schema, time="received_at", length_s=5
    ).read()
