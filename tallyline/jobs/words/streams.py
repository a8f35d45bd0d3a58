"""Streaming word counts over text lines, excluding words below a minimum length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from tallyline.functions.sketches import get_max_items_tracked
from tallyline.jobs import job
from tallyline.operators.ordered import expand_ranges
from tallyline.operators.words import MIN_WORD_LENGTH, count_words, explode_words
from tallyline.plans.lineage import cached
from tallyline.sinks.tables import AppendTable, KeyedTable
from tallyline.sources.tables import TEXT_LINES
from tallyline.streaming.run import StreamRun


@job(lines=TEXT_LINES)
def running_word_counts(
    lines: DataFrame,
    run: StreamRun,
    *,
    above: int = 5,
    min_length: int = MIN_WORD_LENGTH,
) -> AppendTable:
    """Append a word's running count to the ``counts`` table for each occurrence where it exceeds ``above``.

    Individual occurrences are never shuffled. A stateful aggregation gives each word's new total, and is unioned
    with the raw words, which are counted per micro-batch. The counts between the old and new totals are then generated.
    """
    sink = run.append_table("counts", "word string, running_count bigint")
    words = explode_words(lines.select("line"), min_length).select("word")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_new_expr = f"greatest(max(frequency) - count_if(frequency IS NULL), {above}) + 1 AS first_new"
        count_ranges = batch_df.groupBy("word").agg(
            expr(first_new_expr), F.max("frequency").alias("total")
        )
        sink.append(
            expand_ranges(count_ranges, "first_new", "total", "running_count"), batch_id
        )

    run.each_batch(
        "counts",
        count_words(words).unionByName(words, allowMissingColumns=True),
        write_batch,
        "update",
    )
    return sink


@job(lines=TEXT_LINES)
def keep_word_totals(
    lines: DataFrame,
    run: StreamRun,
    *,
    above: int = 5,
    min_length: int = MIN_WORD_LENGTH,
) -> KeyedTable:
    """Upsert the count and last ``seq`` of each word seen more than ``above`` times into the ``totals`` table."""
    sink = run.keyed_table(
        "totals", "word string, frequency bigint, last_seq bigint", ["word"]
    )
    counts = (
        explode_words(lines, min_length)
        .groupBy("word")
        .agg(count("*").alias("frequency"), F.max("seq").alias("last_seq"))
    )
    run.each_batch(
        "totals",
        counts.where(col("frequency") > above),
        sink.upsert,
        output_mode="update",
    )
    return sink


@job(lines=TEXT_LINES)
def keep_heavy_words(
    lines: DataFrame,
    run: StreamRun,
    *,
    share: float = 0.001,
    sketches: int = 8,
    min_length: int = MIN_WORD_LENGTH,
) -> KeyedTable:
    """Maintain the heavy hitters (words above ``share`` of all occurrences) in the ``heavy_words`` table.

    The count error is at most a quarter of that share, so no heavy hitter is missed and no word below half the
    share is reported. The state is a fixed number of fixed-size sketches, regardless of vocabulary size. Words are
    hash-partitioned across the sketches so that no single task merges them all.
    """
    sink = run.keyed_table(
        "heavy_words", "word string, frequency bigint, total_words bigint", ["word"]
    )
    max_error = share / 4
    max_items = get_max_items_tracked(max_error)
    bucket_sketches = (
        explode_words(lines.select("line"), min_length)
        .groupBy(pmod(xxhash64("word"), lit(sketches)))
        .agg(
            count("*").alias("words"),
            expr(f"approx_top_k(word, {max_items}, {max_items}) AS frequent"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            total = batch_df.agg(F.sum("words")).first()[0] or 0
            candidates = batch_df.selectExpr(
                "inline(frequent) AS (word, frequency)", f"{total}L AS total_words"
            )
            sink.replace(
                candidates.where(col("frequency") > (share - max_error) * total),
                batch_id,
            )

    run.each_batch("sketches", bucket_sketches, write_batch, output_mode="complete")
    return sink
