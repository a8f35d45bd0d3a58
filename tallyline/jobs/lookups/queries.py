"""Queries that run the side input jobs with default settings on the tables in a data directory."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.lookups.side_inputs import (
    attach_numbers,
    look_up_in_file,
    unlisted_words,
)
from tallyline.operators.user_functions import Record, apply_steps, with_setup
from tallyline.plans.lineage import new_scratch_path
from tallyline.plans.side_data import collect_side_table
from tallyline.sinks.text import write_lines
from tallyline.sources.tables import LOOKUP_PROBES, SIDE_LINES, SIDE_NUMBERS, TEXT_LINES


def job_broadcast_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each probe with the sorted list of numbers from the side input."""
    return attach_numbers(
        LOOKUP_PROBES.read_in(spark, data_dir), SIDE_NUMBERS.read_in(spark, data_dir)
    )


def job_side_file_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the side input lines to a text file and look up each probe in it."""
    side_file = new_scratch_path(spark, "side-file")
    write_lines(
        SIDE_LINES.read_in(spark, data_dir).where("line IS NOT NULL"), side_file
    )
    return look_up_in_file(LOOKUP_PROBES.read_in(spark, data_dir), side_file)


def words_missing_from_side_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longer words that occur more than 5 times and appear in no side input line."""
    return unlisted_words(
        TEXT_LINES.read_in(spark, data_dir), SIDE_LINES.read_in(spark, data_dir)
    )


def user_partition_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the side input lines containing each probe and find the first, using a Python step with a setup hook."""
    broadcast = spark.sparkContext.broadcast(
        [tuple(row) for row in collect_side_table(SIDE_LINES.read_in(spark, data_dir))]
    )

    def build_search_fn() -> Callable[[str | None], Record]:
        lines = [
            (line_no, line) for line_no, line in broadcast.value if line is not None
        ]

        @functools.lru_cache(maxsize=10_000)
        def search(probe: str | None) -> Record:
            matching_line_nos = (
                []
                if probe is None
                else [line_no for line_no, line in lines if probe in line]
            )
            return {
                "matching_lines": len(matching_line_nos),
                "first_line_no": min(matching_line_nos, default=None),
            }

        return search

    return apply_steps(
        LOOKUP_PROBES.read_in(spark, data_dir),
        "probe_id bigint, matching_lines bigint, first_line_no bigint",
        with_setup(build_search_fn, lambda search, row: row | search(row["probe"])),
    )
