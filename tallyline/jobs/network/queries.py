"""Queries that run the graph jobs with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.network.cells import flow_scores, pickup_hotspots, reach_times
from tallyline.sources.tables import RIDE_EVENTS


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each busy cell with its connected hotspot region."""
    return pickup_hotspots(RIDE_EVENTS.read_in(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's PageRank after 20 iterations on the trip graph."""
    return flow_scores(RIDE_EVENTS.read_in(spark, data_dir))


def fastest_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travel time and hop count of the fastest path from the busiest taxi rank to each cell."""
    return reach_times(RIDE_EVENTS.read_in(spark, data_dir))
