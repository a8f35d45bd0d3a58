"""Graph jobs over grid cells. Trips are aggregated per cell or pair of cells before any iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from tallyline.functions.geo import CITY_GRID, Grid
from tallyline.jobs import job
from tallyline.operators.graphs import connected_components, page_rank, shortest_paths
from tallyline.operators.taxi import city_pickups, city_trips
from tallyline.plans.lineage import ScratchSpace
from tallyline.sources.tables import RIDE_EVENTS

# The cell of the city's busiest taxi rank.
TAXI_RANK_CELL = 50295

_EDGE_COLUMN_MAPPING = {"from_cell": "source", "to_cell": "target"}


@job(events=RIDE_EVENTS)
def pickup_hotspots(events: DataFrame, *, grid: Grid = CITY_GRID) -> DataFrame:
    """Group cells with at least the mean pickup count into connected regions.

    Diagonal neighbors count as adjacent. A region's ID is its minimum cell ID.
    """
    scratch = ScratchSpace(events.sparkSession)
    cells = scratch.materialize(
        city_pickups(events, grid).groupBy("cell_id").agg(count("*").alias("pickups"))
    )
    busy_cells = cells.where(col("pickups") >= cells.agg(avg("pickups")).scalar())

    # Build edges to each cell's eastern neighbor and three southern neighbors, within the grid bounds.
    width = grid.columns
    neighbor_offsets = "stack(4, 1, 0, -1, 1, 0, 1, 1, 1) AS (east, south)"
    edges = (
        busy_cells.selectExpr("cell_id AS source", neighbor_offsets)
        .where(f"source % {width} + east BETWEEN 0 AND {width - 1}")
        .selectExpr("source", f"source + east + {width} * south AS target")
        .join(busy_cells, expr("target = cell_id"), "left_semi")
    )

    labeled_cells = busy_cells.join(
        connected_components(edges), expr("cell_id = node"), "left"
    )
    labeled_cells = labeled_cells.selectExpr(
        "cell_id", "pickups", "coalesce(component, cell_id) AS region_id"
    )
    regions = labeled_cells.groupBy("region_id").agg(
        count("*").alias("region_cells"), F.sum("pickups").alias("region_pickups")
    )
    return labeled_cells.join(regions, "region_id").select(
        *labeled_cells.columns, "region_cells", "region_pickups"
    )


@job(events=RIDE_EVENTS)
def flow_scores(
    events: DataFrame,
    *,
    iterations: int = 20,
    damping: float = 0.85,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Compute each cell's PageRank on the trip graph, with edges weighted by trip count."""
    trips_by_edge = (
        city_trips(events, grid)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .groupBy("source", "target")
    )
    return page_rank(
        trips_by_edge.agg(count("*").alias("weight")), iterations, damping
    ).toDF("cell_id", "score")


@job(events=RIDE_EVENTS)
def reach_times(
    events: DataFrame, *, origin: int = TAXI_RANK_CELL, grid: Grid = CITY_GRID
) -> DataFrame:
    """Compute the shortest travel time from ``origin`` to every reachable cell, using observed trips as edges."""
    trips_by_edge = (
        city_trips(events, grid)
        .where("seconds > 0")
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .groupBy("source", "target")
    )
    edges = trips_by_edge.agg(F.min("seconds").alias("weight"))
    return shortest_paths(edges, origin, grid.max_cells).toDF(
        "cell_id", "best_seconds", "legs"
    )
