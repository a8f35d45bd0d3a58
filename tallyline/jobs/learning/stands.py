"""Taxi stand placement using k-means clustering of pickup locations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr

from tallyline.functions.geo import CITY_GRID, Grid
from tallyline.jobs import job
from tallyline.operators.taxi import city_pickups
from tallyline.plans.lineage import ScratchSpace, cached
from tallyline.sources.literals import literal_table
from tallyline.sources.tables import RIDE_EVENTS

Site = tuple[float, float]

_CELL_PARTITIONS = 4
_CONVERGENCE_TOLERANCE = 0.01
_STANDS_SCHEMA = "cluster_id int, center_lon double, center_lat double, pickups bigint"


@job(events=RIDE_EVENTS)
def site_taxi_stands(
    events: DataFrame,
    *,
    stands: int = 20,
    lon_scale: float = 0.758,
    seed: int = 0,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Cluster pickups into stand sites, numbered from west to east, and count the pickups nearest to each.

    ``lon_scale`` is the length of a degree of longitude in degrees of latitude. Most k-means iterations
    run on one weighted point per grid cell. Full passes over the pickups then refine the sites until no
    cluster is empty and another pass would reduce the cost by at most 1%. One pass is usually enough.
    """
    if stands < 1:
        raise ValueError(f"there must be at least one stand, not {stands}")
    with ScratchSpace(events.sparkSession) as scratch:
        columns = ("cell_id", "double(start_lon) AS lon", "double(start_lat) AS lat")
        points = scratch.materialize(city_pickups(events, grid).selectExpr(*columns))
        sites = _init_sites(points, stands, lon_scale, seed)
        clusters: list[Row] = []
        while sites:
            sites = sorted(set(sites))
            clusters = _assign_clusters(points, sites, lon_scale)
            outliers = sorted(
                (cluster.farthest for cluster in clusters if cluster.farthest.cost > 0),
                reverse=True,
            )
            new_sites = [
                (point.lon, point.lat) for point in outliers[: stands - len(clusters)]
            ]
            if (
                not new_sites
                and len(clusters) == len(sites)
                and _has_converged(clusters, sites, lon_scale)
            ):
                break
            sites = [(cluster.lon, cluster.lat) for cluster in clusters] + new_sites
    rows = [
        (cluster.site, *sites[cluster.site], cluster.pickups) for cluster in clusters
    ]
    return literal_table(events.sparkSession, sorted(rows), _STANDS_SCHEMA)


def _init_sites(
    points: DataFrame, stands: int, lon_scale: float, seed: int
) -> list[Site]:
    centroid = array(avg("lon") * lon_scale, avg("lat"))
    cells = points.groupBy("cell_id").agg(
        array_to_vector(centroid).alias("features"), count("*").alias("weight")
    )
    # The grid bounds the number of cells. Fixed partitioning and sort order make the seeded run deterministic.
    with cached(
        cells.repartition(_CELL_PARTITIONS, "cell_id").sortWithinPartitions("cell_id")
    ) as cells:
        centers = [cell.features for cell in cells.take(stands + 1)]
        if len(centers) > stands > 1:
            centers = (
                KMeans(k=stands, weightCol="weight", seed=seed)
                .fit(cells)
                .clusterCenters()
            )
    return [(float(x) / lon_scale, float(y)) for x, y in centers[:stands]]


def _assign_clusters(
    points: DataFrame, sites: list[Site], lon_scale: float
) -> list[Row]:
    """Assign points to their nearest site and return one row per non-empty cluster. Ties go to the first site."""
    cost_exprs = (
        f"pow({lon_scale}D * (lon - ({lon}D)), 2) + pow(lat - ({lat}D), 2)"
        for lon, lat in sites
    )
    return (
        points.selectExpr("lon", "lat", f"array({', '.join(cost_exprs)}) AS costs")
        .selectExpr(
            "lon",
            "lat",
            "array_min(costs) AS cost",
            "int(array_position(costs, cost)) - 1 AS site",
        )
        .groupBy("site")
        .agg(
            count("*").alias("pickups"),
            avg("lon").alias("lon"),
            avg("lat").alias("lat"),
            F.sum("cost").alias("cost"),
            expr(
                "struct(max(cost) AS cost, max_by(lon, cost) AS lon, max_by(lat, cost) AS lat) AS farthest"
            ),
        )
        .collect()
    )


def _has_converged(clusters: list[Row], sites: list[Site], lon_scale: float) -> bool:
    """Return whether moving the sites to their centroids would reduce the squared error by at most the tolerance."""
    cost_reduction = 0.0
    for cluster in clusters:
        lon, lat = sites[cluster.site]
        cost_reduction += cluster.pickups * (
            (lon_scale * (cluster.lon - lon)) ** 2 + (cluster.lat - lat) ** 2
        )
    return cost_reduction <= _CONVERGENCE_TOLERANCE * sum(
        cluster.cost for cluster in clusters
    )
