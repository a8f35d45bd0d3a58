import random

import numpy as np
import pytest
from pyspark.sql.functions import bit_xor, count, xxhash64

from tallyline.functions.geo import CITY_GRID
from tallyline.jobs.network.cells import pickup_hotspots
from tallyline.operators import graphs
from tallyline.operators.routes import explode_route_cells, explode_ordered_route_cells
from tallyline.sources.literals import literal_table
from tallyline.sources.tables import RIDE_EVENTS
from tests.support import make_dataframe, ride_event, rows

ROUTE_SCHEMA = "first_cell int, columns_east int, rows_south int"
EDGE_SCHEMA = "source int, target int, weight bigint"


@pytest.mark.parametrize("corrected", [False, True])
def test_short_routes_traverse_expected_cells_in_order(spark, corrected):
    cells_by_route = {
        (0, 0, 0): [0],
        (0, 3, 0): [0, 1, 2, 3],
        (500, 0, -2): [500, 250, 0],
        (0, 2, 1): [0, 1, 251, 252],
        (0, 2, 2): [0, 251, 502],
        (250, 1, -1): [250, 1] if corrected else [250, 2],
        (500, 2, -2): [500, 251, 2] if corrected else [500, 252, 2],
    }
    ordered_cells_df = explode_ordered_route_cells(
        literal_table(spark, cells_by_route, ROUTE_SCHEMA),
        CITY_GRID,
        corrected=corrected,
    )
    assert rows(ordered_cells_df) == sorted(
        (*route, *step)
        for route, cells in cells_by_route.items()
        for step in enumerate(cells)
    )


def test_closed_form_cells_match_ordered_traversal_for_all_grid_routes(spark):
    routes_df = spark.range(250 * 801).selectExpr(
        "id",
        "0 AS first_cell",
        "int(id div 801) AS columns_east",
        "int(id % 801) - 400 AS rows_south",
    )
    checksum_exprs = count("*"), bit_xor(xxhash64("id", "cell_id"))
    ordered_cells_df = explode_ordered_route_cells(routes_df, CITY_GRID, corrected=True)
    assert rows(explode_route_cells(routes_df, CITY_GRID).agg(*checksum_exprs)) == rows(
        ordered_cells_df.agg(*checksum_exprs)
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(graphs, "_MOST_BROADCAST_NODES", 0)


def test_page_rank_matches_power_iteration(spark, either_join):
    edges = [(0, 1, 3), (0, 2, 1), (1, 1, 1), (1, 3, 2), (4, 0, 1)]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(5, 0.2)
    for _ in range(6):
        scores = 0.15 / 5 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    scores_df = graphs.page_rank(
        literal_table(spark, edges, EDGE_SCHEMA), iterations=6, damping=0.85
    )
    assert dict(rows(scores_df)) == pytest.approx(dict(enumerate(scores)), rel=1e-12)


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark, either_join):
    chain = [(node, node + 1, 1) for node in range(12)]
    edges = [*chain, (0, 2, 2), (0, 12, 99), (5, 5, 1), (12, 0, 1), (50, 0, 1)]
    paths_df = graphs.shortest_paths(
        literal_table(spark, edges, EDGE_SCHEMA), origin=0, max_nodes=51
    )
    assert rows(paths_df) == [(0, 0, 0), (1, 1, 1)] + [
        (node, node, node - 1) for node in range(2, 13)
    ]


def test_shortest_paths_include_isolated_origin(spark):
    assert rows(
        graphs.shortest_paths(
            literal_table(spark, [], EDGE_SCHEMA), origin=7, max_nodes=10
        )
    ) == [(7, 0, 0)]


@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_connected_components_of_long_chains_with_random_node_ids(
    spark, set_conf, batch_size
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    nodes = random.Random(5).sample(range(1000), 120)
    chains = [nodes[:100], nodes[100:118], nodes[118:]]
    edges = [
        (a, b, 1) for chain in chains for a, b in zip(chain, chain[1:], strict=False)
    ]
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert (
        rows(graphs.connected_components(literal_table(spark, edges * 2, EDGE_SCHEMA)))
        == expected
    )


def test_hotspots_connect_diagonally_and_do_not_wrap_at_grid_edge(spark):
    region_by_cell = {249: 249, 250: 250, 501: 250, 750: 250, 499: 249, 503: 503}
    points = [
        (-74.0493 + 0.0014 * (cell % 250), 40.9994 - 0.00125 * (cell // 250))
        for cell in region_by_cell
    ]
    events_df = make_dataframe(
        spark,
        RIDE_EVENTS,
        [ride_event(i, i, "START", pickup=point) for i, point in enumerate(points)],
    )
    assert (
        dict(rows(pickup_hotspots(events_df), "cell_id", "region_id")) == region_by_cell
    )
