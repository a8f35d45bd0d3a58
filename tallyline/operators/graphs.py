"""Iterative graph algorithms over edge lists with ``source`` and ``target`` columns.

Node ids are non-negative integers. Intermediate results are checkpointed to truncate lineage, so
losing an executor means recomputing at most a few iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from tallyline.plans.lineage import ScratchSpace, cached
from tallyline.plans.partitioning import estimate_partitions, shuffle_partitions
from tallyline.plans.python_tasks import register_pickle_by_value
from tallyline.sources.literals import literal_table

register_pickle_by_value(__name__)

_MOST_BROADCAST_NODES = 1_000_000
_CHECKPOINT_INTERVAL = 5
_BATCHES_PER_CONTRACTION = 100
_DANGLING_SINK_NODE = -1


def _join_source_nodes(edges: DataFrame, nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Join each edge to its source node, broadcasting a small node table to avoid shuffling the edges."""
    return edges.join(
        broadcast(nodes) if max_nodes <= _MOST_BROADCAST_NODES else nodes,
        expr("source = node"),
    )


def _partition_by_target(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Partition and sort edges so that aggregating by target needs no further shuffle or sort."""
    return edges.repartition(num_partitions, "target").sortWithinPartitions("target")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, given one edge with a ``weight`` per node pair.

    Dangling nodes distribute their score evenly over all nodes. Their total is held in a virtual sink
    node, so each iteration is a single join and aggregation.
    """
    scratch = ScratchSpace(edges.sparkSession)
    edges = scratch.materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, 0D) AS (node, weight)"
    )
    nodes = scratch.materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    num_nodes, num_dangling = nodes.selectExpr(
        "count(*)", "count_if(outgoing = 0)"
    ).first()
    initial_score = 1 / max(num_nodes, 1)

    transitions = _join_source_nodes(edges, nodes, num_nodes).selectExpr(
        "source", "target", "weight / outgoing AS share"
    )
    to_sink = (
        transitions.join(
            nodes.where("outgoing = 0"), expr("target = node"), "left_semi"
        )
        .groupBy("source")
        .agg(lit(_DANGLING_SINK_NODE).alias("target"), F.sum("share").alias("share"))
    )
    scores = nodes.select("node", lit(initial_score).alias("score")).union(
        literal_table(
            edges.sparkSession,
            [(_DANGLING_SINK_NODE, num_dangling * initial_score)],
            "node int, score double",
        )
    )
    # The sink's score and the teleport probability are both distributed like the initial scores.
    from_sink = scores.selectExpr(
        f"{_DANGLING_SINK_NODE} AS source", "node AS target", "score AS share"
    )
    all_transitions = scratch.materialize(transitions.union(to_sink).union(from_sink))
    next_score = expr(
        f"sum(share * ({damping}D * score + if(source = {_DANGLING_SINK_NODE}, {1 - damping}D, 0))) AS score"
    )

    with cached(
        _partition_by_target(all_transitions, estimate_partitions(all_transitions))
    ) as cached_edges:
        for remaining in reversed(range(iterations)):
            scores = (
                _join_source_nodes(cached_edges, scores, num_nodes)
                .groupBy("target")
                .agg(next_score)
                .toDF("node", "score")
            )
            if remaining % _CHECKPOINT_INTERVAL == 0:
                scores = scratch.advance(scores)
    return scores.where(f"node != {_DANGLING_SINK_NODE}")


def shortest_paths(edges: DataFrame, origin: int, max_nodes: int) -> DataFrame:
    """Compute the minimum ``cost`` from ``origin`` to each reachable ``node``, and the fewest ``hops`` at that cost.

    Expects at most ``max_nodes`` nodes and one edge with a positive ``weight`` per node pair. Each iteration
    relaxes only the edges leaving nodes that improved in the previous one, until convergence.
    """
    spark = edges.sparkSession
    scratch = ScratchSpace(spark)
    edges = scratch.materialize(edges.where("source != target"))
    paths = literal_table(
        spark,
        [(origin, 0, 0, True)],
        "node int, cost bigint, hops int, improved boolean",
    )
    # Zero-weight self-loops carry each node's best path into the next iteration.
    self_loops = (
        edges.select("target")
        .union(paths.select("node"))
        .distinct()
        .selectExpr("target", "target", "0")
    )
    candidate_expr = "struct(cost + weight AS cost, hops + int(source != target) AS hops, source != target AS improved)"

    with cached(
        _partition_by_target(
            edges.select("source", "target", "weight").union(self_loops),
            estimate_partitions(edges),
        )
    ) as cached_edges:
        while not paths.where("improved").isEmpty():
            for _ in range(_CHECKPOINT_INTERVAL):
                candidates = _join_source_nodes(cached_edges, paths, max_nodes).where(
                    "improved OR source = target"
                )
                best = candidates.groupBy("target").agg(
                    expr(f"min({candidate_expr}) AS best")
                )
                paths = best.selectExpr("target AS node", "best.*")
            paths = scratch.advance(paths)
    return paths.drop("improved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node id in its ``component``; the minimum node itself is omitted.

    Batches of edges with nearby node ids are first contracted locally into stars. Large-star and small-star
    steps then run until each component is one star, which takes few iterations even for long chains
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    scratch = ScratchSpace(edges.sparkSession)
    num_partitions = min(estimate_partitions(edges), shuffle_partitions(edges))
    sorted_edges = (
        edges.selectExpr("source AS high", "target AS low")
        .orderBy("high")
        .coalesce(num_partitions)
    )
    links = scratch.advance(
        sorted_edges.mapInArrow(_contract_batches, sorted_edges.schema)
    )
    while not _is_forest_of_stars(links):
        # Connect each node's larger neighbours to its minimum neighbour (large-star), then its smaller ones (small-star).
        large_star = links.join(_min_neighbours(links), expr("low = node"), "left")
        large_star = large_star.selectExpr("high", "coalesce(least, low) AS low")
        small_star = large_star.join(_min_neighbours(large_star), expr("high = node"))
        small_star = small_star.selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
        links = scratch.advance(small_star.distinct())
    return links.toDF("node", "component")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while batch_group := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        yield from map(
            _to_stars, pa.Table.from_batches(batch_group).combine_chunks().to_batches()
        )


def _to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    """Replace a batch of edges with one edge from each node to the minimum node of its batch-local component."""
    nodes, node_indices = np.unique(np.concatenate(links.columns), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = nodes[parent] != nodes
    return pa.record_batch(
        [nodes[is_leaf], nodes[parent][is_leaf]], schema=links.schema
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low")).toDF("node", "least")


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )
