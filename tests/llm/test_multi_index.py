"""Tests that multi-index search has high recall and returns exact distances."""

import math

import numpy as np
import pytest

from tallyline.llm.multi_index import (
    MultiIndex,
    Quantiser,
    SearchSettings,
    nearest_neighbours,
)
from tallyline.plans.lineage import ScratchSpace
from tallyline.sources.literals import literal_table
from tests.llm.support import with_conflicting_columns
from tests.support import rows


def vector_table(spark, records):
    return with_conflicting_columns(
        literal_table(spark, records, "vec_id bigint, embedding array<float>")
    )


def make_clustered_vectors(count, dimensions=9):
    rng = np.random.default_rng(0)
    centres = 4 * rng.standard_normal((30, dimensions))
    return (
        centres[np.arange(count) % 30] + rng.standard_normal((count, dimensions))
    ).astype(np.float32)


def test_cells_are_traversed_in_order_of_summed_distance():
    quantiser = Quantiser.fit(make_clustered_vectors(200).astype(float), 7)
    query = np.ones(9)
    centroids = np.array(
        [
            np.concatenate([first, second])
            for first in quantiser.first
            for second in quantiser.second
        ]
    )
    assert (
        list(quantiser.walk(query))
        == np.argsort(((centroids - query) ** 2).sum(axis=1)).tolist()
    )
    assert quantiser.cells(query[None]) == next(quantiser.walk(query))


def test_last_cell_of_traversal_determines_visited_cells():
    queries = make_clustered_vectors(200).astype(float)
    quantiser = Quantiser.fit(queries, 7)
    traversals = [
        list(quantiser.walk(query))[: 1 + i % 49] for i, query in enumerate(queries)
    ]
    visited = quantiser.passed(
        queries, np.array([cells[-1] for cells in traversals]), np.arange(49)
    )
    assert [np.flatnonzero(row).tolist() for row in visited] == [
        sorted(cells) for cells in traversals
    ]


def test_ranking_is_exact_despite_matrix_product_precision_loss(spark):
    vectors = vector_table(
        spark, ((vec_id, [1e9, (40 - vec_id) / 1_024]) for vec_id in range(40))
    )
    neighbours = nearest_neighbours(vectors, vectors.where("vec_id = 20"), 3)
    assert rows(neighbours, "rank", "vec_id", "score") == [
        (1, 19, 1 / 1_024),
        (2, 21, 1 / 1_024),
        (3, 18, 2 / 1_024),
    ]


@pytest.mark.parametrize("blur", [0, 1e-3])
def test_recall_when_a_third_of_vectors_are_duplicates(spark, many_partitions, blur):
    points = make_clustered_vectors(3_000)
    points[1_000:2_000] = points[0] + blur * points[1_000:2_000]
    vectors = vector_table(spark, enumerate(points.tolist()))
    settings = SearchSettings(
        calibration_queries=30, segment_rows=200, block_queries=40
    )
    neighbours = rows(
        nearest_neighbours(vectors, vectors.where("vec_id % 29 = 0"), 10, settings)
    )

    hits, query_ids = 0, range(0, 3_000, 29)
    for query_id in query_ids:
        distances = np.linalg.norm(
            points.astype(float) - points[query_id].astype(float), axis=1
        )
        distances[query_id] = math.inf
        _, ranks, ids, scores = zip(*(row for row in neighbours if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and scores == pytest.approx(
            distances[list(ids)], rel=1e-12
        )
        assert list(zip(scores, ids)) == sorted(set(zip(scores, ids)))
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert hits >= 0.9 * 10 * len(query_ids)


def test_clustered_vectors_require_scanning_few_entries(spark):
    vectors = vector_table(spark, enumerate(make_clustered_vectors(6_000).tolist()))
    with ScratchSpace(spark) as scratch:
        index = MultiIndex.build(vectors, SearchSettings(), scratch)
        assert (
            index.entries.count() == 6_000 and index.entries_needed(vectors, 10) < 600
        )


def test_segment_is_replicated_only_for_queries_that_probe_it(spark):
    vectors = vector_table(
        spark, enumerate(make_clustered_vectors(3_000).tolist())
    ).select("vec_id", "embedding")
    with ScratchSpace(spark) as scratch:
        index = MultiIndex.build(
            vectors, SearchSettings(segment_rows=50, block_queries=100), scratch
        )

        def replication_factor(queries):
            entries, probes = index.meetings(
                scratch.materialize(index.probe(queries, 11))
            )
            assert (
                probes.groupBy("segment", "block")
                .count()
                .where("count > 150")
                .isEmpty()
            )
            return entries.count() / 3_000

        # The full query set would fill 30 blocks.
        assert 1 <= replication_factor(vectors) < 4
        assert replication_factor(vectors.where("vec_id % 30 = 0")) < 0.2


def test_ignores_invalid_vectors_and_breaks_ties_by_id(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    valid = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [0.0, 1.0]),
        (1, [9.0, 9.0]),
        (-3, [4.0, 5.0]),
    ]
    vectors = vector_table(spark, [*valid, (None, [1.0, 1.0]), *enumerate(invalid, 10)])
    neighbours = nearest_neighbours(
        vectors, vectors.where("vec_id = 0 OR vec_id >= 10")
    )
    assert rows(neighbours) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, -3, 5.0)]


@pytest.mark.parametrize("stored, asked", [(0, 1), (1, 0), (1, 1)])
def test_result_is_empty_without_queries_or_candidates(spark, stored, asked):
    vectors, queries = (
        vector_table(spark, [(1, [1.0])] * count) for count in (stored, asked)
    )
    neighbours = nearest_neighbours(vectors, queries)
    assert (neighbours.columns, rows(neighbours)) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
