"""Approximate nearest neighbour search (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).

Each half of a vector is quantised independently, and the pair of centroids identifies its cell. A query probes
cells in order of the sum of the two squared distances until it has enough candidates, which are reranked exactly.
The last probed cell determines all the others, so it is the only cell that needs to be shuffled with the query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
)

from tallyline.llm.ragged import concat_ranges
from tallyline.llm.sampling import drawn
from tallyline.operators.keyed import first_per_key
from tallyline.operators.ranking import validate_top_n, top_per_group
from tallyline.plans.lineage import ScratchSpace, lasting, workspace
from tallyline.plans.partitioning import shuffle_partitions, repartition_for_parallelism
from tallyline.sources.literals import literal_table

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, cell bigint, score double"

_ENTRIES_PER_CELL = 16
_SAMPLE_ROWS_PER_CENTROID = 16
_KMEANS_ITERATIONS = 12
_QUANTISE_BATCH_SIZE = 2_048
_QUERY_BATCH_SIZE = 32
_MIN_SEGMENT_ROWS = 4_096
# Conservative error bound for a squared distance computed by matrix product, relative to the two squared norms.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching an index.

    Centroids are fitted on at most ``sample_rows`` vectors, which also bounds the number of cells. Up to
    ``calibration_queries`` queries are run by brute force to estimate the candidate count needed for the target
    ``recall``. Each task compares up to about ``segment_rows`` entries with about ``block_queries`` queries.
    """

    recall: float = 0.97
    sample_rows: int = 16_384
    calibration_queries: int = 100
    segment_rows: int = 65_536
    block_queries: int = 8_192


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest ``vectors`` for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, the exact Euclidean distance. Ties go to the smaller id, and a
    query never matches its own id. If there are fewer than ``k`` other vectors, all of them are returned.

    A row is dropped if its id is null, or if its vector is null, all zeros, not of the most common dimension, or
    contains a null or non-finite value. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    validate_top_n(k)
    spark = vectors.sparkSession
    with workspace(spark) as scratch:
        vectors = scratch.materialize(_get_valid_vectors(vectors))
        most_common = (
            vectors.groupBy("length").count().orderBy(desc("count"), "length").first()
        )
        if most_common is None:
            return literal_table(spark, [], _RESULT_SCHEMA)
        has_valid_dim = col("length") == most_common["length"]
        # Ties are broken by id, so keeping only the first k + 1 copies of a vector does not change the result.
        entries = top_per_group(
            vectors.where(has_valid_dim), ["embedding"], ["vec_id"], k + 1
        )
        index = MultiIndex.build(scratch.materialize(entries), settings, scratch)
        queries = scratch.materialize(
            _get_valid_vectors(queries)
            .where(has_valid_dim)
            .select("vec_id", "embedding")
        )
        neighbours = index.search(
            scratch.materialize(index.probe(queries, index.entries_needed(queries, k))),
            k,
        )
        return lasting(
            neighbours.selectExpr("query_id", "place AS rank", "vec_id", "score")
        )


@dataclass(frozen=True)
class Quantiser:
    """Product quantiser with a codebook per half. Centroids ``i`` and ``j`` map to cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Quantiser:
        return cls(
            *(
                _fit_kmeans(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.array_split(vectors, 2, axis=1)
        return _nearest_centroid(first, self.first) * len(
            self.second
        ) + _nearest_centroid(second, self.second)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. The heap holds only the frontier of centroid pairs."""
        halves = zip(np.array_split(query, 2), (self.first, self.second))
        distances = [
            ((centroids - half) ** 2).sum(axis=1) for half, centroids in halves
        ]
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, col_dists = (np.sort(half).tolist() for half in distances)
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(heap, (row_dists[i] + col_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (row_dists[i + 1] + col_dists[0], i + 1, 0))

    def passed(
        self, queries: np.ndarray, last_cells: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``cells`` that are no further from each query than its last probed cell."""
        halves = zip(np.array_split(queries, 2, axis=1), (self.first, self.second))
        row_dists, col_dists = (
            _squared_norms(centroids) - 2 * half @ centroids.T
            for half, centroids in halves
        )
        rows, columns = np.divmod(last_cells, len(self.second))
        query_idx = np.arange(len(queries))
        sq_norms = (
            _squared_norms(queries)
            + _squared_norms(self.first[rows])
            + _squared_norms(self.second[columns])
        )
        cutoffs = (
            row_dists[query_idx, rows]
            + col_dists[query_idx, columns]
            + _ROUNDING_TOLERANCE * sq_norms
        )
        rows, columns = np.divmod(cells, len(self.second))
        return row_dists[:, rows] + col_dists[:, columns] <= cutoffs[:, None]


@dataclass(frozen=True)
class IndexMetadata:
    """Index metadata sent to every task. Entries are ordered by cell and split into equal-sized segments."""

    quantiser: Quantiser
    starts: np.ndarray
    sizes: np.ndarray
    segment_rows: int

    def met_before(self, query: np.ndarray, target_cells: set[int]) -> dict[int, int]:
        """Return the number of entries the query scans before reaching each target cell."""
        n_scanned, scanned_before = 0, {}
        for cell in self.quantiser.walk(query):
            if cell in target_cells:
                scanned_before[cell] = n_scanned
            if len(scanned_before) == len(target_cells):
                break
            n_scanned += self.sizes[cell]
        return scanned_before

    def probe(self, query: np.ndarray, n_candidates: int) -> tuple[int, np.ndarray]:
        """Probe cells until they cover ``n_candidates`` entries, and return the last cell and the segments to scan.

        A large cell can span several segments.
        """
        cells = []
        for cell in self.quantiser.walk(query):
            if size := self.sizes.item(cell):
                cells.append(cell)
                n_candidates -= size
                if n_candidates <= 0:
                    break
        starts = self.starts[cells]
        sizes = self.sizes[cells]
        first = starts // self.segment_rows
        return cells[-1], np.unique(
            concat_ranges(first, (starts + sizes - 1) // self.segment_rows - first + 1)
        )


@dataclass(frozen=True)
class MultiIndex:
    """A distributed inverted multi-index.

    ``entries`` holds each vector's ``vec_id``, ``embedding`` and ``cell``. ``cells`` holds each cell's ``start``
    offset and ``size``.
    """

    entries: DataFrame
    cells: DataFrame
    directory: IndexMetadata
    settings: SearchSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: SearchSettings, scratch: ScratchSpace
    ) -> MultiIndex:
        sample = _to_matrix(
            drawn(vectors, "vec_id", settings.sample_rows).toArrow()["embedding"]
        )
        n_centroids = min(
            math.isqrt(vectors.count() // _ENTRIES_PER_CELL),
            len(sample) // _SAMPLE_ROWS_PER_CENTROID,
        )
        quantiser = Quantiser.fit(sample, max(n_centroids, 1))

        @arrow_udf("bigint")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(quantiser.cells(_to_matrix(embeddings)))

        entries = scratch.materialize(
            vectors.select(
                "vec_id", "embedding", assign_cells("embedding").alias("cell")
            )
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(quantiser.first) * len(quantiser.second), np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        starts = np.cumsum(sizes) - sizes
        cells = pa.table(
            {"cell": np.arange(len(sizes)), "start": starts, "size": sizes}
        )
        rows_per_partition = max(
            int(sizes.sum()) // shuffle_partitions(entries), _MIN_SEGMENT_ROWS
        )
        metadata = IndexMetadata(
            quantiser, starts, sizes, min(rows_per_partition, settings.segment_rows)
        )
        return cls(
            entries, vectors.sparkSession.createDataFrame(cells), metadata, settings
        )

    def entries_needed(self, queries: DataFrame, k: int) -> int:
        """Estimate the candidate count needed for the target recall from the exact neighbours of sampled queries."""
        sample = drawn(
            queries.select("vec_id", "embedding"),
            "vec_id",
            self.settings.calibration_queries,
        ).toArrow()
        queries_by_id = dict(
            zip(sample["vec_id"].to_pylist(), _to_matrix(sample["embedding"]))
        )

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_rerank(batch, sample, k) for batch in batches)

        ground_truth = _select_k_nearest(
            self.entries.mapInArrow(search_brute_force, _CANDIDATE_SCHEMA), k
        )
        scan_depths = []
        for query_id, cells in (
            ground_truth.groupBy("query_id").agg(collect_list("cell")).collect()
        ):
            scanned_before = self.directory.met_before(
                queries_by_id[query_id], set(cells)
            )
            scan_depths += [scanned_before[cell] + 1 for cell in cells]
        return max(
            int(np.quantile(scan_depths or [0], self.settings.recall, method="higher")),
            k + 1,
        )

    def probe(self, queries: DataFrame, depth: int) -> DataFrame:
        """Add the ``last_cell`` and ``segments`` that each query must probe to scan ``depth`` entries."""
        metadata = self.directory

        def probe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(_QUERY_BATCH_SIZE):
                    cells, segments = zip(
                        *(
                            metadata.probe(query, depth)
                            for query in _to_matrix(chunk["embedding"])
                        )
                    )
                    yield chunk.append_column(
                        "last_cell", pa.array(cells)
                    ).append_column("segments", pa.array(segments))

        schema = f"{queries.schema.toDDL()}, last_cell bigint, segments array<bigint>"
        return repartition_for_parallelism(queries, "vec_id").mapInArrow(
            probe_batches, schema
        )

    def meetings(self, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Key the entries and the materialized probes by ``segment`` and ``block`` for cogrouping.

        Each segment is replicated once per block of queries that probe it. Unprobed segments are dropped.
        """
        queries = probes.withColumn("segment", explode("segments")).drop("segments")
        n_blocks = queries.groupBy("segment").agg(
            ceil(count("*") / self.settings.block_queries).alias("blocks")
        )
        segment_expr = f"(start + pmod(xxhash64(vec_id), size)) div {self.directory.segment_rows} AS segment"
        entries = self.entries.join(broadcast(self.cells), "cell").selectExpr(
            *self.entries.columns, segment_expr
        )
        entries = entries.join(n_blocks, "segment").withColumn(
            "block", expr("explode(sequence(0, blocks - 1))")
        )
        queries = queries.join(n_blocks, "segment").withColumn(
            "block", expr("pmod(hash(vec_id), blocks)")
        )
        # Both sides derive from the probes, so re-alias one to avoid ambiguous column references.
        return entries.drop("blocks"), queries.toDF(*queries.columns).drop("blocks")

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` nearest candidates for each materialized probe, with their rank in ``place``."""
        quantiser = self.directory.quantiser

        def rerank(entries: pa.Table, queries: pa.Table) -> pa.Table:
            return pa.table(_rerank(entries, queries, k, quantiser))

        entries, queries = (
            df.groupBy("segment", "block") for df in self.meetings(probes)
        )
        return _select_k_nearest(
            entries.cogroup(queries).applyInArrow(rerank, _CANDIDATE_SCHEMA), k
        )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    df = df.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {is_valid}"
    )
    return first_per_key(df, ["vec_id"], ["embedding"]).withColumn(
        "length", F.size("embedding")
    )


def _select_k_nearest(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], ["score", "vec_id"], k)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    return values.reshape(len(embeddings), len(values) // max(len(embeddings), 1))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector."""
    return np.einsum("ij,ij->i", vectors, vectors)


def _rerank(
    entries: pa.Table | pa.RecordBatch,
    queries: pa.Table,
    k: int,
    quantiser: Quantiser | None = None,
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest entries. With a quantiser, search only the cells up to its ``last_cell``."""
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["embedding"])
    distinct_cells, cell_idx = np.unique(cells, return_inverse=True)
    results = [(ids[:0], ids[:0], cells[:0], np.zeros(0))]
    for batch in (
        queries.to_batches(_QUERY_BATCH_SIZE) if len(entries) and len(queries) else ()
    ):
        points = _to_matrix(batch["embedding"])
        mask = np.ones((len(batch), len(entries)), bool)
        if quantiser:
            mask = quantiser.passed(
                points, batch["last_cell"].to_numpy(), distinct_cells
            ).take(cell_idx, axis=1)
        for query_id, point, rows in zip(
            batch["vec_id"].to_pylist(),
            points,
            _iter_candidates(vectors, points, mask, k + 1),
        ):
            rows = rows[ids[rows] != query_id]
            scores = np.sqrt(_squared_norms(vectors[rows] - point))
            top_k = np.lexsort((ids[rows], scores))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[rows[top_k]],
                    cells[rows[top_k]],
                    scores[top_k],
                )
            )
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "vec_id", "cell", "score"],
    )


def _iter_candidates(
    vectors: np.ndarray, queries: np.ndarray, mask: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """For each query, yield the indices of the rows selected by ``mask`` that could be among its ``k`` nearest.

    Distances are estimated with a single matrix product, allowing for rounding error.
    """
    rows = np.flatnonzero(mask.any(axis=0))
    vectors, mask = vectors.take(rows, axis=0), mask.take(rows, axis=1)
    if len(rows) > k:
        sq_norms = _squared_norms(vectors)
        upper_bounds = np.where(
            mask, sq_norms * (1 + _ROUNDING_TOLERANCE) - 2 * queries @ vectors.T, np.inf
        )
        cutoffs = np.partition(upper_bounds, k - 1, axis=1)[
            :, k - 1
        ] + 2 * _ROUNDING_TOLERANCE * _squared_norms(queries)
        mask &= upper_bounds - 2 * _ROUNDING_TOLERANCE * sq_norms <= cutoffs[:, None]
    return (rows[query_mask] for query_mask in mask)


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = _squared_norms(centroids) / 2
    batches = np.array_split(points, len(points) // _QUANTISE_BATCH_SIZE + 1)
    return np.concatenate(
        [(half_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from the first points. Assumes the points are shuffled."""
    centroids = points[:n_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroid(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_centroids)
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
