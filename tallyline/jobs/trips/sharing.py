"""Match trips made by different taxis with similar routes and start times."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_seconds,
    xxhash64,
)

from tallyline.functions.geo import CITY_GRID, Grid
from tallyline.functions.numbers import floor_div
from tallyline.jobs import job
from tallyline.operators.ranking import top_per_group
from tallyline.operators.taxi import is_trip_in_bounds, trips
from tallyline.plans.lineage import lasting, workspace
from tallyline.plans.python_tasks import register_pickle_by_value
from tallyline.sources.tables import RIDE_EVENTS

register_pickle_by_value(__name__)

_ROUTE_COLUMNS = ("from_column", "from_row", "to_column", "to_row")
_DEPARTURE_COLUMNS = (*_ROUTE_COLUMNS, "start_s")

# Two partners cover all trips of a departure (same route and start second): the nearby ride with the
# lowest ID in that second, and the best match from any taxi other than that ride's.
_PARTNERS_SCHEMA = (
    "from_column int, from_row int, to_column int, to_row int, start_s bigint, "
    "first_taxi_id bigint, first_ride_id bigint, other_ride_id bigint, other_gap_s bigint"
)
_SELECTED_PARTNER_EXPR = """CASE
    WHEN ride_id IS NULL OR taxi_id IS NULL THEN NULL
    WHEN taxi_id != first_taxi_id THEN struct(first_ride_id AS partner_ride_id, 0L AS gap_seconds)
    ELSE struct(other_ride_id AS partner_ride_id, other_gap_s AS gap_seconds)
END"""

# Tile width as a multiple of its margin. At this ratio, a candidate is copied to fewer than two tiles on average.
_TILE_MARGINS = 16

# Most tiles are sparse, so they are hashed into bundles of roughly this many trips for the search.
_BUNDLE_TRIPS = 25_000


@job(events=RIDE_EVENTS)
def find_shareable_trips(
    events: DataFrame,
    *,
    near_cells: int = 2,
    longest_gap_s: int = 600,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Match each in-bounds trip to the shareable trip from another taxi with the closest start time.

    Both the pickups and the drop-offs must be within ``near_cells`` grid columns and rows of each other.
    Ties are broken by ride ID. Trips are partitioned into overlapping tiles by route and start time to
    avoid shuffling pairs. Within a tile, the search scans outward in time and stops at the first match,
    so trips in dense areas are only compared with those starting within a few seconds.
    """
    if min(near_cells, longest_gap_s) < 0:
        raise ValueError("the distance and the gap must not be negative")
    route_coords = (
        grid.column_of("start_lon"),
        grid.row_of("start_lat"),
        grid.column_of("end_lon"),
        grid.row_of("end_lat"),
    )
    gridded_trips = (
        trips(events)
        .where(is_trip_in_bounds(grid))
        .select("ride_id", "taxi_id", unix_seconds("start_time"), *route_coords)
    )

    with workspace(events.sparkSession) as scratch:
        gridded_trips = scratch.materialize(
            gridded_trips.toDF("ride_id", "taxi_id", "start_s", *_ROUTE_COLUMNS)
        )
        tiled = _replicate_to_tiles(
            _get_candidate_partners(gridded_trips),
            near_cells,
            longest_gap_s,
            gridded_trips.count() // _BUNDLE_TRIPS + 1,
        )
        partners = tiled.groupBy("bundle").applyInArrow(
            lambda bundle: _find_partners(bundle, near_cells, longest_gap_s),
            _PARTNERS_SCHEMA,
        )
        # Use a sort-merge join: with roughly one row per trip, partners is too large to broadcast.
        joined = gridded_trips.join(
            partners.hint("merge"), list(_DEPARTURE_COLUMNS), "left"
        ).withColumn("best", expr(_SELECTED_PARTNER_EXPR))
        return lasting(
            joined.select("ride_id", "best.partner_ride_id", "best.gap_seconds")
        )


def _get_candidate_partners(gridded_trips: DataFrame) -> DataFrame:
    """Keep the two lowest ride IDs from distinct taxis per route and start second. No others can be selected."""
    valid_trips = gridded_trips.dropna(subset=["taxi_id", "start_s"])
    per_taxi = valid_trips.groupBy(*_DEPARTURE_COLUMNS, "taxi_id").agg(
        F.min("ride_id").alias("ride_id")
    )
    return top_per_group(per_taxi, _DEPARTURE_COLUMNS, ["ride_id"], 2)


def _replicate_to_tiles(
    candidates: DataFrame, near_cells: int, max_gap_s: int, num_bundles: int
) -> DataFrame:
    """Replicate each candidate to the ``bundle`` of every tile within matching range.

    ``seeks`` flags the query rows: the first candidate of each departure, in the tile that contains it.
    """
    tile_cols, is_query = [], col("place") == 1
    for axis, margin in (
        dict.fromkeys(_ROUTE_COLUMNS, near_cells) | {"start_s": max_gap_s}
    ).items():
        coord = col(axis)
        width = _TILE_MARGINS * margin + 1
        tile_col = f"{axis}_tile"
        tiles_in_range = sequence(
            floor_div(coord - margin, width), floor_div(coord + margin, width)
        )
        candidates = candidates.withColumn(tile_col, explode(tiles_in_range))
        tile_cols.append(tile_col)
        is_query &= col(tile_col) == floor_div(coord, width)
    id_cols = (col(name).cast("bigint") for name in ("ride_id", "taxi_id"))
    bundle = pmod(xxhash64(*tile_cols), lit(num_bundles))
    return candidates.select(
        *id_cols, *_DEPARTURE_COLUMNS, is_query.alias("seeks"), bundle.alias("bundle")
    )


def _find_partners(candidates: pa.Table, near_cells: int, max_gap_s: int) -> pa.Table:
    """Find the two partners for each query row (flagged by ``seeks``) in a bundle."""
    candidates = candidates.sort_by("ride_id", null_placement="at_start")
    query_rows = np.flatnonzero(candidates["seeks"].to_numpy())
    taxis = np.unique(candidates["taxi_id"].to_numpy(), return_inverse=True)[1]
    search = _PartnerSearch(candidates, taxis, query_rows, near_cells)
    _, first_rows = search.nearest(0, barred_taxis=np.full(len(query_rows), -1))
    gaps_s, other_rows = search.nearest(max_gap_s, barred_taxis=taxis[first_rows])
    is_unmatched = gaps_s < 0
    partners = {
        "first_taxi_id": candidates["taxi_id"].take(first_rows),
        "first_ride_id": candidates["ride_id"].take(first_rows),
        "other_ride_id": candidates["ride_id"].take(
            pa.array(other_rows, mask=is_unmatched)
        ),
        "other_gap_s": pa.array(gaps_s, mask=is_unmatched),
    }
    return pa.table(
        {axis: candidates[axis].take(query_rows) for axis in _DEPARTURE_COLUMNS}
        | partners
    )


class _PartnerSearch:
    """Nearest-neighbor index that sorts candidates by time within route blocks, both ascending and descending.

    Candidates must already be sorted by ride ID.
    """

    def __init__(
        self,
        candidates: pa.Table,
        taxis: np.ndarray,
        query_rows: np.ndarray,
        near_cells: int,
    ) -> None:
        self.taxis = taxis
        self.seekers = query_rows
        self.near_cells = near_cells
        self.routes = [
            candidates[axis].to_numpy().astype(np.int64) for axis in _ROUTE_COLUMNS
        ]
        self.seconds = candidates["start_s"].to_numpy()
        blocks, self.walkers, probe_blocks = self._blocks()
        self.block_ends = np.cumsum(np.bincount(blocks))[probe_blocks]
        self.lines = []
        for times in (self.seconds, -self.seconds):
            time_ranks = np.unique(times, return_inverse=True)[1]
            sort_keys = blocks * len(candidates) + time_ranks
            order = np.argsort(sort_keys, kind="stable")
            self.lines.append(
                (
                    order,
                    np.searchsorted(
                        sort_keys[order],
                        probe_blocks * len(candidates)
                        + time_ranks[query_rows[self.walkers]],
                    ),
                )
            )

    def nearest(
        self, max_gap_s: int, barred_taxis: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the time gap and row index of each query's best match. The gap is -1 if there is no match.

        ``barred_taxis`` holds the taxi to exclude for each query.
        """
        num_rows = len(self.seconds)
        sentinel_gap = min(max_gap_s, int(np.ptp(self.seconds))) + 1
        best_rank = np.full(len(self.seekers), sentinel_gap * num_rows)
        for order, starts in self.lines:
            query_idx = self.walkers
            cursor = starts
            end = self.block_ends
            is_active = starts < self.block_ends
            while is_active.any():
                query_idx = query_idx[is_active]
                cursor = cursor[is_active]
                end = end[is_active]
                query_rows = self.seekers[query_idx]
                candidate_rows = order[cursor]
                # The rank orders by time gap, then ride ID, and increases monotonically during a scan.
                rank = (
                    np.minimum(
                        abs(self.seconds[query_rows] - self.seconds[candidate_rows]),
                        sentinel_gap,
                    )
                    * num_rows
                    + candidate_rows
                )
                is_match = self.taxis[candidate_rows] != barred_taxis[query_idx]
                for coords in self.routes:
                    is_match &= (
                        abs(coords[query_rows] - coords[candidate_rows])
                        <= self.near_cells
                    )
                np.minimum.at(best_rank, query_idx[is_match], rank[is_match])
                cursor = cursor + 1
                is_active = (cursor < end) & (rank < best_rank[query_idx])
        return (
            np.where(best_rank < sentinel_gap * num_rows, best_rank // num_rows, -1),
            best_rank % num_rows,
        )

    def _blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each candidate's block, plus parallel arrays of query indices and the blocks they probe.

        Each query probes the non-empty blocks within range, at most two per axis.
        """
        # Blocks are identified by hash. Collisions make scans longer but do not change the result.
        width = 4 * self.near_cells + 1
        hash_multiplier = 65_599
        query_idx = np.arange(len(self.seekers))
        block_hashes, probe_hashes = np.zeros_like(self.seconds), np.zeros(
            len(query_idx), np.int64
        )
        for coords in self.routes:
            query_coords = coords[self.seekers[query_idx]]
            low, high = (
                probe_hashes * hash_multiplier + (query_coords + offset) // width
                for offset in (-self.near_cells, self.near_cells)
            )
            query_idx, probe_hashes = np.append(
                query_idx, query_idx[low != high]
            ), np.append(low, high[low != high])
            block_hashes = block_hashes * hash_multiplier + coords // width
        unique_hashes, blocks = np.unique(block_hashes, return_inverse=True)
        probe_blocks = np.searchsorted(unique_hashes[:-1], probe_hashes)
        exists = unique_hashes[probe_blocks] == probe_hashes
        return blocks, query_idx[exists], probe_blocks[exists]
