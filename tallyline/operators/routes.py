"""The grid cells along the straight line of a trip.

A route is walked from its western end. At each cell the line's height at the cell's eastern edge
decides the move: east, north or south, or diagonally if it passes close to the corner.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode, when

from tallyline.functions.geo import Grid
from tallyline.plans.python_tasks import register_pickle_by_value

register_pickle_by_value(__name__)

ROUTE_COLUMNS = ("first_cell", "columns_east", "rows_south")

# How close to a corner, in cells, the line must pass for a diagonal move, and the width that is
# added to every route so that one due north or south has a slope.
_CORNER_TOLERANCE = 0.05
_WIDTH_EPSILON = 1e-8


def with_route(trips: DataFrame, grid: Grid) -> DataFrame:
    """Add the ``ROUTE`` columns: the western end's cell (the pickup's on a tie) and the way to the other."""
    east = grid.column_of("end_lon") - grid.column_of("start_lon")
    south = grid.row_of("end_lat") - grid.row_of("start_lat")
    return trips.withColumns(
        {
            "first_cell": when(east >= 0, col("from_cell")).otherwise(col("to_cell")),
            "columns_east": F.abs(east),
            "rows_south": when(east >= 0, south).otherwise(-south),
        }
    )


def explode_route_cells(routes: DataFrame, grid: Grid) -> DataFrame:
    """Repeat each route for every ``cell_id`` on it, in no particular order.

    The rows that a route covers in a column follow from the line's height at the column's two
    edges, so no walk is needed and the work stays in generated code.
    """
    slope = f"(abs(rows_south) / (columns_east + {_WIDTH_EPSILON}D))"
    entered = f"if(_column = 0, 0, ceil((_column - 0.5D) * {slope} - 0.5D + {_CORNER_TOLERANCE}D))"
    left = f"if(_column = columns_east, abs(rows_south), ceil((_column + 0.5D) * {slope} - 0.5D - {_CORNER_TOLERANCE}D))"
    cell = f"first_cell + _column + {grid.columns} * if(rows_south > 0, _row, -_row)"
    return (
        routes.selectExpr("*", "explode(sequence(0, columns_east)) AS _column")
        .selectExpr("*", f"int({entered}) AS _entered")
        .selectExpr(
            "*", f"explode(sequence(_entered, greatest(_entered, int({left})))) AS _row"
        )
        .selectExpr(*routes.columns, f"{cell} AS cell_id")
    )


def explode_ordered_route_cells(
    routes: DataFrame, grid: Grid, *, corrected: bool
) -> DataFrame:
    """Repeat each route for every ``cell_id`` on it, with its ``step`` along the walk, counted from 0.

    Unless ``corrected``, a diagonal move to the north covers two columns, as in older reports, and
    may miss the far end. Each move then depends on the one before, which SQL cannot express.
    """
    columns = grid.columns

    @arrow_udf("array<int>")
    def walk(first_cell: pa.Array, east: pa.Array, south: pa.Array) -> pa.Array:
        return _rasterize_routes(
            first_cell.to_numpy(), east.to_numpy(), south.to_numpy(), columns, corrected
        )

    return routes.select("*", posexplode(walk(*ROUTE_COLUMNS)).alias("step", "cell_id"))


def _rasterize_routes(
    first_cell: np.ndarray,
    east: np.ndarray,
    south: np.ndarray,
    columns: int,
    corrected: bool,
) -> pa.Array:
    """Advance a whole batch of routes one move at a time, with northward ones mirrored to the south."""
    height = np.abs(south)
    slope = height / (east + _WIDTH_EPSILON)
    diagonal_width = np.where((south > 0) | corrected, 1, 2)
    row_stride = np.sign(south) * columns

    cells = np.empty((len(east), (east + height).max(initial=0) + 1), np.int32)
    lengths = np.zeros(len(east), np.int32)
    route = np.arange(len(east))
    across = np.zeros_like(east)
    down = np.zeros_like(east)
    for step in range(cells.shape[1]):
        cells[route, step] = first_cell[route] + across + down * row_stride[route]
        lengths[route] = step + 1
        under_way = (across < east[route]) | (down < height[route])
        route = route[under_way]
        across = across[under_way]
        down = down[under_way]
        past_corner = (across + 0.5) * slope[route] - 0.5 - down
        across = across + np.where(
            np.abs(past_corner) < _CORNER_TOLERANCE,
            diagonal_width[route],
            past_corner < 0,
        )
        down = down + (past_corner > -_CORNER_TOLERANCE)

    visited = np.arange(cells.shape[1]) < lengths[:, None]
    return pa.ListArray.from_arrays(
        np.insert(np.cumsum(lengths, dtype=np.int32), 0, 0), cells[visited]
    )
