"""Planar geometry for points in a city. Coordinates are passed as column names and cast to double."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

KM_PER_DEGREE = 110.25


@dataclass(frozen=True)
class Grid:
    """A bounding box divided into cells, numbered in row-major order from the north-west corner.

    The formulas are SQL strings so that the DataFrame and SQL APIs share one definition.
    """

    west: float
    east: float
    south: float
    north: float
    lon_step: float
    lat_step: float

    def __post_init__(self) -> None:
        if not (self.west < self.east and self.south < self.north):
            raise ValueError("a grid needs west < east and south < north")
        if min(self.lon_step, self.lat_step) <= 0:
            raise ValueError("a grid needs positive steps")

    @property
    def columns(self) -> int:
        return round((self.east - self.west) / self.lon_step)

    @property
    def max_cells(self) -> int:
        """Maximum number of cells that points in the bounding box can occupy. The southern edge adds an extra row."""
        return self.columns * (round((self.north - self.south) / self.lat_step) + 1)

    def contains(self, lon: str, lat: str) -> Column:
        """Check whether the point is in the bounding box, edges included. False for null and NaN coordinates."""
        return expr(self._contains(lon, lat))

    def column_of(self, lon: str) -> Column:
        """Return the grid column index for a longitude in the bounding box."""
        return expr(self._column_of(lon))

    def row_of(self, lat: str) -> Column:
        """Return the grid row index for a latitude in the bounding box."""
        return expr(self._row_of(lat))

    def cell(self, lon: str, lat: str) -> Column:
        """Return the point's cell id, not clamped to the grid. Null if a coordinate is null or outside [-180, 180]."""
        return expr(self._cell(lon, lat))

    def center(self, cell: str) -> Column:
        """Return the cell's center as a struct with float fields ``lon`` and ``lat``."""
        return expr(self._center(cell))

    def register_sql_functions(self, spark: SparkSession) -> None:
        """Register ``in_city(lon, lat)``, ``cell_of(lon, lat)`` and ``cell_center(cell)``.

        These are SQL UDFs, which Spark inlines into the calling query.
        """
        point_params = "lon DOUBLE, lat DOUBLE"
        definitions = (
            f"in_city({point_params}) RETURNS BOOLEAN RETURN {self._contains('lon', 'lat')}",
            f"cell_of({point_params}) RETURNS INT RETURN {self._cell('lon', 'lat')}",
            f"cell_center(cell INT) RETURNS STRUCT<lon: FLOAT, lat: FLOAT> RETURN {self._center('cell')}",
        )
        for definition in definitions:
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")

    def _contains(self, lon: str, lat: str) -> str:
        return " AND ".join(
            f"{name} IS NOT NULL AND double({name}) >= {lower_bound}D AND double({name}) <= {upper_bound}D"
            for name, lower_bound, upper_bound in (
                (lon, self.west, self.east),
                (lat, self.south, self.north),
            )
        )

    def _column_of(self, lon: str) -> str:
        # For grids west of Greenwich, a longitude missing its minus sign still maps to the correct column.
        signed_lon = f"-abs(double({lon}))" if self.east <= 0 else f"double({lon})"
        return f"int(floor(({signed_lon} - ({self.west}D)) / {self.lon_step}D))"

    def _row_of(self, lat: str) -> str:
        return f"int(floor(({self.north}D - double({lat})) / {self.lat_step}D))"

    def _cell(self, lon: str, lat: str) -> str:
        cell = f"{self._column_of(lon)} + {self.columns} * {self._row_of(lat)}"
        return f"CASE WHEN abs({lon}) <= 180 AND abs({lat}) <= 180 THEN {cell} END"

    def _center(self, cell: str) -> str:
        lon = f"{self.west}D + {self.lon_step}D * ({cell} % {self.columns}) + {self.lon_step / 2}D"
        lat = f"{self.north}D - {self.lat_step}D * ({cell} div {self.columns}) - {self.lat_step / 2}D"
        return f"named_struct('lon', float({lon}), 'lat', float({lat}))"


# New York City bounding box in degrees: 250 columns by 400 rows.
CITY_GRID = Grid(
    west=-74.05, east=-73.7, south=40.5, north=41.0, lon_step=0.0014, lat_step=0.00125
)


@dataclass(frozen=True)
class Segment:
    """A line segment between two points, each given by its longitude and latitude column names."""

    from_lon: str
    from_lat: str
    to_lon: str
    to_lat: str

    def north_km(self) -> Column:
        return expr(f"{KM_PER_DEGREE}D * {self._lat_change}")

    def east_km(self) -> Column:
        return expr(
            f"{KM_PER_DEGREE}D * {self._lon_change} * cos(radians({self.to_lat}))"
        )

    def km(self) -> Column:
        """Return the planar distance in km, scaling longitude by the cosine of the end point's latitude."""
        return self._length(f"cos(radians({self.to_lat}))")

    def legacy_km(self) -> Column:
        """Return the distance used in legacy reports, which pass latitude to ``cos`` without converting to radians.

        This overestimates east-west distances by about 31% in the middle of the city.
        """
        return self._length(f"cos({self.to_lat})")

    def legacy_heading(self) -> Column:
        """Return the heading in whole degrees. Within the city, south is 89, west 179, north 269 and east 359.

        These values arise because latitude is not converted to radians, which makes its cosine negative
        throughout the city. Zero-length segments are treated as heading east.
        """
        angle = f"degrees(atan2({self._lat_change}, {self._lon_change} * cos({self.from_lat})))"
        return expr(
            f"if({self._lon_change} = 0 AND {self._lat_change} = 0, 180, int({angle})) + 179"
        )

    @property
    def _lon_change(self) -> str:
        return f"(double({self.to_lon}) - double({self.from_lon}))"

    @property
    def _lat_change(self) -> str:
        return f"(double({self.to_lat}) - double({self.from_lat}))"

    def _length(self, lon_scale: str) -> Column:
        sum_of_squares = (
            f"pow({self._lat_change}, 2) + pow({self._lon_change} * {lon_scale}, 2)"
        )
        return expr(f"{KM_PER_DEGREE}D * sqrt({sum_of_squares})")
