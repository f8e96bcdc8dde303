"""City box, grid cells and the project's flat-earth distance and heading.

Coordinates are single-precision floats; every comparison and formula widens
them to double first, so the float values -73.7 and -74.05 fall just outside
the box, as they do in the original feed tooling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """The city bounding box and the cell grid laid over it, numbered from the north-west."""

    # Bounding box of the city in degrees, and the cell size of the grid.
    lon_east: float = -73.7
    lon_west: float = -74.05
    lat_north: float = 41.0
    lat_south: float = 40.5
    delta_lon: float = 0.0014
    delta_lat: float = 0.00125
    cells_per_row: int = 250
    # Scale of the flat-earth distance, nominal kilometres per degree.
    km_per_degree: float = 110.25


CITY = Grid()


def _d(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def in_box(lon: Column | str, lat: Column | str, grid: Grid = CITY) -> Column:
    """True when the point lies in the box, bounds inclusive; NaN is outside."""
    x, y = _d(lon), _d(lat)
    return (
        ~F.isnan(x)
        & ~F.isnan(y)
        & (x >= F.lit(grid.lon_west))
        & (x <= F.lit(grid.lon_east))
        & (y >= F.lit(grid.lat_south))
        & (y <= F.lit(grid.lat_north))
    )


def ride_in_box(grid: Grid = CITY) -> Column:
    """Both the pickup and the drop-off of a ride row lie in the box."""
    return in_box("start_lon", "start_lat", grid) & in_box("end_lon", "end_lat", grid)


def cell_x(lon: Column | str, grid: Grid = CITY) -> Column:
    return F.floor((F.lit(-grid.lon_west) - F.abs(_d(lon))) / F.lit(grid.delta_lon))


def cell_y(lat: Column | str, grid: Grid = CITY) -> Column:
    return F.floor((F.lit(grid.lat_north) - _d(lat)) / F.lit(grid.delta_lat))


def cell_id(lon: Column | str, lat: Column | str, grid: Grid = CITY) -> Column:
    """Grid cell of a point: x + cells_per_row * y. Not range checked (row 400 exists)."""
    return (cell_x(lon, grid) + F.lit(grid.cells_per_row) * cell_y(lat, grid)).cast("int")


def cell_lon(cell: Column | str, grid: Grid = CITY) -> Column:
    """Longitude of a cell's centre, computed in double and rounded to float."""
    c = F.col(cell) if isinstance(cell, str) else cell
    x = F.pmod(c, F.lit(grid.cells_per_row)).cast("double")
    return (-(F.lit(-grid.lon_west) - x * F.lit(grid.delta_lon) - F.lit(grid.delta_lon / 2))).cast("float")


def cell_lat(cell: Column | str, grid: Grid = CITY) -> Column:
    """Latitude of a cell's centre, computed in double and rounded to float."""
    c = F.col(cell) if isinstance(cell, str) else cell
    y = F.floor(c / F.lit(grid.cells_per_row)).cast("double")
    return (F.lit(grid.lat_north) - y * F.lit(grid.delta_lat) - F.lit(grid.delta_lat / 2)).cast("float")


def flat_distance(
    lon1: str, lat1: str, lon2: str, lat2: str, grid: Grid = CITY, corrected: bool = False
) -> Column:
    """Flat-earth distance in nominal kilometres between two float points.

    Deltas are taken in single precision and then widened. By default the
    cosine receives the second latitude's degree value as radians, which is
    how the feed's tools have always measured it; ``corrected`` converts to
    radians first.
    """
    dlat = (F.col(lat1) - F.col(lat2)).cast("double")
    dlon = (F.col(lon1) - F.col(lon2)).cast("double")
    lat = _d(lat2)
    factor = F.cos(F.radians(lat)) if corrected else F.cos(lat)
    east = dlon * factor
    return F.lit(grid.km_per_degree) * F.sqrt(dlat * dlat + east * east)


def heading(lon1: str, lat1: str, lon2: str, lat2: str, corrected: bool = False) -> Column:
    """Heading from point 1 to point 2: truncated degrees of atan2 plus 179.

    East is 359, south 89, west 179 and north 269 because the cosine takes the
    start latitude's degree value as radians and is negative inside the box.
    ``corrected`` uses the negated cosine of the radians, which keeps the same
    compass labels.
    """
    dlat = (F.col(lat2) - F.col(lat1)).cast("double")
    dlon = (F.col(lon2) - F.col(lon1)).cast("double")
    lat = _d(lat1)
    factor = -F.cos(F.radians(lat)) if corrected else F.cos(lat)
    east = dlon * factor
    # Spark's atan2 turns -0.0 into +0.0. With no displacement both deltas
    # are +0.0, and IEEE atan2 gives pi when the east term is -0.0, i.e.
    # when the factor is negative.
    angle = F.when(
        (dlat == 0) & (east == 0), F.when(factor < 0, F.lit(math.pi)).otherwise(F.lit(0.0))
    ).otherwise(F.atan2(dlat, east))
    return F.degrees(angle).cast("int") + F.lit(179)


def heading_bucket(direction: Column | str) -> Column:
    """45-degree bucket of a heading, truncated toward zero."""
    d = F.col(direction) if isinstance(direction, str) else direction
    return (d / F.lit(45)).cast("int")
