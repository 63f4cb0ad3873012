"""Geospatial expressions: location parsing and formatting, distances and grid cells."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    concat,
    cos,
    floor,
    get,
    lit,
    nanvl,
    radians,
    regexp_replace,
    replace,
    sin,
    split,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

# Latitude and longitude of the destination's south-east corner. The area covers everything north-west of it.
DESTINATION = (52.4862, -1.8904)

# Key columns of a grid cell; see map_cell.
CELL = ["cell_y", "cell_x"]


class Position(NamedTuple):
    """A pair of coordinate expressions, in degrees."""

    latitude: Column
    longitude: Column


def position(owner: Column | str | None = None) -> Position:
    """Return the row's ``latitude`` and ``longitude``, or those of the struct or DataFrame alias ``owner``."""
    if isinstance(owner, Column):
        return Position(owner["latitude"], owner["longitude"])
    prefix = f"{owner}." if owner else ""
    return Position(col(f"{prefix}latitude"), col(f"{prefix}longitude"))


def parse_coordinates(location: Column | str) -> Position:
    """Parse ``"(latitude, longitude)"``. Missing or non-numeric coordinates become null; NaN is preserved."""
    parts = split(replace(replace(location, lit("(")), lit(")")), ",")
    return Position(_parse_decimal(get(parts, 0)), _parse_decimal(get(parts, 1)))


def _parse_decimal(text: Column) -> Column:
    """Parse a double, rejecting Java literals that a plain cast accepts, such as 52.5d, 1f and 0x1p3."""
    return when(~text.rlike(r"^[\s\d.eE+-]*+[dDfFxX]"), text.try_cast("double"))


def has_valid_coordinates(point: Position) -> Column:
    """Check whether both coordinates are within their valid ranges."""
    return point.latitude.between(-90, 90) & point.longitude.between(-180, 180)


def is_valid_fix(point: Position) -> Column:
    """Check for valid coordinates other than (0, 0), which GPS receivers send when they have no fix."""
    return has_valid_coordinates(point) & (
        (point.latitude != 0) | (point.longitude != 0)
    )


def is_at_destination(
    point: Position, corner: tuple[float, float] = DESTINATION
) -> Column:
    """Check whether ``point`` is north-west of ``corner``, boundaries included."""
    return point.latitude.between(corner[0], 90) & point.longitude.between(
        -180, corner[1]
    )


def location_text(point: Position) -> Column:
    """Format ``point`` with one to six decimal places, e.g. ``(52.5, -2.0)``. Return null if it is out of range."""
    latitude, longitude = (
        regexp_replace(degrees.try_cast("decimal(9, 6)").cast("string"), "0{1,5}$", "")
        for degrees in point
    )
    return when(
        has_valid_coordinates(point),
        concat(lit("("), latitude, lit(", "), longitude, lit(")")),
    )


def distance_m(start: Position, end: Position) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = sin(radians(end.latitude - start.latitude) / 2) ** 2.0
    lon_term = sin(radians(end.longitude - start.longitude) / 2) ** 2.0
    haversine = (
        lat_term + cos(radians(start.latitude)) * cos(radians(end.latitude)) * lon_term
    )
    # For antipodal points, floating-point error can push the haversine above 1, which would give NaN.
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def is_within(start: Position, end: Position, radius_m: float) -> Column:
    """Check whether two positions are at most ``radius_m`` apart, prefiltering on latitude to skip trigonometry."""
    is_candidate = (
        F.abs(end.latitude - start.latitude) <= 1.001 * radius_m / METRES_PER_DEGREE
    )
    return is_candidate & (distance_m(start, end) <= radius_m)


def map_cell(
    point: Position, cells_per_degree: int = 100, name: str = "cell"
) -> list[Column]:
    """Return the ``<name>_y`` and ``<name>_x`` indices of the grid cell that contains ``point``."""
    return [
        floor(degrees * cells_per_degree).cast("int").alias(f"{name}_{axis}")
        for axis, degrees in zip("yx", point)
    ]
