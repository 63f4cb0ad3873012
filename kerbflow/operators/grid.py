"""A global spatial grid, sized in metres, that turns a distance join into an equi-join.

Grid rows are latitude bands. The number of columns in a band depends on its circumference, so cells stay
roughly square up to the poles, and columns wrap at the antimeridian. One side of a join is keyed by its containing
cell and the other is exploded to every cell within the radius, so each nearby pair matches in exactly one cell.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from kerbflow.functions.geo import METRES_PER_DEGREE

GRID_CELL = ["grid_row", "grid_column"]

# Added to every search radius so that floating-point error cannot exclude a pair exactly on the boundary.
_TOLERANCE_M = 1e-3


@dataclass(frozen=True)
class Grid:
    """Grid of cells at most ``side_m`` metres per side, for DataFrames with ``latitude`` and ``longitude``."""

    side_m: float

    def with_own_cell(self, points: DataFrame) -> DataFrame:
        """Add the grid cell that contains each point."""
        row = self._row(col("latitude"))
        num_columns = self._columns_in(row)
        return points.withColumns(
            {
                "grid_row": row,
                "grid_column": pmod(
                    floor(col("longitude") / 360 * num_columns), num_columns
                ),
            }
        )

    def with_cells_in_reach(self, points: DataFrame, radius_m: float) -> DataFrame:
        """Explode each point into one row per cell that may contain a point within ``radius_m`` of it."""
        latitude = col("latitude")
        longitude = col("longitude")
        radius_deg = (radius_m + _TOLERANCE_M) / METRES_PER_DEGREE
        grid_rows = sequence(
            self._row(latitude - radius_deg), self._row(latitude + radius_deg)
        )

        nonpolar_delta = degrees(
            asin(math.sin(math.radians(radius_deg)) / cos(radians(latitude)))
        )
        longitude_delta = when(
            F.abs(latitude) + radius_deg < 90, nonpolar_delta
        ).otherwise(180.0)
        num_columns = col("_columns")
        first_column = floor((longitude - col("_sideways")) / 360 * num_columns)
        last_column = least(
            floor((longitude + col("_sideways")) / 360 * num_columns),
            first_column + num_columns - 1,
        )
        return (
            points.withColumn("_sideways", longitude_delta)
            .withColumn("grid_row", explode(grid_rows))
            .withColumn("_columns", self._columns_in(col("grid_row")))
            .withColumn("_unwrapped", explode(sequence(first_column, last_column)))
            .select(
                *points.columns,
                "grid_row",
                pmod("_unwrapped", num_columns).alias("grid_column")
            )
        )

    @property
    def _side_degrees(self) -> float:
        return self.side_m / METRES_PER_DEGREE

    def _row(self, latitude: Column) -> Column:
        return floor(latitude / self._side_degrees)

    def _columns_in(self, row: Column) -> Column:
        min_abs_latitude = (F.abs(row + 0.5) - 0.5) * self._side_degrees
        return greatest(
            ceil(360 * cos(radians(min_abs_latitude)) / self._side_degrees), lit(1)
        )
