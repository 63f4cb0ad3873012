"""Spatial joins between positions and mapped routes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    get,
    posexplode,
    struct,
    transform,
    when,
)

from kerbflow.analytics.tracks import get_track_points_with_speed
from kerbflow.functions import geo
from kerbflow.functions.clock import utc_hour
from kerbflow.operators.dedupe import filter_not_null, keep_first
from kerbflow.operators.frames import with_columns_no_pushdown
from kerbflow.operators.grid import GRID_CELL, Grid
from kerbflow.operators.telemetry import parse_valid_locations
from kerbflow.scratch import materialize

SNAP_RADIUS_M = 300

_POINT_KEY = ["route_id", "point_no"]


def explode_route_points(routes: DataFrame) -> DataFrame:
    """Explode routes to one row per valid point, with its 1-based ``point_no`` and the route's ``next_point``."""
    exploded = routes.select(
        "route_id", "points", posexplode("points").alias("index", "point")
    )
    point_no = col("index") + 1
    return exploded.filter(geo.has_valid_coordinates(geo.position("point"))).select(
        "route_id",
        point_no.alias("point_no"),
        "point.*",
        get("points", point_no).alias("next_point"),
    )


def with_candidate_points(
    positions: DataFrame, route_points: DataFrame, radius_m: float
) -> DataFrame:
    """Add the array ``in_reach``, a superset of the ``route_points`` within ``radius_m``; null if no candidates.

    Builds a lookup table with one row per grid cell, whose size depends on route point density rather than
    traffic volume. It is materialized to give Spark accurate size statistics: a small lookup is broadcast,
    which avoids shuffling the positions, while a large one falls back to a shuffle join.
    """
    grid = Grid(radius_m)
    cells = grid.with_cells_in_reach(route_points, radius_m).groupBy(*GRID_CELL)
    lookup = materialize(
        cells.agg(collect_list(struct(*route_points.columns)).alias("in_reach")),
        "route-cells",
    )
    return (
        grid.with_own_cell(positions).join(lookup, GRID_CELL, "left").drop(*GRID_CELL)
    )


def with_nearest_route(
    positions: DataFrame, routes: DataFrame, radius_m: float = SNAP_RADIUS_M
) -> DataFrame:
    """Add ``route_id``, ``point_no`` and ``distance_m`` of the nearest route point; nulls if none is within ``radius_m``."""
    route_points = keep_first(
        explode_route_points(routes).drop("next_point"),
        ["latitude", "longitude"],
        _POINT_KEY,
    )

    def build_candidate(point: Column) -> Column:
        distance = geo.distance_m(geo.position(), geo.position(point))
        return struct(
            distance.alias("distance_m"),
            *(point[name].alias(name) for name in _POINT_KEY)
        )

    nearby = with_candidate_points(positions, route_points, radius_m)
    with_nearest = with_columns_no_pushdown(
        nearby, {"nearest": array_min(transform("in_reach", build_candidate))}
    )
    snapped = when(col("nearest.distance_m") <= radius_m, col("nearest"))
    return with_nearest.select(
        *positions.columns,
        *(snapped[name].alias(name) for name in [*_POINT_KEY, "distance_m"])
    )


def snap_to_route(
    vehicle: DataFrame, routes: DataFrame, radius_m: float = SNAP_RADIUS_M
) -> DataFrame:
    """Return the nearest route point for each record with a valid position."""
    positions = parse_valid_locations(vehicle.select("seq", "device_id", "location"))
    return with_nearest_route(positions, routes, radius_m).drop("latitude", "longitude")


def route_speed_profile(
    vehicle: DataFrame, routes: DataFrame, radius_m: float = SNAP_RADIUS_M
) -> DataFrame:
    """Aggregate traffic by route and hour of day. The mean weights devices equally, regardless of sampling rate."""
    points = filter_not_null(
        with_nearest_route(get_track_points_with_speed(vehicle), routes, radius_m),
        "route_id",
    )
    per_device = points.groupBy(
        "route_id", utc_hour("event_time").alias("hour_of_day"), "device_id"
    ).agg(
        count("*").alias("readings"),
        avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"),
    )
    return per_device.groupBy("route_id", "hour_of_day").agg(
        F.sum("readings").alias("readings"),
        count("*").alias("devices"),
        avg("mean_speed").alias("mean_speed"),
        F.max("max_speed").alias("max_speed"),
    )
