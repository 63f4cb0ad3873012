"""Map matching of trips to route sequences with a hidden Markov model (after Newson and Krumm, 2009).

Snapping each position independently picks the wrong road when GPS is noisy. Instead, each minute of a trip
has a state (a route or off-map), and Viterbi decoding finds the lowest-cost path for the whole trip. The
emission cost grows with distance from the route, and the transition cost is higher between routes that are
not connected. Routes traversed between two positions are then inferred from the route graph.

Spark aggregates positions to one row per minute and nearby route, regardless of sampling rate. Tasks stream
these in time order and prune paths that cannot be optimal, so trips of any length are decoded without splitting.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    posexplode,
    radians,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbflow.analytics.roads import (
    SNAP_RADIUS_M,
    explode_route_points,
    with_candidate_points,
)
from kerbflow.analytics.trips import TRIP, sessionize_trips
from kerbflow.functions import geo
from kerbflow.functions.clock import MINUTE, slot_number
from kerbflow.operators.dedupe import filter_not_null
from kerbflow.operators.grid import GRID_CELL, Grid
from kerbflow.operators.paths import shortest_paths_for_pairs
from kerbflow.scratch import materialize

# Emission and transition costs. A minute on a route costs from 0 at zero offset to 1 at or beyond the snap radius.
# Leaving a route and returning costs more than 1, so a single outlier never changes the decoded path.
_OFF_MAP_MINUTE_COST = 0.4
_TURN_COST = 0.55
_MAP_TRANSITION_COST = 0.8
_SKIP_COST = 1.5

_JUNCTION_WIDTH_M = 350
_MAX_PIECE_M = 300

_LEG_SCHEMA = pa.schema(
    {
        "device_id": pa.string(),
        "trip_no": pa.int32(),
        "run_no": pa.int32(),
        "previous_route": pa.int64(),
        "route_id": pa.int64(),
        "entered_at": pa.timestamp("us", "UTC"),
        "left_at": pa.timestamp("us", "UTC"),
        "points": pa.int64(),
        "mean_offset_m": pa.float64(),
    }
)


def match_trips(vehicle: DataFrame, routes: DataFrame) -> DataFrame:
    """Match trips to routes and return one row per trip leg, numbered by ``leg_no``.

    ``kind`` is ``matched`` for a route with observed positions, ``inferred`` for one that connects two matched
    routes, and ``off_map`` for a leg away from all routes. ``connected`` indicates whether the leg's route
    connects to the previous leg's; it is null if either has no route. Every track point is in exactly one leg.
    """
    junctions = materialize(_find_junctions(routes), "junctions")
    adjacency = junctions.groupBy("route_id").agg(
        collect_list("next_route").alias("exits")
    )
    observations = _build_observations(sessionize_trips(vehicle), _pieces(routes)).join(
        adjacency, "route_id", "left"
    )
    legs = materialize(_decode_legs(observations), "legs")
    transitions = (
        filter_not_null(legs, "previous_route", "route_id")
        .select("previous_route", "route_id")
        .toDF("source", "target")
    )
    connecting_paths = shortest_paths_for_pairs(
        junctions.toDF("source", "target", "cost"), transitions
    )
    return _with_inferred_legs(
        legs, connecting_paths.toDF("previous_route", "route_id", "via")
    )


def _find_junctions(routes: DataFrame) -> DataFrame:
    """Find pairs of routes with nearby endpoints, along with the valid point count of ``next_route``."""
    valid_points = F.filter(
        "points", lambda point: geo.has_valid_coordinates(geo.position(point))
    )
    endpoint_pair = array(
        try_element_at(valid_points, lit(1)), try_element_at(valid_points, lit(-1))
    )
    endpoints = filter_not_null(
        routes.select(
            "route_id", size(valid_points).alias("size"), inline(endpoint_pair)
        ),
        "latitude",
    )
    grid = Grid(2 * _JUNCTION_WIDTH_M)
    other_endpoints = grid.with_own_cell(endpoints).select(
        *GRID_CELL, struct(*endpoints.columns).alias("other")
    )
    return (
        grid.with_cells_in_reach(endpoints, _JUNCTION_WIDTH_M)
        .join(other_endpoints, GRID_CELL)
        .where(col("route_id") != col("other.route_id"))
        .where(geo.is_within(geo.position(), geo.position("other"), _JUNCTION_WIDTH_M))
        .select(
            "route_id",
            col("other.route_id").alias("next_route"),
            col("other.size").alias("next_size"),
        )
        .distinct()
    )


def _pieces(routes: DataFrame) -> DataFrame:
    """Split routes into short line segments, each given by its midpoint and half-length vector in metres."""
    start_pos = geo.position()
    has_next = geo.has_valid_coordinates(geo.position("next_point"))
    end_pos = geo.Position(
        *(
            when(has_next, end).otherwise(start)
            for start, end in zip(start_pos, geo.position("next_point"))
        )
    )
    num_segments = floor(geo.distance_m(start_pos, end_pos) / _MAX_PIECE_M) + 1
    north, east = _north_east_offset_m(start_pos, end_pos)
    fraction = (col("piece_no") - 0.5) / col("count")
    return (
        explode_route_points(routes)
        .withColumn("count", num_segments)
        .withColumn("piece_no", explode(sequence(lit(1), "count")))
        .select(
            "route_id",
            *(
                (start + fraction * (end - start)).alias(name)
                for name, start, end in zip(start_pos._fields, start_pos, end_pos)
            ),
            (north / col("count") / 2).alias("half_north"),
            (east / col("count") / 2).alias("half_east"),
        )
    )


def _north_east_offset_m(
    start: geo.Position, end: geo.Position
) -> tuple[Column, Column]:
    """Return the north and east offsets in metres, using an equirectangular projection centred on ``start``."""
    north = (end.latitude - start.latitude) * geo.METRES_PER_DEGREE
    return north, (end.longitude - start.longitude) * geo.METRES_PER_DEGREE * cos(
        radians(start.latitude)
    )


def _build_observations(points: DataFrame, segments: DataFrame) -> DataFrame:
    """For each trip minute, return the minimum offset from each nearby route and a totals row with a null route."""
    nearby = with_candidate_points(points, segments, SNAP_RADIUS_M + _MAX_PIECE_M / 2)
    candidates = nearby.withColumn(
        "piece", explode_outer(array_append("in_reach", lit(None)))
    )

    north, east = _north_east_offset_m(geo.position("piece"), geo.position())
    half_north = col("piece.half_north")
    half_east = col("piece.half_east")
    projection = try_divide(
        north * half_north + east * half_east, half_north**2 + half_east**2
    )
    projection = greatest(least(projection, lit(1.0)), lit(-1.0))
    offset = hypot(north - projection * half_north, east - projection * half_east)
    return (
        candidates.groupBy(
            *TRIP, slot_number("event_time", MINUTE).alias("minute"), "piece.route_id"
        )
        .agg(
            F.min(offset).alias("offset_m"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("points"),
        )
        .where(col("route_id").isNull() | (col("offset_m") <= SNAP_RADIUS_M))
    )


class _Story(NamedTuple):
    """A candidate Viterbi path: its total cost, last leg and backpointer (``before``). ``route_id`` is None off-map."""

    cost: float
    route_id: int | None
    before: "_Story | None"
    entered_at: int
    left_at: int = 0
    points: int = 0
    offset_sum: float = 0.0
    minutes_near: int = 0

    def extended(
        self, offset_m: float | None, last_time: int, num_points: int
    ) -> "_Story":
        """Return the path with its last leg extended by one minute. ``offset_m`` is None if off-map or out of range."""
        if offset_m is None:
            emission_cost = _OFF_MAP_MINUTE_COST if self.route_id is None else 1.0
            offset_stats = (self.offset_sum, self.minutes_near)
        else:
            emission_cost = (offset_m / SNAP_RADIUS_M) ** 2
            offset_stats = (self.offset_sum + offset_m, self.minutes_near + 1)
        leg = self.route_id, self.before, self.entered_at
        return _Story(
            self.cost + emission_cost,
            *leg,
            last_time,
            self.points + num_points,
            *offset_stats,
        )


def _decode_legs(observations: DataFrame) -> DataFrame:
    """Decode each trip's lowest-cost path into legs, numbered by ``run_no``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        trips = groupby(rows, itemgetter(0, 1))
        legs = (
            trip_key + leg
            for trip_key, trip_rows in trips
            for leg in _path_to_legs(_viterbi(row[2:] for row in trip_rows))
        )
        while chunk := list(islice(legs, 10_000)):
            yield pa.record_batch(list(zip(*chunk)), schema=_LEG_SCHEMA)

    time_cols = (unix_micros(name).alias(name) for name in ("first_time", "last_time"))
    sorted_observations = observations.repartition(*TRIP).sortWithinPartitions(
        *TRIP, "minute", "route_id"
    )
    decoder_input = sorted_observations.select(
        *TRIP, "minute", "route_id", "offset_m", "exits", *time_cols, "points"
    )
    return decoder_input.mapInArrow(decode, from_arrow_schema(_LEG_SCHEMA))


def _viterbi(observations: Iterable[tuple]) -> _Story:
    """Return the lowest-cost path for one trip. Each minute's observations must start with its null-route row."""
    paths, adjacency = {}, {}

    def cost_after_transition(route_id: int | None, path: _Story) -> float:
        if path.route_id == route_id:
            return path.cost
        if path.route_id is None or route_id is None:
            return path.cost + _MAP_TRANSITION_COST
        return path.cost + (
            _TURN_COST if route_id in adjacency[path.route_id] else _SKIP_COST
        )

    for _, rows in groupby(observations, itemgetter(0)):
        (*_, first_time, last_time, num_points), *candidates = rows
        offsets = {route_id: offset_m for _, route_id, offset_m, *_ in candidates}
        adjacency |= {
            route_id: next_routes or ()
            for _, route_id, _, next_routes, *_ in candidates
        }
        previous_paths = list(paths.values())
        for route_id in (*offsets, None):
            predecessor = min(
                previous_paths,
                key=partial(cost_after_transition, route_id),
                default=None,
            )
            if predecessor is None or predecessor.route_id != route_id:
                paths[route_id] = _Story(
                    (
                        cost_after_transition(route_id, predecessor)
                        if predecessor
                        else 0.0
                    ),
                    route_id,
                    predecessor,
                    first_time,
                )
        extended_paths = [
            path.extended(offsets.get(path.route_id), last_time, num_points)
            for path in paths.values()
        ]
        # Prune paths that exceed the best cost by more than the maximum transition cost; they cannot be optimal.
        prune_threshold = min(path.cost for path in extended_paths) + _SKIP_COST
        paths = {
            path.route_id: path
            for path in extended_paths
            if path.cost <= prune_threshold
        }
    return min(paths.values(), key=itemgetter(0))


def _path_to_legs(path: _Story | None) -> Iterator[tuple]:
    reversed_legs = []
    while path is not None:
        reversed_legs.append(path)
        path = path.before
    for run_no, leg in enumerate(reversed(reversed_legs)):
        mean_offset_m = leg.offset_sum / leg.minutes_near if leg.minutes_near else None
        previous_route = leg.before.route_id if leg.before else None
        yield run_no, previous_route, leg.route_id, leg.entered_at, leg.left_at, leg.points, mean_offset_m


def _with_inferred_legs(legs: DataFrame, connecting_paths: DataFrame) -> DataFrame:
    exploded_routes = posexplode(
        array_append(coalesce("via", array()), col("route_id"))
    ).alias("place", "route")
    expanded_legs = legs.join(
        connecting_paths, ["previous_route", "route_id"], "left"
    ).select("*", exploded_routes)
    is_route_transition = col("route").isNotNull() & col("previous_route").isNotNull()
    is_observed = col("route").eqNullSafe(col("route_id"))
    return expanded_legs.select(
        *TRIP,
        row_number()
        .over(Window.partitionBy(*TRIP).orderBy("run_no", "place"))
        .alias("leg_no"),
        col("route").alias("route_id"),
        when(~is_observed, "inferred")
        .when(col("route").isNull(), "off_map")
        .otherwise("matched")
        .alias("kind"),
        when(is_route_transition, col("via").isNotNull()).alias("connected"),
        *(
            when(is_observed, col(name)).alias(name)
            for name in ("entered_at", "left_at")
        ),
        when(is_observed, col("points")).otherwise(0).alias("points"),
        when(is_observed, col("mean_offset_m")).alias("mean_offset_m"),
    )
