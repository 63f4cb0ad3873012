"""Tests for track simplification and map matching, which can have more than one valid result."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from kerbflow.analytics.simplification import simplify_tracks
from kerbflow.analytics.trips import sessionize_trips, trip_summaries
from kerbflow.operators import paths
from kerbflow.plans.movement import map_match_trips
from kerbflow.schemas import VEHICLE
from kerbflow.sources.tables import Tables
from tests.brute_force import great_circle_metres
from tests.comparing import assert_same_rows, collect_rows
from tests.records import time_at, make_df, make_record, make_route, write_tables

POINT_COLUMNS = ["device_id", "trip_no", "event_time", "latitude", "longitude"]


def group_by_trip(points_df) -> dict[tuple, list[tuple]]:
    trips = defaultdict(list)
    for row in sorted(collect_rows(points_df.select(*POINT_COLUMNS))):
        trips[row[:2]].append(row[2:])
    return trips


def interpolation_errors(segment: list[tuple]) -> list[float]:
    """Return each interior point's distance in metres from its time-interpolated position between the endpoints."""
    (start, *origin), (end, *destination) = segment[0], segment[-1]
    interior_points = [
        ((time - start) / (end - start), point) for time, *point in segment[1:-1]
    ]
    return [
        great_circle_metres(
            point, [a + fraction * (b - a) for a, b in zip(origin, destination)]
        )
        for fraction, point in interior_points
    ]


def count_simplified_points(segment: list[tuple]) -> int:
    errors = interpolation_errors(segment)
    if max(errors, default=0) <= 100:
        return min(len(segment), 2)
    split_index = 1 + errors.index(max(errors))
    return (
        count_simplified_points(segment[: split_index + 1])
        + count_simplified_points(segment[split_index:])
        - 1
    )


@pytest.mark.parametrize("stretch_points", [25, 50_000])
@pytest.mark.parametrize("folder", ["small_tables", "awkward_tables"])
def test_simplified_tracks_stay_within_error_tolerance(
    spark, request, folder, stretch_points
):
    vehicle_df = Tables(spark, request.getfixturevalue(folder)).vehicle
    trips = group_by_trip(sessionize_trips(vehicle_df))
    simplified = group_by_trip(
        simplify_tracks(vehicle_df, stretch_points=stretch_points)
    )
    assert simplified.keys() == trips.keys()
    for key, trip in trips.items():
        indices = [trip.index(point) for point in simplified[key]]
        assert (
            indices[0] == 0
            and indices[-1] == len(trip) - 1
            and len(set(indices)) == len(indices)
        )
        assert all(
            error <= 100 + 1e-6
            for start, end in pairwise(indices)
            for error in interpolation_errors(trip[start : end + 1])
        )
        assert len(indices) == count_simplified_points(trip)


def test_stationary_multi_segment_trip_simplifies_to_endpoints(spark):
    rows = [
        make_record("parked", time_at(seconds=second), location="(52.5, -1.9)")
        for second in range(500)
    ]
    simplified_df = simplify_tracks(make_df(spark, VEHICLE, rows), stretch_points=7)
    assert_same_rows(
        simplified_df.select("event_time"), [(time_at(),), (time_at(seconds=499),)]
    )


def interpolate_line(start, end, num_points):
    return list(map(tuple, np.linspace(start, end, num_points).tolist()))


def junction_coordinates(row: int, column: int) -> tuple[float, float]:
    return 52.4 + 0.03 * row, -1.9 + 0.05 * column


def test_map_matching_recovers_routes_of_synthetic_trips(spark, tmp_path):
    # A two-row grid: routes 1 to 4 form the southern row, 11 to 14 the northern row, and 20 to 24 connect them.
    # Route 9 is disconnected and runs parallel to route 2, 60 metres away. Route 99 is far from the grid.
    roads = {
        10 * row
        + step
        + 1: (junction_coordinates(row, step), junction_coordinates(row, step + 1))
        for row in (0, 1)
        for step in range(4)
    }
    roads |= {
        20 + step: (junction_coordinates(0, step), junction_coordinates(1, step))
        for step in range(5)
    }
    roads |= {
        9: ((52.40054, -1.84), (52.40054, -1.81)),
        99: (junction_coordinates(9, 0), junction_coordinates(9, 1)),
    }
    rng = random.Random(1)

    def make_noisy_track(*route_ids):
        points = [
            point
            for route_id in route_ids
            for point in interpolate_line(*roads[route_id], 9)[1:-1]
        ]
        return [
            (lat + rng.gauss(0, 0.0003), lon + rng.gauss(0, 0.0003))
            for lat, lon in points
        ]

    track_with_outlier = make_noisy_track(1, 2, 22, 13)
    track_with_outlier[10] = junction_coordinates(1, 0.5)
    trips = {
        "noisy": (track_with_outlier, [1, 2, 22, 13]),
        "tunnel": (make_noisy_track(1, 4), [1, "2", "3", 4]),
        "detour": (
            make_noisy_track(1)
            + interpolate_line((52.41, -1.84), (52.42, -1.81), 6)
            + make_noisy_track(13),
            [1, None, 13],
        ),
        "ferried": (make_noisy_track(1, 99), [1, 99]),
        "lost": ([(10.0, 10.0)], [None]),
    }
    rows = [
        make_record(device, time_at(minute), location=str(point))
        for device, (points, _) in trips.items()
        for minute, point in enumerate(points)
    ]
    routes = [
        make_route(route_id, *interpolate_line(*endpoints, 2 if route_id == 1 else 14))
        for route_id, endpoints in roads.items()
    ]
    legs = (
        map_match_trips(spark, write_tables(tmp_path, vehicle_data=rows, routes=routes))
        .toArrow()
        .to_pylist()
    )

    # In the expected routes, a string ID marks an inferred leg with no observed positions.
    kind_by_type = {int: "matched", str: "inferred", type(None): "off_map"}
    for device, (_, expected) in trips.items():
        actual = sorted(
            (leg["leg_no"], leg["route_id"], leg["kind"])
            for leg in legs
            if leg["device_id"] == device
        )
        assert actual == [
            (leg_no, route_id and int(route_id), kind_by_type[type(route_id)])
            for leg_no, route_id in enumerate(expected, start=1)
        ]
    assert [leg["route_id"] for leg in legs if leg["connected"] is False] == [99]


@pytest.mark.parametrize("max_broadcast_edges", [0, 100])
def test_map_matching_fills_long_gaps_and_ignores_day_boundaries(
    spark, tmp_path, monkeypatch, max_broadcast_edges
):
    monkeypatch.setattr(paths, "MAX_BROADCAST_EDGES", max_broadcast_edges)
    # Routes 1 to 6 form a chain. Route 9 is disconnected and runs parallel to route 1, 60 metres away.
    roads = {
        step + 1: (junction_coordinates(0, step), junction_coordinates(0, step + 1))
        for step in range(6)
    }
    roads[9] = (52.40054, -1.89), (52.40054, -1.86)
    first_leg = interpolate_line(*roads[1], 9)[1:-1]
    last_leg = interpolate_line(*roads[6], 9)[1:-1]
    track_with_outlier = [*first_leg, roads[9][1]]
    trips = {
        "noon": (0, track_with_outlier),
        "midnight": (713, track_with_outlier),
        "tunnel": (713, first_leg + last_leg),
    }
    rows = [
        make_record(device, time_at(start + minute), location=str(point))
        for device, (start, points) in trips.items()
        for minute, point in enumerate(points)
    ]
    routes = [
        make_route(route_id, *interpolate_line(*endpoints, 14))
        for route_id, endpoints in roads.items()
    ]
    legs_df = map_match_trips(
        spark, write_tables(tmp_path, vehicle_data=rows, routes=routes)
    )
    tunnel_legs = [
        ("tunnel", leg_no, leg_no, True if leg_no > 1 else None)
        for leg_no in range(1, 7)
    ]
    expected = [("noon", 1, 1, None), ("midnight", 1, 1, None), *tunnel_legs]
    assert_same_rows(
        legs_df.select("device_id", "leg_no", "route_id", "connected"), expected
    )


def test_matched_trips_are_connected_and_account_for_every_point(spark, small_tables):
    legs = map_match_trips(spark, small_tables).toArrow().to_pylist()
    points_by_trip = Counter()
    points_by_kind = Counter()
    for leg in legs:
        points_by_trip[leg["device_id"], leg["trip_no"]] += leg["points"]
        points_by_kind[leg["kind"]] += leg["points"]
    trips_df = trip_summaries(Tables(spark, small_tables).vehicle).select(
        "device_id", "trip_no", "points"
    )
    assert_same_rows(
        [(*trip_key, count) for trip_key, count in points_by_trip.items()], trips_df
    )
    assert points_by_kind["matched"] > 0.8 * points_by_kind.total()
    connected_counts = Counter(leg["connected"] for leg in legs)
    assert connected_counts[True] > 100 * connected_counts[False]
