"""Tests for spatial operators against brute-force results, with and without dense-cell handling."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from kerbflow.analytics import convoys, gatherings
from kerbflow.analytics.convoys import detect_convoys
from kerbflow.functions.clock import MINUTE
from kerbflow.operators.grid import GRID_CELL, Grid
from kerbflow.operators.linkage import with_cluster
from kerbflow.operators.nearest import with_nearest_reading
from kerbflow.schemas import VEHICLE
from tests.brute_force import (
    find_connected_components,
    great_circle_metres,
    group_nodes_by_label,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.records import START, time_at, make_df, make_record

POINT_SCHEMA = "seq bigint, device_id string, event_time timestamp, latitude double, longitude double"
PLACES = {
    "town": (52.5, -1.9),
    "equator": (0.0, 0.0),
    "date line": (-16.8, 180.0),
    "pole": (-90.0, 0.0),
}


def scatter(
    rng: random.Random, centre: tuple[float, float], degrees: float
) -> tuple[float, float]:
    """Return a random position near ``centre``, at any longitude if ``centre`` is a pole."""
    if abs(centre[0]) == 90:
        return centre[0] * (1 - rng.uniform(0, degrees) / 90), rng.uniform(-180, 180)
    latitude, longitude = (
        coordinate + rng.uniform(-degrees, degrees) for coordinate in centre
    )
    return latitude, (longitude + 180) % 360 - 180


def generate_points(seed: int, size: int, degrees: float, minutes: int) -> list[tuple]:
    """Generate random points for four devices around each of ``PLACES``, including duplicate positions."""
    rng = random.Random(seed)
    positions = [
        scatter(rng, centre, degrees) for centre in PLACES.values() for _ in range(size)
    ]
    positions += [*PLACES.values(), *rng.choices(positions[:3], k=size // 2)]
    return [
        (seq, rng.choice("abcd"), time_at(rng.randint(0, minutes)), *position)
        for seq, position in enumerate(positions)
    ]


@pytest.mark.parametrize("side_m", [150, 500, 2000])
def test_grid_join_matches_each_nearby_pair_exactly_once(spark, side_m):
    rows = generate_points(1, size=60, degrees=0.012, minutes=0)
    points_df = make_df(spark, POINT_SCHEMA, rows)
    grid = Grid(side_m)
    pairs_df = (
        grid.with_cells_in_reach(points_df, 500)
        .alias("a")
        .join(grid.with_own_cell(points_df).alias("b"), GRID_CELL)
    )
    pair_counts = Counter(collect_rows(pairs_df.select("a.seq", "b.seq")))
    assert max(pair_counts.values()) == 1
    assert {
        (a[0], b[0])
        for a, b in product(rows, rows)
        if great_circle_metres(a[3:], b[3:]) <= 500
    } <= set(pair_counts)


@pytest.mark.parametrize("crowd", [1, 1000])
def test_nearest_reading_is_independent_of_dense_cell_threshold(spark, crowd):
    points, readings = generate_points(
        2, size=40, degrees=0.02, minutes=8
    ), generate_points(3, size=60, degrees=0.012, minutes=6)
    readings += [
        (1000 + seq, "a", time_at(3), *position) for seq, _, _, *position in points[:20]
    ]
    # Add high-frequency readings from a moving and a parked device, plus devices tied on position and time.
    readings += [
        (2000 + step, "a", time_at(seconds=step), 52.5 + step * 1e-5, -1.895)
        for step in range(400)
    ]
    readings += [
        (3000 + step, "b", time_at(seconds=step), 0.001, 0.001) for step in range(400)
    ]
    readings += [
        (4000 - step, device, time_at(7), -16.8, 180.0)
        for step, device in enumerate("abcdabcd")
    ]

    def find_nearest_seq(device, time, *position):
        candidates = [
            (great_circle_metres(position, other_position), time - other_time, seq)
            for seq, other_device, other_time, *other_position in readings
            if other_device != device and time - 2 * MINUTE <= other_time <= time
        ]
        distance, _, seq = min(candidates, default=(1e9, None, None))
        return seq if distance <= 1000 else None

    nearest_df = with_nearest_reading(
        make_df(spark, POINT_SCHEMA, points),
        make_df(spark, POINT_SCHEMA, readings),
        1000,
        2 * MINUTE,
        crowd,
    )
    assert_same_rows(
        nearest_df.select("seq", "nearest.reading.seq"),
        [(row[0], find_nearest_seq(*row[1:])) for row in points],
    )


@pytest.mark.parametrize("scouts_per_box", [0, 1, 100])
def test_clusters_are_exact_for_any_initial_sample_size(spark, scouts_per_box):
    rng = random.Random(4)
    centre_points = [
        row
        for row in generate_points(5, size=25, degrees=0.014, minutes=50)
        if abs(row[3]) < 90
    ]
    rows = [
        (
            5 * seq + member,
            device,
            time + rng.randint(0, 4) * MINUTE,
            max(latitude, -90.0),
            longitude,
        )
        for seq, device, time, *centre in centre_points
        for member, (latitude, longitude) in enumerate(
            scatter(rng, centre, 0.001) for _ in range(5)
        )
    ]
    pairs_in_window = [
        (a, b) for a, b in combinations(rows, 2) if abs(a[2] - b[2]) <= 10 * MINUTE
    ]
    edges = [
        (a[0], b[0])
        for a, b in pairs_in_window
        if great_circle_metres(a[3:], b[3:]) <= 500
    ]
    clustered_df = with_cluster(
        make_df(spark, POINT_SCHEMA, rows), 500, 10 * MINUTE, scouts_per_box
    )
    assert group_nodes_by_label(
        collect_rows(clustered_df.select("seq", "cluster"))
    ) == find_connected_components((row[0] for row in rows), edges)


def test_minutes_in_dense_cell_count_towards_convoy_without_linking_all_devices(spark):
    # All devices are co-located for nine minutes, one short of the threshold. Only two stay together for the tenth.
    rows = [
        make_record(f"car-{car}", time_at(minute), location="(52.5, -1.9)")
        for car in range(400)
        for minute in range(9)
    ]
    rows += [
        make_record(f"car-{car}", time_at(9), location=f"({40 + max(car, 1) / 100}, 0)")
        for car in range(400)
    ]
    expected = [(START.date(), device, 1, "car-0", 2) for device in ("car-0", "car-1")]
    assert_same_rows(detect_convoys(make_df(spark, VEHICLE, rows)), expected)


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_convoys_are_exact_with_dense_cells_and_identical_tracks(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(gatherings, "BLOCK_PARTIES", 3)
    rng = random.Random(6)
    tracks = {
        f"car-{number:02}": {
            minute: scatter(
                rng, (52.5 + (0.01 * (number % 5) if minute >= 7 else 0), -1.9), 0.0009
            )
            for minute in range(rng.choice([9, 16, 18, 22]))
        }
        for number in range(30)
    }
    tracks |= {f"twin-{number}": tracks["car-01"] for number in range(3)}
    tracks |= dict.fromkeys(
        ["loner", "loner's twin"], dict.fromkeys(range(10), (10.0, 10.0))
    )
    edges = [
        (a, b)
        for a, b in combinations(tracks, 2)
        if sum(
            great_circle_metres(tracks[a][minute], tracks[b][minute]) <= 100
            for minute in tracks[a].keys() & tracks[b].keys()
        )
        >= 10
    ]
    neighbour_counts = Counter(device for edge in edges for device in edge)
    expected = [
        (START.date(), device, neighbour_counts[device], min(component), len(component))
        for component in find_connected_components(neighbour_counts, edges)
        for device in component
    ]
    rows = [
        make_record(device, time_at(minute), location=str(position))
        for device in tracks
        for minute, position in tracks[device].items()
    ]
    assert len({row[3] for row in expected}) > 2
    assert_same_rows(
        detect_convoys(make_df(spark, VEHICLE, rows), crowd=crowd), expected
    )


def test_materialized_edge_count_is_linear_for_colocated_devices(spark, monkeypatch):
    materialized_dfs = {}
    original_materialize = convoys.materialize
    monkeypatch.setattr(
        convoys,
        "materialize",
        lambda df, label: materialized_dfs.setdefault(
            label, original_materialize(df, label)
        ),
    )
    rng = random.Random(2)
    devices = [f"bus-{number:04}" for number in range(2_000)]
    rows = [
        make_record(
            device, time_at(minute), location=str(scatter(rng, (52.5006, -1.9), 0.0003))
        )
        for device in devices
        for minute in range(20)
    ]
    convoys_df = detect_convoys(make_df(spark, VEHICLE, rows))
    assert_same_rows(
        convoys_df,
        [(START.date(), device, 1_999, devices[0], 2_000) for device in devices],
    )
    assert materialized_dfs["convoy-links"].count() <= 3 * len(devices)
