"""Test that sketch estimates stay within their error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from kerbflow.analytics import sketches
from kerbflow.schemas import GPS, VEHICLE
from kerbflow.sources.tables import Tables
from tests.comparing import collect_rows
from tests.records import time_at, make_df, make_record


def test_distinct_devices_per_day_and_over_all_days(spark):
    devices_by_day = {time_at(): range(20_000), time_at(1440): range(5000, 20_000)}
    dense_rows = [
        make_record(f"d{n}", time, location="(1.005, 2.005)")
        for time, devices in devices_by_day.items()
        for n in devices
    ]
    sparse_rows = [
        make_record(device, time_at(), location="(-0.001, 3.0)")
        for device in ("", "a", "A", "a", None)
    ]
    invalid_rows = [
        make_record("a", None, location="(5, 5)"),
        make_record("a", time_at(), location="(0, 0)"),
    ]
    sketches_df = sketches.build_device_sketches(
        make_df(spark, VEHICLE, dense_rows + sparse_rows + invalid_rows)
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(sketches.estimate_distinct_devices(sketches_df))
    }

    first_day = time_at().date()
    second_day = time_at(1440).date()
    assert estimates == {
        (100, 200, first_day): (20_000, pytest.approx(20_000, rel=0.05)),
        (100, 200, second_day): (15_000, pytest.approx(15_000, rel=0.05)),
        (100, 200, None): (35_000, pytest.approx(20_000, rel=0.05)),
        (-1, 300, first_day): (4, 3),
        (-1, 300, None): (4, 3),
    }


def test_speed_percentiles_are_within_rank_error_bound(spark):
    rng = random.Random(1)
    speeds_by_type = {
        "van": sorted(rng.betavariate(2, 9) * 250 for _ in range(30_000)),
        "unknown": [7.0, 8.0],
    }
    rows = [
        make_record(
            "a", time_at(), vehicle_type=rng.choice(["van", " VAN"]), speed=speed
        )
        for speed in speeds_by_type["van"]
    ]
    edge_cases = {"": 7, None: 8, "bus": math.nan}
    rows += [
        make_record("a", time_at(), vehicle_type=vehicle_type, speed=speed)
        for vehicle_type, speed in edge_cases.items()
    ]
    rng.shuffle(rows)

    estimates = collect_rows(
        sketches.estimate_speed_percentiles(make_df(spark, GPS, rows))
    )
    assert {
        (vehicle_type, hour, count) for vehicle_type, hour, count, *_ in estimates
    } == {("van", 12, 30_000), ("unknown", 12, 2)}
    for vehicle_type, _, count, *speeds in estimates:
        for quantile, speed in zip((0.5, 0.85, 0.99), speeds):
            lower_rank = bisect_left(speeds_by_type[vehicle_type], speed)
            upper_rank = bisect_right(speeds_by_type[vehicle_type], speed)
            assert (
                lower_rank < upper_rank
                and lower_rank / count <= quantile + 0.005
                and upper_rank / count >= quantile - 0.005
            )


@pytest.mark.parametrize("folder", ["small_tables", "awkward_tables"])
def test_delay_percentiles_are_within_relative_error_bound(spark, request, folder):
    tables = Tables(spark, request.getfixturevalue(folder)).by_dataset()
    delays = defaultdict(list)
    for name, df in tables.items():
        for event_time, received_at in collect_rows(
            df.select("event_time", "received_at").dropna()
        ):
            delays[name, received_at.date()].append(
                (received_at - event_time).total_seconds()
            )

    def compute_expected_stats(group):
        ranks = [-(-len(group) * per_mille // 1000) for per_mille in (500, 990, 999)]
        percentiles = [
            pytest.approx(max(sorted(group)[rank - 1], 0), rel=0.0101) for rank in ranks
        ]
        return len(group), sum(delay < 0 for delay in group), *percentiles

    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(sketches.estimate_delay_percentiles(tables))
    }
    assert estimates == {
        key: compute_expected_stats(group) for key, group in delays.items()
    }


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {"flood": 20_000, "": 600, "modest": 299, None: 900}
        | {f"d{n}": 1 for n in range(39_101)}
    )
    devices = list(counts.elements())
    random.Random(2).shuffle(devices)
    tables = {
        "busy": make_df(spark, "device_id string", zip(devices)),
        "idle": make_df(spark, "device_id string", []),
    }
    assert sorted(collect_rows(sketches.find_heavy_hitters(tables))) == [
        ("busy", "", pytest.approx(600, abs=300), 60_000),
        ("busy", "flood", pytest.approx(20_000, abs=300), 60_000),
    ]
