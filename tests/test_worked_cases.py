"""Boundary tests for the jobs, with expected results calculated by hand independently of the reference SQL."""

import math
from datetime import date

import pytest

from kerbflow.plans.index import jobs
from tests.comparing import assert_same_rows
from tests.records import time_at, make_record, write_tables

SUNDAY = date(2025, 5, 4)
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **rows_by_table: jobs()[job_name](
        spark, write_tables(tmp_path, **rows_by_table)
    )


def test_stop_min_duration_and_max_gap_are_three_minutes(run):
    rows = [
        *(
            make_record("kept", time_at(0), speed=0.0, location="(0, 0)"),
            make_record("kept", time_at(3), speed=0.99, location="(1, 2)"),
        ),
        *(
            make_record("kept", time_at(1), speed=-1.0),
            make_record("kept", time_at(3), speed=50.0),
            make_record("kept", time_at(4), speed=1.0),
        ),
        *(
            make_record("short", time_at(0), speed=0.0),
            make_record("short", time_at(3, microseconds=-1), speed=0.0),
        ),
        *(
            make_record("gap", time_at(0), speed=0.0),
            make_record("gap", time_at(3, microseconds=1), speed=0.0),
        ),
    ]
    assert_same_rows(
        run("stop_episodes", vehicle_data=rows),
        [("kept", time_at(0), time_at(3), 2, 180.0, 1.0, 2.0)],
    )


def test_resampling_interpolates_only_gaps_up_to_five_minutes(run):
    times = time_at(0, 30), time_at(5, 30), time_at(10, 30, 1), time_at(11)
    rows = [
        make_record("a", time, location=f"({10 * step}, 1)")
        for step, time in enumerate(times)
    ]
    interpolated_rows = [
        ("a", time_at(minute), 2.0 * minute - 1, 1.0, True) for minute in range(1, 6)
    ]
    expected = [*interpolated_rows, ("a", time_at(11), 30.0, 1.0, False)]
    assert_same_rows(run("resample_tracks", vehicle_data=rows), expected)


def test_snapshot_audit_deduplicates_and_excludes_base64_padding_from_size(run):
    payloads = "QUJD", "QUJD", "QUJDQQ==", "QUI=", "Q===", "QUJ", ""
    snapshots = [
        *(f"data:image/png;base64,{payload}" for payload in payloads),
        "data:image/PNG;base64,QUJD",
        "",
        None,
    ]
    rows = [
        make_record("a", time_at(), camera_id="c", snapshot=snapshot)
        for snapshot in snapshots
    ]
    audit_df = run(
        "camera_snapshot_audit",
        traffic_data=[
            *rows,
            rows[0] | {"seq": -1},
            make_record("a", time_at(), snapshot="x"),
        ],
    )
    assert_same_rows(audit_df, [("c", 10, 2, 4, 4, 3 + 3 + 4 + 2, 4, 3, 2)])


def test_rows_at_or_before_watermark_of_previous_batches_are_late(run):
    first_batch = [
        make_record("a", time_at(0), received_at=time_at(0)),
        make_record("early", time_at(-500), received_at=time_at(2, microseconds=-1)),
    ]
    event_times = {
        "b": time_at(-2),
        "c": time_at(-2, microseconds=1),
        None: time_at(-10),
        "d": None,
    }
    rows = first_batch + [
        make_record(device, time, received_at=time_at(2))
        for device, time in event_times.items()
    ]
    expected = [
        ("gps_data", delay, SUNDAY, 6, 1, *late_counts)
        for delay, late_counts in {2: (2, 1), 10: (1, 0), 60: (0, 0)}.items()
    ]
    assert_same_rows(run("late_arrival_audit", gps_data=rows), expected)


def test_position_jump_must_exceed_both_distance_and_speed_thresholds(run):
    latitude_by_time = {
        time_at(0): 1.0,
        time_at(0, 1): 1.008,
        time_at(1, 1): 1.108,
        time_at(61, 1): 2.0,
    }
    rows = [
        make_record("a", time, location=f"({latitude}, 0)")
        for time, latitude in latitude_by_time.items()
    ]
    expected = [
        (
            "a",
            time_at(1, 1),
            time_at(0, 1),
            1.108,
            0.0,
            0.1 * KM_PER_DEGREE,
            6 * KM_PER_DEGREE,
        )
    ]
    assert_same_rows(run("position_jumps", vehicle_data=rows), expected)


def test_trip_allows_ten_minute_gap_and_excludes_jumps_from_distance(run):
    points = (
        (time_at(0), 1.0, 30.0),
        (time_at(10), 1.1, 655.35),
        (time_at(11), 2.0, None),
        (time_at(21, microseconds=1), 2.0, -1.0),
    )
    rows = [
        make_record("a", time, location=f"({latitude}, 0)", speed=speed)
        for time, latitude, speed in points
    ]
    expected = [
        (
            "a",
            1,
            time_at(0),
            time_at(11),
            1.0,
            0.0,
            2.0,
            0.0,
            3,
            660.0,
            0.1 * KM_PER_DEGREE,
            30.0,
        ),
        ("a", 2, points[3][0], points[3][0], 2.0, 0.0, 2.0, 0.0, 1, 0.0, 0.0, None),
    ]
    assert_same_rows(run("trip_summaries", vehicle_data=rows), expected)


def test_camera_leg_starts_at_last_sighting_and_lasts_at_most_thirty_minutes(run):
    sightings = {
        "a": [(0, "x"), (1, "x"), (31, "y")],
        "b": [(0, "x"), (2, "y"), (32.001, "x")],
    }
    rows = [
        make_record(device, time_at(minute), camera_id=camera)
        for device, events in sightings.items()
        for minute, camera in events
    ]
    assert_same_rows(
        run("camera_travel_times", traffic_data=rows),
        [("x", "y", False, 2, 2, 120.0, 960.0, 1800.0)],
    )


def test_cameras_rank_by_devices_then_sightings_then_name(run):
    sightings = [
        ("z", "a", 0),
        ("z", "a", 60),
        ("z", "b", 60),
        ("y", "a", 0),
        ("y", "a", 60),
        *[("d", "a", 0)] * 3,
    ]
    sightings += [(camera, "a", 0) for camera in "cBa"]
    rows = [
        make_record(device, time_at(minute), camera_id=camera)
        for camera, device, minute in sightings
    ]
    ranking = [
        ("z", 2, 3, 13),
        ("y", 1, 2, 12),
        ("B", 1, 1, 12),
        ("a", 1, 1, 12),
        ("c", 1, 1, 12),
    ]
    expected = [
        (SUNDAY, rank, *camera_stats)
        for rank, camera_stats in enumerate(ranking, start=1)
    ]
    assert_same_rows(run("busiest_cameras_daily", traffic_data=rows), expected)
