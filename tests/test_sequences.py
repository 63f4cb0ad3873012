"""Tests for time-sliced sequence operators, event-time joins and percentiles against brute-force results."""

import math
import random
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbflow.analytics.smoothing import smooth_speed
from kerbflow.functions.clock import MINUTE
from kerbflow.operators.asof import enrich_latest
from kerbflow.operators.joins import (
    enrich_exact,
    enrich_interval,
    with_upcoming_event_flag,
)
from kerbflow.operators.quantiles import exact_percentile, sorted_percentile
from kerbflow.operators.sequences import number_runs, with_previous
from kerbflow.operators.skew import Lanes, TimeSlices
from kerbflow.operators.telemetry import parse_location
from kerbflow.schemas import EMERGENCY, VEHICLE, WEATHER
from tests.comparing import assert_same_rows
from tests.records import time_at, make_df, make_record

SERIES_SCHEMA = "device_id string, event_time timestamp, seq bigint"


def generate_time_series(seed: int, size: int = 60) -> list[tuple]:
    """Generate time-ordered rows for two devices, with bursts, gaps spanning many slices and a clock reset."""
    rng = random.Random(seed)
    minutes = [*range(90), *range(300, 320), 5_000, -13_000_000]
    ticks = [
        (device, time_at(minute))
        for device in "ab"
        for minute in sorted(rng.sample(minutes, size))
    ]
    return [
        (*tick, seq) for tick, seq in zip(ticks, rng.sample(range(1000), len(ticks)))
    ]


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    return [
        *rows,
        (*rows[5][:2], 2000),
        (*rows[5][:2], -1),
        (None, time_at(5), 2001),
        ("a", None, 2002),
        ("c", time_at(5), 2003),
    ]


@pytest.mark.parametrize("slice_minutes", [1, 7, 10_000])
def test_previous_rows_and_runs_are_independent_of_slice_width(spark, slice_minutes):
    rows, expected = generate_time_series(1), []
    for previous_row, row in zip([(None,), *rows], rows):
        if previous_row[0] != row[0]:
            expected.append((*row, None, 1, 1))
        else:
            *_, run_no, row_no = expected[-1]
            expected.append(
                (*row, previous_row[2], run_no + (row[2] < previous_row[2]), row_no + 1)
            )

    input_df = make_df(spark, SERIES_SCHEMA, rows)
    slices = TimeSlices(width=slice_minutes * MINUTE)
    lagged_df = with_previous(input_df, slices)
    assert_same_rows(
        lagged_df.select(*input_df.columns, "previous.seq"),
        [row[:4] for row in expected],
    )
    increasing_runs_df = number_runs(input_df, col("seq") < col("previous.seq"), slices)
    assert_same_rows(
        increasing_runs_df.select(
            *input_df.columns, "previous.seq", "run_no", "row_no"
        ),
        expected,
    )


@pytest.mark.parametrize("tolerance", [None, timedelta(0), 3 * MINUTE])
def test_as_of_join_matches_latest_reading(spark, tolerance):
    rows = with_edge_case_rows(generate_time_series(2))
    readings = with_edge_case_rows(generate_time_series(3, size=15))

    def find_latest_reading(device, time):
        candidates = [
            (t, seq)
            for d, t, seq in readings
            if device and time and d == device and t and t <= time
        ]
        latest = max(candidates, default=None)
        return (
            latest
            if latest and (tolerance is None or time - latest[0] <= tolerance)
            else (None, None)
        )

    joined_df = enrich_latest(
        make_df(spark, SERIES_SCHEMA, rows),
        {"r": make_df(spark, SERIES_SCHEMA, readings)},
        tolerance=tolerance,
    )
    assert_same_rows(
        joined_df.select("seq", "r.reading_time", "r.seq"),
        [(row[2], *find_latest_reading(*row[:2])) for row in rows],
    )


@pytest.mark.parametrize("before, after", [(0, 0), (7, 0), (1, 4), (5, -2)])
def test_interval_join_finds_each_pair_once(spark, before, after):
    left_rows = with_edge_case_rows(generate_time_series(4))
    right_rows = with_edge_case_rows(generate_time_series(5))
    before, after = before * MINUTE, after * MINUTE
    expected = [
        (left[2], right[2])
        for left, right in product(left_rows, right_rows)
        if all([*left[:2], *right[:2]])
        and left[0] == right[0]
        and -before <= right[1] - left[1] <= after
    ]
    right_df = make_df(spark, SERIES_SCHEMA, right_rows).withColumnRenamed(
        "seq", "other_seq"
    )
    pairs_df = enrich_interval(
        make_df(spark, SERIES_SCHEMA, left_rows), right_df, ["device_id"], before, after
    )
    assert_same_rows(pairs_df.select("seq", "other_seq"), expected)


def test_upcoming_event_flag_requires_later_event_within_horizon(spark):
    rows = generate_time_series(6)
    events = generate_time_series(7, size=14)
    horizon = 5 * MINUTE
    expected = [
        (
            seq,
            any(
                event_device == device and time < event_time <= time + horizon
                for event_device, event_time, _ in events
            ),
        )
        for device, time, seq in rows
    ]
    flagged_df = with_upcoming_event_flag(
        make_df(spark, SERIES_SCHEMA, rows),
        make_df(spark, SERIES_SCHEMA, events),
        ["device_id"],
        horizon,
        "follows",
    )
    assert_same_rows(flagged_df.select("seq", "follows"), expected)


@pytest.mark.parametrize("lanes", [Lanes(1), Lanes(3)])
def test_exact_enrichment_fans_out_unless_device_is_a_join_key(spark, lanes):
    rows = [
        make_record("a", time_at()),
        make_record("b", time_at()),
        make_record("a", None),
    ]
    vehicle_df = parse_location(
        make_df(spark, VEHICLE, [*rows, make_record("a", time_at(microseconds=1))])
    )
    input_dfs = (
        vehicle_df,
        make_df(spark, WEATHER, rows),
        make_df(spark, EMERGENCY, rows),
    )
    assert enrich_exact(*input_dfs, lanes=lanes).count() == 8
    assert enrich_exact(*input_dfs, by=["device_id"], lanes=lanes).count() == 2


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.85, 1.0])
def test_percentiles_are_exact(spark, fraction):
    rng = random.Random(8)
    groups = {
        "single": [3.5],
        "pair": [-1e6, 1e9],
        "equal": [0.0, -0.0, 0.0],
        "narrow": [60 + rng.random() / 1e6 for _ in range(100)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 6) for _ in range(501)],
        "repeats": [float(rng.randint(0, 3)) for _ in range(200)],
    }
    values_df = make_df(
        spark,
        "name string, value double",
        [(name, value) for name in groups for value in groups[name]],
    )
    expected = [
        (name, float(np.quantile(group, fraction))) for name, group in groups.items()
    ]
    assert_same_rows(
        exact_percentile(values_df, ["name"], "value", fraction, "result"), expected
    )
    assert_same_rows(
        sorted_percentile(values_df, ["name"], "value", fraction, "result").drop(
            "row_count"
        ),
        expected,
    )


@pytest.mark.parametrize("decay_seconds", [1, 180, 86_400])
def test_exponential_smoothing_matches_recurrence_over_multi_day_series(
    spark, decay_seconds
):
    rng = random.Random(9)
    seconds = 0
    smoothed = None
    expected = []
    for step in range(1500):
        gap, speed = (
            601 if step == 1200 else rng.choice([0.5, 60, 599, 600])
        ), rng.uniform(0, 250)
        decay_factor = math.exp(-gap / decay_seconds) if step and gap <= 600 else 0
        seconds = seconds + gap
        smoothed = decay_factor * (smoothed or 0) + (1 - decay_factor) * speed
        expected.append(("a", time_at(seconds=seconds), speed, smoothed))
    vehicle_df = make_df(
        spark,
        VEHICLE,
        [make_record(device, time, speed=speed) for device, time, speed, _ in expected],
    )
    assert_same_rows(
        smooth_speed(vehicle_df, decay=timedelta(seconds=decay_seconds)), expected
    )
