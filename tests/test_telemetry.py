"""Tests for row-level transformations and deduplication."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from kerbflow.analytics.quality import profile_topic_fields
from kerbflow.functions import geo
from kerbflow.functions.clock import HOUR, floor_time, utc_date
from kerbflow.operators import telemetry
from kerbflow.operators.dedupe import deduplicate_by_event_id, keep_latest
from kerbflow.schemas import EMERGENCY, MESSAGE_SCHEMA, VEHICLE
from tests.comparing import assert_same_rows, collect_rows
from tests.records import time_at, make_df, make_message, make_record

POINT_SCHEMA = "latitude double, longitude double"


def test_parse_location_is_lenient(spark):
    cases = [
        ("(1.5, -2)", 1.5, -2.0),
        (" (( 1.5 ,  -2 )) ", 1.5, -2.0),
        ("(1,2,3)", 1.0, 2.0),
        ("1.5", 1.5, None),
        ("(a, 2)", None, 2.0),
        ("(NaN, 999)", math.nan, 999.0),
        ("", None, None),
        (None, None, None),
    ]
    locations_df = make_df(
        spark, "text string, location string", [(text, text) for text, *_ in cases]
    )
    assert_same_rows(telemetry.parse_location(locations_df), cases)


def test_canonical_location_format_round_trips(spark):
    cases = [
        (52.5, -2.0, "(52.5, -2.0)"),
        (52.12345678, -179.9999996, "(52.123457, -180.0)"),
        (-0.0000004, 0.000001, "(0.0, 0.000001)"),
        (10.0, 100.0, "(10.0, 100.0)"),
        (90.1, 0.0, None),
        (1e300, math.nan, None),
        (1.0, None, None),
    ]
    formatted_df = telemetry.format_location(
        make_df(spark, POINT_SCHEMA, [case[:2] for case in cases])
    )
    assert_same_rows(formatted_df, cases)
    round_trip_df = telemetry.format_location(telemetry.parse_location(formatted_df))
    assert_same_rows(round_trip_df.select("location"), formatted_df.select("location"))


def test_rush_hour_boundaries(spark):
    boundaries = {"06:59:59": False, "07:00": True, "09:59:59": True, "10:00": False}
    boundaries |= {"16:59:59": False, "17:00": True, "19:59:59": True, "20:00": False}
    cases = [
        (datetime.fromisoformat(f"2025-05-04T{time}"), is_rush_hour)
        for time, is_rush_hour in boundaries.items()
    ] + [(None, None)]
    tagged_df = telemetry.tag_rush_hour(
        make_df(spark, "event_time timestamp", [case[:1] for case in cases])
    )
    assert_same_rows(tagged_df.drop("hour_of_day"), cases)


def test_time_truncation_handles_pre_epoch_timestamps(spark):
    timestamps_df = make_df(
        spark, "time timestamp", [(datetime(1969, 12, 31, 23, 59, 59),)]
    )
    expected = datetime(1969, 12, 31, 23)
    assert collect_rows(
        timestamps_df.select(floor_time("time", HOUR), utc_date("time"))
    ) == [(expected, expected.date())]


def test_active_incidents_excludes_heartbeats(spark):
    cases = [
        ("Fire", "Active"),
        (None, "Active"),
        ("None", "Active"),
        ("Fire", "active"),
        ("None", "Resolved"),
    ]
    reports_df = make_df(
        spark,
        EMERGENCY,
        [
            make_record("a", time_at(), incident_type=kind, status=status)
            for kind, status in cases
        ],
    )
    assert_same_rows(
        telemetry.active_incidents(reports_df).select("incident_type", "status"),
        cases[:2],
    )


def test_destination_bounds_are_inclusive(spark):
    points = [
        (52.4862, -1.8904),
        (53.0, -3.0),
        (52.4861, -1.9),
        (52.5, -1.8903),
        (None, -2.0),
        (math.nan, -2.0),
    ]
    assert_same_rows(
        telemetry.reached_destination(make_df(spark, POINT_SCHEMA, points)), points[:2]
    )


def test_distance_handles_antipodes_and_null_coordinates(spark):
    points_df = make_df(spark, POINT_SCHEMA, [(-10.0, -160.0), (None, 0.0)])
    distances_df = points_df.select(
        geo.distance_m(geo.position(), geo.Position(lit(10.0), lit(20.0)))
    )
    assert collect_rows(distances_df) == [
        (pytest.approx(math.pi * geo.EARTH_RADIUS_M),),
        (None,),
    ]


def test_keep_latest_returns_entire_row_and_breaks_ties_by_highest_seq(spark):
    readings = [("a", 1, 1.0), ("a", 1, None), ("a", 0, 3.0), ("b", 0, 4.0)]
    rows = [
        make_record(device, time_at(minute), speed=speed)
        for device, minute, speed in readings
    ]
    vehicle_df = make_df(spark, VEHICLE, rows)
    assert_same_rows(
        keep_latest(vehicle_df, ["device_id"]).select("device_id", "speed"),
        [("a", None), ("b", 4.0)],
    )
    assert collect_rows(keep_latest(vehicle_df).select("seq")) == [(rows[1]["seq"],)]


def test_deduplication_keeps_all_records_with_null_id(spark):
    rows = [
        make_record("a", time_at(), id=event_id, speed=speed)
        for event_id, speed in [("x", 1), ("x", 2), (None, 3), (None, 3)]
    ]
    assert_same_rows(
        deduplicate_by_event_id(make_df(spark, VEHICLE, rows), "speed"),
        [(1.0,), (3.0,), (3.0,)],
    )


def test_field_profile_uses_json_types_and_last_duplicate_key(spark):
    # Synthetic edge cases: duplicate keys at two nesting levels, and strings that resemble other JSON types.
    payload = r'{"a": 1, "a": "1", "b": {"c": 1, "c": 2}, "q\"": "\\", "": "{", "t": "true", "n": null, '
    payload += '"e": -1e3, "l": "' + r"\n" * 50_000 + '"}'
    messages_df = make_df(spark, MESSAGE_SCHEMA, [make_message("t", payload.encode())])
    expected = {
        "a": "string",
        "b": "object",
        'q"': "string",
        "": "string",
        "t": "string",
        "l": "string",
    }
    expected |= {"n": "null", "e": "number"}
    assert_same_rows(
        profile_topic_fields(messages_df).select("field_name", "json_kind"),
        expected.items(),
    )
