"""Tests for stateful streaming jobs across micro-batches and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbflow.functions.clock import MINUTE
from kerbflow.schemas import EMERGENCY, GPS, VEHICLE, WEATHER
from kerbflow.sources.lake import lake_layout
from kerbflow.sources.tables import Tables
from kerbflow.sources.topics import MessageFolder
from kerbflow.streaming import enrichment, monitoring, ordered, windows
from kerbflow.streaming.control import supervise
from kerbflow.streaming.runs import StreamRun
from tests.comparing import assert_same_rows
from tests.records import (
    time_at,
    append_to_tables,
    make_message,
    make_record,
    write_tables,
)

INSIDE, OUTSIDE = "(52.5, -1.9)", "(52.4, -1.9)"

JOBS = {
    "stream_drop_resent_events": (windows.start_resent_filter, GPS),
    "stream_sliding_cell_speed": (windows.start_cell_speeds, VEHICLE),
    "stream_device_sessions": (windows.start_device_sessions, GPS),
    "stream_silent_devices": (monitoring.HeartbeatTimeoutAlerts, EMERGENCY),
    "stream_enrich_keep_unmatched": (
        enrichment.start_outer_enrichment,
        VEHICLE,
        WEATHER,
        EMERGENCY,
    ),
    "stream_enrich_interval": (enrichment.start_interval_enrichment, VEHICLE, WEATHER),
    "stream_enrich_window": (
        enrichment.start_window_enrichment,
        VEHICLE,
        WEATHER,
        EMERGENCY,
    ),
    "stream_enrich_latest": (ordered.LatestWeather, VEHICLE, WEATHER),
    "stream_incident_alerts": (ordered.IncidentAlerts, EMERGENCY, VEHICLE),
    "stream_destination_crossings": (ordered.DestinationCrossings, VEHICLE),
}


class StreamingJobHarness:
    """Run a job on test tables. Each step restarts it from its checkpoint and processes all available input."""

    def __init__(self, spark, folder: Path, job, *streams):
        self.spark = spark
        self.folder = folder
        self.streams = streams
        self.inbox = Tables(spark, write_tables(folder))
        self.run = StreamRun(
            lake_layout(str(folder), "output"), trigger=None, backlog_bytes=0
        )
        self.job = job(self.run) if isinstance(job, type) else job

    def step(self, close: bool = False, **rows_by_table):
        append_to_tables(self.folder, **rows_by_table)
        if close:
            self.run.close_input(self.spark)
        inputs = [self.inbox.read_stream(stream) for stream in self.streams]
        is_ordered_job = isinstance(self.job, ordered.OrderedBatchJob)
        self.query = (
            self.job.start(*inputs) if is_ordered_job else self.job(*inputs, self.run)
        )
        supervise([self.query])
        return (
            self.job.read(self.spark)
            if is_ordered_job
            else self.spark.read.parquet(self.run.layout.data)
        )

    @property
    def rows_in_state(self) -> int:
        return sum(
            operator.numRowsTotal for operator in self.query.lastProgress.stateOperators
        )


def test_deduplicates_across_batches_and_evicts_expired_state(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, windows.start_resent_filter, GPS)
    old = make_record("a", time_at(0))
    recent = make_record("a", time_at(10))
    harness.step(gps_data=[old, recent, recent])
    assert harness.rows_in_state == 1
    output_df = harness.step(
        gps_data=[old, recent | {"seq": -1}, recent | {"speed": 5.0}]
    )
    assert_same_rows(
        output_df.select("event_time", "speed"),
        [(time_at(0), None), (time_at(10), None), (time_at(10), 5.0)],
    )


def test_heartbeat_timeout_fires_before_device_resumes(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, monitoring.HeartbeatTimeoutAlerts, EMERGENCY
    )
    assert harness.step(
        emergency_data=[
            make_record("quiet", time_at(0)),
            make_record("other", time_at(6)),
        ]
    ).isEmpty()
    heartbeats = [
        make_record("quiet", time_at(5), status="first"),
        make_record("quiet", time_at(5), status="second"),
    ]
    alerts_df = harness.step(
        emergency_data=[
            *heartbeats,
            make_record("other", time_at(11)),
            make_record("other", time_at(13)),
        ]
    )
    assert_same_rows(alerts_df, [("quiet", time_at(5), time_at(10), "second", None)])


def test_draining_raises_no_alert_for_active_devices(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, *JOBS["stream_silent_devices"])
    heartbeats = [
        make_record("gone", time_at(0)),
        make_record("punctual", time_at(0, microseconds=1)),
        make_record("last", time_at(5, microseconds=1)),
    ]
    assert harness.step(emergency_data=heartbeats).isEmpty()
    assert_same_rows(harness.step(close=True).select("device_id"), [("gone",)])


def test_topic_health_keeps_latest_event_time_across_restart(spark, tmp_path):
    run = StreamRun(lake_layout(str(tmp_path), "health"), trigger=None, backlog_bytes=0)
    monitor = monitoring.TopicHealth(run, ["a", "b"])
    source = MessageFolder(str(tmp_path / "topic_messages.parquet"))
    append_to_tables(
        tmp_path,
        topic_messages=[
            make_message("a", {"timestamp": time_at(-3)}, time_at(0)),
            make_message("b", b"cut", time_at(9)),
        ],
    )
    supervise([monitor.start(source.subscribe(spark))])
    append_to_tables(
        tmp_path,
        topic_messages=[
            make_message("b", {"timestamp": time_at(8)}, time_at(9)),
            make_message("other", None, time_at(20)),
        ],
    )
    run.close_input(spark)
    supervise([monitor.start(source.subscribe(spark))])
    assert_same_rows(
        monitor.read(spark).select(
            "window_start", "topic", "messages", "newest_time", "lag_seconds", "alert"
        ),
        [
            (time_at(0), "a", 1, time_at(-3), 300.0, "behind"),
            (time_at(0), "b", 0, None, None, "silent"),
            (time_at(8), "a", 0, time_at(-3), 780.0, "silent"),
            (time_at(8), "b", 2, time_at(8), 120.0, None),
        ],
    )


def test_unmatched_vehicle_record_is_emitted_only_after_watermark_passes(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, *JOBS["stream_enrich_keep_unmatched"]
    )
    unmatched_record = make_record("a", time_at(0))
    other_record = make_record("b", time_at(1))
    assert harness.step(
        vehicle_data=[unmatched_record],
        weather_data=[other_record],
        emergency_data=[other_record],
    ).isEmpty()
    later_records = [make_record("b", time_at(3))]
    output_df = harness.step(
        vehicle_data=[make_record("c", time_at(3))],
        weather_data=later_records,
        emergency_data=later_records,
    )
    assert_same_rows(
        output_df.select("vehicle_seq", "weather_seq", "emergency_seq"),
        [(unmatched_record["seq"], None, None)],
    )


def test_latest_weather_waits_for_late_readings_and_retains_state_for_days(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, *JOBS["stream_enrich_latest"])
    initial_output_df = harness.step(
        vehicle_data=[make_record("a", time_at(10))],
        weather_data=[make_record("a", time_at(9), temperature=1.0)],
    )
    assert initial_output_df.isEmpty()
    late_reading = make_record("a", time_at(10), temperature=2.0)
    harness.step(
        vehicle_data=[make_record("b", time_at(20))],
        weather_data=[late_reading, make_record("c", time_at(20))],
    )
    output_df = harness.step(vehicle_data=[make_record("a", time_at(5010))], close=True)
    expected = [("a", 2.0, 0.0), ("a", 2.0, 300_000.0), ("b", None, None)]
    assert_same_rows(
        output_df.select("device_id", "temperature", "age_seconds"), expected
    )


def test_incident_alert_is_emitted_once_after_heartbeats_advance_watermark(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, *JOBS["stream_incident_alerts"])
    report = {"incident_id": "crash", "status": "Active"}
    alerts_df = harness.step(
        emergency_data=[
            make_record("a", time_at(1), **report),
            make_record("a", time_at(0), **report),
            make_record("a", time_at(9)),
        ],
        vehicle_data=[
            make_record("a", time_at(0), speed=50.0),
            make_record("a", time_at(0), speed=51.0),
            make_record("a", time_at(9)),
        ],
    )
    expected = [("crash", time_at(0), 50.0)]
    assert_same_rows(alerts_df.select("incident_id", "opened_at", "speed"), expected)
    alerts_df = harness.step(
        emergency_data=[make_record("b", time_at(9000), **report)], close=True
    )
    assert_same_rows(alerts_df.select("incident_id", "opened_at", "speed"), expected)


def test_crossings_are_written_exactly_once_after_crash_before_state_upsert(
    spark, tmp_path, monkeypatch
):
    harness = StreamingJobHarness(
        spark, tmp_path, *JOBS["stream_destination_crossings"]
    )

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage went away"
    ):
        patch.setattr(harness.job.memory, "upsert", raise_storage_error)
        harness.step(
            vehicle_data=[
                make_record("a", time_at(minute), location=INSIDE) for minute in (0, 5)
            ]
        )
    output_df = harness.step(
        vehicle_data=[make_record("a", time_at(3000), location=OUTSIDE)], close=True
    )
    expected = [
        (time_at(0), "enter", None),
        (time_at(3000), "leave", (3000 * MINUTE).total_seconds()),
    ]
    assert_same_rows(
        output_df.select("event_time", "crossing", "inside_seconds"), expected
    )
