"""Stateful streaming jobs, each run to completion with the stored tables as a single backlog."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans.replay import backlog_run_settings
from kerbflow.sources.tables import MESSAGE_LOG, Tables
from kerbflow.sources.topics import MessageFolder
from kerbflow.streaming.control import supervise
from kerbflow.streaming.live_jobs import STREAMING_JOBS
from kerbflow.streaming.monitoring import TopicHealth


def stream_drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate GPS events resent by producers or redelivered by the transport."""
    return _run_to_completion(Tables(spark, data_dir), "gps_events")


def stream_sliding_cell_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeds per grid cell over a ten-minute window that slides every two minutes."""
    return _run_to_completion(Tables(spark, data_dir), "cell_speeds")


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's streaming GPS records into driving sessions."""
    return _run_to_completion(Tables(spark, data_dir), "device_sessions")


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a device's emergency heartbeat stops for more than five minutes."""
    return _run_to_completion(Tables(spark, data_dir), "silences")


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each topic's throughput, lag, and malformed and late messages in two-minute arrival-time windows."""
    tables = Tables(spark, data_dir)
    monitor = TopicHealth(backlog_run_settings(tables, "topic_health", [MESSAGE_LOG]))
    supervise([monitor.start(MessageFolder(tables.path(MESSAGE_LOG)).subscribe(spark))])
    return monitor.read(spark)


def stream_enrich_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the vehicle stream with an outer join that keeps unmatched vehicle records."""
    return _run_to_completion(Tables(spark, data_dir), "enriched_outer")


def stream_enrich_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming vehicle records to the same device's weather readings up to two minutes before or after."""
    return _run_to_completion(Tables(spark, data_dir), "enriched_interval")


def stream_enrich_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the vehicle, weather and emergency streams on device and two-minute window."""
    return _run_to_completion(Tables(spark, data_dir), "enriched_window")


def stream_enrich_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streaming vehicle record with its device's latest weather reading as of the event time."""
    return _run_to_completion(Tables(spark, data_dir), "enriched_latest")


def stream_incident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per new incident, including the state of the reporting vehicle."""
    return _run_to_completion(Tables(spark, data_dir), "incident_alerts")


def stream_destination_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a vehicle enters or leaves the destination area."""
    return _run_to_completion(Tables(spark, data_dir), "crossings")


def _run_to_completion(tables: Tables, dataset: str) -> DataFrame:
    job = STREAMING_JOBS[dataset]
    run = backlog_run_settings(
        tables, dataset, [stream.dataset for stream in job.inputs]
    )
    supervise([job.start(tables.read_stream, run)])
    return job.output(tables.spark, run)
