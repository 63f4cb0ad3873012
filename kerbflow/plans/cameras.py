"""Roadside camera analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import cameras
from kerbflow.sources.tables import Tables


def busiest_cameras_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's five busiest cameras and report their peak hour."""
    return cameras.top_cameras_by_day(Tables(spark, data_dir).traffic)


def camera_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each camera's snapshots for validity, size and duplicates."""
    return cameras.audit_snapshots(Tables(spark, data_dir).traffic)


def camera_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure travel times between cameras from consecutive sightings of the same vehicle."""
    return cameras.compute_travel_times(
        cameras.build_camera_legs(Tables(spark, data_dir).traffic)
    )


def camera_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cameras by their PageRank in the traffic flow graph."""
    return cameras.compute_camera_pagerank(
        cameras.build_camera_legs(Tables(spark, data_dir).traffic)
    )


def camera_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fastest observed travel time between any two cameras, for emergency response planning."""
    return cameras.find_fastest_paths(
        cameras.build_camera_legs(Tables(spark, data_dir).traffic)
    )
