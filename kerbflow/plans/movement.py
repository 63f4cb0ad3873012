"""Vehicle track, trip and road traffic analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import (
    congestion,
    convoys,
    map_matching,
    roads,
    simplification,
    smoothing,
    tracks,
    trips,
)
from kerbflow.operators import telemetry
from kerbflow.schemas import TICK_COLUMNS
from kerbflow.sources.tables import Tables


def reached_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle records located within the destination area."""
    points = telemetry.parse_valid_locations(
        Tables(spark, data_dir).vehicle.select(
            "seq", *TICK_COLUMNS, "speed", "location"
        )
    )
    return telemetry.reached_destination(points)


def destination_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each vehicle first reached the destination area."""
    return tracks.destination_arrivals(Tables(spark, data_dir).vehicle)


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each device's track into trips and return their endpoints, duration, distance and maximum speed."""
    return trips.trip_summaries(Tables(spark, data_dir).vehicle)


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and typical duration for each pair of origin and destination areas."""
    return trips.origin_destination_flows(trip_summaries(spark, data_dir))


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and for how long vehicles stood still."""
    return tracks.stop_episodes(Tables(spark, data_dir).vehicle)


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect jumps between consecutive positions that are physically impossible for a road vehicle."""
    return tracks.position_jumps(Tables(spark, data_dir).vehicle)


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample vehicle tracks by interpolating positions at every whole minute."""
    return tracks.resample(Tables(spark, data_dir).vehicle)


def smooth_speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each device's irregularly sampled speed series using time-decayed weights."""
    return smoothing.smooth_speed(Tables(spark, data_dir).vehicle)


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for storage and display with a maximum position error of 100 metres."""
    return simplification.simplify_tracks(Tables(spark, data_dir).vehicle)


def snap_to_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each vehicle position to the nearest point on a mapped route and identify off-route positions."""
    tables = Tables(spark, data_dir)
    return roads.snap_to_route(tables.vehicle, tables.routes)


def route_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic volume and speed by route and hour of day."""
    tables = Tables(spark, data_dir)
    return roads.route_speed_profile(tables.vehicle, tables.routes)


def map_match_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match each trip to a connected sequence of routes."""
    tables = Tables(spark, data_dir)
    return map_matching.match_trips(tables.vehicle, tables.routes)


def congestion_by_cell_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion by comparing each grid cell's hourly speed with its free-flow speed."""
    return congestion.congestion_by_cell_hour(Tables(spark, data_dir).vehicle)


def jam_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic jam regions that span adjacent grid cells and time intervals."""
    return congestion.detect_jam_regions(Tables(spark, data_dir).vehicle)


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of vehicles that travel together on each day."""
    return convoys.detect_convoys(Tables(spark, data_dir).vehicle)
