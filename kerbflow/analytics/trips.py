"""Sessionize tracks into trips by inactivity gap, and aggregate the trips."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, min_by, when

from kerbflow.analytics.tracks import (
    TRIP_GAP,
    hop_km,
    is_jump,
    gap_exceeds,
    get_track_points,
)
from kerbflow.functions import geo
from kerbflow.functions.clock import is_rush_hour, seconds_between
from kerbflow.functions.values import null_if_implausible
from kerbflow.operators.quantiles import exact_percentile
from kerbflow.operators.sequences import device_slices, number_runs
from kerbflow.scratch import materialize

TRIP = ["device_id", "trip_no"]

ZONES_PER_DEGREE = 20


def sessionize_trips(
    vehicle: DataFrame, *columns: str, gap: timedelta = TRIP_GAP
) -> DataFrame:
    """Return track points with their ``trip_no``, their ``row_no`` in the track and the ``previous`` point."""
    points = number_runs(
        get_track_points(vehicle, *columns), gap_exceeds(gap), device_slices(vehicle)
    )
    return points.withColumn("trip_no", col("run_no").cast("int")).drop("run_no")


def trip_endpoint(endpoint: str) -> geo.Position:
    """Return the ``"start"`` or ``"end"`` position of a trip summary."""
    return geo.Position(col(f"{endpoint}_latitude"), col(f"{endpoint}_longitude"))


def trip_summaries(vehicle: DataFrame, gap: timedelta = TRIP_GAP) -> DataFrame:
    """Compute each trip's endpoints, duration, maximum speed and distance. Distance excludes position jumps."""
    segment_km = when(~gap_exceeds(gap) & ~is_jump(), hop_km()).otherwise(0.0)
    return (
        sessionize_trips(vehicle, "speed", gap=gap)
        .groupBy(*TRIP)
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            min_by("latitude", "event_time").alias("start_latitude"),
            min_by("longitude", "event_time").alias("start_longitude"),
            max_by("latitude", "event_time").alias("end_latitude"),
            max_by("longitude", "event_time").alias("end_longitude"),
            count("*").alias("points"),
            seconds_between(F.min("event_time"), F.max("event_time")).alias(
                "duration_seconds"
            ),
            F.sum(segment_km).alias("distance_km"),
            F.max(null_if_implausible("speed")).alias("max_speed"),
        )
    )


def origin_destination_flows(
    trips: DataFrame, zones_per_degree: int = ZONES_PER_DEGREE
) -> DataFrame:
    """Compute trip count, device count and median duration by origin zone, destination zone and rush-hour flag."""
    keys = ["from_y", "from_x", "to_y", "to_x", "rush_hour"]
    zoned_trips = trips.filter(col("points") > 1).select(
        *geo.map_cell(trip_endpoint("start"), zones_per_degree, "from"),
        *geo.map_cell(trip_endpoint("end"), zones_per_degree, "to"),
        is_rush_hour("start_time").alias("rush_hour"),
        "device_id",
        "duration_seconds",
    )
    zoned_trips = materialize(zoned_trips, "journeys")
    counts = zoned_trips.groupBy(*keys).agg(
        count("*").alias("trips"), count_distinct("device_id").alias("devices")
    )
    return counts.join(
        exact_percentile(zoned_trips, keys, "duration_seconds", 0.5, "median_seconds"),
        keys,
    )
