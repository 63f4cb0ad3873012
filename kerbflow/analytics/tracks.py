"""Track analytics over each device's time-ordered positions and speeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from kerbflow.functions import geo
from kerbflow.functions.clock import (
    MINUTE,
    duration_exceeds,
    seconds_between,
    slot_number,
    slot_start,
)
from kerbflow.functions.values import (
    PLAUSIBLE_RANGES,
    STOPPED_SPEED_THRESHOLD,
    is_plausible,
)
from kerbflow.operators.dedupe import deduplicate_by_tick, filter_not_null
from kerbflow.operators.sequences import device_slices, number_runs, with_previous
from kerbflow.operators.telemetry import parse_valid_locations, parse_location
from kerbflow.schemas import TICK_COLUMNS

# A gap between consecutive points longer than this ends a trip.
TRIP_GAP = 10 * MINUTE


def get_track_points(vehicle: DataFrame, *columns: str) -> DataFrame:
    """Return valid positions and the extra ``columns``, deduplicated by device and event time."""
    records = filter_not_null(vehicle, *TICK_COLUMNS).select(
        *TICK_COLUMNS, "seq", "location", *columns
    )
    return deduplicate_by_tick(
        parse_valid_locations(records), "latitude", "longitude", *columns
    )


def get_track_points_with_speed(vehicle: DataFrame, *columns: str) -> DataFrame:
    """Return the track points that have a plausible speed."""
    return get_track_points(vehicle, "speed", *columns).filter(is_plausible("speed"))


def get_speed_series(vehicle: DataFrame, *columns: str) -> DataFrame:
    """Return plausible speeds, deduplicated by device and event time, regardless of position validity."""
    return deduplicate_by_tick(vehicle.filter(is_plausible("speed")), "speed", *columns)


def gap_exceeds(max_gap: timedelta) -> Column:
    """Check whether a row's event time is more than ``max_gap`` after that of the ``previous`` row."""
    return duration_exceeds("previous.event_time", "event_time", max_gap)


def hop_km() -> Column:
    """Return the distance in km from the ``previous`` point."""
    return geo.distance_m(geo.position("previous"), geo.position()) / 1000


def hop_speed() -> Column:
    """Return the speed in km/h implied by the distance and time since the ``previous`` point."""
    return hop_km() / (seconds_between("previous.event_time", "event_time") / 3600)


def is_jump() -> Column:
    """Check whether a position change is too large to be GPS noise and too fast for a road vehicle."""
    return (hop_km() > 1) & (hop_speed() > PLAUSIBLE_RANGES["speed"][1])


def position_jumps(vehicle: DataFrame) -> DataFrame:
    """Find implausible position jumps. A single outlier usually produces two: one to it and one back."""
    return (
        with_previous(get_track_points(vehicle), device_slices(vehicle))
        .filter(is_jump())
        .select(
            *TICK_COLUMNS,
            col("previous.event_time").alias("previous_time"),
            "latitude",
            "longitude",
            hop_km().alias("distance_km"),
            hop_speed().alias("implied_speed"),
        )
    )


def destination_arrivals(
    vehicle: DataFrame, corner: tuple[float, float] = geo.DESTINATION
) -> DataFrame:
    """Find each device's first arrival, with point counts before arrival and inside the destination.

    Each time slice is aggregated independently. The point counts of all earlier slices are then added to
    the first slice that contains an arrival.
    """
    in_destination = geo.is_at_destination(geo.position(), corner)
    slice_key = ["time_slice", "device_id"]
    arrival_time = F.min(when(in_destination, col("event_time"))).over(
        Window.partitionBy(*slice_key)
    )
    is_arrival = col("event_time") == col("arrived_at")
    per_slice = (
        get_track_points(vehicle)
        .withColumn("time_slice", device_slices(vehicle).start())
        .withColumn("arrived_at", arrival_time)
        .groupBy(*slice_key, "arrived_at")
        .agg(
            *(
                F.min(when(is_arrival, col(name))).alias(name)
                for name in ("latitude", "longitude")
            ),
            count_if(col("event_time") < col("arrived_at")).alias("points_before"),
            count_if(in_destination).alias("points_inside"),
            count("*").alias("points"),
        )
    )
    preceding_points = F.sum("points").over(
        Window.partitionBy("device_id").orderBy("time_slice")
    ) - col("points")
    first_arrival = min_by(
        struct("arrived_at", "latitude", "longitude", "points_before"), "arrived_at"
    )
    per_device = (
        per_slice.withColumn("points_before", col("points_before") + preceding_points)
        .groupBy("device_id")
        .agg(
            first_arrival.alias("arrival"),
            F.sum("points_inside").alias("points_inside"),
        )
    )
    return filter_not_null(per_device, "arrival").select(
        "device_id", "arrival.*", "points_inside"
    )


def stop_episodes(
    vehicle: DataFrame,
    max_gap: timedelta = 3 * MINUTE,
    min_duration: timedelta = 3 * MINUTE,
) -> DataFrame:
    """Find continuous stationary periods, each located at its first valid position."""
    is_stopped = col("speed") < STOPPED_SPEED_THRESHOLD
    # Only stopped records need a location, so null out the others to reduce shuffle size.
    parsed = parse_location(
        vehicle.withColumn("location", when(is_stopped, col("location")))
    )
    is_new_run = (
        is_stopped != (col("previous.speed") < STOPPED_SPEED_THRESHOLD)
    ) | gap_exceeds(max_gap)
    readings = number_runs(
        get_speed_series(parsed, "latitude", "longitude"),
        is_new_run,
        device_slices(vehicle),
    )

    valid_fix_time = when(geo.is_valid_fix(geo.position()), col("event_time"))
    stops = (
        readings.filter(is_stopped)
        .groupBy("device_id", "run_no")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("readings"),
            seconds_between(F.min("event_time"), F.max("event_time")).alias(
                "duration_seconds"
            ),
            min_by("latitude", valid_fix_time).alias("latitude"),
            min_by("longitude", valid_fix_time).alias("longitude"),
        )
    )
    return stops.filter(col("duration_seconds") >= min_duration.total_seconds()).drop(
        "run_no"
    )


def resample(
    vehicle: DataFrame, step: timedelta = MINUTE, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Resample positions at each multiple of ``step``, interpolating only across gaps of up to ``max_gap``."""
    # Each point generates the steps in the interval (previous.event_time, event_time].
    instant_before = timestamp_micros(unix_micros("event_time") - 1)
    lower_bound = when(~gap_exceeds(max_gap), col("previous.event_time")).otherwise(
        instant_before
    )
    first_step = slot_number(lower_bound, step) + 1
    last_step = slot_number("event_time", step)
    steps = (
        with_previous(get_track_points(vehicle), device_slices(vehicle))
        .withColumn(
            "step_no",
            explode(when(first_step <= last_step, sequence(first_step, last_step))),
        )
        .withColumn("minute_start", slot_start(col("step_no"), step))
    )
    is_interpolated = col("minute_start") != col("event_time")
    gap_seconds = seconds_between("previous.event_time", "event_time")
    fraction = seconds_between("previous.event_time", "minute_start") / gap_seconds
    latitude, longitude = (
        when(is_interpolated, start + fraction * (end - start)).otherwise(end)
        for start, end in zip(geo.position("previous"), geo.position())
    )
    return steps.select(
        "device_id",
        "minute_start",
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        is_interpolated.alias("interpolated"),
    )
