"""Track simplification using time-aware Douglas-Peucker (Meratnia and de By, 2004)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    rint,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from kerbflow.analytics.trips import TRIP, sessionize_trips
from kerbflow.functions import geo
from kerbflow.functions.geo import EARTH_RADIUS_M
from kerbflow.operators.frames import union_all
from kerbflow.scratch import materialize

# A segment's ID is the timestamp of the split point it starts at. A trip's first segment uses a sentinel ID.
_SEGMENT_KEY = [*TRIP, "stretch"]
_INITIAL_SEGMENT_ID = -(2**63)
# Errors are quantized so that floating-point differences between the JVM and NumPy cannot change the split points.
_STEPS_PER_METRE = 10**6


def simplify_tracks(
    vehicle: DataFrame, tolerance_m: float = 100, stretch_points: int = 500_000
) -> DataFrame:
    """Return the track points from which all others can be interpolated in time to within ``tolerance_m``.

    Tasks simplify segments of at most ``stretch_points`` points. Longer trips are first split in Spark at the
    same points that a task would choose, so the result does not depend on that setting.
    """
    point = struct(
        unix_micros("event_time").alias("instant"), "latitude", "longitude"
    ).alias("point")
    trips = sessionize_trips(vehicle).select(
        *TRIP, lit(_INITIAL_SEGMENT_ID).alias("stretch"), point
    )
    segmented_points = _split_long_segments(trips, tolerance_m, stretch_points)
    segments = segmented_points.groupBy(*_SEGMENT_KEY).agg(
        sort_array(collect_list("point")).alias("points")
    )

    @arrow_udf("array<struct<instant: bigint, latitude: double, longitude: double>>")
    def simplify_segments(batch: pa.Array) -> pa.Array:
        points = batch.flatten()
        offsets = np.cumsum([0, *batch.value_lengths().to_numpy()])
        keep_idx = _douglas_peucker(
            offsets, *(field.to_numpy() for field in points.flatten()), tolerance_m
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(keep_idx, offsets), points.take(keep_idx)
        )

    # Deduplicate the split points chosen in Spark, which appear in both adjacent segments.
    simplified = segments.select(
        *_SEGMENT_KEY, inline(simplify_segments("points"))
    ).filter(col("instant") != col("stretch"))
    return simplified.select(
        "device_id",
        timestamp_micros("instant").alias("event_time"),
        "trip_no",
        *geo.position(),
    )


def _split_long_segments(
    points: DataFrame, tolerance_m: float, max_points: int
) -> DataFrame:
    """Split segments at their maximum-error point until each fits in ``max_points`` or reduces to its endpoints."""
    timestamp = col("point.instant")
    split_time = -col("worst.earliness")
    fraction = (timestamp - col("start.instant")) / (
        col("end.instant") - col("start.instant")
    )
    interpolated = geo.Position(
        *(
            start + fraction * (end - start)
            for start, end in zip(*map(geo.position, ("start", "end")))
        )
    )
    error = rint(geo.distance_m(geo.position("point"), interpolated) * _STEPS_PER_METRE)
    exceeds_tolerance = col("worst.error") > tolerance_m * _STEPS_PER_METRE
    segment_ids = array(
        when(timestamp <= split_time, col("stretch")),
        when(timestamp >= split_time, split_time),
    )

    completed = []
    while True:
        points = materialize(points, "stretches")
        segment_stats = points.groupBy(*_SEGMENT_KEY).agg(
            count("*").alias("size"),
            F.min("point").alias("start"),
            F.max("point").alias("end"),
        )
        long_segments = segment_stats.filter(col("size") > max(max_points, 2))
        if long_segments.isEmpty():
            return union_all([*completed, points])
        interior_points = points.join(long_segments, _SEGMENT_KEY).filter(
            (timestamp > col("start.instant")) & (timestamp < col("end.instant"))
        )
        max_error_point = F.max(
            struct(error.alias("error"), (-timestamp).alias("earliness"))
        ).alias("worst")
        long_segments = materialize(
            interior_points.groupBy(*_SEGMENT_KEY, "start", "end").agg(max_error_point),
            "splits",
        )
        completed.append(points.join(long_segments, _SEGMENT_KEY, "anti"))
        completed.append(
            long_segments.filter(~exceeds_tolerance).select(
                *_SEGMENT_KEY, explode(array("start", "end")).alias("point")
            )
        )
        points_to_split = points.join(
            long_segments.filter(exceeds_tolerance), _SEGMENT_KEY
        )
        points = points_to_split.select(
            *TRIP, explode(array_compact(segment_ids)).alias("stretch"), "point"
        )


def _douglas_peucker(
    offsets: np.ndarray,
    timestamp: np.ndarray,
    latitude: np.ndarray,
    longitude: np.ndarray,
    tolerance_m: float,
) -> np.ndarray:
    """Run vectorized Douglas-Peucker on the segments delimited by ``offsets`` and return the indices to keep."""
    keep_mask = np.zeros(len(timestamp), bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    pending_idx = np.flatnonzero(~keep_mask)
    input_segment_no = np.searchsorted(offsets, pending_idx, "right")
    start, end = offsets[input_segment_no - 1], offsets[input_segment_no] - 1

    while len(pending_idx):
        fraction = (timestamp[pending_idx] - timestamp[start]) / (
            timestamp[end] - timestamp[start]
        )
        interpolated = [
            degrees[start] + fraction * (degrees[end] - degrees[start])
            for degrees in (latitude, longitude)
        ]
        error = np.rint(
            _distance_m(latitude[pending_idx], longitude[pending_idx], *interpolated)
            * _STEPS_PER_METRE
        )

        is_segment_start = np.diff(start, prepend=-1) != 0
        segment_starts = np.flatnonzero(is_segment_start)
        segment_idx = np.cumsum(is_segment_start) - 1
        max_error = np.maximum.reduceat(error, segment_starts)[segment_idx]
        split_idx = np.minimum.reduceat(
            np.where(error == max_error, pending_idx, len(keep_mask)), segment_starts
        )[segment_idx]
        exceeds_tolerance = max_error > tolerance_m * _STEPS_PER_METRE
        keep_mask[split_idx[exceeds_tolerance]] = True

        start, end = np.where(pending_idx > split_idx, split_idx, start), np.where(
            pending_idx < split_idx, split_idx, end
        )
        still_pending = exceeds_tolerance & (pending_idx != split_idx)
        pending_idx, start, end = (
            pending_idx[still_pending],
            start[still_pending],
            end[still_pending],
        )
    return np.flatnonzero(keep_mask)


def _distance_m(*degrees: np.ndarray) -> np.ndarray:
    latitude, longitude, other_latitude, other_longitude = map(np.radians, degrees)
    lat_term = np.sin((other_latitude - latitude) / 2) ** 2
    lon_term = np.sin((other_longitude - longitude) / 2) ** 2
    haversine = lat_term + np.cos(latitude) * np.cos(other_latitude) * lon_term
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
