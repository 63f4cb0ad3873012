"""Roadside camera analytics: traffic volume, snapshot quality and camera-to-camera flows."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    octet_length,
    regexp_extract,
    row_number,
    sha2,
    substr,
    when,
)

from kerbflow.analytics.tracks import gap_exceeds
from kerbflow.functions.clock import (
    MINUTE,
    is_rush_hour,
    seconds_between,
    utc_date,
    utc_hour,
)
from kerbflow.operators.dedupe import deduplicate_by_tick, filter_not_null
from kerbflow.operators.frames import union_all, with_columns_no_pushdown
from kerbflow.operators.pagerank import pagerank
from kerbflow.operators.paths import shortest_paths
from kerbflow.operators.quantiles import exact_percentile
from kerbflow.operators.sequences import device_slices, with_previous
from kerbflow.schemas import TICK_COLUMNS
from kerbflow.scratch import materialize

_CONNECTION = ["from_camera", "to_camera"]

# Matches a base64 image data URI; group 1 captures the header before the payload.
_IMAGE_URI = r"\A(data:image/[a-z]++;base64,)[A-Za-z0-9+/]++={0,2}\z"


def top_cameras_by_day(traffic: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` cameras by distinct device count, along with their peak hour."""
    sightings = (
        filter_not_null(traffic, "camera_id", *TICK_COLUMNS)
        .select("camera_id", *TICK_COLUMNS)
        .distinct()
    )
    hour_bit = call_function("shiftleft", lit(1), utc_hour("event_time"))
    per_device = sightings.groupBy(
        utc_date("event_time").alias("event_date"), "camera_id", "device_id"
    ).agg(count("*").alias("sightings"), bit_or(hour_bit).alias("hours_seen"))
    per_camera = per_device.groupBy("event_date", "camera_id").agg(
        count("*").alias("devices"),
        F.sum("sightings").alias("sightings"),
        array(*(F.sum(bit_get("hours_seen", lit(hour))) for hour in range(24))).alias(
            "by_hour"
        ),
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("devices"), desc("sightings"), "camera_id"
    )
    peak_hour = array_position("by_hour", array_max("by_hour")) - 1
    return per_camera.select(
        "event_date",
        row_number().over(rank_window).alias("day_rank"),
        "camera_id",
        "devices",
        "sightings",
        peak_hour.cast("int").alias("peak_hour"),
    ).filter(col("day_rank") <= top_n)


def audit_snapshots(traffic: DataFrame) -> DataFrame:
    """Compute snapshot validity, size and duplicate metrics for each camera.

    Each full snapshot is validated and hashed map-side, so its digest is shuffled instead of the payload.
    """
    records = filter_not_null(traffic, "camera_id")
    records = with_columns_no_pushdown(
        records, {"header": regexp_extract("snapshot", _IMAGE_URI, 1)}
    )
    header_length = octet_length("header")
    payload_length = octet_length("snapshot") - header_length
    padding = col("snapshot").endswith("=").cast("int") + col("snapshot").endswith(
        "=="
    ).cast("int")
    is_well_formed = (header_length > 0) & (payload_length % 4 == 0)
    digests = records.select(
        "camera_id",
        "id",
        *TICK_COLUMNS,
        "location",
        "header",
        sha2(substr(col("snapshot").cast("binary"), header_length + 1), 256).alias(
            "digest"
        ),
        coalesce(col("snapshot") == "", lit(True)).alias("missing"),
        when(is_well_formed, (payload_length / 4).cast("bigint") * 3 - padding).alias(
            "image_bytes"
        ),
    )
    digest_counts = (
        digests.distinct()
        .groupBy("camera_id", "digest", "missing", "image_bytes")
        .count()
    )

    occurrences = col("count")
    is_image = col("image_bytes").isNotNull()
    image_bytes = coalesce("image_bytes", lit(0))
    return digest_counts.groupBy("camera_id").agg(
        F.sum(occurrences).alias("records"),
        F.sum(occurrences * col("missing").cast("int")).alias("missing"),
        F.sum(occurrences * is_image.cast("int")).alias("well_formed"),
        F.sum(occurrences * (~is_image & ~col("missing")).cast("int")).alias(
            "malformed"
        ),
        F.sum(occurrences * image_bytes).alias("image_bytes"),
        F.max(image_bytes).alias("largest_bytes"),
        count_if(is_image).alias("distinct_images"),
        F.max(occurrences * is_image.cast("int")).alias("most_repeats"),
    )


def build_camera_legs(
    traffic: DataFrame, max_duration: timedelta = 30 * MINUTE
) -> DataFrame:
    """Build legs from a device's consecutive sightings at different cameras, at most ``max_duration`` apart."""
    sightings = with_previous(
        deduplicate_by_tick(filter_not_null(traffic, "camera_id"), "camera_id"),
        device_slices(traffic),
    )
    camera_changed = col("camera_id") != col("previous.camera_id")
    return sightings.filter(camera_changed & ~gap_exceeds(max_duration)).select(
        "device_id",
        col("previous.camera_id").alias("from_camera"),
        col("camera_id").alias("to_camera"),
        is_rush_hour("previous.event_time").alias("rush_hour"),
        seconds_between("previous.event_time", "event_time").alias("seconds"),
    )


def compute_travel_times(legs: DataFrame) -> DataFrame:
    """Compute travel time statistics for each camera pair, split by rush hour and off-peak."""
    legs = materialize(legs, "legs")
    keys = [*_CONNECTION, "rush_hour"]
    stats = legs.groupBy(*keys).agg(
        count("*").alias("legs"),
        count_distinct("device_id").alias("devices"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    return stats.join(
        exact_percentile(legs, keys, "seconds", 0.5, "median_seconds"), keys
    ).select(*keys, "legs", "devices", "min_seconds", "median_seconds", "max_seconds")


def compute_camera_pagerank(legs: DataFrame) -> DataFrame:
    """Compute each camera's PageRank centrality in the traffic graph, with edges weighted by leg count."""
    edges = materialize(
        legs.groupBy(*_CONNECTION).count().toDF("source", "target", "weight"),
        "camera-flows",
    )
    node_metrics = union_all(
        [
            pagerank(edges),
            edges.select(col("target").alias("node"), col("weight").alias("legs_in")),
            edges.select(col("source").alias("node"), col("weight").alias("legs_out")),
        ]
    )
    return node_metrics.groupBy(col("node").alias("camera_id")).agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("legs_in", "legs_out", "score")
        )
    )


def find_fastest_paths(legs: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times between cameras, with edges weighted by median leg duration."""
    direct_times = materialize(
        exact_percentile(legs, _CONNECTION, "seconds", 0.5, "direct_seconds"),
        "camera-times",
    )
    fastest_times = shortest_paths(direct_times.toDF("source", "target", "cost")).toDF(
        *_CONNECTION, "fastest_seconds"
    )
    return fastest_times.join(direct_times, _CONNECTION, "left")
