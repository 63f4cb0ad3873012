"""Cluster devices into driving styles using k-means on speed features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    desc,
    lit,
    stddev_pop,
)

from kerbflow.analytics.tracks import get_speed_series
from kerbflow.functions.values import STOPPED_SPEED_THRESHOLD
from kerbflow.operators.kmeans import Centre, fit_centres, with_nearest_centre
from kerbflow.scratch import materialize

_FEATURES = ["mean_speed", "speed_spread", "stopped_share"]
_SCALED = [f"scaled_{name}" for name in _FEATURES]

# A standard deviation below this is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-9


def cluster_driving_styles(
    vehicle: DataFrame, num_styles: int = 4, min_readings: int = 20, iterations: int = 8
) -> DataFrame:
    """Return the three features and ``style_no`` (1 is slowest) of each device with at least ``min_readings``."""
    devices = (
        get_speed_series(vehicle)
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            avg("speed").alias("mean_speed"),
            stddev_pop("speed").alias("speed_spread"),
            avg((col("speed") < STOPPED_SPEED_THRESHOLD).cast("double")).alias(
                "stopped_share"
            ),
        )
    )
    devices = materialize(
        devices.filter(col("readings") >= min_readings).drop("readings"),
        "driving-features",
    )
    scaled = _standardize(devices)
    centroids = fit_centres(
        scaled, _SCALED, _init_centroids(scaled, num_styles), iterations
    )

    assigned = with_nearest_centre(scaled, _SCALED, centroids)
    clusters = (
        assigned.groupBy("centre_no")
        .agg(avg("mean_speed").alias("speed"))
        .orderBy("speed", "centre_no")
    )
    ids_by_speed = lit(
        [cluster.centre_no for cluster in clusters.take(num_styles)]
    ).cast("array<int>")
    style_no = array_position(ids_by_speed, col("centre_no")).cast("int")
    return assigned.select(*devices.columns, style_no.alias("style_no"))


def _standardize(devices: DataFrame) -> DataFrame:
    stats = devices.agg(
        *(array(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    return devices.withColumns(
        {
            scaled_name: (
                (col(name) - mean) / stddev if (stddev or 0) > _MIN_STDDEV else lit(0.0)
            )
            for name, scaled_name, (mean, stddev) in zip(_FEATURES, _SCALED, stats)
        }
    )


def _init_centroids(scaled: DataFrame, k: int) -> list[Centre]:
    """Return deterministic initial centroids: the means of up to ``k`` octants that explain the most variance."""
    octants = scaled.groupBy(*(col(name) > 0 for name in _SCALED)).agg(
        array(*map(avg, _SCALED)).alias("mean"),
        (count("*") * sum(avg(name) ** 2 for name in _SCALED)).alias("variance"),
    )
    return [
        tuple(octant.mean)
        for octant in octants.orderBy(desc("variance"), "mean").take(k)
    ]
