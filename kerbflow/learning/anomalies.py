"""Multivariate anomaly detection on each tick's speed, movement and weather features.

The baseline is a multivariate Gaussian, fitted without extreme outliers so that fault codes cannot inflate its variance.
Each feature is converted to a standardized residual, conditional on the preceding features. The squared residuals sum
to the squared Mahalanobis distance, and the largest identifies the main cause. Missing features are excluded from the
score. Implausible readings, such as a speed of -1 or NaN, are assigned the maximum deviation.
"""

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    cbrt,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    nanvl,
    percentile_approx,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from kerbflow.analytics.tracks import hop_speed, gap_exceeds
from kerbflow.functions.clock import HOUR, MINUTE, slot_number
from kerbflow.functions.values import is_plausible, null_if_implausible
from kerbflow.operators.dedupe import align_ticks, filter_not_null
from kerbflow.operators.frames import with_columns_no_pushdown
from kerbflow.operators.sequences import device_slices, with_previous
from kerbflow.operators.telemetry import parse_location
from kerbflow.schemas import TICK_COLUMNS
from kerbflow.scratch import materialize

_MEASURES = [
    "temperature",
    "humidity",
    "precipitation",
    "wind_speed",
    "air_quality_index",
]
FEATURES = [
    "speed",
    "speed_change",
    "gps_gap",
    "movement_gap",
    "temperature_gap",
    *_MEASURES,
]

# In standard deviations: the cutoff for excluding a value from the fit, and the cap on any scaled value.
_OUTLIER_THRESHOLD = 5.0
_MAX_DEVIATION = 1e6
# Quantiles used to estimate each feature's scale. The outer ones cover rare but normal events, such as
# an abrupt stop or heavy rain, while excluding the roughly 1% of readings that are faulty.
_SCALING_QUANTILES = (0.015, 0.16, 0.5, 0.84, 0.985)
_RIDGE = 0.01


def score_ticks(
    vehicle: DataFrame, gps: DataFrame, weather: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return one row per vehicle tick, with its ``anomaly_score`` and ``main_cause``.

    For non-anomalous ticks the score is approximately standard normal, regardless of ``features_used``.
    """
    ticks = materialize(build_tick_features(vehicle, gps, weather), "tick-features")
    scaled = _robust_scale(ticks)
    residuals = _whiten_features(
        scaled, np.linalg.cholesky(_estimate_inlier_covariance(scaled))
    )

    feature_count = sum(col(name).isNotNull().cast("int") for name in FEATURES)
    mean_square = try_divide(
        sum(coalesce(col(name) ** 2, lit(0.0)) for name in FEATURES), feature_count
    )
    # The Wilson-Hilferty transformation makes chi-squared values with different degrees of freedom comparable.
    variance = try_divide(lit(2 / 9), feature_count)
    score = (cbrt(mean_square) - 1 + variance) / sqrt(variance)
    top_feature = greatest(*map(_cause_sort_key, FEATURES))
    return residuals.select(
        *TICK_COLUMNS,
        feature_count.alias("features_used"),
        coalesce(score, lit(0.0)).alias("anomaly_score"),
        when(feature_count > 0, top_feature["name"]).alias("main_cause"),
    ).withColumn("is_anomaly", col("anomaly_score") > threshold)


def build_tick_features(
    vehicle: DataFrame, gps: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build features per vehicle tick: readings and their deltas from other sensors, the previous tick and the fleet."""
    sources = {
        "vehicle": parse_location(
            vehicle.select(*TICK_COLUMNS, "seq", "speed", "location")
        ),
        "gps": gps.select(*TICK_COLUMNS, "seq", "speed"),
        "weather": weather.select(*TICK_COLUMNS, "seq", *_MEASURES),
    }
    ticks = filter_not_null(align_ticks(sources), "vehicle").select(
        *TICK_COLUMNS, "vehicle.*", "gps", *(f"weather.{name}" for name in _MEASURES)
    )
    previous_speed = when(
        ~gap_exceeds(3 * MINUTE), null_if_implausible("previous.speed")
    )
    feature_exprs = {
        **{
            name: _infinite_if_faulty(name, col(name)) for name in ("speed", *_MEASURES)
        },
        "speed_change": null_if_implausible("speed") - previous_speed,
        "gps_gap": _infinite_if_faulty(
            "gps.speed", col("gps.speed") - null_if_implausible("speed")
        ),
        "movement_gap": hop_speed()
        - (null_if_implausible("speed") + previous_speed) / 2,
        "temperature_gap": null_if_implausible("temperature")
        - col("fleet_temperature"),
    }
    lagged = with_previous(ticks, device_slices(vehicle)).withColumn(
        "hour_no", slot_number("event_time", HOUR)
    )
    features = lagged.join(
        _hourly_fleet_temperature(weather), "hour_no", "left"
    ).withColumns(feature_exprs)
    return features.select(
        *TICK_COLUMNS,
        *(nanvl(col(name).cast("double"), lit(None)).alias(name) for name in FEATURES),
    )


def _cause_sort_key(name: str) -> Column:
    """Build a sort key from a feature's absolute residual. Ties between fault codes go to the earliest feature."""
    magnitude = _clip(F.abs(name), _MAX_DEVIATION / 1000)
    return struct(
        magnitude.alias("size"),
        lit(-FEATURES.index(name)).alias("rank"),
        lit(name).alias("name"),
    )


def _infinite_if_faulty(column: str, feature: Column) -> Column:
    return when(~is_plausible(column), math.inf).otherwise(feature)


def _hourly_fleet_temperature(weather: DataFrame, min_devices: int = 3) -> DataFrame:
    """Compute the hourly median of per-device mean temperatures, or null with fewer than ``min_devices`` devices."""
    readings = filter_not_null(weather, *TICK_COLUMNS).filter(
        is_plausible("temperature")
    )
    per_device = readings.groupBy(
        slot_number("event_time", HOUR).alias("hour_no"), "device_id"
    ).agg(avg("temperature").alias("temperature"))
    median = when(count("*") >= min_devices, percentile_approx("temperature", 0.5))
    return per_device.groupBy("hour_no").agg(median.alias("fleet_temperature"))


def _robust_scale(ticks: DataFrame) -> DataFrame:
    """Centre each feature on its median and divide by a scale that is robust to outliers and heavy tails.

    The scale is the standard deviation of the narrowest normal distribution that covers all the scaling quantiles.
    """
    finite_columns = (when(F.abs(name) < math.inf, col(name)) for name in FEATURES)
    percentiles = ticks.agg(
        *(
            percentile_approx(column, _SCALING_QUANTILES, 1000)
            for column in finite_columns
        )
    ).first()
    scaled = {}
    for name, quantile_values in zip(FEATURES, percentiles):
        quantiles = dict(zip(_SCALING_QUANTILES, quantile_values or ()))
        median = quantiles.pop(0.5, 0.0)
        scale = max(
            (
                (value - median) / NormalDist().inv_cdf(prob)
                for prob, value in quantiles.items()
            ),
            default=0,
        )
        scaled[name] = _clip((col(name) - median) / (scale or 1.0), _MAX_DEVIATION)
    return ticks.withColumns(scaled)


def _estimate_inlier_covariance(scaled: DataFrame) -> np.ndarray:
    """Estimate the covariance from the inliers' second moments, adjusted for each feature's missing values."""
    inliers = scaled.select(
        *(
            when(F.abs(name) <= _OUTLIER_THRESHOLD, col(name)).alias(name)
            for name in FEATURES
        )
    )
    lower_indices = np.tril_indices(len(FEATURES))
    products = array(
        *(
            F.sum(col(FEATURES[row]) * col(FEATURES[column]))
            for row, column in zip(*lower_indices)
        )
    )
    sums, counts = inliers.agg(products, array(*map(count, FEATURES))).first()

    moments = np.zeros((len(FEATURES),) * 2)
    moments[lower_indices] = moments.T[lower_indices] = [total or 0.0 for total in sums]
    sqrt_counts = np.sqrt(np.maximum(counts, 1))
    covariance = moments / np.outer(sqrt_counts, sqrt_counts)
    # Constant features get unit variance, as they have no scale to measure a deviation against.
    return covariance + np.diag(np.where(covariance.diagonal() > 0, _RIDGE, 1.0))


def _whiten_features(scaled: DataFrame, cholesky: np.ndarray) -> DataFrame:
    """Replace each feature with its standardized residual, conditional on the preceding features."""
    clipped_residuals = []
    for name, weights in zip(FEATURES, cholesky.tolist()):
        expected = sum(
            weight * clipped for weight, clipped in zip(weights, clipped_residuals)
        )
        residual = (col(name) - expected) / weights[len(clipped_residuals)]
        # Clip so that one faulty sensor does not inflate the residuals of healthy sensors.
        clipped = coalesce(_clip(residual, _OUTLIER_THRESHOLD), lit(0.0))
        scaled = with_columns_no_pushdown(
            scaled, {name: residual, f"{name}_influence": clipped}
        )
        clipped_residuals.append(col(f"{name}_influence"))
    return scaled


def _clip(value: Column, bound: float) -> Column:
    return signum(value) * least(F.abs(value), lit(bound))
