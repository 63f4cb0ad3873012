"""Aggregation, imputation and bias estimation for the fleet's weather sensor readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    median,
    min_by,
    struct,
    try_divide,
    when,
)

from kerbflow.analytics.tracks import get_track_points
from kerbflow.functions import geo
from kerbflow.functions.clock import HOUR, MINUTE, floor_time, slot_number
from kerbflow.functions.values import (
    normalize_category,
    is_plausible,
    null_if_implausible,
)
from kerbflow.operators.dedupe import (
    deduplicate_by_event_id,
    deduplicate_by_tick,
    filter_not_null,
)
from kerbflow.operators.joins import WEATHER_COLUMNS
from kerbflow.operators.nearest import with_nearest_reading
from kerbflow.operators.quantiles import exact_percentile, sorted_percentile
from kerbflow.operators.telemetry import parse_valid_locations
from kerbflow.schemas import TICK_COLUMNS, TICK_KEY
from kerbflow.scratch import materialize

_CELL_HOUR = [*geo.CELL, "hour_start"]


def build_hourly_grid(weather: DataFrame) -> DataFrame:
    """Aggregate weather by grid cell and hour, ignoring fault codes and breaking condition ties alphabetically."""
    mean_columns = ("temperature", "humidity", "precipitation")
    readings = _select_with_cell_and_hour(
        weather, *mean_columns, "wind_speed", "weather_condition"
    )
    per_condition = readings.groupBy(
        *_CELL_HOUR, normalize_category("weather_condition").alias("condition")
    ).agg(
        count("*").alias("readings"),
        *(
            F.sum(null_if_implausible(name)).alias(f"{name}_sum")
            for name in mean_columns
        ),
        *(
            count(null_if_implausible(name)).alias(f"{name}_count")
            for name in mean_columns
        ),
        F.max(null_if_implausible("wind_speed")).alias("max_wind_speed"),
    )
    mode_sort_key = when(
        col("condition").isNotNull(), struct(-col("readings"), "condition")
    )
    return per_condition.groupBy(*_CELL_HOUR).agg(
        F.sum("readings").alias("readings"),
        *(
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"mean_{name}"
            )
            for name in mean_columns
        ),
        F.max("max_wind_speed").alias("max_wind_speed"),
        min_by("condition", mode_sort_key).alias("main_condition"),
    )


def rolling_air_quality(weather: DataFrame, hours: int = 24) -> DataFrame:
    """Compute air quality per grid cell, hourly and over a rolling window of ``hours``, ignoring empty hours."""
    readings = _select_with_cell_and_hour(weather, "air_quality_index").filter(
        is_plausible("air_quality_index")
    )
    hourly = readings.groupBy(*_CELL_HOUR).agg(
        count("*").alias("readings"),
        avg("air_quality_index").alias("hour_mean"),
        F.max("air_quality_index").alias("hour_peak"),
    )
    rolling_window = (
        Window.partitionBy(*geo.CELL)
        .orderBy("hour_no")
        .rangeBetween(1 - hours, Window.currentRow)
    )
    return hourly.withColumn("hour_no", slot_number("hour_start", HOUR)).select(
        *_CELL_HOUR,
        "readings",
        "hour_mean",
        count("*").over(rolling_window).cast("int").alias("hours_covered"),
        avg("hour_mean").over(rolling_window).alias("day_mean"),
        F.max("hour_peak").over(rolling_window).alias("day_peak"),
    )


def impute_from_nearby_devices(
    vehicle: DataFrame,
    weather: DataFrame,
    radius_m: float = 1000,
    lookback: timedelta = 2 * MINUTE,
) -> DataFrame:
    """Match each track point that has no weather reading to the nearest recent reading from another device."""
    weather = filter_not_null(weather, *TICK_COLUMNS)
    unmatched_points = get_track_points(vehicle).join(
        weather.select(*TICK_KEY).distinct(), TICK_KEY, "left_anti"
    )
    readings = parse_valid_locations(
        weather.select(*TICK_COLUMNS, "seq", "location", *WEATHER_COLUMNS)
    )
    return with_nearest_reading(unmatched_points, readings, radius_m, lookback).select(
        *TICK_COLUMNS,
        col("nearest.reading.seq").alias("weather_seq"),
        col("nearest.reading.device_id").alias("weather_device"),
        *(f"nearest.reading.{name}" for name in WEATHER_COLUMNS),
        "nearest.distance_m",
    )


def estimate_thermometer_bias(
    weather: DataFrame, min_devices: int = 3, bias_threshold: float = 5
) -> DataFrame:
    """Estimate each device's temperature bias as its median deviation from the hourly fleet median.

    Medians are used throughout to keep the result robust to spikes and faulty devices.
    Hours with fewer than ``min_devices`` devices are excluded because they give no reliable baseline.
    """
    readings = deduplicate_by_tick(
        weather.filter(is_plausible("temperature")), "temperature"
    )
    readings = readings.withColumn("hour_no", slot_number("event_time", HOUR))
    device_medians = materialize(
        sorted_percentile(
            readings, ["device_id", "hour_no"], "temperature", 0.5, "own"
        ),
        "device-hours",
    )
    eligible_hours = (
        device_medians.groupBy("hour_no").count().filter(col("count") >= min_devices)
    )
    fleet_medians = exact_percentile(
        device_medians, ["hour_no"], "own", 0.5, "fleet"
    ).join(eligible_hours, "hour_no", "left_semi")

    # Each device has at most one deviation per hour, so groups are small enough for the built-in median.
    deviation = col("own") - col("fleet")
    return (
        device_medians.join(fleet_medians, "hour_no", "left")
        .groupBy("device_id")
        .agg(
            F.sum("row_count").alias("readings"),
            count(deviation).alias("hours_compared"),
            F.round(median(deviation), 6).alias("bias"),
        )
        .withColumn("suspect", coalesce(F.abs("bias") > bias_threshold, lit(False)))
    )


def _select_with_cell_and_hour(weather: DataFrame, *columns: str) -> DataFrame:
    readings = parse_valid_locations(
        filter_not_null(
            deduplicate_by_event_id(weather, "event_time", "location", *columns),
            "event_time",
        )
    )
    return readings.select(
        *geo.map_cell(geo.position()),
        floor_time("event_time", HOUR).alias("hour_start"),
        *columns,
    )
