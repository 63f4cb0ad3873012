"""Enrich vehicle records with the other streams using exact-time, interval, window and as-of joins.

:func:`join_within_tolerance`, :func:`within_window` and :func:`enrich_keeping_unmatched` also accept watermarked
streams, where ``lanes`` salts skewed join keys; see :class:`kerbflow.operators.skew.Lanes`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, greatest

from kerbflow.functions.clock import MINUTE, utc_date
from kerbflow.functions.values import null_if_implausible
from kerbflow.operators.asof import enrich_latest
from kerbflow.operators.dedupe import align_ticks, filter_not_null
from kerbflow.operators.frames import union_datasets
from kerbflow.operators.joins import (
    EMERGENCY_COLUMNS,
    WEATHER_COLUMNS,
    emergency_columns,
    enrich_interval,
    enrich_window,
    join_on_time,
    project_enriched,
)
from kerbflow.operators.skew import NO_SALTING, Lanes
from kerbflow.operators.telemetry import ACTIVE, parse_location
from kerbflow.schemas import TICK_COLUMNS

TOLERANCE = 2 * MINUTE
WINDOW_SIZE = 2 * MINUTE
MAX_READING_AGE = 10 * MINUTE

_JOIN_KEYS = ["device_id"]
_SOURCE_SEQ_COLUMNS = ("vehicle_seq", "weather_seq", "emergency_seq")
_READING_COLUMNS = ("speed", *WEATHER_COLUMNS, *EMERGENCY_COLUMNS.values())


def exact_with_arrival(
    vehicle: DataFrame, weather: DataFrame, emergency: DataFrame
) -> DataFrame:
    """Join the three streams on device and event time, setting ``received_at`` to the latest arrival time."""
    joined = join_on_time(
        parse_location(vehicle),
        weather.select(
            *TICK_COLUMNS, *WEATHER_COLUMNS, col("received_at").alias("weather_arrival")
        ),
        emergency.select(
            *TICK_COLUMNS,
            *EMERGENCY_COLUMNS,
            col("received_at").alias("emergency_arrival"),
        ),
        by=_JOIN_KEYS,
    )
    latest_arrival = greatest("received_at", "weather_arrival", "emergency_arrival")
    return project_enriched(
        joined.withColumn("received_at", latest_arrival), "received_at"
    )


def compute_daily_metrics(enriched: DataFrame) -> DataFrame:
    """Compute row, device and active emergency counts, mean speed and latest event time for each event date."""
    return enriched.groupBy(utc_date("event_time").alias("event_date")).agg(
        count("*").alias("row_count"),
        count_distinct("device_id").alias("devices"),
        avg(null_if_implausible("speed")).alias("mean_speed"),
        count_if(col("emergency_status") == ACTIVE).alias("active_rows"),
        F.max("event_time").alias("last_time"),
    )


def join_within_tolerance(
    vehicle: DataFrame,
    weather: DataFrame,
    lookback: timedelta = TOLERANCE,
    lookahead: timedelta = TOLERANCE,
    lanes: Lanes = NO_SALTING,
) -> DataFrame:
    """Join each vehicle record to its device's weather readings from ``lookback`` before to ``lookahead`` after it."""
    joined = enrich_interval(
        _select_vehicle_columns(vehicle),
        _select_weather_columns(weather),
        _JOIN_KEYS,
        lookback,
        lookahead,
        lanes,
    )
    weather_time = col("other_time").alias("weather_time")
    return joined.select(
        "vehicle_seq",
        "weather_seq",
        *TICK_COLUMNS,
        "speed",
        weather_time,
        *WEATHER_COLUMNS,
    )


def within_window(
    vehicle: DataFrame,
    weather: DataFrame,
    emergency: DataFrame,
    size: timedelta = WINDOW_SIZE,
    lanes: Lanes = NO_SALTING,
) -> DataFrame:
    """Join vehicle, weather and emergency records on device and tumbling window, returning every combination."""
    joined = enrich_window(
        _select_vehicle_columns(vehicle),
        [_select_weather_columns(weather), _select_emergency_columns(emergency)],
        _JOIN_KEYS,
        size,
        lanes,
    )
    return joined.select(
        *_SOURCE_SEQ_COLUMNS,
        "device_id",
        "window_start",
        "event_time",
        *_READING_COLUMNS,
    )


def enrich_keeping_unmatched(
    vehicle: DataFrame,
    weather: DataFrame,
    emergency: DataFrame,
    lanes: Lanes = NO_SALTING,
) -> DataFrame:
    """Left join vehicle records to weather and emergency on device and event time, with nulls where unmatched."""
    joined = join_on_time(
        _select_vehicle_columns(vehicle),
        _select_weather_columns(weather),
        _select_emergency_columns(emergency),
        by=_JOIN_KEYS,
        how="left",
        lanes=lanes,
    )
    return joined.select(*_SOURCE_SEQ_COLUMNS, *TICK_COLUMNS, *_READING_COLUMNS)


def with_latest_readings(
    vehicle: DataFrame,
    weather: DataFrame,
    emergency: DataFrame,
    max_age: timedelta | None = MAX_READING_AGE,
) -> DataFrame:
    """Enrich each vehicle record with its device's latest weather and emergency records using an as-of join."""
    readings = {
        "weather": weather.select(*TICK_COLUMNS, "seq", *WEATHER_COLUMNS),
        "emergency": emergency.select(*TICK_COLUMNS, "seq", *EMERGENCY_COLUMNS),
    }
    records = vehicle.select("seq", *TICK_COLUMNS, "speed")
    return enrich_latest(records, readings, tolerance=max_age).select(
        *records.columns,
        col("weather.reading_time").alias("weather_time"),
        *(f"weather.{name}" for name in WEATHER_COLUMNS),
        col("emergency.reading_time").alias("emergency_time"),
        *emergency_columns("emergency"),
    )


def build_wide_ticks(
    vehicle: DataFrame,
    gps: DataFrame,
    traffic: DataFrame,
    weather: DataFrame,
    emergency: DataFrame,
) -> DataFrame:
    """Build one wide row per vehicle tick with columns from the other four streams, null where unmatched."""
    common_columns = [*TICK_COLUMNS, "seq"]
    streams = {
        "vehicle": parse_location(vehicle.select(*common_columns, "location", "speed")),
        "gps": gps.select(*common_columns, "speed", "vehicle_type"),
        "traffic": traffic.select(*common_columns, "camera_id"),
        "weather": weather.select(
            *common_columns, *WEATHER_COLUMNS, "air_quality_index"
        ),
        "emergency": emergency.select(*common_columns, *EMERGENCY_COLUMNS),
    }
    return filter_not_null(align_ticks(streams), "vehicle").select(
        *TICK_COLUMNS,
        *(f"vehicle.{name}" for name in ("latitude", "longitude", "speed")),
        col("gps.speed").alias("gps_speed"),
        "gps.vehicle_type",
        "traffic.camera_id",
        *(f"weather.{name}" for name in (*WEATHER_COLUMNS, "air_quality_index")),
        *emergency_columns("emergency"),
        sum(col(name).isNotNull().cast("int") for name in streams).alias("streams"),
    )


def audit_join_loss(
    vehicle: DataFrame, weather: DataFrame, emergency: DataFrame
) -> DataFrame:
    """For each device, count the exact-time join's output rows and the vehicle records it drops, by reason.

    The metrics are derived from each stream's record count per tick, without running the join.
    """
    streams = {
        "vehicle": vehicle,
        "weather": filter_not_null(weather, *TICK_COLUMNS),
        "emergency": filter_not_null(emergency, *TICK_COLUMNS),
    }
    tick_counts = (
        union_datasets(streams, *TICK_COLUMNS)
        .groupBy(*TICK_COLUMNS)
        .agg(*(count_if(col("dataset") == name).alias(name) for name in streams))
        .filter(col("vehicle") > 0)
    )
    has_join_key = col("device_id").isNotNull() & col("event_time").isNotNull()
    has_weather = col("weather") > 0
    has_emergency = col("emergency") > 0
    outcomes = {
        "unkeyed": ~has_join_key,
        "no_weather": ~has_weather & has_emergency,
        "no_emergency": has_weather & ~has_emergency,
        "no_partner": has_join_key & ~has_weather & ~has_emergency,
        "matched": has_weather & has_emergency,
    }
    return tick_counts.groupBy("device_id").agg(
        F.sum("vehicle").alias("vehicle_rows"),
        *(
            F.sum(col("vehicle") * condition.cast("int")).alias(name)
            for name, condition in outcomes.items()
        ),
        F.sum(col("vehicle") * col("weather") * col("emergency")).alias(
            "enriched_rows"
        ),
    )


def _select_vehicle_columns(records: DataFrame) -> DataFrame:
    return records.select(col("seq").alias("vehicle_seq"), *TICK_COLUMNS, "speed")


def _select_weather_columns(records: DataFrame) -> DataFrame:
    return records.select(
        col("seq").alias("weather_seq"), *TICK_COLUMNS, *WEATHER_COLUMNS
    )


def _select_emergency_columns(records: DataFrame) -> DataFrame:
    return records.select(
        col("seq").alias("emergency_seq"), *TICK_COLUMNS, *emergency_columns()
    )
