"""Streaming jobs whose state Spark manages and evicts automatically: deduplication, windows and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, session_window, unix_micros
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions import geo
from kerbflow.functions.clock import MINUTE, format_interval
from kerbflow.functions.values import (
    SLOW_SPEED_THRESHOLD,
    is_plausible,
    null_if_implausible,
)
from kerbflow.operators.dedupe import filter_not_null
from kerbflow.operators.skew import SALT_COLUMN
from kerbflow.operators.telemetry import parse_valid_locations
from kerbflow.schemas import TICK_COLUMNS
from kerbflow.streaming.runs import StreamRun


def start_resent_filter(records: DataFrame, run: StreamRun) -> StreamingQuery:
    """Deduplicate any event stream across micro-batches and write each event once.

    Rows are duplicates if all their event fields are equal. Rows with a null id or event time are dropped.
    """
    events = filter_not_null(records, "id", "event_time").drop("seq", "received_at")
    (events,), keys = run.lanes.spread(
        [run.watch(events)], ["id"], unix_micros("event_time")
    )
    if SALT_COLUMN in keys:
        # Deduplication has no partial aggregation before its shuffle, so deduplicate hot keys per salt bucket first.
        events = events.dropDuplicates().drop(SALT_COLUMN)
    return run.append(events.dropDuplicates())


def start_cell_speeds(
    vehicle: DataFrame,
    run: StreamRun,
    length: timedelta = 10 * MINUTE,
    step: timedelta = 2 * MINUTE,
) -> StreamingQuery:
    """Write speed statistics per map cell over sliding windows of ``length`` that start every ``step``."""
    valid_df = filter_not_null(vehicle, "event_time").filter(is_plausible("speed"))
    readings = parse_valid_locations(valid_df).select(
        "event_time", "speed", *geo.map_cell(geo.position())
    )
    window = F.window("event_time", format_interval(length), format_interval(step))
    speeds = (
        run.watch(readings)
        .groupBy(window, "cell_y", "cell_x")
        .agg(
            count("*").alias("readings"),
            avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
            count_if(col("speed") < SLOW_SPEED_THRESHOLD).alias("slow_readings"),
        )
    )
    return run.append(
        speeds.select(col("window.start").alias("window_start"), *speeds.columns[1:])
    )


def start_device_sessions(
    gps: DataFrame, run: StreamRun, gap: timedelta = 10 * MINUTE
) -> StreamingQuery:
    """Write each device's driving sessions. Inactivity longer than ``gap`` starts a new session."""
    readings = filter_not_null(gps, *TICK_COLUMNS).select(
        *TICK_COLUMNS, null_if_implausible("speed").alias("speed")
    )
    sessions = (
        run.watch(readings)
        .groupBy("device_id", session_window("event_time", format_interval(gap)))
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("records"),
            avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
        )
    )
    return run.append(sessions.drop("session_window"))
