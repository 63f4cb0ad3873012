"""Event-time joins for batch DataFrames and watermarked streams.

Time is always part of the join key, so a high-volume device is distributed across many tasks. In batch
queries, adaptive query execution (AQE) handles any remaining skew. Streaming queries have no AQE, so they
rely on key salting through ``lanes``; their state is evicted as the watermark advances.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from kerbflow.functions.clock import format_interval, slot_number
from kerbflow.operators.frames import with_columns_no_pushdown
from kerbflow.operators.skew import SALT_COLUMN, NO_SALTING, Lanes

# Columns that each stream contributes to the enriched record, in output order.
VEHICLE_COLUMNS = (
    "device_id",
    "event_time",
    "latitude",
    "longitude",
    "speed",
    "direction",
)
WEATHER_COLUMNS = ("temperature", "weather_condition")
EMERGENCY_COLUMNS = {"incident_type": "emergency", "status": "emergency_status"}


def join_on_time(
    left: DataFrame,
    *others: DataFrame,
    by: Sequence[str] = (),
    how: str = "inner",
    lanes: Lanes = NO_SALTING,
) -> DataFrame:
    """Equi-join on ``event_time`` and the ``by`` columns. Null keys never match; duplicate keys fan out.

    ``how`` is ``"inner"`` or ``"left"``, and applies to each of ``others`` in turn.
    """
    (joined, *others), keys = lanes.spread(
        [left, *others], by, unix_micros("event_time")
    )
    joined = _defer_null_key_filter(joined, keys)
    for side_index, other in enumerate(others, start=1):
        other = _defer_null_key_filter(other, keys).withColumn("_found", lit(True))
        joined = _force_reshuffle(joined, "event_time") if side_index > 1 else joined
        joined = joined.join(other, ["event_time", *keys], how)
        if SALT_COLUMN in keys:
            # If this side was split across salt buckets, a match exists, so drop unmatched rows from empty buckets.
            joined = joined.filter(
                col("_found") | ~col(SALT_COLUMN)["dealt_side"].eqNullSafe(side_index)
            )
        joined = joined.drop("_found")
    return joined.drop(SALT_COLUMN)


def emergency_columns(struct_name: str | None = None) -> list[Column]:
    """Return the emergency type and status columns aliased to their enriched names, optionally from a struct."""
    prefix = f"{struct_name}." if struct_name else ""
    return [
        col(prefix + name).alias(enriched_name)
        for name, enriched_name in EMERGENCY_COLUMNS.items()
    ]


def project_enriched(joined: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ten columns of the enriched record, followed by any ``extra_columns``."""
    return joined.select(
        *VEHICLE_COLUMNS, *WEATHER_COLUMNS, *emergency_columns(), *extra_columns
    )


def enrich_exact(
    vehicle: DataFrame,
    weather: DataFrame,
    emergency: DataFrame,
    by: Sequence[str] = (),
    lanes: Lanes = NO_SALTING,
) -> DataFrame:
    """Join vehicle, weather and emergency records on exact event time, returning one enriched row per combination.

    ``vehicle`` must have parsed coordinates. With ``by=["device_id"]``, only records from the same device match.
    Without it, records match across devices, which suits a single producer or timestamps that rarely collide.
    """
    sides = [
        vehicle.select(*dict.fromkeys([*by, *VEHICLE_COLUMNS])),
        weather.select(*by, "event_time", *WEATHER_COLUMNS),
        emergency.select(*by, "event_time", *EMERGENCY_COLUMNS),
    ]
    return project_enriched(join_on_time(*sides, by=by, lanes=lanes))


def enrich_interval(
    df: DataFrame,
    other: DataFrame,
    by: Sequence[str],
    before: timedelta,
    after: timedelta,
    lanes: Lanes = NO_SALTING,
) -> DataFrame:
    """Join each row to every row of ``other`` from ``event_time - before`` to ``event_time + after``, inclusive.

    The matched row's event time is returned as ``other_time``. Time is bucketed into slots as wide as the whole
    interval, so each row probes two slots instead of its device's entire history.
    """
    width = max(before + after, timedelta(microseconds=1))
    earliest = col("event_time") - before
    latest = col("event_time") + after

    def assign_slots(sides: Sequence[DataFrame]) -> list[DataFrame]:
        candidate_slots = explode(
            sequence(slot_number(earliest, width), slot_number(latest, width))
        )
        return [
            sides[0].withColumn("_slot", candidate_slots),
            sides[1].withColumn("_slot", slot_number("event_time", width)),
        ]

    sides, keys = lanes.spread([df, other], by, col("_slot"), assign_slots)
    left, right = (_defer_null_key_filter(side, keys) for side in sides)
    pairs = left.join(
        right.withColumnRenamed("event_time", "other_time"), ["_slot", *keys]
    )
    matches = pairs.filter(col("other_time").between(earliest, latest))
    return matches.withColumn("other_time", _strip_watermark("other_time")).drop(
        "_slot", SALT_COLUMN
    )


def enrich_window(
    df: DataFrame,
    others: Sequence[DataFrame],
    by: Sequence[str],
    size: timedelta,
    lanes: Lanes = NO_SALTING,
) -> DataFrame:
    """Join ``df`` to each of ``others`` on ``by`` and a tumbling window, returning every matching combination.

    The result keeps the event time of ``df`` and adds ``window_start``.
    """

    def assign_windows(sides: Sequence[DataFrame]) -> list[DataFrame]:
        return [
            side.withColumn("window", window("event_time", format_interval(size)))
            for side in sides
        ]

    sides, keys = lanes.spread(
        [df, *others], by, unix_micros("window.start"), assign_windows
    )
    joined, *others = (_defer_null_key_filter(side, keys) for side in sides)
    joined = joined.withColumn("event_time", _strip_watermark("event_time"))
    for side_index, other in enumerate(others, start=1):
        joined = _force_reshuffle(joined, "window") if side_index > 1 else joined
        joined = joined.join(other.drop("event_time"), [*keys, "window"])
    return joined.withColumn("window_start", col("window.start")).drop(
        "window", SALT_COLUMN
    )


def with_upcoming_event_flag(
    df: DataFrame, events: DataFrame, by: Sequence[str], horizon: timedelta, name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is true if an event follows the row within ``horizon``. Batch only.

    With slots as wide as the horizon, only two events matter: the last in the row's slot and the first in
    the next slot. Each row therefore joins to one aggregate row, regardless of the number of events.
    """
    slot = slot_number("event_time", horizon)
    is_same_slot = col("_slot") == slot
    summaries = (
        events.withColumn("_slot", explode(array(slot - 1, slot)))
        .groupBy("_slot", *by)
        .agg(
            F.max(when(is_same_slot, col("event_time"))).alias("_last"),
            F.min(when(~is_same_slot, col("event_time"))).alias("_next"),
        )
    )
    has_upcoming_event = (col("_last") > col("event_time")) | (
        col("_next") <= col("event_time") + horizon
    )
    joined = df.withColumn("_slot", slot).join(summaries, ["_slot", *by], "left")
    return joined.select(
        *df.columns, coalesce(has_upcoming_event, lit(False)).alias(name)
    )


def _force_reshuffle(joined: DataFrame, key: str) -> DataFrame:
    """Hide a batch DataFrame's partitioning on ``key`` from the planner, forcing a shuffle before the next join.

    AQE splits a hot key only when both sides of the join read directly from a shuffle. Without this, a hot key
    in the last table of a multi-way join would be processed by a single task.
    """
    return (
        joined
        if joined.isStreaming
        else with_columns_no_pushdown(joined, {key: col(key)})
    )


def _defer_null_key_filter(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Let rows with null keys advance a stream's watermark before the join's not-null filter drops them."""
    if not (df.isStreaming and by):
        return df
    return with_columns_no_pushdown(df, {name: col(name) for name in by})


def _strip_watermark(column: str) -> Column:
    """Remove a timestamp's watermark metadata, since a stateful operator allows only one event-time column."""
    return timestamp_micros(unix_micros(column))
