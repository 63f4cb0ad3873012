"""Congestion metrics and traffic jam detection."""

from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    struct,
    try_divide,
    when,
)

from kerbflow.analytics.tracks import get_track_points_with_speed
from kerbflow.functions import geo
from kerbflow.functions.clock import HOUR, MINUTE, floor_time, slot_number, slot_start
from kerbflow.functions.values import SLOW_SPEED_THRESHOLD
from kerbflow.operators.components import with_component
from kerbflow.operators.quantiles import exact_percentile
from kerbflow.scratch import materialize

FREE_FLOW_PERCENTILE = 0.85

_SLOT = ["window_no", *geo.CELL]
# Adjacency is symmetric, so only the forward half of a slot's 26 neighbours needs checking.
_FORWARD_NEIGHBOUR_OFFSETS = [
    step for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)
]


def congestion_by_cell_hour(vehicle: DataFrame) -> DataFrame:
    """Compare each map cell's hourly mean speed with its free-flow speed, a high percentile of all its speeds."""
    points = get_track_points_with_speed(vehicle).select(
        *geo.map_cell(geo.position()),
        floor_time("event_time", HOUR).alias("hour_start"),
        "device_id",
        "speed"
    )
    hourly_stats = points.groupBy(*geo.CELL, "hour_start").agg(
        count("*").alias("readings"),
        count_distinct("device_id").alias("devices"),
        avg("speed").alias("mean_speed"),
    )
    free_flow = exact_percentile(
        points, geo.CELL, "speed", FREE_FLOW_PERCENTILE, "free_speed"
    )
    return hourly_stats.join(free_flow, geo.CELL).withColumn(
        "speed_ratio", try_divide("mean_speed", "free_speed")
    )


def detect_jam_regions(
    vehicle: DataFrame, window_size: timedelta = 10 * MINUTE
) -> DataFrame:
    """Detect spatiotemporal traffic jam regions, each identified by its earliest slot.

    A slot is a map cell in one time window of ``window_size``, and is slow if most of its points are below the speed
    threshold. A jam is a connected component of adjacent slow slots, including diagonal neighbours.
    """
    visits = (
        get_track_points_with_speed(vehicle)
        .groupBy(
            slot_number("event_time", window_size).alias("window_no"),
            *geo.map_cell(geo.position()),
            "device_id"
        )
        .agg(
            F.sum(when(col("speed") < SLOW_SPEED_THRESHOLD, 1).otherwise(-1)).alias(
                "slow_lead"
            )
        )
    )
    slow_slots = (
        visits.groupBy(*_SLOT)
        .agg(F.sum("slow_lead").alias("slot_lead"))
        .filter(col("slot_lead") > 0)
    )
    # Avoid a semi join: Catalyst may push it below the aggregation, where hot slots still have many rows.
    slow_visits = visits.join(slow_slots, _SLOT).withColumn("node", _slot_id((0, 0, 0)))
    slow_visits = materialize(slow_visits, "slow-visits")

    slots = slow_visits.select(*_SLOT, col("node").alias("source")).distinct()
    candidate_edges = slots.select(
        "source",
        explode(array(*map(_slot_id, _FORWARD_NEIGHBOUR_OFFSETS))).alias("target"),
    )
    edges = candidate_edges.join(
        slots.select(col("source").alias("target")), "target", "left_semi"
    )
    jams = (
        with_component(slow_visits, edges)
        .groupBy("component")
        .agg(
            F.min(struct(*_SLOT)).alias("first"),
            F.max("window_no").alias("last_window_no"),
            count_distinct("node").alias("slots"),
            count_distinct(*geo.CELL).alias("cells"),
            count_distinct("device_id").alias("devices"),
        )
    )
    return jams.select(
        slot_start(col("first.window_no"), window_size).alias("start_time"),
        "first.cell_y",
        "first.cell_x",
        slot_start(col("last_window_no") + 1, window_size).alias("end_time"),
        "slots",
        "cells",
        "devices",
    )


def _slot_id(step: tuple[int, int, int]) -> Column:
    return concat_ws("/", *(col(name) + offset for name, offset in zip(_SLOT, step)))
