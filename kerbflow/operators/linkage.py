"""Spatiotemporal single-linkage clustering that avoids enumerating all pairs in dense regions.

Points are bucketed into boxes (a grid cell and a time slot) small enough that all points in a box are linked.
Each box is a graph node, and two boxes share an edge if any of their points are linked. A first pass finds
edges from a small sample of each box. The remaining points are compared only where a dense box and its
neighbour end up in different clusters, which makes the result exact.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from kerbflow.functions import geo
from kerbflow.functions.clock import slot_number
from kerbflow.operators.components import with_component
from kerbflow.operators.grid import GRID_CELL, Grid
from kerbflow.scratch import materialize

_POINT_KEY = ["latitude", "longitude", "event_time"]


def with_cluster(
    points: DataFrame, radius_m: float, span: timedelta, samples_per_box: int = 8
) -> DataFrame:
    """Add a ``cluster`` label shared by all points that are directly or transitively linked.

    Two points are linked if they are at most ``radius_m`` and at most ``span`` apart. ``points`` must have
    coordinates and an event time. It is scanned more than once, so it should be materialized.
    """
    grid = _SpaceTimeGrid(radius_m, span)
    bucketed = grid.with_own_box(points)
    distinct_points = bucketed.select("node", *_POINT_KEY).distinct()

    # Take one extra point per box to detect boxes that exceed the sample size.
    rank = row_number().over(
        Window.partitionBy("node").orderBy(xxhash64(*_POINT_KEY), *_POINT_KEY)
    )
    samples = materialize(
        distinct_points.withColumn("rank", rank).filter(
            col("rank") <= samples_per_box + 1
        ),
        "scouts",
    )
    clustered = with_component(
        bucketed, grid.links(grid.with_boxes_in_reach(samples), samples)
    )

    dense_boxes = samples.filter(col("rank") > samples_per_box).select("node")
    if dense_boxes.isEmpty():
        return clustered.select(*points.columns, col("component").alias("cluster"))
    clustered = materialize(clustered, "clusters")
    missed_edges = _find_missed_edges(
        clustered.select("node", "component", *_POINT_KEY).distinct(), dense_boxes, grid
    )
    merged = with_component(
        clustered.withColumnRenamed("component", "draft"), missed_edges, node="draft"
    )
    return merged.select(*points.columns, col("component").alias("cluster"))


class _SpaceTimeGrid:
    def __init__(self, radius_m: float, span: timedelta):
        self.radius_m = radius_m
        self.span = span
        self.grid = Grid(0.99 * radius_m / math.sqrt(2))

    def with_own_box(self, points: DataFrame) -> DataFrame:
        """Add ``node``, the id of the box that contains each point."""
        box_id = concat_ws("/", *GRID_CELL, slot_number("event_time", self.span))
        return self.grid.with_own_cell(points).select(
            *points.columns, box_id.alias("node")
        )

    def with_boxes_in_reach(self, points: DataFrame) -> DataFrame:
        """Explode each point into one row for every other box (``target``) that may contain a linked point."""
        slot = slot_number("event_time", self.span)
        cells = self.grid.with_cells_in_reach(points, self.radius_m)
        nearby = cells.withColumn("_slot", explode(sequence(slot - 1, slot + 1)))
        candidates = nearby.select(
            *points.columns, concat_ws("/", *GRID_CELL, "_slot").alias("target")
        )
        return candidates.filter(col("target") != col("node"))

    def confirmed(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Return the probes linked to a point in their target box. The semi join stops at each probe's first match."""
        others = points.select(struct("node", *_POINT_KEY).alias("other"))
        join_conditions = [
            col("target") == col("other.node"),
            self.overlaps(col("other.event_time"), col("other.event_time")),
            geo.is_within(geo.position(), geo.position("other"), self.radius_m),
        ]
        return probes.join(others, join_conditions, "left_semi")

    def links(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Return an edge from each matched probe's box to its target box."""
        return self.confirmed(probes, points).select(
            col("node").alias("source"), "target"
        )

    def overlaps(self, earliest: Column, latest: Column) -> Column:
        """Return whether the row's event time is within ``span`` of the interval ``[earliest, latest]``."""
        return col("event_time").between(earliest - self.span, latest + self.span)


def _find_missed_edges(
    points: DataFrame, dense_boxes: DataFrame, grid: _SpaceTimeGrid
) -> DataFrame:
    """Find edges between first-pass clusters that were missed because they involve an unsampled point."""
    centre = F.min(struct("latitude", "longitude")).alias("centre")
    centres = points.join(dense_boxes, "node", "left_semi").groupBy("node").agg(centre)
    extents = (
        points.join(centres, "node")
        .groupBy(
            col("node").alias("target"),
            col("component").alias("target_component"),
            "centre",
        )
        .agg(
            F.max(geo.distance_m(geo.position(), geo.position("centre"))).alias(
                "spread_m"
            ),
            F.min("event_time").alias("earliest"),
            F.max("event_time").alias("latest"),
        )
    )
    is_candidate = (
        (col("component") != col("target_component"))
        & grid.overlaps(col("earliest"), col("latest"))
        & (
            geo.distance_m(geo.position(), geo.position("centre"))
            <= 1.001 * grid.radius_m + col("spread_m")
        )
    )
    probes = (
        grid.with_boxes_in_reach(points).join(extents, "target").filter(is_candidate)
    )
    return (
        grid.confirmed(probes, points)
        .select("component", "target_component")
        .toDF("source", "target")
    )
