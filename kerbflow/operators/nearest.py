"""Nearest-neighbour search for the closest recent reading from another device, without a full range join.

Readings are grouped into nodes, initially by grid cell and time slot. Each point is compared with all readings
in the sparse nodes within range. Overfull nodes are recursively split into sixteen children, and a point only
visits children that could improve on its best known match (branch and bound). This keeps the comparisons per
point low at any density, even near a device that floods the stream, and the result remains exact.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from kerbflow.functions import geo
from kerbflow.functions.clock import slot_number
from kerbflow.operators.dedupe import keep_first
from kerbflow.operators.frames import (
    columns_except,
    union_all,
    with_columns_no_pushdown,
)
from kerbflow.operators.grid import GRID_CELL, Grid
from kerbflow.schemas import TICK_KEY
from kerbflow.scratch import materialize

_OBSERVATION_COLUMNS = [*TICK_KEY, "latitude", "longitude"]

# Only the first two devices at a given position and time can match: the second if the first is the point's own.
_MAX_TIED_CANDIDATES = 2


def with_nearest_reading(
    points: DataFrame,
    readings: DataFrame,
    radius_m: float,
    look_back: timedelta,
    max_node_size: int = 128,
) -> DataFrame:
    """Add ``nearest``: a struct with ``distance_m`` and the full ``reading``, or null if there is no match.

    Both DataFrames need a device, an event time and coordinates, and ``points`` must be distinct. A reading is
    eligible if it is from another device, within ``radius_m``, and at most ``look_back`` older than the point.
    Ties are broken by latest event time, then lowest ``seq``. Nodes with more than ``max_node_size`` readings
    are split; this setting only affects performance.
    """
    grid = Grid(2 * radius_m)
    slot = slot_number("event_time", look_back)
    search = _NearestNeighbourSearch(
        [*TICK_KEY, *columns_except(points, TICK_KEY)], radius_m, look_back
    )

    # Node IDs are hashes. A collision is harmless: it only adds a few candidate readings to compare.
    members = grid.with_own_cell(readings).select(
        xxhash64(slot, *GRID_CELL).alias("node"), *readings.columns
    )
    overfull_nodes = _find_overfull_nodes(members, max_node_size)
    if overfull_nodes is not None:
        points = materialize(points, "points")
        members = materialize(_prune_colocated_readings(members), "node-members")
    probes = grid.with_cells_in_reach(points, radius_m).withColumn(
        "_slot", explode(array(slot - 1, slot))
    )
    visits = probes.select(xxhash64("_slot", *GRID_CELL).alias("node"), *points.columns)

    candidates = [points]
    while overfull_nodes is not None:
        candidates.append(
            search.hits(visits, members.join(overfull_nodes, "node", "left_anti"))
        )
        child_members = materialize(
            _split_nodes(members, overfull_nodes), "node-members"
        )
        visits = materialize(
            search.promising(
                visits, materialize(_summarise_child_nodes(child_members), "nodes")
            ),
            "node-visits",
        )
        members = child_members.drop("parent")
        overfull_nodes = _find_overfull_nodes(members, max_node_size, visits)
    candidates.append(search.hits(visits, members))
    return (
        union_all(candidates)
        .groupBy(*search.point)
        .agg(F.min("nearest").alias("nearest"))
    )


class _NearestNeighbourSearch:
    """The matching and pruning steps of the search. A *visit* pairs a query point with a node to search."""

    def __init__(self, point_columns: list[str], radius_m: float, look_back: timedelta):
        self.point = point_columns
        self.radius_m = radius_m
        self.look_back = look_back

    def hits(self, visits: DataFrame, members: DataFrame) -> DataFrame:
        """Join each point to every eligible reading in the nodes it visits."""
        readings = members.select(
            "node", struct(*columns_except(members, ["node"])).alias("reading")
        )
        within_radius = geo.is_within(
            geo.position(), geo.position("reading"), self.radius_m
        )
        nearest = struct(*self._rank("reading"), "reading.seq", "reading").alias(
            "nearest"
        )
        return (
            visits.join(readings, "node")
            .filter(self._is_eligible("reading") & within_radius)
            .select(*self.point, nearest)
        )

    def promising(self, visits: DataFrame, child_nodes: DataFrame) -> DataFrame:
        """Return visits to the child nodes that could contain each point's nearest reading."""
        may_have_eligible_reading = (
            (col("first.event_time") <= col("event_time"))
            & (col("last.event_time") >= col("event_time") - self.look_back)
            & ~col("sole_device").eqNullSafe(col("device_id"))
        )
        min_distance = geo.distance_m(geo.position(), geo.position("centre")) - col(
            "spread_m"
        )
        min_age = greatest(_reading_age_micros("last"), lit(0))
        upper_bounds = [
            when(self._is_eligible(endpoint), struct(*self._rank(endpoint)))
            for endpoint in ("first", "last")
        ]
        bounds = {
            "at_best": struct(min_distance.alias("distance_m"), min_age.alias("age")),
            "assured": least(*upper_bounds),
        }
        candidates = (
            visits.withColumnRenamed("node", "parent")
            .join(child_nodes, "parent")
            .filter(may_have_eligible_reading)
        )
        return (
            with_columns_no_pushdown(candidates, bounds)
            .filter(col("at_best.distance_m") <= self.radius_m)
            .withColumn(
                "to_beat", F.min("assured").over(Window.partitionBy(*self.point))
            )
            .filter(col("to_beat").isNull() | (col("at_best") <= col("to_beat")))
            .select("node", *self.point)
        )

    def _is_eligible(self, reading_col: str) -> Column:
        is_recent = col(f"{reading_col}.event_time").between(
            col("event_time") - self.look_back, col("event_time")
        )
        return is_recent & (col(f"{reading_col}.device_id") != col("device_id"))

    @staticmethod
    def _rank(reading_col: str) -> list[Column]:
        return [
            geo.distance_m(geo.position(), geo.position(reading_col)).alias(
                "distance_m"
            ),
            _reading_age_micros(reading_col).alias("age"),
        ]


def _reading_age_micros(reading_col: str) -> Column:
    return unix_micros("event_time") - unix_micros(f"{reading_col}.event_time")


def _bounding_box_aggregates() -> list[Column]:
    """Build aggregates for the ``low`` and ``high`` corners of a node's bounding box in space and time."""
    axes = {
        "latitude": col("latitude"),
        "longitude": col("longitude"),
        "instant": unix_micros("event_time"),
    }
    corners = {"low": F.min, "high": F.max}
    return [
        struct(*(agg_fn(axes[axis]).alias(axis) for axis in axes)).alias(name)
        for name, agg_fn in corners.items()
    ]


def _find_overfull_nodes(
    members: DataFrame, max_node_size: int, visits: DataFrame | None = None
) -> DataFrame | None:
    """Return the bounding boxes of overfull nodes, restricted to ``visits`` if given, or ``None`` if there are none."""
    nodes = members.groupBy("node").agg(
        count("*").alias("size"), *_bounding_box_aggregates()
    )
    overfull_nodes = nodes.filter(
        col("size") > max(max_node_size, _MAX_TIED_CANDIDATES)
    ).drop("size")
    if visits is not None:
        overfull_nodes = overfull_nodes.join(
            visits.select("node").distinct(), "node", "left_semi"
        )
    overfull_nodes = materialize(overfull_nodes, "crowded-nodes")
    return None if overfull_nodes.isEmpty() else overfull_nodes


def _split_nodes(members: DataFrame, overfull_nodes: DataFrame) -> DataFrame:
    """Assign the readings of overfull nodes to child nodes by position, or by time if all share one position."""

    def bin_index(value: Column, axis: str, num_bins: int) -> Column:
        return floor(
            num_bins
            * try_divide(
                value - col(f"low.{axis}"), col(f"high.{axis}") - col(f"low.{axis}")
            )
        )

    lat_bin, lon_bin = (
        bin_index(col(axis), axis, 4) for axis in ("latitude", "longitude")
    )
    time_bin = when(
        lat_bin.isNull() & lon_bin.isNull(),
        bin_index(unix_micros("event_time"), "instant", 16),
    )
    child_id = xxhash64(
        "node", *(coalesce(index, lit(-1)) for index in (lat_bin, lon_bin, time_bin))
    )
    return (
        members.join(overfull_nodes, "node")
        .withColumns({"parent": col("node"), "node": child_id})
        .drop("low", "high")
    )


def _prune_colocated_readings(members: DataFrame) -> DataFrame:
    """Limit the number of readings with the same position and event time, since no split can separate them."""
    colocated_window = Window.partitionBy(
        "event_time", "latitude", "longitude"
    ).orderBy("seq")
    ranked = keep_first(members, _OBSERVATION_COLUMNS).withColumn(
        "rank", row_number().over(colocated_window)
    )
    return ranked.filter(col("rank") <= _MAX_TIED_CANDIDATES).select(*members.columns)


def _summarise_child_nodes(members: DataFrame) -> DataFrame:
    """Return each child node's ``first`` and ``last`` reading, its device if it has only one, and a bounding circle."""
    low = geo.position("low")
    high = geo.position("high")
    centre = geo.Position(
        *((axis_min + axis_max) / 2 for axis_min, axis_max in zip(low, high))
    )
    corners = [
        geo.Position(latitude, low.longitude)
        for latitude in (low.latitude, high.latitude)
    ]
    return (
        members.groupBy("node", "parent")
        .agg(
            F.min(struct(*_OBSERVATION_COLUMNS)).alias("first"),
            F.max(struct(*_OBSERVATION_COLUMNS)).alias("last"),
            when(F.min("device_id") == F.max("device_id"), F.min("device_id")).alias(
                "sole_device"
            ),
            *_bounding_box_aggregates(),
        )
        .withColumn(
            "centre",
            struct(
                centre.latitude.alias("latitude"), centre.longitude.alias("longitude")
            ),
        )
        .withColumn(
            "spread_m",
            1.001 * greatest(*(geo.distance_m(centre, corner) for corner in corners)),
        )
        .drop("low", "high")
    )
