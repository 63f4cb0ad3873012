"""Convoy detection: find groups of vehicles that travel together.

Positions are bucketed by minute and small grid cell before comparison. Four optimizations avoid a quadratic
self-join in hot buckets without changing the result:

* Devices seen in too few minutes of a day cannot have a companion, so they are filtered out early.
* Devices with identical daily trajectories are deduplicated into one *party* and compared once.
* An edge requires ``min_minutes`` co-locations, so the pair is still found if up to ``min_minutes - 1`` of a party's
  minutes are skipped. Its hottest buckets are deferred, then looked up only for the candidate pairs already found.
* Parties in the same stationary cluster are compared without materializing pair rows; see :mod:`.gatherings`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    sort_array,
    stack,
    struct,
    to_json,
    when,
)

from kerbflow.analytics.gatherings import (
    NO_GATHERING,
    link_within_gatherings,
    with_gathering,
)
from kerbflow.functions import geo
from kerbflow.functions.clock import MINUTE, slot_number, utc_date
from kerbflow.operators.components import with_component
from kerbflow.operators.dedupe import filter_not_null, keep_first
from kerbflow.operators.frames import union_all
from kerbflow.operators.grid import GRID_CELL, Grid
from kerbflow.operators.telemetry import parse_valid_locations
from kerbflow.schemas import TICK_COLUMNS
from kerbflow.scratch import materialize

_BUCKET = ["minute", *GRID_CELL]
_PAIR = ["party", "members", "other_party", "other_members"]


def detect_convoys(
    vehicle: DataFrame, radius_m: float = 100, min_minutes: int = 10, crowd: int = 64
) -> DataFrame:
    """Return the devices that have companions on each day, assigned to convoys by connected component.

    Two devices are companions if their first positions per minute are within ``radius_m`` for at least
    ``min_minutes`` minutes of the day. A (minute, cell) bucket with more than ``crowd`` parties is considered hot;
    this threshold affects performance only.
    """
    device_days = materialize(
        _aggregate_device_days(vehicle, min_minutes), "device-days"
    )
    parties = device_days.groupBy("fingerprint").agg(
        count("*").alias("members"), first("places").alias("places")
    )
    parties = materialize(
        parties.withColumn("party", monotonically_increasing_id()), "parties"
    )
    companion_edges = materialize(
        _build_companion_edges(parties, radius_m, min_minutes, crowd), "convoy-links"
    )

    companion_counts = union_all(
        [
            parties.select(
                "party", "fingerprint", (col("members") - 1).alias("companions")
            ),
            companion_edges,
        ]
    )
    nodes = (
        companion_counts.groupBy(col("party").alias("node"))
        .agg(
            F.max("fingerprint").alias("fingerprint"),
            F.sum("companions").alias("companions"),
        )
        .filter(col("companions") > 0)
    )
    edges = companion_edges.select("party", "other_party").toDF("source", "target")
    devices = device_days.drop("places").join(
        with_component(nodes, edges), "fingerprint"
    )
    devices = materialize(devices, "convoy-devices")
    groups = devices.groupBy("component").agg(
        F.min("device_id").alias("group_id"), count("*").alias("group_size")
    )
    return devices.join(groups, "component").select(
        "event_date", "device_id", "companions", "group_id", "group_size"
    )


def _aggregate_device_days(vehicle: DataFrame, min_minutes: int) -> DataFrame:
    """Collect and hash each device's daily trajectory (``places``): one position per minute, at most 1,440."""
    points = parse_valid_locations(
        filter_not_null(vehicle, *TICK_COLUMNS).select(*TICK_COLUMNS, "seq", "location")
    )
    bucketed_points = points.withColumn("minute", slot_number("event_time", MINUTE))
    return (
        keep_first(
            bucketed_points, ["device_id", "minute"], order=["event_time", "seq"]
        )
        .groupBy(utc_date("event_time").alias("event_date"), "device_id")
        .agg(
            sort_array(collect_list(struct("minute", "latitude", "longitude"))).alias(
                "places"
            )
        )
        .filter(size("places") >= min_minutes)
        .withColumn("fingerprint", sha2(to_json("places"), 256))
    )


def _build_companion_edges(
    parties: DataFrame, radius_m: float, min_minutes: int, crowd: int
) -> DataFrame:
    """Build edges from ``party`` to ``other_party``, each with a partial ``companions`` count for ``party``."""
    grid = Grid(2 * radius_m)
    within_radius = geo.is_within(geo.position(), geo.position("other"), radius_m)

    def alias_as_other(positions: DataFrame, *columns: Column) -> DataFrame:
        aliases = col("party").alias("other_party"), col("members").alias(
            "other_members"
        )
        return positions.select(
            *_BUCKET, *aliases, struct("latitude", "longitude").alias("other"), *columns
        )

    def count_colocations(candidates: DataFrame) -> DataFrame:
        return (
            candidates.filter((col("party") < col("other_party")) & within_radius)
            .groupBy(*_PAIR)
            .count()
        )

    def to_bidirectional_edges(pair_counts: DataFrame) -> DataFrame:
        directed_edges = stack(
            lit(2),
            "party",
            "other_party",
            "other_members",
            "other_party",
            "party",
            "members",
        )
        return pair_counts.filter(col("count") >= min_minutes).select(
            directed_edges.alias("party", "other_party", "companions")
        )

    positions = grid.with_own_cell(parties.select("party", "members", inline("places")))
    hot_buckets = materialize(
        positions.groupBy(*_BUCKET).count().filter(col("count") > crowd), "crowds"
    )
    if hot_buckets.isEmpty():
        probes = grid.with_cells_in_reach(positions.drop(*GRID_CELL), radius_m)
        return to_bidirectional_edges(
            count_colocations(probes.join(alias_as_other(positions), _BUCKET))
        )

    parties = materialize(
        with_gathering(
            parties, positions.join(hot_buckets, _BUCKET), grid, min_minutes
        ),
        "gatherings",
    )
    positions = grid.with_own_cell(
        parties.select("party", "members", "gathering", inline("places"))
    )
    flagged_positions = materialize(
        _defer_hot_buckets(positions, hot_buckets, min_minutes - 1), "places"
    )
    other_positions = alias_as_other(
        positions, col("gathering").alias("other_gathering")
    )
    # Join through each bucket's distinct gatherings first so pairs within a gathering are never generated.
    bucket_gatherings = other_positions.select(*_BUCKET, "other_gathering").distinct()
    no_shared_gathering = (col("gathering") != col("other_gathering")) | (
        col("gathering") == NO_GATHERING
    )
    probes = grid.with_cells_in_reach(
        flagged_positions.filter(~col("deferred")).drop(*GRID_CELL), radius_m
    )
    candidates = (
        probes.join(bucket_gatherings, _BUCKET)
        .filter(no_shared_gathering)
        .join(other_positions, [*_BUCKET, "other_gathering"])
    )
    pair_counts = _add_deferred_counts(
        count_colocations(candidates),
        flagged_positions.filter("deferred"),
        other_positions,
        within_radius,
    )
    return to_bidirectional_edges(pair_counts).unionByName(
        link_within_gatherings(parties, radius_m, min_minutes)
    )


def _defer_hot_buckets(
    positions: DataFrame, hot_buckets: DataFrame, max_deferred: int
) -> DataFrame:
    """Flag up to ``max_deferred`` of each party's hottest buckets as ``deferred``, minimizing the estimated cost.

    A deferred bucket is skipped during candidate generation, but costs one lookup per candidate from other buckets.
    """
    party_window = Window.partitionBy("party")
    rank_window = party_window.orderBy(desc("count"), "minute")
    with_bucket_size = positions.join(hot_buckets, _BUCKET, "left").fillna(1, ["count"])
    ranked = with_bucket_size.withColumns(
        {
            "deferred_before": row_number().over(rank_window) - 1,
            "partners_from_here": F.sum("count").over(party_window)
            - F.sum("count").over(rank_window)
            + col("count"),
        }
    )
    cost = when(
        col("deferred_before") <= max_deferred,
        (1 + col("deferred_before")) * col("partners_from_here"),
    )
    is_deferred = col("deferred_before") < min_by("deferred_before", cost).over(
        party_window
    )
    return ranked.select(*positions.columns, is_deferred.alias("deferred"))


def _add_deferred_counts(
    pair_counts: DataFrame,
    deferred_positions: DataFrame,
    other_positions: DataFrame,
    close: Column,
) -> DataFrame:
    """Add co-locations from the deferred minutes to each pair's ``count``."""
    pair_counts = materialize(pair_counts, "meetings")
    lookups = pair_counts.join(
        deferred_positions.select("party", "minute", "latitude", "longitude"), "party"
    )
    matches = lookups.join(
        other_positions.select("other_party", "minute", "other"),
        ["other_party", "minute"],
    ).filter(close)
    partial_counts = pair_counts.unionByName(
        matches.select(*_PAIR, lit(1).alias("count"))
    )
    return partial_counts.groupBy(*_PAIR).agg(F.sum("count").alias("count"))
