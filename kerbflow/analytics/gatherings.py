"""Companion detection in dense stationary clusters, such as depots, where nearly all device pairs are companions.

The number of pairs is quadratic in the cluster size, so each cluster (*gathering*) is processed in tiles of bounded
size instead of being self-joined. Each tile compares full daily trajectories as arrays and emits one row per party,
with its companion count in that tile and a representative of its connected component.

A party is a group of devices with identical daily trajectories; it has an ID, a device count (``members``) and a
trajectory (``places``).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from kerbflow.functions.clock import DAY, MINUTE
from kerbflow.functions.geo import EARTH_RADIUS_M
from kerbflow.operators.components import with_component
from kerbflow.operators.grid import GRID_CELL, Grid
from kerbflow.scratch import materialize

NO_GATHERING = 0
BLOCK_PARTIES = 1_000


def with_gathering(
    parties: DataFrame, hot_positions: DataFrame, grid: Grid, min_minutes: int
) -> DataFrame:
    """Assign each party a ``gathering`` where its dwell time is at least ``min_minutes``, else :data:`NO_GATHERING`.

    A gathering is a connected component of adjacent hot cells in which parties dwell. The per-cell threshold is a
    quarter of ``min_minutes`` because one location may straddle four cells. The assignment affects performance only.
    """
    site_id = xxhash64("day", *GRID_CELL)
    positions_with_day = hot_positions.withColumn(
        "day", floor(col("minute") / (DAY // MINUTE))
    )
    dwells = positions_with_day.groupBy("party", "day", site_id.alias("site"))
    dwells = dwells.agg(
        count("*").alias("minutes"),
        F.min(struct("latitude", "longitude")).alias("spot"),
    )
    dwells = materialize(dwells.filter(col("minutes") >= min_minutes / 4), "stays")
    sites = (
        dwells.groupBy("site", "day")
        .agg(F.min("spot").alias("spot"))
        .select("site", "day", "spot.*")
    )
    candidate_edges = grid.with_cells_in_reach(sites, grid.side_m).select(
        col("site").alias("source"), site_id.alias("target")
    )
    edges = candidate_edges.join(
        sites.select(col("site").alias("target")), "target", "semi"
    )
    dwell_totals = (
        with_component(dwells, edges, "site")
        .groupBy("party", "component")
        .agg(F.sum("minutes").alias("time"))
    )
    max_dwell_gathering = max_by("component", struct("time", "component")).alias(
        "gathering"
    )
    assignments = (
        dwell_totals.filter(col("time") >= min_minutes)
        .groupBy("party")
        .agg(max_dwell_gathering)
    )
    return parties.join(assignments, "party", "left").fillna(
        NO_GATHERING, ["gathering"]
    )


def link_within_gatherings(
    parties: DataFrame, radius_m: float, min_minutes: int
) -> DataFrame:
    """Summarize all companion edges within each gathering as (``party``, ``other_party``, ``companions``) rows."""
    assigned_parties = parties.filter(col("gathering") != NO_GATHERING)
    block_counts = assigned_parties.groupBy("gathering").agg(
        ceil(count("*") / BLOCK_PARTIES).alias("blocks")
    )
    tiles = (
        assigned_parties.join(block_counts, "gathering")
        .withColumn("block", pmod(xxhash64("party"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        party, members, block, partner = (
            tile[name].to_numpy() for name in ("party", "members", "block", "partner")
        )
        candidate_mask = (partner[:, None] == block) & ~np.eye(len(party), dtype=bool)
        adjacency = _build_adjacency_matrix(
            tile["places"].combine_chunks(), candidate_mask, radius_m, min_minutes
        )
        edges = pa.table(
            {
                "party": party,
                "other_party": party[_find_component_roots(adjacency)],
                "companions": adjacency @ members,
            }
        )
        return edges.filter(adjacency.any(axis=1))

    schema = "party long, other_party long, companions long"
    return tiles.groupBy("gathering", "low", "high").applyInArrow(
        compute_tile_edges, schema
    )


def _build_adjacency_matrix(
    trajectories: pa.ListArray,
    candidate_mask: np.ndarray,
    radius_m: float,
    min_minutes: int,
) -> np.ndarray:
    """Return a boolean matrix of the candidate pairs that are within ``radius_m`` for at least ``min_minutes``.

    A trajectory is skipped once all of its candidate pairs have reached the threshold.
    """
    minute, latitude, longitude = (
        field.to_numpy() for field in trajectories.flatten().flatten()
    )
    latitude = np.radians(latitude)
    longitude = np.radians(longitude)
    party_idx = trajectories.value_parent_indices().to_numpy()
    axes = (
        np.cos(latitude) * np.cos(longitude),
        np.cos(latitude) * np.sin(longitude),
        np.sin(latitude),
    )
    max_chord = 2 * np.sin(radius_m / EARTH_RADIUS_M / 2)

    minutes_needed = (candidate_mask * min_minutes).astype(np.int16)
    is_pending = candidate_mask.any(axis=1)
    minute_order = np.argsort(minute, kind="stable")
    for point_idx in np.split(
        minute_order, np.flatnonzero(np.diff(minute[minute_order])) + 1
    ):
        point_idx = point_idx[is_pending[party_idx[point_idx]]]
        within_radius = (
            sum((axis[point_idx, None] - axis[point_idx]) ** 2 for axis in axes)
            <= max_chord**2
        )
        minutes_needed[
            np.ix_(party_idx[point_idx], party_idx[point_idx])
        ] -= within_radius
        is_pending[party_idx[point_idx]] = (
            minutes_needed[party_idx[point_idx]] > 0
        ).any(axis=1)
    return candidate_mask & (minutes_needed <= 0)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
