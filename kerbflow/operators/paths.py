"""Shortest paths in a weighted directed graph: all-pairs costs, or the paths between given node pairs."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    size,
    struct,
)

from kerbflow.scratch import materialize

MAX_BROADCAST_EDGES = 200_000

# Each search visits every edge once; each task is assigned enough origins for roughly this many edge visits.
_VISITS_PER_TASK = 10_000_000


def shortest_paths(
    edges: DataFrame, max_broadcast_edges: int | None = None
) -> DataFrame:
    """Compute the minimum total ``cost`` from each ``source`` to every other reachable ``target``.

    ``edges`` has the same three columns, with string nodes and non-negative costs. It is read more than
    once, so it should be materialized. If the edge count is small enough, the graph is broadcast and
    searched from all origins in parallel; larger graphs use join-based Bellman-Ford.
    """
    edges = edges.select("source", "target", col("cost").cast("double"))
    edge_count = edges.count()
    can_broadcast = edge_count <= (
        MAX_BROADCAST_EDGES if max_broadcast_edges is None else max_broadcast_edges
    )
    paths = (
        _search_broadcast(edges, edge_count) if can_broadcast else _bellman_ford(edges)
    )
    return paths.where(col("source") != col("target"))


def shortest_paths_for_pairs(
    edges: DataFrame, pairs: DataFrame, max_broadcast_edges: int | None = None
) -> DataFrame:
    """Return the shortest path's intermediate nodes, ``via``, for each connected ``source`` and ``target`` in ``pairs``.

    Both inputs should be materialized. Nodes are integers and costs are positive; ties are broken by the lowest
    node sequence. The search from a source stops once it can no longer improve the path to any requested target.
    """
    edges = edges.select("source", "target", "cost")
    pairs = pairs.select("source", "target").distinct()
    can_broadcast = edges.count() <= (
        MAX_BROADCAST_EDGES if max_broadcast_edges is None else max_broadcast_edges
    )
    paths = (
        _trace_broadcast(edges, pairs)
        if can_broadcast
        else _trace_by_joins(edges, pairs)
    )
    return paths.select(
        "source",
        "target",
        F.slice("path", 1, greatest(size("path") - 1, lit(0))).alias("via"),
    )


def _trace_broadcast(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    graph = edges.sparkSession.sparkContext.broadcast(_build_adjacency_list(edges))

    def find_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = [
                path
                for origin, targets in batch.to_numpy()
                for path in _dijkstra_paths(graph.value, origin, set(targets))
            ]
            yield pd.DataFrame(paths, columns=["source", "target", "path"])

    origins = pairs.groupBy("source").agg(collect_list("target").alias("targets"))
    return origins.mapInPandas(
        find_paths, "source bigint, target bigint, path array<bigint>"
    )


def _dijkstra_paths(
    adjacency: Mapping[int, Sequence[tuple[int, float]]], origin: int, targets: set[int]
) -> Iterator[tuple]:
    visited, queue = set(), [(0, [], origin)]
    while queue and targets:
        cost, path, node = heapq.heappop(queue)
        if node in visited:
            continue
        visited.add(node)
        if node in targets:
            targets.remove(node)
            yield origin, node, path
        for neighbour, edge_cost in adjacency.get(node, ()):
            if neighbour not in visited:
                heapq.heappush(queue, (cost + edge_cost, [*path, neighbour], neighbour))


def _trace_by_joins(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Run Bellman-Ford from each requested source, extending only paths cheaper than its highest-cost target."""
    pair_key = ["source", "target"]
    next_edges = edges.toDF("target", "next", "step_cost")
    initial_exprs = (
        "source",
        "source AS target",
        "0D AS cost",
        "CAST(array() AS array<bigint>) AS path",
        "true AS improved",
    )
    best_paths = materialize(pairs.selectExpr(*initial_exprs).distinct(), "ways")
    while not (frontier := best_paths.where("improved")).isEmpty():
        cost_limit = F.max(coalesce("cost", lit(float("inf")))).alias("limit")
        frontier_with_limit = frontier.join(
            pairs.join(best_paths, pair_key, "left").groupBy("source").agg(cost_limit),
            "source",
        )
        extended = frontier_with_limit.where("cost < limit").join(next_edges, "target")
        extended = extended.selectExpr(
            "source", "next", "cost + step_cost", "array_append(path, next)", "true"
        )
        candidates = best_paths.withColumn("improved", lit(False)).union(extended)
        min_cost_paths = candidates.groupBy(*pair_key).agg(
            F.min(struct("cost", "path", "improved")).alias("winner")
        )
        best_paths = materialize(min_cost_paths.select(*pair_key, "winner.*"), "ways")
    return pairs.join(best_paths, pair_key)


def _bellman_ford(edges: DataFrame) -> DataFrame:
    """Run Bellman-Ford from all origins at once, extending only paths that improved in the previous iteration."""
    next_edges = edges.toDF("target", "next", "step_cost")
    best_paths = materialize(
        _keep_min_cost_paths(edges.withColumn("improved", lit(True))), "paths"
    )
    while not (frontier := best_paths.where("improved")).isEmpty():
        extended = frontier.join(next_edges, "target").select(
            "source", "next", col("cost") + col("step_cost"), "improved"
        )
        best_paths = materialize(
            _keep_min_cost_paths(
                best_paths.withColumn("improved", lit(False)).union(extended)
            ),
            "paths",
        )
    return best_paths.drop("improved")


def _keep_min_cost_paths(paths: DataFrame) -> DataFrame:
    """Keep the minimum-cost path per node pair. Ties keep the existing path, because false sorts before true."""
    min_cost_path = F.min(struct("cost", "improved")).alias("winner")
    return (
        paths.groupBy("source", "target")
        .agg(min_cost_path)
        .select("source", "target", "winner.*")
    )


def _build_adjacency_list(edges: DataFrame) -> dict:
    adjacency = defaultdict(list)
    for source, target, cost in edges.collect():
        adjacency[source].append((target, cost))
    return dict(adjacency)


def _search_broadcast(edges: DataFrame, edge_count: int) -> DataFrame:
    adjacency = _build_adjacency_list(edges)
    graph = edges.sparkSession.sparkContext.broadcast(adjacency)

    def compute_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for origin in batch["source"]:
                costs = _dijkstra(graph.value, origin)
                yield pd.DataFrame(
                    {
                        "source": origin,
                        "target": list(costs),
                        "cost": list(costs.values()),
                    }
                )

    num_partitions = 1 + len(adjacency) * edge_count // _VISITS_PER_TASK
    origins = edges.select("source").repartition(num_partitions, "source").distinct()
    return origins.mapInPandas(
        compute_costs, "source string, target string, cost double"
    )


def _dijkstra(
    adjacency: Mapping[str, Sequence[tuple[str, float]]], origin: str
) -> dict[str, float]:
    min_costs = {}
    queue = [(0.0, origin)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in min_costs:
            min_costs[node] = cost
            for neighbour, edge_cost in adjacency.get(node, ()):
                if neighbour not in min_costs:
                    heapq.heappush(queue, (cost + edge_cost, neighbour))
    return min_costs
