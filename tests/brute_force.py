"""Pure Python reference implementations of the distributed operators, for small inputs."""

import math
from collections.abc import Hashable, Iterable


def great_circle_metres(start: tuple[float, float], end: tuple[float, float]) -> float:
    """Return the great-circle distance, using the chord length rather than the haversine formula."""

    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(*start), to_unit_vector(*end)) / 2))
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def group_nodes_by_label(node_labels: Iterable[tuple]) -> set[frozenset]:
    """Group ``(node, label)`` pairs into sets of nodes that share a label."""
    members = {}
    for node, label in node_labels:
        members.setdefault(label, set()).add(node)
    return set(map(frozenset, members.values()))
