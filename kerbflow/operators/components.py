"""Connected components for graphs of any diameter."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from kerbflow.scratch import materialize

# Below this many edges, finishing in a single task is faster than scheduling another contraction round.
MAX_TASK_EDGES = 200_000


def with_component(
    df: DataFrame,
    edges: DataFrame,
    node: str = "node",
    max_task_edges: int | None = None,
) -> DataFrame:
    """Add a ``component`` label that two rows share if and only if a path in ``edges`` connects their nodes.

    ``edges`` has the columns ``source`` and ``target``, both strings or both integers; direction and duplicates are
    ignored. An isolated node forms its own component. The label is the smallest node id in the component.
    """
    return _join_labels(
        df,
        node,
        materialize(_label_nodes(edges, max_task_edges, depth=0), "labels"),
        "component",
    )


def fits_one_task(edges: DataFrame, max_task_edges: int | None = None) -> bool:
    """Return whether the count of materialized ``edges`` is within the limit (default: :data:`MAX_TASK_EDGES`)."""
    return edges.count() <= (
        MAX_TASK_EDGES if max_task_edges is None else max_task_edges
    )


def _join_labels(df: DataFrame, node: str, labels: DataFrame, name: str) -> DataFrame:
    labelled = df.join(labels.toDF(node, "_label"), node, "left")
    return labelled.select(*df.columns, coalesce("_label", node).alias(name))


def _label_nodes(edges: DataFrame, max_task_edges: int | None, depth: int) -> DataFrame:
    """Label nodes by component using randomised contraction (Bögeholz, Brand and Todor, 2020).

    Each node merges into the member of its neighbourhood with the lowest hash. Using a different hash at each
    depth shrinks the graph by a constant factor per round, regardless of its diameter.
    """
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    edges = materialize(
        edges.where(col("source") != col("target")).select(*endpoints).distinct(),
        "edges",
    )
    if fits_one_task(edges, max_task_edges):
        return edges.coalesce(1).mapInPandas(
            _label_in_task, edges.toDF("node", "label").schema
        )

    members = array("source", "target")
    neighbourhoods = edges.withColumn("node", explode(members)).withColumn(
        "member", explode(members)
    )
    min_hash_member = min_by("member", struct(xxhash64("member", lit(depth)), "member"))
    leaders = materialize(
        neighbourhoods.groupBy("node").agg(min_hash_member.alias("leader")), "leaders"
    )

    contracted = (
        edges.join(leaders.toDF("source", "source_leader"), "source")
        .join(leaders.toDF("target", "target_leader"), "target")
        .select(
            col("source_leader").alias("source"), col("target_leader").alias("target")
        )
    )
    leader_labels = _label_nodes(contracted, max_task_edges, depth + 1)
    grouped = _join_labels(leaders, "leader", leader_labels, "group").select(
        "node", "group"
    )
    if depth > 0:
        return grouped
    grouped = materialize(grouped, "groups")
    return grouped.join(
        grouped.groupBy("group").agg(F.min("node").alias("label")), "group"
    ).select("node", "label")


def _label_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run vectorized union-find: attach each root to its smallest adjacent root, compress paths, and repeat."""
    edge_arrays = [batch.to_numpy() for batch in batches]
    if not edge_arrays:
        return
    codes, nodes = pd.factorize(np.concatenate(edge_arrays).ravel(), sort=True)
    endpoints = codes.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    yield pd.DataFrame({"node": nodes, "label": nodes[root]})
