"""Weighted PageRank with a fixed number of iterations."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from kerbflow.operators.components import fits_one_task
from kerbflow.scratch import materialize


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
    max_task_edges: int | None = None,
) -> DataFrame:
    """Compute a ``score`` for each ``node`` from edges with string ``source`` and ``target`` and a ``weight``.

    Scores are initialised uniformly and sum to 1. Dangling nodes distribute their score across all nodes.
    ``edges`` is read more than once, so it should be materialized. If the edge count is small enough, all
    iterations run in a single task to avoid the overhead of a shuffle per iteration.
    """
    edges = edges.select("source", "target", "weight")
    if fits_one_task(edges, max_task_edges):
        iterate = partial(_iterate_in_task, damping=damping, iterations=iterations)
        return edges.coalesce(1).mapInPandas(iterate, "node string, score double")
    return _iterate_by_joins(edges, damping, iterations)


def _iterate_by_joins(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transition_prob = (col("weight") / col("outflow")).alias("share")
    links = edges.join(out_weights, "source").select(
        col("source").alias("node"), "target", transition_prob
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    links = materialize(links.union(nodes.select("node", "node", lit(0.0))), "links")

    node_count = nodes.count()
    scores = nodes.withColumn("score", lit(1 / node_count))
    for _ in range(iterations):
        incoming_score = (damping * F.sum(col("score") * col("share"))).alias("score")
        contributions = materialize(
            links.join(scores, "node").groupBy("target").agg(incoming_score), "scores"
        )
        # The score not propagated along edges is the random jump plus the score of dangling nodes.
        base_score = (1 - contributions.agg(F.sum("score")).first()[0]) / node_count
        scores = contributions.select(
            col("target").alias("node"), (col("score") + base_score).alias("score")
        )
    return scores


def _iterate_in_task(
    batches: Iterator[pd.DataFrame], damping: float, iterations: int
) -> Iterator[pd.DataFrame]:
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pd.concat(edge_batches)
    codes, nodes = pd.factorize(pd.concat([edges["source"], edges["target"]]))
    source, target = np.split(codes, 2)
    weight = edges["weight"].to_numpy(float)
    transition_prob = weight / np.bincount(source, weight)[source]

    score = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        contributions = damping * np.bincount(
            target, score[source] * transition_prob, len(nodes)
        )
        score = contributions + (1 - contributions.sum()) / len(nodes)
    yield pd.DataFrame({"node": nodes, "score": score})
