"""Connected components of an edge table."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.limits import get_limits
from ambit.operators.joins import lookup_join
from ambit.scratch import checkpointed


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying each ``node``'s connected component in ``edges`` (``a``, ``b``).

    Until the edges fit in one task, each node is contracted into the node with the smallest hash in
    its neighborhood (Lacki, Mirrokni and Wlodarczyk, 2018). Each iteration removes a constant
    fraction of the nodes, even on long chains. A single task then resolves the remaining graph.
    """
    nodes = nodes.withColumn("component", F.col("node"))
    edges = checkpointed(edges.select("a", "b"))
    for seed in itertools.count():
        n_edges = edges.count()
        if n_edges <= get_limits(edges).task_rows:
            roots = edges.groupBy().applyInArrow(_find_roots, "old bigint, new bigint")
            return _relabel_nodes(nodes, "component", roots, 2 * n_edges)
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("old"), "a", "b")
        neighbors = endpoints.select("old", F.explode(F.array("a", "b")).alias("new"))
        node_hash = F.xxhash64("new", F.lit(seed))
        mapping = checkpointed(
            neighbors.groupBy("old").agg(F.min_by("new", node_hash).alias("new"))
        )
        nodes = checkpointed(_relabel_nodes(nodes, "component", mapping, 2 * n_edges))
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, 2 * n_edges), "b", mapping, 2 * n_edges
        )
        remaining = relabeled.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = checkpointed(remaining.distinct())


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, max_mapping_rows: int
) -> DataFrame:
    joined = lookup_join(
        df, mapping.toDF(column, "_new"), [column], "left", max_mapping_rows
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")


def _find_roots(edges: pa.Table) -> pa.Table:
    nodes, (a, b) = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"old": nodes, "new": nodes[root]})
