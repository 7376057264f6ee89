"""Duplicate clustering: collapse exact duplicates into nodes, then group linked nodes into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.limits import estimate_task_count
from ambit.scratch import checkpointed


def coalesce_and_checkpoint(df: DataFrame, n_rows: int | None) -> DataFrame:
    """Coalesce to suit ``n_rows``, if given, and checkpoint, so that iterations use fewer tasks as the data shrinks."""
    return checkpointed(
        df if n_rows is None else df.coalesce(estimate_task_count(df, n_rows))
    )


def deduplicate_nodes(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Assign a ``node`` id to each non-null ``digest``, with its smallest id (``first_id``) and row count (``copies``).

    ``extra_aggs`` are additional aggregate expressions. Duplicates are combined map-side before the
    shuffle, and the checkpoint keeps the generated ids stable.
    """
    groups = df.where("digest IS NOT NULL").groupBy("digest")
    nodes = groups.agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), *extra_aggs
    )
    return checkpointed(nodes.withColumn("node", F.monotonically_increasing_id()))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its component's smallest node, ``root``.

    Self-loops are ignored. A node's parent is its smallest neighbor. Each iteration redirects parent
    edges to the grandparent and all other edges to the parents of their endpoints, until every
    component is a star (Liu and Tarjan, 2019). The edge count never grows, chains halve in length,
    and no task has to collect a whole component or all the edges of a high-degree node.
    """
    edges, n_endpoints = edges.toDF("a", "b"), None
    while True:
        oriented_edges = edges.where("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges = coalesce_and_checkpoint(oriented_edges.distinct(), n_endpoints)
        endpoints = edges.selectExpr("stack(2, a, b, b, NULL) AS (node, lower)")
        degrees = endpoints.groupBy("node").agg(
            F.min("lower").alias("parent"), F.count("*").alias("degree")
        )
        nodes = coalesce_and_checkpoint(degrees, n_endpoints)
        n_endpoints, n_unconverged = nodes.selectExpr(
            "sum(degree)", "count_if(parent IS NOT NULL AND degree > 1)"
        ).first()
        if not n_unconverged:
            return nodes.selectExpr("node", "coalesce(parent, node) AS root")
        parents = nodes.where("parent IS NOT NULL")
        for endpoint in ("a", "b"):
            edges = edges.join(
                parents.selectExpr(
                    f"node AS {endpoint}", f"parent AS above_{endpoint}"
                ),
                endpoint,
                "left",
            )
        edges = edges.selectExpr(
            "if(b = above_a, a, above_a) AS a", "coalesce(above_b, b) AS b"
        )


def filter_cross_group_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the distinct ``pairs``, ordered as ``a`` < ``b``, whose endpoints share no ``root`` in ``groups``."""
    pairs = (
        pairs.toDF("a", "b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    for endpoint in ("a", "b"):
        pairs = pairs.join(groups.toDF(endpoint, f"root_{endpoint}"), endpoint, "left")
    return pairs.where("root_a IS NULL OR NOT root_a <=> root_b").select("a", "b")


def find_local_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for a zero-indexed in-memory graph with edges ``a``-``b``."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[a] != root[b]).any():
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def assign_duplicate_clusters(
    df: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each row's ``id``, link count (``n_links``) and the smallest id in its cluster (``class_id``).

    Each row of ``links`` adds ``n_links`` to a ``node``'s count and puts it in the same cluster as ``root``.
    Exact duplicates are linked to each other. A row with a null digest forms a singleton cluster.
    """
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = find_connected_components(links.select("node", "root"))
    enriched_nodes = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    # Checkpoint both sides of the following joins so that Spark is free to split a skewed cluster or digest.
    linked_nodes = checkpointed(
        enriched_nodes.selectExpr(
            "digest",
            "first_id",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
        ).where("n_links > 0")
    )
    cluster_ids = checkpointed(
        linked_nodes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    )
    labels = linked_nodes.join(cluster_ids, "root").select(
        "digest", "n_links", "class_id"
    )
    labelled = df.select("id", "digest").join(labels, "digest", "left")
    return labelled.selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(class_id, id) AS class_id"
    )
