"""Find near-duplicate embeddings with an NN-descent neighbor graph (Dong, Charikar and Li, 2011).

A link is an edge whose cosine similarity is at or above the threshold.

1. Deduplicate identical vectors into one node, and initialize neighbor lists with random projections.
2. Compare each node's neighbors with each other, iterating until no new link is found. Increase the
   capacity of the neighbor lists when they fill up with links.
3. Repeat steps 1 and 2 enough times to find an isolated pair at the threshold in a graph of this size,
   then for as long as recall may be too low. Recall is audited by comparing blocks of sampled nodes
   with all other nodes.
4. Extract the links. Around nodes whose lists are still saturated, count all links exactly, in tiles.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.kernels.arrays import to_matrix
from ambit.limits import estimate_task_count
from ambit.llm.batches import (
    map_small_groups,
    expand_run_indices,
    find_run_boundaries,
    to_utf8_buffers,
)
from ambit.llm.classes import (
    filter_cross_group_pairs,
    assign_duplicate_clusters,
    find_connected_components,
    deduplicate_nodes,
)
from ambit.llm.columns import uniform
from ambit.llm.tiles import SimilarityMeasure, compute_exact_links
from ambit.operators.arrow import map_chunks
from ambit.operators.ranking import top_n_per_group
from ambit.scratch import checkpointed

_SKETCH_BITS = 256
_N_TREES = 16
_LIST_GROWTH_FACTOR = 4
_MAX_RESEED_ATTEMPTS = 15
# When links are rare, audit up to this fraction of the nodes or this many blocks, whichever is larger.
_AUDIT_SHARE, _AUDIT_BLOCKS = 0.01, 8
# Probability that a sampled audit accepts a graph whose recall is below the target.
_AUDIT_SIGNIFICANCE_LEVEL = 0.05
_NEIGHBOR_SCHEMA = "node bigint, other bigint, cosine double"


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for an NN-descent search."""

    threshold: float = 0.9
    """Minimum cosine similarity for a link."""

    neighbors: int = 8
    """Initial link capacity of a neighbor list, and the number of below-threshold neighbors it also holds."""

    most_links: int = 32
    """Maximum link capacity of a neighbor list. Nodes with more links fall back to exact counting."""

    recall: float = 0.99
    """Target recall: the mean fraction of a node's links that the audit must find in the graph."""

    audit_rows: int = 2000
    """Average number of nodes per audit block. Each block is sent to every task and compared with all nodes."""

    attempts: int | None = None
    """Maximum number of seeding rounds. Defaults to the minimum required for the graph size plus 15.

    A warning is issued if the target recall is not reached within this limit.
    """

    block_rows: int = 512
    """Number of nodes per random projection tree leaf, and per block during exact counting."""

    seed: int = 0

    def __post_init__(self) -> None:
        require_at_least(1, neighbors=self.neighbors, audit_rows=self.audit_rows)
        if self.attempts is not None:
            require_at_least(1, attempts=self.attempts)
        require_at_least(
            self.neighbors, most_links=self.most_links, block_rows=self.block_rows
        )
        if not 0 < self.threshold < 1:
            raise ValueError(
                f"threshold must lie between 0 and 1, got {self.threshold}"
            )

    @property
    def least_cosine(self) -> float:
        """Minimum cosine similarity for a candidate neighbor: four sketch standard errors below the threshold."""
        bit_flip_prob = math.acos(self.threshold) / math.pi
        return math.cos(
            math.pi
            * (
                bit_flip_prob
                + 4 * math.sqrt(bit_flip_prob * (1 - bit_flip_prob) / _SKETCH_BITS)
            )
        )

    @property
    def allowed_miss(self) -> float:
        """Allowed false negative rate, clamped strictly between 0 and 1 for probability calculations."""
        return min(max(1 - self.recall, 1e-6), 1 - 1e-6)

    def least_seedings(self, n_nodes: int, n_tasks: int) -> int:
        """Return the minimum number of seeding rounds for the target recall.

        After this many rounds, an isolated pair at the threshold has shared a leaf with probability
        ``recall``. The pair must match on one sign bit per tree level. Two extra levels account for
        leaves that straddle splits and for hyperplanes that are not independent. A leaf is never
        larger than one task's partition.
        """
        n_leaves = max(1, n_nodes / self.block_rows, n_tasks / _N_TREES)
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** (
            math.log2(n_leaves) + 2
        )
        return math.ceil(
            math.log(self.allowed_miss) / (_N_TREES * math.log1p(-collision_prob))
        )


@dataclass(frozen=True)
class _RecallAudit:
    """Ground truth for recall: ``truth`` has the exact link count (``n_true``) of ``n_linked`` linked nodes."""

    truth: DataFrame
    n_linked: int
    is_complete: bool

    def can_measure(self, config: NNDescentConfig) -> bool:
        """Return whether the audit covers all nodes, or twice the linked nodes needed to accept perfect recall."""
        return self.is_complete or self.n_linked * config.allowed_miss >= -2 * math.log(
            _AUDIT_SIGNIFICANCE_LEVEL
        )

    def doubts(self, recall: float, config: NNDescentConfig) -> bool:
        """Return whether ``recall`` is below the target or, in a large enough sample, not significantly above it."""
        if recall < config.recall or self.is_complete or not self.can_measure(config):
            return recall < config.recall
        # Hoeffding's bound in KL divergence form, which holds for fractions as well as binary outcomes.
        outcomes = (
            (recall, 1 - config.allowed_miss),
            (1 - recall, config.allowed_miss),
        )
        kl_divergence = sum(
            observed * math.log(observed / expected)
            for observed, expected in outcomes
            if observed
        )
        return self.n_linked * kl_divergence < -math.log(_AUDIT_SIGNIFICANCE_LEVEL)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the key, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each input row.

    Rows are linked if their double-precision cosine similarity meets the threshold; there are no false
    positives. ``component_id`` is the smallest key in the connected component, and rows with that key
    are marked ``kept``. Duplicate rows are linked like any identical vectors. Keys need not be unique;
    a null key is never the ID of a component that has a non-null key. Vectors that are null, empty or
    zero, or contain a null or non-finite element, have no links. Vectors of different dimensions are
    never linked to each other.

    If links are too rare to estimate recall from a sample, ``audited_recall`` is null and a warning is
    issued. Recall then depends on the number of seeding rounds, which grows with the table size.
    """
    values = F.col(vector_col)
    is_valid = F.forall(values, lambda value: F.abs(value) < math.inf) & F.exists(
        values, lambda value: value != 0
    )
    digest = F.struct(
        F.xxhash64(values).alias("low"),
        F.xxhash64(F.size(values), values).alias("high"),
    )
    rows = vectors.select(
        F.col(key_col).alias("id"),
        F.when(is_valid, digest).alias("digest"),
        values.alias("item"),
    )
    nodes = deduplicate_nodes(rows, F.first("item").alias("item"))
    graph, recall = _build_neighbor_graph(nodes, config)
    clusters = assign_duplicate_clusters(
        rows, nodes, checkpointed(_summarize_links(graph, nodes, config))
    )
    return clusters.select(
        F.col("id").alias(key_col),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.expr("id <=> class_id AS kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def cosines(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise cosine similarities between two blocks of vectors of the same dimension."""
    return _normalize_rows(left) @ _normalize_rows(right).T


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    matrix = to_matrix(vectors).astype(np.float64)
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(nodes: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dims = nodes["item"].combine_chunks().value_lengths().to_numpy()
    return ((int(dim), nodes.filter(dims == dim)) for dim in np.unique(dims))


def _propose_neighbors(
    node_ids: np.ndarray,
    similarities: np.ndarray,
    config: NNDescentConfig,
    capacity: int,
) -> dict[str, np.ndarray]:
    """From a cosine matrix, select up to ``capacity`` links per node plus its nearest below-threshold neighbors."""
    rows, columns = np.nonzero(similarities >= config.least_cosine)
    rows, columns = (
        indices[node_ids[rows] != node_ids[columns]] for indices in (rows, columns)
    )
    scores = similarities[rows, columns].astype(np.float64)
    is_link = scores >= config.threshold
    pair_hashes = (node_ids[rows] * 31 + node_ids[columns]).astype(
        np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    order = np.lexsort((np.where(is_link, pair_hashes, -scores), is_link, rows))
    _, ranks = expand_run_indices(
        np.diff(find_run_boundaries(rows[order], is_link[order]))
    )
    selected = order[ranks < np.where(is_link[order], capacity, config.neighbors)]
    return {
        "node": node_ids[rows[selected]],
        "other": node_ids[columns[selected]],
        "cosine": scores[selected],
    }


def _merge_neighbor_lists(
    edges: DataFrame, config: NNDescentConfig, capacity: int
) -> DataFrame:
    """Merge candidate edges into neighbor lists and add each list's ``n_links``.

    All links are equally valid, so a full list selects them pseudorandomly by hash. The nearest ones
    would all fall in the node's own dense cluster and crowd out links to adjacent clusters.
    """
    merged = edges.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
    )
    flagged = merged.withColumn("is_link", F.col("cosine") >= config.threshold)
    order = [
        F.when(F.col("is_link"), F.xxhash64("node", "other")),
        F.desc("cosine"),
        "other",
    ]
    top_edges = top_n_per_group(flagged, ["node", "is_link"], order, capacity)
    retained = top_edges.where(
        F.col("is_link") | (F.col("place") <= config.neighbors)
    ).drop("place")
    return checkpointed(
        retained.withColumn(
            "n_links", F.count_if("is_link").over(Window.partitionBy("node"))
        )
    )


def _build_neighbor_graph(
    nodes: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Return the neighbor graph and its recall, which is ``None`` if the audit cannot measure it."""
    n_nodes = nodes.count()
    audit = _build_recall_audit(nodes, n_nodes, config)
    min_attempts = config.least_seedings(n_nodes, estimate_task_count(nodes))
    max_attempts = config.attempts or min_attempts + _MAX_RESEED_ATTEMPTS
    graph = None
    for attempt in range(max_attempts):
        graph = _refine_graph(
            _init_neighbor_lists(nodes, config, attempt), graph, nodes, config
        )
        if attempt + 1 >= min(min_attempts, max_attempts) and not audit.doubts(
            recall := _estimate_recall(graph, audit, config), config
        ):
            break
    else:
        warnings.warn(
            f"the audited recall is {recall:.4f}, too low for the target of {config.recall}",
            stacklevel=3,
        )
    if audit.can_measure(config):
        return graph, recall
    details = f"the graph was seeded {attempt + 1} times, and its size calls for {min_attempts}"
    warnings.warn(
        f"recall is unmeasured, as only {audit.n_linked} audited nodes have links; {details}",
        stacklevel=3,
    )
    return graph, None


def _init_neighbor_lists(
    nodes: DataFrame, config: NNDescentConfig, attempt: int
) -> DataFrame:
    """Build initial neighbor lists, estimating cosine similarity from the sign bits of random projections.

    Sorting by a slice of the sign bits and splitting the result into equal chunks gives the leaves of a
    balanced random projection tree, which avoids skew. Only the 32-byte sketches are shuffled.
    """

    def compute_sketches(chunk: pa.Table) -> pa.Table:
        tables = []
        for dim, group in _group_by_dimension(chunk):
            planes = np.random.default_rng([config.seed, attempt]).normal(
                size=(dim, _SKETCH_BITS)
            )
            signs = pa.array(
                map(
                    bytes,
                    np.packbits(_normalize_rows(group["item"]) @ planes > 0, axis=1),
                ),
                pa.binary(),
            )
            tables.append(
                pa.table(
                    {
                        "node": group["node"],
                        "length": np.full(len(group), dim),
                        "signs": signs,
                    }
                )
            )
        return pa.concat_tables(tables)

    def find_leaf_neighbors(leaf: pa.Table) -> pa.Table:
        bits = np.unpackbits(
            to_utf8_buffers(leaf["signs"].combine_chunks())[0]
        ).reshape(len(leaf), _SKETCH_BITS)
        signs = bits.astype(np.float32) * 2 - 1
        dims = leaf["length"].to_numpy()
        estimates = np.sin(signs @ signs.T * (math.pi / 2 / _SKETCH_BITS))
        estimates[dims[:, None] != dims] = -np.inf
        return pa.table(
            _propose_neighbors(
                leaf["node"].to_numpy(), estimates, config, config.neighbors
            )
        )

    sketches = map_chunks(
        nodes.select("node", "item"),
        compute_sketches,
        "node bigint, length bigint, signs binary",
    )
    tree_sketches = checkpointed(sketches).withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(_N_TREES - 1)))
    )
    sign_slice = F.substring(
        F.concat("signs", "signs"),
        F.col("tree") * (_SKETCH_BITS // 8 // _N_TREES) + 1,
        F.lit(8),
    )
    order = ["length", "tree", sign_slice, "node"]
    sorted_sketches = tree_sketches.repartitionByRange(
        estimate_task_count(nodes), *order
    ).sortWithinPartitions(*order)
    edges = map_chunks(
        sorted_sketches, find_leaf_neighbors, _NEIGHBOR_SCHEMA, config.block_rows
    )
    return _merge_neighbor_lists(
        edges.withColumn("is_new", F.lit(True)), config, config.neighbors
    )


def _refine_graph(
    seed_edges: DataFrame,
    graph: DataFrame | None,
    nodes: DataFrame,
    config: NNDescentConfig,
) -> DataFrame:
    """Refine ``graph``, starting from the neighborhoods in ``seed_edges``, until an iteration finds no new link."""
    capacity = config.neighbors if graph is None else config.most_links
    active = seed_edges
    while True:
        edges = _run_local_joins(active, nodes, config, capacity).withColumn(
            "is_new", F.lit(True)
        )
        if graph is not None:
            edges = edges.union(graph.select("node", "other", "cosine", F.lit(False)))
        graph = _merge_neighbor_lists(edges, config, capacity)
        is_unsaturated = F.col("n_links") < config.most_links
        n_new, max_degree = graph.agg(
            F.count_if(is_unsaturated & F.col("is_new") & F.col("is_link")),
            F.max("n_links"),
        ).first()
        if max_degree == capacity < config.most_links:
            capacity = min(capacity * _LIST_GROWTH_FACTOR, config.most_links)
            active = graph.withColumn("is_new", F.lit(True))
        elif n_new:
            active = graph.where(is_unsaturated)
        else:
            return graph


def _run_local_joins(
    edges: DataFrame, nodes: DataFrame, config: NNDescentConfig, capacity: int
) -> DataFrame:
    """For each node with a new edge, compare its neighbors and a sample of its reverse neighbors pairwise."""
    forward = edges.selectExpr(
        "node AS hub", "explode(array(node, other)) AS node", "is_new"
    )
    reverse = edges.selectExpr("other AS hub", "node", "is_new")
    reverse_sample = top_n_per_group(
        reverse,
        ["hub"],
        [F.desc("is_new"), F.xxhash64("hub", "node")],
        config.neighbors,
    )
    candidates = forward.union(
        reverse_sample.selectExpr("hub", "explode(array(hub, node))", "is_new")
    )
    neighborhoods = candidates.groupBy("hub").agg(
        F.collect_set("node").alias("nodes"), F.max("is_new").alias("is_new")
    )
    members = neighborhoods.where("is_new").select(
        "hub", F.explode("nodes").alias("node")
    )

    def find_neighbors(group: pa.RecordBatch) -> dict[str, np.ndarray]:
        unit_vectors = _normalize_rows(group["item"])
        return _propose_neighbors(
            group["node"].to_numpy(), unit_vectors @ unit_vectors.T, config, capacity
        )

    return map_small_groups(
        members.join(nodes.select("node", "item"), "node"),
        ["hub"],
        find_neighbors,
        _NEIGHBOR_SCHEMA,
    )


def _build_recall_audit(
    nodes: DataFrame, n_nodes: int, config: NNDescentConfig
) -> _RecallAudit:
    """Compute ground truth for random blocks of nodes until enough have links or the audit limit is reached."""
    n_blocks = max(1, math.ceil(n_nodes / config.audit_rows))
    block_id = F.floor(
        uniform("digest", seed=config.seed) * (n_nodes / config.audit_rows)
    )
    ground_truth = None
    for block in range(max(_AUDIT_BLOCKS, math.ceil(_AUDIT_SHARE * n_blocks))):
        sample = nodes.where(block_id == block).select("node", "item").toArrow()
        block_truth = _compute_ground_truth(nodes, sample, config)
        ground_truth = checkpointed(
            block_truth
            if ground_truth is None
            else block_truth.union(ground_truth.coalesce(1))
        )
        audit = _RecallAudit(ground_truth, ground_truth.count(), block + 1 == n_blocks)
        if audit.can_measure(config):
            break
    return audit


def _compute_ground_truth(
    nodes: DataFrame, sample: pa.Table, config: NNDescentConfig
) -> DataFrame:
    """Count each sampled node's links (``n_true``) by blockwise brute force, omitting nodes with no links."""
    queries = {
        dim: (group["node"].to_numpy(), _normalize_rows(group["item"]))
        for dim, group in _group_by_dimension(sample)
    }

    def count_links(chunk: pa.Table) -> pa.Table:
        matches = [np.zeros(0, np.int64)]
        for dim, group in _group_by_dimension(chunk):
            if dim in queries:
                query_ids, query_vectors = queries[dim]
                rows, columns = np.nonzero(
                    query_vectors @ _normalize_rows(group["item"]).T >= config.threshold
                )
                matches.append(
                    query_ids[rows][
                        query_ids[rows] != group["node"].to_numpy()[columns]
                    ]
                )
        return pa.table(
            list(np.unique(np.concatenate(matches), return_counts=True)),
            ["node", "n_true"],
        )

    counts = map_chunks(
        nodes.select("node", "item"),
        count_links,
        "node bigint, n_true bigint",
        config.block_rows,
    )
    return counts.groupBy("node").agg(F.sum("n_true").alias("n_true"))


def _estimate_recall(
    graph: DataFrame, audit: _RecallAudit, config: NNDescentConfig
) -> float:
    """Return mean recall over audited nodes, capping true counts at the list capacity; 1 if no link is missing."""
    if not audit.n_linked:
        return 1.0
    link_counts = (
        graph.join(F.broadcast(audit.truth), "node")
        .select("node", "n_links", "n_true")
        .distinct()
    )
    node_recall = F.least(
        F.col("n_links") / F.least("n_true", F.lit(config.most_links)), F.lit(1)
    )
    return round(
        (link_counts.agg(F.sum(node_recall)).first()[0] or 0.0) / audit.n_linked, 6
    )


def _summarize_links(
    graph: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Summarize the graph's links for clustering, using exact counts within groups around saturated nodes."""
    saturated_edges = graph.where(F.col("n_links") >= config.most_links)
    saturated_nodes = checkpointed(
        saturated_edges.selectExpr("node AS other").distinct()
    )
    incident_edges = saturated_edges.select("node", "other").union(
        graph.join(saturated_nodes, "other").select("node", "other")
    )
    groups = find_connected_components(incident_edges)
    # By the triangle inequality, two vectors within half the threshold angle of a third are linked.
    core_threshold = math.sqrt((1 + config.threshold) / 2)
    measure = SimilarityMeasure(
        cosines,
        config.threshold,
        lambda vectors: _normalize_rows(vectors).mean(axis=0),
        lambda _: F.lit(core_threshold),
    )
    exact_links = compute_exact_links(
        nodes.join(groups.toDF("node", "group"), "node"), measure, config.block_rows
    )

    graph_links = filter_cross_group_pairs(
        graph.where("is_link").select("node", "other"), groups
    )
    for endpoint in ("a", "b"):
        graph_links = graph_links.join(
            nodes.selectExpr(f"node AS {endpoint}", f"copies AS copies_{endpoint}"),
            endpoint,
        )
    return exact_links.union(
        graph_links.selectExpr("stack(2, a, copies_b, a, b, copies_a, a)")
    )
