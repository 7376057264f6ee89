"""Jaccard similarity self-join on word n-gram sets using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

1. Deduplicate texts with identical sets into one node, represented by a MinHash sketch.
2. Recursively split the nodes into buckets keyed by tokens sampled from their sketches.
3. Compare small buckets by brute force. Pairs with sufficiently similar sketches become candidates.
4. Verify candidates against their full sets: pairwise, or as one group where they are dense.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.functions.names import make_temp_column_name
from ambit.kernels.arrays import to_list_array, to_matrix
from ambit.llm.batches import map_small_groups, iter_text_slices
from ambit.llm.classes import (
    filter_cross_group_pairs,
    assign_duplicate_clusters,
    coalesce_and_checkpoint,
    find_connected_components,
    deduplicate_nodes,
    find_local_roots,
)
from ambit.llm.screening import split_by_bloom_filter
from ambit.llm.shingles import (
    Shingler,
    jaccard_similarities,
    majority_set,
    compute_minhash_sketches,
)
from ambit.llm.tiles import SimilarityMeasure, compute_exact_links
from ambit.operators.joins import lookup_join
from ambit.scratch import checkpointed

_SKETCH_SIZE = 128
_TOKENS_PER_SPLIT = 3
# Expected number of child buckets that contain both nodes of a pair exactly at the threshold.
_EXPECTED_SURVIVING_CHILDREN = 1.5
_DENSITY_SAMPLES = 6
# A node with more candidates than this in a bucket is grouped with them instead of emitting pairs.
_MAX_LISTED_CANDIDATES = 8


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Configuration for a Jaccard similarity self-join."""

    threshold: float = 0.8
    """Minimum Jaccard similarity for two texts to be linked."""

    n_words: int = 5
    """Number of words per shingle."""

    recall: float = 0.999
    """Minimum probability of finding a pair exactly at the threshold. More similar pairs have higher recall."""

    bucket_rows: int = 512
    """Maximum number of nodes in a bucket that one task compares by brute force."""

    seed: int = 0

    def __post_init__(self) -> None:
        require_at_least(1, n_words=self.n_words, bucket_rows=self.bucket_rows)
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @property
    def n_children(self) -> int:
        """Number of child buckets a node is assigned to at each split."""
        return math.ceil(
            _EXPECTED_SURVIVING_CHILDREN / self.threshold**_TOKENS_PER_SPLIT
        )

    @property
    def n_runs(self) -> int:
        """Number of runs needed for bucketing to use at most half the false-negative budget, ``1 - recall``.

        At any depth, one run's chance of missing a link is bounded by its branching process's extinction probability.
        """
        collision_prob = self.threshold**_TOKENS_PER_SPLIT
        miss_prob = 0.0
        for _ in range(200):
            miss_prob = (1 - collision_prob * (1 - miss_prob)) ** self.n_children
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1

    @property
    def least_agreement(self) -> int:
        """Minimum matching sketch tokens for a candidate pair. Uses the other half of the false-negative budget."""
        n = _SKETCH_SIZE
        p = self.threshold
        miss_prob = 0.0
        for n_matches in range(n):
            miss_prob += (
                math.comb(n, n_matches) * p**n_matches * (1 - p) ** (n - n_matches)
            )
            if miss_prob > (1 - self.recall) / 2:
                return n_matches
        return n


def cluster_by_jaccard(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_links`` and ``class_id`` (the smallest key in the cluster) for each input row.

    Two rows are linked if the Jaccard similarity of their full shingle sets meets the threshold.
    There are no false positives, and every link within a cluster is counted. Words must match
    exactly, and a text shorter than a shingle counts as one shingle. Repeated rows are treated like
    any other duplicates. Keys need not be unique, and null keys sort last. Texts that are null or
    contain no words are never linked.
    """
    clusters = _cluster_texts(
        docs.select(_identity(key, text), text).toDF("id", "text"),
        config,
        count_links=True,
    )
    return clusters.select(
        F.col("id.key").alias(key), "n_links", F.col("class_id.key").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each ``cluster_by_jaccard`` cluster, with all its columns.

    Ties are broken by a hash of the text. Among rows with the same key and text, an arbitrary one is kept.
    Rows that a Bloom filter identifies as unlinked are not shuffled.
    """
    dedup_key_col = make_temp_column_name("identity", docs)
    keyed_docs = docs.withColumn(dedup_key_col, _identity(key, text))
    clusters = _cluster_texts(
        keyed_docs.select(dedup_key_col, text).toDF("id", "text"),
        config,
        count_links=False,
    )
    dedup_flags = checkpointed(
        clusters.selectExpr("id", "n_links > 0", "id = class_id").toDF(
            dedup_key_col, "linked", "stays"
        )
    )
    candidate_docs, unique_docs = split_by_bloom_filter(
        keyed_docs, dedup_flags.where("linked"), dedup_key_col
    )
    representatives = _deduplicate_by_key(candidate_docs, dedup_key_col).join(
        dedup_flags.where("stays").select(dedup_key_col), dedup_key_col, "left_semi"
    )
    return unique_docs.drop(dedup_key_col).union(representatives.drop(dedup_key_col))


def _identity(key: str, text: str) -> Column:
    """Build a composite key whose text hash distinguishes rows sharing a key. Sorts by key, nulls last."""
    return F.struct(
        F.isnull(key).alias("has_no_key"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text_hash"),
    )


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``.

    Spark drops duplicates map-side, and a later join on ``key`` reuses the shuffle and sort.
    """
    row_number_col = make_temp_column_name("place", df)
    numbered = df.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered.where(F.col(row_number_col) == 1).drop(row_number_col)


def _cluster_texts(
    texts: DataFrame, config: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    """Cluster (``id``, ``text``) rows and return the output of ``assign_duplicate_clusters``.

    The texts are scanned twice: once for sketches and once for the candidates' shingle sets.
    """

    @F.arrow_udf("digest binary, sketch array<smallint>")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shingle_sets in map(
            Shingler(config.n_words).sets, iter_text_slices(batches)
        ):
            shingle_hashes = (shingles.values.to_numpy() for shingles in shingle_sets)
            digests = [
                (
                    hashlib.blake2b(hashes, digest_size=16).digest()
                    if len(hashes)
                    else None
                )
                for hashes in shingle_hashes
            ]
            sketches = to_list_array(
                compute_minhash_sketches(shingle_sets, _SKETCH_SIZE, config.seed)
            )
            yield pa.StructArray.from_arrays(
                [pa.array(digests, pa.binary()), sketches], ["digest", "sketch"]
            )

    @F.arrow_udf("array<bigint>")
    def compute_shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Shingler(config.n_words).sets, iter_text_slices(batches))

    def get_core_threshold(max_similarity: Column) -> Column:
        # Jaccard distance obeys the triangle inequality. Counting links requires every pair in the core to
        # be linked; clustering only requires each member to be linked to the one nearest the consensus.
        return (
            F.lit((1 + config.threshold) / 2)
            if count_links
            else 1 + config.threshold - max_similarity
        )

    signatures = checkpointed(
        texts.select("id", compute_signatures("text").alias("summary")).select(
            "id", "summary.*"
        )
    )
    nodes = deduplicate_nodes(signatures, F.first("sketch").alias("sketch"))
    groups = _build_candidate_groups(
        checkpointed(_generate_candidate_edges(nodes.select("node", "sketch"), config))
    )
    candidates = checkpointed(
        nodes.join(groups, "node").selectExpr(
            "first_id AS id", "root AS group", "node", "copies"
        )
    )
    candidate_texts, _ = split_by_bloom_filter(texts, candidates, "id")
    members = (
        _deduplicate_by_key(candidate_texts, "id")
        .join(candidates, "id")
        .withColumn("item", compute_shingle_sets("text"))
    )
    links = compute_exact_links(
        members,
        SimilarityMeasure(
            jaccard_similarities, config.threshold, majority_set, get_core_threshold
        ),
        config.bucket_rows,
    )
    return assign_duplicate_clusters(signatures, nodes, checkpointed(links))


def _build_candidate_groups(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its dense group, and to a negative ``root`` for each of its pairs.

    Keeping pairs separate prevents a long chain of near-duplicates from merging into one large group.
    """
    dense_groups = find_connected_components(edges.where("is_dense").drop("is_dense"))
    pairs = filter_cross_group_pairs(
        edges.where("NOT is_dense").drop("is_dense"), dense_groups
    )
    pair_groups = checkpointed(
        pairs.withColumn("root", -1 - F.monotonically_increasing_id())
    )
    return dense_groups.union(pair_groups.selectExpr("explode(array(a, b))", "root"))


def _generate_candidate_edges(nodes: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Generate candidate edges (``node``, ``other``). Where ``is_dense``, emit only enough to connect the group.

    All runs are processed together. An oversized bucket is split again, unless its members are so
    similar that splitting would increase the number of pairs. In that case they all become candidates.
    """
    parents = nodes.withColumn(
        "path", F.explode(F.sequence(F.lit(1), F.lit(config.n_runs)))
    )
    small_buckets = []
    edges = []
    n_parents = nodes.count() * config.n_runs
    while True:
        children = _split_buckets(parents, config)
        n_rows = n_parents * config.n_children
        bucket_sizes = children.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("root")
        )
        oversized = coalesce_and_checkpoint(
            bucket_sizes.where(F.col("size") > config.bucket_rows), n_rows
        )
        n_oversized, n_parents = oversized.agg(F.count("*"), F.sum("size")).first()
        small_buckets.append(
            lookup_join(
                children.select("path", "node"),
                oversized,
                ["path"],
                "left_anti",
                n_oversized,
            )
        )
        if not n_oversized:
            return reduce(
                DataFrame.union,
                edges,
                _compare_bucket_pairs(
                    reduce(DataFrame.unionByName, small_buckets), nodes, config
                ),
            )
        members = coalesce_and_checkpoint(
            lookup_join(children, oversized, ["path"], lookup_rows=n_oversized), n_rows
        )
        is_dense = (
            config.n_children * F.pow(_mean_sketch_similarity(), _TOKENS_PER_SPLIT) >= 1
        )
        density_flags = coalesce_and_checkpoint(
            members.groupBy("path").agg(is_dense.alias("is_dense")), n_parents
        )
        flagged_members = lookup_join(
            members, density_flags, ["path"], lookup_rows=n_oversized
        )
        edges.append(
            flagged_members.where("is_dense").select("node", "root", "is_dense")
        )
        parents = flagged_members.where("NOT is_dense")


def _split_buckets(parents: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Extend each ``path`` with the node's sketch tokens, sampled at positions that depend only on the path."""

    def build_child_path(child_index: int) -> Column:
        position_hashes = (
            F.xxhash64("path", F.lit(child_index), F.lit(step))
            for step in range(_TOKENS_PER_SPLIT)
        )
        tokens = (
            F.col("sketch")[F.pmod(position_hash, F.lit(_SKETCH_SIZE))]
            for position_hash in position_hashes
        )
        return F.xxhash64("path", F.lit(child_index), *tokens)

    return parents.select(
        F.explode(F.array(*map(build_child_path, range(config.n_children)))).alias(
            "path"
        ),
        "node",
        "sketch",
    )


def _mean_sketch_similarity() -> Column:
    """Build an aggregate for the mean pairwise fraction of matching tokens in a hash-based sample of sketches."""
    samples = [
        F.min_by("sketch", F.xxhash64("path", "sketch", F.lit(i)))
        for i in range(_DENSITY_SAMPLES)
    ]
    match_counts = [
        F.size(F.array_remove(F.zip_with(a, b, lambda x, y: x == y), False))
        for a, b in combinations(samples, 2)
    ]
    return sum(match_counts) / (len(match_counts) * _SKETCH_SIZE)


def _compare_bucket_pairs(
    buckets: DataFrame, nodes: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Compare all sketch pairs in each small bucket. Most nodes are in singleton buckets and skip the sketch join."""
    min_matches = config.least_agreement

    def find_bucket_edges(bucket: pa.RecordBatch) -> dict[str, np.ndarray]:
        order = bucket["node"].to_numpy().argsort()
        members = bucket["node"].to_numpy()[order]
        sketches = to_matrix(bucket["sketch"])[order]
        is_candidate = (sketches[:, None] == sketches).sum(
            axis=2, dtype=np.uint8
        ) >= min_matches
        a, b = np.nonzero(is_candidate & (members[:, None] < members))
        is_high_degree = is_candidate.sum(axis=1) - 1 > _MAX_LISTED_CANDIDATES
        is_sparse = ~(is_high_degree[a] | is_high_degree[b])
        roots = find_local_roots(len(members), a[~is_sparse], b[~is_sparse])
        non_roots = np.flatnonzero(members[roots] != members)
        endpoints = np.hstack(
            [[a[is_sparse], b[is_sparse]], [non_roots, roots[non_roots]]]
        )
        is_dense = np.repeat([False, True], [is_sparse.sum(), len(non_roots)])
        return {
            "node": members[endpoints[0]],
            "other": members[endpoints[1]],
            "is_dense": is_dense,
        }

    non_singletons = buckets.withColumn(
        "size", F.count("*").over(Window.partitionBy("path"))
    ).where("size > 1")
    with_sketches = non_singletons.drop("size").join(nodes, "node")
    return map_small_groups(
        with_sketches,
        ["path"],
        find_bucket_edges,
        "node bigint, other bigint, is_dense boolean",
    )
