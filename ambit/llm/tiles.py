"""Exact similarity links within candidate groups, computed in bounded tiles without a table of pairs."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.llm.batches import map_small_groups
from ambit.llm.classes import find_local_roots
from ambit.operators.joins import lookup_join
from ambit.operators.ranking import top_n_per_group
from ambit.scratch import checkpointed

# An item with up to this many values counts as one row toward the block size; longer items count as more.
_VALUES_PER_ROW = 2048
_CONSENSUS_ROWS = 15
_ROUNDING_TOLERANCE = 1e-9


class SimilarityMeasure(NamedTuple):
    """Defines how items (numeric arrays) are compared."""

    similarities: Callable[[pa.ListArray, pa.ListArray], np.ndarray]
    """Computes the pairwise similarity matrix between two blocks of items."""

    threshold: float
    """Minimum similarity for two items to be linked."""

    consensus: Callable[[pa.ListArray], np.ndarray]
    """Builds a synthetic item that represents the center of the given items."""

    core: Callable[[Column], Column]
    """Maps a group's highest similarity to its consensus to the threshold for core membership.

    Core members do not need to be compared with each other.
    """


def compute_exact_links(
    members: DataFrame, measure: SimilarityMeasure, block_rows: int
) -> DataFrame:
    """Return (``node``, ``n_links``, ``root``) rows with the link counts and connectivity within each group.

    ``members`` has columns ``group``, ``node``, ``copies`` and ``item``. Each link is weighted by the
    neighbor's ``copies``. A group of up to ``block_rows`` rows is a single tile. Larger groups are
    hash-partitioned into blocks of about that size, and each pair of blocks forms a tile. Links within
    the core (the members close to the group's consensus) are counted in aggregate, so a group of
    near-duplicates takes linear time at any size. Each tile returns one row per linked member,
    regardless of the number of links.
    """
    load = F.least(
        F.greatest(F.size("item") / _VALUES_PER_ROW, F.lit(1)) / block_rows, F.lit(1)
    )
    members = checkpointed(
        members.select("group", "node", "copies", "item", load.alias("load"))
    )
    group_loads = members.groupBy("group").agg(F.sum("load").alias("load"))
    large_groups = checkpointed(group_loads.where("load > 1").select("group"))
    n_large = large_groups.count()
    small_group_members = lookup_join(
        members, large_groups, ["group"], "left_anti", n_large
    )
    tiles = small_group_members.selectExpr(
        "group", "node", "copies", "item", "0L AS block", "0L AS partner"
    )
    if not n_large:
        return _compare_tiles(tiles, measure)

    partitioned = _deal(
        lookup_join(members, large_groups, ["group"], "left_semi", n_large),
        measure,
        n_large,
    )
    n_paired_blocks = F.expr("rim_blocks + if(in_core, 0, core_blocks)")
    paired_block = F.explode(
        F.when(n_paired_blocks > 0, F.sequence(F.lit(0), n_paired_blocks - 1))
    ).alias("partner")
    tiles = tiles.union(
        partitioned.select("group", "node", "copies", "item", "block", paired_block)
    )
    core_links = partitioned.where("in_core").selectExpr(
        "node", "core_copies - copies AS n_links", "core_root AS root"
    )
    return _compare_tiles(tiles, measure).union(core_links)


def _deal(members: DataFrame, measure: SimilarityMeasure, n_groups: int) -> DataFrame:
    """Hash-partition members into blocks, adding ``in_core``, ``block`` and the group's layout columns.

    Non-core (rim) blocks are numbered first, followed by core blocks.
    """

    @F.arrow_udf(members.schema["item"].dataType)
    def compute_consensus(samples: pa.Array) -> pa.Array:
        return pa.array(
            [measure.consensus(sample.values).tolist() for sample in samples],
            samples.type.value_type,
        )

    @F.arrow_udf("double")
    def similarity_to_pivot(items: pa.Array, pivots: pa.Array) -> pa.Array:
        similarities = [
            measure.similarities(items[i : i + 1], pivots[i : i + 1]).item()
            for i in range(len(items))
        ]
        return pa.array(np.nan_to_num(similarities))

    sample = top_n_per_group(members, ["group"], [F.xxhash64("node")], _CONSENSUS_ROWS)
    pivots = sample.groupBy("group").agg(
        compute_consensus(F.collect_list("item")).alias("pivot")
    )
    with_pivot = lookup_join(members, pivots, ["group"])
    scored = checkpointed(
        with_pivot.withColumn("closeness", similarity_to_pivot("item", "pivot")).drop(
            "pivot"
        )
    )
    thresholds = scored.groupBy("group").agg(
        (measure.core(F.max("closeness")) + _ROUNDING_TOLERANCE).alias("border")
    )
    with_threshold = lookup_join(
        scored, checkpointed(thresholds), ["group"], lookup_rows=n_groups
    )
    flagged = with_threshold.withColumn(
        "in_core", F.col("closeness") >= F.col("border")
    )
    layouts = flagged.groupBy("group").agg(
        F.expr("ceil(sum(if(in_core, 0, load))) AS rim_blocks"),
        F.expr("ceil(sum(if(in_core, load, 0))) AS core_blocks"),
        F.expr("sum(if(in_core, copies, 0)) AS core_copies"),
        F.expr("min(if(in_core, node, NULL)) AS core_root"),
    )
    block = F.expr(
        "if(in_core, rim_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), rim_blocks))"
    )
    return lookup_join(
        flagged, checkpointed(layouts), ["group"], lookup_rows=n_groups
    ).withColumn("block", block)


def _compare_tiles(tiles: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    def find_links(tile: pa.RecordBatch) -> dict[str, np.ndarray]:
        nodes, copies, block, paired_block = (
            tile[name].to_numpy() for name in ("node", "copies", "block", "partner")
        )
        order = nodes.argsort()
        nodes = nodes[order]
        copies = copies[order]
        side = (block - paired_block)[order]
        # When a block is compared with itself, every member is on both sides.
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        src = dst = np.zeros(0, np.int64)
        if len(left) and len(right):
            similarities = measure.similarities(
                tile["item"].take(order[left]), tile["item"].take(order[right])
            )
            rows, columns = np.nonzero(similarities >= measure.threshold)
            is_unique_pair = (side[left[rows]] < 0) | (rows < columns)
            src = left[rows[is_unique_pair]]
            dst = right[columns[is_unique_pair]]
        n_links = (
            np.bincount(src, copies[dst], len(nodes))
            + np.bincount(dst, copies[src], len(nodes))
        ).astype(np.int64)
        has_links = n_links > 0
        roots = nodes[find_local_roots(len(nodes), src, dst)]
        return {
            "node": nodes[has_links],
            "n_links": n_links[has_links],
            "root": roots[has_links],
        }

    keyed = tiles.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return map_small_groups(
        keyed,
        ["group", "low", "high"],
        find_links,
        "node bigint, n_links bigint, root bigint",
    )
