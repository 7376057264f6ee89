"""Size-balanced sharding, where each shard is a leaf of a k-d tree over the metadata columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ambit.arguments import require_at_least
from ambit.functions.evaluation import evaluate_once
from ambit.functions.names import make_temp_column_name
from ambit.operators.joins import lookup_join
from ambit.operators.ranking import with_row_number, with_running_totals
from ambit.scratch import checkpointed

_RECORD_HEADER_BYTES = 16


def record_size_bytes(text_col: Column | str = "text") -> Column:
    """Return a document's size in a shard: its UTF-8 text length in bytes (0 if null) plus a fixed header."""
    return (
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
        + _RECORD_HEADER_BYTES
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    size: Column,
    n_shards: int | None = None,
    target_bytes: int = 256 << 20,
    key: str = "doc_id",
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns. Slots are consecutive within a shard, ordered by ``key``.

    If ``n_shards`` is omitted, it is derived from ``target_bytes``. Each tree node is split on its
    widest dimension relative to the whole table, measured by range for numeric types and by distinct
    count otherwise. The split point is the exact median weighted by ``size``, or the corresponding
    quantile for an odd number of leaves, so no shard deviates from the mean size by more than the
    largest row. Each tree level costs one range sort of the metadata. ``key`` breaks ties, so skewed
    values are split like any others. The remaining columns are shuffled once, at the end.

    Nulls sort first and a null size counts as 0. Rows with the same key, size and dimensions get the
    same shard but distinct slots. With fewer rows than shards, some shards are empty.
    """
    require_at_least(
        1, n_shards=1 if n_shards is None else n_shards, target_bytes=target_bytes
    )
    require_at_least(1, dimensions=len(dimensions))
    axes = [
        (F.col(axis) if isinstance(axis, str) else axis).alias(f"axis{i}")
        for i, axis in enumerate(dimensions)
    ]
    point_col = make_temp_column_name("point", docs)
    weight = F.coalesce(size, F.lit(0)).cast("bigint")
    sharded = docs.withColumn(
        point_col, F.struct(*axes, F.col(key).alias("key"), weight.alias("size"))
    )
    # A plain literal for the root shard would turn the first joins into nested loop joins.
    sharded = sharded.withColumn("shard", evaluate_once(F.lit(0)))

    # Each node covers the shard range from ``shard`` (inclusive) to ``end`` (exclusive).
    points = checkpointed(sharded.select(F.col(point_col).alias("point"), "shard"))
    total_bytes, *global_widths = points.agg(
        F.coalesce(F.sum("point.size"), F.lit(0)), *_compute_axis_widths(points)
    ).first()
    n_shards = n_shards or max(1, math.ceil(total_bytes / target_bytes))
    points = points.withColumn("end", F.lit(n_shards))
    for _ in range((n_shards - 1).bit_length()):
        points, splits = _split_nodes(
            points, global_widths, total_bytes / n_shards, n_shards
        )
        sharded = _assign_child_nodes(sharded, point_col, splits, len(axes))
    return _with_slots(sharded.drop(point_col), key, n_shards)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory: one Parquet file per shard, sorted by slot."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _compute_axis_widths(points: DataFrame) -> list[Column]:
    def axis_width(name: str, is_numeric: bool) -> Column:
        value = F.col("point")[name]
        if not is_numeric:
            return F.greatest(F.approx_count_distinct(value) - 1, F.lit(0))
        finite_value = F.when(
            F.abs(value.cast("double")) < math.inf, value.cast("double")
        )
        return F.coalesce(F.max(finite_value) - F.min(finite_value), F.lit(0))

    *axes, _key, _size = points.schema["point"].dataType
    return [
        axis_width(axis.name, isinstance(axis.dataType, NumericType)) for axis in axes
    ]


def _axis_sort_key(point: Column, axis: Column, n_axes: int) -> Column:
    """Build a sort key for points along the given axis, with the other axes set to null."""
    values = (
        F.when(axis == i, point[f"axis{i}"]).alias(f"axis{i}") for i in range(n_axes)
    )
    return F.struct(*values, point["key"].alias("key"), point["size"].alias("size"))


def _split_nodes(
    points: DataFrame, global_widths: Sequence[float], shard_bytes: float, n_shards: int
) -> tuple[DataFrame, DataFrame]:
    """Split one tree level and return the points assigned to child nodes, along with the splits.

    Each split has an ``axis``, a split point (``cut``) and the upper child's first shard (``middle``).
    Nodes are sorted by shard, so a split falls where the table-wide running size exceeds the target
    size of all preceding shards. This keeps errors from accumulating across levels.
    """
    relative_widths = F.array(
        *(
            width / (global_width or 1)
            for width, global_width in zip(_compute_axis_widths(points), global_widths)
        )
    )
    split_axes = points.groupBy("shard").agg(
        (F.array_position(relative_widths, F.array_max(relative_widths)) - 1).alias(
            "axis"
        )
    )
    sort_key = _axis_sort_key(F.col("point"), F.col("axis"), len(global_widths))
    keyed = lookup_join(
        points, split_axes.coalesce(1), ["shard"], lookup_rows=n_shards
    ).withColumn("place", sort_key)
    with_totals, _ = with_running_totals(
        keyed, ["shard", "place"], {"running": F.col("point.size")}
    )

    middle = F.shiftright(F.col("shard") + F.col("end") + 1, 1)
    is_upper = (middle < F.col("end")) & (
        F.col("running") - F.col("point.size") / 2 > middle * shard_bytes
    )
    flagged = checkpointed(
        with_totals.withColumns({"middle": middle, "upper": is_upper}).drop(
            "place", "running"
        )
    )
    splits = (
        flagged.where("upper")
        .groupBy("shard", "axis", "middle")
        .agg(F.min(sort_key).alias("cut"))
        .coalesce(1)
    )
    return (
        flagged.selectExpr(
            "point",
            "IF(upper, middle, shard) AS shard",
            "IF(upper, end, middle) AS end",
        ),
        splits,
    )


def _assign_child_nodes(
    df: DataFrame, point_col: str, splits: DataFrame, n_axes: int
) -> DataFrame:
    """Assign rows at or above their node's split point to the upper child."""
    node_col = make_temp_column_name("node", df)
    node = F.col(node_col)
    joined = lookup_join(
        df, splits.select("shard", F.struct("*").alias(node_col)), ["shard"], "left"
    )
    is_upper = _axis_sort_key(F.col(point_col), node["axis"], n_axes) >= node["cut"]
    return joined.withColumn(
        "shard", F.when(is_upper, node["middle"]).otherwise(F.col("shard"))
    ).drop(node_col)


def _with_slots(df: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Number the rows within each shard using one range sort, so no task has to hold a whole shard."""
    numbered = with_row_number(df, ["shard", key], "slot")
    offset_col = make_temp_column_name("start", df)
    shard_offsets = numbered.groupBy("shard").agg(F.min("slot").alias(offset_col))
    joined = lookup_join(numbered, shard_offsets, ["shard"], lookup_rows=n_shards)
    return joined.withColumn("slot", F.col("slot") - F.col(offset_col)).drop(offset_col)
