"""Rankings, running totals and order statistics for tables too large to sort in one task."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambit.functions.names import make_temp_column_name
from ambit.limits import collect_sample, get_limits
from ambit.scratch import checkpointed

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def top_n(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows in a total ``order``, with their 1-based rank in ``place``."""
    if n > get_limits(df).top_rows:
        ranked = with_row_number(df, order, "place", start=1).where(F.col("place") <= n)
        return ranked.withColumn("place", F.col("place").cast("int"))
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    For a small ``n``, Spark limits each partition to ``n`` rows per group before the shuffle.
    For a larger ``n``, a salted first pass does the same, so no task receives an entire skewed group.
    """

    def rank_and_limit(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn("place", rank).where(F.col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        n_salts = max(2, get_limits(df).task_rows // n)
        df = rank_and_limit(
            df, *group_cols, F.pmod(F.xxhash64(*df.columns), F.lit(n_salts))
        )
    return rank_and_limit(df, *group_cols)


def with_row_number(
    df: DataFrame, order: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Number the rows from ``start`` in a total ``order``, using a single range shuffle."""
    partition_col = make_temp_column_name("range", df)
    partitioned = checkpointed(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                partition_col: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    offsets, _ = _compute_partition_offsets(
        partitioned, partition_col, {output_col: F.lit(1)}
    )
    row_number = (
        F.col(output_col).bitwiseAND(_ROW_INDEX_MASK) + offsets[output_col] + start
    )
    return partitioned.withColumn(output_col, row_number).drop(partition_col)


def with_running_totals(
    df: DataFrame, order: Order, amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add running sums of integer ``amounts`` in a total ``order``; also return the grand totals."""
    partition_col = make_temp_column_name("range", df)
    partitioned = checkpointed(
        df.repartitionByRange(*order).withColumn(partition_col, F.spark_partition_id())
    )
    offsets, totals = _compute_partition_offsets(partitioned, partition_col, amounts)
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(amount).over(window) + offsets[name]
        for name, amount in amounts.items()
    }
    return partitioned.withColumns(sums).drop(partition_col), totals


def nth_row(df: DataFrame, rank: int) -> tuple | None:
    """Return the row at the 1-based ``rank`` when sorted by all columns, or ``None`` if there are too few rows.

    The last column must be a unique id. Large ranks use exact selection without a full sort, as in
    Floyd and Rivest (1975): two sampled pivots bracket the rank, one pass counts the rows up to
    each pivot, and the search continues only in the range that contains the rank.
    """
    columns = df.columns
    limit = get_limits(df).top_rows
    n_rows = df.count() if rank > limit else None
    while rank > limit:
        if rank > n_rows:
            return None
        low, high = _select_pivots(
            collect_sample(df, columns[-1:], limit, n_rows, seed=n_rows), rank / n_rows
        )
        up_to_low = _is_at_or_before(columns, low)
        up_to_high = _is_at_or_before(columns, high)
        prefix = checkpointed(df.where(up_to_high))
        n_low, n_high = prefix.agg(F.count_if(up_to_low), F.count("*")).first()
        if rank in (n_low, n_high):
            return low if rank == n_low else high
        if rank < n_low:
            df, n_rows = prefix.where(up_to_low), n_low
        elif rank < n_high:
            df = prefix.where(~up_to_low)
            n_rows = n_high - n_low
            rank = rank - n_low
        else:
            df = df.where(~up_to_high)
            n_rows = n_rows - n_high
            rank = rank - n_high
    result = df.orderBy(*columns).offset(rank - 1).limit(1).toArrow()
    return next(zip(*result.to_pydict().values()), None)


def _select_pivots(sample: pa.Table, quantile: float) -> tuple[tuple, tuple]:
    """Return two sampled rows that bracket the full dataset's ``quantile`` with high probability."""
    pivots = sorted(zip(*sample.to_pydict().values()))
    expected = quantile * len(pivots)
    margin = 3 * math.sqrt(expected) + 1
    return (
        pivots[max(int(expected - margin), 0)],
        pivots[min(int(expected + margin), len(pivots) - 1)],
    )


def _is_at_or_before(columns: Sequence[str], pivot: Sequence) -> Column:
    condition = F.lit(True)
    for name, value in zip(reversed(columns), reversed(pivot)):
        condition = (F.col(name) < value) | ((F.col(name) == value) & condition)
    return condition


def _compute_partition_offsets(
    partitioned: DataFrame, partition_col: str, amounts: Mapping[str, Column]
) -> tuple[dict[str, Column], dict[str, int]]:
    """Return each amount's sum over the preceding partitions, and its grand total. Collects one row per partition."""
    sums = partitioned.groupBy(partition_col).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    by_partition = {row[partition_col]: row for row in sums.collect()}
    offset_exprs, totals = {}, {}
    for name in amounts:
        subtotals = (
            by_partition[i][name] if i in by_partition else 0
            for i in range(max(by_partition, default=0) + 1)
        )
        offsets = list(itertools.accumulate(subtotals, initial=0))
        offset_exprs[name] = F.expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_col}]"
        )
        totals[name] = offsets[-1]
    return offset_exprs, totals
