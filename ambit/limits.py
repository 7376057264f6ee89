"""Size limits used to choose between a compact plan and a partitioned one.

A limit never changes an exact result. Operators compare their input size with the limit and
switch to a partitioned plan when it is exceeded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ambit.functions.names import quoted_col

# The size of a narrow row, such as an id, a weight and two coordinates.
NARROW_ROW_BYTES = 32
# A broadcast table is stored once per executor, but a point set is stored once per Python worker.
_POINT_SET_MEMORY_FACTOR = 4
_MIN_ROWS_PER_TASK = 100


@dataclass(frozen=True)
class Limits:
    """Size limits, each configurable through the session config ``spark.ambit.<field name>``."""

    broadcast_rows: int = 1_000_000
    """Maximum number of narrow rows to collect and broadcast."""

    task_rows: int = 1_000_000
    """Maximum number of narrow rows that one task may hold in memory."""

    search_rows: int = 20_000
    """Maximum number of coreset points that one task may search for centers."""

    top_rows: int = 20_000
    """Maximum N for a top-N query computed by merging each partition's top rows."""

    batch_bytes: int = 16 << 30
    """Maximum input bytes per streaming micro-batch. A larger file gets its own batch."""

    def for_dimension(self, dimension: int) -> Limits:
        """Scale the row limits so that points with ``dimension`` coordinates fit the same memory budget."""
        scale = min(1.0, NARROW_ROW_BYTES / (8 * (dimension + 2)))
        return replace(
            self,
            broadcast_rows=max(
                1, int(self.broadcast_rows * scale / _POINT_SET_MEMORY_FACTOR)
            ),
            task_rows=max(1, int(self.task_rows * scale)),
        )


def get_limits(df_or_spark: DataFrame | SparkSession) -> Limits:
    """Return the limits configured for a SparkSession, or for a DataFrame's session."""
    conf = (
        df_or_spark.sparkSession if isinstance(df_or_spark, DataFrame) else df_or_spark
    ).conf
    defaults = vars(Limits())
    return Limits(
        **{
            name: int(conf.get(f"spark.ambit.{name}", str(default)))
            for name, default in defaults.items()
        }
    )


def estimate_task_count(
    df: DataFrame, n_rows: int | None = None, tasks_per_core: int = 1
) -> int:
    """Estimate the task count for a CPU-heavy stage whose small partitions AQE would otherwise coalesce.

    For ``n_rows`` narrow rows, uses ``tasks_per_core`` on every core, or more if a task would exceed
    its row limit. If the size is unknown, returns the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    if n_rows is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks_per_wave = min(
        tasks_per_core * spark.sparkContext.defaultParallelism,
        1 + n_rows // _MIN_ROWS_PER_TASK,
    )
    return tasks_per_wave * max(
        1, math.ceil(n_rows / (tasks_per_wave * get_limits(df).task_rows))
    )


def estimate_narrow_row_count(df: DataFrame) -> int:
    """Scan ``df`` and estimate its size as an equivalent number of narrow rows."""
    row_bytes = sum(
        _estimate_bytes(quoted_col(field.name), field.dataType) for field in df.schema
    )
    return (
        df.agg(F.sum(F.greatest(row_bytes, F.lit(NARROW_ROW_BYTES)))).first()[0] or 0
    ) // NARROW_ROW_BYTES


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        n_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
        )
        return F.coalesce(n_bytes, F.lit(0))
    return (
        F.coalesce(F.octet_length(value), F.lit(0))
        if isinstance(data_type, StringType | BinaryType)
        else F.lit(8)
    )


def collect_if_within_limit(df: DataFrame, limit: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it has more than ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    return table if table.num_rows <= limit else None


def collect_sample(
    df: DataFrame, keys: Sequence[str], sample_size: int, n_rows: int, seed: int = 0
) -> pa.Table:
    """Collect up to ``sample_size`` of the ``n_rows`` rows, sampled by a hash of their unique ``keys``.

    The sample is independent of row order and partitioning. Samples are only used for planning
    (pivots, tile boundaries, initial centers); the plan itself still reads every row.
    """
    normalized_hash = F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(2**53)) / 2**53
    candidates_df = df.where(normalized_hash < (2 * sample_size + 64) / max(n_rows, 1))
    return candidates_df.orderBy(normalized_hash).limit(sample_size).toArrow()
