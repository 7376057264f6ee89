"""Helpers for applying NumPy kernels to bounded chunks of a DataFrame through Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructType

from ambit.kernels.arrays import iter_chunks
from ambit.limits import estimate_task_count

# Tiles with equal row counts can vary widely in cost. Several tasks per core balance the load.
TASKS_PER_CORE = 4


def extend_schema(rows: DataFrame, extra_columns: str) -> StructType:
    """Return the schema of ``rows`` with the columns of a DDL string appended."""
    return StructType([*rows.schema, *StructType.fromDDL(extra_columns)])


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it starts no worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def map_chunks(
    rows: DataFrame,
    kernel: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    n_rows: int = 10_000,
) -> DataFrame:
    """Apply ``kernel`` to each partition, at most ``n_rows`` at a time, without a shuffle."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_chunks(batches, n_rows):
            yield from kernel(table).to_batches()

    return rows.mapInArrow(apply_kernel, schema)


def spread_groups(
    rows: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> GroupedData:
    """Group ``rows`` by ``keys`` across ``n_tasks`` partitions, even if the data is small.

    A single integer key is assigned round-robin, since hash collisions would skew the partitions.
    """
    n_tasks = n_tasks or estimate_task_count(rows)
    if [rows.schema[key].dataType for key in keys] == [IntegerType()]:
        return rows.repartitionById(n_tasks, keys[0]).groupBy(*keys)
    return rows.repartition(n_tasks, *keys).groupBy(*keys)


def cogroup_by_tile(
    queries: DataFrame,
    references: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    group_rows: int,
) -> DataFrame:
    """Apply ``kernel`` to query and reference rows sharing a ``_tile``, about ``group_rows`` of each at a time.

    Oversized tiles are salted: queries are hashed into ``_lane`` and references into ``_part``. The
    kernel runs once per combination, so the caller must merge each query's partial results. Both
    inputs are read twice and should be checkpointed. Tile sizes are collected to the driver, so the
    caller must bound the number of tiles.
    """
    layout, n_tasks = _plan_tile_groups(queries, references, group_rows)
    empty_table = to_arrow_schema(schema).empty_table()

    def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted = rows.join(F.broadcast(layout), "_tile").withColumns(
            {
                salt_col: F.pmod(F.xxhash64(*rows.columns), F.col(f"{salt_col}s")),
                replica_col: F.expr(f"explode(sequence(0, {replica_col}s - 1))"),
            }
        )
        keyed = salted.selectExpr(*rows.columns, "int(_first + _lane * _parts + _part)")
        # toDF gives all columns new expression IDs, which avoids ambiguity in a self-cogroup.
        return spread_groups(keyed.toDF(*rows.columns, "_group"), ["_group"], n_tasks)

    def apply_kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            kernel(left, right).select(empty_table.column_names)
            if left.num_rows and right.num_rows
            else empty_table
        )

    query_groups = salt_and_group(queries, "_lane", "_part")
    reference_groups = salt_and_group(references, "_part", "_lane")
    return query_groups.cogroup(reference_groups).applyInArrow(apply_kernel, schema)


def _plan_tile_groups(
    queries: DataFrame, references: DataFrame, group_rows: int
) -> tuple[DataFrame, int]:
    """Return the salting layout of the tiles present in both inputs, and the task count.

    The layout holds each tile's salt counts (``_lanes``, ``_parts``) and first group id (``_first``).
    """
    tagged = queries.selectExpr("_tile", "true AS visits").union(
        references.selectExpr("_tile", "false")
    )
    sizes = tagged.groupBy("_tile").agg(
        F.expr("count_if(visits) AS n_visitors"),
        F.expr("count_if(NOT visits) AS n_residents"),
    )
    tiles, n_queries, n_references = map(
        np.asarray, sizes.where("n_visitors > 0 AND n_residents > 0").toArrow()
    )
    n_query_salts, n_reference_salts = (
        1 + (n_rows - 1) // group_rows for n_rows in (n_queries, n_references)
    )
    n_groups = n_query_salts * n_reference_salts
    n_shuffle_rows = int(n_queries @ n_reference_salts + n_references @ n_query_salts)
    layout = pa.table(
        {
            "_tile": tiles,
            "_lanes": n_query_salts,
            "_parts": n_reference_salts,
            "_first": n_groups.cumsum() - n_groups,
        }
    )
    n_tasks = int(
        np.clip(
            n_groups.sum(),
            1,
            estimate_task_count(queries, n_shuffle_rows, TASKS_PER_CORE),
        )
    )
    return queries.sparkSession.createDataFrame(layout), n_tasks
