"""Checkpointing and caching helpers for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark's default size estimate for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that all machines can reach, from the setting ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. A cluster must name its own.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="ambit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory, truncating the lineage.

    A checkpoint inherits its plan's size estimate, which for a join is the product of both sides' estimates.
    With iterative joins, the estimate's digit count grows exponentially until it exhausts the
    driver's heap. Unrealistically large estimates are therefore reset as well.
    """
    spark = rows.sparkSession
    get_scratch_dir(spark)
    checkpointed_df = rows.checkpoint()
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() <= _UNKNOWN_BYTES:
        return checkpointed_df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block.

    Lost partitions are recomputed from lineage. A DataFrame that was already cached stays cached on exit.
    """
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
