"""Streaming jobs for point data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least, validate_clustering_params
from ambit.functions.calendar import truncate_to_hour
from ambit.jobs.cluster_tables import build_file_coresets
from ambit.operators.clustering.centers import build_center_table
from ambit.operators.clustering.evaluation import assign_nearest_center
from ambit.operators.clustering.grid_summary import (
    points_to_cells,
    select_summary_centers,
    summarize_on_grid,
)
from ambit.scratch import cached
from ambit.sources.lines import LineTable, TextFiles
from ambit.sources.store import Store
from ambit.streaming.runner import StreamJob


def center_load_stream(
    points: DataFrame, centers: DataFrame, timestamp_col: str, output: str
) -> StreamJob:
    """Maintain each center's ``weight`` and ``radius`` per ``hour_start`` in the ``load`` table.

    Running totals are stored in the table itself. There is no watermark, so a point counts toward its
    ``timestamp_col`` hour however late it arrives. Points with a null timestamp are skipped.
    """

    def upsert_load(batch: DataFrame, store: Store) -> None:
        keys = ["hour_start", "center_rank"]
        grouped = assign_nearest_center(batch, centers).groupBy(*keys)
        hourly_load = grouped.agg(
            F.count("*").alias("weight"), F.max("distance").alias("radius")
        )
        store.accumulate("load", hourly_load, keys, {"weight": "sum", "radius": "max"})

    timestamped = points.where(F.col(timestamp_col).isNotNull())
    return StreamJob(
        timestamped.select(truncate_to_hour(timestamp_col).alias("hour_start"), "vec"),
        output,
        upsert_load,
    )


def outlier_alert_stream(
    points: DataFrame, centers: DataFrame, radius: float, output: str
) -> StreamJob:
    """Append each point farther than ``radius`` from all centers to the ``alerts`` table, exactly once."""

    def append_alerts(batch: DataFrame, store: Store) -> None:
        store.append(
            "alerts",
            assign_nearest_center(batch, centers).where(F.col("distance") > radius),
        )

    return StreamJob(points, output, append_alerts)


def file_coreset_stream(
    source: TextFiles | LineTable, size: int, dimension: int, output: str
) -> StreamJob:
    """Append a coreset of up to ``size`` points per file to the ``picks`` table. Files must arrive complete."""
    require_at_least(1, size=size)

    def append_coresets(batch: DataFrame, store: Store) -> None:
        store.append(
            "picks",
            build_file_coresets(
                source.whole_files(batch, store.get("picks")), size, dimension
            ),
        )

    return StreamJob(source.stream(), output, append_coresets)


def kcenter_stream(points: DataFrame, k: int, z: int, output: str) -> StreamJob:
    """Maintain ``k`` centers, allowing ``z`` outliers, in the ``centers`` table with a running ``n_points``.

    Each batch is merged into a bounded-size grid ``summary`` and then discarded. Regardless of
    arrival order, the objective over all points seen so far is at most four times the optimum.
    """
    validate_clustering_params(k, z)

    def merge_batch(batch: DataFrame, store: Store) -> None:
        settings = store.expect(k=k, z=z)
        cells = points_to_cells(batch)
        with cached(batch):
            all_cells = (
                cells.unionByName(store.read("summary"))
                if "summary" in store
                else cells
            )
            summary = summarize_on_grid(all_cells, k, z, level=store.notes.get("level"))
        store.notes.update(settings, level=summary.level)
        store.replace("summary", summary.cells)
        centers = build_center_table(batch, select_summary_centers(summary, k, z))
        store.replace(
            "centers",
            centers.withColumn("n_points", F.lit(summary.weight).cast("bigint")),
        )

    return StreamJob(points.select("point_id", "vec"), output, merge_batch)
