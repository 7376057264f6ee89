"""Clustering jobs that read raw point files and report centers, search metrics and the objective."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.arguments import validate_clustering_params
from ambit.operators.clustering.coresets import weighted_coreset
from ambit.operators.clustering.cover import weighted_kcenter_outliers
from ambit.operators.clustering.evaluation import assign_nearest_center, objective
from ambit.operators.clustering.two_round import BUCKET_ORDER, search_picks
from ambit.scratch import cached, checkpointed
from ambit.sources.coordinates import read_points_with_count

_SEARCH_METRICS = ("initial_radius", "final_radius", "guesses")


class Timings(dict):
    """Elapsed seconds per phase, in execution order."""

    @contextmanager
    def phase(self, name: str) -> Iterator[None]:
        """Time the enclosed block and add its duration to the phase ``name``."""
        start_time = time.perf_counter()
        yield
        self[name] = self.get(name, 0.0) + time.perf_counter() - start_time


@dataclass(frozen=True)
class ClusteringReport:
    """Cluster centers with their search metrics, objective value and per-phase timings."""

    settings: dict[str, int]
    n_points: int
    centers: DataFrame
    objective: float | None
    timings: Timings
    source: dict[str, object] = field(default_factory=dict)

    def of_files(self, path: str, n_lines: int) -> ClusteringReport:
        """Return a copy of the report with the input path and the number of skipped lines."""
        return replace(
            self, source={"input": path, "lines left out": n_lines - self.n_points}
        )

    def table(self) -> DataFrame:
        """Return the centers with the settings, ``n_points`` and ``objective`` as constant columns."""
        return self.centers.withColumns(
            {name: F.lit(value) for name, value in self.settings.items()}
            | {
                "n_points": F.lit(self.n_points).cast("bigint"),
                "objective": F.lit(self.objective).cast("double"),
            }
        )

    def text(self) -> Iterator[str]:
        """Yield the report as lines of text."""
        centers = self.centers.orderBy("center_rank").take(self.settings["k"])
        search_metrics = (
            {name: centers[0][name] for name in _SEARCH_METRICS} if centers else {}
        )
        summary = {
            **self.source,
            "points": self.n_points,
            **self.settings,
            **search_metrics,
            "objective": self.objective,
        }
        for name, value in summary.items():
            yield f"{name}: {value}"
        for center in centers:
            yield f"center {center.center_rank}: {','.join(map(repr, center.vec))}"
        for name, seconds in self.timings.items():
            yield f"{name} time: {1000 * seconds:.0f} ms"


def two_round_report(
    spark: SparkSession,
    path: str,
    k: int,
    z: int,
    n_buckets: int,
    dimension: int | None = None,
) -> ClusteringReport:
    """Cluster the points in the files at ``path`` using one coreset for each of ``n_buckets`` buckets.

    Lines that are not valid points of the given ``dimension`` (default: the most frequent) are skipped.
    """
    validate_clustering_params(k, z, n_buckets)
    timings = Timings()
    with timings.phase("reading"):
        points_df, n_lines = read_points_with_count(spark, path, dimension)
    return build_two_round_report_from_points(
        points_df, k, z, n_buckets, timings
    ).of_files(path, n_lines)


def build_two_round_report_from_points(
    points_df: DataFrame, k: int, z: int, n_buckets: int, timings: Timings | None = None
) -> ClusteringReport:
    """Build the :func:`two_round_report` from a DataFrame of points."""
    validate_clustering_params(k, z, n_buckets)
    timings = timings or Timings()
    coreset_size = k + z + 1
    with cached(points_df):
        with timings.phase("reading"):
            n_points = points_df.count()
        with timings.phase("coreset"):
            coreset_df = checkpointed(
                weighted_coreset(points_df, coreset_size, n_buckets)
            )
        with timings.phase("search"):
            centers_df = checkpointed(
                search_picks(
                    coreset_df, BUCKET_ORDER, k, z, most_picks=n_buckets * coreset_size
                )
            )
        with timings.phase("objective"):
            objective_value = objective(assign_nearest_center(points_df, centers_df), z)
    return ClusteringReport(
        {"k": k, "z": z, "buckets": n_buckets},
        n_points,
        centers_df,
        objective_value,
        timings,
    )


def direct_report(
    spark: SparkSession, path: str, k: int, z: int, dimension: int | None = None
) -> ClusteringReport:
    """Cluster the points in the files at ``path`` by searching the full dataset, without a coreset.

    The objective is at most six times the optimum, but the cost is superlinear in the input size.
    """
    validate_clustering_params(k, z)
    timings = Timings()
    with timings.phase("reading"):
        points_df, n_lines = read_points_with_count(spark, path, dimension)
    with cached(points_df):
        with timings.phase("reading"):
            n_points = points_df.count()
        with timings.phase("search"):
            centers_df = weighted_kcenter_outliers(points_df, k, z)
        with timings.phase("objective"):
            objective_value = objective(assign_nearest_center(points_df, centers_df), z)
    return ClusteringReport(
        {"k": k, "z": z}, n_points, centers_df, objective_value, timings
    ).of_files(path, n_lines)
