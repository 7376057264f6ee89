"""Compact approximations of nearest-neighbor models that store a few hundred centroids instead of all points."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.models.kmeans import KMeansResult, fit_kmeans
from ambit.scratch import cached

# A loose tolerance is enough: prototypes must cover dense regions but need not be optimal centroids.
_TOLERANCE = 0.05


class PrototypeClassifier(NamedTuple):
    """Classifier that assigns each point the label of its nearest prototype."""

    prototypes: KMeansResult
    labels: list[str]

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``prototype`` and ``predicted`` columns. Both are null if the model has no prototypes."""
        if not self.labels:
            return points.withColumns(
                {
                    "prototype": F.lit(None).cast("int"),
                    "predicted": F.lit(None).cast("string"),
                }
            )
        assigned = self.prototypes.assign(points).withColumnRenamed(
            "center_rank", "prototype"
        )
        return assigned.withColumn(
            "predicted", F.get(F.lit(self.labels), "prototype")
        ).drop("distance")


def fit_classifier(
    labelled_points: DataFrame, n_prototypes: int
) -> PrototypeClassifier:
    """Cluster the points into prototypes and give each prototype its cluster's majority ``label``.

    Majority voting suppresses isolated label errors that a nearest-neighbor classifier would reproduce.
    """
    with cached(labelled_points):
        model = fit_kmeans(labelled_points, n_prototypes, tolerance=_TOLERANCE)
        label_counts = (
            model.assign(labelled_points.select("vec", "label"))
            .groupBy("center_rank", "label")
            .count()
        )
        majority_label = F.min_by("label", F.struct(-F.col("count"), "label"))
        label_by_centroid = dict(
            sorted(label_counts.groupBy("center_rank").agg(majority_label).collect())
        )
    return PrototypeClassifier(
        KMeansResult(model.coords[list(label_by_centroid)]),
        list(label_by_centroid.values()),
    )


class OutlierModel(NamedTuple):
    """Outlier detector that scores each point by its distance to the nearest centroid of the normal data."""

    normal: KMeansResult

    def score(self, points: DataFrame) -> DataFrame:
        """Add an outlier ``score`` column, which is 0 for all rows if the model has no centroids."""
        if len(self.normal.coords) == 0:
            return points.withColumn("score", F.lit(0.0))
        return (
            self.normal.assign(points)
            .withColumnRenamed("distance", "score")
            .drop("center_rank")
        )


def fit_outlier_model(
    normal_points: DataFrame, n_means: int, contamination: float = 0.001
) -> OutlierModel:
    """Fit centroids to ``normal_points``, excluding a ``contamination`` fraction of them as outliers."""
    with cached(normal_points):
        return OutlierModel(
            fit_kmeans(
                normal_points,
                n_means,
                int(contamination * normal_points.count()),
                _TOLERANCE,
            )
        )
