"""Queries that train a model and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions.calendar import to_calendar_date
from ambit.functions.geometry import extract_coordinates, points_literal
from ambit.models import forecast, kmeans, prototypes, recommend, segments, tastes
from ambit.operators.clustering.evaluation import with_outlier_flag
from ambit.plans.inputs import all_purchases, invoice_rows, pickups, sensor_readings

# Hold out every fifth labelled reading from training to use as a test set.
_IS_HELD_OUT = "label IS NOT NULL AND pmod(point_id, 5) = 0"


def trimmed_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with 25 centroids, trimming the farthest 1%, and assign each pickup to the nearest one."""
    points = pickups(spark, data_dir)
    z = points.count() // 100
    centroids = kmeans.fit_trimmed_kmeans(points, k=25, z=z)
    labelled = with_outlier_flag(centroids.assign(points), z)
    return labelled.withColumn(
        "center", F.get(points_literal(centroids.coords), "center_rank")
    ).select(
        "point_id",
        *extract_coordinates("x", "y"),
        "center_rank",
        *extract_coordinates("center_x", "center_y", vec="center"),
        "distance",
        "is_outlier",
    )


def prototype_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reading's label using at most 200 prototypes fitted on the training set."""
    split_expr = f"CASE WHEN {_IS_HELD_OUT} THEN 'test' WHEN label IS NULL THEN 'unlabelled' ELSE 'train' END"
    readings = sensor_readings(spark, data_dir).withColumn("role", F.expr(split_expr))
    classifier = prototypes.fit_classifier(
        readings.where("role = 'train'"), n_prototypes=200
    )
    return classifier.predict(readings.drop("label")).drop("vec")


def outlier_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's outlier score using a model fitted on training readings with a non-fault label."""
    split_expr = f"CASE WHEN {_IS_HELD_OUT} THEN 'test' WHEN label != 'fault' THEN 'train' ELSE 'other' END"
    readings = (
        sensor_readings(spark, data_dir)
        .withColumn("role", F.expr(split_expr))
        .drop("label")
    )
    model = prototypes.fit_outlier_model(readings.where("role = 'train'"), n_means=200)
    return model.score(readings).drop("vec")


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 new products per customer, training on purchases before November 2024."""
    train_purchases = all_purchases(spark, data_dir).where(
        "invoice_ts < TIMESTAMP_NTZ '2024-11-01 00:00:00'"
    )
    return recommend.recommend_products(train_purchases, n=10).drop("score")


def forecast_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's buyer count and rank for the month after the transaction log ends.

    The end date is the latest purchase date, ignoring purchases dated after their load date.
    """
    df = all_purchases(spark, data_dir)
    day = to_calendar_date("invoice_ts")
    return forecast.forecast_popularity(
        df, df.where(day <= to_calendar_date("loaded_ts")).agg(F.max(day)).first()[0]
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by purchase variety and frequency, flagging 50 outliers."""
    return segments.segment_customers(
        invoice_rows(spark, data_dir), k=8, z=50, n_buckets=32
    )


def customer_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by product preference, flagging 50 outliers."""
    return tastes.cluster_by_preference(all_purchases(spark, data_dir), k=24, z=50)
