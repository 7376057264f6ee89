"""Checking raw point tables and preparing them for the distance operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.functions.geometry import is_finite
from ambit.operators.joins import lookup_join

# A grid cell has 3^d or more neighbors, which stops being useful beyond three dimensions.
MAX_GRID_DIMENSION = 3


def infer_dimension(rows: DataFrame) -> int | None:
    """The most frequent length of a non-empty ``vec``, the smaller on ties."""
    lengths = rows.select(F.size("vec").alias("length")).where("length > 0")
    commonest = (
        lengths.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    )
    return commonest["length"] if commonest else None


def with_dimension(points: DataFrame, dimension: int) -> DataFrame:
    """Record the dimension in the metadata of ``vec``, so that no job has to look it up."""
    return points.withMetadata("vec", {"dimension": dimension})


def get_dimension(points: DataFrame) -> int:
    """The number of coordinates of a point table, from its metadata or else from one row."""
    return _lookup_dimension(points) or 1


def common_dimension(left: DataFrame, right: DataFrame) -> int:
    """The dimension of two point tables that are to be joined."""
    dimensions = {_lookup_dimension(left), _lookup_dimension(right)} - {None}
    if len(dimensions) > 1:
        raise ValueError(f"the tables differ in dimension: {sorted(dimensions)}")
    return max(dimensions, default=1)


def get_grid_dimension(points: DataFrame) -> int:
    """The dimension of a table for an operator that lays a grid over all axes."""
    dimension = get_dimension(points)
    if dimension > MAX_GRID_DIMENSION:
        raise ValueError(
            f"this operator takes at most {MAX_GRID_DIMENSION} dimensions, got {dimension}"
        )
    return dimension


def filter_valid_points(rows: DataFrame, dimension: int | None = None) -> DataFrame:
    """The rows whose ``vec`` is exactly ``dimension`` finite numbers, by default the usual count."""
    dimension = dimension or infer_dimension(rows) or 1
    return with_dimension(
        rows.where((F.size("vec") == dimension) & is_finite("vec")), dimension
    )


def filter_valid_weighted_points(
    rows: DataFrame, dimension: int | None = None
) -> DataFrame:
    """The usable points whose ``weight`` is at least 1."""
    return filter_valid_points(rows, dimension).where(F.col("weight") >= 1)


def get_weight_column(points: DataFrame) -> Column:
    """The ``weight`` column, or 1 for a table without one."""
    return (F.col("weight") if "weight" in points.columns else F.lit(1)).cast("bigint")


def distinct_locations(points: DataFrame) -> DataFrame:
    """One row per location: its first ``point_id``, its total ``weight`` and its ``n_points``."""
    return points.groupBy("vec").agg(
        F.min("point_id").alias("point_id"),
        F.sum(get_weight_column(points)).alias("weight"),
        F.count("*").alias("n_points"),
    )


def with_bucket(points: DataFrame, n_buckets: int) -> DataFrame:
    """Add ``bucket``, the id modulo ``n_buckets``.

    Buckets decide which points share a coreset. As a column rather than a physical partition they
    are the same in every run, however the table is stored.
    """
    require_at_least(1, n_buckets=n_buckets)
    return points.withColumn("bucket", F.pmod("point_id", F.lit(n_buckets)).cast("int"))


def bucket_sizes(bucketed: DataFrame, n_buckets: int) -> DataFrame:
    """``n_points``, ``first_id`` and ``last_id`` of every bucket, empty ones included."""
    every_bucket = bucketed.sparkSession.range(n_buckets).select(
        F.col("id").cast("int").alias("bucket")
    )
    rows = bucketed.select("bucket", "point_id").unionByName(
        every_bucket, allowMissingColumns=True
    )
    return rows.groupBy("bucket").agg(
        F.count("point_id").alias("n_points"),
        F.min("point_id").alias("first_id"),
        F.max("point_id").alias("last_id"),
    )


def count_points_by_status(rows: DataFrame) -> DataFrame:
    """Count a raw table's rows by what keeps them from being a usable, new location.

    The ``status`` is the first of ``missing``, ``wrong_dimension``, ``not_finite``,
    ``bad_weight``, ``repeat`` (of a usable row with a smaller id) and ``ok`` that applies.
    """
    dimension = F.lit(infer_dimension(rows)).cast("int")
    fault = (
        F.when(F.col("vec").isNull() | (F.size("vec") == 0), "missing")
        .when(F.size("vec") != dimension, "wrong_dimension")
        .when(~is_finite("vec"), "not_finite")
        .when(F.coalesce(get_weight_column(rows), F.lit(0)) < 1, "bad_weight")
    )
    checked = rows.select("point_id", "vec", fault.alias("fault"))
    usable = checked.where("fault IS NULL")
    repeated = (
        distinct_locations(usable)
        .where("n_points > 1")
        .selectExpr("vec", "point_id AS original_id")
    )
    compared = lookup_join(usable, repeated, ["vec"], "left")
    statuses = compared.selectExpr(
        "point_id", "IF(point_id > original_id, 'repeat', 'ok') AS status"
    )
    by_status = statuses.union(
        checked.where("fault IS NOT NULL").select("point_id", "fault")
    ).groupBy("status")
    return by_status.agg(
        dimension.alias("dimension"),
        F.count("*").alias("n_rows"),
        F.min("point_id").alias("first_id"),
    )


def _lookup_dimension(points: DataFrame) -> int | None:
    recorded = points.schema["vec"].metadata.get("dimension")
    return recorded or (points.select(F.size("vec")).first() or [None])[0]
