"""Readers for point files: one point per line as comma-separated decimals, with no header or ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions.evaluation import evaluate_once
from ambit.functions.geometry import is_finite
from ambit.functions.text import to_doubles
from ambit.operators.joins import lookup_join
from ambit.operators.ranking import with_row_number, with_running_totals
from ambit.operators.spatial.points import infer_dimension, with_dimension
from ambit.sources.lines import open_lines


def parse_points(lines_df: DataFrame, dimension: int | None = None) -> DataFrame:
    """Parse ``line`` into ``status`` and ``vec`` columns; ``vec`` is null unless the status is ``ok``.

    Trailing commas and spaces around values are ignored. Invalid lines get the status ``blank``,
    ``bad_number`` or ``wrong_dimension``. If ``dimension`` is omitted, it is inferred as the most
    frequent dimension among the parseable lines, which costs an extra scan.
    """
    trimmed_line = F.rtrim("line", F.lit(","))
    parsed_df = lines_df.withColumn("vec", evaluate_once(to_doubles(trimmed_line)))
    if dimension is None:
        dimension = infer_dimension(parsed_df.where(is_finite("vec"))) or 1
    status = (
        F.when(
            is_finite("vec"),
            F.when(F.size("vec") == dimension, "ok").otherwise("wrong_dimension"),
        )
        .when(F.trim(trimmed_line) == "", "blank")
        .otherwise("bad_number")
    )
    validated_df = parsed_df.withColumn("status", status)
    return with_dimension(
        validated_df.withColumn("vec", F.expr("IF(status = 'ok', vec, NULL)")),
        dimension,
    )


def with_point_ids(lines_df: DataFrame, first_id: int = 0) -> tuple[DataFrame, int]:
    """Return all lines, valid or not, with a sequential ``point_id``, along with the total line count.

    IDs are ordered by file name, then line number. Adding a per-file offset to each line number avoids
    shuffling the lines. They are sorted only if a file has gaps in its line numbers.
    """
    file_stats_df = lines_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
    )
    sum_exprs = {
        "lines_so_far": F.col("n_lines"),
        "gaps": F.expr("int(last - n_lines >= first)"),
    }
    file_stats_df, totals = with_running_totals(file_stats_df, ["file_name"], sum_exprs)
    if totals["gaps"]:
        return (
            with_row_number(
                lines_df, ["file_name", "line_no"], "point_id", start=first_id
            ),
            totals["lines_so_far"],
        )
    offsets_df = file_stats_df.selectExpr(
        "file_name", f"{first_id} + lines_so_far - n_lines - first AS shift"
    )
    joined_df = lookup_join(lines_df, offsets_df, ["file_name"])
    return (
        joined_df.withColumn("point_id", F.expr("line_no + shift")).drop("shift"),
        totals["lines_so_far"],
    )


def read_points(
    spark: SparkSession, path: str, dimension: int | None = None
) -> DataFrame:
    """Read the valid points at ``path``; ``point_id`` is the line number across all files."""
    return read_points_with_count(spark, path, dimension)[0]


def read_points_with_count(
    spark: SparkSession, path: str, dimension: int | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`read_points`, but also return the total line count, including invalid lines."""
    lines_df, n_lines = with_point_ids(open_lines(spark, path).lines())
    return (
        parse_points(lines_df, dimension)
        .where(F.col("status") == "ok")
        .select("point_id", "vec"),
        n_lines,
    )


def points_by_file(lines_df: DataFrame, dimension: int) -> DataFrame:
    """Return the valid points with their ``file_name``; ``point_id`` is the line number within the file."""
    valid_df = parse_points(lines_df, dimension).where(F.col("status") == "ok")
    return valid_df.select("file_name", F.col("line_no").alias("point_id"), "vec")
