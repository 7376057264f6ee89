"""Expressions over point coordinates stored in ``array<double>`` columns.

Every distance sums its squared differences from left to right and then takes the square root,
exactly as the NumPy kernels do. A one-bit difference could flip a tie-break and change every
subsequent center.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of literal coordinates to inline in a query's generated code. More would exceed
# the JVM's method size limit for JIT compilation.
MAX_INLINE_COORDINATES = 64


def is_finite(vec: str) -> Column:
    """Return whether the array is non-empty and contains no null, NaN or infinity. Never null."""
    infinity = float("inf")
    no_nulls = F.array_contains(vec, infinity).isNotNull()
    in_range = (F.array_max(vec) < infinity) & (F.array_min(vec) > -infinity)
    return F.coalesce(no_nulls & in_range, F.lit(False))


def extract_coordinates(*names: str, vec: str = "vec") -> list[Column]:
    """Extract the leading elements of ``vec`` as columns with the given names."""
    return [F.get(vec, axis).alias(name) for axis, name in enumerate(names)]


def distance(left: str, right: str, dimension: int) -> Column:
    """Return the Euclidean distance between two columns, unrolled to support code generation."""
    return F.expr(
        _build_norm_sql(
            f"{left}[{axis}] - {right}[{axis}]" for axis in range(dimension)
        )
    )


def min_box_distance(left: str, right: str, dimension: int) -> Column:
    """Return the minimum distance between two bounding boxes, each a struct of corners ``low`` and ``high``."""
    gaps = (
        f"greatest({left}.low[{axis}] - {right}.high[{axis}], {right}.low[{axis}] - {left}.high[{axis}], 0D)"
        for axis in range(dimension)
    )
    return F.expr(_build_norm_sql(gaps))


def distances_to(
    coordinate_cols: Sequence[str], points: Iterable[Sequence[float]]
) -> Column:
    """Return an array of distances from the point in ``coordinate_cols`` to each of ``points``."""
    distance_exprs = (
        _build_norm_sql(
            f"{col} - {double_sql(value)}" for col, value in zip(coordinate_cols, point)
        )
        for point in points
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def points_literal(points: Iterable[Sequence[float]]) -> Column:
    """Return ``points`` as an ``array<array<double>>`` literal."""
    return F.expr(_build_points_sql(points))


def find_first_within_radius(
    vec: str, points: Sequence[Sequence[float]], radius: float
) -> Column:
    """Return the 1-based index of the first of ``points`` within ``radius`` of ``vec``, or 0 if none."""
    if not points:
        return F.lit(0).cast("bigint")

    def build_predicate(point: Iterable[str]) -> str:
        return f"{_build_norm_sql(f'{vec}[{axis}] - {value}' for axis, value in enumerate(point))} <= {double_sql(radius)}"

    if len(points) * len(points[0]) <= MAX_INLINE_COORDINATES:
        cases = (
            f"WHEN {build_predicate(map(double_sql, point))} THEN {n}L"
            for n, point in enumerate(points, 1)
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 0L END")
    lambda_coords = (f"place[{axis}]" for axis in range(len(points[0])))
    return F.expr(
        f"array_position(transform({_build_points_sql(points)}, place -> {build_predicate(lambda_coords)}), true)"
    )


def aggregate_elementwise(
    agg_func: str, vec: str, dimension: int, by: str | None = None
) -> Column:
    """Aggregate ``vec`` element-wise with a SQL function such as ``avg``, or ``min_by`` ordered by ``by``.

    Unlike aggregating the whole array, this lets Spark use its fast hash aggregation.
    """
    ordering = f", {by}" if by else ""
    return F.expr(
        f"array({', '.join(f'{agg_func}({vec}[{axis}]{ordering})' for axis in range(dimension))})"
    )


def double_sql(value: float) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def _build_norm_sql(differences: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'({term}) * ({term})' for term in differences)})"


def _build_points_sql(points: Iterable[Sequence[float]]) -> str:
    point_exprs = (f"array({', '.join(map(double_sql, point))})" for point in points)
    return f"CAST(array({', '.join(point_exprs)}) AS array<array<double>>)"
