"""Helpers for selecting centers and building center tables."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.kernels.covering import find_best_centers
from ambit.operators.arrow import create_local_dataframe, extend_schema

# Radius search statistics, repeated on every row of the resulting center table.
SEARCH_STATS_SCHEMA = (
    "initial_radius double, final_radius double, guesses int, uncovered_weight bigint"
)


def build_center_table(
    points: DataFrame, centers: Sequence[dict], extra_columns: str | None = None
) -> DataFrame:
    """Build a table of ``center_rank``, ``point_id`` and ``vec`` from an ordered subset of ``points``."""
    template = points.select(F.lit(0).alias("center_rank"), "point_id", "vec")
    ranked = [center | {"center_rank": rank} for rank, center in enumerate(centers)]
    return create_local_dataframe(
        points.sparkSession,
        ranked,
        extend_schema(template, extra_columns) if extra_columns else template.schema,
    )


def select_centers_from_summary(
    summary: pa.Table, coordinates: np.ndarray, k: int, z: int, cover_ratio: float
) -> list[dict]:
    """Select the best ``k`` centers from a weighted summary, using ``coordinates`` as its rows' positions."""
    indices = find_best_centers(
        coordinates, summary["weight"].to_numpy(), k, z, cover_ratio
    )
    return (
        summary.select(["point_id", "vec"])
        .take(pa.array(indices, pa.int64()))
        .to_pylist()
    )
