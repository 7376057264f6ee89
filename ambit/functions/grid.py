"""Spatial grids that turn proximity searches into equi-joins and aggregations on cell indices."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ambit.functions.geometry import double_sql

# Shrink cells and expand search radii by this factor to allow for floating-point rounding.
CELL_MARGIN = 1 + 2**-10

_MAX_CELL_INDEX = 2**60


def grid_cell(vec: str, cell_size: float | str, dimension: int) -> Column:
    """Return the point's cell index, as ``array<bigint>``, in a grid over its first ``dimension`` axes.

    ``cell_size`` is the side length, as a number or column name. A coordinate too large for a cell
    index is many cells away from every other double, so it is hashed to its own cell.
    """
    cell_size = cell_size if isinstance(cell_size, str) else double_sql(cell_size)

    def build_index_sql(coord: str) -> str:
        hashed_index = (
            f"shiftrightunsigned(xxhash64({coord}), 3) + {2 * _MAX_CELL_INDEX}L"
        )
        return f"IF(abs({coord} / {cell_size}) < {_MAX_CELL_INDEX}D, floor({coord} / {cell_size}), {hashed_index})"

    return F.expr(
        f"array({', '.join(build_index_sql(f'get({vec}, {axis})') for axis in range(dimension))})"
    )


class Grid(NamedTuple):
    """A uniform grid of cubic cells over all axes of the ``vec`` column."""

    side: float
    dimension: int

    @classmethod
    def with_diagonal(cls, diagonal: float, dimension: int) -> Grid:
        """Create a grid in which any two points in a cell are within ``diagonal`` of each other."""
        return cls(diagonal / (math.sqrt(dimension) * CELL_MARGIN), dimension)

    def cell(self) -> Column:
        """Return the point's cell index."""
        return grid_cell("vec", self.side, self.dimension)

    def cells_around(self, cell_col: str, radius: float) -> Column:
        """Explode to one row per cell within ``radius`` of ``cell_col``, including the cell itself."""
        return _explode_neighbor_cells(cell_col, self._offsets(radius))

    def cells_ahead(self, cell_col: str, radius: float) -> Column:
        """Explode to the forward half of :meth:`cells_around`, so each pair of distinct cells appears once."""
        return _explode_neighbor_cells(
            cell_col,
            [
                offset
                for offset in self._offsets(radius)
                if offset > (0,) * self.dimension
            ],
        )

    def _offsets(self, radius: float) -> list[tuple[int, ...]]:
        radius_in_cells = radius * CELL_MARGIN / self.side
        steps = range(-int(radius_in_cells) - 1, int(radius_in_cells) + 2)
        return [
            offset
            for offset in itertools.product(steps, repeat=self.dimension)
            if math.hypot(*(max(abs(step) - 1, 0) for step in offset))
            <= radius_in_cells
        ]


def _explode_neighbor_cells(
    cell_col: str, offsets: Iterable[tuple[int, ...]]
) -> Column:
    def build_neighbor_sql(offset: tuple[int, ...]) -> str:
        return f"array({', '.join(f'{cell_col}[{axis}] + {step}' for axis, step in enumerate(offset))})"

    return F.explode(F.expr(f"array({', '.join(map(build_neighbor_sql, offsets))})"))
