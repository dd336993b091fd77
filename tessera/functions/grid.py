"""The space-time grid of the hot-cell analysis."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """Cells of ``step`` degrees by ``step`` degrees by one day of month.

    Cell numbers are ``floor(lon / step)`` and ``floor(lat / step)`` computed in
    doubles; bounds are inclusive cell numbers. The default is the study box
    longitude -74.50..-73.70, latitude 40.50..40.90, days 1..31.
    """

    step: float = 0.01
    min_x: int = -7450
    max_x: int = -7370
    min_y: int = 4050
    max_y: int = 4090
    min_z: int = 1
    max_z: int = 31

    @property
    def cells(self) -> int:
        return ((self.max_x - self.min_x + 1) * (self.max_y - self.min_y + 1)
                * (self.max_z - self.min_z + 1))

    def cell_x(self, lon: Column) -> Column:
        return F.floor(lon / F.lit(float(self.step))).cast("int")

    def cell_y(self, lat: Column) -> Column:
        return F.floor(lat / F.lit(float(self.step))).cast("int")

    def contains(self, x: Column, y: Column, z: Column) -> Column:
        return (x.between(self.min_x, self.max_x) & y.between(self.min_y, self.max_y)
                & z.between(self.min_z, self.max_z))

    def in_grid_neighbours(self, x: Column, y: Column, z: Column) -> Column:
        """Number of grid cells in the 3x3x3 block around a cell, itself included."""
        def span(c: Column, lo: int, hi: int) -> Column:
            return F.least(c + 1, F.lit(hi)) - F.greatest(c - 1, F.lit(lo)) + 1
        return (span(x, self.min_x, self.max_x) * span(y, self.min_y, self.max_y)
                * span(z, self.min_z, self.max_z))


STUDY_GRID = Grid()


def offsets_3d() -> Column:
    """An array of the 27 offsets ``(dx, dy, dz)`` in ``{-1, 0, 1}^3``."""
    return F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)
    ])
