"""Spatial binning onto a square degree grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grid_floor(coordinate: Column, size: float = 0.01, digits: int = 4) -> Column:
    """South-west corner of the grid square holding ``coordinate``.

    The floor is taken in binary double arithmetic and then rounded, so
    ``34.05`` lands in ``34.04`` and ``-118.2437`` in ``-118.25``.
    """
    return F.round(F.floor(coordinate / F.lit(size).cast("double")) * F.lit(size).cast("double"), digits)


def cell_index(corner: str, size: float = 0.01) -> Column:
    """Whole number of the grid row or column whose corner is ``corner``; neighbours differ by 1."""
    return F.round(F.col(corner) / F.lit(size).cast("double")).cast("int")
