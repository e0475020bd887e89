"""Expected-threat grid and pitch geometry.

The pitch is split into 12 zones along its length (x, towards the goal being
attacked) and 8 across its width (y).  Each zone holds the probability that
possession there leads to a goal.  The grid is a literal ``array<array<decimal>>``
that Catalyst folds into the plan, so looking a zone up is an array access and
needs no join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import THREAT, col

# Expected-threat value of each zone, as decimal text so that it stays exact.
# One row per width band y = 0..7 (the grid is symmetric: row y equals row
# 7 - y), one value per length band x = 0..11.
XT_GRID = [
    ["0.00638", "0.00779", "0.00844", "0.00927", "0.01126", "0.01248", "0.01473", "0.01853", "0.02412", "0.02755", "0.03467", "0.03792"],
    ["0.00739", "0.00896", "0.00977", "0.01070", "0.01275", "0.01400", "0.01683", "0.02122", "0.02756", "0.03178", "0.05812", "0.04617"],
    ["0.00846", "0.01022", "0.01115", "0.01214", "0.01423", "0.01549", "0.01852", "0.02412", "0.03046", "0.03608", "0.09139", "0.06388"],
    ["0.00958", "0.01132", "0.01228", "0.01322", "0.01511", "0.01633", "0.01948", "0.02534", "0.03185", "0.03819", "0.11186", "0.07436"],
    ["0.00958", "0.01132", "0.01228", "0.01322", "0.01511", "0.01633", "0.01948", "0.02534", "0.03185", "0.03819", "0.11186", "0.07436"],
    ["0.00846", "0.01022", "0.01115", "0.01214", "0.01423", "0.01549", "0.01852", "0.02412", "0.03046", "0.03608", "0.09139", "0.06388"],
    ["0.00739", "0.00896", "0.00977", "0.01070", "0.01275", "0.01400", "0.01683", "0.02122", "0.02756", "0.03178", "0.05812", "0.04617"],
    ["0.00638", "0.00779", "0.00844", "0.00927", "0.01126", "0.01248", "0.01473", "0.01853", "0.02412", "0.02755", "0.03467", "0.03792"],
]

# Pitch size in metres and grid size in zones.
PITCH_LENGTH_M = 105.0
PITCH_WIDTH_M = 68.0
ZONES_X = 12
ZONES_Y = 8


def grid_literal(grid: list[list[str]] = XT_GRID) -> Column:
    """The grid as a constant ``array<array<decimal(9,5)>>`` column."""
    return F.array(*[F.array(*[F.lit(Decimal(v)).cast(THREAT) for v in row]) for row in grid])


def zone(coord: str | Column, zones: int) -> Column:
    """Zone index of a 0-100 coordinate, clamped to ``[0, zones-1]``; NULL stays NULL."""
    c = col(coord)
    z = F.floor(c / F.lit(100.0) * F.lit(float(zones))).cast("int")
    return F.when(c.isNotNull(), F.least(F.greatest(z, F.lit(0)), F.lit(zones - 1)))


def zone_value(zone_y: str | Column, zone_x: str | Column, grid: Column | None = None) -> Column:
    """Grid value at ``(zone_y, zone_x)``; NULL when either index is NULL or out of range."""
    g = grid if grid is not None else grid_literal()
    return F.get(F.get(g, col(zone_y)), col(zone_x))


def metres(coord: str | Column, size_m: float) -> Column:
    """Unrounded metres of a 0-100 coordinate."""
    return col(coord) / F.lit(100.0) * F.lit(size_m)
