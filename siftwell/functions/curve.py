"""Space-filling curve for geo indexing: nearby points usually have close keys, and eight key ranges cover any circle.

Uses the Z-order curve (Morton, 1966) on a cubic grid enclosing the globe, with cells of about 100 m. Working in three
dimensions avoids special cases at the antimeridian and the poles.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    conv,
    cos,
    floor,
    greatest,
    least,
    lit,
    log2,
    radians,
    sin,
    when,
)

from siftwell.functions import geo
from siftwell.functions.logic import any_of

# With 17 bits on each of three axes, a key is exactly representable as a double.
_CELLS_PER_AXIS = 2**17
_CELLS_PER_RADIUS = _CELLS_PER_AXIS // 2
# About one metre of padding, so floating-point error cannot exclude a point on the circle's boundary.
_MARGIN_CELLS = 0.01


def curve_key(location: Column) -> Column:
    """Return the point's Z-order key, or null if the point is invalid."""
    return when(
        geo.is_valid(location),
        _interleave_bits(map(_cell_index, _grid_coordinates(location))),
    )


def covering_key_ranges(
    centre: Column, radius_m: Column
) -> tuple[list[Column], Column]:
    """Return the start keys and shared length of the ranges that cover a circle. Start keys may repeat.

    Each range is a cube at the finest grid level that spans the circle, so the circle overlaps at most two per axis.
    """
    chord = 2 * sin(least(radius_m / geo.EARTH_RADIUS_M, lit(math.pi)) / 2)
    radius_cells = chord * _CELLS_PER_RADIUS + _MARGIN_CELLS
    width = F.pow(lit(2), ceil(log2(2 * radius_cells + 1))).cast("bigint")
    axis_starts = [
        [
            floor(_cell_index(bound) / width) * width
            for bound in (coord - radius_cells, coord + radius_cells)
        ]
        for coord in _grid_coordinates(centre)
    ]
    return [
        _interleave_bits(corner) for corner in itertools.product(*axis_starts)
    ], F.pow(width, 3).cast("bigint")


def may_be_within(key: Column, lon: float, lat: float, radius_m: float) -> Column:
    """Check whether a key is in `covering_key_ranges`; never null. Constant folding enables predicate pushdown."""
    starts, length = covering_key_ranges(geo.point(lon, lat), lit(radius_m))
    return key.isNotNull() & any_of(
        (key >= start) & (key < start + length) for start in starts
    )


def _grid_coordinates(location: Column) -> list[Column]:
    lon = radians(location["lon"])
    lat = radians(location["lat"])
    return [
        (coord + 1) * _CELLS_PER_RADIUS
        for coord in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    ]


def _cell_index(coordinate: Column) -> Column:
    return least(greatest(floor(coordinate), lit(0)), lit(_CELLS_PER_AXIS - 1))


def _interleave_bits(cells: Iterable[Column]) -> Column:
    # Parsing the binary digits as octal spreads the bits to every third position.
    x, y, z = (conv(F.bin(cell), 8, 10).cast("bigint") for cell in cells)
    return 4 * x + 2 * y + z
