"""Geospatial functions for points stored as `struct<lon, lat>` in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    create_map,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    try_element_at,
    when,
)

from siftwell.functions.logic import all_of, any_of

# Mean Earth radius, supported radius units, and precision of stored coordinates.
EARTH_RADIUS_M = 6371008.8
METRES_PER_UNIT = {"m": 1.0, "km": 1000.0, "mi": 1609.344, "ft": 0.3048}
STORED_DECIMALS = 6

# Bounding box padding in degrees, so floating-point error cannot exclude a point on the circle's boundary.
_BOX_MARGIN = 1e-6


def point(lon: Column | float, lat: Column | float) -> Column:
    """Build a point struct without validating its coordinates."""
    return struct(
        lit(lon).cast("double").alias("lon"), lit(lat).cast("double").alias("lat")
    )


def is_valid(location: Column) -> Column:
    """Check whether both coordinates are present and in range; never null."""
    lon, lat = location["lon"], location["lat"]
    return all_of(
        [lon.isNotNull(), lat.isNotNull(), lon.between(-180, 180), lat.between(-90, 90)]
    )


def normalize_point(location: Column) -> Column:
    """Round a point to six decimal places for storage, or return null if it is invalid."""
    lon, lat = (F.round(location[axis], STORED_DECIMALS) for axis in ("lon", "lat"))
    return when(is_valid(location), point(lon, lat))


def to_metres(length: Column, unit: Column) -> Column:
    """Convert a length to metres, or return null if the unit is unsupported."""
    metres_per_unit = create_map(
        *(lit(part) for entry in METRES_PER_UNIT.items() for part in entry)
    )
    return length * try_element_at(metres_per_unit, unit)


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlon = sin(radians(point_b["lon"] - point_a["lon"]) / 2)
    sin_half_dlat = sin(radians(point_b["lat"] - point_a["lat"]) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(point_a["lat"])) * cos(
        radians(point_b["lat"])
    ) * F.pow(sin_half_dlon, 2)
    return asin(sqrt(least(haversine, lit(1.0)))) * (2 * EARTH_RADIUS_M)


def within(location: Column, lon: float, lat: float, radius_m: float) -> Column:
    """Check whether a point is valid and within `radius_m` of (`lon`, `lat`); never null.

    A bounding box prefilter is pushed down to the scan, so most rows skip the distance calculation.
    """
    angular_radius = radius_m / EARTH_RADIUS_M
    lat_delta = math.degrees(angular_radius) + _BOX_MARGIN
    bbox_filters = [location["lat"].between(lat - lat_delta, lat + lat_delta)]
    if abs(lat) + lat_delta < 90:
        lon_delta = (
            math.degrees(
                math.asin(
                    min(1.0, math.sin(angular_radius) / math.cos(math.radians(lat)))
                )
            )
            + _BOX_MARGIN
        )
        centres = [
            centre
            for centre in (lon - 360, lon, lon + 360)
            if abs(centre) - lon_delta <= 180
        ]
        bbox_filters.append(
            any_of(
                location["lon"].between(centre - lon_delta, centre + lon_delta)
                for centre in centres
            )
        )
    return all_of(
        [
            is_valid(location),
            *bbox_filters,
            distance_m(location, point(lon, lat)) <= radius_m,
        ]
    )
