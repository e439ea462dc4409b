"""Saved radius searches.

Points and circles are joined on the cubic cells of a 3D grid around the unit sphere, so the antimeridian and the poles
need no special handling. Each circle uses the finest grid whose cells are at least as wide as its radius, so it
overlaps at most 27 cells. Each point maps to one cell in every grid in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from siftwell.functions import geo
from siftwell.operators.joins import join_small_side
from siftwell.operators.ranking import top_per_group_with_totals
from siftwell.plans.paging import SortKey

_CELL_KEYS = ["_edge", "_cell_x", "_cell_y", "_cell_z"]
_MAX_CELLS = 27
_AXES = {
    "x": "cos(radians({0}.lat)) * cos(radians({0}.lon))",
    "y": "cos(radians({0}.lat)) * sin(radians({0}.lon))",
    "z": "sin(radians({0}.lat))",
}
# About one metre. Absorbs floating-point error and sets a minimum cell size.
_MARGIN = 1.5e-7


def radius_searches(
    searches: DataFrame, documents: DataFrame, row_id: str, location_col: str, top: int
) -> DataFrame:
    """Return the `top` nearest documents within the radius of each search (`lon`, `lat`, `radius`, `unit`).

    The result has `search_id`, `pos`, the id, `distance_m` and `total`. Distances are compared to the nearest
    millimetre, with ties broken by id. Searches with an invalid circle are dropped.
    """
    circles = (
        searches.select(
            "search_id",
            geo.point(col("lon"), col("lat")).alias("_centre"),
            geo.to_metres(col("radius"), col("unit")).alias("_radius_m"),
        )
        .where(geo.is_valid(col("_centre")) & expr("_radius_m > 0"))
        .selectExpr(
            "*",
            f"2 * sin(least(_radius_m / {geo.EARTH_RADIUS_M}D, pi()) / 2) + {_MARGIN}D AS _chord",
        )
        .selectExpr("*", "pow(4, ceil(log(4, _chord))) AS _edge")
    )
    circle_cells = circles
    for axis, coordinate in _AXES.items():
        low, high = (
            f"floor(({coordinate.format('_centre')} {sign} _chord) / _edge)"
            for sign in "-+"
        )
        circle_cells = circle_cells.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS _cell_{axis}"
        )

    cell_sizes = circles.selectExpr("collect_set(_edge)").scalar()
    point_cells = (
        documents.where(geo.is_valid(col(location_col)))
        .select(row_id, col(location_col).alias("_point"), cell_sizes.alias("_edges"))
        .selectExpr(
            "*",
            *(
                f"{coordinate.format('_point')} AS _{axis}"
                for axis, coordinate in _AXES.items()
            ),
        )
        .selectExpr("*", "explode_outer(_edges) AS _edge")
        .selectExpr(
            f"`{row_id}`",
            "_point",
            "_edge",
            *(f"floor(_{axis} / _edge) AS _cell_{axis}" for axis in _AXES),
        )
    )
    matches = (
        join_small_side(
            point_cells,
            circle_cells,
            _CELL_KEYS,
            [row_id],
            sized_like=circles,
            copies=_MAX_CELLS,
        )
        .withColumn("distance_m", geo.distance_m(col("_point"), col("_centre")))
        .where("distance_m <= _radius_m")
        .select(
            "search_id",
            row_id,
            "distance_m",
            expr("floor(distance_m * 1000 + 0.5D) AS _millimetres"),
        )
    )
    nearest = top_per_group_with_totals(
        matches,
        "search_id",
        [SortKey("_millimetres"), SortKey(row_id)],
        top,
        groups=circles,
    )
    return nearest.select("search_id", "pos", row_id, "distance_m", "total")
