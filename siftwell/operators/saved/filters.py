"""Saved searches with numeric and tag filters, each returning a page of ids.

Each search is rewritten as a box (see `BoxExpressions`) and joined to rows on the buckets of its most selective field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, posexplode, row_number

from siftwell.operators.joins import join_small_side
from siftwell.operators.ranking import SLICE, range_slices, slice_offsets
from siftwell.operators.saved.boxes import MAX_BUCKETS, BoxExpressions
from siftwell.operators.saved.validation import HAS_VALID_PAGE, PAGE_BOUNDS
from siftwell.sources.scratch import materialize

_OVERLAPS_PAGE_SQL = "_before < _end AND _skip < _before + _size"


def filter_searches(
    searches: DataFrame,
    rows: DataFrame,
    row_id: str,
    numeric_columns: Sequence[str],
    tags: Sequence[str],
) -> DataFrame:
    """Return each search's `total` and `page_ids`, the requested page of matching ids in ascending order.

    Each search has `filters`, `page_no` and `page_size`. It is dropped unless its pagination is valid and every entry
    is a numeric filter on `numeric_columns` or a tag filter on the `tags` columns. Non-negated numeric entries on the
    same field are combined with OR, and everything else with AND. Null compares lower than every number.

    Matches are first counted per search and slice of the id range. Ids are then fetched only from the slices that
    overlap the page, which avoids shuffling all matches or those preceding a deep page.
    """
    boxes = BoxExpressions(numeric_columns, tags)
    valid_searches = searches.where(
        expr(HAS_VALID_PAGE) & boxes.can_express()
    ).selectExpr("search_id", "coalesce(filters, array()) AS filters", *PAGE_BOUNDS)
    shapes = materialize(boxes.of(valid_searches))
    sliced = range_slices(
        rows.select(col(row_id).alias("_id"), *boxes.coordinates()), ["_id"]
    )
    # Most searches request an early page. Splitting each slice into sub-slices of doubling size keeps early ones small.
    sliced = sliced.withColumn(
        SLICE, expr(f"{SLICE} * 64L + floor(log2(_row + 256))")
    ).drop("_row")

    page_slices = _find_page_slices(sliced, shapes, boxes)
    return (
        _get_page_ids(sliced, shapes, page_slices, boxes)
        .unionByName(page_slices.select("search_id", "total"), allowMissingColumns=True)
        .unionByName(
            valid_searches.selectExpr("search_id", "0L AS total"),
            allowMissingColumns=True,
        )
        .groupBy("search_id")
        .agg(
            expr("max(total) AS total"),
            expr("sort_array(collect_list(_id)) AS page_ids"),
        )
    )


def _find_page_slices(
    sliced: DataFrame, shapes: DataFrame, boxes: BoxExpressions
) -> DataFrame:
    """Return the slices overlapping each search's page, plus its first slice to supply `total` for an empty page."""
    matches = _candidates(sliced, shapes, boxes).where(boxes.holds())
    match_counts = matches.groupBy("search_id", "_skip", "_end", SLICE).agg(
        expr("count(*) AS _size")
    )
    return materialize(
        slice_offsets(match_counts, ["search_id"]).where(
            f"_before = 0 OR {_OVERLAPS_PAGE_SQL}"
        )
    )


def _get_page_ids(
    sliced: DataFrame, shapes: DataFrame, page_slices: DataFrame, boxes: BoxExpressions
) -> DataFrame:
    """Return a (`search_id`, `_id`) row for each match on the requested page."""
    overlapping = page_slices.where(_OVERLAPS_PAGE_SQL).select(
        "search_id", SLICE, "_before"
    )
    candidates = _candidates(
        sliced,
        materialize(join_small_side(overlapping, shapes, ["search_id"], [SLICE])),
        boxes,
        SLICE,
    )
    rank = col("_before") + row_number().over(
        Window.partitionBy("search_id", SLICE).orderBy("_id")
    )
    ranked = candidates.where(boxes.holds()).withColumn("_place", rank)
    return ranked.where("_skip < _place AND _place <= _end").select("search_id", "_id")


def _candidates(
    sliced: DataFrame, shapes: DataFrame, boxes: BoxExpressions, *also_on: str
) -> DataFrame:
    """Join each materialized box to the rows in its anchor's buckets."""
    row_buckets = sliced.select(
        "*", posexplode(boxes.row_buckets()).alias("_axis", "_bucket")
    )
    box_buckets = shapes.selectExpr(
        "* EXCEPT (_anchor)",
        "_anchor.axis AS _axis",
        "explode(_anchor.buckets) AS _bucket",
    )
    return join_small_side(
        row_buckets,
        box_buckets,
        ["_axis", "_bucket", *also_on],
        ["_id"],
        sized_like=shapes,
        copies=MAX_BUCKETS,
    )
