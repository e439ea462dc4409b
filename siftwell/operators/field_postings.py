"""Bitmap postings for tag, numeric and geo fields, with batch evaluation of searches against them.

Each tag has one bitmap per block of documents. A field's numeric values or geo curve keys are sorted and split into
equal-frequency bins (bands), each with its own bitmaps, and into small leaves holding the exact values. A range query
uses the bitmaps of fully covered bands and scans only the boundary leaves (Stockinger, Wu and Shoshani, 2004). A radius
query scans the leaves in its curve key ranges. All later steps operate on bitmaps, 32,768 documents at a time.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    bitmap_and_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode_outer,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from siftwell.functions import geo
from siftwell.functions.bitmaps import complement, to_bitmaps
from siftwell.functions.curve import covering_key_ranges
from siftwell.functions.logic import any_of
from siftwell.operators.joins import join_small_side
from siftwell.operators.postings import PostingsTable
from siftwell.operators.ranking import with_row_numbers
from siftwell.plans.clauses import CLAUSE_TYPE, MATCH_ALL_PREDICATE
from siftwell.sources.scratch import materialize
from siftwell.sources.table import Table

BANDS = 32
LEAF_VALUES = 256
# Tombstone tag that a segment applies to the documents it replaces or deletes in earlier segments.
SUPERSEDED = {"field": "", "tag": "superseded"}

_FIELD_KEYS = ["index_name", "field"]
_BAND_KEYS = [*_FIELD_KEYS, "band"]
# Clause id shared by all negated clauses of a search. A document matching any of their predicates is excluded.
_EXCLUDED = -1
_CLAUSE_KEYS = ["search_id", "index_name", "required", "clause"]
_OVERLAPS_SQL = "greatest(low, first) <= least(high, last)"


class FieldPostings:
    """The bitmaps, bands and leaves of any number of indexes. Each path stores one segment with its own bands."""

    def __init__(self, spark: SparkSession, paths: Sequence[str]) -> None:
        self._bitmaps = [
            PostingsTable(Table(spark, f"{path}/bitmaps"), key="key", min_buckets=1)
            for path in paths
        ]
        self._bands = [Table(spark, f"{path}/bands") for path in paths]
        self._leaves = [Table(spark, f"{path}/leaves") for path in paths]

    def write_last(self, tags: DataFrame, values: DataFrame) -> None:
        """Write the last segment from rows of `index_name`, `field`, `number`, and a `tag` or a `value` and `point`."""
        # Break ties by document number so that even a heavily skewed value is spread across bands and tasks.
        ranked = with_row_numbers(values, ["value", "number"], _FIELD_KEYS)
        band_expr = (
            f"{BANDS * (len(self._bands) - 1)} + (pos - 1) * {BANDS} DIV total AS band"
        )
        ranked = ranked.selectExpr("*", band_expr, f"pos DIV {LEAF_VALUES} AS leaf")
        leaf_keys = [*_BAND_KEYS, "leaf"]
        entries = collect_list(struct("value", "number", "point")).alias("entries")
        leaves = (
            ranked.repartitionByRange(*leaf_keys)
            .groupBy(leaf_keys)
            .agg(*_min_max_bounds("value", "value"), entries)
        )
        leaves = self._leaves[-1].replace(leaves.sortWithinPartitions(leaf_keys)).read()
        self._bands[-1].replace(
            leaves.groupBy(_BAND_KEYS).agg(*_min_max_bounds("first", "last"))
        )

        postings = tags.unionByName(
            ranked.select(*_FIELD_KEYS, "number", expr("string(band) AS tag"))
        )
        bitmaps = to_bitmaps(postings, *_FIELD_KEYS, "tag").select(
            _key(col("tag")), "block", "bitmap"
        )
        self._bitmaps[-1].replace(bitmaps, leaves)

    def matches(self, searches: DataFrame) -> DataFrame:
        """Return the `bitmap` and `size` per matching `block` for searches (`search_id`, `index_name`, `clauses`)."""
        lookups = materialize(self._lookups(_explode_predicates(searches)))
        key_lookups = lookups.where("key IS NOT NULL").select(*_CLAUSE_KEYS, "key")
        range_lookups = lookups.where("key IS NULL")
        postings = _union(
            table.lookup_all(key_lookups, lookups) for table in self._bitmaps
        )
        stored = join_small_side(postings, key_lookups, ["key"], ["block"]).drop("key")
        bitmaps = stored.unionByName(
            to_bitmaps(self.candidates(range_lookups).where(_passes()), *_CLAUSE_KEYS)
        )

        by_clause = bitmaps.groupBy(*_CLAUSE_KEYS, "block").agg(
            bitmap_or_agg("bitmap").alias("bitmap")
        )
        is_required = col("clause") != _EXCLUDED
        bitmap = col("bitmap")
        intersection = bitmap_and_agg(
            when(is_required, bitmap).otherwise(complement(bitmap))
        ).alias("bitmap")
        by_search = by_clause.groupBy(*_CLAUSE_KEYS[:-1], "block").agg(
            intersection, count_if(is_required).alias("met")
        )
        matched = by_search.where("met = required").drop("met", "required")
        return matched.withColumn("size", bitmap_count("bitmap")).where("size > 0")

    def candidates(self, range_lookups: DataFrame) -> DataFrame:
        """Join each range that partially covers its band with the entries of the leaves it overlaps."""
        # Collects at most one row per band. Leaves are written sorted, so these bounds prune all other files.
        band_bounds = (
            range_lookups.groupBy(_BAND_KEYS).agg(F.min("low"), F.max("high")).collect()
        )

        def build_leaf_filter(segment: int) -> Column:
            return any_of(
                (col("index_name") == name)
                & (col("field") == field)
                & expr(
                    f"band = {band} AND last >= double('{low}') AND first <= double('{high}')"
                )
                for name, field, band, low, high in band_bounds
                if band // BANDS == segment
            )

        leaves = _union(
            table.read().where(build_leaf_filter(segment))
            for segment, table in enumerate(self._leaves)
        )
        overlapping = join_small_side(
            leaves, range_lookups, _BAND_KEYS, ["leaf"]
        ).where(_OVERLAPS_SQL)
        return overlapping.select(*range_lookups.columns, inline("entries"))

    def _lookups(self, tests: DataFrame) -> DataFrame:
        """Resolve each predicate to bitmap lookups by `key` or range scans of a `band` from `low` to `high`."""
        starts, length = covering_key_ranges(col("circle"), col("circle.metres"))
        lower_bounds = when(isnull("circle"), array("low")).otherwise(
            array_distinct(array(*starts))
        )
        ranges = tests.withColumn("low", explode_outer(lower_bounds))
        ranges = ranges.withColumn("high", coalesce("high", col("low") + length - 1))
        bands = _union(table.read() for table in self._bands)
        joined = join_small_side(ranges, bands, _FIELD_KEYS, ["search_id"], "left")
        joined = joined.where(
            f"IF(tag IS NULL, band IS NOT NULL AND {_OVERLAPS_SQL}, band IS NULL)"
        )
        label = expr(
            "nvl(tag, IF(circle IS NULL AND low <= first AND last <= high, string(band), NULL))"
        )
        key = when(label.isNotNull(), _key(label)).alias("key")
        # Add zero to normalize -0.0 to 0.0, since Parquet orders them as distinct values.
        bounds = [(col(name) + 0.0).alias(name) for name in ("low", "high")]
        return joined.select(*_CLAUSE_KEYS, key, "field", "band", *bounds, "circle")


def _explode_predicates(searches: DataFrame) -> DataFrame:
    """Return one row per predicate, with its `clause` id and the search's `required` clause count (at least 1)."""
    match_all, exclude_superseded = (
        from_json(
            lit(json.dumps({"negated": negated, "tests": [predicate]})), CLAUSE_TYPE
        )
        for negated, predicate in ((False, MATCH_ALL_PREDICATE), (True, SUPERSEDED))
    )
    has_required_clause = array_contains("clauses.negated", False)
    clauses = when(has_required_clause, col("clauses")).otherwise(
        array_append("clauses", match_all)
    )
    return (
        searches.select(
            "search_id",
            "index_name",
            array_append(clauses, exclude_superseded).alias("clauses"),
        )
        .selectExpr(
            "*",
            "size(array_remove(clauses.negated, true)) AS required",
            "posexplode(clauses) AS (place, one)",
        )
        .selectExpr(
            *_CLAUSE_KEYS[:-1],
            f"IF(one.negated, {_EXCLUDED}, place) AS clause",
            "inline(one.tests)",
        )
    )


def _passes() -> Column:
    within_radius = geo.distance_m(col("point"), col("circle")) <= col("circle.metres")
    return expr("value BETWEEN low AND high") & (isnull("circle") | within_radius)


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts)


def _min_max_bounds(min_column: str, max_column: str) -> list[Column]:
    return [F.min(min_column).alias("first"), F.max(max_column).alias("last")]


def _key(label: Column) -> Column:
    return to_json(array(*_FIELD_KEYS, label)).alias("key")
