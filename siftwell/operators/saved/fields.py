"""Batch evaluation of saved filter and radius searches against a field index."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    isnotnull,
    lit,
    nvl,
    sort_array,
    struct,
    transform,
    when,
)

from siftwell.functions import geo
from siftwell.functions.flat import get_field_value
from siftwell.functions.parsing import NULL_WORD
from siftwell.operators.field_index import FieldIndex
from siftwell.operators.joins import join_small_side
from siftwell.operators.saved.validation import HAS_VALID_PAGE, PAGE_BOUNDS
from siftwell.plans.clauses import CLAUSE_TYPE, PREDICATE_TYPE
from siftwell.schema import DOC_KEY
from siftwell.sources.scratch import materialize

_FILTERS_MATCH_DEFINITION_SQL = """forall(filters, entry -> entry.kind IN ('numeric', 'tag')
    AND exists(field_defs, field -> field.name = entry.field AND field.kind = entry.kind AND NOT field.noindex))"""


def filter_clauses(searches: DataFrame, definitions: DataFrame) -> DataFrame:
    """Convert searches to clauses if all their `filters` fit searchable numeric or tag fields of the `entity` index.

    Non-negated numeric entries on the same field are combined with OR, and everything else with AND. A document
    missing the field passes only a negated tag filter. An empty term matches a stored null.
    """
    field_defs = definitions.selectExpr(
        "index_name", "index_name AS entity", "field_defs"
    )
    normalized = searches.withColumn("filters", expr("nvl(filters, array())"))
    valid_searches = join_small_side(
        normalized, field_defs, ["entity"], ["search_id"]
    ).where(_FILTERS_MATCH_DEFINITION_SQL)

    def build_range_predicate(entry: Column) -> Column:
        low = nvl(entry["lo"], lit(-math.inf))
        high = nvl(entry["hi"], lit(math.inf))
        return _build_predicate(entry["field"], low=low, high=high)

    def build_range_clause(name: Column) -> Column:
        return _build_clause(
            False,
            transform(
                F.filter(included_ranges, lambda entry: entry["field"] == name),
                build_range_predicate,
            ),
        )

    def build_exclusion_clauses(entry: Column) -> Column:
        has_number = _build_predicate(entry["field"], low=-math.inf, high=math.inf)
        return array(
            _build_clause(False, array(has_number)),
            _build_clause(True, array(build_range_predicate(entry))),
        )

    def build_tag_clause(entry: Column) -> Column:
        def build_tag_predicate(term: Column) -> Column:
            return _build_predicate(
                entry["field"], tag=when(term == "", NULL_WORD).otherwise(term)
            )

        return _build_clause(
            entry["negate"],
            transform(array_compact(entry["terms"]), build_tag_predicate),
        )

    included_ranges = expr(
        "filter(filters, entry -> entry.kind = 'numeric' AND NOT entry.negate)"
    )
    clauses = concat(
        transform(array_distinct(included_ranges["field"]), build_range_clause),
        flatten(
            transform(
                expr(
                    "filter(filters, entry -> entry.kind = 'numeric' AND entry.negate)"
                ),
                build_exclusion_clauses,
            )
        ),
        transform(
            expr("filter(filters, entry -> entry.kind = 'tag')"), build_tag_clause
        ),
    )
    return _build_clause_searches(valid_searches, col("index_name"), clauses)


def radius_clauses(searches: DataFrame, index_name: str, field: str) -> DataFrame:
    """Convert searches (`lon`, `lat`, `radius`, `unit`) to clauses on a point field. Invalid circles match nothing."""
    centre = geo.point(col("lon"), col("lat"))
    radius_m = geo.to_metres(col("radius"), col("unit"))
    circle = _build_predicate(field, circle=struct("lon", "lat", radius_m))
    clause = _build_clause(
        False, when(geo.is_valid(centre) & (radius_m >= 0), array(circle))
    )
    return _build_clause_searches(searches, lit(index_name), array(clause))


def field_searches(searches: DataFrame, index: FieldIndex, shown: str) -> DataFrame:
    """Return `total`, `page_keys` and the `page_values` of the stored field `shown` for each search in clause form."""
    pages = index.pages(materialize(searches))
    page_entry = when(
        isnotnull("pos"), struct("pos", DOC_KEY, get_field_value(shown).alias("value"))
    )
    aggregated = pages.groupBy("search_id", "total").agg(
        sort_array(collect_list(page_entry)).alias("page")
    )
    return aggregated.selectExpr(
        "search_id",
        "total",
        f"page.{DOC_KEY} AS page_keys",
        "page.value AS page_values",
    )


def _build_clause_searches(
    searches: DataFrame, index_name: Column, clauses: Column
) -> DataFrame:
    """Select each search's index name, clauses and page bounds, dropping searches with invalid pagination."""
    aliased_columns = (index_name.alias("index_name"), clauses.alias("clauses"))
    return searches.where(HAS_VALID_PAGE).select(
        "search_id", *aliased_columns, *map(expr, PAGE_BOUNDS)
    )


def _build_clause(negated: Column | bool, predicates: Column) -> Column:
    return struct(lit(negated), predicates).cast(CLAUSE_TYPE)


def _build_predicate(field: Column | str, **operands: Column | float) -> Column:
    values = [field, *map(operands.get, ("tag", "low", "high", "circle"))]
    return struct(*map(lit, values)).cast(PREDICATE_TYPE)
