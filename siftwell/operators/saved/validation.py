"""Validation of saved searches against the index definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, size, when

from siftwell.functions.text import filter_searchable_prefixes, words
from siftwell.operators.joins import join_small_side
from siftwell.plans.paging import MAX_PAGE_SIZE

HAS_VALID_PAGE = (
    f"coalesce(page_no >= 1 AND page_size BETWEEN 1 AND {MAX_PAGE_SIZE}, false)"
)
# The offset of the requested page and the position of its last row.
PAGE_BOUNDS = (
    "(bigint(page_no) - 1) * page_size AS _skip",
    "bigint(page_no) * page_size AS _end",
)

_FIRST_ERROR_SQL = """get(filter(transform(filters, entry -> struct(entry.field, CASE
    WHEN array_position(entity_columns, entry.field) = 0 THEN 'unknown_field'
    WHEN NOT array_contains(field_defs.name, entry.field) THEN 'not_indexed'
    WHEN NOT exists(field_defs, def -> def.name = entry.field AND def.kind = entry.kind) THEN 'wrong_kind'
END AS verdict)), checked -> checked.verdict IS NOT NULL), 0)"""


def validate_searches(searches: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return each search's `verdict` (`ok` or its first validation error) and the `field_name` of an invalid filter.

    Only entities, i.e. definitions with `entity_columns`, are searchable.
    """
    entities = definitions.where("entity_columns IS NOT NULL").selectExpr(
        "index_name AS entity", "entity_columns", "field_defs"
    )
    validated = join_small_side(
        searches, entities, ["entity"], ["search_id"], "left"
    ).withColumn(
        "_fault", expr(f"IF(entity_columns IS NULL, NULL, {_FIRST_ERROR_SQL})")
    )
    status = (
        when(isnull("entity_columns"), "not_searchable")
        .when(isnotnull("_fault"), col("_fault.verdict"))
        .when(
            expr("kind = 'prefix'")
            & (size(filter_searchable_prefixes(words("query_text"))) == 0),
            "prefix_too_short",
        )
        .when(expr("page_no IS NULL OR page_size IS NULL"), "missing_page")
        .when(expr(f"page_size > {MAX_PAGE_SIZE}"), "page_too_large")
        .otherwise("ok")
    )
    return validated.select(
        "search_id", status.alias("verdict"), expr("_fault.field AS field_name")
    )
