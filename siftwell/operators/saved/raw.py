"""Saved searches written in the search syntax.

Executors compile the distinct searches into `conditions` rows, which are joined to the documents on their `anchors`.
Only each search's match count and the candidates for its requested page are retained.
"""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    collect_list,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import siftwell
from siftwell.errors import InvalidSearchError
from siftwell.operators.ranking import select_page_candidates, paginate_candidates
from siftwell.operators.saved.complements import paginate_complement
from siftwell.operators.saved.conditions import (
    CONDITION_SCHEMA,
    ConditionJoin,
    build_condition_row,
)
from siftwell.operators.saved.validation import HAS_VALID_PAGE, PAGE_BOUNDS
from siftwell.plans.paging import SortKey, descending
from siftwell.plans.scope import Scope, TextOptions
from siftwell.plans.syntax import parse_search
from siftwell.schema import Index
from siftwell.sources.scratch import materialize
from siftwell.sources.sizes import repartition_if_small

# Pickle the library by value so that executors can parse searches without having it installed.
cloudpickle.register_pickle_by_value(siftwell)


def raw_searches(searches: DataFrame, index: Index, documents: DataFrame) -> DataFrame:
    """Return `total` and `page_ids`, or an `error`, for each search (`query_text`, `page_no`, `page_size`).

    Matches with more of the search's terms, including optional ones, rank first, with ties broken by id. The optional
    `lang` and `verbatim` columns affect stemmed fields in the same way as `Query.in_language` and `Query.verbatim`.
    """
    row_id = index.id_column
    options_sql = "".join(
        f", {name}" for name in ("lang", "verbatim") if name in searches.columns
    )
    search_sql = f"IF({HAS_VALID_PAGE}, to_json(struct(query_text{options_sql})), NULL) AS _search"
    serialized = searches.selectExpr("search_id", search_sql, *PAGE_BOUNDS)
    with_valid_page = serialized.where("_search IS NOT NULL")
    distinct_searches = with_valid_page.groupBy("_search").agg(
        F.max("_end").alias("_depth")
    )
    conditions = materialize(
        distinct_searches.select(
            "*", inline(array(_compile_condition("_search", index, documents.schema)))
        )
    )

    sort_keys = [descending("terms"), SortKey(row_id)]
    join = ConditionJoin(
        conditions.drop("_depth", "error"),
        Scope(index, documents.schema),
        repartition_if_small(documents),
    )
    matches = join.outcomes("_search")
    complement_counts = conditions.selectExpr("_search", "0L AS _size").limit(0)
    if join.has_defaults:
        exceptions = materialize(
            join.outcomes("_search", by_default=True).where("NOT terms <=> 0")
        )
        complement_searches = with_valid_page.join(
            conditions.where("_by_default"), "_search", "left_semi"
        )
        complement_ids, complement_counts = paginate_complement(
            exceptions, complement_searches, "_search", documents.select(row_id)
        )
        matches = matches.union(exceptions).union(
            complement_ids.withColumn("terms", lit(0))
        )
    page_candidates = select_page_candidates(
        matches.dropna(), "_search", sort_keys, conditions.select("_search", "_depth")
    )
    page_candidates = materialize(
        page_candidates.unionByName(complement_counts, allowMissingColumns=True)
    )

    page_ids = sort_array(collect_list(when(isnotnull("pos"), struct("pos", row_id))))[
        row_id
    ]
    pages = (
        paginate_candidates(page_candidates, "_search", sort_keys, with_valid_page)
        .groupBy("search_id", "total")
        .agg(page_ids.alias("page_ids"))
    )
    return (
        serialized.join(conditions.select("_search", "error"), "_search", "left")
        .join(pages, "search_id", "left")
        .withColumn(
            "error",
            expr("IF(_search IS NULL, 'the page is missing or not valid', error)"),
        )
        .selectExpr(
            "search_id",
            "IF(error IS NULL, total, NULL) AS total",
            "IF(error IS NULL, page_ids, NULL) AS page_ids",
            "error",
        )
    )


def _compile_condition(search_col: str, index: Index, schema: StructType) -> Column:
    """Compile a JSON-encoded search and its options into a struct of `CONDITION_SCHEMA` plus `error`."""
    return_type = StructType.fromDDL(f"{CONDITION_SCHEMA}, error string")
    arrow_type = to_arrow_type(return_type)

    def compile_search(search: dict[str, Any]) -> dict[str, Any]:
        options = TextOptions(
            language=search.get("lang"), verbatim=bool(search.get("verbatim"))
        )
        try:
            return build_condition_row(
                parse_search(search.get("query_text") or ""),
                Scope(index, schema, options),
            )
        except InvalidSearchError as error:
            return {"error": str(error)}

    def compile_batch(searches: pa.Array) -> pa.Array:
        return pa.array(
            [
                compile_search(json.loads(search_json))
                for search_json in searches.to_pylist()
            ],
            arrow_type,
        )

    return arrow_udf(compile_batch, return_type)(search_col)
