"""Batch evaluation of wildcard and fuzzy patterns against an inverted index, with term suggestions for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
)

from siftwell.operators.inverted import InvertedIndex
from siftwell.operators.joins import join_small_side
from siftwell.operators.patterns import parse_pattern
from siftwell.operators.ranking import top_per_group_with_totals, top_per_group
from siftwell.plans.paging import SortKey
from siftwell.sources.scratch import materialize

# Matches `word*`, `*word`, `*word*` or `%word%` when not adjacent to another letter, `*` or `%`.
_PATTERN_WORD = r"(?<![\p{L}*%])(?:\p{L}++\*|\*\p{L}++\*?+|%\p{L}++%)(?![\p{L}*%])"


def extract_query_patterns(searches: DataFrame) -> DataFrame:
    """Extract the distinct wildcard and fuzzy patterns from `query_text` into a lowercase `pattern` column."""
    patterns = regexp_extract_all(lower("query_text"), lit(_PATTERN_WORD), 0)
    return searches.select(explode(patterns).alias("pattern")).distinct()


def pattern_searches(
    patterns: DataFrame, inverted_index: InvertedIndex, suggested: int, page_size: int
) -> DataFrame:
    """Search all text fields for each distinct `pattern`, such as `gard*` or `%rivar%`.

    `terms` is the number of matching terms, and `suggestions` lists those with the highest document frequency.
    `total` counts the documents containing any matching term, and `page_ids` lists their lowest ids. Only the
    postings of matching terms are read.
    """
    id_column = inverted_index.index.id_column
    parsed_patterns = materialize(
        patterns.select(
            col("pattern").alias("word"), parse_pattern("pattern").alias("pattern")
        )
    )
    expanded_terms = materialize(
        join_small_side(
            inverted_index.expand(parsed_patterns),
            parsed_patterns,
            ["pattern"],
            ["term"],
        ).drop("pattern")
    )
    matched_docs = materialize(inverted_index.holders(expanded_terms))

    exploded_term = explode("terms").alias("term")
    doc_frequencies = (
        matched_docs.select(exploded_term)
        .groupBy("term")
        .agg(count("*").alias("documents"))
    )
    terms = join_small_side(doc_frequencies, expanded_terms, ["term"], ["term"])
    top_terms = top_per_group(terms, ["word"], [desc("documents"), "term"], suggested)

    # Repartition by id so each document is shuffled once and its (word, id) pairs are deduplicated in its partition.
    pairs = join_small_side(
        matched_docs.repartition(id_column).select(id_column, exploded_term),
        expanded_terms,
        ["term"],
        [id_column],
    )
    matches = pairs.select("word", id_column).distinct()
    first_page = top_per_group_with_totals(
        matches, "word", [SortKey(id_column)], page_size, parsed_patterns
    )

    results = (
        parsed_patterns.join(
            terms.groupBy("word").agg(count("*").alias("terms")), "word", "left"
        )
        .join(
            top_terms.groupBy("word").agg(
                _collect_ordered("term").alias("suggestions")
            ),
            "word",
            "left",
        )
        .join(
            first_page.groupBy("word", "total").agg(
                _collect_ordered(id_column).alias("page_ids")
            ),
            "word",
            "left",
        )
    )
    return results.selectExpr(
        "word AS pattern",
        "nvl(terms, 0) AS terms",
        "nvl(suggestions, array()) AS suggestions",
        "nvl(total, 0) AS total",
        "nvl(page_ids, array()) AS page_ids",
    )


def _collect_ordered(column: str) -> Column:
    return sort_array(collect_list(struct("pos", column)))[column]
