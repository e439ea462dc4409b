"""Summaries and highlighting for search results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, size, transform, when
from pyspark.sql.types import StringType

from siftwell.errors import InvalidSearchError
from siftwell.functions import snippets
from siftwell.functions.terms import Term
from siftwell.functions.text import words
from siftwell.operators.evaluation import evaluate_once
from siftwell.plans.query import Highlight, Query, Summary
from siftwell.plans.scope import Scope
from siftwell.schema import Field


def summarize_and_highlight(
    df: DataFrame, query: Query, scope: Scope, terms: Sequence[tuple[Field, Term]]
) -> DataFrame:
    """Apply the query's summaries and highlights to text fields. For each field, the last request of each kind wins."""
    summaries = {
        field: summary
        for summary in query.summaries
        for field in scope.text_fields(summary.fields)
    }
    highlights = {
        field: tags
        for tags in query.highlights
        for field in scope.text_fields(tags.fields)
    }
    for field in (
        field for field in {**summaries, **highlights} if field.column in df.columns
    ):
        if not isinstance(scope.data_type(field), StringType):
            raise InvalidSearchError(
                f"field {field.name} is held as tokens or postings, so its text cannot be shown"
            )
        field_terms = [term for term_field, term in terms if term_field == field]
        if field in summaries:
            df = _summarize(
                df, field, field_terms, summaries[field], highlights.get(field)
            )
        else:
            tags = highlights[field]
            highlighted = snippets.highlight(
                col(field.column), field_terms, tags.open_tag, tags.close_tag
            )
            df = df.withColumn(field.column, highlighted)
    return df


def _summarize(
    df: DataFrame,
    field: Field,
    terms: list[Term],
    summary: Summary,
    tags: Highlight | None,
) -> DataFrame:
    df = evaluate_once(df, _words=words(field.column))
    df = evaluate_once(df, _hits=snippets.hit_positions(col("_words"), terms))
    # Fall back to the start of the text when there are no hits.
    centres = expr("IF(size(_hits) = 0 AND size(_words) > 0, array(1), _hits)")
    passages = snippets.extract_snippets(
        col("_words"), centres, summary.count, summary.length
    )
    if tags is not None:
        passages = transform(
            passages,
            lambda text: snippets.highlight(text, terms, tags.open_tag, tags.close_tag),
        )
    df = df.withColumns(
        {f"{field.name}_hits": size("_hits"), f"{field.name}_passages": passages}
    )
    summary_text = when(
        col(field.column).isNotNull(),
        array_join(f"{field.name}_passages", summary.separator),
    )
    return df.withColumn(field.column, summary_text).drop("_words", "_hits")
