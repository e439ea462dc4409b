"""Batch evaluation of saved word and phrase searches against an inverted index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    forall,
    lit,
    size,
    struct,
    transform,
    when,
)

from siftwell.errors import InvalidSearchError
from siftwell.functions.logic import any_of
from siftwell.functions.text import tokens
from siftwell.operators.collection import Collection, with_sort_keys
from siftwell.operators.documents import is_live
from siftwell.operators.evaluation import evaluate_once, filter_without_pushdown
from siftwell.operators.inverted import InvertedIndex
from siftwell.operators.joins import join_small_side
from siftwell.operators.ranking import select_page_candidates, paginate_candidates
from siftwell.operators.saved.validation import HAS_VALID_PAGE, PAGE_BOUNDS
from siftwell.operators.saved.words import candidates
from siftwell.operators.scoring import (
    CorpusStatistics,
    document_boost,
    idf_sql,
    saturation_sql,
)
from siftwell.plans.filters import AllOf
from siftwell.plans.query import Query
from siftwell.schema import Field
from siftwell.sources.scratch import materialize


def indexed_searches(
    searches: DataFrame, inverted: InvertedIndex, query: Query
) -> DataFrame:
    """Run the query once per search, using the search's `query_text` as the text condition.

    The text is matched as a phrase if the search's `kind` is `phrase`; otherwise all its words must occur. The query
    supplies the other filters, the fields, the sort order and whether to score. Words match verbatim, and text with
    only stop words matches nothing. Searches without a valid `page_no` and `page_size` are dropped.

    The result has `search_id`, `pos`, the id, `score` if requested, and `total`. An empty page yields one row with the
    total. Each posting of a query term is read once, and a search is joined only to documents with its rarest term.
    """
    row_id = inverted.index.id_column
    scope = inverted.scope(query)
    if AllOf(query.filters).tested_terms(scope) or query.text.proximity:
        raise InvalidSearchError(
            "the searches give the text condition, so the query can only have other filters"
        )
    fields = scope.text_fields()
    parsed = materialize(_parse_searches(searches, inverted.index.stop_words))
    distinct_searches = materialize(
        parsed.groupBy("_shape", "_wanted", "_phrase").agg(
            F.max("_end").alias("_depth")
        )
    )

    terms = distinct_searches.select(explode("_wanted").alias("term"))
    in_fields = col("field_name").isin([field.name for field in fields])
    documents = inverted.with_hits(
        inverted.postings.lookup_all(terms, distinct_searches).where(in_fields)
    )
    documents = materialize(_visible(documents, inverted, query))
    collection = Collection(inverted.index, documents)
    filtered = collection.prepared.where(collection.condition(query)).withColumn(
        "_terms", array_distinct("_hits.term")
    )

    term_stats = inverted.statistics.of_terms(
        terms, distinct_searches, query.include_deleted
    ).where(in_fields)
    corpus_stats = inverted.statistics.counts((), query.include_deleted)
    anchored = materialize(
        _with_anchor_terms(
            distinct_searches, _compute_term_weights(term_stats, corpus_stats, fields)
        )
    )
    pairs = candidates(filtered, "_terms", row_id, anchored, anchored)
    has_phrase = (size("_phrase") == 0) | any_of(map(_has_phrase, fields))
    matches = filter_without_pushdown(
        pairs,
        forall("_wanted", lambda word: array_contains("_terms", word)) & has_phrase,
    )
    output_columns = [row_id, "score"] if query.scored else [row_id]
    if query.scored:
        matches = evaluate_once(
            matches, score=_score(fields) * document_boost(inverted.index)
        )

    sortable, sort_keys = with_sort_keys(
        matches, ["_shape", *output_columns], query, scope
    )
    page_candidates = materialize(
        select_page_candidates(
            sortable, "_shape", sort_keys, distinct_searches.select("_shape", "_depth")
        )
    )
    return paginate_candidates(page_candidates, "_shape", sort_keys, parsed).select(
        "search_id", "pos", *output_columns, "total"
    )


def _visible(documents: DataFrame, inverted: InvertedIndex, query: Query) -> DataFrame:
    return (
        documents
        if query.include_deleted
        else documents.where(is_live(inverted.index, documents))
    )


def _parse_searches(searches: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Tokenize each search into distinct terms (`_wanted`) and, for multi-word phrases, ordered terms (`_phrase`).

    Equivalent searches share a `_shape` id.
    """
    words = F.filter(tokens("query_text"), lambda word: ~word.isin(*stop_words))
    parsed = searches.where(HAS_VALID_PAGE).withColumn("_words", words)
    parsed = parsed.selectExpr(
        "search_id",
        "sort_array(array_distinct(_words)) AS _wanted",
        "IF(kind = 'phrase' AND size(_words) > 1, _words, array()) AS _phrase",
        *PAGE_BOUNDS,
    )
    distinct_searches = parsed.groupBy("_wanted", "_phrase").agg(
        F.min("search_id").alias("_shape")
    )
    return join_small_side(
        parsed, distinct_searches, ["_wanted", "_phrase"], ["search_id"]
    )


def _compute_term_weights(
    term_stats: DataFrame, corpus_stats: CorpusStatistics, fields: Sequence[Field]
) -> DataFrame:
    """Return the document frequency (`df`) and scoring `weight` for each `term` and field."""
    idf = expr(idf_sql("df", f"{corpus_stats.documents}L"))
    weights = []
    for position, field in enumerate(fields):
        mean_length = corpus_stats.mean_lengths.get(field.name) or 1.0
        components = {
            "slot": lit(position),
            "factor": idf * field.weight,
            "mean_length": lit(mean_length),
        }
        weight = struct(
            "field_name",
            "term",
            *(value.alias(name) for name, value in components.items()),
        )
        weights.append(when(col("field_name") == field.name, weight))
    return term_stats.select("term", "df", coalesce(*weights).alias("weight"))


def _with_anchor_terms(searches: DataFrame, term_weights: DataFrame) -> DataFrame:
    """Add each search's rarest term (`_anchor`) and `_weights`, keeping only searches whose terms all occur."""
    term_stats = term_weights.groupBy("term").agg(
        F.sum("df").alias("df"), collect_list("weight").alias("weights")
    )
    search_terms = join_small_side(
        searches.withColumn("term", explode("_wanted")),
        term_stats,
        ["term"],
        ["_shape"],
        sized_like=searches,
    )
    aggregated = search_terms.groupBy("_shape", "_wanted", "_phrase").agg(
        expr("min(struct(df, term)).term AS _anchor"),
        expr("sort_array(flatten(collect_list(weights))) AS _weights"),
        expr("count(*) AS _found"),
    )
    return aggregated.where("_found = size(_wanted)").drop("_found")


def _has_phrase(field: Field) -> Column:
    """Return whether the words of `_phrase` occur at consecutive positions in the field."""

    def get_start_positions(word: Column, offset: Column) -> Column:
        word_hits = F.filter(
            "_hits",
            lambda hit: (hit["term"] == word) & (hit["field_name"] == field.name),
        )
        return transform(
            flatten(word_hits["steps"]), lambda position: position - offset
        )

    initial_positions = get_start_positions(col("_phrase")[0], lit(0)).cast(
        "array<int>"
    )
    return (
        size(
            aggregate(
                transform("_phrase", get_start_positions),
                initial_positions,
                array_intersect,
            )
        )
        > 0
    )


def _score(fields: Sequence[Field]) -> Column:
    field_length = (
        f"array({', '.join(f'`{field.column}`.length' for field in fields)})[w.slot]"
    )
    tf = "array_size(get(filter(_hits, hit -> hit.term = w.term AND hit.field_name = w.field_name), 0).steps)"
    term_score = f"w.factor * {saturation_sql(tf, field_length, 'w.mean_length')}"
    return expr(f"aggregate(_weights, 0D, (sum, w) -> sum + nvl({term_score}, 0D))")
