"""Saved word and prefix searches. Searches with the same word set are deduplicated and evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    explode_outer,
    expr,
    flatten,
    left,
    size,
    sort_array,
    transform,
)

from siftwell.functions.text import (
    longest_word,
    run_boundaries,
    token_set,
    tokens,
    filter_searchable_prefixes,
)
from siftwell.operators.evaluation import evaluate_once
from siftwell.operators.joins import join_small_side, skew_safe_join
from siftwell.operators.ranking import top_per_group_with_totals
from siftwell.operators.scoring import round_score, idf_sql, saturation_sql
from siftwell.plans.paging import SortKey, descending
from siftwell.sources.scratch import materialize
from siftwell.sources.sizes import rules_fit_broadcast, repartition_if_small

# Maximum number of query words to inline in the plan as literals, so all other tokens can be filtered out early.
MAX_LISTED_WORDS = 20_000

# Unroll the loop over query words up to this length. Spark compiles the unrolled form but interprets a lambda.
_MAX_UNROLLED = 8


def distinct_query_words(searches: DataFrame, words: Column) -> DataFrame:
    """Return each `search_id` with its sorted distinct words as `_wanted`. Searches with no words are dropped."""
    return searches.select("search_id", sort_array(words).alias("_wanted")).where(
        "size(_wanted) > 0"
    )


def join_on_all_words(
    documents: DataFrame, words_column: str, id_column: str, queries: DataFrame
) -> DataFrame:
    """Join each document to the queries whose `_wanted` words are all among its distinct words in `words_column`.

    The query's longest word is the join key. Its remaining words are checked by a filter after the join.
    """
    candidate_pairs = candidates(
        documents,
        words_column,
        id_column,
        queries.withColumn("_anchor", longest_word("_wanted")),
        queries,
    )
    # Most searches have one or two words. Checking those directly avoids the hash set that `array_except` builds.
    has_first_and_last = f"array_contains(`{words_column}`, _wanted[0]) AND array_contains(`{words_column}`, element_at(_wanted, -1))"
    return candidate_pairs.where(
        f"{has_first_and_last} AND (size(_wanted) <= 2 OR size(array_except(_wanted, `{words_column}`)) = 0)"
    )


def candidates(
    documents: DataFrame,
    words_column: str,
    id_column: str,
    queries: DataFrame,
    sized_like: DataFrame,
    copies: int = 1,
) -> DataFrame:
    """Join each document to the queries whose join key `_anchor` is among its distinct words in `words_column`."""
    if rules_fit_broadcast(sized_like, copies):
        return documents.withColumn("_anchor", explode_outer(words_column)).join(
            broadcast(queries), "_anchor"
        )
    # Shuffling full rows would copy the word array once per word. Shuffle (id, word) pairs, then join documents back.
    postings = documents.select(id_column, explode_outer(words_column).alias("_anchor"))
    return skew_safe_join(postings, queries, ["_anchor"], [id_column]).join(
        documents, id_column
    )


class _WordSets:
    """The deduplicated `sets` of query words, each keyed by `word_set`, the lowest `search_id` that uses it."""

    def __init__(self, searches: DataFrame, words: Column) -> None:
        self.searches = distinct_query_words(searches, words)
        self.sets = self.searches.groupBy("_wanted").agg(
            expr("min(search_id) AS word_set")
        )
        self.vocabulary = self.searches.selectExpr("explode(_wanted) AS term")

    def per_search(self, results: DataFrame) -> DataFrame:
        """Expand ranked results per `word_set` into results per `search_id`."""
        search_to_set = join_small_side(
            self.searches, self.sets, ["_wanted"], ["search_id"]
        ).drop("_wanted")
        return join_small_side(
            results, search_to_set, ["word_set"], ["pos"], sized_like=self.searches
        ).drop("word_set")


def ranked_word_searches(
    searches: DataFrame, rows: DataFrame, id_column: str, text: str, top: int
) -> DataFrame:
    """Return each search's `top` rows by BM25 among those whose text contains every word of its `query_text`.

    The result has `search_id`, `pos`, the id, `score` and `total`. The text is scanned once, keeping only document
    lengths and the term frequencies of query words. Each search is then joined to the rows on its rarest word.
    """
    word_sets = _WordSets(searches, token_set("query_text"))
    query_terms = (
        word_sets.searches.selectExpr(
            "explode(_wanted) AS term", "size(_wanted) AS words"
        )
        .groupBy("term")
        .max()
    )
    max_words_by_term = dict(query_terms.limit(MAX_LISTED_WORDS + 1).collect())
    vocabulary = (
        list(max_words_by_term) if len(max_words_by_term) <= MAX_LISTED_WORDS else None
    )
    documents = materialize(
        _occurrences(
            repartition_if_small(rows.select(id_column, text)),
            id_column,
            text,
            vocabulary,
        )
    )
    # Slicing copies the terms out of the scan's buffers, which avoids decoding them again on every access.
    decoded = documents.withColumn("_terms", expr("slice(_terms, 1, size(_terms))"))
    candidate_pairs = candidates(
        decoded,
        "_terms",
        id_column,
        _build_weighted_sets(word_sets, documents),
        word_sets.searches,
    )
    score = _score(
        None if vocabulary is None else max(max_words_by_term.values(), default=1)
    )
    scored = evaluate_once(candidate_pairs, score=score).where("score IS NOT NULL")
    with_sort_key = scored.select(
        "word_set", id_column, "score", round_score("score").alias("_merit")
    )
    top_matches = top_per_group_with_totals(
        with_sort_key,
        "word_set",
        [descending("_merit"), SortKey(id_column)],
        top,
        word_sets.searches,
    )
    return word_sets.per_search(top_matches).select(
        "search_id", "pos", id_column, "score", "total"
    )


def _occurrences(
    rows: DataFrame, id_column: str, text: str, vocabulary: list[str] | None
) -> DataFrame:
    """Return each row's `_length` in tokens and distinct `_terms` with `_counts`, limited to `vocabulary` if given."""
    filtered_tokens = (
        "_tokens"
        if vocabulary is None
        else F.filter("_tokens", lambda token: token.isin(vocabulary))
    )
    tokenized = rows.select(id_column, tokens(text).alias("_tokens"))
    with_sorted_tokens = tokenized.select(
        id_column,
        size("_tokens").alias("_length"),
        sort_array(filtered_tokens).alias("_sorted"),
    )
    counts_sql = "transform(slice(_edges, 2, size(_edges)), (edge, run) -> edge - _edges[run]) AS _counts"
    return with_sorted_tokens.withColumn(
        "_edges", run_boundaries("_sorted")
    ).selectExpr(
        f"`{id_column}`", "_length", "array_distinct(_sorted) AS _terms", counts_sql
    )


def _build_weighted_sets(word_sets: _WordSets, documents: DataFrame) -> DataFrame:
    """Return the sets whose words all occur in the corpus, with IDF `_weights` (rarest first) and `_mean_length`."""
    term_idfs = (
        documents.selectExpr("explode(_terms) AS term")
        .groupBy("term")
        .agg(expr("count(*) AS df"))
        .withColumn(
            "_all",
            documents.selectExpr(
                "struct(count(*) AS documents, avg(_length) AS length)"
            ).scalar(),
        )
        .selectExpr(
            "term",
            f"{idf_sql('df', '_all.documents')} AS idf",
            "_all.length AS _mean_length",
        )
    )
    words = word_sets.sets.selectExpr(
        "word_set", "size(_wanted) AS _words", "explode(_wanted) AS term"
    )
    return (
        join_small_side(
            words, term_idfs, ["term"], ["word_set"], sized_like=word_sets.searches
        )
        .groupBy("word_set", "_words", "_mean_length")
        .agg(expr("sort_array(collect_list(struct(idf, term)), false) AS _weights"))
        .where("size(_weights) = _words")
        .selectExpr("*", "_weights[0].term AS _anchor")
    )


def _score(max_words: int | None) -> Column:
    """Return a row's BM25 score for a set of up to `max_words` words, or null if any word is missing."""

    def term_score_sql(weight: str) -> str:
        tf = f"get(_counts, int(array_position(_terms, {weight}.term)) - 1)"
        return f"{weight}.idf * {saturation_sql(tf, '_length', '_mean_length')}"

    if max_words is None or max_words > _MAX_UNROLLED:
        return expr(
            f"aggregate(_weights, 0D, (sum, weight) -> sum + {term_score_sql('weight')})"
        )
    # The join key is always present. Evaluate it last so that a missing word short-circuits the sum sooner.
    indices = [*range(1, max_words), 0]
    return expr(
        " + ".join(
            f"IF({i} < _words, {term_score_sql(f'_weights[{i}]')}, 0D)" for i in indices
        )
    )


def prefix_searches(
    searches: DataFrame,
    rows: DataFrame,
    id_column: str,
    text: str,
    merit: str,
    top: int,
) -> DataFrame:
    """Return each search's `top` rows among those whose text has a matching token for every query prefix.

    Rows are ordered by the `merit` column, then by id, both descending. The result has their columns plus `search_id`,
    `pos` and `total`. Tokens are truncated to each queried prefix length, which turns the match into an equi-join.
    """
    prefix_sets = _WordSets(
        searches, filter_searchable_prefixes(token_set("query_text"))
    )
    prefix_lengths = prefix_sets.vocabulary.selectExpr(
        "collect_set(length(term))"
    ).scalar()
    prefixes = flatten(
        transform(
            token_set(text),
            lambda token: transform("_lengths", lambda n: left(token, n)),
        )
    )
    documents = evaluate_once(rows, _lengths=prefix_lengths).select(
        *rows.columns, array_distinct(prefixes).alias("_starts")
    )
    matches = join_on_all_words(
        documents, "_starts", id_column, prefix_sets.sets
    ).select("word_set", *rows.columns)
    top_matches = top_per_group_with_totals(
        matches,
        "word_set",
        [descending(merit), descending(id_column)],
        top,
        prefix_sets.searches,
    )
    return prefix_sets.per_search(top_matches)
