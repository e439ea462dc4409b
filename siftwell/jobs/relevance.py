"""Search relevance jobs for posts: inverted indexing, scoring, snippets and learned field weights."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from siftwell import Int, Page, Query, Tag, Text
from siftwell.jobs import indexes
from siftwell.jobs.indexes import COMMON_WORDS, POST
from siftwell.jobs.tables import resolve_output_dir, read_table
from siftwell.operators import postings
from siftwell.operators.inverted import InvertedIndex
from siftwell.operators.stacking import union_with_labels
from siftwell.operators.term_estimates import find_frequent_terms
from siftwell.operators.weights import aggregate_click_feedback, fit_field_weights
from siftwell.sources.sizes import repartition_if_small
from siftwell.sources.table import Table

# Document frequency threshold for stop-word candidates, as a fraction of all posts.
STOP_WORD_SHARE = 0.045

_POST_WITH_STOP_WORDS = replace(POST, stop_words=COMMON_WORDS)


def term_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write title and body postings, with term frequencies and positions, for lookups by term."""
    posts_df = repartition_if_small(
        indexes.read_live_rows(spark, data_dir, "posts").select(
            "post_id", "title", "body"
        )
    )
    table = postings.PostingsTable(
        Table(spark, f"{resolve_output_dir(spark, out_dir)}/postings")
    )
    return table.replace(
        postings.postings(_POST_WITH_STOP_WORDS, posts_df), posts_df
    ).read()


def postings_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the inverted index, then run term, phrase and proximity queries on it without scanning the source text."""
    inverted_index = InvertedIndex(
        spark,
        resolve_output_dir(spark, out_dir),
        _POST_WITH_STOP_WORDS.only("title", "body"),
    )
    inverted_index.build(read_table(spark, data_dir, "posts"))
    collection = inverted_index.collection(
        Query().where(
            Text().all_words("winter garden", "old stone bridge", "copper kettle")
        )
    )

    def search_field(field: Text) -> DataFrame:
        queries = {
            "words": Query().where(field.all_words("winter garden")),
            "phrase": Query().where(field.phrase("old stone bridge")),
            "near": Query().where(field.all_words("copper kettle")).near(2),
        }
        return collection.label(queries, "search_name")

    matches_df = union_with_labels(
        {name: search_field(Text(name)) for name in ("title", "body")}, "field_name"
    )
    return matches_df.select("search_name", "post_id", "field_name")


def ranked_index_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the inverted index, then rank matches for phrase, prefix and typed filters without scanning the text."""
    index = _POST_WITH_STOP_WORDS.only("body", "status", "view_count")
    inverted_index = InvertedIndex(
        spark, resolve_output_dir(spark, out_dir), index
    ).build(read_table(spark, data_dir, "posts"))
    body = Text("body")
    text_filter = body.phrase("edge of the forest") | (
        body.all_words("river") & ~body.word_prefixes("lant")
    )
    query = (
        Query()
        .where(
            text_filter, Tag("status").any_of("published"), Int("view_count").above(9)
        )
        .with_scores()
    )
    return inverted_index.search(query, Page(1, 50)).select(
        "post_id", "pos", "score", "view_count", "total"
    )


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term dictionary for non-deleted posts, with the counts needed for scoring and wildcard expansion."""
    return postings.build_term_dictionary(
        POST, indexes.read_live_rows(spark, data_dir, "posts")
    ).drop("body_documents")


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop-word candidates in post bodies and estimate the vocabulary size."""
    terms_df = find_frequent_terms(
        indexes.read_live_rows(spark, data_dir, "posts"), "body", STOP_WORD_SHARE
    )
    return terms_df.toDF(
        "term", "documents_estimate", "total_documents", "vocabulary_estimate"
    )


def score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 posts by BM25 score for a two-term query on the body."""
    query = (
        Query()
        .where(Text("body").all_words("copper kettle"))
        .with_scores()
        .returning("title")
    )
    top_matches_df = indexes.posts(spark, data_dir).search(query, Page(1, 100))
    return top_matches_df.select("post_id", "pos", "score", "title", "total")


def score_weighted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all matches with a 3:1 title-to-body weight, then multiply by each post's boost."""
    weighted_index = replace(POST.with_weights({"title": 3}), score_column="boost")
    matches_df = indexes.posts(spark, data_dir, weighted_index).matches(
        Query().matching("winter garden").with_scores()
    )
    return matches_df.select("post_id", "text_score", "score")


def score_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the scores of the top 20 matches by term and field."""
    query = Query().matching("river lantern harbor").explain_scores().returning("id")
    top_matches_df = indexes.posts(spark, data_dir).search(query, Page(1, 20))
    return top_matches_df.select(
        "post_id", inline("explanation"), "score"
    ).withColumnRenamed("field", "field_name")


def highlight_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highlight query terms in matching posts, using the default tags for titles and brackets for bodies."""
    query = (
        Query()
        .matching("lantern harbor")
        .highlight("title")
        .highlight("body", tags=("[[", "]]"))
    )
    matches_df = indexes.posts(spark, data_dir).matches(query)
    return matches_df.selectExpr(
        "post_id", "title AS title_marked", "body AS body_marked"
    )


def summarize_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each matching post with up to three snippets around the query terms."""
    query = Query().where(Text("body").all_words("stone bridge")).summarize("body")
    matches_df = indexes.posts(spark, data_dir).matches(query)
    return matches_df.selectExpr(
        "post_id", "body_hits AS hits", "body_passages AS fragments", "body AS summary"
    )


def field_weight_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit title and body weights from click feedback and save them for `with_learned_weights`."""
    feedback_df, searches_df = (
        read_table(spark, data_dir, name)
        for name in ("search_feedback", "saved_searches")
    )
    click_stats = aggregate_click_feedback(
        feedback_df, searches_df, POST, read_table(spark, data_dir, "posts")
    )
    weights_df = fit_field_weights(
        click_stats, [field.name for field in POST.text_fields]
    )
    return (
        Table(spark, f"{resolve_output_dir(spark, out_dir)}/weights")
        .replace(weights_df)
        .read()
    )
