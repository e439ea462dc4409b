"""Jobs that validate and execute all saved searches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siftwell import Flag, Int, Query, Tag
from siftwell.errors import InvalidIndexError
from siftwell.functions.inflection import apply_suffix_rules
from siftwell.jobs import indexes
from siftwell.jobs.indexes import (
    ARTICLE,
    COMMON_WORDS,
    GEO,
    POST,
    PROFILE_PLACES,
    read_live_rows,
)
from siftwell.jobs.tables import resolve_output_dir, read_table, stream_table
from siftwell.operators.field_index import FieldIndex
from siftwell.operators.inverted import InvertedIndex
from siftwell.operators.saved.fields import (
    field_searches,
    filter_clauses,
    radius_clauses,
)
from siftwell.operators.saved.filters import filter_searches
from siftwell.operators.saved.geo import radius_searches
from siftwell.operators.saved.indexed import indexed_searches
from siftwell.operators.saved.keys import key_searches
from siftwell.operators.saved.phrases import phrase_counts
from siftwell.operators.saved.raw import raw_searches
from siftwell.operators.saved.suggestions import (
    pattern_searches,
    extract_query_patterns,
)
from siftwell.operators.saved.validation import validate_searches
from siftwell.operators.saved.words import prefix_searches, ranked_word_searches
from siftwell.streaming.live_store import IndexedStore

# Suffix rules are sent to every task as part of the index definition, so longer lists are rejected.
MAX_ENDINGS = 10_000


def _read_saved_searches(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches").where(col("kind").isin(*kinds))


def search_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate saved searches against the declared indexes and report the reason for each rejection."""
    searches, declared_indexes = (
        read_table(spark, data_dir, name)
        for name in ("saved_searches", "declared_indexes")
    )
    return validate_searches(searches, declared_indexes)


def batch_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant posts and the match count for each saved term search."""
    posts = read_live_rows(spark, data_dir, "posts")
    return ranked_word_searches(
        _read_saved_searches(spark, data_dir, "terms"), posts, "post_id", "body", top=10
    )


def indexed_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index post bodies, then rank published posts with at least ten views for each saved term or phrase search."""
    index = replace(POST.only("body", "status", "view_count"), stop_words=COMMON_WORDS)
    inverted_index = InvertedIndex(
        spark, resolve_output_dir(spark, out_dir), index
    ).build(read_table(spark, data_dir, "posts"))
    query = (
        Query()
        .where(Tag("status").any_of("published"), Int("view_count").above(9))
        .with_scores()
    )
    return indexed_searches(
        _read_saved_searches(spark, data_dir, "terms", "phrase"), inverted_index, query
    )


def pattern_index_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index posts, then return the suggestions, match count and first page for each wildcard or fuzzy query term."""
    inverted_index = InvertedIndex(
        spark, resolve_output_dir(spark, out_dir), POST.only("title", "body")
    )
    inverted_index.build(read_table(spark, data_dir, "posts"))
    patterns = extract_query_patterns(read_table(spark, data_dir, "raw_searches"))
    return pattern_searches(patterns, inverted_index, suggested=10, page_size=20)


def batch_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that contain each saved phrase in the title, in the body and in either field."""
    posts = read_live_rows(spark, data_dir, "posts")
    return phrase_counts(
        _read_saved_searches(spark, data_dir, "phrase"),
        posts,
        "post_id",
        ["title", "body"],
    )


def batch_prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return autocomplete suggestions for each saved prefix search: the top ten matching names by points."""
    profiles = read_live_rows(spark, data_dir, "profiles").select(
        "profile_id", "name", "points"
    )
    top_matches = prefix_searches(
        _read_saved_searches(spark, data_dir, "prefix"),
        profiles,
        "profile_id",
        "name",
        merit="points",
        top=10,
    )
    return top_matches.select("search_id", "pos", "profile_id", "name", "total")


def batch_filter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and requested page of IDs for each saved numeric or tag search on profiles."""
    searches = _read_saved_searches(spark, data_dir, "filter").where(
        "entity = 'profile'"
    )
    profiles = read_live_rows(spark, data_dir, "profiles")
    numeric_fields = ["age", "points", "karma"]
    tag_fields = ["tier", "channel"]
    return filter_searches(searches, profiles, "profile_id", numeric_fields, tag_fields)


def batch_geo_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest addresses and the match count for each saved radius search."""
    return radius_searches(
        _read_saved_searches(spark, data_dir, "geo"),
        indexes.places(spark, data_dir),
        "address_id",
        "geo",
        top=20,
    )


def field_index_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the store's numeric, tag and geo fields, then run the saved filter and radius searches.

    Returns the match count and result page for each search.
    """
    index = FieldIndex(spark, resolve_output_dir(spark, out_dir))
    index.build(
        *(
            read_table(spark, data_dir, name)
            for name in ("stored_documents", "declared_indexes")
        )
    )
    return _run_field_searches(spark, data_dir, index)


def field_index_change_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the store's field index from the change stream, then run the saved filter and radius searches."""
    declared_indexes = read_table(spark, data_dir, "declared_indexes")
    store = IndexedStore(
        spark,
        resolve_output_dir(spark, out_dir),
        declared_indexes,
        indexes.store_encoders(),
    )
    store.seed(read_table(spark, data_dir, "stored_documents"))
    store.expect(read_table(spark, data_dir, "entity_changes"))
    store.catch_up(stream_table(spark, data_dir, "entity_changes", store.path))
    return _run_field_searches(spark, data_dir, store.fields)


def _run_field_searches(
    spark: SparkSession, data_dir: str, index: FieldIndex
) -> DataFrame:
    filters = filter_clauses(
        _read_saved_searches(spark, data_dir, "filter").where("entity = 'profile'"),
        index.definitions(),
    )
    geo_filters = radius_clauses(
        _read_saved_searches(spark, data_dir, "geo"), PROFILE_PLACES.name, GEO.name
    )
    return field_searches(
        filters.union(geo_filters), index, shown="name"
    ).withColumnRenamed("page_values", "page_names")


def batch_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and names of verified, non-deleted profiles for each saved set of document keys."""
    verified_profiles = indexes.profiles(spark, data_dir).matches(
        Query().where(Flag("verified").equals(True))
    )
    return key_searches(
        _read_saved_searches(spark, data_dir, "keys"),
        verified_profiles.select("doc_key", "name"),
    )


def raw_query_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and page of post IDs for each saved raw query, or an error if it cannot be run."""
    return raw_searches(
        _read_saved_searches(spark, data_dir, "raw"),
        POST,
        read_live_rows(spark, data_dir, "posts"),
    )


def nested_query_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and page of post IDs, or an error, for each unvalidated, arbitrarily nested user query."""
    return raw_searches(
        read_table(spark, data_dir, "raw_searches"),
        POST,
        read_live_rows(spark, data_dir, "posts"),
    )


def stemmed_article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and first 20 IDs for each article search, including matches on inflected forms.

    Stemming uses the query language, falling back to each article's language, and is disabled for verbatim searches.
    The `word_endings` table defines the suffix rules for the languages it lists. Articles with an unknown language
    default to English.
    """
    suffixes = (
        read_table(spark, data_dir, "word_endings")
        .select("lang", "ending", "replacement")
        .dropna()
    )
    rules = suffixes.take(MAX_ENDINGS + 1)
    if len(rules) > MAX_ENDINGS:
        raise InvalidIndexError(f"an index takes at most {MAX_ENDINGS} word endings")
    searches = read_table(spark, data_dir, "article_searches").selectExpr(
        "*", "1 AS page_no", "20 AS page_size"
    )
    index = replace(ARTICLE, languages=apply_suffix_rules(rules))
    return raw_searches(searches, index, read_table(spark, data_dir, "articles"))
