"""Full-text search jobs over posts and profile names. Each job evaluates its searches in a single scan."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, coalesce, col, lower, sort_array, when

from siftwell import Collection, Int, Query, Text
from siftwell.functions.proximity import Proximity
from siftwell.functions.terms import Wildcard
from siftwell.jobs import indexes
from siftwell.jobs.indexes import COMMON_WORDS, POST
from siftwell.operators.proximity import proximity_matches
from siftwell.plans.filters import Filter

_TITLE, _BODY = Text("title"), Text("body")


def _found(collection: Collection, filters: Mapping[str, Filter]) -> DataFrame:
    return collection.label(
        {name: Query().where(condition) for name, condition in filters.items()},
        "search_name",
    )


def text_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts matching exact phrases, alone or combined with OR or AND, and posts without a title."""
    searches = {
        "one": _BODY.phrase("copper kettle"),
        "any": _BODY.phrase("Winter Garden", "old stone bridge"),
        "both": _BODY.phrase("of the") & _BODY.phrase("garden"),
        "title": _TITLE.phrase("free gift"),
        "null_title": _TITLE.phrase(""),
    }
    return _found(indexes.posts(spark, data_dir), searches).select(
        "search_name", "post_id"
    )


def text_phrase_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that do not contain the excluded phrases, including posts with no body text."""
    searches = {
        "neither": _BODY.no_phrase("free gift", "paper boat"),
        "with_without": _BODY.phrase("copper") & _BODY.no_phrase("copper kettle"),
        "title_set": _TITLE.no_phrase(""),
    }
    return _found(indexes.posts(spark, data_dir), searches).select(
        "search_name", "post_id"
    )


def text_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts where a field contains all terms of a query value, in any order."""
    searches = {
        "all": _BODY.all_words("harbor River lantern"),
        "any_value": _TITLE.all_words("garden winter", "market night"),
        "repeated": _TITLE.all_words("Stone stone"),
        "accent": _BODY.all_words("CAF\N{LATIN CAPITAL LETTER E WITH ACUTE}"),
        "punctuated": _BODY.all_words("river-side", "c++"),
    }
    return _found(indexes.posts(spark, data_dir), searches).select(
        "search_name", "post_id"
    )


def text_word_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles whose name matches the word prefixes of an autocomplete query."""
    name_field = Text("name")
    searches = {
        "two_words": name_field.word_prefixes("Que Mar"),
        "short_dropped": name_field.word_prefixes("odr q"),
        "two_bytes": name_field.word_prefixes("\N{LATIN CAPITAL LETTER E WITH ACUTE}"),
        "shared": name_field.word_prefixes("ma mar"),
        "any_value": name_field.word_prefixes("tes dun", "vel"),
    }
    return _found(indexes.profiles(spark, data_dir), searches).select(
        "search_name", "profile_id", "name"
    )


def text_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts matching a wildcard pattern and list each post's distinct matching terms."""
    patterns = {
        "prefix": "garden*",
        "suffix": "*side",
        "infix": "*anter*",
        "literal": "*_*",
        "with_filter": "repair*",
    }
    searches = {name: _BODY.wildcard(pattern) for name, pattern in patterns.items()}
    searches["with_filter"] &= Int("view_count").at_least(100)
    match_exprs = [
        when(col("search_name") == name, Wildcard(pattern).found_in(lower("body")))
        for name, pattern in patterns.items()
    ]
    matched_terms = sort_array(array_distinct(coalesce(*match_exprs)))
    return _found(indexes.posts(spark, data_dir), searches).select(
        "search_name", "post_id", matched_terms.alias("matched")
    )


def text_free_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts matching a free-text query across all text fields or within a single field."""
    query = Query().matching("Garden river")
    searches = {
        "all_fields": query,
        "title_only": query.in_fields("title"),
        "body_only": query.in_fields("body"),
    }
    return (
        indexes.posts(spark, data_dir)
        .label(searches, "search_name")
        .select("search_name", "post_id")
    )


def text_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts matching a three-term proximity query and report the minimum number of intervening words."""
    query_text = "river lantern harbor"
    rules = {
        "slop_0": Proximity(0),
        "slop_3": Proximity(3),
        "ordered_slop_2": Proximity(2, in_order=True),
        "ordered": Proximity(in_order=True),
    }
    candidates = indexes.posts(spark, data_dir).matches(
        Query().where(_BODY.all_words(query_text))
    )
    return proximity_matches(
        candidates, "body", query_text, rules, "search_name"
    ).select("search_name", "post_id", "gap")


def text_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same term and phrase queries with and without removing the index's stop words."""
    query_text = "The edge of the Forest"
    terms_query = Query().where(_BODY.all_words(query_text))
    phrase_query = Query().where(_BODY.phrase(query_text))
    searches = {
        "terms_dropped": terms_query,
        "terms_kept": terms_query.keep_stop_words(),
        "phrase_dropped": phrase_query,
        "phrase_kept": phrase_query.keep_stop_words(),
    }
    posts = indexes.posts(spark, data_dir, replace(POST, stop_words=COMMON_WORDS))
    return posts.label(searches, "search_name").select("search_name", "post_id")


def text_stemmed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search posts with stemming in each post's language or a specified language, or verbatim without stemming."""
    stemmed_index = replace(
        POST,
        fields=[replace(field, stem=True) for field in POST.text_fields],
        language_column="lang",
    )
    query = Query().matching("repairs gardens")
    searches = {
        "document_language": query,
        "english": query.in_language("english"),
        "german": query.in_language("german"),
        "verbatim": query.verbatim(),
    }
    posts = indexes.posts(spark, data_dir, stemmed_index)
    return posts.label(searches, "search_name").select("search_name", "post_id", "lang")
