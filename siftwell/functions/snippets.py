"""Hit highlighting and snippet extraction for search results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    try_element_at,
    when,
)

from siftwell.functions.logic import any_of
from siftwell.functions.terms import Term, positions_where


def _is_hit(word: Column, terms: Sequence[Term]) -> Column:
    token = lower(word)
    return any_of(term.accepts(token) for term in terms)


def highlight(
    text: Column, terms: Sequence[Term], open_tag: str, close_tag: str
) -> Column:
    """Wrap each matching word in the given tags, leaving the rest of the text unchanged."""
    segments = regexp_extract_all(text, lit(r"\S+|\s+"), 0)

    def highlight_segment(segment: Column) -> Column:
        return when(
            _is_hit(segment, terms), concat(lit(open_tag), segment, lit(close_tag))
        ).otherwise(segment)

    return array_join(transform(segments, highlight_segment), "")


def hit_positions(words: Column, terms: Sequence[Term]) -> Column:
    """Return the 1-based positions of words that match any term."""
    return positions_where(words, lambda word: _is_hit(word, terms))


def extract_snippets(
    words: Column, hits: Column, max_snippets: int, length: int
) -> Column:
    """Extract up to `max_snippets` non-overlapping snippets of `length` words, in text order.

    Each snippet is centred, where space allows, on the first hit not covered by an earlier snippet.
    """

    def add_start(starts: Column, hit: Column) -> Column:
        min_start = coalesce(try_element_at(starts, lit(-1)) + length, lit(1))
        start = greatest(hit - (length - 1) // 2, min_start)
        return when(
            (size(starts) < max_snippets) & (hit >= min_start),
            array_append(starts, start),
        ).otherwise(starts)

    starts = aggregate(hits, array().cast("array<int>"), add_start)
    return transform(
        starts, lambda start: array_join(F.slice(words, start, length), " ")
    )
