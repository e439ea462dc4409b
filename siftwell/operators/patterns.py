"""Expand wildcard and fuzzy patterns to their matching terms without testing every term in the vocabulary.

Each term is indexed by its space-padded n-grams of one to three characters (Zobel, Moffat and Sacks-Davis, 1993) and
by its single-character deletion variants (Mor and Fraenkel, 1982). A wildcard match contains all of the pattern's
n-grams, so the rarest one supplies the candidates. Words one edit apart share a deletion key. In general, n edits leave
one of a word's n + 1 segments intact, so each segment is looked up like a wildcard. Every candidate is then verified.

A pattern is a `PATTERN_TYPE` struct: either the `literals` around its `*` wildcards, or a word and its maximum `edits`.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    btrim,
    call_function,
    col,
    concat,
    count,
    element_at,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    format_string,
    least,
    left,
    length,
    lit,
    nullif,
    posexplode_outer,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from siftwell.functions.terms import Fuzzy, Prefix, Term, Wildcard
from siftwell.operators.joins import join_small_side
from siftwell.operators.postings import PostingsTable
from siftwell.sources.scratch import materialize
from siftwell.sources.sizes import repartition_if_small
from siftwell.sources.table import Table

PATTERN_TYPE = "struct<literals:array<string>,edits:int>"

# Indexing cost is quadratic in term length. Longer terms are stored once and their keys are generated at query time.
MAX_INDEXED_LENGTH = 48

_NGRAM_SIZE = 3
# Markers for deletion keys and unindexed terms. Terms contain no whitespace, so these cannot collide with n-grams.
_SHORTENED, _UNFILED = "\t", "\n"


def term_to_pattern(term: Term) -> dict[str, Any]:
    """Convert a prefix, wildcard or fuzzy term to a `PATTERN_TYPE` value."""
    match term:
        case Prefix(text):
            return {"literals": (text, ""), "edits": 0}
        case Wildcard():
            return {"literals": tuple(term.literals()), "edits": 0}
        case Fuzzy(text, edits):
            return {"literals": (text,), "edits": edits}
    raise TypeError(f"{term} is no pattern")


def parse_pattern(text: Column | str) -> Column:
    """Parse a lowercase word as a pattern: `*` matches any characters, and each enclosing `%` pair allows one edit."""
    fuzzy_markers = regexp_extract(text, r"\A(%{1,3})[^%]+\1\z", 1)
    literals = when(fuzzy_markers != "", array(btrim(text, lit("%")))).otherwise(
        split(text, r"\*+")
    )
    return struct(literals.alias("literals"), length(fuzzy_markers).alias("edits"))


def matches_pattern(term: Column, pattern: Column) -> Column:
    """Check whether the whole term matches. Using each inner literal's leftmost occurrence never misses a match."""
    literals = pattern["literals"]
    edits = pattern["edits"]
    prefix = literals[0]
    suffix = element_at(literals, -1)

    def consume_literal(offset: Column, literal: Column) -> Column:
        return nullif(position(literal, term, offset + 1), lit(0)) - 1 + length(literal)

    offset = aggregate(
        F.slice(literals, 2, size(literals) - 2), length(prefix), consume_literal
    )
    is_wildcard_match = (
        term.startswith(prefix)
        & term.endswith(suffix)
        & (offset + length(suffix) <= length(term))
    )
    is_fuzzy_match = call_function("levenshtein", term, prefix, edits) >= 0
    return when(size(literals) == 1, is_fuzzy_match).otherwise(
        is_wildcard_match.eqNullSafe(True)
    )


def find_matching_terms(patterns: DataFrame, terms: DataFrame) -> DataFrame:
    """Return all matching (`pattern`, `term`) pairs for a one-off search of an unindexed vocabulary."""
    probes = materialize(_build_probes(patterns))
    return _expand_patterns(probes, _entries_for_probes(probes, terms))


class TermDictionary:
    """A persisted vocabulary, partitioned so that a pattern lookup reads only the buckets for its keys."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._entries = PostingsTable(Table(spark, path), key="key", min_buckets=1)

    def exists(self) -> bool:
        """Return whether a vocabulary has been written."""
        return self._entries.table.exists()

    def replace(self, terms: DataFrame, label: str | None = None) -> TermDictionary:
        """Overwrite the vocabulary with the given distinct `term` values."""
        keys = when(length("term") > MAX_INDEXED_LENGTH, lit([_UNFILED])).otherwise(
            _term_keys(col("term"))
        )
        self._entries.replace(
            repartition_if_small(terms).select(explode(keys).alias("key"), "term"),
            terms,
            label,
        )
        return self

    def expand(
        self, patterns: DataFrame, new_terms: DataFrame | None = None
    ) -> DataFrame:
        """Return all matching (`pattern`, `term`) pairs, with no limit. `new_terms` may add terms not yet indexed."""
        probes = materialize(_build_probes(patterns))
        unindexed = self._entries.of_keys([_UNFILED]).select("term")
        if new_terms is not None:
            unindexed = unindexed.union(new_terms.select("term")).distinct()
        indexed = self._entries.lookup_all(probes.select("key"), probes)
        return _expand_patterns(
            probes, indexed.unionByName(_entries_for_probes(probes, unindexed))
        )


def candidate_pairs(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return candidate (`pattern`, `term`) pairs from materialized entries, using each segment's rarest key."""
    key_counts = entries.groupBy("key").agg(count("*").alias("size"))
    probes_with_counts = join_small_side(
        probes, key_counts, ["key"], ["pattern"], "left", sized_like=probes
    )
    # A key with no entries has a null size and sorts first, which is correct: no term can match that segment.
    rarest_keys = probes_with_counts.groupBy("pattern", "piece").agg(
        expr("min(struct(size, key)).key AS key")
    )
    return join_small_side(
        entries, rarest_keys, ["key"], ["term"], sized_like=probes
    ).select("pattern", "term")


def _expand_patterns(probes: DataFrame, entries: DataFrame) -> DataFrame:
    return (
        candidate_pairs(probes, materialize(entries))
        .where(matches_pattern(col("term"), col("pattern")))
        .distinct()
    )


def _entries_for_probes(probes: DataFrame, terms: DataFrame) -> DataFrame:
    entries = terms.select(explode_outer(_term_keys(col("term"))).alias("key"), "term")
    return join_small_side(
        entries, probes.select("key"), ["key"], ["term"], "left_semi"
    )


def _build_probes(patterns: DataFrame) -> DataFrame:
    """Build (`pattern`, `piece`, `key`) lookup rows. A matching term has all keys of at least one segment (`piece`)."""
    literals = col("pattern.literals")
    edits = col("pattern.edits")
    padded_word = _pad_with_spaces(literals[0])

    def get_segment_ngrams(i: Column) -> Column:
        start, stop = (
            floor(length(padded_word) * bound / (edits + 1)).cast("int")
            for bound in (i, i + 1)
        )
        return _longest_ngrams(array(substring(padded_word, start + 1, stop - start)))

    use_deletion_keys = (edits == 1) & (length(literals[0]) < MAX_INDEXED_LENGTH)
    padded_literals = split(_pad_with_spaces(array_join(literals, _UNFILED)), _UNFILED)
    segments = (
        when(edits == 0, array(_longest_ngrams(padded_literals)))
        .when(
            use_deletion_keys,
            transform(_deletion_keys(literals[0]), lambda key: array(key)),
        )
        .otherwise(transform(sequence(lit(0), edits), get_segment_ngrams))
    )
    exploded = patterns.select(
        "pattern", posexplode_outer(segments).alias("piece", "keys")
    )
    return exploded.select("pattern", "piece", explode("keys").alias("key"))


def _longest_ngrams(texts: Column) -> Column:
    """Return the texts' longest indexable n-grams. If all are empty, return the space key, which every term has."""
    n = least(array_max(transform(texts, lambda text: length(text))), lit(_NGRAM_SIZE))
    ngrams = array_distinct(flatten(transform(texts, lambda text: _runs(text, n))))
    return when(n > 0, ngrams).otherwise(lit([" "]))


def _term_keys(term: Column) -> Column:
    ngrams = [_runs(_pad_with_spaces(term), lit(n)) for n in range(1, _NGRAM_SIZE + 1)]
    deletion_keys = when(
        length(term) <= MAX_INDEXED_LENGTH, _deletion_keys(term)
    ).otherwise(array())
    return array_distinct(concat(*ngrams, deletion_keys))


def _runs(text: Column, n: Column) -> Column:
    return regexp_extract_all(text, format_string("(?s)(?=(.{%d})).", n), 1)


def _deletion_keys(word: Column) -> Column:
    """Return the keys for each single-character deletion of a word, and for the word itself."""

    def build_deletion_key(pos: Column) -> Column:
        return concat(lit(_SHORTENED), left(word, pos), substr(word, pos + 2))

    return transform(sequence(lit(0), length(word)), build_deletion_key)


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))
