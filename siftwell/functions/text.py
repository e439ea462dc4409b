"""Tokenization: text is lowercased and split on ASCII whitespace. Punctuation and accents are preserved."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    expr,
    length,
    lit,
    lower,
    octet_length,
    split,
    struct,
    transform,
)

# Minimum length, in UTF-8 bytes, for a typeahead term to be treated as a prefix.
MIN_PREFIX_BYTES = 2

_WORD = re.compile(r"\S+", re.ASCII)


def tokenize(text: str) -> list[str]:
    """Tokenize a query string using the same rules as `tokens`."""
    return _WORD.findall(text.lower())


def words(text: Column | str) -> Column:
    """Split text into words, preserving case. Null input yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"\s"), "")


def tokens(text: Column | str) -> Column:
    """Tokenize text, preserving order and duplicates. Null input yields an empty array."""
    return words(lower(text))


def token_set(text: Column | str) -> Column:
    """Return the distinct tokens in the text."""
    return array_distinct(tokens(text))


def filter_searchable_prefixes(candidates: Column) -> Column:
    """Return the words that meet the minimum length for a prefix search."""
    return F.filter(candidates, lambda word: octet_length(word) >= MIN_PREFIX_BYTES)


def longest_word(candidates: Column | str) -> Column:
    """Return the longest word, a heuristic for the most selective term that needs no frequency counts."""
    return array_max(
        transform(candidates, lambda word: struct(length(word), word.alias("word")))
    )["word"]


def run_boundaries(array_col: str, struct_field: str = "") -> Column:
    """Return the 0-based start offset of each run of equal elements in a sorted array, followed by the array size.

    An empty array has no boundaries. Struct elements are compared by `struct_field`.
    """
    accessor = f".{struct_field}" if struct_field else ""
    return expr(
        f"filter(sequence(0, size({array_col})), i -> NOT get({array_col}, i - 1){accessor} <=> get({array_col}, i){accessor})"
    )
