"""Built-in cleaning rules for a field's `clean` option."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    expr,
    regexp_replace,
    transform,
    when,
)

from siftwell.functions.parsing import NULL_WORD


def null_word_to_null(text: Column) -> Column:
    """Convert the string `NULL` to null."""
    return when(text != NULL_WORD, text)


def optional_text(text: Column) -> Column:
    """Convert the string `NULL` to null; otherwise strip at most one double quote from each end."""
    return regexp_replace(null_word_to_null(text), r'\A"|"\z', "")


def blank_to_null(tag: Column) -> Column:
    """Convert an empty tag to null."""
    return when(tag != "", tag)


def blanks_to_nulls(tags: Column) -> Column:
    """Replace each empty tag with null. A null array becomes an empty array."""
    return transform(coalesce(tags, array()), blank_to_null)


def distinct_tags(tags: Column | str) -> Column:
    """Deduplicate an array of tags, dropping null and empty tags."""
    return array_except(tags, expr("array('', NULL)"))
