"""Search operations on a text field, with equivalent implementations over raw text and postings."""

from __future__ import annotations

import functools
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    flatten,
    lit,
    size,
    transform,
)

from siftwell.functions.proximity import smallest_gap
from siftwell.functions.terms import Term, Word, phrase_pattern, positions_where
from siftwell.functions.text import words


class FieldText(ABC):
    """A searchable text field in a row. Null fields are treated as empty, so only `gap` can return null."""

    @abstractmethod
    def has(self, term: Term) -> Column:
        """Check whether any token matches the term."""

    @abstractmethod
    def count(self, term: Term) -> Column:
        """Count the tokens that match the term."""

    @abstractmethod
    def length(self) -> Column:
        """Count the tokens, excluding stop words."""

    @abstractmethod
    def has_phrase(self, phrase: Sequence[str]) -> Column:
        """Check whether the words appear consecutively, ignoring stop words."""

    @abstractmethod
    def gap(self, terms: Sequence[Term], in_order: bool) -> Column:
        """Return the `smallest_gap` between the terms, counting stop words."""


@dataclass(frozen=True)
class ScannedText(FieldText):
    """A field backed by lowercased text and searched with regular expressions."""

    lowered: Column
    stop_words: Sequence[str]

    def has(self, term: Term) -> Column:
        return term.occurs_in(self.lowered)

    def count(self, term: Term) -> Column:
        return size(term.found_in(self.lowered))

    def length(self) -> Column:
        tokens = words(self.lowered)
        return size(
            F.filter(tokens, lambda token: ~token.isin(*self.stop_words))
            if self.stop_words
            else tokens
        )

    def has_phrase(self, phrase: Sequence[str]) -> Column:
        return self.lowered.rlike(phrase_pattern(phrase, self.stop_words))

    def gap(self, terms: Sequence[Term], in_order: bool) -> Column:
        def compute_gap(tokens: Column) -> Column:
            return smallest_gap(
                [positions_where(tokens, term.accepts) for term in terms], in_order
            )

        # Bind the tokens to a lambda variable so the text is tokenized once, not once per tested position.
        return transform(array(words(self.lowered)), compute_gap)[0]


@dataclass(frozen=True)
class PostingsText(FieldText):
    """A field backed by a struct of `length` and `hits` (each retrieved posting's `term`, `positions` and `steps`)."""

    posted: Column

    def has(self, term: Term) -> Column:
        return size(self._hits(term)) > 0

    def count(self, term: Term) -> Column:
        return size(self._places(term, "positions"))

    def length(self) -> Column:
        return coalesce(self.posted["length"], lit(0))

    def has_phrase(self, phrase: Sequence[str]) -> Column:
        def get_phrase_starts(offset: int, word: str) -> Column:
            return transform(
                self._places(Word(word), "steps"), lambda pos: pos - offset
            )

        return (
            size(
                functools.reduce(
                    array_intersect, map(get_phrase_starts, range(len(phrase)), phrase)
                )
            )
            > 0
        )

    def gap(self, terms: Sequence[Term], in_order: bool) -> Column:
        return smallest_gap(
            [self._places(term, "positions") for term in terms], in_order
        )

    def _hits(self, term: Term) -> Column:
        return F.filter(
            coalesce(self.posted["hits"], array()),
            lambda hit: term.accepts(hit["term"]),
        )

    def _places(self, term: Term, position_field: str) -> Column:
        return flatten(self._hits(term)[position_field])
