"""Search term types, which define how a query term matches the tokens of a text column.

Exact words, inflected forms, wildcards and phrases compile to a single regex over the lowercased text, so
filters do not need to materialize the token array.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exists,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    try_element_at,
    when,
)

from siftwell.functions.text import words


def _token_boundary_pattern(prefix: str, suffix_pattern: str = "") -> str:
    """Build a regex anchored to token boundaries at both ends.

    The literal prefix precedes the lookbehind so that Java's regex engine can skip ahead to candidate matches.
    """
    literal = re.escape(prefix)
    return rf"{literal}(?<!\S{literal}){suffix_pattern}(?!\S)"


def phrase_pattern(phrase: Sequence[str], stop_words: Sequence[str] = ()) -> str:
    """Build a regex that matches the phrase tokens in order, allowing only `stop_words` between them."""
    separator = r"\s+"
    if stop_words:
        separator += rf"(?:(?:{'|'.join(map(re.escape, stop_words))})\s+)*+"
    return _token_boundary_pattern(
        phrase[0], "".join(separator + re.escape(token) for token in phrase[1:])
    )


@dataclass(frozen=True)
class Term(ABC):
    """A single query term. `text` is the lowercased term; input text columns must be lowercased and non-null."""

    text: str

    @abstractmethod
    def accepts(self, token: Column) -> Column:
        """Return whether a single token matches."""

    @property
    def spellings(self) -> tuple[str, ...] | None:
        """All tokens that can match in any document, or None if they cannot be enumerated."""
        return None

    def occurs_in(self, lowercase_text: Column) -> Column:
        """Return whether any token in the text matches."""
        return exists(words(lowercase_text), self.accepts)

    def found_in(self, lowercase_text: Column) -> Column:
        """Return the matching tokens in the text, including duplicates."""
        return F.filter(words(lowercase_text), self.accepts)


class _PatternTerm(Term):
    """Base class for terms that can be matched with a regex."""

    @property
    @abstractmethod
    def pattern(self) -> str:
        """A regex that matches exactly the whole tokens accepted by this term."""

    def accepts(self, token: Column) -> Column:
        return self.occurs_in(token)

    def occurs_in(self, lowercase_text: Column) -> Column:
        return lowercase_text.rlike(self.pattern)

    def found_in(self, lowercase_text: Column) -> Column:
        return regexp_extract_all(lowercase_text, lit(self.pattern), 0)


@dataclass(frozen=True)
class Word(_PatternTerm):
    """Matches tokens equal to the term or one of its inflected forms."""

    other_forms: tuple[str, ...] = ()

    @property
    def spellings(self) -> tuple[str, ...]:
        return self.text, *self.other_forms

    @property
    def pattern(self) -> str:
        prefix = os.path.commonprefix(self.spellings)
        suffixes = "|".join(re.escape(form[len(prefix) :]) for form in self.spellings)
        return _token_boundary_pattern(prefix, f"(?:{suffixes})" if suffixes else "")

    def accepts(self, token: Column) -> Column:
        return token.isin(*self.spellings)


@dataclass(frozen=True)
class Prefix(_PatternTerm):
    """Matches tokens that start with the term."""

    @property
    def pattern(self) -> str:
        return _token_boundary_pattern(self.text, r"\S*")

    def accepts(self, token: Column) -> Column:
        return token.startswith(self.text)


@dataclass(frozen=True)
class Wildcard(_PatternTerm):
    """Matches tokens against a pattern where `*` is any sequence of characters and everything else is literal.

    If `escaped` is true, a backslash escapes the next character, including `*`.
    """

    escaped: bool = False

    @property
    def pattern(self) -> str:
        prefix, *segments = self.literals()
        return _token_boundary_pattern(
            prefix, _wildcard_tail_pattern(segments) + r"(?<=\S)"
        )

    def occurs_in(self, lowercase_text: Column) -> Column:
        prefix, *segments = self.literals()
        if prefix or not any(segments):
            return super().occurs_in(lowercase_text)
        # A leading wildcard needs no start-of-token check, so the regex can skip to the first literal.
        return lowercase_text.rlike(
            re.escape(segments[0]) + _wildcard_tail_pattern(segments[1:]) + r"(?!\S)"
        )

    def literals(self) -> list[str]:
        """Return the literal segments before, between and after the wildcards."""
        literals = [""]
        for wildcards, char in re.findall(
            r"(\*+)|\\?(.)" if self.escaped else r"(\*+)|(.)", self.text, re.DOTALL
        ):
            literals[-1:] = [literals[-1], ""] if wildcards else [literals[-1] + char]
        return literals


def _wildcard_tail_pattern(segments: Sequence[str]) -> str:
    """Build a regex for literal segments that each follow a wildcard.

    Every segment but the last matches its earliest occurrence in an atomic group. This preserves all matches and
    prevents catastrophic backtracking in patterns with many wildcards.
    """
    atomic_groups = "".join(
        rf"(?>\S*?{re.escape(segment)})" for segment in segments[:-1]
    )
    return atomic_groups + "".join(
        rf"\S*{re.escape(segment)}" for segment in segments[-1:]
    )


@dataclass(frozen=True)
class Fuzzy(Term):
    """Matches tokens whose Levenshtein distance from the term is at most `edits`."""

    edits: int = 1

    def accepts(self, token: Column) -> Column:
        return levenshtein(token, lit(self.text), self.edits) >= 0

    def occurs_in(self, lowercase_text: Column) -> Column:
        return lowercase_text.rlike(
            "|".join(map(re.escape, self.pieces()))
        ) & super().occurs_in(lowercase_text)

    def pieces(self) -> list[str]:
        """Split the term into `edits + 1` substrings for prefiltering. Any match contains at least one unchanged."""
        offsets = [
            len(self.text) * i // (self.edits + 1) for i in range(self.edits + 2)
        ]
        return [self.text[start:stop] for start, stop in zip(offsets, offsets[1:])]


@dataclass(frozen=True)
class PerLanguage(Term):
    """A term whose inflected forms depend on each document's `language_column` value."""

    language_column: str
    variants: tuple[tuple[tuple[str, ...], Term], ...]
    fallback: Term

    @property
    def spellings(self) -> tuple[str, ...]:
        terms = [self.fallback, *(term for _, term in self.variants)]
        return tuple(dict.fromkeys(form for term in terms for form in term.spellings))

    def accepts(self, token: Column) -> Column:
        return self._choose(lambda term: term.accepts(token))

    def occurs_in(self, lowercase_text: Column) -> Column:
        return self._choose(lambda term: term.occurs_in(lowercase_text))

    def found_in(self, lowercase_text: Column) -> Column:
        return self._choose(lambda term: term.found_in(lowercase_text))

    def _choose(self, build_expr: Callable[[Term], Column]) -> Column:
        language = lower(self.language_column)
        cases = [
            when(language.isin(*languages), build_expr(term))
            for languages, term in self.variants
        ]
        return coalesce(*cases, build_expr(self.fallback))


def positions_where(array_col: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based positions of the array elements that satisfy `predicate`, in ascending order."""
    # The extra position keeps the sequence ascending for an empty array; its element is null and never matches.
    positions = sequence(lit(1), size(array_col) + 1)
    return F.filter(positions, lambda pos: predicate(try_element_at(array_col, pos)))
