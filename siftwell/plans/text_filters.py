"""Filters on text, such as `Text("body").phrase("copper kettle")`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

from siftwell.errors import InvalidSearchError
from siftwell.functions import logic
from siftwell.functions.terms import Fuzzy, Prefix, Term, Wildcard, Word
from siftwell.functions.text import MIN_PREFIX_BYTES, tokenize
from siftwell.plans.filters import AllOf, Filter, any_of_or_match_all
from siftwell.plans.scope import Scope
from siftwell.schema import Field


@dataclass(frozen=True)
class _TextFilter(Filter):
    """Base class for text filters. Uses the query's default fields if `fields` is empty."""

    fields: tuple[str, ...]

    @property
    def is_costly(self) -> bool:
        return True

    @property
    def needs_a_term(self) -> bool:
        return True


@dataclass(frozen=True)
class HasNoText(Filter):
    """Matches documents where any of the fields is null."""

    fields: tuple[str, ...]

    def column(self, scope: Scope) -> Column:
        def is_null(field: Field) -> Column:
            is_present = scope.presence(field)
            return (
                scope.value(field).isNull()
                if is_present is None
                else is_present & scope.value(field).isNull()
            )

        return logic.any_of(map(is_null, scope.text_fields(self.fields)))


@dataclass(frozen=True)
class HasTerm(_TextFilter):
    """Matches documents where any of the fields contains a token matching the term."""

    term: Term

    def column(self, scope: Scope) -> Column:
        return logic.any_of(
            scope.text(field).has(self.term) for field in scope.text_fields(self.fields)
        )

    def terms(self, scope: Scope) -> list[tuple[Field, Term]]:
        return [(field, self.term) for field in scope.text_fields(self.fields)]


@dataclass(frozen=True)
class HasPhrase(_TextFilter):
    """See `Text.phrase`."""

    text: str

    def column(self, scope: Scope) -> Column:
        fields = scope.text_fields(self.fields)
        phrase = scope.search_words(self.text)
        if not phrase:
            return lit(False)
        return logic.any_of(scope.text(field).has_phrase(phrase) for field in fields)

    def terms(self, scope: Scope) -> list[tuple[Field, Term]]:
        phrase = scope.search_words(self.text)
        return [
            (field, Word(word))
            for field in scope.text_fields(self.fields)
            for word in phrase
        ]


@dataclass(frozen=True)
class HasWords(_TextFilter):
    """See `Text.all_words`."""

    text: str

    def column(self, scope: Scope) -> Column:
        fields = scope.text_fields(self.fields)
        words = scope.search_words(self.text)
        if not words:
            return lit(False)

        def has_all_words(search_fields: list[Field]) -> Column:
            return logic.all_of(
                logic.any_of(
                    scope.text(field).has(scope.term(field, word))
                    for field in search_fields
                )
                for word in dict.fromkeys(words)
            )

        proximity = scope.options.proximity
        if proximity is None or len(words) == 1:
            return has_all_words(fields)
        return logic.any_of(
            has_all_words([field])
            & proximity.allows(min_word_gap(scope, field, words, proximity.in_order))
            for field in fields
        )

    def terms(self, scope: Scope) -> list[tuple[Field, Term]]:
        words = scope.search_words(self.text)
        return [
            (field, scope.term(field, word))
            for field in scope.text_fields(self.fields)
            for word in words
        ]


def min_word_gap(
    scope: Scope, field: Field, words: list[str], in_order: bool
) -> Column:
    """Return the minimum token gap between the words in a field, or null if any is missing or `in_order` is not met."""
    terms = [
        scope.term(field, word)
        for word in (words if in_order else dict.fromkeys(words))
    ]
    return scope.text(field).gap(terms, in_order)


class Text:
    """Builds filters on text fields. `Text()` searches all text fields, or those set by `Query.in_fields`.

    Each method accepts multiple values and combines them with OR. An empty string matches a null field, and a
    call with no values matches all documents.
    """

    def __init__(self, *fields: str) -> None:
        self._fields = fields

    def phrase(self, *phrases: str) -> Filter:
        """Match documents where a field contains the phrase's tokens consecutively. Phrases are never stemmed."""
        return self._any(phrases, lambda phrase: HasPhrase(self._fields, phrase))

    def no_phrase(self, *phrases: str) -> Filter:
        """Exclude documents that match any of the phrases."""
        return ~self.phrase(*phrases) if phrases else self.phrase()

    def all_words(self, *values: str) -> Filter:
        """Require each word in at least one field. With `Query.near`, all must be in proximity in a single field."""
        return self._any(values, lambda value: HasWords(self._fields, value))

    def word_prefixes(self, *values: str) -> Filter:
        """Require a prefix match for each word. Words under `MIN_PREFIX_BYTES` are dropped; one must remain."""

        def build_prefix_filter(value: str) -> Filter:
            prefixes = [
                word
                for word in tokenize(value)
                if len(word.encode()) >= MIN_PREFIX_BYTES
            ]
            if not prefixes:
                raise InvalidSearchError(
                    f"a prefix search needs a word of {MIN_PREFIX_BYTES} bytes or more: {value!r}"
                )
            return AllOf(
                tuple(HasTerm(self._fields, Prefix(prefix)) for prefix in prefixes)
            )

        return self._any(values, build_prefix_filter)

    def wildcard(self, *patterns: str, escaped: bool = False) -> Filter:
        """Match whole tokens against a pattern where `*` is zero or more characters. See `Wildcard` for `escaped`."""
        return self._any(
            patterns,
            lambda pattern: HasTerm(
                self._fields, Wildcard(_require_single_word(pattern), escaped)
            ),
        )

    def fuzzy(self, *values: str, edits: int = 1) -> Filter:
        """Match tokens whose Levenshtein distance from the word is at most `edits`."""
        return self._any(
            values,
            lambda value: HasTerm(
                self._fields, Fuzzy(_require_single_word(value), edits)
            ),
        )

    def _any(
        self, values: tuple[str, ...], build_filter: Callable[[str], Filter]
    ) -> Filter:
        return any_of_or_match_all(
            build_filter(value) if value else HasNoText(self._fields)
            for value in values
        )


def _require_single_word(value: str) -> str:
    tokens = tokenize(value)
    if len(tokens) != 1:
        raise InvalidSearchError(f"expected one word, not {value!r}")
    return tokens[0]
