"""Search query builder: filters, sort order and result formatting."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field, replace
from typing import Any

from siftwell.errors import InvalidSearchError
from siftwell.functions.inflection import get_language
from siftwell.functions.proximity import Proximity
from siftwell.plans.filters import AnyOf, FieldPredicate, Filter, SqlCondition
from siftwell.plans.paging import SortKey
from siftwell.plans.scope import Scope, TextOptions
from siftwell.plans.syntax import parse_search
from siftwell.plans.text_filters import Text
from siftwell.schema import Kind


@dataclass(frozen=True)
class Highlight:
    """Options for wrapping matched words in tags. Applies to all text fields if `fields` is empty."""

    fields: tuple[str, ...]
    open_tag: str
    close_tag: str


@dataclass(frozen=True)
class Summary:
    """Options for extracting `count` passages of `length` words around matches in `fields`, or in all text fields."""

    fields: tuple[str, ...]
    count: int
    length: int
    separator: str


@dataclass(frozen=True)
class Query:
    """An immutable search query. Builder methods return a new query, and an empty query matches all documents."""

    filters: tuple[Filter, ...] = ()
    keys: tuple[str, ...] = ()
    include_deleted: bool = False
    text: TextOptions = field(default_factory=TextOptions)
    order: SortKey | None = None
    returned: tuple[str, ...] = ()
    scored: bool = False
    explained: bool = False
    highlights: tuple[Highlight, ...] = ()
    summaries: tuple[Summary, ...] = ()

    def where(self, *filters: Filter) -> Query:
        """Add filters, combined with AND.

        There are two exceptions: numeric filters that select values of the same field are combined with OR, and only
        the last radius filter on each geo field applies. Combine filters with `&` to avoid both.
        """
        return replace(self, filters=self.filters + filters)

    def matching(self, text: str) -> Query:
        """Require each word of `text` to appear in at least one text field. Blank text adds no filter."""
        return self.where(Text().all_words(text)) if text.strip() else self

    def where_sql(self, condition: str) -> Query:
        """Add a Spark SQL predicate, which may reference both indexed and non-indexed columns."""
        return self.where(SqlCondition(condition))

    def where_raw(self, query_string: str) -> Query:
        """Add a filter in the query string syntax of `siftwell.plans.syntax`, such as `@name:fran* @age:[30 40]`."""
        return self.where(parse_search(query_string))

    def in_keys(self, *keys: str) -> Query:
        """Restrict the search to documents with these keys."""
        return replace(self, keys=self.keys + keys)

    def with_deleted(self) -> Query:
        """Include soft-deleted documents."""
        return replace(self, include_deleted=True)

    def in_fields(self, *names: str) -> Query:
        """Set the default fields for text filters that do not specify any. Repeated calls add to the list."""
        return self._with_text(fields=self.text.fields + names)

    def near(self, slop: int | None = None, in_order: bool = False) -> Query:
        """Allow at most `slop` other tokens between the words of a search value, optionally enforcing word order."""
        return self._with_text(proximity=Proximity(slop, in_order))

    def keep_stop_words(self) -> Query:
        """Disable stop word removal."""
        return self._with_text(keep_stop_words=True)

    def verbatim(self) -> Query:
        """Disable matching of inflected forms, even in stemmed fields."""
        return self._with_text(verbatim=True)

    def in_language(self, language: str) -> Query:
        """Inflect the search words in this language, overriding the per-document language."""
        return self._with_text(language=get_language(language).names[0])

    def sort_by(self, name: str, descending: bool = False) -> Query:
        """Sort by one field, breaking ties by id in the same direction. The default order is by score or by id."""
        return replace(self, order=SortKey(name, descending))

    def returning(self, *names: str) -> Query:
        """Select the fields to include in the results."""
        return replace(self, returned=self.returned + names)

    def with_scores(self) -> Query:
        """Add `text_score`, the weighted BM25 relevance, and `score`, which includes the per-document boost."""
        return replace(self, scored=True)

    def explain_scores(self) -> Query:
        """Add the score columns and `explanation`, a breakdown of the score by term and field."""
        return replace(self, scored=True, explained=True)

    def highlight(self, *names: str, tags: tuple[str, str] = ("<b>", "</b>")) -> Query:
        """Wrap matched words in tags. Call repeatedly to use different tags for different fields."""
        return replace(self, highlights=(*self.highlights, Highlight(names, *tags)))

    def summarize(
        self, *names: str, count: int = 3, length: int = 20, separator: str = "... "
    ) -> Query:
        """Replace each field with the passages around its matches, and add `<field>_hits` and `<field>_passages`."""
        if count < 1 or length < 1:
            raise InvalidSearchError(
                "a summary needs at least one passage of at least one word"
            )
        return replace(
            self, summaries=(*self.summaries, Summary(names, count, length, separator))
        )

    def conditions(self, scope: Scope) -> list[Filter]:
        """Return the filters as predicates to combine with AND. A field's name and column name are interchangeable."""
        alternatives_by_field: dict[str, list[Filter]] = defaultdict(list)
        geo_filters: dict[str, Filter] = {}
        other_filters = []
        for predicate in self.filters:
            match predicate:
                case FieldPredicate(name=name, alternative=True):
                    alternatives_by_field[scope.field(name).name].append(predicate)
                case FieldPredicate(name=name, kind=Kind.GEO):
                    geo_filters[scope.field(name).name] = predicate
                case _:
                    other_filters.append(predicate)
        return [
            *(AnyOf(tuple(group)) for group in alternatives_by_field.values()),
            *other_filters,
            *geo_filters.values(),
        ]

    def _with_text(self, **options: Any) -> Query:
        return replace(self, text=replace(self.text, **options))
