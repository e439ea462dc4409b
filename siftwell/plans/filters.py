"""Composable filter predicates. Combine filters with `&`, `|` and `~`.

A filter evaluates to true or false for every document, never null, so negation needs no null handling and
can still be pushed down to the scan as simple comparisons.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from siftwell.functions import logic
from siftwell.functions.terms import Term
from siftwell.plans.expressions import to_sql
from siftwell.plans.scope import Scope
from siftwell.schema import Field, Kind


class Filter(ABC):
    """Base class for predicates on documents."""

    @abstractmethod
    def column(self, scope: Scope) -> Column:
        """Return the predicate as a boolean column. Raises InvalidSearchError if it is invalid for the index."""

    def terms(self, scope: Scope) -> list[tuple[Field, Term]]:
        """Return the (field, term) pairs that the filter searches for, used for scoring and highlighting."""
        return []

    def tested_terms(self, scope: Scope) -> list[tuple[Field, Term]]:
        """Return all terms that the filter depends on, including negated ones, for inverted index lookups."""
        return self.terms(scope)

    @property
    def needs_a_term(self) -> bool:
        """Whether a document must contain at least one of the filter's terms to match."""
        return False

    @property
    def is_costly(self) -> bool:
        """Whether the filter scans text. Such filters read `Scope.with_derived` columns and are applied last."""
        return False

    def __and__(self, other: Filter) -> Filter:
        return AllOf((self, other))

    def __or__(self, other: Filter) -> Filter:
        return AnyOf((self, other))

    def __invert__(self) -> Filter:
        return Not(self)


@dataclass(frozen=True)
class _CompositeFilter(Filter):
    parts: tuple[Filter, ...]

    def terms(self, scope: Scope) -> list[tuple[Field, Term]]:
        return list(
            dict.fromkeys(term for part in self.parts for term in part.terms(scope))
        )

    def tested_terms(self, scope: Scope) -> list[tuple[Field, Term]]:
        return list(
            dict.fromkeys(
                term for part in self.parts for term in part.tested_terms(scope)
            )
        )

    @property
    def is_costly(self) -> bool:
        return any(part.is_costly for part in self.parts)


class AllOf(_CompositeFilter):
    """Logical AND of the child filters."""

    def column(self, scope: Scope) -> Column:
        return logic.all_of(part.column(scope) for part in self.parts)

    @property
    def needs_a_term(self) -> bool:
        return any(part.needs_a_term for part in self.parts)


class AnyOf(_CompositeFilter):
    """Logical OR of the child filters."""

    def column(self, scope: Scope) -> Column:
        return logic.any_of(part.column(scope) for part in self.parts)

    @property
    def needs_a_term(self) -> bool:
        return all(part.needs_a_term for part in self.parts)


MATCH_ALL = AllOf(())


def any_of_or_match_all(filters: Iterable[Filter]) -> Filter:
    """Combine the filters with OR, or match all documents if there are no filters."""
    filters = tuple(filters)
    return AnyOf(filters) if filters else MATCH_ALL


@dataclass(frozen=True)
class Not(Filter):
    """Logical NOT of the child filter."""

    part: Filter

    def column(self, scope: Scope) -> Column:
        return ~self.part.column(scope)

    def tested_terms(self, scope: Scope) -> list[tuple[Field, Term]]:
        return self.part.tested_terms(scope)

    @property
    def is_costly(self) -> bool:
        return self.part.is_costly


@dataclass(frozen=True)
class Preferred(Filter):
    """An optional clause that matches all documents and boosts those containing the child filter's terms."""

    part: Filter

    def column(self, scope: Scope) -> Column:
        return lit(True)

    def terms(self, scope: Scope) -> list[tuple[Field, Term]]:
        return self.part.terms(scope)


@dataclass(frozen=True)
class FieldPredicate(Filter):
    """A predicate on a single field. Documents missing the field do not match.

    In a query, predicates on the same field that are marked `alternative` are combined with OR. `call` records the
    method and arguments that built the predicate, so it can be serialized to a table. For numeric predicates,
    `equal_to` returns the inclusive range of stored values considered equal to an argument.
    """

    name: str
    kind: Kind
    test: Callable[[Scope, Field], Column]
    alternative: bool = False
    costly: bool = False
    call: tuple = ()
    equal_to: Callable[[Any], tuple[float, float]] | None = None

    def column(self, scope: Scope) -> Column:
        field = scope.field(self.name, self.kind)
        is_present = scope.presence(field)
        return (
            self.test(scope, field)
            if is_present is None
            else is_present & self.test(scope, field)
        )

    @property
    def is_costly(self) -> bool:
        return self.costly


@dataclass(frozen=True)
class SqlCondition(Filter):
    """A Spark SQL predicate on the columns. Comparisons are exact, and a null result is treated as false."""

    text: str

    def column(self, scope: Scope) -> Column:
        return expr(to_sql(self.text)).eqNullSafe(True)
