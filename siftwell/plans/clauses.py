"""Translate numeric, tag and radius filters into the clauses a `FieldIndex` evaluates against stored values.

A document must satisfy every clause of a search. It satisfies a clause by matching at least one of its predicates
(`tests`), or none if the clause is `negated`. A predicate checks a `field` for a `tag`, a number from `low` to `high`,
or a point in a `circle`. Null is stored as a sentinel tag or number and compared like any other value, while a document
that lacks the field matches no predicate.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable
from typing import Any

from siftwell.errors import InvalidSearchError
from siftwell.functions.parsing import NULL_NUMBER, NULL_WORD
from siftwell.plans.filters import AllOf, AnyOf, FieldPredicate, Filter, Not
from siftwell.plans.scope import Scope
from siftwell.schema import Kind

PREDICATE_TYPE = "struct<field:string,tag:string,low:double,high:double,circle:struct<lon:double,lat:double,metres:double>>"
CLAUSE_TYPE = f"struct<negated:boolean,tests:array<{PREDICATE_TYPE}>>"
# Stored tags are never empty, so the empty tag can be assigned to every document without a collision.
MATCH_ALL_PREDICATE = {"field": "", "tag": ""}

# Maps each numeric operator that matches null to its logical complement.
_NEGATED_OPERATORS = {
    "none_of": "any_of",
    "at_most": "above",
    "below": "at_least",
    "is_null": "not_null",
}

_Interval = tuple[float, float]
_Predicate = dict[str, Any]


def build_clauses(filter_expr: Filter, scope: Scope) -> list[dict[str, Any]]:
    """Convert a filter to `CLAUSE_TYPE` values. Raises InvalidSearchError if it is invalid for the index or has no clause form."""
    match filter_expr:
        case AllOf(operands) | AnyOf([_] as operands):
            return [
                clause
                for operand in operands
                for clause in build_clauses(operand, scope)
            ]
        case Not(Not(operand)):
            return build_clauses(operand, scope)
        case Not(operand):
            return [{"negated": True, "tests": _build_predicates(operand, scope)}]
    return [{"negated": False, "tests": _build_predicates(filter_expr, scope)}]


def extract_implied_clauses(filter_expr: Filter, scope: Scope) -> list[dict[str, Any]]:
    """Return clauses for the filter's supported conjuncts. Every match satisfies them, but false positives are possible."""
    try:
        return build_clauses(filter_expr, scope)
    except InvalidSearchError:
        match filter_expr:
            case AllOf(operands):
                return [
                    clause
                    for operand in operands
                    for clause in extract_implied_clauses(operand, scope)
                ]
        return []


def _build_predicates(filter_expr: Filter, scope: Scope) -> list[_Predicate]:
    match filter_expr:
        case AllOf([]):
            return [MATCH_ALL_PREDICATE]
        case AnyOf(operands) | AllOf([_] as operands):
            return [
                predicate
                for operand in operands
                for predicate in _build_predicates(operand, scope)
            ]
        case AllOf([FieldPredicate(name=name), *_] as operands) if all(
            _is_numeric_predicate(operand, name) for operand in operands
        ):
            return _build_range_predicates(
                _indexed(name, Kind.NUMERIC, scope), operands
            )
        case FieldPredicate(name=name, kind=Kind.NUMERIC, call=[_, *_]):
            return _build_range_predicates(
                _indexed(name, Kind.NUMERIC, scope), [filter_expr]
            )
        case FieldPredicate(name=name, kind=Kind.TAG, call=["any_of", *tags]):
            return [
                {"field": _indexed(name, Kind.TAG, scope), "tag": tag or NULL_WORD}
                for tag in tags
            ]
        case FieldPredicate(
            name=name, kind=Kind.GEO, call=["within", lon, lat, metres]
        ):
            return [
                {
                    "field": _indexed(name, Kind.GEO, scope),
                    "circle": {"lon": lon, "lat": lat, "metres": metres},
                }
            ]
    raise InvalidSearchError(
        "a field index takes numeric, tag and radius filters, their alternatives and negations"
    )


def _is_numeric_predicate(filter_expr: Filter, name: str) -> bool:
    return (
        isinstance(filter_expr, FieldPredicate)
        and (filter_expr.name, filter_expr.kind) == (name, Kind.NUMERIC)
        and bool(filter_expr.call)
    )


def _indexed(name: str, kind: Kind, scope: Scope) -> str:
    field = scope.field(name, kind)
    if not field.searchable:
        raise InvalidSearchError(
            f"field {name} of {scope.index.name} can only be sorted by"
        )
    return field.name


def _build_range_predicates(
    field: str, predicates: Iterable[FieldPredicate]
) -> list[_Predicate]:
    return [
        {"field": field, "low": low, "high": high}
        for low, high in functools.reduce(_intersect_intervals, map(_spans, predicates))
    ]


def _spans(test: FieldPredicate) -> list[_Interval]:
    """Return the closed intervals of stored numbers that satisfy the predicate."""
    operator, *arguments = test.call
    equality_bounds = [
        tuple(map(float, test.equal_to(argument))) for argument in arguments
    ]
    match _NEGATED_OPERATORS.get(operator, operator), equality_bounds:
        case "between", [(low, _), (_, high)]:
            intervals = [(low, high)]
        case "at_least", [(low, _)]:
            intervals = [(low, math.inf)]
        case "above", [(_, high)]:
            intervals = _complement_intervals([(-math.inf, high)])
        case "any_of", _:
            intervals = equality_bounds
        case _:
            intervals = _complement_intervals([])
    intervals = _intersect_intervals(
        intervals, _complement_intervals([(float(NULL_NUMBER), float(NULL_NUMBER))])
    )
    return (
        _complement_intervals(intervals)
        if operator in _NEGATED_OPERATORS
        else intervals
    )


def _intersect_intervals(
    some: list[_Interval], others: list[_Interval]
) -> list[_Interval]:
    overlaps = (
        (max(left[0], right[0]), min(left[1], right[1]))
        for left in some
        for right in others
    )
    return [(low, high) for low, high in overlaps if low <= high]


def _complement_intervals(intervals: list[_Interval]) -> list[_Interval]:
    gaps, start = [], -math.inf
    for low, high in sorted(intervals):
        if low > start:
            gaps.append((start, math.nextafter(low, -math.inf)))
        if high == math.inf:
            return gaps
        start = max(start, math.nextafter(high, math.inf))
    return [*gaps, (start, math.inf)]
