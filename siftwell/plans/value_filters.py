"""Filters on numeric, time, tag, boolean, geo and reference list fields, such as `Int("age").between(25, 45)`."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    lit,
    timestamp_seconds,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from siftwell.errors import InvalidSearchError
from siftwell.functions import geo, logic
from siftwell.functions.curve import may_be_within
from siftwell.functions.parsing import NULL_WORD
from siftwell.functions.times import time_literal, wall_clock_seconds
from siftwell.plans.filters import MATCH_ALL, FieldPredicate, Filter
from siftwell.plans.scope import Scope
from siftwell.schema import Field, FieldType, Kind

# Absolute tolerance for float comparisons.
FLOAT_TOLERANCE = 0.00001

# Sentinel values that match null in a tag filter.
NULL_TAGS = ("", NULL_WORD)

_SECONDS_PER_DAY = 86400
_MAX_SHORT_LIST_SIZE = 8


@dataclass(frozen=True)
class _NumericOperand:
    """The column a numeric filter compares, and a function that converts a number to a literal of its type."""

    column: Column
    literal: Callable[[Any], Column] = lit


@dataclass(frozen=True)
class _NumericFilterBuilder(ABC):
    """Base class for numeric filters, where null compares lower than every number.

    As a result, `at_most`, `below` and `none_of` match null. In a query, inclusion filters on the same field are
    combined with OR: passing `at_least(40)` and `at_most(28)` matches either. Combine them with `&` to require both.
    """

    name: str

    @abstractmethod
    def _reaches(self, operand: _NumericOperand, bound: Any) -> Column:
        """Build the condition `value >= bound`."""

    @abstractmethod
    def _exceeds(self, operand: _NumericOperand, bound: Any) -> Column:
        """Build the condition `value > bound`."""

    @abstractmethod
    def _equal_to(self, value: Any) -> tuple[float, float]:
        """Return the inclusive range of stored numbers that are treated as equal to `value`."""

    def _axis(self, scope: Scope, field: Field) -> _NumericOperand:
        return _NumericOperand(scope.value(field))

    def _spans(self, operand: _NumericOperand, low: Any, high: Any) -> Column:
        return self._reaches(operand, low) & ~self._exceeds(operand, high)

    def _among(self, operand: _NumericOperand, values: Sequence[Any]) -> Column:
        return logic.any_of(self._spans(operand, value, value) for value in values)

    def _filter(
        self,
        predicate: Callable[[_NumericOperand], Column],
        for_null: bool,
        call: tuple,
        alternative: bool = True,
    ) -> Filter:
        def build_condition(scope: Scope, field: Field) -> Column:
            operand = self._axis(scope, field)
            return (
                operand.column.isNull() | predicate(operand)
                if for_null
                else operand.column.isNotNull() & predicate(operand)
            )

        return FieldPredicate(
            self.name,
            Kind.NUMERIC,
            build_condition,
            alternative,
            call=call,
            equal_to=self._equal_to,
        )

    def between(self, low: Any, high: Any) -> Filter:
        """Match values between `low` and `high`, inclusive."""
        return self._filter(
            lambda operand: self._spans(operand, low, high),
            for_null=False,
            call=("between", low, high),
        )

    def any_of(self, *values: Any) -> Filter:
        """Match any of the given values, or all rows if none are given."""
        if not values:
            return MATCH_ALL
        return self._filter(
            lambda operand: self._among(operand, values),
            for_null=False,
            call=("any_of", *values),
        )

    def none_of(self, *values: Any) -> Filter:
        """Match nulls and values not in `values`."""
        if not values:
            return MATCH_ALL
        call = ("none_of", *values)
        return self._filter(
            lambda operand: ~self._among(operand, values),
            for_null=True,
            call=call,
            alternative=False,
        )

    def at_least(self, bound: Any) -> Filter:
        """Match values greater than or equal to `bound`."""
        return self._filter(
            lambda operand: self._reaches(operand, bound),
            for_null=False,
            call=("at_least", bound),
        )

    def above(self, bound: Any) -> Filter:
        """Match values greater than `bound`."""
        return self._filter(
            lambda operand: self._exceeds(operand, bound),
            for_null=False,
            call=("above", bound),
        )

    def at_most(self, bound: Any) -> Filter:
        """Match nulls and values less than or equal to `bound`."""
        return self._filter(
            lambda operand: ~self._exceeds(operand, bound),
            for_null=True,
            call=("at_most", bound),
        )

    def below(self, bound: Any) -> Filter:
        """Match nulls and values less than `bound`."""
        return self._filter(
            lambda operand: ~self._reaches(operand, bound),
            for_null=True,
            call=("below", bound),
        )

    def is_null(self) -> Filter:
        """Match nulls."""
        return self._filter(
            lambda operand: lit(False), for_null=True, call=("is_null",)
        )

    def not_null(self) -> Filter:
        """Match non-null values."""
        return self._filter(
            lambda operand: lit(True),
            for_null=False,
            call=("not_null",),
            alternative=False,
        )


class Int(_NumericFilterBuilder):
    """Exact filters on signed and unsigned integers and on references. An argument may also be a column."""

    def _reaches(self, operand: _NumericOperand, bound: Any) -> Column:
        return operand.column >= _to_integer_literal(bound)

    def _exceeds(self, operand: _NumericOperand, bound: Any) -> Column:
        return operand.column > _to_integer_literal(bound)

    def _equal_to(self, value: Any) -> tuple[float, float]:
        return value, value

    def _among(self, operand: _NumericOperand, values: Sequence[Any]) -> Column:
        return operand.column.isin(*map(_to_integer_literal, values))


def _to_integer_literal(number: Any) -> Any:
    """Convert integers too large for a bigint to Decimal so that unsigned values can be compared."""
    return (
        Decimal(number) if isinstance(number, int) and abs(number) >= 2**63 else number
    )


class Float(_NumericFilterBuilder):
    """Filters on floats, compared within `FLOAT_TOLERANCE`."""

    def _reaches(self, operand: _NumericOperand, bound: float) -> Column:
        return operand.column >= bound - FLOAT_TOLERANCE

    def _exceeds(self, operand: _NumericOperand, bound: float) -> Column:
        return operand.column > bound + FLOAT_TOLERANCE

    def _equal_to(self, value: float) -> tuple[float, float]:
        return value - FLOAT_TOLERANCE, value + FLOAT_TOLERANCE


class DateTime(_NumericFilterBuilder):
    """Filters on timestamps at one-second precision. Arguments are read as wall-clock times, ignoring time zone."""

    def _second(self, value: date) -> int:
        return wall_clock_seconds(value)

    def _axis(self, scope: Scope, field: Field) -> _NumericOperand:
        # Compare the raw column against whole-second boundaries to allow predicate pushdown.
        match scope.data_type(field):
            case TimestampNTZType():
                return _NumericOperand(col(field.column), time_literal)
            case TimestampType():
                return _NumericOperand(
                    col(field.column), lambda seconds: timestamp_seconds(lit(seconds))
                )
        return super()._axis(scope, field)

    def _reaches(self, operand: _NumericOperand, bound: date) -> Column:
        return operand.column >= operand.literal(self._second(bound))

    def _exceeds(self, operand: _NumericOperand, bound: date) -> Column:
        return operand.column >= operand.literal(self._second(bound) + 1)

    def _equal_to(self, value: date) -> tuple[float, float]:
        return self._second(value), math.nextafter(self._second(value) + 1, -math.inf)


class Date(DateTime):
    """Filters on timestamps by date. Each argument is truncated to the start of its day."""

    def _second(self, value: date) -> int:
        return wall_clock_seconds(value) // _SECONDS_PER_DAY * _SECONDS_PER_DAY

    def on_day(self, day: date) -> Filter:
        """Match any time on the given day, unlike `any_of`, which matches only midnight."""
        return DateTime(self.name).between(
            datetime.combine(day, time.min), datetime.combine(day, time.max)
        )


def _overlaps(array_col: Column, values: Sequence[Any]) -> Column:
    # `arrays_overlap` builds a hash set per row, which is only worthwhile for long lists.
    if len(values) > _MAX_SHORT_LIST_SIZE:
        return arrays_overlap(array_col, lit(list(values))).eqNullSafe(True)
    return logic.any_of(
        array_contains(array_col, value) for value in values
    ).eqNullSafe(True)


@dataclass(frozen=True)
class Tag:
    """Exact-match filters on a tag or tag list field. `''` and `'NULL'` match null."""

    name: str

    def any_of(self, *tags: str) -> Filter:
        """Match rows with any of the given tags, or all rows if none are given."""
        non_null_tags = [tag for tag in tags if tag not in NULL_TAGS]

        def build_condition(scope: Scope, field: Field) -> Column:
            value = scope.value(field)
            if field.type is FieldType.TAG_LIST:
                has_tag = _overlaps(value, non_null_tags)
                # `array_contains` returns null only if the array is null, or has a null element and no match.
                has_null = coalesce(array_contains(value, ""), lit(True))
            else:
                has_tag = value.isNotNull() & value.cast("string").isin(*non_null_tags)
                has_null = value.isNull()
            return has_tag | has_null if len(non_null_tags) < len(tags) else has_tag

        return (
            FieldPredicate(self.name, Kind.TAG, build_condition, call=("any_of", *tags))
            if tags
            else MATCH_ALL
        )

    def none_of(self, *tags: str) -> Filter:
        """Match rows with none of the given tags. Nulls match unless `tags` includes a null sentinel."""
        return ~self.any_of(*tags) if tags else MATCH_ALL


@dataclass(frozen=True)
class Flag:
    """Filters on a boolean field."""

    name: str

    def equals(self, value: bool) -> Filter:
        """Match rows equal to `value`. Null matches neither True nor False."""

        def build_condition(scope: Scope, field: Field) -> Column:
            if field.type in (FieldType.BOOLEAN, FieldType.DELETE_FLAG):
                return scope.value(field).eqNullSafe(value)
            return Tag(self.name).any_of(str(value).lower()).column(scope)

        return FieldPredicate(
            self.name, Kind.TAG, build_condition, call=("any_of", str(value).lower())
        )


@dataclass(frozen=True)
class Geo:
    """Filters on a geo point field."""

    name: str

    def within(self, lon: float, lat: float, radius: float, unit: str) -> Filter:
        """Match points within `radius` (m, km, mi or ft) of the centre, including across the antimeridian and poles."""
        if unit not in geo.METRES_PER_UNIT or not (
            abs(lon) <= 180 and abs(lat) <= 90 and radius >= 0
        ):
            raise InvalidSearchError(
                f"{radius} {unit} around ({lon}, {lat}) is no circle on the earth"
            )
        circle = (lon, lat, radius * geo.METRES_PER_UNIT[unit])

        def build_condition(scope: Scope, field: Field) -> Column:
            is_inside = geo.within(scope.value(field), *circle)
            curve_key = scope.curve_key(field)
            return (
                is_inside
                if curve_key is None
                else may_be_within(curve_key, *circle) & is_inside
            )

        return FieldPredicate(
            self.name, Kind.GEO, build_condition, call=("within", *circle)
        )


@dataclass(frozen=True)
class References:
    """Filters on a reference list field."""

    name: str

    def any_of(self, *ids: int) -> Filter:
        """Match rows that reference any of the given IDs, or all rows if none are given."""

        def build_condition(scope: Scope, field: Field) -> Column:
            if field.type is not FieldType.REFERENCE_LIST:
                raise InvalidSearchError(f"field {self.name} is no list of references")
            return _overlaps(scope.reference_ids(field), ids)

        return (
            FieldPredicate(self.name, Kind.TEXT, build_condition, costly=True)
            if ids
            else MATCH_ALL
        )

    def none_of(self, *ids: int) -> Filter:
        """Match rows that reference none of the given IDs, including rows with an empty list."""
        return ~self.any_of(*ids) if ids else MATCH_ALL
