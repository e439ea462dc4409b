"""Aggregate functions for group-by steps. All except `count` and `first_value` ignore nulls."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnan,
    least,
    lit,
    percentile_approx,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from siftwell.errors import InvalidSearchError
from siftwell.plans.expressions import field_name
from siftwell.plans.paging import SortKey

# A theta sketch of 2^14 entries is exact up to that cardinality, with a standard error of 0.8% above it.
_SKETCH_SIZE_LOG2 = 14
# Limit on the ratio of the subtracted amount to the remaining sum, to avoid catastrophic cancellation.
_MAX_CANCELLATION = 1024.0

Correction = Callable[[Column, Column, Column], tuple[Column, Column]]


@dataclass(frozen=True)
class CombiningReducer:
    """A reducer with fixed-size state, which Spark partially aggregates in each task before the shuffle.

    `merge`, if set, combines a column of partial aggregates into the final result. In that case, `correct` applies
    incremental updates: given the previous result and the aggregates of the added and removed rows, it returns the
    updated result and whether that result is reliable.
    """

    aggregate: Callable[[], Column]
    merge: Callable[[str], Column] | None = None
    correct: Correction | None = None


@dataclass(frozen=True)
class FirstValue:
    """See `first_value`."""

    field: str
    by: SortKey | None


@dataclass(frozen=True)
class Quantile:
    """See `quantile`."""

    field: str
    share: float


@dataclass(frozen=True)
class ValueList:
    """See `value_list`."""

    field: str


@dataclass(frozen=True)
class Sample:
    """See `random_sample`."""

    field: str
    size: int
    seed: int


Reducer = CombiningReducer | FirstValue | Quantile | ValueList | Sample


def _make_builtin_reducer(
    agg_fn: Callable[[str], Column], field: str, correction: Correction | None = None
) -> Reducer:
    return CombiningReducer(
        lambda: agg_fn(field_name(field)), agg_fn if correction else None, correction
    )


def _correct_sum(old: Column, came: Column, went: Column) -> tuple[Column, Column]:
    remainder = coalesce(old - went, old)
    is_accurate = (F.abs(went) / _MAX_CANCELLATION < F.abs(remainder)) & ~isnan(
        remainder
    )
    return coalesce(remainder + came, remainder, came), went.isNull() | is_accurate


def _make_extremum_correction(extremum_fn: Callable[..., Column]) -> Correction:
    def correct_extremum(
        old: Column, came: Column, went: Column
    ) -> tuple[Column, Column]:
        extremum = extremum_fn(old, came)
        return extremum, ~extremum.eqNullSafe(went) | extremum.eqNullSafe(came)

    return correct_extremum


def _validate_quantile(probability: float) -> float:
    if not 0 <= probability <= 1:
        raise InvalidSearchError(
            f"a quantile lies between 0 and 1, unlike {probability}"
        )
    return probability


def count() -> Reducer:
    """Count the rows."""
    return CombiningReducer(
        lambda: F.count(lit(1)),
        lambda counts: coalesce(F.sum(counts), lit(0)),
        _correct_sum,
    )


def count_distinct(field: str) -> Reducer:
    """Compute the exact distinct count."""
    return _make_builtin_reducer(F.count_distinct, field)


def count_distinct_approx(field: str) -> Reducer:
    """Estimate the distinct count with a bounded-size theta sketch, unaffected by row order or duplicates."""

    def estimate_cardinality(name: str) -> Column:
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return theta_sketch_estimate(theta_sketch_agg(hashed, _SKETCH_SIZE_LOG2))

    return _make_builtin_reducer(estimate_cardinality, field)


def total(field: str) -> Reducer:
    """Compute the sum."""
    return _make_builtin_reducer(F.sum, field, _correct_sum)


def minimum(field: str) -> Reducer:
    """Compute the minimum."""
    return _make_builtin_reducer(F.min, field, _make_extremum_correction(least))


def maximum(field: str) -> Reducer:
    """Compute the maximum."""
    return _make_builtin_reducer(F.max, field, _make_extremum_correction(greatest))


def mean(field: str) -> Reducer:
    """Compute the arithmetic mean."""
    return _make_builtin_reducer(avg, field)


def stddev(field: str) -> Reducer:
    """Compute the sample standard deviation, which is null for a single value."""
    return _make_builtin_reducer(stddev_samp, field)


def quantile(field: str, probability: float) -> Reducer:
    """Compute the exact quantile: the value at rank ceil(probability * n) of n sorted values, without interpolation."""
    return Quantile(field_name(field), _validate_quantile(probability))


def quantile_approx(field: str, probability: float, accuracy: int = 10_000) -> Reducer:
    """Estimate the quantile with a sketch, returning a value from the group with rank error at most n / accuracy."""
    percentage = float(_validate_quantile(probability))
    return _make_builtin_reducer(
        lambda name: percentile_approx(name, percentage, accuracy), field
    )


def value_list(field: str) -> Reducer:
    """Collect the distinct values in sorted order."""
    return ValueList(field_name(field))


def first_value(field: str, by: str | SortKey | None = None) -> Reducer:
    """Take the value from the first row, even if it is null.

    If `by` is set, rows are sorted by that field, with ties broken by id in the same direction. Otherwise, they
    follow the most recent sort step, falling back to id order.
    """
    sort_key = SortKey(by) if isinstance(by, str) else by
    return FirstValue(
        field_name(field),
        sort_key and SortKey(field_name(sort_key.name), sort_key.descending),
    )


def random_sample(field: str, size: int = 1, seed: int = 0) -> Reducer:
    """Sample `size` rows uniformly without replacement and sort their values. Deterministic for a given seed."""
    if size < 1:
        raise InvalidSearchError(f"a sample holds at least one row, not {size}")
    return Sample(field_name(field), size, seed)
