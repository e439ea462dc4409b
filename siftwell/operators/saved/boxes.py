"""Normalize lists of numeric and tag filters into boxes of per-field constraints.

A box holds the allowed ranges for each numeric field, and the allowed and forbidden tags for each tag field. The filter
lists are processed once per search, producing a single box regardless of the number of alternatives. Checking a row
against a box then takes only a few comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, forall, isnull

# Numbers are bucketed on a log scale, with four buckets per doubling up to 2^40, symmetric around the zero bucket.
_BUCKETS_PER_DOUBLING = 4
_DOUBLINGS = 40
MAX_BUCKETS = 2 * _BUCKETS_PER_DOUBLING * _DOUBLINGS + 1

_NEG_INF_SQL = "double('-inf')"
_POS_INF_SQL = "double('inf')"
# Adding this fraction of a double's magnitude gives the next double (Rump, Zimmermann, Boldo and Melquiond, 2009).
_NEXT_FLOAT_FACTOR = 2.0**-53 * (1 + 2.0**-52)

# Split each axis at every lower bound and just after every upper bound; adding zero normalizes -0.0 to 0.0. A filter's
# result is constant between adjacent boundaries, so testing the start of each range is enough.
_BOUNDARIES_SQL = f"""sort_array(array_distinct(array_compact(array_prepend(flatten(transform(concat(_plain, _negated),
    e -> array(e.lo + 0D, e.hi + (abs(e.hi) * {_NEXT_FLOAT_FACTOR!r}D + 4.9E-324D)))), {_NEG_INF_SQL}))))"""
_COVERS_RANGE_SQL = (
    "e -> coalesce(e.lo <= range.start, true) AND coalesce(range.start <= e.hi, true)"
)
_ALLOWED_RANGES_SQL = f"""filter(
    transform(_cuts, (cut, i) -> named_struct('start', cut, 'stop', coalesce(get(_cuts, i + 1), {_POS_INF_SQL}))),
    range -> (size(_plain) = 0 OR exists(_plain, {_COVERS_RANGE_SQL})) AND NOT exists(_negated, {_COVERS_RANGE_SQL}))"""

_ENTRY_TAGS_SQL = "array_compact(transform(coalesce(e.terms, array()), tag -> IF(tag IN ('', 'NULL'), '', '=' || tag)))"
_ALLOWED_TAGS_SQL = f"""aggregate(transform(_plain, e -> {_ENTRY_TAGS_SQL}), CAST(NULL AS array<string>),
    (allowed, listed) -> array_intersect(coalesce(allowed, listed), listed))"""
_FORBIDDEN_TAGS_SQL = f"flatten(transform(_negated, e -> {_ENTRY_TAGS_SQL}))"


class BoxExpressions:
    """Builds the expressions for boxes over a set of numeric and tag fields, with one axis per field.

    Null is encoded as negative infinity on a numeric axis and as the empty string on a tag axis, where non-null tags
    are prefixed with `=`.
    """

    def __init__(self, numeric_fields: Sequence[str], tags: Sequence[str]) -> None:
        self._numeric = {
            f"_number_{i}": field for i, field in enumerate(numeric_fields)
        }
        self._tags = {f"_tag_{i}": field for i, field in enumerate(tags)}

    def can_express(self) -> Column:
        """Return whether every entry in `filters` applies to one of these axes."""

        def is_supported(entry: Column) -> Column:
            is_numeric = (entry["kind"] == "numeric") & entry["field"].isin(
                *self._numeric.values()
            )
            return is_numeric | (
                (entry["kind"] == "tag") & entry["field"].isin(*self._tags.values())
            )

        return isnull("filters") | forall("filters", is_supported)

    def coordinates(self) -> list[Column]:
        """Return a row's coordinate on each axis."""
        numeric_exprs = [
            f"coalesce(double(`{field}`), {_NEG_INF_SQL}) AS {axis}"
            for axis, field in self._numeric.items()
        ]
        tag_exprs = [
            f"coalesce('=' || `{field}`, '') AS {axis}"
            for axis, field in self._tags.items()
        ]
        return [expr(sql) for sql in (*numeric_exprs, *tag_exprs)]

    def row_buckets(self) -> Column:
        """Return an array with a row's bucket on each axis."""
        buckets = [
            *map(_bucket, self._numeric),
            *(f"xxhash64({axis})" for axis in self._tags),
        ]
        return expr(f"array({', '.join(buckets)})")

    def holds(self) -> str:
        """Return a SQL predicate that tests whether a row is inside a box."""
        numeric_predicates = [
            f"exists({axis}_ranges, r -> r.start <= {axis} AND {axis} < r.stop)"
            for axis in self._numeric
        ]
        tag_predicates = [
            f"({axis}_in IS NULL OR array_contains({axis}_in, {axis})) AND NOT array_contains({axis}_out, {axis})"
            for axis in self._tags
        ]
        return " AND ".join([*tag_predicates, *numeric_predicates])

    def of(self, searches: DataFrame) -> DataFrame:
        """Build each search's box. `_anchor` holds the axis on which it spans the fewest buckets, and those buckets."""
        boxes, axis_buckets = searches, []
        for axis, field in self._numeric.items():
            boxes = _with_filter_entries(boxes, field).withColumn(
                "_cuts", expr(_BOUNDARIES_SQL)
            )
            boxes = boxes.withColumn(f"{axis}_ranges", expr(_ALLOWED_RANGES_SQL))
            buckets = f"transform({axis}_ranges, r -> sequence({_bucket('r.start')}, {_bucket('r.stop')}))"
            axis_buckets.append(f"array_distinct(flatten({buckets}))")
        for axis, field in self._tags.items():
            tag_columns = {
                f"{axis}_in": expr(_ALLOWED_TAGS_SQL),
                f"{axis}_out": expr(_FORBIDDEN_TAGS_SQL),
            }
            boxes = _with_filter_entries(boxes, field).withColumns(tag_columns)
            axis_buckets.append(
                f"array_distinct(transform({axis}_in, tag -> xxhash64(tag)))"
            )
        anchor = f"""array_min(transform(array({', '.join(axis_buckets)}), (buckets, axis) ->
            IF(buckets IS NULL, NULL, named_struct('count', size(buckets), 'axis', axis, 'buckets', buckets))))"""
        return boxes.withColumn("_anchor", expr(anchor)).drop(
            "filters", "_plain", "_negated", "_cuts"
        )


def _with_filter_entries(searches: DataFrame, field: str) -> DataFrame:
    """Split the filters on one field into `_plain` (non-negated) and `_negated` columns."""
    field_filters = F.filter("filters", lambda entry: entry["field"] == field)
    return searches.withColumn("_plain", field_filters).withColumns(
        {
            "_plain": expr("filter(_plain, e -> NOT e.negate)"),
            "_negated": expr("filter(_plain, e -> e.negate)"),
        }
    )


def _bucket(number: str) -> str:
    """Return the SQL expression for a number's bucket, which is monotonically non-decreasing in the number."""
    return f"bigint(signum({number}) * floor({_BUCKETS_PER_DOUBLING} * log2(1 + least(abs({number}), {2.0**_DOUBLINGS}D))))"
