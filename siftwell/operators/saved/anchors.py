"""Anchors: the join keys between free-form searches and documents.

A document emits its tokens and tags, a key for each null field, and the hierarchical cells containing each numeric
value. A search is anchored on these keys, on a `Pattern` that expands to its matching terms, or on the cells of a
`NumericRange`.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    floor,
    least,
    lit,
    log2,
    shiftright,
    transform,
    when,
)

# Numbers are quantized to codes on a log scale, with `_STEPS` steps per doubling, symmetric around `_ZERO_CODE`.
_STEPS, _DOUBLINGS = 2**24, 64
_ZERO_CODE = _STEPS * (_DOUBLINGS + 1)
# A cell groups the codes that differ only in their low-order bits. Each level drops four more bits.
_LEVELS = range(0, 32, 4)
# The cells covering a range overshoot it by less than its width / 2**_PRECISION_BITS.
_PRECISION_BITS = 6


@dataclass(frozen=True)
class Pattern:
    """An anchor for the terms that match a wildcard or fuzzy word. See `siftwell.operators.patterns`."""

    literals: tuple[str, ...]
    edits: int


@dataclass(frozen=True)
class NumericRange:
    """An anchor for documents whose field is between `low` and `high`. Null is treated as negative infinity."""

    field: str
    low: float = -math.inf
    high: float = math.inf

    @property
    def share(self) -> float:
        """The estimated selectivity: the fraction of documents in this range."""
        return min(
            0.5, max(_quantize(self.high) - _quantize(self.low), 0) / _STEPS / 16
        )

    def cells(self) -> Iterator[str]:
        """Yield a small set of non-overlapping cells that cover the range."""
        # Pad each side by one step in case the executors round the logarithm differently.
        start, stop = _quantize(self.low) - 1, _quantize(self.high) + 2
        min_bits = max(
            bits
            for bits in _LEVELS
            if bits == 0 or 2 ** (bits + _PRECISION_BITS) <= stop - start
        )
        start, stop = start >> min_bits << min_bits, -(-stop >> min_bits << min_bits)
        while start < stop:
            bits = max(
                bits
                for bits in _LEVELS
                if start % 2**bits == 0 and start + 2**bits <= stop
            )
            yield f" {self.field} {bits} {start >> bits}"
            start += 2**bits


Anchor = str | Pattern | NumericRange
# Anchors with their estimated selectivity, such that every matching document has at least one; None if no cover exists.
AnchorCover = dict[Anchor, float] | None


def null_key(field: str) -> str:
    """Return the join key that a document emits when the field is null."""
    return f" {field} null"


def numeric_cells(field: str, column: Column) -> Column:
    """Return an array of the cells that contain a document's numeric value, one per level."""
    value = coalesce(column.cast("double"), lit(-math.inf))
    steps = floor(log2(1 + least(F.abs(value), lit(2.0**_DOUBLINGS))) * _STEPS)
    code = _ZERO_CODE + when(value < 0, -1).otherwise(1) * steps

    def build_cell_keys(code: Column) -> Column:
        return array(
            *(
                concat(lit(f" {field} {bits} "), shiftright(code, bits))
                for bits in _LEVELS
            )
        )

    # Passing the code through a lambda computes it once for all levels.
    return transform(array(code), build_cell_keys)[0]


def share_of(cover: AnchorCover) -> float:
    """Estimate the fraction of documents that have at least one of the cover's anchors."""
    return math.inf if cover is None else sum(cover.values())


def cover_of_any(covers: Iterable[AnchorCover]) -> AnchorCover:
    """Return the cover for a disjunction (OR): the union of the covers, or None if any of them is None."""
    covers = list(covers)
    return (
        None
        if None in covers
        else {
            anchor: selectivity
            for cover in covers
            for anchor, selectivity in cover.items()
        }
    )


def cover_of_all(covers: Iterable[AnchorCover]) -> AnchorCover:
    """Return the cover for a conjunction (AND): the most selective cover or intersection of ranges on one field."""
    covers = list(covers)
    single_ranges = [
        anchor
        for cover in covers
        if cover and len(cover) == 1
        for anchor in cover
        if isinstance(anchor, NumericRange)
    ]
    for field, ranges in itertools.groupby(
        sorted(single_ranges, key=lambda r: r.field), lambda r: r.field
    ):
        lows, highs = zip(*((r.low, r.high) for r in ranges))
        intersection = NumericRange(field, max(lows), min(highs))
        covers.insert(0, {intersection: intersection.share})
    return min(covers, key=share_of, default=None)


def _quantize(value: float) -> int:
    steps = math.floor(math.log2(1 + min(abs(value), 2.0**_DOUBLINGS)) * _STEPS)
    return _ZERO_CODE - steps if value < 0 else _ZERO_CODE + steps
