"""Combine any number of boolean columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return _tree_reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return _tree_reduce(operator.or_, list(conditions) or [lit(False)])


def _tree_reduce(
    combine: Callable[[Column, Column], Column], conditions: list[Column]
) -> Column:
    """Reduce conditions as a balanced tree, since a long chain would overflow the optimizer's stack."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return combine(
        _tree_reduce(combine, conditions[:middle]),
        _tree_reduce(combine, conditions[middle:]),
    )
