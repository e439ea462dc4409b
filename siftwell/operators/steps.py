"""Execution of aggregation steps on a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr

from siftwell.functions.cleaning import distinct_tags
from siftwell.operators.grouping import aggregate_groups
from siftwell.operators.pages import take_page
from siftwell.operators.ranking import order_by
from siftwell.plans.aggregation import (
    Compute,
    ExplodeTags,
    GroupBy,
    Where,
    Load,
    Sort,
    Step,
)
from siftwell.plans.paging import Page, SortKey

_SORT_COLUMN_PREFIX = "_sort_"


@dataclass(frozen=True)
class AggregationState:
    """The intermediate state of an aggregation pipeline.

    Attributes:
        rows: The current rows, with every column that a later step may use.
        identity: The key columns that uniquely identify a row.
        available: The columns available for output.
        loaded: The columns selected for output, or None for all available columns.
        order: The latest sort keys. Sorting is deferred until needed, so a filter after a sort does not trigger it.
    """

    rows: DataFrame
    identity: Sequence[str]
    available: Sequence[str]
    loaded: Sequence[str] | None = None
    order: Sequence[SortKey] = ()

    def after(self, step: Step) -> AggregationState:
        """Apply one step and return the new state."""
        match step:
            case Load(None):
                return replace(self, loaded=None)
            case Load(fields):
                projected = replace(self, loaded=self.loaded or ())
                return projected._with(
                    {name: col(source) for name, source in fields.items()}
                )
            case Compute(name, sql):
                return self._with({name: expr(sql)})
            case Where(sql):
                return replace(self, rows=self.rows.where(sql))
            case ExplodeTags(field, name):
                return replace(
                    self._with({name: explode(distinct_tags(field))}),
                    identity=[*self.identity, name],
                )
            case GroupBy(keys, reducers):
                groups = aggregate_groups(
                    self.rows, keys, reducers, self.identity, order_by(self.order)
                )
                return AggregationState(
                    groups, keys or list(reducers), [*keys, *reducers]
                )
            case Sort(keys):
                # Copy the sort columns to preserve the order if a later step overwrites one of them.
                sort_keys = {
                    f"{_SORT_COLUMN_PREFIX}{i}": key for i, key in enumerate(keys)
                }
                rows = self.rows.withColumns(
                    {alias: col(key.name) for alias, key in sort_keys.items()}
                )
                return replace(
                    self,
                    rows=rows,
                    order=[
                        SortKey(alias, key.descending)
                        for alias, key in sort_keys.items()
                    ],
                )
        raise TypeError(f"not an aggregation step: {step!r}")

    def all_rows(self) -> DataFrame:
        """Return the full aggregation result."""
        rows = (
            self.rows.orderBy(*order_by(self.order), *self.identity)
            if self.order
            else self.rows
        )
        return rows.select(*self._shown)

    def page(self, page: Page) -> DataFrame:
        """Return one page of the result, with `pos` and `total`."""
        sort_columns = [
            name for name in self.rows.columns if name.startswith(_SORT_COLUMN_PREFIX)
        ]
        rows = self.rows.select(
            *dict.fromkeys([*self._shown, *self.identity, *sort_columns])
        )
        return take_page(
            rows, [*self.order, *map(SortKey, self.identity)], page
        ).select("pos", *self._shown, "total")

    @property
    def _shown(self) -> list[str]:
        return list(
            dict.fromkeys(self.available if self.loaded is None else self.loaded)
        )

    def _with(self, columns: dict[str, Column]) -> AggregationState:
        loaded = None if self.loaded is None else [*self.loaded, *columns]
        return replace(
            self,
            rows=self.rows.withColumns(columns),
            available=[*self.available, *columns],
            loaded=loaded,
        )
