"""Aggregation plans: pipelines of steps applied to the matches of a query."""

from __future__ import annotations

import functools
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from siftwell.errors import InvalidSearchError
from siftwell.plans.expressions import field_name, to_sql
from siftwell.plans.paging import SortKey
from siftwell.plans.query import Query
from siftwell.plans.reducers import CombiningReducer, Reducer, count

GROUP_SIZE = "_group_size"


@dataclass(frozen=True)
class Load:
    """Select output fields, given as a mapping of alias to source field, or None for all fields."""

    fields: Mapping[str, str] | None


@dataclass(frozen=True)
class Compute:
    """Add a column from a SQL expression."""

    name: str
    sql: str


@dataclass(frozen=True)
class Where:
    """Filter rows by a SQL condition."""

    sql: str


@dataclass(frozen=True)
class ExplodeTags:
    """Explode a tag list into one row per distinct tag."""

    field: str
    name: str


@dataclass(frozen=True)
class GroupBy:
    """Group rows by the keys and aggregate each group into one row."""

    keys: tuple[str, ...]
    reducers: Mapping[str, Reducer]


@dataclass(frozen=True)
class Sort:
    """Sort rows by the keys."""

    keys: tuple[SortKey, ...]


Step = Load | Compute | Where | ExplodeTags | GroupBy | Sort


@dataclass(frozen=True)
class Aggregation:
    """An immutable pipeline over a query's matches. Steps run in order and can reference columns from earlier steps.

    Only the query's filters apply; its sort order and projection are ignored. Expressions are Spark SQL with the
    shorthands from `siftwell.plans.expressions`. Timestamps have no time zone and are in whole seconds.
    """

    query: Query = field(default_factory=Query)
    steps: tuple[Step, ...] = ()

    def load(self, *names: str, **aliases: str) -> Aggregation:
        """Select output fields, aliasing those given as `new_name="field"`. Later steps can still use all fields."""
        fields = {**{field_name(name): name for name in names}, **aliases}
        return self._then(
            Load({name: field_name(source) for name, source in fields.items()})
        )

    def load_all(self) -> Aggregation:
        """Select all fields for output."""
        return self._then(Load(None))

    def compute(self, **expressions: str) -> Aggregation:
        """Add columns, given as `name="expression"`."""
        return self._then(
            *(
                Compute(name, to_sql(expression))
                for name, expression in expressions.items()
            )
        )

    def keep(self, condition: str) -> Aggregation:
        """Filter rows by a condition. After `group_by`, this filters the groups."""
        return self._then(Where(to_sql(condition)))

    def each_tag(self, name: str, alias: str) -> Aggregation:
        """Explode a tag list into one row per distinct tag, so that rows can be grouped by tag."""
        return self._then(ExplodeTags(field_name(name), alias))

    def group_by(self, *names: str, **reducers: Reducer) -> Aggregation:
        """Aggregate to one row per group with `name=reducer` columns. With no fields, aggregate globally."""
        if not names and not reducers:
            raise InvalidSearchError("a grouping needs a field or a reducer")
        return self._then(GroupBy(tuple(map(field_name, names)), reducers))

    def sort(self, *keys: str | SortKey) -> Aggregation:
        """Sort by the keys, ascending unless wrapped in `descending`. Ties are broken by id or by the grouping keys."""
        sort_keys = [SortKey(key) if isinstance(key, str) else key for key in keys]
        return self._then(
            Sort(
                tuple(
                    SortKey(field_name(key.name), key.descending) for key in sort_keys
                )
            )
        )

    def split(self, partition_key: str) -> tuple[Aggregation, tuple[Step, ...]] | None:
        """Split the plan into a partial aggregation and the steps that merge its rows into the final result.

        The partial aggregation also groups by `partition_key` and adds a `GROUP_SIZE` column. Returns None unless there
        is a grouping and all reducers of the first one are mergeable: counts, sums, minima and maxima.
        """
        group_idx = next(
            (i for i, step in enumerate(self.steps) if isinstance(step, GroupBy)), None
        )
        if group_idx is None:
            return None
        keys = self.steps[group_idx].keys
        reducers = self.steps[group_idx].reducers
        if not all(
            isinstance(reducer, CombiningReducer) and reducer.merge
            for reducer in reducers.values()
        ):
            return None
        merge_reducers = {
            name: CombiningReducer(functools.partial(reducer.merge, name))
            for name, reducer in reducers.items()
        }
        partial_agg = replace(
            self,
            steps=(
                *self.steps[:group_idx],
                GroupBy((*keys, partition_key), {**reducers, GROUP_SIZE: count()}),
            ),
        )
        return partial_agg, (
            GroupBy(keys, merge_reducers),
            *self.steps[group_idx + 1 :],
        )

    def _then(self, *steps: Step) -> Aggregation:
        return replace(self, steps=self.steps + steps)
