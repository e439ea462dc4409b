"""Incremental updates of grouped aggregates from added and removed rows, avoiding a full recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, struct, when

from siftwell.functions.logic import all_of
from siftwell.operators.stacking import union_with_labels
from siftwell.plans.aggregation import GROUP_SIZE, GroupBy

NEEDS_RECOMPUTE = "_in_doubt"


def apply_aggregate_deltas(
    aggregates: DataFrame, added: DataFrame, removed: DataFrame, grouping: GroupBy
) -> DataFrame:
    """Apply deltas to `aggregates`, dropping empty groups. All three inputs use a grouping from `Aggregation.split`.

    A group is flagged `NEEDS_RECOMPUTE` if it may have lost its minimum or maximum, or nearly all of a sum.
    """
    sides = {"_old": aggregates, "_came": added, "_went": removed}
    metrics = struct(*grouping.reducers)
    pivoted = union_with_labels(sides, "_side").groupBy(*grouping.keys)
    pivoted = pivoted.agg(
        *(
            any_value(when(col("_side") == side, metrics), True).alias(side)
            for side in sides
        )
    )

    all_removed = col("_old")[GROUP_SIZE].eqNullSafe(col("_went")[GROUP_SIZE])
    values, reliability_checks = [], []
    for name, reducer in grouping.reducers.items():
        value, is_reliable = reducer.correct(*(col(side)[name] for side in sides))
        value = when(all_removed, col("_came")[name]).otherwise(value)
        values.append(value.cast(aggregates.schema[name].dataType).alias(name))
        reliability_checks.append(is_reliable)
    needs_recompute = ~(all_removed | all_of(reliability_checks)).eqNullSafe(True)
    return pivoted.select(
        *grouping.keys, *values, needs_recompute.alias(NEEDS_RECOMPUTE)
    ).where(col(GROUP_SIZE) > 0)
