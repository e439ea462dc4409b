"""Grouped aggregation with reducers for skewed data, where one group may hold a large share of all rows.

Most reducers have fixed-size state and run in a single aggregation. Those that would buffer a group's values (exact
quantiles, value lists and samples) each use a separate plan that first reduces the group or splits it across tasks.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from siftwell.functions.logic import any_of
from siftwell.operators.ranking import (
    SLICE,
    Order,
    join_slice_stats,
    range_slices,
    slice_offsets,
    top_per_group,
)
from siftwell.plans.reducers import (
    CombiningReducer,
    FirstValue,
    Quantile,
    Reducer,
    Sample,
    ValueList,
)


def aggregate_groups(
    rows: DataFrame,
    keys: Sequence[str],
    reducers: Mapping[str, Reducer],
    id_cols: Sequence[str],
    order: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key combination, with one column per reducer. With no keys, return exactly one row.

    `id_cols` uniquely identify the rows and are used to break ties and seed the samples. `order` is the current sort
    order of the rows, if any.
    """
    if not reducers:
        return rows.select(*keys).distinct()

    def get_reducers(reducer_type: type) -> dict:
        return {
            name: reducer
            for name, reducer in reducers.items()
            if isinstance(reducer, reducer_type)
        }

    order_dependent = {
        name: first
        for name, first in get_reducers(FirstValue).items()
        if order and first.by is None
    }
    agg_exprs = [
        reducer.aggregate().alias(name)
        for name, reducer in get_reducers(CombiningReducer).items()
    ]
    agg_exprs += [
        _first_value(first, id_cols).alias(name)
        for name, first in get_reducers(FirstValue).items()
        if name not in order_dependent
    ]

    results = [rows.groupBy(*keys).agg(*agg_exprs)] if agg_exprs else []
    if order_dependent:
        results.append(
            _aggregate_first_rows(rows, keys, order_dependent, [*order, *id_cols])
        )
    if quantiles := get_reducers(Quantile):
        results.append(_compute_quantiles(rows, keys, quantiles))
    if value_lists := get_reducers(ValueList):
        results.append(_collect_distinct_values(rows, keys, value_lists))
    if samples := get_reducers(Sample):
        results.append(_sample_groups(rows, keys, samples, id_cols))
    return _combine_aggregates(results, keys, list(reducers))


def _combine_aggregates(
    results: list[DataFrame], keys: Sequence[str], output_cols: list[str]
) -> DataFrame:
    """Merge results that each have one row per group. Unlike a join, this treats null keys as equal."""
    if len(results) == 1:
        return results[0].select(*keys, *output_cols)
    unioned = functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), results
    )
    return unioned.groupBy(*keys).agg(
        *(any_value(name, True).alias(name) for name in output_cols)
    )


def _first_value(reducer: FirstValue, id_cols: Sequence[str]) -> Column:
    if reducer.by is None:
        return min_by(reducer.field, struct(*id_cols))
    agg_func = max_by if reducer.by.descending else min_by
    return agg_func(reducer.field, struct(reducer.by.name, *id_cols))


def _aggregate_first_rows(
    rows: DataFrame,
    keys: Sequence[str],
    reducers: Mapping[str, FirstValue],
    order: Order,
) -> DataFrame:
    first_rows = top_per_group(rows, keys, order, 1)
    return first_rows.groupBy(*keys).agg(
        *(F.first(reducer.field).alias(name) for name, reducer in reducers.items())
    )


def _unpivot_fields(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Unpivot to one row per input row and field, labeled by `_field`. Also return each field's value column name.

    To preserve data types, each field has its own value column, which is null in the other fields' rows.
    """
    value_cols = {field: f"_value_{i}" for i, field in enumerate(dict.fromkeys(fields))}
    exploded = rows.withColumn("_field", explode(lit(list(value_cols))))
    values = [
        when(col("_field") == field, col(field)).alias(column)
        for field, column in value_cols.items()
    ]
    return exploded.select(*keys, "_field", *values), value_cols


def _collect_distinct_values(
    rows: DataFrame, keys: Sequence[str], reducers: Mapping[str, ValueList]
) -> DataFrame:
    """Collect sorted distinct values per group. Deduplicates first, so a group's task receives only distinct values."""
    values, aliases = _unpivot_fields(
        rows, keys, [reducer.field for reducer in reducers.values()]
    )
    agg_exprs = [
        sort_array(collect_list(aliases[reducer.field])).alias(name)
        for name, reducer in reducers.items()
    ]
    return values.distinct().groupBy(*keys).agg(*agg_exprs)


def _compute_quantiles(
    rows: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute exact quantiles from value counts split into range slices, scanning only slices with a target rank."""
    values, aliases = _unpivot_fields(
        rows, keys, [reducer.field for reducer in quantiles.values()]
    )
    group_cols = [*keys, "_field"]
    value_cols = list(aliases.values())
    has_value = any_of(col(column).isNotNull() for column in value_cols)
    value_counts = values.groupBy(*group_cols, *value_cols).agg(
        count_if(has_value).alias("_count")
    )
    sliced = range_slices(value_counts, [*group_cols, *value_cols])
    slice_stats = slice_offsets(
        sliced.groupBy(*group_cols, SLICE).agg(F.sum("_count").alias("_size")),
        group_cols,
    )

    def spans_rank(quantile: Quantile, lower: str, upper: str) -> Column:
        # Use a decimal literal because 0.07 * 100 is slightly above 7 in floating point.
        rank = f"greatest(1, ceil(total * {Decimal(str(quantile.share)):f}))"
        return (col("_field") == quantile.field) & expr(
            f"{lower} < {rank} AND {rank} <= {upper}"
        )

    has_target_rank = any_of(
        spans_rank(quantile, "_before", "_before + _size")
        for quantile in quantiles.values()
    )
    candidates = join_slice_stats(
        sliced, slice_stats.where(has_target_rank | expr("total = 0")), group_cols
    )
    running_count = F.sum("_count").over(
        Window.partitionBy(*group_cols, SLICE).orderBy(*value_cols)
    )
    cumulative = candidates.withColumn("_reached", col("_before") + running_count)
    agg_exprs = [
        F.min(
            when(
                spans_rank(quantile, "_reached - _count", "_reached"),
                col(aliases[quantile.field]),
            )
        ).alias(name)
        for name, quantile in quantiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*agg_exprs)


def _sample_groups(
    rows: DataFrame,
    keys: Sequence[str],
    samples: Mapping[str, Sample],
    id_cols: Sequence[str],
) -> DataFrame:
    """Sample each group uniformly by taking the rows with the lowest hashes of `id_cols`.

    The result is deterministic regardless of row order or retries. All samples share one pass, in which each row is
    hashed once per sample.
    """
    aliases = {name: f"_value_{i}" for i, name in enumerate(samples)}
    sample_keys = [
        struct(
            lit(name).alias("_sample"),
            isnull(sample.field).alias("_is_null"),
            xxhash64(lit(sample.seed), *id_cols).alias("_ticket"),
        )
        for name, sample in samples.items()
    ]
    values = [
        col(sample.field).alias(aliases[name]) for name, sample in samples.items()
    ]
    hashed = rows.select(*keys, *values, inline(array(*sample_keys)))
    sampled = top_per_group(
        hashed,
        [*keys, "_sample"],
        ["_is_null", "_ticket"],
        max(s.size for s in samples.values()),
    )

    def collect_sample(name: str) -> Column:
        in_sample = (col("_sample") == name) & (col("pos") <= samples[name].size)
        return sort_array(collect_list(when(in_sample, col(aliases[name])))).alias(name)

    return sampled.groupBy(*keys).agg(*map(collect_sample, samples))
