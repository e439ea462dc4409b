"""Distributed ranking that avoids moving an entire result or group into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from siftwell.operators.joins import join_small_side
from siftwell.plans.paging import SortKey
from siftwell.sources.scratch import materialize
from siftwell.sources.sizes import fits_broadcast

SLICE = "_slice"

# One in this many rows is sampled to find the threshold used to prune rows before ranking.
PILOT_SHARE = 32

Order = Sequence[Column | str]


def row_count_column(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery that can be used in any other DataFrame."""
    return rows.selectExpr("count(*)").scalar()


def order_by(keys: Sequence[SortKey]) -> list[Column]:
    """Build the sort expressions for the given sort keys."""
    return [key.direct(col(key.name)) for key in keys]


def sorts_at_or_before(
    one: Callable[[str], Column],
    other: Callable[[str], Column],
    keys: Sequence[SortKey],
) -> Column:
    """Return whether row `one` sorts at or before row `other`. Each is a function from a key name to its value."""
    # Structs compare field by field with nulls first, so a descending key only needs its operands swapped.
    pairs = [
        (
            (other(key.name), one(key.name))
            if key.descending
            else (one(key.name), other(key.name))
        )
        for key in keys
    ]
    left, right = (
        struct(*(value.alias(f"key{i}") for i, value in enumerate(side)))
        for side in zip(*pairs)
    )
    return left <= right


def row_index_in_partition() -> Column:
    """Return the 0-based index of a row within its partition."""
    return expr(
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )


def range_slices(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows into sorted slices of similar size. `_row` is the 0-based index within each `_slice`.

    Spark picks the partition boundaries by sampling, so the result is materialized to give every consumer the same
    slices, even after a retry.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.select(
            "*",
            spark_partition_id().alias(SLICE),
            row_index_in_partition().alias("_row"),
        )
    )


def slice_offsets(slice_sizes: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Given each group's `_size` per slice, add `_before` (its row count in all preceding slices) and its `total`."""
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = coalesce(F.sum("_size").over(preceding_window), lit(0))
    return slice_sizes.withColumns(
        {"_before": offset, "total": F.sum("_size").over(group_window)}
    )


def join_slice_stats(
    rows: DataFrame, slice_stats: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Join each row to the statistics for its group and slice. The join is null-safe on the group columns."""
    if not groups:
        # Safe to broadcast: there is one row per slice, and at most one slice per shuffle partition.
        return rows.join(broadcast(slice_stats), SLICE)
    join_key = struct(*groups, SLICE)
    keyed_stats = slice_stats.withColumn("_group", join_key).drop(*groups, SLICE)
    # Materializing gives Spark an accurate size, which avoids a second shuffle of the rows when there are few groups.
    sized_stats = (
        keyed_stats if fits_broadcast(keyed_stats) else materialize(keyed_stats)
    )
    return (
        rows.withColumn("_group", join_key).join(sized_stats, "_group").drop("_group")
    )


def with_row_numbers(
    rows: DataFrame, order: Order, groups: Sequence[str] = ()
) -> DataFrame:
    """Add `pos`, the 1-based row number within the group under a total order, and `total`, the group size.

    A large group spans many slices. Only its per-slice counts are combined in a single task.
    """
    sliced = range_slices(rows, [*groups, *order])
    slice_sizes = sliced.groupBy(*groups, SLICE).agg(
        expr("count(*) AS _size"), expr("min(_row) AS _first_row")
    )
    with_offsets = join_slice_stats(sliced, slice_offsets(slice_sizes, groups), groups)
    return with_offsets.select(
        *rows.columns, expr("_before + _row - _first_row + 1 AS pos"), "total"
    )


def top_per_group(
    rows: DataFrame, groups: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the top `count` rows of each group under a total order, with their row number in `pos`.

    Spark pushes a small limit down before the shuffle, so each task sends at most `count` rows of a skewed group.
    Limits too large for this optimization fall back to `with_row_numbers`.
    """
    if count > _window_group_limit_threshold(rows):
        return (
            with_row_numbers(rows, order, groups)
            .where(col("pos") <= count)
            .drop("total")
        )
    ranked = rows.withColumn(
        "pos", row_number().over(Window.partitionBy(*groups).orderBy(*order))
    )
    return ranked.where(f"pos <= {count}").withColumn(
        "pos", expr("CAST(pos AS BIGINT)")
    )


def top_per_group_with_totals(
    rows: DataFrame, group: str, keys: Sequence[SortKey], count: int, groups: DataFrame
) -> DataFrame:
    """Return the top `count` rows of each group, with `pos` and the group's `total`. The last key must be the row ID.

    See `select_page_candidates` for the algorithm. `groups` has one row per group and is used for the size check.
    """
    threshold_rows = top_per_group(
        _pilot_sample(rows, keys), [group], order_by(keys), count
    ).where(f"pos = {count}")
    candidates = _prune_by_threshold(rows, group, keys, threshold_rows, groups)
    group_window = Window.partitionBy(group)
    pos = (
        row_number()
        .over(group_window.orderBy(desc("_contends"), *order_by(keys)))
        .cast("bigint")
    )
    ranked = candidates.withColumns(
        {"pos": pos, "total": F.sum("_size").over(group_window)}
    )
    return ranked.where(f"_contends AND pos <= {count}").select(
        *rows.columns, "pos", "total"
    )


def select_page_candidates(
    rows: DataFrame, group: str, keys: Sequence[SortKey], depths: DataFrame
) -> DataFrame:
    """Prune each group to the rows `paginate_candidates` needs, up to its `_depth` in the materialized `depths` table.

    The row at that depth in a small pilot sample is the threshold: rows that sort after it cannot be on any page. A
    single pass keeps the rows up to the threshold, about `PILOT_SHARE` times the depth, and only counts the rest
    map-side. A group that is paged too deeply to have a threshold keeps all its rows, without affecting other groups.
    """
    ranked_sample = top_per_group(
        _pilot_sample(rows, keys),
        [group],
        order_by(keys),
        _window_group_limit_threshold(rows),
    )
    return _prune_by_threshold(
        rows,
        group,
        keys,
        join_small_side(ranked_sample, depths, [group], ["pos"]).where("pos = _depth"),
        depths,
    )


def paginate_candidates(
    candidates: DataFrame, group: str, keys: Sequence[SortKey], pages: DataFrame
) -> DataFrame:
    """Join each page (group, `_skip`, `_end`) to its rows from `select_page_candidates`, with `pos` and group `total`.

    An empty page yields a single row with the total and null result columns.
    """
    totals = candidates.groupBy(group).agg(F.sum("_size").alias("total"))
    ranked = with_row_numbers(
        candidates.where("_contends").drop("_contends", "_size"),
        order_by(keys),
        [group],
    ).drop("total")
    positions = expr(
        "explode_outer(IF(_skip < total, sequence(_skip + 1, least(_end, total)), NULL))"
    )
    page_positions = (
        pages.join(totals, group, "left")
        .fillna(0, "total")
        .withColumn("pos", positions)
    )
    return page_positions.join(ranked, [group, "pos"], "left")


def _pilot_sample(rows: DataFrame, keys: Sequence[SortKey]) -> DataFrame:
    """Sample rows by ID hash, a filter that Spark pushes below upstream joins and expensive expressions."""
    return rows.where(pmod(xxhash64(keys[-1].name), lit(PILOT_SHARE)) == 0)


def _prune_by_threshold(
    rows: DataFrame,
    group: str,
    keys: Sequence[SortKey],
    threshold_rows: DataFrame,
    groups: DataFrame,
) -> DataFrame:
    """Keep each group's rows up to its threshold, flagged `_contends`, plus one row with the `_size` of the rest."""
    thresholds = threshold_rows.select(
        group, struct(*(key.name for key in keys)).alias("_bar")
    )
    joined = join_small_side(
        rows, thresholds, [group], [keys[-1].name], "left", sized_like=groups
    )
    flagged = joined.withColumn(
        "_contends",
        isnull("_bar") | sorts_at_or_before(col, col("_bar").getField, keys),
    )
    masked_columns = [
        when(col("_contends"), col(name)).alias(name)
        for name in rows.columns
        if name != group
    ]
    return flagged.groupBy(group, "_contends", *masked_columns).agg(
        F.count("*").alias("_size")
    )


def _window_group_limit_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
