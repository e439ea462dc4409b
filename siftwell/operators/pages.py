"""Pagination without a global ranking. Input per task stays bounded regardless of table size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from siftwell.errors import InvalidSearchError
from siftwell.operators.evaluation import evaluate_once
from siftwell.operators.ranking import (
    sorts_at_or_before,
    order_by,
    row_index_in_partition,
    row_count_column,
)
from siftwell.plans.paging import Page, SortKey
from siftwell.sources.scratch import materialize, pin
from siftwell.sources.sizes import scan_tasks

# Maximum k for the per-task top-k. Pages that end beyond this are first narrowed down by sort key range.
MAX_KEPT_PER_TASK = 20_000
# Maximum number of top-k rows merged by a single task.
MAX_MERGED_ROWS = 200_000

# Each deep pagination pass splits the rows into fewer than 2 ** _RANGE_BITS sort key ranges.
_RANGE_BITS = 10


def take_page(
    rows: DataFrame, keys: Sequence[SortKey], page: Page, total: Column | None = None
) -> DataFrame:
    """Return one page of totally ordered rows, adding `pos` (1-based position) and `total` (overall row count).

    Per-task top-k results are tree-merged in as many levels as needed. For a deep page, rows are first counted by
    sort key range, and only the ranges that overlap the page are processed further.
    """
    require_page(page)
    if conflicts := {"pos", "total"}.intersection(rows.columns):
        raise InvalidSearchError(
            f"a page adds pos and total, so the result cannot have a column {conflicts.pop()}"
        )
    sort_cols, offset = order_by(keys), page.offset
    if page.end > MAX_KEPT_PER_TASK:
        count = rows.count()
        total = lit(count).cast("bigint")
        rows, offset = _narrow_to_page(rows, keys, page, count)
    elif total is None:
        total = row_count_column(rows)

    k = offset + page.size
    num_tasks = scan_tasks(rows)
    while num_tasks > 1 and num_tasks * k > MAX_MERGED_ROWS:
        num_tasks = math.ceil(num_tasks / max(MAX_MERGED_ROWS // k, 2))
        top_k = (
            rows.sortWithinPartitions(*sort_cols)
            .withColumn("_row", row_index_in_partition())
            .where(col("_row") < k)
        )
        rows = top_k.drop("_row").repartition(num_tasks, *(key.name for key in keys))
    page_df = rows.orderBy(*sort_cols).offset(offset).limit(page.size)
    # The unpartitioned window is safe: it covers only the page, which is already in a single partition.
    pos = row_number().over(Window.orderBy(*sort_cols)).cast("bigint") + page.offset
    return page_df.withColumns({"pos": pos, "total": total})


def fits_single_merge(rows: DataFrame, page: Page) -> bool:
    """Return whether the page needs only one merge, shuffling few enough rows to keep all their columns."""
    require_page(page)
    return (
        page.end <= MAX_KEPT_PER_TASK and page.end * scan_tasks(rows) <= MAX_MERGED_ROWS
    )


def require_page(page: Page | None) -> None:
    """Raise `InvalidSearchError` unless `page` is a `Page`."""
    if not isinstance(page, Page):
        raise InvalidSearchError("a search needs a page")


def pad_empty_page(page_df: DataFrame) -> DataFrame:
    """Return the page's rows, or a single row of nulls if it is empty."""
    return page_df.selectExpr("inline_outer(collect_list(struct(*)))")


def _narrow_to_page(
    rows: DataFrame, keys: Sequence[SortKey], page: Page, count: int
) -> tuple[DataFrame, int]:
    """Return the rows in a narrow sort key range containing the page, and the page's offset within them."""
    offset = page.offset
    if offset >= count or not page.size:
        return rows.limit(0), 0
    while offset + page.size > MAX_KEPT_PER_TASK:
        bucketed = _with_range_ids(rows, keys, count)
        page_ranges, start = {}, 0
        for range_id, size in sorted(bucketed.groupBy("_range").count().collect()):
            if start < offset + page.size and offset < start + size:
                page_ranges[range_id] = (start, size)
            start += size
        starts, sizes = zip(*page_ranges.values())
        if sum(sizes) == count:
            break
        rows = materialize(
            bucketed.where(
                col("_range").between(min(page_ranges), max(page_ranges))
            ).drop("_range")
        )
        offset, count = offset - starts[0], sum(sizes)
    return rows, offset


def _with_range_ids(rows: DataFrame, keys: Sequence[SortKey], count: int) -> DataFrame:
    """Add `_range`, the number of sampled range bounds at or before each row, using binary search in generated code."""
    key_cols = list(dict.fromkeys(key.name for key in keys))
    is_sampled = (
        pmod(xxhash64(lit(count), *key_cols), lit(count // 2 ** (_RANGE_BITS - 1) + 1))
        == 0
    )
    sample = (
        rows.where(is_sampled)
        .select(*key_cols)
        .orderBy(*order_by(keys))
        .limit(2**_RANGE_BITS - 1)
    )
    ranked = sample.select(
        struct(row_number().over(Window.orderBy(*order_by(keys))), *key_cols).alias(
            "cut"
        )
    )
    bounds = pin(ranked.select(sort_array(collect_list("cut")))).scalar()

    bucketed = rows.withColumn("_range", lit(0))
    for bit in reversed(range(_RANGE_BITS)):
        bound = get(bounds, col("_range") + (2**bit - 1))
        at_or_after_bound = bound.isNotNull() & sorts_at_or_before(
            bound.getField, col, keys
        )
        bucketed = bucketed.withColumn(
            "_range", col("_range") + when(at_or_after_bound, 2**bit).otherwise(0)
        )
    return evaluate_once(bucketed, _range=col("_range"))
