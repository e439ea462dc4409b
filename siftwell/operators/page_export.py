"""Export paginated search results to a table optimized for single-page reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftwell.plans.paging import Page
from siftwell.sources.table import Table

# Partitioning by page would create millions of small files. Within a partition, Parquet statistics locate the page.
PAGES_PER_FOLDER = 1000


def export_pages(ranked_df: DataFrame, page_size: int, table: Table) -> DataFrame:
    """Write and return the output of `Collection.ranked`, replacing `pos` with `page_no` and `pos_in_page`."""
    page_size = Page(1, page_size).size
    paged_df = ranked_df.selectExpr(
        "* EXCEPT (pos)",
        f"(pos - 1) DIV {page_size} + 1 AS page_no",
        f"int((pos - 1) % {page_size} + 1) AS pos_in_page",
        f"(pos - 1) DIV {page_size * PAGES_PER_FOLDER} AS page_folder",
    )
    sorted_df = paged_df.sortWithinPartitions("page_folder", "page_no", "pos_in_page")
    return (
        table.replace(sorted_df, partition_by=["page_folder"])
        .read()
        .drop("page_folder")
    )


def read_page(table: Table, page_no: int) -> DataFrame:
    """Read one exported page, sorted by position."""
    page_df = table.read().where(
        f"page_folder = {(page_no - 1) // PAGES_PER_FOLDER} AND page_no = {page_no:d}"
    )
    return page_df.drop("page_folder").orderBy("pos_in_page")
