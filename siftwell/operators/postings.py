"""Inverted index mapping terms to documents, term frequencies and positions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    col,
    collect_set,
    concat,
    expr,
    inline,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from siftwell.functions.terms import Term
from siftwell.functions.text import run_boundaries, tokens
from siftwell.operators.joins import join_small_side
from siftwell.schema import Index
from siftwell.sources.sizes import scan_tasks, repartition_if_small
from siftwell.sources.table import Table

_MIN_BUCKETS = 16
_MAX_BUCKETS = 16_384
_SCAN_TASKS_PER_BUCKET = 8
# Up to this many keys are pushed down to the scan for data skipping within partitions. Larger sets use a semi-join.
_MAX_LISTED_KEYS = 100


def _group_tokens(rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Group the parallel arrays `_tokens` and `_marks` into one row per `term` with its sorted `marks`.

    A document's tokens are all in one row, so they are grouped by sorting that row's array. An explode followed
    by a groupBy would shuffle every posting.
    """
    marks_sql = "slice(_sorted, _edges[_run] + 1, _end - _edges[_run])._marks"
    return (
        rows.selectExpr(
            *keep_cols, "sort_array(arrays_zip(_tokens, _marks)) AS _sorted"
        )
        .withColumn("_edges", run_boundaries("_sorted", "_tokens"))
        .selectExpr("*", "posexplode(slice(_edges, 2, size(_edges))) AS (_run, _end)")
        .selectExpr(
            *keep_cols, "_sorted[_end - 1]._tokens AS term", f"{marks_sql} AS marks"
        )
    )


def postings(
    index: Index, rows: DataFrame, with_steps: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one row per `term`, `field_name` and document, with `tf`, ascending `positions` and the `keep` columns.

    Positions are 1-based within the field. Stop words produce no postings but still occupy a position. `with_steps`
    adds `steps`, the positions counted without stop words, which are used for phrase matching.
    """
    texts = [
        struct(lit(f.name).alias("field_name"), col(f.column).alias("_text"))
        for f in index.text_fields
    ]
    keep_cols = ["field_name", index.id_column, *keep]
    positions_sql = "slice(sequence(1, size(_tokens) + 1), 1, size(_tokens))"
    tokenized = (
        rows.select(index.id_column, *keep, inline(array(*texts)))
        .select(*keep_cols, tokens("_text").alias("_tokens"))
        .selectExpr("*", f"{positions_sql} AS _marks")
    )
    if not with_steps:
        grouped = _group_tokens(tokenized, keep_cols).where(
            ~col("term").isin(*index.stop_words)
        )
        return grouped.selectExpr(
            "term", *keep_cols, "size(marks) AS tf", "marks AS positions"
        )
    indexed = F.filter(
        arrays_zip("_tokens", "_marks"),
        lambda token: ~token["_tokens"].isin(*index.stop_words),
    )
    steps_df = (
        tokenized.select(*keep_cols, indexed.alias("_indexed"))
        .selectExpr(*keep_cols, "_indexed._tokens", "_indexed._marks AS positions")
        .selectExpr("*", f"{positions_sql} AS steps")
        .selectExpr(*keep_cols, "_tokens", "arrays_zip(positions, steps) AS _marks")
    )
    return _group_tokens(steps_df, keep_cols).selectExpr(
        "term", *keep_cols, "size(marks) AS tf", "marks.positions", "marks.steps"
    )


def build_term_dictionary(index: Index, rows: DataFrame) -> DataFrame:
    """Compute frequency statistics for each term in the text fields.

    `documents` is the document frequency across all fields, and `<field>_documents` is the same for one field.
    `occurrences` is the total occurrence count, and `max_tf` is the highest term frequency in any document.
    """
    fields = index.text_fields
    texts = repartition_if_small(rows.select(*(field.column for field in fields)))
    tokenized = texts.select(
        *(tokens(field.column).alias(field.column) for field in fields)
    ).select(
        concat(*(field.column for field in fields)).alias("_tokens"),
        concat(
            *(array_repeat(lit(i), size(f.column)) for i, f in enumerate(fields))
        ).alias("_marks"),
    )
    field_aggs = [
        f"count_if(array_contains(marks, {i})) AS `{f.name}_documents`"
        for i, f in enumerate(fields)
    ]
    frequency_aggs = [
        "sum(size(marks)) AS occurrences",
        "bigint(max(size(marks))) AS max_tf",
    ]
    aggs = ["count(*) AS documents", *field_aggs, *frequency_aggs]
    terms = _group_tokens(tokenized, []).where(~col("term").isin(*index.stop_words))
    return terms.groupBy("term").agg(*map(expr, aggs))


class PostingsTable:
    """A postings table optimized for lookups by term.

    Terms are hash-partitioned into sorted buckets, so a search reads one partition per term and skips most of it
    using Parquet statistics. To store other data with this layout, set `key` to its string lookup column.
    """

    def __init__(
        self, table: Table, key: str = "term", min_buckets: int = _MIN_BUCKETS
    ) -> None:
        self.table = table
        self._key = key
        self._min_buckets = min_buckets

    def replace(
        self, rows: DataFrame, source: DataFrame, label: str | None = None
    ) -> PostingsTable:
        """Overwrite the table with these postings. The size of `source` determines the number of buckets."""
        num_buckets = min(
            _MAX_BUCKETS,
            max(self._min_buckets, scan_tasks(source) // _SCAN_TASKS_PER_BUCKET),
        )
        bucketed = self._laid_out(rows, num_buckets)
        self.table.replace(
            bucketed,
            label,
            partition_by=["bucket"],
            properties={"buckets": num_buckets},
        )
        return self

    def append(self, rows: DataFrame, label: str | None = None) -> PostingsTable:
        """Append postings to the table."""
        self.table.append(
            self._laid_out(rows, self._buckets), label, partition_by=["bucket"]
        )
        return self

    def read(self) -> DataFrame:
        """Read all postings."""
        return self.table.read().drop("bucket")

    def lookup(self, terms: Sequence[Term]) -> DataFrame:
        """Return the postings for terms with explicit spellings. Expand patterns with a `TermDictionary` first."""
        return self.of_keys(word for term in terms for word in term.spellings)

    def of_keys(self, keys: Iterable[str]) -> DataFrame:
        """Return the rows matching a small set of keys."""
        keys, num_buckets = sorted(set(keys)), self._buckets
        pruned_df = self.table.read().where(
            col("bucket").isin(*(_bucket(lit(key), num_buckets) for key in keys))
        )
        return pruned_df.where(col(self._key).isin(keys)).drop("bucket")

    def lookup_all(self, keys_df: DataFrame, sized_like: DataFrame) -> DataFrame:
        """Return the rows matching any key in `keys_df`, which must be no larger than `sized_like`."""
        keys = keys_df.select(self._key)
        bucketed = keys.withColumn("bucket", _bucket(col(self._key), self._buckets))
        bucket_by_key = dict(bucketed.distinct().take(_MAX_LISTED_KEYS + 1))
        if len(bucket_by_key) <= _MAX_LISTED_KEYS:
            return self._folders(bucket_by_key.values()).where(
                col(self._key).isin(*bucket_by_key)
            )
        pruned_df = self._folders(bucketed.select(collect_set("bucket")).first()[0])
        return join_small_side(
            pruned_df, keys, [self._key], pruned_df.columns, "left_semi", sized_like
        )

    @property
    def _buckets(self) -> int:
        return self.table.properties().get("buckets", self._min_buckets)

    def _folders(self, bucket_ids: Iterable[int]) -> DataFrame:
        in_list = ", ".join(map(str, sorted(set(bucket_ids))))
        return (
            self.table.read().where(f"bucket IN ({in_list or 'NULL'})").drop("bucket")
        )

    def _laid_out(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        # Unlike repartitioning, rebalancing splits a bucket skewed by a very frequent term across several tasks.
        bucketed = rows.withColumn("bucket", _bucket(col(self._key), num_buckets))
        return bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", self._key
        )


def _bucket(term: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(term), lit(num_buckets))
