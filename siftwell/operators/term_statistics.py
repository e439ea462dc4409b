"""Incrementally maintained term statistics for relevance scoring and index reports.

Each update appends positive deltas for new text and negative deltas for old text, so unchanged documents are never
recounted. Deltas are summed on read, and a search reads only the deltas for its own terms.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from siftwell.operators.postings import PostingsTable
from siftwell.operators.scoring import CorpusStatistics
from siftwell.sources.table import Table

LIVE = "_live"
SIGN = "_sign"
# Sentinel term for field totals. Every document has it, with a term frequency equal to the field's token count.
FIELD_TOTAL_TERM = ""


class TermStatistics:
    """Stores the document frequency (`df`) and total `occurrences` for each `field_name` and `term`.

    Counts come from postings (`field_name`, `term`, `tf` and `LIVE`), including one `FIELD_TOTAL_TERM` posting for
    every field of every document. Soft-deleted documents are included only when `with_deleted` is set.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._counts = PostingsTable(Table(spark, path), min_buckets=1)

    def replace(self, postings: DataFrame, label: str | None = None) -> None:
        """Rebuild the statistics from the postings of all documents."""
        self._counts.replace(
            _aggregate_postings(postings.withColumn(SIGN, lit(1))), postings, label
        )

    def correct(self, postings: DataFrame, label: str | None = None) -> None:
        """Append deltas that add postings with `SIGN` 1 and subtract those with -1. Zero deltas are not written."""
        self._counts.append(_aggregate_postings(postings), label)

    def compact(self) -> None:
        """Merge the deltas into the stored totals, dropping terms that no longer occur in any document."""
        stored_counts = self._counts.read()
        self._counts.replace(_added_up(stored_counts, LIVE), stored_counts)

    def counts(
        self, terms: Iterable[str], with_deleted: bool = False
    ) -> CorpusStatistics:
        """Collect the corpus statistics needed to score a small set of query terms."""
        rows = _visible(
            self._counts.of_keys([FIELD_TOTAL_TERM, *terms]), with_deleted
        ).collect()
        field_totals = [row for row in rows if row.term == FIELD_TOTAL_TERM]
        return CorpusStatistics(
            documents=max((row.df for row in field_totals), default=0),
            mean_lengths={
                row.field_name: row.occurrences / row.df for row in field_totals
            },
            frequencies={(row.field_name, row.term): row.df for row in rows},
        )

    def of_terms(
        self, terms: DataFrame, sized_like: DataFrame, with_deleted: bool = False
    ) -> DataFrame:
        """Look up the counts for each `term` in `terms`, which must be no larger than `sized_like`."""
        return _visible(self._counts.lookup_all(terms, sized_like), with_deleted)

    def vocabulary(self) -> DataFrame:
        """Return every `term` retained by the last compaction or written since."""
        return _terms(self._counts.read())

    def changed_terms(self) -> DataFrame | None:
        """Return every `term` updated since the last compaction, or None if no deltas were appended."""
        deltas = self._counts.table.appended()
        return None if deltas is None else _terms(deltas)

    def fields(self, with_deleted: bool = False) -> DataFrame:
        """Return `num_terms`, `num_docs`, `avg_len` and `num_records` (the posting count) for each `field_name`."""
        is_field_total = f"term = '{FIELD_TOTAL_TERM}'"
        aggregates = (
            f"count_if(NOT {is_field_total}) AS num_terms",
            f"sum(IF({is_field_total}, df, 0)) AS num_docs",
            f"sum(IF({is_field_total}, occurrences / df, 0)) AS avg_len",
            f"sum(IF({is_field_total}, 0, df)) AS num_records",
        )
        return (
            _visible(self._counts.read(), with_deleted)
            .groupBy("field_name")
            .agg(*map(expr, aggregates))
        )

    def report(self, with_deleted: bool = False) -> DataFrame:
        """Return the counts of all terms, joined with their field-level statistics."""
        term_counts = _visible(self._counts.read(), with_deleted).where(
            col("term") != FIELD_TOTAL_TERM
        )
        # Safe to broadcast: there is only one row per text field in the index.
        return term_counts.join(broadcast(self.fields(with_deleted)), "field_name")


def _aggregate_postings(postings: DataFrame) -> DataFrame:
    return _added_up(
        postings.selectExpr("*", f"{SIGN} AS df", f"{SIGN} * tf AS occurrences"), LIVE
    )


def _visible(counts: DataFrame, with_deleted: bool) -> DataFrame:
    return _added_up(counts if with_deleted else counts.where(LIVE))


def _added_up(counts: DataFrame, *extra_keys: str) -> DataFrame:
    totals = counts.groupBy("field_name", "term", *extra_keys).agg(
        *(F.sum(c).alias(c) for c in ("df", "occurrences"))
    )
    return totals.where("df != 0 OR occurrences != 0")


def _terms(counts: DataFrame) -> DataFrame:
    return counts.where(col("term") != FIELD_TOTAL_TERM).select("term").distinct()
